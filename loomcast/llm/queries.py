"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one
row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.llm import (embeddings, fingerprints, jaccard_join, language, lexical_search, line_dedup, pieces, quality,
                          repeated_text, source_mix, token_alignment, token_files, toxicity)
from loomcast.llm.support import prepare


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, likeliest grade and rejection of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, read_table(spark, folder, "labels"))
    return toxicity.score_severity(docs, model).select("doc_id", "toxicity.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return jaccard_join.join_similar(read_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50-byte strings of documents before it,
    and a digest of what remains."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("repeats")
    return repeated_text.remove_repeats(docs).select(
        "doc_id", found.n_bytes.alias("n_bytes"), (found.n_bytes - F.length(found.kept)).alias("n_removed"),
        F.size(found.spans).cast("long").alias("n_spans"), F.sha2(found.kept, 256).alias("kept_sha256"))


def source_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document under the target shares, and the draw."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return source_mix.mix_sources(docs).select("doc_id", "source", "lang", "mix.*")


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = pieces.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(docs, model).select("doc_id", "piece_ids")
    return pieces.decode_pieces(encoded, model)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids stand in the written shards, and their checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return token_files.tokenized(docs, file.read())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how near an edited text and the next document are."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents").select("doc_id", "text"))


def held_out() -> Column:
    """A quarter of all documents, by a checksum of the id: never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from the other three quarters."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    return language.detect_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        "language.languages")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, combined and by view."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select("doc_id", "quality.*")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector."""
    return embeddings.link_vectors(read_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of tokens, groups and links of every document between the byte-level and
    the piece vocabulary, and a digest of the groups."""
    docs = read_table(spark, folder, "documents")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as first, open(
            tokenizer_file("piece_bpe_32k.model"), "rb") as second:
        found = token_alignment.align_tokens(docs, first.read(), second.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to every benchmark item by their words."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document others share and lose, and a digest of the rest."""
    found = line_dedup.drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
