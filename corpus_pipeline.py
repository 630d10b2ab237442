"""Prepare a text corpus for training: drop toxic documents and near-duplicates, cut
repeated passages, sample to the target mix, and tokenise.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes each
stage's result as Parquet and reads it back as the next stage's documents. All but
the last stage return the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomcast.llm import jaccard_join, pieces, repeated_text, source_mix, toxicity
from loomcast.llm.queries import read_table, tokenizer_file
from loomcast.llm.support import pack_others, prepare
from loomcast.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model doesn't reject. Null and empty texts stay, and
    rows with one text stay or go together."""
    prepare(spark)
    model = toxicity.fit_severity(docs, read_table(spark, folder, "labels"))
    docs, columns = pack_others(docs, "doc_id", "text")
    return toxicity.score_severity(docs, model).where("not toxicity.rejected").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id. Rows
    that repeat an id stay or go together; null ids and texts without a word stay."""
    prepare(spark)
    return jaccard_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without text that an earlier one holds; those left blank by it go. Null
    ids count as the latest, and rows with one id take nothing from each other."""
    prepare(spark)
    counted = ["n_chars"] if "n_chars" in docs.columns else []
    packed, columns = pack_others(docs, "doc_id", "text", *counted)
    found = repeated_text.remove_repeats(packed)
    blank = (F.size("repeats.spans") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    found = found.where(~F.coalesce(blank, F.lit(False)))
    for name in counted:
        found = found.withColumn(name, F.length("text").cast(docs.schema[name].dataType))
    return found.select(*columns)


def sample_to_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of documents with the target shares of sources, languages and topics.
    Null sources and languages are groups of their own, and documents without a word stay."""
    prepare(spark)
    docs, columns = pack_others(docs, "doc_id", "text", "source", "lang")
    return source_mix.mix_sources(docs).where("mix.kept").select(*columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, in order; none for null and empty texts."""
    prepare(spark)
    return pieces.encode_pieces(docs, pieces.load_pieces(tokenizer_file("piece_bpe_32k.model"))).select(
        "doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", sample_to_mix),
    ("piece_tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to a new
    folder under the session's checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    out = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
