"""Dropping lines that many documents share, such as menus, notices and footers.

Lines are compared by key: stripped of white space at both ends, with ASCII letters in
lower case. Keys are hashed, counted by distinct document, and a key that reaches the
threshold keeps its lines only in the last document that holds it. Only hashes are
shuffled for that; each text moves once, to be reassembled from the lines that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomcast.llm.support import pack_others

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3
# A key in more than one of this many key occurrences is hot: there are at most as many.
HOT_PARTS = 20_000


def lines_of(text: Column) -> Column:
    """Lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    line = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def repeated_keys(lines: DataFrame, min_docs: int) -> DataFrame:
    """Keys (h1, h2) of at least ``min_docs`` documents, with that number and the last
    document. Counted by key and document first, so that a common key is spread."""
    once = lines.groupBy("h1", "h2", "doc_id").agg(F.count(F.lit(1)).alias("times"))
    return (once.groupBy("h1", "h2")
            .agg(F.count("doc_id").alias("docs"), F.max("doc_id").alias("last"), F.sum("times").alias("times"))
            .where(F.col("docs") >= min_docs))


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All columns of ``docs`` plus a struct ``lines`` (which replaces a column so named):
    ``n_lines``, ``n_dropped`` and ``kept``, the text that remains.

    A key of at least ``min_chars`` characters found in at least ``min_docs`` documents
    loses all its lines except those in the greatest ``doc_id`` that holds it. Rows with
    one id count as one document; rows without an id don't count, but lose such lines.
    Null and empty texts are one empty line, which always stays.
    """
    docs, columns = pack_others(docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "lines"]), "doc_id", "text")
    # Rows with one id may differ in their text, so a text's hash is part of its row's name.
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    key = line_key(F.col("line"))
    lines = (named.select("doc_id", "digest", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
             .select("doc_id", "digest", "at", key.alias("key")).where(F.char_length("key") >= min_chars)
             .select("doc_id", "digest", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    found = repeated_keys(lines, min_docs).checkpoint()
    total = found.agg(F.sum("times")).first()[0] or 0
    hot = found.where(F.col("times") > total / HOT_PARTS)
    hot = F.broadcast(hot.select("h1", "h2", F.col("last").alias("hot_last"), F.lit(True).alias("hot")))
    rest = found.where(F.col("times") <= total / HOT_PARTS).select(
        F.col("h1").alias("k1"), F.col("h2").alias("k2"), "last", F.lit(True).alias("common"))
    # Lines of hot keys are settled by the broadcast and then spread by their place.
    marked = lines.join(hot, ["h1", "h2"], "left").withColumn(
        "k1", F.when(F.col("hot"), F.xxhash64("doc_id", "at")).otherwise(F.col("h1"))).withColumn(
        "k2", F.when(F.col("hot"), F.lit(0)).otherwise(F.col("h2")))
    last = F.coalesce("hot_last", "last")
    dropped = (marked.join(rest, ["k1", "k2"], "left")
               .where((F.col("hot") | F.col("common")) & ~F.col("doc_id").eqNullSafe(last))
               .groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("at")).alias("gone"))
               .select(F.col("doc_id").alias("id"), F.col("digest").alias("of"), "gone"))
    joined = docs.withColumn("digest", F.xxhash64("text")).join(
        dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")
    split = joined.select("doc_id", "text", "others", "gone", lines_of(F.col("text")).alias("parts"))
    return split.select(*columns, kept_lines(F.col("text"), F.col("parts"), F.col("gone")).alias("lines"))


def kept_lines(text: Column, lines: Column, gone: Column) -> Column:
    """Struct of a text without the lines at the ascending places ``gone`` (or null)."""
    # Joins the stretches between dropped lines, so that the work grows with the lines alone.
    stretches = F.zip_with(F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(lines))),
                           lambda before, after: F.slice(lines, before + 2, after - before - 1))
    untouched = gone.isNull()
    return F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        F.when(untouched, 0).otherwise(F.size(gone)).cast("long").alias("n_dropped"),
        F.when(untouched, F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n")).alias("kept"))
