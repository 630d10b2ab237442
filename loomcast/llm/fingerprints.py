"""Document fingerprints by winnowing, in DataFrame expressions.

The hashes of all runs of ``GRAM`` words roll over the text; of every ``WINDOW``
consecutive ones the smallest is kept, the rightmost if several are equal, together
with its position. Two texts that share ``GRAM + WINDOW - 1`` words in a row, which
are 6, therefore share a fingerprint entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomcast.llm.support import shuffle_width

GRAM = 3
WINDOW = 4
# Scripts without spaces give a word per character.
WORDS = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+"
POSITIONS = (1 << 31) - 1


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words; of the whole text if it has none."""
    text = F.coalesce(text, F.lit(""))
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0)), lambda w: F.xxhash64(w))
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(words)


def rolled_grams(words: Column) -> Column:
    """For every run of ``GRAM`` words (or the one shorter run) its hash in the upper
    32 bits and its position, counted down, in the lower 31: the smallest entry is
    then the smallest hash, and among equal ones the rightmost."""
    last = F.greatest(F.size(words) - (GRAM - 1), F.lit(1))
    pack = lambda i: F.shiftleft(F.xxhash64(F.slice(words, i, GRAM)).bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(
        F.lit(POSITIONS) - i.cast("bigint"))
    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), last), pack))


def smallest_of_windows(grams: Column) -> Column:
    last = F.greatest(F.size(grams) - (WINDOW - 1), F.lit(1))
    return F.when(F.size(grams) == 0, grams).otherwise(F.array_distinct(
        F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(grams, i, WINDOW)))))


def add_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: entries (hash and position) of the text in ascending position.
    A text without words has the hash of the whole text; null and empty ones have none."""
    whole = F.array(F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF)), 31))
    steps = docs.withColumn(name, word_hashes(F.col(text)))
    steps = steps.withColumn(name, rolled_grams(F.col(name)))
    steps = steps.withColumn(name, smallest_of_windows(F.col(name)))
    return steps.withColumn(name, F.when((F.size(name) == 0) & (F.coalesce(F.length(text), F.lit(0)) > 0), whole)
                            .otherwise(F.col(name)))


def entry_hashes(entries: Column) -> Column:
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, 31)))


def positions(entries: Column) -> Column:
    """Word positions of fingerprint entries, from 1."""
    return F.transform(entries, lambda e: F.lit(POSITIONS) - e.bitwiseAND(F.lit(POSITIONS)))


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over all hashes of two fingerprints; 1 if both are empty."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def with_next_document(docs: DataFrame, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the columns that ``derive`` adds and, for these and all others, ``next_`` columns: the values of the document with the next higher doc_id,
    after the last one those of the first. Null doc_ids come first, and rows that
    repeat one are ordered by their values.

    Ids are cut into ranges that are scanned apart. The first document of each range
    also visits the range before, as the successor of its last one.
    """
    values = [c for c in docs.columns if c != "doc_id"]
    spans = 4 * shuffle_width(docs.sparkSession)
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    step = max(1, -(-((high or 0) - (low or 0) + 1) // spans))
    span = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / step), F.lit(-1)).cast("long")
    placed = docs.withColumn("_span", span)
    firsts = placed.groupBy("_span").agg(F.min("doc_id").alias("_first"))
    # One row per range of ids.
    across = Window.orderBy("_span")
    hosts = firsts.select(F.col("_span").alias("_own"), "_first", F.lag("_span").over(across).alias("_before"),
                          F.max("_span").over(Window.partitionBy()).alias("_last"))
    hosts = hosts.select("_own", "_first", F.coalesce("_before", "_last").alias("_host"))
    guests = (placed.join(F.broadcast(hosts), (F.col("_span") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("_first")))
              .select("doc_id", *values, F.col("_host").alias("_span"), F.lit(1).alias("_guest")))
    both = derive(placed.select("doc_id", *values, "_span", F.lit(0).alias("_guest")).unionByName(guests))
    order = Window.partitionBy("_span").orderBy("_guest", F.asc_nulls_first("doc_id"), *values)
    return (both.select("*", *[F.lead(v).over(order).alias(f"next_{v}")
                              for v in both.columns if v not in ("doc_id", "_span", "_guest")])
            .where("_guest = 0").drop("_guest", "_span"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited text, whose second half comes from the
    start of the next document, and tell how alike they are."""
    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(text, lambda rows: add_fingerprint(rows, "text", "entries"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = pairs.select("doc_id", size.cast("long").alias("n_chars"), "entries", "next_entries",
                          F.concat(F.left("text", size - half), F.left("next_text", half)).alias("edited"))
    found = add_fingerprint(edited, "edited", "edited_entries").select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "entries", "edited_entries", entry_hashes(F.col("entries")).alias("own"),
        entry_hashes(F.col("edited_entries")).alias("changed"), entry_hashes(F.col("next_entries")).alias("following"))
    written = lambda entries: F.array_join(F.transform(entries, lambda e: F.hex(e)), " ")
    return found.select("doc_id", "n_chars", "edited_sha256", written(F.col("entries")).alias("fingerprint"),
                        written(F.col("edited_entries")).alias("edited_fingerprint"),
                        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                        likeness(F.col("own"), F.col("following")).alias("near_next"))
