"""Near-duplicate join of documents by the Jaccard similarity of word shingles.

Candidates come from a chosen-path search: every set of shingles is summarised by
minimum hashes, which are a uniform sample of its shingles; a bucket of sets is
split by the sampled shingles that its members share, again and again, until
buckets are small (or no longer shrink, because their members really are alike).
Members of a final bucket are compared by brute force. Independent runs repeat the
search until a pair at the threshold is found with the target probability.

Candidates only decide which sets are compared exactly: within each connected
group of candidates all shingle sets are compared, so links and counts are exact.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.llm.support import (U64, bucket_of, components, hash_words, mix, shuffle_width, signed,
                                  spread_labels)

SHINGLE_WORDS = 5
HASHES = 128
CHILDREN = 3
BUCKET = 256
MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=U64)) | U64(1)


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct hashes of every run of ``size`` words of each text, ascending. A
    shorter text is one shingle; a text without words has none."""
    words, begins = hash_words(texts)
    sets = []
    for lo, hi in zip(begins[:-1], begins[1:]):
        own = words[lo:hi]
        width = min(size, len(own))
        if not width:
            sets.append(own)
            continue
        rolled = np.zeros(len(own) - width + 1, dtype=U64)
        for k in range(width):
            rolled = rolled * U64(0x9E3779B97F4A7C15) + own[k:k + len(rolled)]
        sets.append(np.unique(mix(rolled)))
    return sets


def minimum_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``HASHES`` 32-bit minima for each set that isn't empty."""
    rows = np.empty((len(sets), HASHES), dtype=np.uint32)
    for row, own in enumerate(sets):
        for lo in range(0, len(own), 4096):
            part = own[lo:lo + 4096]
            for k in range(0, HASHES, 16):
                low = ((part[None, :] * MULTIPLIERS[k:k + 16, None]) >> U64(32)).min(axis=1)
                rows[row, k:k + 16] = np.minimum(rows[row, k:k + 16], low) if lo else low
    return rows


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a path to any depth
    with probability ``recall``."""
    lost = 0.0
    for _ in range(100):
        lost = (1 - similarity + similarity * lost) ** CHILDREN
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost)))


def _children(paths: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Paths below each path: the path itself picks which sampled shingles split it."""
    out = np.empty((len(paths), CHILDREN), dtype=U64)
    for k in range(CHILDREN):
        pick = mix(paths ^ MULTIPLIERS[k])
        shared = minima[np.arange(len(paths)), (pick % U64(HASHES)).astype(np.int64)]
        out[:, k] = mix(pick ^ (shared.astype(U64) + U64(1)) * U64(0xD6E8FEB86659FD93))
    return out


def _summaries(docs: DataFrame, runs: int) -> DataFrame:
    """(doc_id, set_id, minima, paths) of each document; set_id is null without words."""
    def run(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist())
            full = [s for s in sets if len(s)]
            minima = minimum_hashes(full)
            paths = np.concatenate([_children(np.full(len(full), mix(np.array([r + 1], U64))[0]), minima)
                                    for r in range(runs)], axis=1)
            made = iter(zip(minima, paths))
            ids, lows, firsts = [], [], []
            for s in sets:
                low, path = next(made) if len(s) else (None, None)
                ids.append(set_id(s) if len(s) else None)
                lows.append(None if low is None else low.tobytes())
                firsts.append(None if path is None else signed(path).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(lows, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64()))], names=["doc_id", "set_id", "minima", "paths"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, set_id long, minima binary, paths array<long>")


def set_id(shingles: np.ndarray) -> int:
    return int(signed(mix(np.array([mix(shingles).sum(dtype=U64) + U64(len(shingles))], U64)))[0])


def _tiled(members: DataFrame, group: str, size: str) -> DataFrame:
    """Split each group into tiles of about ``BUCKET`` members and send a member to
    every pair of tiles that holds its own: (…, tile, first, second)."""
    tiles = F.ceil(F.col(size) / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit(7)), tiles).cast("int")
    return (members.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
            .drop("other", size))


def _grouped(table: pa.Table, group: str) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows of each (group, first, second), and the tile of every row."""
    keys = [table[c].to_numpy() for c in (group, "first", "second")]
    order = np.lexsort(keys)
    changed = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return np.split(order, np.flatnonzero(changed) + 1), table["tile"].to_numpy()


def _candidate_links(sets: DataFrame, similarity: float, width: int) -> DataFrame:
    """Links (a, b) that connect all sets whose sampled shingles agree about as
    often as the threshold asks."""
    # Four standard errors of the agreement below the threshold: one pair in 30,000 is lost.
    enough = similarity - 4 * math.sqrt(similarity * (1 - similarity) / HASHES)

    def compare(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        minima = np.frombuffer(b"".join(table["minima"].to_pylist()), np.uint32).reshape(-1, HASHES)
        a, b = [], []
        for rows in _grouped(table, "path")[0]:
            if len(rows) < 2:
                continue
            own = minima[rows]
            agree = np.zeros((len(rows), len(rows)), dtype=np.uint8)
            for k in range(HASHES):
                agree += own[:, None, k] == own[None, :, k]
            root = spread_labels(agree >= enough * HASHES)
            moved = root != np.arange(len(rows))
            a.append(ids[rows[moved]])
            b.append(ids[rows[root[moved]]])
        join = lambda x: pa.array(np.concatenate(x) if x else np.empty(0, np.int64))
        return pa.table({"a": join(a), "b": join(b)})

    def split(batches):
        for batch in batches:
            minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint32).reshape(-1, HASHES)
            below = _children(batch.column("path").to_numpy().view(U64), minima)
            again = [np.repeat(batch.column(c).to_numpy(), CHILDREN) for c in ("set_id", "path", "size")]
            yield pa.RecordBatch.from_arrays([pa.array(signed(below.ravel())), *map(pa.array, again)],
                                             names=["path", "set_id", "parent", "parent_size"])

    def linked(members: DataFrame) -> DataFrame:
        return (_tiled(members, "path", "size").join(minima, "set_id")
                .withColumn("bucket", bucket_of(["path", "first", "second"], 8 * width))
                .groupBy("bucket").applyInArrow(compare, "a long, b long"))

    minima = sets.select("set_id", "minima")
    paths = sets.select(F.explode("paths").alias("path"), "set_id")
    links = []
    while True:
        sizes = paths.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = paths.join(sizes, "path").checkpoint()
        links.append(linked(shared.where(F.col("size") <= BUCKET)))
        wide = shared.where(F.col("size") > BUCKET)
        if wide.isEmpty():
            return reduce(DataFrame.union, links)
        below = wide.join(minima, "set_id").mapInArrow(
            split, "path long, set_id long, parent long, parent_size long").checkpoint()
        # A bucket that keeps over half its members together holds sets that are alike:
        # splitting it further only repeats it.
        alike = (below.groupBy("path", "parent", "parent_size").agg(F.count(F.lit(1)).alias("n"))
                 .where("2 * n > parent_size").select("parent").distinct().checkpoint())
        links.append(linked(wide.join(alike, F.col("path") == F.col("parent"), "left_semi")))
        paths = below.join(alike, "parent", "left_anti").select("path", "set_id")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared elements of every two sets."""
    n = len(sets)
    values, at, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    common = np.cumsum(seen > 1) - 1
    keep = seen[at] > 1
    order = np.argsort(common[at[keep]], kind="stable")
    column, owner = common[at[keep]][order], owner[keep][order]
    shared = np.zeros((n, n), dtype=np.float32)
    step = max(64, 2_000_000 // n)
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [lo, lo + step])
        part = np.zeros((n, int(column[b - 1]) - lo + 1), dtype=np.float32)
        part[owner[a:b], column[a:b] - lo] = 1
        shared += part @ part.T
    return shared.astype(np.int64)


def _exact_links(docs: DataFrame, groups: DataFrame, similarity: float, width: int) -> DataFrame:
    """(set_id, links, root) for every pair of tiles of each candidate group: how
    many documents the set is linked with, and the smallest set it reaches there."""
    per_mille = round(similarity * 1000)

    def shingles(batches):
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist())
            same = np.array([len(s) > 0 and set_id(s) == i
                             for s, i in zip(sets, batch.column("set_id").to_pylist())], dtype=bool)
            made = pa.array([s.tobytes() for s in sets], pa.binary())
            names = ["set_id", "component", "size", "copies"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), made],
                                             names=[*names, "shingles"]).filter(pa.array(same))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["set_id"].to_numpy(), table["copies"].to_numpy()
        data = table["shingles"]
        groups, tile = _grouped(table, "component")
        out = []
        for rows in groups:
            rows = rows[np.unique(ids[rows], return_index=True)[1]]
            if len(rows) < 2:
                continue
            sets = [np.frombuffer(data[int(r)].as_py(), U64) for r in rows]
            size = np.array([len(s) for s in sets])
            both = overlaps(sets)
            linked = both * 1000 >= per_mille * (size[:, None] + size[None, :] - both)
            np.fill_diagonal(linked, False)
            if len(np.unique(tile[rows])) > 1:
                linked &= tile[rows][:, None] != tile[rows][None, :]
            elif table["first"][int(rows[0])].as_py() != table["second"][int(rows[0])].as_py():
                continue
            out.append((ids[rows], linked @ copies[rows], ids[rows[spread_labels(linked)]]))
        cols = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("set_id", "links", "root"), map(pa.array, cols))))

    members = (docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
               .join(groups, F.col("doc").eqNullSafe(F.col("sample_doc")))
               .select("set_id", "component", "size", "copies", "text")
               .mapInArrow(shingles, "set_id long, component long, size long, copies long, shingles binary"))
    return (_tiled(members, "component", "size")
            .withColumn("bucket", bucket_of(["component", "first", "second"], 8 * width))
            .groupBy("bucket").applyInArrow(compare, "set_id long, links long, root long"))


def join_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link documents whose sets of five-word shingles have at least this Jaccard
    similarity: (doc_id, set_id, class_id, n_links), one row per row of ``docs``.

    ``class_id`` is the smallest doc_id that links lead to, the own one included;
    ``n_links`` counts the other documents linked directly, copies among them.
    Documents with equal sets share a 64-bit ``set_id`` and are compared once. A
    text without words (null or empty too) links with nothing. In a large group of
    texts that differ a little, all pairs of tiles are compared, which takes time
    with the square of the group's different texts but never meets in one task.
    """
    width = shuffle_width(docs.sparkSession)
    summary = _summaries(docs, runs_needed(similarity, recall)).checkpoint()
    sets = (summary.where("set_id is not null").groupBy("set_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("sample_doc"),
                 F.first("minima").alias("minima"), F.first("paths").alias("paths")).checkpoint())
    grouped = components(_candidate_links(sets, similarity, width), "a", "b")
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    groups = (grouped.join(sizes, "component").withColumnRenamed("node", "set_id")
              .join(sets.select("set_id", "copies", "sample_doc"), "set_id").checkpoint())
    exact = _exact_links(docs, groups, similarity, width).checkpoint()
    joined = components(exact.where("set_id <> root"), "set_id", "root")
    links = exact.groupBy("set_id").agg(F.sum("links").alias("links"))
    labelled = (sets.select("set_id", "copies", "sample_doc").join(links, "set_id", "left")
                .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    classes = labelled.groupBy("component").agg(F.min("sample_doc").alias("class_id"))
    labelled = labelled.join(classes, "component").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint()
    return (summary.select("doc_id", "set_id").join(labelled, "set_id", "left")
            .select("doc_id", "set_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each class, the
    one with the smallest doc_id. Rows that repeat a doc_id stay or go together, and rows
    with a null doc_id stay."""
    classes = join_similar(docs, similarity)
    dropped = classes.where("doc_id <> class_id").select("doc_id").distinct().checkpoint()
    return docs.join(dropped, "doc_id", "left_anti")
