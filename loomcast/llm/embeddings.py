"""Near-duplicate vectors through an inverted multi-index.

Vectors are scaled to length 1 and cut into halves, each with its own codebook; a
vector lies in the cell of its two nearest centroids. A search visits cells from
the nearest outwards (the multi-sequence order of both halves' distances) until no
further cell can hold a vector within reach, so every pair at the threshold is
found. Vectors travel in large blocks and cells are visited inside the task that holds
two blocks, so what is shuffled doesn't grow with the cells in reach.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from loomcast.llm.support import bucket_of, components, shuffle_width

SAMPLE_VECTORS = 10_000
VECTORS_PER_CELL = 2_000
BLOCK_BYTES = 32 << 20
TILE = 2_048
# Links between components that a task holds before it merges them.
MERGED_LINKS = 2_000_000


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means from a fixed start; empty clusters keep their centroid."""
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = squared_distances(points, centroids).argmin(axis=1)
        for k in range(len(centroids)):
            if (near == k).any():
                centroids[k] = points[near == k].mean(axis=0)
    return np.unique(centroids, axis=0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(axis=1), 0)


def nearest_and_bounds(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each half vector, and how far it is from each centroid's
    region at least (its distance from the plane between the two centroids)."""
    squared = squared_distances(points, centroids)
    near = squared.argmin(axis=1)
    apart = np.sqrt(squared_distances(centroids, centroids))[near]
    apart[np.arange(len(points)), near] = 1
    bound = (squared - squared[np.arange(len(points)), near][:, None]) / (2 * np.maximum(apart, 1e-12))
    return near, np.maximum(bound - 1e-9, 0)


def visited_cells(first: np.ndarray, second: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, second) of all cells whose bounds lie within reach, in
    multi-sequence order: both halves' centroids sorted by distance, a frontier moves through the grid."""
    orders = [np.argsort(b, axis=1, kind="stable") for b in (first, second)]
    a, b = (np.take_along_axis(x, o, axis=1) ** 2 for x, o in zip((first, second), orders))
    out = []
    for i in range(a.shape[1]):
        count = (b <= (reach ** 2 - a[:, i])[:, None]).sum(axis=1)
        if not count.any():
            break
        row = np.repeat(np.arange(len(a)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        out.append((row, orders[0][row, i], orders[1][row, inner]))
    return tuple(np.concatenate(x) for x in zip(*out))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the places ``a`` and ``b`` that are linked one by one a common label, which is
    the lowest place of all that links lead to. Changes ``labels`` in place."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(labels, further := labels[labels]):
            labels[:] = further


def link_blocks(values: np.ndarray, second: np.ndarray, within: bool, books: list[np.ndarray] | None,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector and the place of one vector that stands for its component.

    Vectors of the first block search the cells of the second one, or those of their own
    block if ``within``. Products are taken in single precision; pairs too near the
    threshold for it are decided in double precision.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", values, values, dtype=np.float64))
    units = np.empty(values.shape, np.float32)
    np.divide(values, norms[:, None], out=units, casting="same_kind")
    half = values.shape[1] // 2
    # Distance of two unit vectors at the threshold, with room for rounding.
    reach = math.sqrt(2 - 2 * similarity) + 1e-6
    slack = (values.shape[1] + 8) * 2.0 ** -23

    def bounds(part: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [nearest_and_bounds(x.astype(np.float64), c) for x, c in zip((part[:, :half], part[:, half:]), books)]

    cell = np.zeros(len(units), np.int64)
    for lo in range(0, len(units), TILE) if books else ():
        (first, _), (last, _) = bounds(units[lo:lo + TILE])
        cell[lo:lo + TILE] = first * len(books[1]) + last
    order = np.lexsort((cell, second))
    units, cell = units[order], cell[order]
    split = len(order) if within else int((~second).sum())
    home = 0 if within else split
    begins = home + np.searchsorted(cell[home:], np.arange(len(books[0]) * len(books[1]) + 1 if books else 2))
    counts, labels = np.zeros(len(order), np.int64), np.arange(len(order))
    waiting, held = [], 0

    def certain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = (values[order[i]] / norms[order[i]][:, None] for i in (a, b))
        return np.einsum("ij,ij->i", x, y, dtype=np.float64) >= similarity

    for at in range(0, split, TILE):
        asks = units[at:min(at + TILE, split)]
        if books:
            (_, low_a), (_, low_b) = bounds(asks)
            row, first, last = visited_cells(low_a, low_b, reach)
            visited = first * len(books[1]) + last
        else:
            row, visited = np.arange(len(asks)), np.zeros(len(asks), np.int64)
        by_cell = np.lexsort((row, visited))
        row, visited = row[by_cell], visited[by_cell]
        cuts = np.flatnonzero(np.diff(visited)) + 1
        for own, c in zip(np.split(row, cuts), visited[np.concatenate([[0], cuts])]):
            # Within one block each pair is met once, from its earlier place.
            start = max(begins[c], at + own[0] + 1) if within else begins[c]
            for lo in range(start, begins[c + 1], TILE):
                hi = min(lo + TILE, begins[c + 1])
                product = (asks[own] @ units[lo:hi].T).ravel()
                near = np.flatnonzero(product >= similarity - slack)
                if not len(near):
                    continue
                a, b = at + own[near // (hi - lo)], lo + near % (hi - lo)
                linked = (a < b) if within else np.ones(len(a), bool)
                close = np.flatnonzero(linked & (product[near] < similarity + slack))
                for i in range(0, len(close), TILE):
                    linked[close[i:i + TILE]] = certain(a[close[i:i + TILE]], b[close[i:i + TILE]])
                a, b = a[linked], b[linked]
                counts[at:at + len(asks)] += np.bincount(a - at, minlength=len(asks))
                counts[lo:hi] += np.bincount(b - lo, minlength=hi - lo)
                apart = labels[a] != labels[b]
                waiting.append((a[apart], b[apart]))
                held += int(apart.sum())
                if held > MERGED_LINKS:
                    merge_labels(labels, *map(np.concatenate, zip(*waiting)))
                    waiting, held = [], 0
    if held:
        merge_labels(labels, *map(np.concatenate, zip(*waiting)))
    links, roots = np.empty_like(counts), np.empty_like(labels)
    links[order], roots[order] = counts, order[labels]
    return links, roots


def deal_blocks(sound: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each vector once for every two blocks (``low`` <= ``high``) that are compared with
    its own among them; ``second`` tells that it is of the higher one. Vectors of equal
    label and length form one block until they exceed ``BLOCK_BYTES``. ``sizes`` has the bytes of
    each ``part`` and ``length``."""
    # Only groups of several blocks are listed, so the list stays short.
    split = sizes.select("part", "length", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks")).where("blocks > 1")
    return (sound.join(F.broadcast(split), ["part", "length"], "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("vec_id", F.lit(3)), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("vec_id", "part", "length", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    (F.col("own") > F.col("other")).alias("second"), (F.col("blocks") > 1).alias("large"), "embedding"))


def link_vectors(rows: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``similarity``: (vec_id,
    n_links, component_id, kept), one row per vec_id.

    ``component_id`` is the smallest vec_id that links lead to and ``kept`` tells
    whether it is the own one. Vectors that are null or zero or hold null or
    non-finite values, those without a label and those without a vec_id link with
    nothing. Vectors of different length never link. Of rows that repeat a vec_id
    the smallest (label, vector) counts. Codebooks are fitted on at most
    ``SAMPLE_VECTORS`` vectors; every vector is indexed and searched.
    """
    spark = rows.sparkSession
    # Single precision values travel as they are.
    single = isinstance(rows.schema["embedding"].dataType.elementType, FloatType)
    named = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                        F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    part, width = F.xxhash64("label").alias("part"), F.size("embedding").alias("length")
    sizes = (named.where("vec_id is not null and label is not null and embedding is not null").groupBy(part, width)
             .agg(F.count(F.lit(1)).alias("n")).select("part", "length", (F.col("n") * F.col("length") * (4 if single else 8)).alias("bytes")))
    # Null if a value is null; not finite if a value isn't.
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = F.col("label").isNotNull() & (square > 0) & (square < float("inf"))
    sound = (named.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own"))
             .select("vec_id", "own.*").where(usable)
             .select("vec_id", part, width, "embedding"))
    sample = [np.array(r[0], np.float64) for r in named.where(usable & F.col("vec_id").isNotNull())
              .orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").collect()]
    ids = named.select("vec_id").distinct()
    if not sample:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    lengths, seen = np.unique([len(v) for v in sample], return_counts=True)
    length = int(lengths[seen.argmax()])
    points = np.array([v / np.linalg.norm(v) for v in sample if len(v) == length])
    half = length // 2
    size = max(2, math.ceil(math.sqrt(rows.count() / VECTORS_PER_CELL)))
    books = [fit_codebook(points[:, :half], size), fit_codebook(points[:, half:], size)]

    def compare(table: pa.Table) -> pa.Table:
        keys = [table[c].to_numpy() for c in ("part", "length", "low", "high")]
        numbers, second, vectors = table["vec_id"].to_numpy(), table["second"].to_numpy(), table["embedding"].combine_chunks()
        order = np.lexsort(keys)
        cuts = np.flatnonzero(np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)) + 1
        out = []
        for own in np.split(order, cuts):
            if len(own) < 2:
                continue
            values = vectors.take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
            # Codebooks hold the usual length; vectors of another one lie in a single cell.
            links, roots = link_blocks(values, second[own], keys[2][own[0]] == keys[3][own[0]],
                                       books if values.shape[1] == length else None, similarity)
            hit = links > 0
            out.append((numbers[own][hit], links[hit], numbers[own][roots[hit]]))
        cols = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("vec_id", "links", "root"), map(pa.array, cols))))

    # Two large blocks fill a group; small ones share groups.
    bucket = F.when(F.col("large"), F.xxhash64("part", "length", "low", "high")).otherwise(
        bucket_of(["part", "length"], 8 * shuffle_width(spark)).cast("long"))
    links = (deal_blocks(sound, sizes).withColumn("bucket", bucket).drop("large").groupBy("bucket")
             .applyInArrow(compare, "vec_id long, links long, root long").checkpoint())
    joined = components(links.where("vec_id <> root"), "vec_id", "root").withColumnRenamed("node", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(joined, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
