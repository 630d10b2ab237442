"""Helpers shared by the corpus operators: session limits, hashing of words and
byte ranges with numpy, and connected components of an edge table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomcast.session import configure

PIECE_BYTES = 1 << 20
U64 = np.uint64


def prepare(spark: SparkSession) -> SparkSession:
    """Library settings plus small Arrow batches, so that a batch of long documents
    stays within a Python worker's memory, and a lower measured size up to which a
    join side is broadcast: hashed by a long key it takes many times its shuffled size."""
    configure(spark)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "4MB")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return spark


def shuffle_width(spark: SparkSession) -> int:
    """Partitions of a shuffle, which a deployment sizes to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_computed(docs: DataFrame, name: str, kind: T.DataType,
                 compute: Callable[[Callable[[str], pa.Array]], pa.Array]) -> DataFrame:
    """All columns of ``docs`` plus ``name`` (which replaces a column so named),
    computed batch by batch where the rows lie. ``compute`` gets a function that
    returns a column of the batch."""
    def run(batches):
        for batch in batches:
            row = batch.column(0)
            yield pa.RecordBatch.from_arrays(
                [row, compute(lambda column: pc.struct_field(row, column))], names=["row", name])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    schema = T.StructType([packed.schema["row"], T.StructField(name, kind)])
    done = packed.mapInArrow(run, schema)
    return done.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != name], name)


def pack_others(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The columns ``used`` beside one struct ``others`` of all further columns, whose
    names then can't clash; and expressions that restore the columns in order."""
    others = [c for c in docs.columns if c not in used]
    packed = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
    return docs.select(*used, packed.alias("others")), [
        F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns]


def bucket_of(columns: Sequence[str | Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (finalizer of splitmix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
RADIX = 0xD1342543DE82EF95
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        size = max(size, 1 << 16)
        for name, base in (("up", RADIX), ("down", pow(RADIX, -1, 1 << 64))):
            steps = np.full(size, base, dtype=U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class RangeHasher:
    """Polynomial hashes of any byte ranges of one buffer, in constant time each."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_table(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=self.sums[1:])

    def fixed(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` bytes, by start."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.empty(0, U64)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


IS_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut a long text at spaces, so that no step holds more than a piece."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        end = data.rfind(b" ", at + 1, at + PIECE_BYTES)
        end = end if end > at else at + PIECE_BYTES
        yield data[at:end]
        at = end
    yield data[at:]


def word_steps(texts: Sequence[str | None], is_word: np.ndarray = IS_WORD) -> Iterator[tuple]:
    """The words of lower-cased texts in steps of bounded size: (bytes, word starts,
    word ends, text of each word)."""
    batch: list[tuple[int, bytes]] = []
    size = 0

    def step() -> tuple:
        data = np.frombuffer(b" ".join([b"", *(p for _, p in batch), b""]), dtype=np.uint8)
        word = is_word[data]
        edge = np.flatnonzero(word[1:] != word[:-1]) + 1
        starts = edge[::2]
        begins = np.cumsum([1] + [len(p) + 1 for _, p in batch])
        owner = np.repeat([i for i, _ in batch], np.diff(np.searchsorted(starts, begins)))
        return data, starts, edge[1::2], owner

    for i, text in enumerate(texts):
        for piece in _pieces(text.lower().encode("utf-8", "replace")) if text else ():
            if batch and size + len(piece) > PIECE_BYTES // 4:
                yield step()
                batch, size = [], 0
            batch.append((i, piece))
            size += len(piece) + 1
    if batch:
        yield step()


def hash_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of each text, and where each text's
    words begin (one entry more than texts). Words are runs of ASCII letters and
    digits and of all characters beyond ASCII."""
    hashes, counts = [np.empty(0, U64)], np.zeros(len(texts) + 1, dtype=np.int64)
    for data, starts, ends, owner in word_steps(texts):
        hashes.append(RangeHasher(data).ranges(starts, ends))
        counts[1:] += np.bincount(owner, minlength=len(texts))
    return np.concatenate(hashes), np.cumsum(counts)


def signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def spread_labels(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each row of a symmetric link matrix."""
    n = len(linked)
    labels = np.arange(n)
    while True:
        reach = np.where(linked, labels[None, :], n).min(axis=1, initial=n)
        new = np.minimum(labels, reach)
        new = np.minimum(new, new[new])
        if (new == labels).all():
            return labels
        labels = new


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an edge table: (node, component) for every node on
    an edge, ``component`` being its smallest node.

    Alternates the large-star and small-star rewrites, which pull each node to the
    smallest node near it, until the edges stop changing. Every round is
    checkpointed; a hub's edges are only joined with one row per node.
    """
    def signature(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    pairs = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    last = signature(pairs)
    while last[0]:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct().checkpoint())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        pairs, now = small, signature(small)
        if now == last:
            break
        last = now
    roots = pairs.select("v").distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("v", "v"))
