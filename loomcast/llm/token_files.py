"""Token ids of a corpus in packed shards, and reading them back.

A shard holds the ids of consecutive documents as patched frame-of-reference
blocks: each block of ``BLOCK`` ids keeps its minimum, the differences at a width
that fits a given share of them, and an exception list for the others. Indexes of
documents and block starts lead to any document without unpacking the rest. Shards
are rows of a Parquet table, so they go to whatever storage Spark writes to.
"""

from __future__ import annotations

import string
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomcast.llm.support import shuffle_width
from loomcast.session import checkpoint_root

BLOCK = 256
COVERED = 0.9
SHARD_IDS = 2_000_000
# Solved words that a worker keeps at most.
KEPT_WORDS = 500_000
LATIN_END = "\u0250"
MAGIC = b"PFORIDS1"
U64 = np.uint64


def _bit_width(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def _shifts(width: int) -> Iterator[tuple[int, int, int]]:
    for i in range(64):
        yield i, i * width // 64, i * width % 64


def pack_blocks(ids: np.ndarray, covered: float = COVERED) -> bytes:
    """Patched frame-of-reference blocks of unsigned 32-bit ids: header, index
    (minimum, width, exceptions, first payload word), payload, exceptions."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, dtype=U64)
    padded[:len(ids)] = ids
    if len(ids):
        padded[len(ids):] = ids[-1]
    values = padded.reshape(blocks, BLOCK)
    lowest = values.min(axis=1, initial=np.iinfo(np.uint32).max) if blocks else np.empty(0, U64)
    values = values - lowest[:, None]
    rank = min(BLOCK - 1, int(covered * BLOCK))
    width = _bit_width(np.partition(values, rank, axis=1)[:, rank]) if blocks else np.empty(0, np.uint8)
    over = values >> width[:, None].astype(U64) != 0
    row, place = np.nonzero(over)
    words = width.astype(np.int64) * (BLOCK // 64)
    first = np.cumsum(words) - words
    payload = np.zeros(int(words.sum()), dtype=U64)
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        if not w:
            continue
        low = np.ascontiguousarray((values[own] & U64((1 << w) - 1)).reshape(-1, 64).T)
        packed = np.zeros((w, low.shape[1]), dtype=U64)
        for i, word, shift in _shifts(w):
            packed[word] |= low[i] << U64(shift)
            if shift + w > 64:
                packed[word + 1] |= low[i] >> U64(64 - shift)
        payload[first[own][:, None] + np.arange(w * (BLOCK // 64))] = packed.T.reshape(len(own), -1)
    counts = np.bincount(row, minlength=blocks)
    return b"".join([np.array([len(ids), blocks, len(row), len(payload)], np.int64).tobytes(),
                     lowest.astype(np.uint32).tobytes(), width.tobytes(), counts.astype(np.uint16).tobytes(),
                     first.tobytes(), payload.tobytes(), place.astype(np.uint8).tobytes(),
                     (values[over]).astype(np.uint32).tobytes()])


def unpack_blocks(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of packed blocks; only their blocks are unpacked."""
    count, blocks, exceptions, words = np.frombuffer(data, np.int64, 4).tolist()
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.empty(0, np.uint32)
    at = 32
    index = []
    for kind in (np.uint32, np.uint8, np.uint16, np.int64):
        index.append(np.frombuffer(data, kind, blocks, at))
        at += blocks * np.dtype(kind).itemsize
    payload = np.frombuffer(data, U64, words, at)
    at += 8 * words
    place, value = np.frombuffer(data, np.uint8, exceptions, at), np.frombuffer(data, np.uint32, exceptions, at + exceptions)
    lo, hi = start // BLOCK, -(-stop // BLOCK)
    before = int(index[2][:lo].sum(dtype=np.int64))
    lowest, width, counts, first = (x[lo:hi] for x in index)
    values = np.zeros((hi - lo, BLOCK), dtype=U64)
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        if not w:
            continue
        packed = np.ascontiguousarray(payload[first[own][:, None] + np.arange(w * (BLOCK // 64))].reshape(-1, w).T)
        low = np.empty((64, packed.shape[1]), dtype=U64)
        for i, word, shift in _shifts(w):
            low[i] = packed[word] >> U64(shift)
            if shift + w > 64:
                low[i] |= packed[word + 1] << U64(64 - shift)
        values[own] = (low & U64((1 << w) - 1)).T.reshape(len(own), BLOCK)
    row = np.repeat(np.arange(hi - lo), counts)
    part = slice(before, before + len(row))
    values[row, place[part]] = value[part]
    return (values + lowest[:, None].astype(U64)).astype(np.uint32).ravel()[start - lo * BLOCK:stop - lo * BLOCK]


def pack_shard(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One shard: mark, document ids (with a mask of nulls), where each document's ids begin, blocks."""
    begins = np.cumsum([0] + [len(x) for x in ids]).astype(np.int64)
    return b"".join([MAGIC, np.int64(len(ids)).tobytes(), np.array([i or 0 for i in doc_ids], np.int64).tobytes(),
                     np.array([i is None for i in doc_ids], np.uint8).tobytes(), begins.tobytes(),
                     pack_blocks(np.concatenate([np.empty(0, np.uint32), *ids]))])


def read_shard(data: bytes) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(document id, position of its first id in the shard, ids) of each document."""
    if data[:8] != MAGIC:
        raise ValueError("not a shard of token ids")
    n = int(np.frombuffer(data, np.int64, 1, 8)[0])
    numbers, missing = np.frombuffer(data, np.int64, n, 16), np.frombuffer(data, np.uint8, n, 16 + 8 * n)
    begins = np.frombuffer(data, np.int64, n + 1, 16 + 9 * n)
    ids = unpack_blocks(data[24 + 17 * n:])
    for i, a, b, null in zip(numbers.tolist(), begins[:-1].tolist(), begins[1:].tolist(), missing.tolist()):
        yield (None if null else i), a, ids[a:b]


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library whose ids depend on each word alone:
    lower case, white space dropped. Words already seen are looked up."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        # How the tokenizer writes the letters of extended Latin before it merges them.
        steps = self.tokenizer.pre_tokenizer
        self.letters = {ord(c): "".join(piece for piece, _ in steps.pre_tokenize_str(c))
                        for c in map(chr, range(0x80, ord(LATIN_END))) if c.isalpha()} if steps else {}
        # Plain words can skip the rest of the tokenizer if it leaves them as they are.
        self.plain = all(self._merge(w) == self.tokenizer.encode(w, add_special_tokens=False).ids
                         for w in ("a", "plain", "words", "d\u00e9j\u00e0", "\u0142"))

    def _merge(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]

    @staticmethod
    def _split(word: str) -> tuple[str, str]:
        """A word and the punctuation after its last letter, which is a token run of its own."""
        if not word or "<|" in word:
            return word, ""
        low = word.lower()
        if word.isascii() or max(low) < LATIN_END:
            word = low
        if word[-1:].isalpha():
            return word, ""
        core = word.rstrip(string.punctuation)
        # Some letters become a letter and a mark, which joins the punctuation's run.
        last = unicodedata.normalize("NFC", core[-1:]).lower()
        return (core, word[len(core):]) if len(last) == 1 and last.isalpha() else (word, "")

    def _solve(self, words: set[str]) -> None:
        known = self.words
        split = [(w, *self._split(w)) for w in words]
        new = {p for _, core, end in split for p in (core, end) if p not in known}
        plain = {p for p in new if self.plain and p.isalpha() and max(p) < LATIN_END and p == p.lower()}
        known.update((p, array("I", self._merge(p)).tobytes()) for p in plain)
        others = list(new - plain)
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[part] = array("I", found.ids).tobytes()
        known.update((w, known[core] + known[end]) for w, core, end in split)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers."""
        out = []
        for lo in range(0, len(texts), 64):
            split = [t.replace("\n", " ").split(" ") if t else [] for t in texts[lo:lo + 64]]
            if len(self.words) > KEPT_WORDS:
                self.words.clear()
            self._solve(set().union(*split).difference(self.words))
            out.extend(b"".join(map(self.words.__getitem__, own)) for own in split)
        return out


_tokenizers: dict[int, WordTokenizer] = {}


def write_token_shards(docs: DataFrame, definition: str, path: str, end_id: int = 1) -> None:
    """Encode ``text`` of all documents in ascending doc_id order, each followed by
    ``end_id``, and write the shards to a new folder.

    ``definition`` is the JSON text of the tokenizer. Columns: ``part`` and ``piece``
    give the order, ``n_ids`` the ids held, ``shard`` the content. Null and empty
    texts hold the end id alone; null doc_ids come first; rows that repeat a doc_id
    are ordered by text.
    """
    end = np.uint32(end_id).tobytes()
    key = zlib.crc32(definition.encode())

    def run(batches):
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition)
        part, piece, held = TaskContext.get().partitionId(), 0, 0
        numbers, ids = [], []

        def row():
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "piece": pa.array([piece], pa.int32()),
                                               "n_ids": [held], "shard": [pack_shard(numbers, ids)]})
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for number, found in zip(batch.column("doc_id").to_pylist(), _tokenizers[key].encode(texts)):
                numbers.append(number)
                ids.append(np.frombuffer(found + end, np.uint32))
                held += len(ids[-1])
                if held >= SHARD_IDS:
                    yield row()
                    piece, held, numbers, ids = piece + 1, 0, [], []
        if ids:
            yield row()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(shuffle_width(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "part int, piece int, n_ids long, shard binary").write.parquet(path))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """One row per document from written shards: doc_id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers)."""
    def run(batches):
        for batch in batches:
            for before, data in zip(batch.column("before").to_pylist(), batch.column("shard")):
                rows = [(i, before + a, len(x), zlib.crc32(x.astype("<u4").tobytes())) for i, a, x in read_shard(data.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per shard, without its content.
    earlier = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "piece", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return shards.join(F.broadcast(starts), ["part", "piece"]).select("before", "shard").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, definition: str, end_id: int = 1) -> DataFrame:
    """Write the documents' token shards under the session's checkpoint folder and
    read them back."""
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4().hex}"
    write_token_shards(docs, definition, path, end_id)
    return read_token_shards(spark.read.parquet(path))
