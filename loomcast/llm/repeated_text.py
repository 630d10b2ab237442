"""Removal of text that repeats across documents, exact to the byte.

Prefix-free parsing cuts texts into phrases at trigger strings that a rolling hash
picks, so equal passages are cut alike wherever they stand. Here the trigger of a
place is the string of ``TRIGGER_BYTES`` with the lowest hash within the next
``size`` bytes: every repeat that is long enough then holds a trigger in common,
and phrases stay short. The work goes over the phrases in two exchanges between
blocks of documents and buckets of triggers:

1. Blocks list their distinct triggers; buckets answer which occur elsewhere too.
   Phrases at other triggers can't repeat and drop out.
2. Blocks send the remaining phrases, each with the bytes that follow up to
   ``size`` and with its smallest document. A bucket builds the suffix array of its
   dictionary (the distinct words that end in a trigger) and that of the parse (what
   follows each trigger), and combines them into the corpus order of all its starts.
   Starts of equal strings are neighbours there, and the smallest document among them
   is compared with the phrase's own.

Both arrays are sorted only as deep as ``size`` bytes reach, since no later byte
matters. The corpus order is alphabetical among the starts that share a trigger, and
a bucket holds all of those.

A block sends each trigger and phrase once, however often it occurs, so frequent
passages don't gather in one task. Answers are bit masks in the order of sending.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomcast.llm.support import U64, RangeHasher, bucket_of, mix, shuffle_width

TRIGGER_BYTES = 20
STEP_BYTES = 1 << 18
PHRASE_STARTS = 256
ORDER_STARTS = 1 << 20
LAST = np.iinfo(np.int64).max
MESSAGE = "block int, bucket int, kind int, body binary"


class Phrases:
    """Phrases of some documents: for each the trigger, document, first start and
    number of starts. A start is a place where ``size`` bytes fit."""

    def __init__(self, texts: list[bytes], size: int):
        self.size = size
        found = [self._scan(part, owner, at) for part, owner, at in self._steps(texts, size)]
        empty = [(np.empty(0, U64), *[np.empty(0, np.int64)] * 3)]
        self.trigger, self.owner, self.start, self.count = (np.concatenate(c) for c in zip(*(found or empty)))

    @staticmethod
    def _steps(texts: list[bytes], size: int):
        """Texts joined up to a limit; a longer one in steps that overlap by ``size`` - 1."""
        batch, total = [], 0
        for i, text in enumerate(texts):
            for at in range(0, max(1, len(text) - size + 1), STEP_BYTES):
                part = text[at:at + STEP_BYTES + size - 1]
                if len(part) < size:
                    continue
                if batch and total + len(part) > STEP_BYTES:
                    yield zip(*batch)
                    batch, total = [], 0
                batch.append((part, i, at))
                total += len(part)
        if batch:
            yield zip(*batch)

    def _scan(self, parts, owners, offsets):
        data = np.frombuffer(b"".join(parts), np.uint8)
        lens = np.array([len(p) for p in parts])
        lowest = RangeHasher(data).fixed(min(TRIGGER_BYTES, self.size))
        width, reach = self.size - min(TRIGGER_BYTES, self.size) + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        begins = np.cumsum(lens) - lens
        fits = np.ones(len(lowest), dtype=bool)
        for end in (begins + lens)[:-1]:
            fits[end - self.size + 1:end] = False
        first = np.empty(len(lowest), dtype=bool)
        first[0] = True
        first[1:] = (lowest[1:] != lowest[:-1]) | ~fits[:-1]
        heads = np.flatnonzero(first & fits)
        part = np.searchsorted(begins, heads, "right") - 1
        ends = np.minimum(np.append(heads[1:], len(lowest)), (begins + lens - self.size + 1)[part])
        heads, part, count = self._bounded(heads, part, ends - heads)
        return (mix(lowest[heads]), np.asarray(owners)[part], heads - begins[part] + np.asarray(offsets)[part], count)

    @staticmethod
    def _bounded(heads, part, count):
        """Cut long phrases, which periodic text makes."""
        pieces = -(-count // PHRASE_STARTS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        heads, part, count = (np.repeat(x, pieces) for x in (heads, part, count))
        return heads + nth * PHRASE_STARTS, part, np.minimum(count - nth * PHRASE_STARTS, PHRASE_STARTS)

    def keep(self, rows: np.ndarray) -> None:
        self.trigger, self.owner, self.start, self.count = (
            x[rows] for x in (self.trigger, self.owner, self.start, self.count))

    def identities(self, texts: list[bytes]) -> np.ndarray:
        """A hash of each phrase's trigger, length and bytes, the following ones included."""
        out = np.empty(len(self.start), dtype=U64)
        cuts = np.flatnonzero(np.append(True, self.owner[1:] != self.owner[:-1])) if len(out) else []
        for lo, hi in zip(cuts, np.append(cuts[1:], len(out)).astype(int)):
            text, at = texts[self.owner[lo]], lo
            while at < hi:
                base = self.start[at]
                to = at + np.searchsorted(self.start[at:hi], base + STEP_BYTES)
                data = np.frombuffer(text, np.uint8, int(self.start[to - 1] + self.count[to - 1] - base) + self.size - 1, int(base))
                begin = self.start[at:to] - base
                out[at:to] = RangeHasher(data).ranges(begin, begin + self.count[at:to] + self.size - 1)
                at = to
        return out ^ (self.count.astype(U64) << U64(48)) ^ self.trigger


def _bucket(triggers: np.ndarray, buckets: int) -> np.ndarray:
    return ((triggers >> U64(40)) * U64(buckets) >> U64(24)).astype(np.int64)


def _messages(block: int, kind: int, items: list[tuple[int, bytes]]) -> pa.Table:
    return pa.table({"block": pa.array([block] * len(items), pa.int32()),
                     "bucket": pa.array([b for b, _ in items], pa.int32()),
                     "kind": pa.array([kind] * len(items), pa.int32()),
                     "body": pa.array([x for _, x in items], pa.binary())})


class Block:
    """The documents of one block, and its messages to the buckets."""

    def __init__(self, table: pa.Table, size: int, buckets: int):
        self.number = table["block"][0].as_py()
        self.ids = np.array([LAST if i is None else i for i in table["id"].to_pylist()], dtype=np.int64)
        self.texts = [b"" if t is None else t for t in table["data"].to_pylist()]
        self.buckets = buckets
        self.phrases = Phrases(self.texts, size)

    def triggers(self) -> pa.Table:
        """Low 40 bits of the distinct triggers by bucket, and whether two documents hold each."""
        keys, at = np.unique(self.phrases.trigger, return_inverse=True)
        owners = [np.full(len(keys), x) for x in (len(self.texts), -1)]
        np.minimum.at(owners[0], at, self.phrases.owner)
        np.maximum.at(owners[1], at, self.phrases.owner)
        many, items = owners[0] != owners[1], []
        for b, lo, hi in self._parts(keys):
            own = keys[lo:hi]
            items.append((b, np.int64(hi - lo).tobytes() + own.astype(np.uint32).tobytes()
                          + (own >> U64(32)).astype(np.uint8).tobytes() + np.packbits(many[lo:hi]).tobytes()))
        return _messages(self.number, 0, items)

    def _parts(self, keys: np.ndarray):
        cuts = np.searchsorted(_bucket(keys, self.buckets), np.arange(self.buckets + 1))
        return [(b, int(cuts[b]), int(cuts[b + 1])) for b in range(self.buckets) if cuts[b] < cuts[b + 1]]

    def drop_unshared(self, answers: dict[int, bytes]) -> None:
        keys, at = np.unique(self.phrases.trigger, return_inverse=True)
        shared = np.zeros(len(keys), dtype=bool)
        for b, lo, hi in self._parts(keys):
            shared[lo:hi] = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=hi - lo)
        self.phrases.keep(shared[at])

    def distinct(self):
        """Distinct phrases in the order of bucket and identity: where each first
        occurs, its smallest document id, and the distinct phrase of each phrase."""
        found = self.phrases
        bucket = _bucket(found.trigger, self.buckets)
        ident = found.identities(self.texts)
        order = np.lexsort((self.ids[found.owner], ident, bucket))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (ident[order][1:] != ident[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
        nth = np.empty(len(order), dtype=np.int64)
        nth[order] = np.cumsum(new) - 1
        sample = order[new]
        return sample, self.ids[found.owner[sample]], bucket[sample], nth

    def contents(self) -> pa.Table:
        sample, smallest, bucket, _ = self.distinct()
        found, items = self.phrases, []
        cuts = np.searchsorted(bucket, np.arange(self.buckets + 1))
        for b in range(self.buckets):
            rows = sample[cuts[b]:cuts[b + 1]]
            if len(rows):
                count = found.count[rows]
                body = b"".join([self.texts[o][s:s + c + found.size - 1]
                                 for o, s, c in zip(found.owner[rows].tolist(), found.start[rows].tolist(), count.tolist())])
                items.append((b, np.int64(len(rows)).tobytes() + smallest[cuts[b]:cuts[b + 1]].tobytes()
                              + count.astype(np.uint16).tobytes() + body))
        return _messages(self.number, 1, items)

    def removed(self, answers: dict[int, bytes]) -> list[np.ndarray]:
        """Spans (start, end) of repeated bytes in each document."""
        sample, smallest, bucket, nth = self.distinct()
        found = self.phrases
        begins = np.cumsum(found.count[sample]) - found.count[sample]
        earlier = np.zeros(int(found.count[sample].sum()), dtype=bool)
        cuts = np.searchsorted(bucket, np.arange(self.buckets + 1))
        edges = np.append(begins, len(earlier))[cuts]
        for b in range(self.buckets):
            if cuts[b] < cuts[b + 1]:
                earlier[edges[b]:edges[b + 1]] = np.unpackbits(
                    np.frombuffer(answers[b], np.uint8), count=int(edges[b + 1] - edges[b]))
        later = self.ids[found.owner] > smallest[nth] if len(nth) else np.empty(0, bool)
        starts = [[] for _ in self.texts]
        grams = np.repeat(np.arange(len(nth)), found.count)
        inner = np.arange(len(grams)) - np.repeat(np.cumsum(found.count) - found.count, found.count)
        hit = later[grams] | earlier[begins[nth][grams] + inner]
        owner, at = found.owner[grams[hit]], found.start[grams[hit]] + inner[hit]
        lows = np.searchsorted(owner, np.arange(len(self.texts) + 1))
        spans = []
        for i in range(len(self.texts)):
            own = at[lows[i]:lows[i + 1]]
            gap = np.flatnonzero(own[1:] > own[:-1] + found.size)
            spans.append(np.stack([own[np.append(0, gap + 1)], own[np.append(gap, len(own) - 1)] + found.size], axis=1)
                         if len(own) else np.empty((0, 2), np.int64))
        return spans


def _shared_triggers(table: pa.Table) -> pa.Table:
    """Tell each block which of its triggers another document holds as well."""
    keys, many = [], []
    for body in table["body"].to_pylist():
        n = int(np.frombuffer(body, np.int64, 1)[0])
        low, high = np.frombuffer(body, np.uint32, n, 8), np.frombuffer(body, np.uint8, n, 8 + 4 * n)
        keys.append(low.astype(U64) | high.astype(U64) << U64(32))
        many.append(np.unpackbits(np.frombuffer(body, np.uint8, -1, 8 + 5 * n), count=n))
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    shared = (np.bincount(at) + np.bincount(at, weights=np.concatenate(many)) > 1)[at]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return table.set_column(table.schema.get_field_index("body"), "body", pa.array(
        [np.packbits(x).tobytes() for x in np.split(shared, cuts)], pa.binary()))


def _cut_at_triggers(data: np.ndarray, begins: np.ndarray, count: np.ndarray, size: int):
    """Cut phrases with the bytes that follow them at each place of their trigger.

    A start belongs to the next place of the trigger at or after it. For each place
    with starts: a hash of the trigger, the number of starts, a hash of the word (from
    the first start to the end of the trigger), its length, its bytes at the right end
    of ``size`` bytes, and the bytes after the trigger. All else there is zero."""
    wide = min(TRIGGER_BYTES, size)
    rolling = RangeHasher(data)
    hashes = rolling.fixed(wide)
    edges = np.stack([begins, begins + size - wide + 1], axis=1).ravel()
    lowest = np.minimum.reduceat(np.append(hashes, hashes[-1:]), edges)[::2]
    places = np.flatnonzero(hashes == np.repeat(lowest, count + size - 1)[:len(hashes)])
    starts = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())
    place = places[np.searchsorted(places, starts)]
    heads = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    own = np.diff(np.append(heads, len(starts)))
    begin, end = starts[heads], place[heads] + wide
    length, rest = end - begin, begin + own - 1 + size - end
    blank = np.zeros(size, np.uint8)
    around = np.concatenate([blank, data, blank])
    words = np.lib.stride_tricks.sliding_window_view(around, size)[end]
    words[np.arange(size) < (size - length)[:, None]] = 0
    tail = max(1, size - wide)
    after = np.lib.stride_tricks.sliding_window_view(around, tail)[end + size]
    after[np.arange(tail) >= rest[:, None]] = 0
    return hashes[place[heads]], own, rolling.ranges(begin, end) ^ length.astype(U64), length, words, after


def _sorted_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Alphabetical order of byte rows of one width, and the sorted rows."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel())
    return order, rows[order]


def _dictionary_ranks(words: np.ndarray, length: np.ndarray, shortest: np.ndarray):
    """Suffix array of the dictionary: the rank of every suffix of each word, from the
    whole word down to its shortest suffix in use. Equal suffixes share a rank."""
    size = words.shape[1]
    count = length - shortest + 1
    first = np.cumsum(count) - count
    long = np.repeat(length + first, count) - np.arange(count.sum())
    flat = np.concatenate([words, np.zeros_like(words)], axis=1).ravel()
    at = np.repeat(np.arange(len(words)) * 2 * size, count) + size - long
    rows = np.empty((len(at), size + 2), np.uint8)
    rows[:, :size] = np.lib.stride_tricks.sliding_window_view(flat, size)[at]
    rows[:, size], rows[:, size + 1] = long >> 8, long & 255
    order, rows = _sorted_rows(rows)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.append(False, (rows[1:] != rows[:-1]).any(axis=1)))
    return first, ranks


def _parse_groups(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of the parse, as deep as a repeat reaches past a trigger: the
    position of each place in it, and for each depth the group of every position
    (neighbours with a common prefix so long)."""
    order, rows = _sorted_rows(after)
    position = np.empty(len(order), np.int64)
    position[order] = np.arange(len(order))
    differs = rows[1:] != rows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    depths = np.arange(rows.shape[1] + 1)[:, None]
    return position, np.cumsum(np.append(0, common)[None, :] < depths, axis=1, dtype=np.int32)


def _corpus_order(own, word, length, words, after) -> tuple[np.ndarray, np.ndarray]:
    """Order of all starts by the text from there on, and where in it the first
    ``size`` bytes change. The suffix of the word decides first; what follows the
    trigger decides between equal ones."""
    size = words.shape[1]
    _, sample, word = np.unique(word, return_index=True, return_inverse=True)
    shortest = length[sample]
    np.minimum.at(shortest, word, length - own + 1)
    first, ranks = _dictionary_ranks(words[sample], length[sample], shortest)
    position, groups = _parse_groups(after)
    place = np.repeat(np.arange(len(own)), own)
    inner = np.arange(len(place)) - np.repeat(np.cumsum(own) - own, own)
    key = ranks[first[word][place] + inner] << 32 | groups[size - length[place] + inner, position[place]]
    order = np.argsort(key)
    return order, np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))


def _earlier_elsewhere(table: pa.Table, size: int) -> pa.Table:
    """Tell each block at which starts of its phrases the same ``size`` bytes occur
    in a document smaller than the phrase's own smallest."""
    places, owners, ends = [], [], []
    for body in table["body"].to_pylist():
        n = int(np.frombuffer(body, np.int64, 1)[0])
        smallest, count = np.frombuffer(body, np.int64, n, 8), np.frombuffer(body, np.uint16, n, 8 + 8 * n).astype(np.int64)
        length = count + size - 1
        begins = np.cumsum(length) - length
        first = 0
        while first < n:
            to = max(first + 1, int(np.searchsorted(begins, begins[first] + STEP_BYTES)))
            data = np.frombuffer(body, np.uint8, int(length[first:to].sum()), 8 + 10 * n + int(begins[first]))
            found = _cut_at_triggers(data, begins[first:to] - begins[first], count[first:to], size)
            edges = np.cumsum(found[1]) - found[1]
            phrase = np.searchsorted(np.cumsum(count[first:to]), edges, "right")
            places.append(found)
            owners.append(smallest[first:to][phrase])
            first = to
        ends.append(int(count.sum()))
    trigger, own, word, length, words, after = (np.concatenate(x) for x in zip(*places))
    owners, offset = np.concatenate(owners), np.cumsum(own) - own
    earlier = np.empty(int(own.sum()), dtype=bool)
    order = np.argsort(trigger)
    # Equal strings share a trigger, so the order is built for some triggers at a time.
    changes = np.flatnonzero(np.append(trigger[order][1:] != trigger[order][:-1], True)) + 1
    total = np.cumsum(own[order])[changes - 1]
    cuts = changes[np.flatnonzero(np.append(total[1:] // ORDER_STARTS != total[:-1] // ORDER_STARTS, True))]
    for rows in np.split(order, cuts[:-1]):
        starts, new = _corpus_order(own[rows], word[rows], length[rows], words[rows], after[rows])
        owner = np.repeat(owners[rows], own[rows])[starts]
        lowest = np.repeat(np.minimum.reduceat(owner, new), np.diff(np.append(new, len(starts))))
        at = np.repeat(offset[rows] - np.cumsum(own[rows]) + own[rows], own[rows]) + np.arange(len(starts))
        earlier[at[starts]] = lowest < owner
    return table.set_column(table.schema.get_field_index("body"), "body", pa.array(
        [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum(ends)[:-1])], pa.binary()))


def _whole_characters(text: bytes, spans: np.ndarray) -> str:
    """What is left of a text when characters touched by a span go whole."""
    inside = lambda k: k < len(text) and text[k] & 0xC0 == 0x80
    kept, at = [], 0
    for lo, hi in spans.tolist():
        while inside(lo):
            lo -= 1
        while inside(hi):
            hi += 1
        kept.append(text[at:max(at, lo)])
        at = hi
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, size: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` plus a struct ``repeats``: ``n_bytes``, ``spans``
    (maximal removed runs of bytes, as start and end), ``kept`` (the remaining bytes) and ``kept_text``
    (the same as text, without characters of which a part was removed).

    A byte is removed when a string of ``size`` bytes that covers it also starts in
    a document with a smaller id. Matches never cross documents, repeats within one
    document stay, and strings are judged on the input. Null texts count as empty.
    Rows with equal ids never remove from each other; a null id counts as the
    largest. Equal triggers and words are told by 64-bit hashes.
    """
    width = shuffle_width(docs.sparkSession)
    blocks, buckets = 2 * width, width
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "repeats")])
    placed = docs.select(bucket_of([F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text))], blocks).alias("block"),
                         F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("data"),
                         others.alias("row")).repartition(width, "block")
    answer = lambda table, kind: {b: x for b, k, x in zip(table["bucket"].to_pylist(), table["kind"].to_pylist(),
                                                          table["body"].to_pylist()) if k == kind}

    def list_triggers(table: pa.Table) -> pa.Table:
        return Block(table, size, buckets).triggers()

    def send_phrases(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, size, buckets)
        block.drop_unshared(answer(answers, 0))
        return block.contents()

    def find_contents(table: pa.Table) -> pa.Table:
        return _earlier_elsewhere(table, size)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, size, buckets)
        block.drop_unshared(answer(answers, 0))
        spans = block.removed(answer(answers, 1))
        kept = [b"".join(t[a:b] for a, b in zip([0, *s[:, 1].tolist()], [*s[:, 0].tolist(), len(t)]))
                for t, s in zip(block.texts, spans)]
        result = pa.array([{"n_bytes": len(t), "spans": [{"start": a, "end": b} for a, b in s.tolist()], "kept": k,
                            "kept_text": _whole_characters(t, s)} for t, s, k in zip(block.texts, spans, kept)],
                          REPEATS_ARROW)
        return pa.table({"row": table["row"], "repeats": result})

    asked = placed.groupBy("block").applyInArrow(list_triggers, MESSAGE)
    shared = asked.groupBy("bucket").applyInArrow(_shared_triggers, MESSAGE)
    sent = placed.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send_phrases, MESSAGE)
    found = sent.groupBy("bucket").applyInArrow(find_contents, MESSAGE)
    schema = T.StructType([placed.schema["row"], T.StructField("repeats", REPEATS)])
    done = placed.groupBy("block").cogroup(shared.union(found).groupBy("block")).applyInArrow(cut, schema)
    return done.select(*[(F.col("repeats.kept_text").alias(c) if c == text else F.col("row").getField(c).alias(c))
                         for c in docs.columns if c != "repeats"], "repeats")


REPEATS = (T.StructType().add("n_bytes", "long")
           .add("spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
           .add("kept", "binary").add("kept_text", "string"))
REPEATS_ARROW = pa.struct([("n_bytes", pa.int64()),
                           ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                           ("kept", pa.binary()), ("kept_text", pa.string())])
