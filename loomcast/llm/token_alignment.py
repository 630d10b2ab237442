"""Aligning the tokens of two tokenizers over the bytes of the same text.

Both token sequences cover the text's bytes. Places where a token of each ends cut
them into groups, and tokens whose byte ranges overlap are linked. The work is a
monoid of fragments: a byte range yields an open prefix (tokens up to the first common
end), closed groups, and an open suffix. Joining two fragments only aligns the open
tokens between them, so the ranges of a very long text are tokenised by different tasks
and composed in a tree, in whatever nesting.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loomcast.llm.support import add_computed, shuffle_width
from loomcast.session import checkpoint_root

# Texts above this many characters are tokenised in ranges of about that size.
RANGE_CHARS = 1 << 16
# Fragments composed at once in a step of the tree.
FAN = 8
# Bytes of text aligned at once, and tokenised words that a worker remembers.
STEP_CHARS = 1 << 19
KEPT_WORDS, KEPT_TOKENS = 200_000, 2_000_000
# The most widespread linked pairs, up to this many, are counted from memory in every
# task (20 bytes each); all others through a join.
PAIRS_IN_MEMORY = 2_000_000

PLAIN_CUT = re.compile(r"(?<=\S)(?= )")
SPACE_AFTER_BLANK = re.compile(r"\s ")
BLANK_AFTER_TEXT, SPACE_AFTER_TEXT = re.compile(r"(?<=\S)\s"), re.compile(r"(?<=\S) ")

ALIGNMENT = ("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")
TOKENS = "a array<int>, a_ends array<long>, b array<int>, b_ends array<long>"
FRAGMENT = (f"row long, doc_id {{id}}, seq int, right boolean, closed boolean, head struct<{TOKENS}>, "
            f"tail struct<{TOKENS}>, {ALIGNMENT}")


class Tokens(NamedTuple):
    """Ids of both tokenizers and the byte offsets where the tokens end."""
    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def between(self, low: int, high: float) -> Tokens:
        """Tokens that end after ``low`` and up to ``high``."""
        a, b = ((ends > low) & (ends <= high) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(self, other)))


NO_TOKENS = Tokens(*(np.empty(0, np.int64) for _ in range(4)))


class Groups(NamedTuple):
    """What closed groups add up to; ``groups`` ends each group with a semicolon."""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: str = ""
    pairs: np.ndarray = np.empty(0, np.int64)
    times: np.ndarray = np.empty(0, np.int64)

    def then(self, other: Groups) -> Groups:
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(place, np.concatenate([self.times, other.times]), len(pairs)).astype(np.int64)
        return Groups(*(x + y for x, y in zip(self[:5], other[:5])), pairs, times)


class Fragment(NamedTuple):
    """Alignment of a byte range. Without a known common end (``closed`` is false) all
    tokens are in ``tail``."""
    right: bool
    closed: bool
    head: Tokens
    groups: Groups
    tail: Tokens


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the ranges that begin at ``starts`` and hold ``counts`` places."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def both_ends(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All places where a token ends, and those where one of each tokenizer does."""
    ends = np.sort(np.concatenate([t.a_ends, t.b_ends]), kind="stable")
    again = ends[1:] == ends[:-1]
    return ends[np.r_[True, ~again][:len(ends)]], ends[1:][again]


def piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_entries(definition: str) -> dict[bytes, int]:
    """Bytes and ids of a byte-level vocabulary. Printable characters of Latin-1 stand
    for themselves, the other bytes in order for the characters from 256 on."""
    model = json.loads(definition)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    entries = {bytes(letters[c] for c in entry): i for entry, i in model["vocab"].items() if all(c in letters for c in entry)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary don't follow the order of its merges")
    return entries


class Aligner:
    """Tokenises with both vocabularies and aligns the results.

    No token of either crosses from other text into a space, so texts are cut there
    into words, and the tokens of frequent words are remembered.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        entries = byte_level_entries(byte_level)
        special = {x["content"].encode() for x in json.loads(byte_level)["added_tokens"]}
        ranks = {entry: i for entry, i in entries.items() if entry not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        first = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            first[i] = entry
        self.bytes = first, [piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.base = len(self.bytes[1])
        self.names = [np.array([f"{i}{mark}" for i in range(len(table)) for mark in (",", last)], dtype=object)
                      for table, last in zip(self.bytes, "|;")]
        self.sizes = [np.array([len(x) for x in table], np.int64) for table in self.bytes]
        self._forget()

    def _forget(self) -> None:
        """Drop all remembered words. ``words`` numbers them; by tokenizer, ``ids`` holds
        their tokens, ``edges`` where those of each word begin, ``right`` whether their
        bytes are the word's."""
        self.words: dict[str | tuple[str], int] = {}
        self.ids = [np.empty(0, np.int64)] * 2
        self.edges = [np.zeros(1, np.int64)] * 2
        self.right = [np.empty(0, bool)] * 2

    def _learn(self, words: list[str | tuple[str]]) -> None:
        """Tokenise words. A word follows a space; one in a tuple is taken as it is, by
        the first tokenizer alone."""
        plain = [not isinstance(w, tuple) and w != "" and not w[0].isspace() and not w[-1].isspace() for w in words]
        if not all(plain):
            # In order, so that the words keep their numbers.
            for same, run in groupby(zip(plain, words), lambda x: x[0]):
                run = [w for _, w in run]
                if not same or not self._learn_joined(run):
                    self._learn_apart(run)
        elif not self._learn_joined(words):
            self._learn_apart(words)

    def _learn_joined(self, words: list[str]) -> bool:
        """Tokenise words as one text; false if its bytes don't come back."""
        text = " ".join(words)
        data = (" " + text).encode()
        found = self.first.encode_ordinary(" " + text), self.second.encode(text, num_threads=1)
        if any(b"".join([table[i] for i in ids]) != data for ids, table in zip(found, self.bytes)):
            return False
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        ends = np.r_[spaces[np.cumsum([w.count(" ") + 1 for w in words[:-1]], dtype=np.int64)], len(data)]
        for side, ids in enumerate(found):
            ids = np.array(ids, np.int64)
            self._keep(side, ids, np.searchsorted(np.cumsum(self.sizes[side][ids]), ends) + 1, np.ones(len(words), bool))
        return True

    def _learn_apart(self, words: list[str | tuple[str]]) -> None:
        texts = [w[0] if isinstance(w, tuple) else " " + w for w in words]
        # An empty text has no pieces, but the space before it has one.
        lone = [self.second.piece_to_id("▁")]
        found = ([self.first.encode_ordinary(t) for t in texts],
                 [lone if t == " " else self.second.encode(t[1:], num_threads=1) for t in texts])
        for side, (lists, table) in enumerate(zip(found, self.bytes)):
            right = [b"".join([table[i] for i in own]) == t.encode() for own, t in zip(lists, texts)]
            self._keep(side, np.array([i for own in lists for i in own], np.int64), np.cumsum([len(own) for own in lists]), right)

    def _keep(self, side: int, ids: np.ndarray, ends: np.ndarray, right: Sequence[bool]) -> None:
        self.edges[side] = np.r_[self.edges[side], ends + len(self.ids[side])]
        self.ids[side] = np.r_[self.ids[side], ids]
        self.right[side] = np.r_[self.right[side], np.array(right, bool)]

    def tokens(self, texts: Sequence[Sequence[str | tuple[str]]]) -> list[tuple]:
        """By tokenizer, for texts given as words: ids, token ends (running on from text
        to text), tokens of each text, and whether its bytes are right."""
        if len(self.words) > KEPT_WORDS or len(self.ids[0]) > KEPT_TOKENS:
            self._forget()
        known, number = len(self.words), self.words.setdefault
        units = np.array([number(w, len(self.words)) for words in texts for w in words], np.int64)
        if len(self.words) > known:
            self._learn(list(islice(self.words, known, None)))
        place, out = np.cumsum([0] + [len(words) for words in texts]), []
        for ids, edges, right, sizes in zip(self.ids, self.edges, self.right, self.sizes):
            counts = np.diff(edges)[units]
            own = ids[spread(edges[units], counts)]
            upto, wrong = (np.r_[0, np.cumsum(x)][place] for x in (counts, ~right[units]))
            out.append((own, np.cumsum(sizes[own]), np.diff(upto), np.diff(wrong) == 0))
        return out

    def close(self, t: Tokens, ends: np.ndarray) -> list[Groups]:
        """Closed groups of consecutive ranges that end at ``ends``, where tokens of
        both end."""
        stretch, common = both_ends(t)
        group_a, group_b = np.searchsorted(common, t.a_ends), np.searchsorted(common, t.b_ends)
        # Every stretch between neighbouring token ends belongs to one overlapping pair.
        pair = t.a[np.searchsorted(t.a_ends, stretch)] * self.base + t.b[np.searchsorted(t.b_ends, stretch)]
        links = np.searchsorted(stretch, ends, "right")
        owner = np.repeat(np.arange(len(ends)), np.diff(links, prepend=0))
        order = np.lexsort([pair, owner])
        pair, owner = pair[order], owner[order]
        fresh = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])][:len(pair)])
        times = np.diff(np.r_[fresh, len(pair)])
        edges = np.searchsorted(owner[fresh], np.arange(len(ends) + 1))
        names = np.empty(len(t.a) + len(t.b), dtype=object)
        for side, own, group, before in (
                (0, t.a, group_a, np.searchsorted(group_b, group_a)),
                (1, t.b, group_b, np.searchsorted(group_a, group_b, "right"))):
            last = np.diff(group, append=-1) != 0
            names[np.arange(len(own)) + before] = self.names[side][own * 2 + last]
        names = names.tolist()
        upto = [np.searchsorted(x, ends, "right") for x in (t.a_ends, t.b_ends, common)] + [links]
        each = [np.diff(x, prepend=0) for x in upto]
        text = np.r_[0, upto[0] + upto[1]]
        return [Groups(*(int(x[i]) for x in each), "".join(names[text[i]:text[i + 1]]),
                       pair[fresh[edges[i]:edges[i + 1]]], times[edges[i]:edges[i + 1]]) for i in range(len(ends))]

    def fragment(self, t: Tokens, right: bool, left: int | None) -> Fragment:
        """Fragment of some tokens; ``left`` is a common end just before them, if known."""
        common = both_ends(t)[1]
        if left is None and not len(common):
            return Fragment(right, False, NO_TOKENS, Groups(), t)
        low = int(common[0]) if left is None else left
        high = max(low, int(common[-1])) if len(common) else low
        inner = t.between(low, high)
        groups = self.close(inner, np.array([high]))[0] if len(inner.a) else Groups()
        return Fragment(right, True, t.between(-1, low) if left is None else NO_TOKENS, groups, t.between(high, math.inf))

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """Fragment of two neighbouring ranges."""
        right = x.right and y.right
        if not y.closed:
            middle, after = x.tail.then(y.tail), None
        else:
            middle, after = x.tail.then(y.head), y
        # The closed part of x ends where its open suffix begins, at a common end.
        inner = self.fragment(middle, right, -1 if x.closed else None)
        groups, tail = inner.groups, inner.tail
        if after:
            # The head of y ends at a common end, so nothing stays open before it.
            groups, tail = groups.then(after.groups), after.tail
        return Fragment(right, x.closed or inner.closed, x.head if x.closed else inner.head,
                        x.groups.then(groups), tail)


_aligner: list = []


def load_aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The worker's aligner, built again only for other vocabularies."""
    key = (hash(byte_level), hash(pieces))
    if not _aligner or _aligner[0] != key:
        _aligner[:] = [key, Aligner(byte_level, pieces)]
    return _aligner[1]


def words_of(text: str) -> list[str]:
    """Words of a space and the text, each without the space that leads it."""
    if SPACE_AFTER_BLANK.search(text) or text.startswith(" "):
        return [w[1:] for w in PLAIN_CUT.split(" " + text)]
    return text.split(" ")


def align_texts(aligner: Aligner, texts: Sequence[str | None]) -> list[Groups]:
    """Alignment of whole texts; texts that a tokenizer doesn't return have none."""
    out, at = [Groups()] * len(texts), 0
    while at < len(texts):
        held, size = [], 0
        while at < len(texts) and size < STEP_CHARS:
            if texts[at]:
                held.append(at)
                size += len(texts[at])
            at += 1
        words = [words_of(texts[i]) for i in held]
        first, second = aligner.tokens(words)
        right = first[3] & second[3]
        if not right.all():
            held, words = ([x for x, fine in zip(own, right) if fine] for own in (held, words))
            first, second = aligner.tokens(words)
        if held:
            (a, a_ends, n_a, _), (b, b_ends, _, _) = first, second
            for i, groups in zip(held, aligner.close(Tokens(a, a_ends, b, b_ends), a_ends[np.cumsum(n_a) - 1])):
                out[i] = groups
    return out


def cut_ranges(text: str, size: int) -> list[tuple]:
    """Ranges of about ``size`` characters of a space and the text: for each tokenizer
    the characters whose tokens it gives and the byte offset where they begin. Each is
    cut where its own tokens surely end: the first at white space, the second only at
    spaces."""
    text = " " + text
    cuts = [[0], [0]]
    for at in range(size, len(text), size):
        for own, blank in zip(cuts, (BLANK_AFTER_TEXT, SPACE_AFTER_TEXT)):
            found = blank.search(text, max(at, own[-1] + 1)) if own[-1] < len(text) else None
            own.append(found.start() if found else len(text))
    out, offsets = [], [0, 0]
    for i in range(len(cuts[0])):
        parts = [text[own[i]:(own + [len(text)])[i + 1]] for own in cuts]
        out.append((parts[0], offsets[0], parts[1], offsets[1]))
        offsets = [at + len(part.encode()) for at, part in zip(offsets, parts)]
    return out


def align_range(aligner: Aligner, first: str, first_at: int, second: str, second_at: int, starts: bool) -> Fragment:
    """Fragment of one range of ``cut_ranges``."""
    def words(part: str) -> list:
        if part and not part.startswith(" "):
            lead, *rest = PLAIN_CUT.split(part)
            return [(lead,), *[w[1:] for w in rest]]
        return words_of(part[1:]) if part else []

    a, a_ends, _, a_right = aligner.tokens([words(first)])[0]
    b, b_ends, _, b_right = aligner.tokens([words(second)])[1]
    return aligner.fragment(Tokens(a, a_ends + first_at, b, b_ends + second_at), bool(a_right[0] and b_right[0]),
                            0 if starts else None)


def _fragment_row(f: Fragment) -> dict:
    return {"right": f.right, "closed": f.closed, "head": f.head._asdict(), "tail": f.tail._asdict(), **f.groups._asdict()}


def _read_fragment(row: dict) -> Fragment:
    numbers = lambda values: np.array(values, dtype=np.int64)
    head, tail = (Tokens(*(numbers(row[part][name]) for name in Tokens._fields)) for part in ("head", "tail"))
    groups = Groups(*(row[name] for name in Groups._fields[:5]), numbers(row["pairs"]), numbers(row["times"]))
    return Fragment(row["right"], row["closed"], head, groups, tail)


def _long_texts(docs: DataFrame, vocabularies, work: str) -> DataFrame:
    """Alignment of the texts above ``RANGE_CHARS``, their ranges spread over tasks."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType
    ranges_type = T.ArrayType(T.StructType.fromDDL("first string, first_at long, second string, second_at long"))

    def cut(column):
        names = ("first", "first_at", "second", "second_at")
        rows = [[dict(zip(names, r)) for r in cut_ranges(text, RANGE_CHARS)] for text in column("text").to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("first", pa.string()), ("first_at", pa.int64()),
                                                  ("second", pa.string()), ("second_at", pa.int64())])))

    long = docs.where(F.length("text") > RANGE_CHARS).withColumn("row", F.monotonically_increasing_id())
    # Written once, so that row numbers stay the same when a task runs again.
    (add_computed(long, "ranges", ranges_type, cut).select("row", "doc_id", F.posexplode("ranges").alias("seq", "range"))
     .select("row", "doc_id", "seq", "range.*").write.option("compression", "zstd").parquet(f"{work}/ranges"))
    ranges = spark.read.parquet(f"{work}/ranges")
    last = ranges.agg(F.max("seq")).first()[0]
    schema = T.StructType.fromDDL(FRAGMENT.format(id=kind.simpleString()))

    def align(batches):
        aligner = load_aligner(*vocabularies.value)
        for batch in batches:
            for row in batch.to_pylist():
                found = align_range(aligner, row["first"], row["first_at"], row["second"], row["second_at"], row["seq"] == 0)
                yield _batch([{"row": row["row"], "doc_id": row["doc_id"], "seq": row["seq"], **_fragment_row(found)}])

    def compose(table: pa.Table) -> pa.Table:
        aligner = load_aligner(*vocabularies.value)
        rows = sorted(table.to_pylist(), key=lambda r: r["seq"])
        whole = _read_fragment(rows[0])
        for row in rows[1:]:
            whole = aligner.join(whole, _read_fragment(row))
        return pa.Table.from_batches([_batch([{**rows[0], "seq": rows[0]["seq"] // FAN, **_fragment_row(whole)}])])

    arrow = to_arrow_schema(schema)
    _batch = lambda rows: pa.RecordBatch.from_pylist(rows, schema=arrow)
    fragments = (ranges.repartition(shuffle_width(spark), "row", "seq").mapInArrow(align, schema))
    for _ in range(math.ceil(math.log(last + 1, FAN)) if last else 0):
        fragments = fragments.groupBy("row", F.floor(F.col("seq") / FAN)).applyInArrow(compose, schema)
    names = [f.name for f in T.StructType.fromDDL(ALIGNMENT)]
    # Bytes that a tokenizer doesn't return leave the whole text without tokens.
    whole = [F.when(F.col("right"), F.col(n)).otherwise(
        F.lit("") if n == "groups" else F.lit(0) if n.startswith("n_") else F.array()).alias(n) for n in names]
    return fragments.select("doc_id", *whole)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Alignment of every text between a byte-level vocabulary (its JSON text) and a
    piece model (its bytes), one row for each row of ``docs``.

    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of links;
    ``groups`` as text, ``a1,a2|b1;a3|b2`` for ids in order; ``n_best``, links whose pair
    of ids is linked in more documents than any other pair of the same first id, or as
    many; and ``count_sum``, the documents of each link's pair added up. The first
    tokenizer gets a space before the text, as the second adds one. Null and empty texts,
    and those whose bytes a tokenizer changes, have no tokens: zeros and ''. Rows with
    equal or null ids are documents of their own.
    """
    spark = docs.sparkSession
    work = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    vocabularies = spark.sparkContext.broadcast((byte_level, pieces))
    docs = docs.select("doc_id", "text")

    def align(column):
        texts = column("text").to_pylist()
        found = align_texts(load_aligner(*vocabularies.value), texts)
        return pa.array([g._asdict() for g in found], arrow)

    kind = T.StructType.fromDDL(ALIGNMENT)
    arrow = pa.struct(list(to_arrow_schema(kind)))
    short = add_computed(docs.where(F.coalesce(F.length("text"), F.lit(0)) <= RANGE_CHARS), "found", kind, align).select(
        "doc_id", "found.*")
    (short.unionByName(_long_texts(docs, vocabularies, work)).withColumn("row", F.monotonically_increasing_id())
     .withColumn("groups", F.rtrim("groups", F.lit(";"))).write.option("compression", "zstd").parquet(f"{work}/aligned"))
    base = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    return count_links(spark.read.parquet(f"{work}/aligned"), base)


def count_links(aligned: DataFrame, base: int) -> DataFrame:
    """Replaces ``pairs`` and ``times`` by ``n_best`` and ``count_sum``."""
    spark = aligned.sparkSession

    def tally(batches):
        for batch in batches:
            pairs, docs = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], names=["pair", "docs"])

    counts = (aligned.select("pairs").mapInArrow(tally, "pair long, docs long").groupBy("pair")
              .agg(F.sum("docs").alias("docs")).withColumn("first", F.floor(F.col("pair") / base)).checkpoint())
    # One row for each id of the first vocabulary at most.
    highest = counts.groupBy("first").agg(F.max("docs").alias("highest"))
    counts = counts.join(F.broadcast(highest), "first").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    sizes = (counts.groupBy(F.floor(F.log2("docs") * 8).alias("size")).agg(F.count(F.lit(1)), F.min("docs"))
             .orderBy(F.desc("size")).collect())
    held, least = 0, None
    for _, pairs, docs in sizes:
        if held + pairs > PAIRS_IN_MEMORY:
            break
        held, least = held + pairs, docs
    rare = held < sum(r[1] for r in sizes)
    common = (counts.where(F.col("docs") >= least) if least else counts.limit(0)).toArrow()
    columns = [common.column(n).to_numpy() for n in ("pair", "docs", "best")]
    order = np.argsort(columns[0])
    memory = spark.sparkContext.broadcast([c[order] for c in columns])

    def look_up(column):
        pairs, times = column("pairs"), column("times")
        known, docs, best = memory.value
        size = pairs.value_lengths().to_numpy(zero_copy_only=False)
        keys, weight = (x.flatten().to_numpy(zero_copy_only=False) for x in (pairs, times))
        place = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        hit = known[place] == keys if len(known) else np.zeros(len(keys), bool)
        owner = np.repeat(np.arange(len(size)), size)
        total = lambda values: np.bincount(owner[hit], values, len(size)).astype(np.int64)
        found = [total((weight[hit] * best[place[hit]])), total(weight[hit] * docs[place[hit]])]
        left = np.r_[0, np.cumsum(np.bincount(owner[~hit], minlength=len(size)))]
        lists = [pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(v[~hit], t))
                 for v, t in ((keys, pa.int64()), (weight, pa.int32()))]
        return pa.StructArray.from_arrays([*(pa.array(x) for x in found), *lists], names=["n_best", "count_sum", "pairs", "times"])

    kind = T.StructType.fromDDL("n_best long, count_sum long, pairs array<long>, times array<int>")
    known = add_computed(aligned, "known", kind, look_up).drop("pairs", "times")
    best, total = F.col("known.n_best"), F.col("known.count_sum")
    if rare:
        # Pairs outside memory lie in few documents each, so no key of this join is large.
        others = (add_computed(aligned.select("row", "pairs", "times"), "known", kind, look_up)
                  .select("row", F.explode(F.arrays_zip("known.pairs", "known.times")).alias("link"))
                  .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("n"))
                  .join(counts, "pair").groupBy("row")
                  .agg(F.sum(F.col("n") * F.col("best").cast("int")).alias("more_best"), F.sum(F.col("n") * F.col("docs")).alias("more")))
        known = known.join(others, "row", "left")
        best, total = best + F.coalesce("more_best", F.lit(0)), total + F.coalesce("more", F.lit(0))
    return known.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", best.alias("n_best"), total.alias("count_sum"))
