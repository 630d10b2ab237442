"""Unigram piece tokenisation: the most probable split of a text into pieces.

A vocabulary of pieces with log scores is held as a double-array trie. Spaces
become whitespace markers. Texts are cut before spaces where no piece can cross, so
the best split of a text is the best splits of its words joined, each with all the
spaces before it; each worker keeps the words it has solved.
Characters that no piece covers fall back to byte pieces, so decoding returns any
text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loomcast.llm.support import add_computed

MARKER = "▁"
KEPT_WORDS = 400_000
UNKNOWN_PENALTY = 10.0


class PieceTrie:
    """Double-array trie over the bytes of pieces. The child of node ``n`` by byte
    ``b`` is ``base[n] + b`` if ``check`` there is ``n``; ``piece`` is an id or -1."""

    def __init__(self, pieces: Iterable[tuple[bytes, int]]):
        children: list[dict[int, int]] = [{}]
        ids = [-1]
        for text, number in pieces:
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ids.append(-1)
                node = children[node][byte]
            ids[node] = number
        size = 2 * len(children) + 512
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.piece = np.full(size, -1, np.int64)
        # Single children fill gaps from the front; families search on from the last one's place.
        free = family = 257
        places = {0: 0}
        self.check[0] = 0
        queue = [0]
        for node in queue:
            own = np.array(sorted(children[node]), dtype=np.int64)
            at = places[node]
            self.piece[at] = ids[node]
            if not len(own):
                continue
            while self.check[free] >= 0:
                free += 1
            base = free - int(own[0]) if len(own) == 1 else family
            while True:
                if base + 512 >= len(self.check):
                    self._grow()
                if (self.check[base + own] < 0).all():
                    break
                base += 1
            if len(own) > 1:
                family = base
            self.base[at] = base
            self.check[base + own] = at
            for byte in own.tolist():
                places[children[node][byte]] = base + byte
                queue.append(children[node][byte])

    def _grow(self) -> None:
        more = len(self.check)
        self.base = np.append(self.base, np.zeros(more, np.int64))
        self.check, self.piece = (np.append(x, np.full(more, -1, np.int64)) for x in (self.check, self.piece))

    def matches(self, data: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every piece in ``data`` that ends by ``limit[start]``."""
        start, node, depth, found = np.arange(len(data)), np.zeros(len(data), np.int64), 0, []
        while len(start):
            inside = start + depth < limit[start]
            start, node = start[inside], node[inside]
            below = self.base[node] + data[start + depth]
            good = (self.base[node] > 0) & (self.check[below] == node)
            start, node, depth = start[good], below[good], depth + 1
            hit = self.piece[node] >= 0
            found.append((start[hit], start[hit] + depth, self.piece[node[hit]]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


class PieceModel:
    """Vocabulary with log scores: encodes texts to piece ids and back."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int]):
        """``byte_ids`` gives the id of each byte's fallback piece."""
        self.bytes = [p.encode() for p in pieces]
        fallback = {i: b for b, i in byte_ids.items()}
        usable = [(b, i) for i, b in enumerate(self.bytes)
                  if b and i not in fallback and np.isfinite(scores[i])]
        # After these characters a piece can go on over a space.
        joined = {c for _, i in usable for c in re.findall(f"([^{MARKER}]){MARKER}", pieces[i], re.DOTALL)}
        self.crossed = bool(joined)
        self.cut = re.compile(f"(?<=[^ {re.escape(''.join(sorted(joined)))}])(?= )")
        self.trie = PieceTrie(usable)
        self.scores = np.array(scores, dtype=np.float64)
        self.unknown = min(self.scores[[i for _, i in usable]], default=0.0) - UNKNOWN_PENALTY
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], dtype=np.int64)
        self.text = [bytes([fallback[i]]) if i in fallback else b.replace(MARKER.encode(), b" ")
                     for i, b in enumerate(self.bytes)]
        self.solved: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"solved": {}}

    def split_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of all words in a row, and where each word's begin, by a Viterbi
        search over all words at once. Spaces stand for the whitespace marker; markers in a word are plain characters."""
        coded = [w.replace(" ", MARKER).encode() for w in words]
        data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
        lens = np.array([len(c) for c in coded], dtype=np.int64)
        ends = np.cumsum(lens)
        begins = ends - lens
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(words) + 1, np.int64)
        limit = np.repeat(ends, lens)
        start, end, piece = self.trie.matches(data, limit)
        if any(MARKER in w for w in words):
            literal = np.zeros(len(data) + 1, dtype=np.int64)
            for w, at in zip(words, begins):
                for part in w.split(MARKER)[:-1] if MARKER in w else ():
                    at += len(part.replace(" ", MARKER).encode())
                    literal[at + 1] = 1
                    at += len(MARKER.encode())
            before = np.cumsum(literal)
            good = before[start] == before[end]
            start, end, piece = start[good], end[good], piece[good]
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        tails = np.append(heads[1:], len(data))
        start, end = np.concatenate([start, heads]), np.concatenate([end, tails])
        piece = np.concatenate([piece, np.full(len(heads), -1)])
        gain = np.where(piece >= 0, self.scores[piece], self.unknown)
        depth = end - np.repeat(begins, lens)[start]
        order = np.argsort(depth * (len(data) + 1) + end, kind="stable")
        start, end, piece, gain, depth = (x[order] for x in (start, end, piece, gain, depth))
        best, back = np.full(len(data) + 1, -np.inf), np.zeros(len(data) + 1, np.int64)
        # A word's end is the next word's start: what is reached there is kept apart.
        reach = np.full(len(data) + 1, -np.inf)
        best[begins] = 0.0
        first_of_word = np.zeros(len(data) + 1, dtype=bool)
        first_of_word[begins] = True
        levels = np.flatnonzero(np.append(True, depth[1:] != depth[:-1]))
        for lo, hi in zip(levels, np.append(levels[1:], len(depth))):
            total = best[start[lo:hi]] + gain[lo:hi]
            new = np.flatnonzero(np.append(True, end[lo + 1:hi] != end[lo:hi - 1]))
            top = np.maximum.reduceat(total, new)
            which = np.flatnonzero(total == np.repeat(top, np.diff(np.append(new, hi - lo))))
            target = end[lo:hi][which]
            one = np.append(True, target[1:] != target[:-1])
            back[target[one]] = lo + which[one]
            reach[target[one]] = total[which[one]]
            inner = target[one][~first_of_word[target[one]]]
            best[inner] = reach[inner]
        return self._trace(data, begins, ends, start, piece, back)

    def _trace(self, data, begins, ends, start, piece, back) -> tuple[np.ndarray, np.ndarray]:
        """Walk all words back from their ends and lay out their pieces."""
        word = np.flatnonzero(ends > begins)
        at, words, positions, pieces, stops = ends[word], [], [], [], []
        while len(word):
            edge = back[at]
            words.append(word)
            positions.append(start[edge])
            pieces.append(piece[edge])
            stops.append(at)
            at = start[edge]
            more = at > begins[word]
            word, at = word[more], at[more]
        words, positions, pieces, stops = (np.concatenate(x) for x in (words, positions, pieces, stops))
        order = np.argsort(positions, kind="stable")
        words, positions, pieces, stops = (x[order] for x in (words, positions, pieces, stops))
        width = np.where(pieces >= 0, 1, stops - positions)
        out = np.repeat(pieces, width)
        inner = np.arange(len(out)) - np.repeat(np.cumsum(width) - width, width)
        spelled = out < 0
        out[spelled] = self.byte_ids[data[(np.repeat(positions, width) + inner)[spelled]]]
        counts = np.bincount(words, weights=width, minlength=len(begins)).astype(np.int64)
        return out.astype(np.int32), np.append(0, np.cumsum(counts))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none."""
        def solve(words: list[str]) -> list[bytes]:
            found, begins = self.split_words(words)
            flat, cuts = found.tobytes(), (begins * 4).tolist()
            return [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

        return [np.frombuffer(x, np.int32) for x in encode_by_word(texts, self.solved, solve, self.words)]

    def words(self, text: str) -> list[str]:
        """Parts of a text that no piece crosses, each with the spaces before it."""
        text = " " + text
        if self.crossed or "  " in text:
            return self.cut.split(text)
        return [" " + w for w in text[1:].split(" ")]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the marker put before the first word."""
        text = self.text
        return b"".join([text[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def encode_by_word(texts: list[str | None], solved: dict[str, bytes],
                   solve: Callable[[list[str]], list[bytes]], cut: Callable[[str], list[str]]) -> list[bytes]:
    """Encode texts word by word, as ``cut`` gives them, solving words that
    ``solved`` lacks together. ``solved`` is emptied when it is full."""
    out = []
    for lo in range(0, len(texts), 64):
        words = [cut(t) if t else [] for t in texts[lo:lo + 64]]
        if len(solved) > KEPT_WORDS:
            solved.clear()
        new = list({w for own in words for w in own if w not in solved})
        solved.update(zip(new, solve(new)))
        out.extend(b"".join([solved[w] for w in own]) for own in words)
    return out


def load_pieces(path: str) -> PieceModel:
    """Read the pieces of a vocabulary file with byte fallback. Where its scores are
    merge ranks (whole numbers), the log of the rank's share under Zipf's law is the
    log score."""
    from sentencepiece import SentencePieceProcessor
    source = SentencePieceProcessor(model_file=path)
    count = source.get_piece_size()
    pieces = [source.id_to_piece(i) for i in range(count)]
    scores = [source.get_score(i) for i in range(count)]
    if all(float(s).is_integer() for s in scores):
        total = np.log(np.arange(1, count + 1)).max() + 0.5772
        scores = [-float(np.log(1 - s) + np.log(total)) for s in scores]
    unused = {i for i in range(count) if source.is_control(i) or source.is_unknown(i) or source.is_unused(i)}
    scores = [-np.inf if i in unused else s for i, s in enumerate(scores)]
    return PieceModel(pieces, scores, {int(pieces[i][3:5], 16): i for i in range(count) if source.is_byte(i)})


_shared: dict[int, PieceModel] = {}


def _kept(handle) -> PieceModel:
    """The worker's own copy of a broadcast model, so that later tasks find the
    words that earlier ones solved."""
    if handle.value.key not in _shared:
        _shared.clear()
        _shared[handle.value.key] = handle.value
    return _shared[handle.value.key]


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text", name: str = "piece_ids") -> DataFrame:
    """All columns of ``docs`` plus ``name``, the piece ids of each text (an empty
    list for null and empty texts). Rows are encoded where they lie."""
    model.key = id(model)
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column) -> pa.Array:
        found = _kept(handle).encode(column(text).to_pylist())
        offsets = np.cumsum([0] + [len(x) for x in found]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *found]))

    return add_computed(docs, name, T.ArrayType(T.IntegerType()), compute)


def decode_pieces(docs: DataFrame, model: PieceModel, ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """All columns of ``docs`` plus ``name``, the text of the piece ids; empty for
    empty lists, null for null."""
    model.key = id(model)
    handle = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column) -> pa.Array:
        own, lists = _kept(handle), column(ids)
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([own.decode(values[a:b]) if ok else None
                         for a, b, ok in zip(offsets[:-1], offsets[1:], lists.is_valid().to_pylist())], pa.string())

    return add_computed(docs, name, T.StringType(), compute)
