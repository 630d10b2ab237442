"""Languages of a document as a mixture, by expectation-maximisation.

Each language is a distribution over byte trigrams inside words. A document is a
mixture of languages: every word comes from one of them. Expectation-maximisation
estimates the proportions; languages are then left out one by one while the
likelihood, penalised for each language used, doesn't fall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomcast.llm.support import IS_WORD, add_computed, word_steps

GRAM_BITS = 16
ROUNDS = 6
UNDETERMINED = "und"
IS_LETTER = IS_WORD & ~np.isin(np.arange(256), list(b"0123456789"))
MIXTURE = (T.StructType().add("lang", "string").add("score", "double")
           .add("languages", T.ArrayType(T.StructType().add("lang", "string").add("share", "double"))))


@dataclass
class LanguageModel:
    """Languages in alphabetical order and the log probability of each gram, by language."""

    languages: list[str]
    log_share: np.ndarray


def gram_steps(texts: list[str | None]):
    """In steps: the gram around each letter byte, where each word's grams begin, and
    the text of each word."""
    for data, starts, ends, owner in word_steps(texts, IS_LETTER):
        if not len(starts):
            continue
        coded = np.where(IS_LETTER[data], data, 32).astype(np.uint32)
        grams = np.zeros(len(data), dtype=np.uint32)
        grams[1:-1] = coded[:-2] << 16 | coded[1:-1] << 8 | coded[2:]
        grams = grams * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
        letters = IS_LETTER[data]
        lens = ends - starts
        yield grams[letters], np.cumsum(lens) - lens, owner


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a text and a language. Tasks count grams; only one
    total per language and gram, at most 2**16 each, comes to the driver."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in set(names):
                own = totals.setdefault(name, np.zeros(1 << GRAM_BITS, np.int64))
                for grams, _, _ in gram_steps([t for t, n in zip(texts, names) if n == name]):
                    own += np.bincount(grams, minlength=len(own))
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                                             names=["lang", "gram", "n"])

    known = docs.select(text, F.col(lang).cast("string")).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    totals = (known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")).toArrow())
    names = np.array(totals["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    counts = np.full((1 << GRAM_BITS, len(languages)), smoothing)
    for k, name in enumerate(languages):
        own = names == name
        counts[totals["gram"].to_numpy()[own], k] += totals["n"].to_numpy()[own]
    return LanguageModel(languages, (np.log(counts) - np.log(counts.sum(axis=0))).astype(np.float32))


def estimate(likelihood: np.ndarray, begins: np.ndarray, allowed: np.ndarray,
             shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and its log likelihood.
    ``likelihood`` has a row per word; ``begins`` tells where documents start."""
    counts = np.diff(np.append(begins, len(likelihood)))
    shares = np.where(allowed, np.maximum(shares, 1e-6), 0)
    shares /= shares.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(shares, counts, axis=0)
        total = np.maximum(joint.sum(axis=1), 1e-300)
        shares = np.add.reduceat(joint / total[:, None], begins, axis=0) / counts[:, None]
    return shares, np.add.reduceat(np.log(total), begins)


def select_languages(likelihood: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Proportions after leaving out languages that the penalised likelihood can spare."""
    docs, count = len(begins), likelihood.shape[1]
    price = 0.5 * np.log(np.diff(np.append(begins, len(likelihood))) + 1) + 1
    allowed = np.ones((docs, count), dtype=bool)
    shares, fit = estimate(likelihood, begins, allowed, np.full((docs, count), 1 / count))
    worth = fit - price * count
    open_ = np.ones(docs, dtype=bool)
    for left in range(count - 1, 0, -1):
        fewer = allowed.copy()
        fewer[np.arange(docs), np.where(allowed, shares, np.inf).argmin(axis=1)] = False
        new, fit = estimate(likelihood, begins, fewer, shares)
        better = open_ & (fit - price * left >= worth)
        allowed[better], shares[better], worth[better] = fewer[better], new[better], (fit - price * left)[better]
        open_ = better
        if not open_.any():
            break
    return shares


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` plus a struct ``language``: ``lang`` (the largest share,
    the first in the alphabet among equals), ``score`` (that share) and
    ``languages`` (all selected ones with their shares).

    Null texts, texts without a letter and a model without languages give ``und``, 0
    and no languages. Only the text is read.
    """
    def shares_of(texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(model.languages)))
        rows, owners = [], []
        for grams, begins, owner in gram_steps(texts):
            score = np.add.reduceat(model.log_share[grams], begins, axis=0)
            rows.append(np.exp(score - score.max(axis=1, keepdims=True)))
            owners.append(owner)
        if rows:
            owner = np.concatenate(owners)
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            out[owner[begins]] = select_languages(np.concatenate(rows).astype(np.float64), begins)
        return out

    def compute(column) -> pa.Array:
        texts = [t if t and any(c.isalpha() for c in t) else None for t in column(text).to_pylist()]
        found = []
        for t, own in zip(texts, shares_of(texts) if model.languages else [np.zeros(1)] * len(texts)):
            used = np.flatnonzero(own > 0)
            best = int(own.argmax())
            found.append({"lang": model.languages[best] if len(used) else UNDETERMINED, "score": min(1.0, float(own[best])),
                          "languages": [{"lang": model.languages[k], "share": float(own[k])} for k in used]})
        return pa.array(found, MIXTURE_ARROW)

    return add_computed(docs, "language", MIXTURE, compute)


MIXTURE_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                           ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])
