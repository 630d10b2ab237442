"""Severity of toxic language: ordinal regression on sparse word features.

A cumulative-link model shares one weight vector across the ordered grades:
P(grade <= j) = sigmoid(threshold_j - w.x). It is fitted on a bounded sample of
labelled documents and then scores every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomcast.llm.support import add_computed, hash_words

SAMPLE_DOCUMENTS = 12_000
MAX_FEATURES = 1_024
TOXICITY = (T.StructType().add("expected_severity", "double").add("grade", "integer")
            .add("toxic_probability", "double").add("rejected", "boolean"))


@dataclass
class SeverityModel:
    """Word hashes in ascending order, their shared weights, and the ordered
    thresholds between grades 0..len(thresholds)."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def word_counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct word hashes of each text and how often each occurs."""
    hashes, begins = hash_words(texts)
    for lo, hi in zip(begins[:-1], begins[1:]):
        yield np.unique(hashes[lo:hi], return_counts=True)


def labelled_sample(docs: DataFrame, labels: DataFrame, grade: str, limit: int) -> list[tuple]:
    """(grade, word hashes, counts) of at most ``limit`` labelled documents,
    chosen by a hash of their id."""
    chosen = (labels.where(F.col(grade).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(grade).cast("int")).alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def extract(batches):
        for batch in batches:
            found = list(word_counts(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grade"),
                 pa.array([w.tobytes() for w, _ in found], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary())],
                names=["doc_id", "grade", "words", "counts"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(extract, "doc_id long, grade int, words binary, counts binary").toArrow()
            .sort_by([("doc_id", "ascending"), ("words", "ascending")]))
    return [(g, np.frombuffer(w, np.uint64), np.frombuffer(c, np.int32))
            for g, w, c in zip(rows["grade"].to_pylist(), rows["words"].to_pylist(), rows["counts"].to_pylist())]


def _telling_words(sample: list[tuple], max_features: int) -> np.ndarray:
    """Words whose share of toxic documents differs from chance by over five
    standard errors, the strongest first up to the limit, in ascending order."""
    toxic = np.array([g > 0 for g, _, _ in sample])
    words, seen = np.unique(np.concatenate([w for _, w, _ in sample]), return_counts=True)
    own, count = np.unique(np.concatenate([w for g, w, _ in sample if g > 0]), return_counts=True)
    hits = np.zeros(len(words))
    hits[np.searchsorted(words, own)] = count
    rate = toxic.mean()
    z = np.abs(hits - seen * rate) / np.sqrt(seen * rate * (1 - rate))
    telling = np.flatnonzero((z > 5) & (seen >= 5))
    return np.sort(words[telling[np.argsort(-z[telling], kind="stable")[:max_features]]])


def _features(words: np.ndarray, counts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(known, words)
    hit = known[np.minimum(at, len(known) - 1)] == words
    return at[hit], 1 + np.log(counts[hit])


def spread_grades(x: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Severity grades where labels only tell toxic from clean: toxic documents
    with more than the median amount of telling words form the severe grade 2."""
    if grades.max() > 1:
        return grades
    toxic = grades > 0
    positive = x[toxic].mean(axis=0) > x[~toxic].mean(axis=0)
    amount = x[:, positive].sum(axis=1)
    return np.where(toxic & (amount > np.median(amount[toxic])), 2, grades)


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, steps: int = 500,
                        penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by maximum likelihood (Adam on the full
    sample, from a fixed start)."""
    top = int(grades.max())
    shares = np.array([(grades <= j).mean() for j in range(top)]).clip(1e-3, 1 - 1e-3)
    first = np.log(shares / (1 - shares))
    params = np.concatenate([np.zeros(x.shape[1]), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    n, k = len(grades), x.shape[1]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1):
        w, gaps = params[:k], np.exp(params[k + 1:])
        cuts = params[k] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = x @ w.astype(x.dtype)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        high, low = sigmoid(edges[grades + 1] - score), sigmoid(edges[grades] - score)
        high, low = np.where(grades == top, 1.0, high), np.where(grades == 0, 0.0, low)
        p = np.maximum(high - low, 1e-9)
        d_score = (1 - high - low) / n
        d_cut = np.zeros(top + 2)
        np.add.at(d_cut, grades + 1, -high * (1 - high) / p / n)
        np.add.at(d_cut, grades, low * (1 - low) / p / n)
        d_cut = d_cut[1:-1]
        tail = np.cumsum(d_cut[::-1])[::-1]
        grad = np.concatenate([x.T @ d_score.astype(x.dtype) + penalty * w, tail[:1], tail[1:] * gaps])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        params = params - 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return params[:k], params[k] + np.concatenate([[0.0], np.cumsum(np.exp(params[k + 1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, grade: str = "toxic",
                 sample_documents: int = SAMPLE_DOCUMENTS, max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit on at most ``sample_documents`` labelled documents. ``grade`` holds
    integers from 0 (clean); with 0 and 1 alone, toxic documents are split into a
    mild and a severe grade. Without both clean and toxic examples, or without a
    telling word, the model has no features and finds every document clean."""
    sample = labelled_sample(docs, labels, grade, sample_documents)
    grades = np.array([max(0, g) for g, _, _ in sample], dtype=np.int64)
    empty = SeverityModel(np.empty(0, np.uint64), np.empty(0), np.array([np.inf]))
    if not len(grades) or grades.min() > 0 or grades.max() == 0 or not any(len(w) for _, w, _ in sample):
        return empty
    known = _telling_words(sample, max_features)
    if not len(known):
        return empty
    x = np.zeros((len(sample), len(known)), dtype=np.float32)
    for row, (_, words, counts) in enumerate(sample):
        at, value = _features(words, counts, known)
        x[row, at] = value
    weights, thresholds = fit_cumulative_link(x, spread_grades(x, grades))
    return SeverityModel(known, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs`` plus a struct ``toxicity``: ``expected_severity``
    (the mean grade), ``grade`` (the likeliest; the lower of ties), ``toxic_probability`` (grade 1 or
    more) and ``rejected`` (that probability reaches ``threshold``).

    Empty and null texts get the scores of a text without telling words. Rows are
    scored where they lie, without a shuffle; repeated rows are scored alike.
    """
    cuts = model.thresholds

    def predict(texts: list[str | None]) -> np.ndarray:
        score = np.zeros(len(texts))
        if len(model.words):
            for row, (words, counts) in enumerate(word_counts(texts)):
                at, value = _features(words, counts, model.words)
                score[row] = model.weights[at] @ value
        return 1 / (1 + np.exp(np.clip(score[:, None] - cuts[None, :], -500, 500)))

    def compute(column) -> pa.Array:
        chances = predict(column(text).to_pylist())
        n = len(chances)
        chance = np.diff(np.concatenate([np.zeros((n, 1)), chances, np.ones((n, 1))], axis=1), axis=1)
        toxic = 1 - chances[:, 0]
        return pa.StructArray.from_arrays(
            [pa.array(chance @ np.arange(chance.shape[1])), pa.array(chance.argmax(axis=1).astype(np.int32)),
             pa.array(toxic), pa.array(toxic >= threshold)], names=TOXICITY.names)

    return add_computed(docs, "toxicity", TOXICITY, compute)
