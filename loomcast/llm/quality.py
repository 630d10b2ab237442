"""Text quality by co-training two views of a document.

One classifier sees what the text consists of, the other only data about the page:
its source, language, length and layout. In every round both score all unlabelled
documents, and each learns from a sample of those that the other is surest of. Both are then calibrated on labelled
documents kept aside, and their calibrated log odds are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomcast.llm.support import PIECE_BYTES, add_computed

LABELLED_DOCUMENTS = 6_000
# Of all documents that a view is sure of, the other one learns from this many a round.
PSEUDO_LABELLED_DOCUMENTS = 4_000
CONTENT_BITS = 10
META_GROUPS = 64
QUALITY = (T.StructType().add("quality", "double").add("content", "double").add("metadata", "double")
           .add("high_quality", "boolean"))


def content_features(texts: list[str | None]) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs; zeros for texts under two bytes."""
    size = 1 << CONTENT_BITS
    rows = np.zeros((len(texts), size), dtype=np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        for at in range(0, len(data) - 1, PIECE_BYTES):
            part = data[at:at + PIECE_BYTES + 1].astype(np.uint32)
            pairs = (part[:-1] << 8 | part[1:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - CONTENT_BITS)
            rows[row] += np.bincount(pairs, minlength=size)
    return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))


def metadata_features(texts: list[str | None], sources: list[str | None], langs: list[str | None]) -> np.ndarray:
    """Hashed source and language, length, number of lines and mean line length."""
    rows = np.zeros((len(texts), META_GROUPS + 3), dtype=np.float32)
    for row, (text, *groups) in enumerate(zip(texts, sources, langs)):
        for kind, group in enumerate(groups):
            rows[row, zlib.crc32(f"{kind}:{group}".encode()) % META_GROUPS] = 1
        size, lines = len(text or ""), (text or "").count("\n") + 1
        rows[row, META_GROUPS:] = np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10
    return rows


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights and, last, the intercept (Adam on all rows, from zero)."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        grad = x.T @ ((sigmoid(x @ w.astype(x.dtype)) - y) / len(y)).astype(x.dtype) + penalty * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w = w - 0.2 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    """Weights of both views, their calibration (scale, offset) and the weights that
    combine the calibrated log odds."""

    views: list[np.ndarray]
    calibration: list[np.ndarray]
    combination: np.ndarray


def co_train(labelled: list[np.ndarray], y: np.ndarray, exchange: Callable, rounds: int = 4,
             share: float = 0.05) -> QualityModel:
    """Train on three quarters of the labelled rows, calibrate on the others.
    ``exchange`` gets the weights of both views and the shares of surely bad and good
    documents, which grow by ``share`` a round in the proportion of the labels; it
    returns the rows and labels that each view gets from the other."""
    kept = np.arange(len(y)) % 4 == 3
    own = [(x[~kept], y[~kept]) for x in labelled]
    views = [fit_logistic(x, t) for x, t in own]
    for step in range(1, rounds + 1):
        given = exchange(views, float(share * step * (1 - y.mean())), float(share * step * y.mean()))
        views = [fit_logistic(np.concatenate([x, more]), np.concatenate([t, marks]))
                 for (x, t), (more, marks) in zip(own, given)]
    aside = [log_odds(x[kept], w)[:, None] for x, w in zip(labelled, views)]
    calibration = [fit_logistic(s, y[kept]) for s in aside]
    both = np.column_stack([log_odds(s, c) for s, c in zip(aside, calibration)])
    return QualityModel(views, calibration, fit_logistic(both, y[kept]))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCUMENTS,
                pseudo_labelled: int = PSEUDO_LABELLED_DOCUMENTS) -> QualityModel | None:
    """Co-train on at most ``labelled`` documents and, in each round and view, at most
    ``pseudo_labelled`` of all those that the other view is sure of, chosen by a hash
    of their id. None unless good and bad examples exist."""
    marks = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.col("quality").cast("int")).alias("mark")))
    known = (docs.where("doc_id is not null")
             .select("doc_id", "text", F.col("source").cast("string"), F.col("lang").cast("string")))
    some = lambda rows, most: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def features(batch) -> list[np.ndarray]:
        text, source, lang = (batch.column(c).to_pylist() for c in ("text", "source", "lang"))
        return [content_features(text), metadata_features(text, source, lang)]

    def extract(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"),
                 *(pa.array([x.tobytes() for x in view], pa.binary()) for view in features(batch))],
                names=["doc_id", "mark", "content", "metadata"])

    def examples(chosen: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
        found = (known.join(F.broadcast(chosen), "doc_id")
                 .mapInArrow(extract, "doc_id long, mark int, content binary, metadata binary").toArrow()
                 .sort_by([("doc_id", "ascending"), ("content", "ascending"), ("metadata", "ascending")]))
        views = [np.frombuffer(b"".join(found[name].to_pylist()), np.float32).reshape(-1, size)
                 for name, size in (("content", 1 << CONTENT_BITS), ("metadata", META_GROUPS + 3))]
        return views, (np.array(found["mark"].to_pylist(), dtype=np.int64) > 0).astype(float)

    def exchange(weights: list[np.ndarray], bad: float, good: float) -> list[tuple[np.ndarray, np.ndarray]]:
        def score(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(log_odds(x, w).astype(np.float64)) for x, w in zip(features(batch), weights))],
                    names=["doc_id", "content", "metadata"])

        scores = (known.mapInArrow(score, "doc_id long, content double, metadata double").join(marks, "doc_id", "left_anti")
                  .groupBy("doc_id").agg(F.avg("content").alias("content"), F.avg("metadata").alias("metadata")).checkpoint())
        limits = scores.agg(*[F.percentile_approx(view, [bad, 1 - good], 10_000) for view in ("content", "metadata")]).first()
        given = []
        for taker, giver in ((0, "metadata"), (1, "content")):
            low, high = limits[1 - taker] or (0.0, 0.0)
            sure = (F.col(giver) <= min(low, -2.0)) | (F.col(giver) >= max(high, 2.0))
            views, labels_given = examples(some(scores.where(sure), pseudo_labelled)
                                           .select("doc_id", (F.col(giver) > 0).cast("int").alias("mark")))
            given.append((views[taker], labels_given))
        return given

    views, y = examples(some(marks, labelled))
    if min((y == 0).sum(), (y > 0).sum()) < 4:
        return None
    return co_train(views, y, exchange)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns of ``docs`` plus a struct ``quality``: the combined probability of
    good quality, those of both views, and ``high_quality`` (the first is over one
    half). Needs text, source and lang, each of which may be null. Without a model
    every document gets one half and counts as high quality."""
    def compute(column) -> pa.Array:
        texts = column("text").to_pylist()
        if model is None:
            combined = views = np.zeros(len(texts))
            parts = [views, views]
        else:
            inputs = content_features(texts), metadata_features(texts, column("source").to_pylist(), column("lang").to_pylist())
            parts = [log_odds(log_odds(x, w)[:, None], c) for x, w, c in zip(inputs, model.views, model.calibration)]
            combined = log_odds(np.column_stack(parts), model.combination)
        chance = sigmoid(combined)
        return pa.StructArray.from_arrays([pa.array(chance), *(pa.array(sigmoid(p)) for p in parts), pa.array(chance >= 0.5)],
                                          names=QUALITY.names)

    return add_computed(docs, "quality", QUALITY, compute)
