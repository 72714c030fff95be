"""Fitting small text classifiers on a bounded sample of labelled rows."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on at most.
SAMPLE_ROWS = 10_000

Model = dict[str, np.ndarray]


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
                   most: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of at most `most` labelled documents, chosen by a hash of their id.

    Rows without a label are left out; an id that repeats in `labels` counts
    once, with its larger label.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("double").alias("label")))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(most)
    # The sample holds at most `most` small rows, whatever the size of the tables.
    return (docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "_id").select("text", "label"))


def fit_in_task(rows: DataFrame, fit: Callable[[pa.Array, np.ndarray], Model]) -> Model:
    """`fit(texts, labels)` run in one task over the bounded sample; only the model reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        texts = pa.chunked_array([b.column(0) for b in batches], pa.string()).combine_chunks()
        labels = np.concatenate([np.zeros(0), *(b.column(1).to_numpy() for b in batches)])
        order = np.argsort(np.array([hash_text(t) for t in texts], np.uint64), kind="stable")
        model = fit(texts.take(pa.array(order)), labels[order])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(model)), pa.array([np.asarray(v, float).ravel() for v in model.values()],
                                             pa.list_(pa.float64()))], ["name", "numbers"])

    found = rows.repartition(1).mapInArrow(run, "name string, numbers array<double>").collect()
    # Spark runs no task over an empty sample.
    return {r["name"]: np.array(r["numbers"]) for r in found} or fit(pa.array([], pa.string()), np.zeros(0))


def hash_text(text: pa.StringScalar) -> int:
    """A fixed order of texts, so that a fit does not depend on how rows arrive."""
    data = text.as_buffer()
    return zlib.crc32(data) << 32 | zlib.adler32(data)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (logistic fit with softened labels)."""
    ones, zeros = (labels > 0).sum(), (labels <= 0).sum()
    if not ones or not zeros:
        return 0.0, float(np.log((ones + 1) / (zeros + 1)))
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    spread = max(scores.std(), 1e-9)
    x = np.stack([(scores - scores.mean()) / spread, np.ones_like(scores)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * w)
        w = w - step / max(1.0, np.abs(step).max())
    return float(w[0] / spread), float(w[1] - w[0] * scores.mean() / spread)
