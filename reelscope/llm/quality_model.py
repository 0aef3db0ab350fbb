"""Quality classifier: logistic regression on hashed word n-grams.

The model is trained by follow-the-regularised-leader updates on a bounded sample
of labelled documents and applied to every whole text as a sparse dot product: the
mean weight of the text's single words and word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.samples import labelled_sample
from reelscope.llm.text_arrays import rolling_hashes, slices_by_bytes, words_of

HASH_BITS = 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(feature of each word and each pair, bounds of each text): word pairs do not cross texts."""
    words = words_of(texts)
    single = (words.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    pairs = np.append(rolling_hashes(words.hashes, 2), np.uint64(0))[:len(single)]
    pairs = (pairs >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    last = words.first[1:][np.diff(words.first) > 0] - 1
    pairs[last] = single[last]
    return np.column_stack([single, pairs]).ravel(), 2 * words.first


@dataclass
class QualityModel:
    """Weights of the hashed features; the last one is the intercept."""

    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text of a slice."""
        found, bounds = features(texts)
        sums = np.append(0.0, np.cumsum(self.weights[found], dtype=np.float64))
        size = np.maximum(1, np.diff(bounds))
        return 1 / (1 + np.exp(-(self.weights[-1] + (sums[bounds[1:]] - sums[bounds[:-1]]) / size)))


def train(texts: list[str], labels: list[int], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """Follow-the-regularised-leader, one update per text; x is a feature's share of the text."""
    size = (1 << HASH_BITS) + 1
    z, n, scale = np.zeros(size), np.zeros(size), 8.0
    rows = []
    for _, part in slices_by_bytes(pa.array(texts, pa.string())):
        found, bounds = features(part)
        for a, b in zip(bounds[:-1], bounds[1:]):
            index, count = np.unique(found[a:b], return_counts=True)
            rows.append((np.append(index, size - 1), np.append(scale * count / max(1, b - a), 1.0)))

    def weights(index):
        shrunk = np.sign(z[index]) * np.maximum(0, np.abs(z[index]) - l1)
        return -shrunk / ((beta + np.sqrt(n[index])) / alpha + l2)
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index, x = rows[i]
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[i]) * x
            grown = np.sqrt(n[index] + gradient ** 2)
            z[index] += gradient - (grown - np.sqrt(n[index])) / alpha * w
            n[index] += gradient ** 2
    w = weights(np.arange(size))
    w[:-1] *= scale
    return QualityModel(w.astype(np.float32))


def train_on(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel:
    """Train on at most ``sample`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has (doc_id, quality); rows with a null label or text are left out.  Without
    any label the model gives every text the score 0.5.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    rows = labelled_sample(docs, labels, sample)
    return train(rows["text"].to_pylist(), rows["label"].to_pylist())


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that a reader would mark it as good.

    Null, empty and blank texts get the score of the intercept alone.  Other input columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(texts) for _, texts in slices_by_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "score": np.concatenate([np.zeros(0), *scores])})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
