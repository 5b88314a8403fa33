"""Text quality from bytes: a small convolutional network in numpy.

Every filter reads WIDTH bytes at each place of a text.  A text is read in
chunks that overlap by a filter's width less one, so that every place of the
whole text is seen once; the strongest answer of each filter over all chunks is
kept, and a logistic layer turns these maxima into one probability of good
quality.  Filters and layer are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.texts import Block, blocks, fold, labelled_sample, portions, table

WIDTH = 6
FILTERS = 12
CHUNK = 1 << 14

#: Labelled documents the network is trained on at most, and passes over them.
TRAIN_ROWS = 3_000
EPOCHS = 16
#: Scores from here on count as good quality.
GOOD = 0.3


class Network(NamedTuple):
    """``taps[k, byte]`` is what a byte adds to each filter at place k of its window."""

    taps: np.ndarray
    bias: np.ndarray
    layer: np.ndarray
    offset: float

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Each filter's answer at every place of ``data`` that has a whole window."""
        places = len(data) - WIDTH + 1
        out = np.take(self.taps[0], data[:places], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.taps[k], data[k:k + places], axis=0)
        return out

    def score(self, maxima: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(maxima @ self.layer + self.offset, -30, 30)))


def padded(data: np.ndarray) -> np.ndarray:
    """A text's bytes and zeros for the windows that reach past its end."""
    return np.concatenate([data, np.zeros(WIDTH - 1, dtype=np.uint8)])


def block_maxima(block: Block, network: Network) -> np.ndarray:
    """Per text of a block, each filter's strongest answer over all chunks, 0 at least."""
    lengths = np.diff(block.bounds)
    data = np.zeros(len(block.data) + block.rows * (WIDTH - 1), dtype=np.uint8)
    firsts = block.bounds[:-1] + np.arange(block.rows) * (WIDTH - 1)
    data[np.arange(len(block.data)) + np.repeat(np.arange(block.rows) * (WIDTH - 1), lengths)] = block.data
    best = np.full((block.rows, FILTERS), -np.inf, dtype=np.float32)
    for start in range(0, len(data) - WIDTH + 1, CHUNK):
        answers = network.answers(data[start:start + CHUNK + WIDTH - 1])
        a, b = np.searchsorted(firsts, [start, start + len(answers)], side="left")
        a = a - 1 if a == len(firsts) or firsts[a] > start else a
        rows = np.arange(a, b)
        # Windows that begin in the padding read zeros and the next text: they belong to no text.
        for row, begin, end in zip(rows, np.maximum(firsts[rows], start) - start, np.minimum(firsts[rows] + lengths[rows], start + len(answers)) - start, strict=True):
            if end > begin:
                np.maximum(best[row], answers[begin:end].max(axis=0), out=best[row])
    return np.where(np.isfinite(best), np.maximum(best + network.bias, 0), 0)


def train(texts: list[str], good: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit the network by Adam; a filter learns at the place where it answered most strongly."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(np.mean(good), 0.02, 0.98)) if len(good) else 0.5
    parts = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.choice([-0.5, -0.5, 0.5], FILTERS).astype(np.float32), np.array([0.5], np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    encoded = [padded(np.frombuffer((t or "").encode(), dtype=np.uint8)) for t in texts]
    step = 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            network = Network(parts[0], parts[1], parts[2], float(parts[3][0]))
            slopes = [np.zeros_like(p) for p in parts]
            for i in batch:
                data = encoded[i]
                if len(data) < WIDTH:
                    continue
                answers = network.answers(data)
                places = answers.argmax(axis=0)
                top = answers[places, np.arange(FILTERS)] + network.bias
                top = np.where(top > 0, top, np.float32(0.05) * top)  # a little slope below 0 keeps idle filters learning
                error = float(network.score(top[None])[0]) - good[i]
                error *= 0.5 / (share if good[i] else 1 - share) / len(batch)
                back = error * network.layer * np.where(top > 0, 1, 0.05)
                for k in range(WIDTH):
                    slopes[0][k, data[places + k], np.arange(FILTERS)] += back
                slopes[1] += back
                slopes[2] += error * top
                slopes[3] += error
            step += 1
            rate = 0.02 * (1 - epoch / epochs) + 0.001
            for p, g, (m, v) in zip(parts, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return Network(parts[0], parts[1], parts[2], float(parts[3][0]))


def block_scores(texts: pa.Array, network: Network) -> np.ndarray:
    """The probability of good quality of each whole text."""
    scores = [network.score(block_maxima(block, network)) for block in blocks(texts)]
    return np.concatenate(scores) if scores else np.zeros(0)


def score_texts(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(block_scores(batch.column("text"), shared.value), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """A network learned from labelled documents outside fold 0."""
    texts, good = labelled_sample(docs, labels, "quality", TRAIN_ROWS)
    return train(texts, good)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Null and empty texts get the score of a text in which no filter answers.
    Without labels the untrained network scores.  Repeated rows are scored each.
    """
    docs = table(spark, root, "documents")
    scored = score_texts(docs, fit(docs, table(spark, root, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network, learned from ``labelled`` and ``labels``, does not reject, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(labelled, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, "text")):
            yield batch.filter(pa.array(block_scores(batch.column("text"), shared.value) >= GOOD))

    return docs.mapInArrow(run, docs.schema)
