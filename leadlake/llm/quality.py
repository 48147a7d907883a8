"""A text quality classifier: a byte-level convolutional network in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import map_texts
from leadlake.llm.sampling import bounded

#: Labelled documents that the network learns from, and the longest text among them in characters.
DOCUMENTS, LONGEST = 2_500, 50_000
#: Filters, bytes that a filter sees, and filter positions in a chunk. Neighbouring chunks
#: overlap by the bytes that a filter sees, less one.
FILTERS, WIDTH, CHUNK = 8, 5, 256
#: Passes over the sample, documents in a step, and step size.
PASSES, BATCH, RATE = 8, 16, 0.02


class ByteNetwork:
    """Filters over all bytes, the largest response in each chunk, and a logistic output.

    The output sees the mean and the maximum over all chunks of a document, so each part of
    a text counts, however long it is.
    """

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.taps = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, np.float32)
        self.weights = draw.normal(0, 0.3, 2 * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def _pooled(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes with padding, the chunks' largest responses, and where the responses were."""
        data = np.frombuffer(text.encode() + bytes(WIDTH), np.uint8)
        n = len(data) - WIDTH + 1
        chunks = -(-n // CHUNK)
        response = np.full((chunks * CHUNK, FILTERS), -np.inf, np.float32)
        response[:n] = self.taps[0][data[:n]]
        for k in range(1, WIDTH):
            response[:n] += self.taps[k][data[k:k + n]]
        response = response.reshape(chunks, CHUNK, FILTERS)
        where = response.argmax(axis=1)
        largest = np.take_along_axis(response, where[:, None], axis=1)[:, 0] + self.shift
        return data, np.maximum(largest, 0), where + CHUNK * np.arange(chunks)[:, None]

    def _output(self, pooled: np.ndarray) -> float:
        features = np.concatenate((pooled.mean(axis=0), pooled.max(axis=0)))
        return float(1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias[0], -30, 30))))

    def score(self, text: str) -> float:
        """Probability of label 1."""
        return self._output(self._pooled(text)[1])

    def train(self, texts: list[str], labels: list[int], seed: int = 1) -> None:
        """Fit all weights to the labels by stochastic gradients (Adam)."""
        draw, parts = np.random.default_rng(seed), (self.taps, self.shift, self.weights, self.bias)
        moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in parts], 0
        for _ in range(PASSES):
            order = draw.permutation(len(texts))
            for i in range(0, len(order), BATCH):
                slopes = [np.zeros_like(p) for p in parts]
                for j in order[i:i + BATCH]:
                    self._add_slopes(slopes, texts[j], labels[j])
                step += 1
                for p, g, (m, v) in zip(parts, slopes, moments):
                    g /= BATCH
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    def _add_slopes(self, slopes: list[np.ndarray], text: str, label: int) -> None:
        data, pooled, where = self._pooled(text)
        error = self._output(pooled) - label
        slopes[2] += error * np.concatenate((pooled.mean(axis=0), pooled.max(axis=0)))
        slopes[3] += error
        back = np.repeat(error * self.weights[None, :FILTERS] / len(pooled), len(pooled), axis=0)
        back[pooled.argmax(axis=0), np.arange(FILTERS)] += error * self.weights[FILTERS:]
        back *= pooled > 0
        slopes[1] += back.sum(axis=0)
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (data[where + k], np.arange(FILTERS)[None]), back)


def train(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learn ``labels.quality`` from a bounded sample of the labelled documents.

    Without any there is nothing to learn: all texts then score 0.5, which rejects none.
    """
    known = (labels.where("quality IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= LONGEST)
    rows = texts.join(bounded(known, DOCUMENTS), "doc_id").select("text", "quality", "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    network = ByteNetwork()
    if not rows:
        network.weights[:] = 0
        return network
    network.train([r.text for r in rows], [r.quality for r in rows])
    return network


def score(docs: DataFrame, network: ByteNetwork, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """How likely each document's whole text has label 1: ``keep``, ``score`` and ``predicted``.

    ``predicted`` is 1 from a score of 0.5. NULL is scored as the empty text is. Repeated rows give
    repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start():
        return lambda texts: [[shared.value.score(t) for t in texts]]

    return map_texts(docs, "score double", start, keep).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
