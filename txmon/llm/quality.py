"""Quality scores from random-indexing word vectors and a small neural network.

Each token has a fixed random index vector. A word's vector is the sum of the index vectors of its neighbours over the
whole corpus. A document is the mean of its words' vectors and index vectors and the likeness of neighbouring tokens; a
two-layer network turns these into a probability, whose temperature is set on rows that it wasn't fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.labelled import SAMPLE, sample
from txmon.llm.rolling import Rolling, mixed
from txmon.llm.tables import fold, steps, table, texts_of, with_columns

#: Hashed tokens and dimensions of their vectors; a stripe is a run of tokens whose sums travel together.
TOKENS, WIDTH, STRIPE, HIDDEN = 1 << 14, 32, 512, 24
#: Space, then letters and digits, then everything else.
_KIND = np.full(256, 2, np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def index_vectors() -> np.ndarray:
    """Random vectors of four entries +1 or -1, the same in every task."""
    random = np.random.default_rng(11)
    vectors = np.zeros((TOKENS, WIDTH), np.float32)
    for _ in range(4):
        vectors[np.arange(TOKENS), random.integers(0, WIDTH, TOKENS)] = random.choice([-1, 1], TOKENS)
    return vectors


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed token of each run of letters and digits, and of each run of other signs."""
    kind = _KIND[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[bounds] = True
    start = np.flatnonzero(new)
    start, end = start[:-1], start[1:]
    own = kind[start] > 0 if len(start) else np.zeros(0, bool)
    start, end = start[own], end[own]
    return np.searchsorted(bounds, start, side="right") - 1, (Rolling(data).hashes(start, end) % np.uint64(TOKENS)).astype(np.int64)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from the neighbours of every token of every document, of unit length around their mean.

    A task adds up its own documents first, so what is shuffled and sent to the driver has a fixed size per task.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros(TOKENS * WIDTH)
        for batch in batches:
            data, bounds = texts_of(batch.column(0))
            for a, b in steps(bounds):
                text, token = tokens(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                near = text[1:] == text[:-1]
                left, right = token[:-1][near], token[1:][near]
                pairs = np.sort(np.concatenate([left * TOKENS + right, right * TOKENS + left]))
                first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else pairs
                count, pairs = np.diff(np.append(first, len(pairs))), pairs[first]
                near_vectors = index[pairs % TOKENS] * count[:, None]
                word = pairs // TOKENS
                begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else word
                if len(begin):
                    total.reshape(TOKENS, WIDTH)[word[begin]] += np.add.reduceat(near_vectors, begin)
        stripes = total.reshape(-1, STRIPE * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(stripes))), pa.array([s.tobytes() for s in stripes], pa.binary())],
                                         names=["stripe", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, sums in zip(*(c.to_pylist() for c in batch.columns)):
                total[stripe] = total.get(stripe, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([s.tobytes() for s in total.values()], pa.binary())],
                                         names=["stripe", "sums"])

    shape = "stripe long, sums binary"
    rows = (docs.select(F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")).mapInArrow(add_up, shape)
            .repartition("stripe").mapInArrow(merge, shape).collect())  # TOKENS * WIDTH numbers in all
    vectors = np.zeros((TOKENS // STRIPE, STRIPE * WIDTH))
    for row in rows:
        vectors[row.stripe] = np.frombuffer(row.sums)
    vectors = vectors.reshape(TOKENS, WIDTH)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors -= vectors.mean(0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(data: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A row per text: means over its tokens, and how alike neighbouring tokens are; zeros without tokens.

    ``vectors`` holds word vectors and index vectors side by side.
    """
    text, token = tokens(data, bounds)
    n = len(bounds) - 1
    result = np.zeros((n, vectors.shape[1] + 2), np.float32)
    first = np.searchsorted(text, np.arange(n + 1))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        own = vectors[token]
        count = np.diff(first)[full]
        result[full, :-2] = np.add.reduceat(own, first[full]) / count[:, None]
        near = np.zeros(len(token), np.float32)
        near[1:] = np.where(text[1:] == text[:-1], token[1:] == token[:-1], 0)
        result[full, -2] = np.add.reduceat(near, first[full]) / count
        result[full, -1] = np.linalg.norm(result[full, :-2], axis=1)
    return result


class Network:
    """A hidden layer of rectified units and a logistic output, over standardised inputs."""

    def __init__(self, inputs: np.ndarray, label: np.ndarray, rounds: int = 60, rate: float = 0.01):
        random = np.random.default_rng(5)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-4
        fit = random.random(len(label)) < 0.8
        x, y = (inputs[fit] - self.mean) / self.scale, label[fit]
        self.layers = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       random.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(rounds):
            for own in np.array_split(random.permutation(len(y)), max(1, len(y) // 256)):
                step += 1
                hidden = np.maximum(x[own] @ self.layers[0] + self.layers[1], 0)
                error = (_sigmoid(hidden @ self.layers[2] + self.layers[3]) - y[own]) / max(1, len(own))
                back = error[:, None] * self.layers[2] * (hidden > 0)
                grads = [x[own].T @ back + 1e-4 * self.layers[0], back.sum(0), hidden.T @ error + 1e-4 * self.layers[2], error.sum()]
                for k, g in enumerate(grads):
                    first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
                    self.layers[k] = self.layers[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if (~fit).any():
            margin, y = self.margins(inputs[~fit]), label[~fit]
            losses = [(-np.log(np.where(y > 0, p := np.clip(_sigmoid(margin / t), 1e-9, 1 - 1e-9), 1 - p)).mean(), t)
                      for t in np.geomspace(0.25, 8, 61)]
            self.temperature = min(losses)[1]

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.maximum((inputs - self.mean) / self.scale @ self.layers[0] + self.layers[1], 0)
        return hidden @ self.layers[2] + self.layers[3]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(inputs) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _pooled_texts(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    data, bounds = texts_of(texts)
    return np.concatenate([pooled(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], vectors) for a, b in steps(bounds)])


def fitted(labelled: DataFrame, label: str, vectors) -> Network:
    """A network fitted on a bounded number of rows (text, label), which tasks reduce to a short vector each."""
    def reduced(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in _pooled_texts(texts, vectors.value)], pa.binary())]

    rows = with_columns(labelled, "pooled binary", reduced, [label]).orderBy(F.xxhash64("pooled")).collect()
    width = vectors.value.shape[1] + 2
    inputs = np.frombuffer(b"".join(r.pooled for r in rows), np.float32).reshape(-1, width).astype(float)
    if not len(rows):
        inputs, labels = np.zeros((1, width)), np.array([0.5])
    else:
        labels = np.array([r[label] for r in rows], float)
    return Network(inputs, labels)


def score_quality(spark: SparkSession, folder: str, limit: int = SAMPLE) -> DataFrame:
    """Quality of every document; NULL and empty texts are scored as texts without tokens.

    The network learns from labelled documents whose id's checksum doesn't leave 1 on division by 3.
    """
    docs = table(spark, folder, "documents")
    vectors = spark.sparkContext.broadcast(np.hstack([context_vectors(docs), index_vectors()]))
    network = spark.sparkContext.broadcast(fitted(sample(docs, table(spark, folder, "labels"), "quality", 3, 1, limit), "quality", vectors))

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(network.value.scores(_pooled_texts(texts, vectors.value)))]

    return (with_columns(docs, "score double", compute, ["doc_id"])
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
