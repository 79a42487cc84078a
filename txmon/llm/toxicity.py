"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight per term, each term has a small vector, and every pair of terms in a text adds the product of their
vectors, so that combinations count beyond the sum of their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.labelled import SAMPLE, sample
from txmon.llm.rolling import LOWER, Rolling, words
from txmon.llm.tables import fold, frugal, steps, stored, table, texts_of, with_columns

#: Hashed terms, those that the machine keeps, and the length of their vectors.
TERMS, KEPT, RANK = 1 << 18, 4096, 4
#: Terms of texts whose gradients are taken at once.
PAIRS = 1 << 18
#: A term is a word or its first so many bytes, which stand for its inflected forms.
STEMS = (4, 5, 6)
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(97, 123), *range(128, 256)]] = True


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed term of each word and word beginning, repeats included."""
    data = LOWER[data]
    start, end, text = words(data, bounds, _IS_WORD)
    rolling = Rolling(data)
    found = [(text, rolling.hashes(start, end) >> np.uint64(46))]
    for n in STEMS:
        long = end - start >= n
        found.append((text[long], (rolling.hashes(start[long], start[long] + n) + np.uint64(n << 50)) >> np.uint64(46)))
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found]).astype(np.int64)


def _once(text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(text * TERMS + term)
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys // TERMS, keys % TERMS


class Machine:
    """Weights and vectors of the kept terms, and the logistic score of texts given as (text, term) pairs."""

    def __init__(self, kept: np.ndarray, seed: int = 3):
        self.place = np.full(TERMS, -1, np.int32)
        self.place[kept] = np.arange(len(kept))
        self.bias, self.weights = 0.0, np.zeros(len(kept))
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (len(kept), RANK))

    def known(self, text: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = self.place[term]
        own = place >= 0
        text, term = _once(text[own], term[own])
        return text, self.place[term]

    def margins(self, text: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its terms' vectors."""
        v = self.vectors[place]
        sums = np.stack([np.bincount(text, v[:, k], n) for k in range(RANK)], 1)
        squares = np.bincount(text, (v * v).sum(1), n)
        return self.bias + np.bincount(text, self.weights[place], n) + ((sums * sums).sum(1) - squares) / 2, sums

    def fit(self, rows: list[np.ndarray], label: np.ndarray, rounds: int = 300, rate: float = 0.1, decay: float = 2e-4) -> None:
        """Full gradient steps of logistic loss, each parameter with a step size of its own.

        ``rows`` has the places of each text's kept terms. Gradients are summed over parts of about ``PAIRS`` terms.
        """
        n, m = len(label), len(self.weights)
        ends = np.cumsum(list(map(len, rows)))
        cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS)), n])
        parts = [(np.repeat(np.arange(b - a), list(map(len, rows[a:b]))), np.concatenate(rows[a:b]), label[a:b])
                 for a, b in zip(cuts, cuts[1:])]
        self.bias = float(np.log((label.sum() + 1) / (n - label.sum() + 1)))
        seen = [1e-8, np.full(m, 1e-8), np.full((m, RANK), 1e-8)]
        for _ in range(rounds):
            grads = [0.0, decay * self.weights, decay * self.vectors]
            for text, place, target in parts:
                margin, sums = self.margins(text, place, len(target))
                error = (sigmoid(margin) - target) / n
                own = error[text]
                pull = sums[text] - self.vectors[place]
                grads[0] += error.sum()
                grads[1] += np.bincount(place, own, m)
                grads[2] += np.stack([np.bincount(place, own * pull[:, k], m) for k in range(RANK)], 1)
            seen = [s + g * g for s, g in zip(seen, grads)]
            step = [rate * g / np.sqrt(s) for g, s in zip(grads, seen)]
            self.bias, self.weights, self.vectors = self.bias - step[0], self.weights - step[1], self.vectors - step[2]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def telling_terms(count: np.ndarray, hits: np.ndarray, n: int, positive: int, most: int = KEPT) -> np.ndarray:
    """The terms whose presence depends most on the label, by the chi-square statistic; rare ones are left out.

    ``count`` has the number of texts with each term and ``hits`` that of positive ones, out of ``n`` and ``positive``.
    """
    share = max(1, positive) / max(1, n)
    expected = count * share
    score = (hits - expected) ** 2 / np.maximum(expected * (1 - share) * (1 - count / (n + 1)), 1e-9)
    score[(count < 5) | (score < 15)] = 0
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(best[score[best] > 0])


def _terms_by_label(rows: DataFrame) -> DataFrame:
    """Number of texts with each term, and of positive ones; term -1 counts the texts themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, TERMS + 1), np.int64)
        for batch in batches:
            for label, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.append(np.frombuffer(row.as_buffer(), np.int32), -1)  # a row names a term once
                total[:1 + bool(label), own] += 1
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.where(some < TERMS, some, -1), *total[:, some])],
                                         names=["term", "texts", "hits"])

    return rows.mapInArrow(frugal(run), "term long, texts long, hits long").groupBy("term").agg(F.sum("texts"), F.sum("hits"))


def fitted(labelled: DataFrame, label: str) -> Machine:
    """A machine fitted in one task on a bounded number of rows (text, label), reduced by all tasks to their telling terms.

    Without labelled rows nothing is known to be toxic, and every text scores 0. A repeated row counts each time.
    """
    def reduced(texts: pa.Array) -> list[pa.Array]:
        (data, bounds), rows = texts_of(texts), []
        for a, b in steps(bounds):
            text, term = _once(*terms(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]))
            first = np.searchsorted(text, np.arange(b - a + 1))
            rows += [term[i:j].astype(np.int32).tobytes() for i, j in zip(first, first[1:])]
        return [pa.array(rows, pa.binary())]

    rows = stored(with_columns(labelled, "terms binary", reduced, [label]), "terms")
    found = np.array(_terms_by_label(rows).collect(), np.int64).reshape(-1, 3)
    counts = np.zeros((2, TERMS + 1), np.int64)
    counts[:, found[:, 0]] = found[:, 1:].T
    n, positive = counts[:, -1].tolist()
    machine = Machine(telling_terms(*counts[:, :-1].astype(float), n, positive))
    if not n:
        machine.bias = -60.0
        return machine

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (machine.place[np.frombuffer(x.as_buffer(), np.int32)] for x in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p[p >= 0].tobytes() for p in places], pa.binary())],
                                             names=["label", "places"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, found = [], []
        for batch in batches:
            labels += batch.column(0).to_pylist()
            found += [np.frombuffer(x, np.int32) for x in batch.column(1).to_pylist()]
        machine.fit(found, np.array(labels, float))
        yield pa.RecordBatch.from_arrays(
            [pa.array([machine.bias]), *(pa.array([x.tobytes()], pa.binary()) for x in (machine.weights, machine.vectors))],
            names=["bias", "weights", "vectors"])

    model = (rows.mapInArrow(frugal(chosen), "label int, places binary").orderBy(F.xxhash64("places"), "label").coalesce(1)
             .mapInArrow(frugal(fit), "bias double, weights binary, vectors binary").collect()[0])
    machine.bias, machine.weights = model.bias, np.frombuffer(model.weights)
    machine.vectors = np.frombuffer(model.vectors).reshape(-1, RANK)
    return machine


def scored(docs: DataFrame, machine: Machine, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic; NULL and empty texts get the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def compute(texts: pa.Array) -> list[pa.Array]:
        (data, bounds), found = texts_of(texts), []
        for a, b in steps(bounds):
            text, place = shared.value.known(*terms(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]))
            found.append(sigmoid(shared.value.margins(text, place, b - a)[0]))
        return [pa.array(np.concatenate(found))]

    return with_columns(docs, "score double", compute, keep)


def toxicity_machine(spark: SparkSession, folder: str, docs: DataFrame, limit: int = SAMPLE) -> Machine:
    """A machine fitted on the labelled documents whose id's checksum doesn't leave 0 on division by 5."""
    return fitted(sample(docs, table(spark, folder, "labels"), "toxic", 5, 0, limit), "toxic")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, folder, "documents")
    return (scored(docs, toxicity_machine(spark, folder, docs), ["doc_id"])
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
