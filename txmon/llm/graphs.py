"""Approximate nearest neighbours by inner product, from a robust-pruned directed graph per shard.

Vectors of a shard get one more component that makes them equally long, so the largest inner product is the smallest
distance. They enter the graph in growing batches: a greedy search from the vectors already in it proposes neighbours, and
pruning keeps one only if no nearer kept neighbour is much closer to it, so that edges point in diverse directions. Edges
also lead back, with the same pruning. A query walks every shard's graph with a beam of its best vectors so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmon.llm.tables import finite_vector, matrix_of, stored, table

#: Distinct vectors in a shard, about; edges of a vector; beam widths while building and searching.
SHARD, EDGES, BUILD, BEAM = 8192, 32, 64, 128
#: A neighbour is dropped if a kept one is this many times closer to it than the vector itself.
RELAXED = 1.2
#: Queries searched together, and such bundles that one task answers.
BUNDLE, BUNDLES = 256, 32


def _distances(points: np.ndarray, which: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Squared distances from each query to its own row of points, all of length 1; infinite for the missing point -1."""
    return np.where(which < 0, np.inf, 2 - 2 * np.matmul(points[which], query[:, :, None])[:, :, 0])


def beam_search(points: np.ndarray, edges: np.ndarray, size: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``width`` nearest points met on a walk through the first ``size`` points, and their distances.

    The walk starts from ``width`` points spread over the graph, and goes on from the nearest one not yet visited until all
    in the beam are. Points are -1 where there are fewer than ``width``.
    """
    n, at = len(queries), np.arange(len(queries))
    entry = np.unique(np.linspace(0, size - 1, min(size, width)).astype(np.int32))
    beam = np.full((n, width), -1, np.int32)
    beam[:, :len(entry)] = entry
    met = np.zeros((n, len(points) + 1), bool)
    met[:, entry] = True
    far, open_ = _distances(points, beam, queries), beam >= 0
    order = np.argsort(far, axis=1)
    beam, far, open_ = (np.take_along_axis(x, order, 1) for x in (beam, far, open_))
    while len(at):
        going = open_[at].any(1)
        at = at[going]
        if not len(at):
            break
        pick = open_[at].argmax(1)
        open_[at, pick] = False
        next_ = edges[beam[at, pick]]
        next_ = np.where(met[at[:, None], next_], -1, next_)
        met[at[:, None], next_] = True
        away = _distances(points, next_, queries[at])
        every = np.hstack([far[at], away])
        order = np.argpartition(every, width - 1, axis=1)[:, :width]
        order = np.take_along_axis(order, np.argsort(np.take_along_axis(every, order, 1), axis=1), 1)
        far[at] = np.take_along_axis(every, order, 1)
        beam[at] = np.take_along_axis(np.hstack([beam[at], next_]), order, 1)
        open_[at] = np.take_along_axis(np.hstack([open_[at], next_ >= 0]), order, 1)
    return beam, far


def robust_prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, far: np.ndarray, edges: int) -> np.ndarray:
    """At most ``edges`` neighbours for each point of ``own``, out of its candidates ``near`` in order of distance ``far``."""
    near = np.where(near == own[:, None], -1, near)
    vectors = points[near]
    between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    left, rows = near >= 0, np.arange(len(own))
    kept = np.full((len(own), edges), -1, np.int32)
    for k in range(edges):
        if not left.any():
            break
        first = left.argmax(1)
        some = left[rows, first]
        kept[some, k] = near[rows, first][some]
        left &= ~some[:, None] | (RELAXED**2 * between[rows, first] > far)
        left[rows, first] = False
    return kept


def graph(points: np.ndarray) -> np.ndarray:
    """Neighbours of every point, -1 where it has fewer than ``EDGES``."""
    n, done = len(points), 1
    edges = np.full((n + 1, EDGES), -1, np.int32)  # the last row serves the missing point -1
    while done < n:
        own = np.arange(done, min(n, 2 * done, done + 512), dtype=np.int32)
        near, far = beam_search(points, edges, done, points[own], BUILD)
        edges[own] = robust_prune(points, own, near, far, EDGES)
        source, target = np.repeat(own, EDGES), edges[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        back = np.unique(target)
        # each neighbour's candidates: the edges it has and the nearest of the points that now lead to it
        away = ((points[source] - points[target])**2).sum(1)
        order = np.lexsort((away, target))
        source, target = source[order], target[order]
        nth = np.arange(len(target)) - np.searchsorted(target, target)
        fits = nth < EDGES
        extra = np.full((len(back), EDGES), -1, np.int32)
        extra[np.searchsorted(back, target[fits]), nth[fits]] = source[fits]
        near = np.hstack([edges[back], extra])
        far = _distances(points, near, points[back])
        order = np.argsort(far, axis=1)
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        room = (near >= 0).sum(1) <= EDGES
        edges[back[room]] = near[room][:, :EDGES]
        edges[back[~room]] = robust_prune(points, back[~room], near[~room], far[~room], EDGES)
        done = int(own[-1]) + 1
    return edges


def _equally_long(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to a greatest length of 1, with a component more that gives all of them that length."""
    short = vectors / np.abs(vectors).max()
    length = (short**2).sum(1)
    return np.hstack([short, np.sqrt(length.max() - length)[:, None]]).astype(np.float32) / np.float32(np.sqrt(length.max()))


def shard_graphs(rows: DataFrame, copies: int, vector: str = "embedding", shard: int = SHARD) -> DataFrame:
    """One row per shard: ids and vectors of its points, how many ids each has, and their edges.

    Equal vectors are one point, with the ``copies`` smallest of their ids. Vectors are dealt to shards by their hash, so
    a shard has about ``shard`` points.
    """
    order = Window.partitionBy("vector").orderBy("vec_id")
    own = (_usable(rows, vector).dropDuplicates(["vec_id", "vector"]).withColumn("__nth", F.row_number().over(order))
           .where(F.col("__nth") <= copies).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    own = stored(own, "points")
    shards = max(1, -(-own.count() // shard))

    def built(points: pa.Table) -> pa.Table:
        points = points.combine_chunks()
        ids, vectors = (points.column(c).combine_chunks() for c in ("ids", "vector"))
        matrix = matrix_of(vectors)
        raw = (ids.flatten().to_numpy().tobytes(), np.diff(ids.offsets.to_numpy()).astype(np.int64).tobytes(),
               matrix.tobytes(), graph(_equally_long(matrix)).tobytes())
        return pa.table([points.column("shard").slice(0, 1), *(pa.array([x], pa.binary()) for x in raw)],
                        names=["shard", "ids", "counts", "vectors", "edges"])

    return stored(own.withColumn("shard", F.pmod(F.xxhash64("vector"), shards).cast("int")).groupBy("shard")
                  .applyInArrow(built, "shard int, ids binary, counts binary, vectors binary, edges binary"), "graphs")


def _usable(rows: DataFrame, vector: str) -> DataFrame:
    """vec_id and vector of the rows with an id and a finite vector other than zero."""
    x = F.col(vector).cast("array<double>")
    return (rows.where(F.col("vec_id").isNotNull() & finite_vector(vector) & F.exists(x, lambda v: v != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector")))


class _Shard:
    def __init__(self, ids: bytes, counts: bytes, vectors: bytes, edges: bytes):
        self.ids, self.counts = np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(len(self.counts), -1)
        self.points, self.edges = _equally_long(self.vectors), np.frombuffer(edges, np.int32).reshape(-1, EDGES)
        self.first = np.cumsum(self.counts) - self.counts

    def search(self, asked: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query ids, vector ids and inner products of the points found nearest to each query, all ids of a point included."""
        width = self.vectors.shape[1]
        query = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
        longest = np.sqrt((query**2).sum(1))[:, None]
        unit = np.hstack([query / np.where(longest > 0, longest, 1), np.zeros((len(query), 1))]).astype(np.float32)
        beam, _ = beam_search(self.points, self.edges, len(self.points), unit, max(BEAM, k + 1))
        row, place = np.nonzero(beam[:, :k + 1] >= 0)
        point = beam[row, place]
        score = np.einsum("rd,rd->r", self.vectors[point], query[row])
        each = np.repeat(np.arange(len(point)), self.counts[point])
        nth = np.arange(len(each)) - np.searchsorted(each, each)
        other = self.ids[self.first[point][each] + nth]
        keep = other != asked[row[each]]
        return asked[row[each]][keep], other[keep], score[each][keep]


def nearest(queries: DataFrame, rows: DataFrame, k: int = 20, vector: str = "embedding", shard: int = SHARD) -> DataFrame:
    """The ``k`` rows found nearest to each query, by inner product in double precision; ties go to the smaller vec_id.

    The result has query_id, rank, vec_id and score. Rows without an id, and vectors that are NULL, zero or hold NULL or
    non-finite components, take no part; shorter vectors count as padded with zeros. A row with the query's own id is no
    candidate, a repeated query is answered once, and repeated rows are one candidate. The search is approximate, but
    scores are exact, copies of a vector are found together, and where a shard has no more than ``BEAM`` points all of
    them are seen.
    """
    graphs = shard_graphs(rows, k + 1, vector, shard)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BUNDLE):
                part = batch.slice(at, BUNDLE)
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                    part.column(0).to_numpy().tobytes(), matrix_of(part.column(1)).tobytes())], names=["ids", "vectors"])

    bundles = stored(_usable(queries, vector).dropDuplicates(["vec_id"]).mapInArrow(packed, "ids binary, vectors binary"), "queries")
    parts = max(1, -(-bundles.count() // BUNDLES))
    number = graphs.agg(F.max("shard")).first()[0]
    asked = (bundles.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(number or 0))))
             .withColumn("part", F.pmod(F.xxhash64("ids"), parts).cast("int")).withColumn("asks", F.lit(True)))
    both = (graphs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("asks", F.lit(False))
            .unionByName(asked, allowMissingColumns=True).repartition("shard", "part").sortWithinPartitions("shard", "part", "asks")
            .select("shard", "part", "asks", "ids", "counts", "vectors", "edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, index = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                shard, part, asks, ids, counts, vectors, edges = (c[i].as_py() for c in batch.columns)
                if not asks:
                    place, index = (shard, part), _Shard(ids, counts, vectors, edges)
                elif place == (shard, part):
                    query = np.frombuffer(ids, np.int64)
                    columns = index.search(query, np.frombuffer(vectors).reshape(len(query), -1), k)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (both.mapInArrow(run, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings found nearest to every twentieth one."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(rows.where(F.col("vec_id") % 20 == 0), rows)
