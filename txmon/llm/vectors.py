"""Exact top-k search by integer inner product, pruning whole blocks of rows by score bounds.

Rows lie in blocks of neighbouring ids. For a query, a block can't score above the sum over terms (here vector
components) of the query's weight times the block's largest, or for a negative weight smallest, value. Blocks are
taken in falling order of that bound and scored through their forward index until the bound of the next block is
below every query's kth score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from txmon.llm.tables import stored, table

#: Rows in a block, in a range of blocks that one task searches, and queries in a bundle.
BLOCK, RANGE, BUNDLE = 256, 8192, 512


def quantised(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector: floor(scale * component) of each embedding.

    Rows without an id or vector, and vectors with a NULL, NaN or infinite component, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (rows.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")))


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows gathered by tasks into bundles of ``size``: ids and vectors as bytes, padded with zeros to one width."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a in range(0, len(ids), size):
                part = batch.column(1).slice(a, size)
                lengths = np.diff(part.offsets.to_numpy())
                matrix = np.zeros((len(part), max(1, lengths.max())))
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = part.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.binary()) for x in (ids[a:a + size].tobytes(), matrix.tobytes())], names=["ids", name])

    return rows.mapInArrow(run, f"ids binary, {name} binary")


def _matrix(raw: bytes, ids: bytes) -> np.ndarray:
    return np.frombuffer(raw).reshape(len(ids) // 8, -1)


def _widened(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix


def search(queries: tuple[bytes, bytes], blocks: list[tuple[bytes, bytes]], k: int) -> tuple[tuple[np.ndarray, ...], int]:
    """Query ids, vector ids and scores of the ``k`` best rows of ``blocks`` for each query of a bundle.

    Also returns how often a query could skip a block.
    """
    ids, q = np.frombuffer(queries[0], np.int64), _matrix(queries[1], queries[0])
    index = [(np.frombuffer(i, np.int64), _matrix(m, i)) for i, m in blocks]
    width = max([q.shape[1], *(m.shape[1] for _, m in index)])
    q, index = _widened(q, width), [(i, _widened(m, width)) for i, m in index]
    bounds = np.stack([np.maximum(q, 0) @ m.max(0) + np.minimum(q, 0) @ m.min(0) for _, m in index])
    best = np.full((len(ids), k), -np.inf)
    who = np.full((len(ids), k), np.iinfo(np.int64).max)
    scored = 0
    for turn in np.argsort(-bounds, axis=0, kind="stable"):
        open_ = bounds[turn, np.arange(len(ids))] >= best[:, -1]
        if not open_.any():
            break
        scored += int(open_.sum())
        for b in set(turn[open_].tolist()):
            mine = np.flatnonzero(open_ & (turn == b))
            other, forward = index[b]
            scores = q[mine] @ forward.T
            scores[ids[mine, None] == other] = -np.inf
            s = np.hstack([best[mine], scores])
            w = np.hstack([who[mine], np.broadcast_to(other, scores.shape)])
            keep = np.lexsort((w, -s))[:, :k]
            best[mine], who[mine] = np.take_along_axis(s, keep, 1), np.take_along_axis(w, keep, 1)
    rows, places = np.nonzero(best > -np.inf)
    return (ids[rows], who[rows, places], best[rows, places].astype(np.int64)), bounds.size - scored


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5, skipped: Accumulator | None = None) -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows; ties go to the smaller vec_id.

    Both sides have vec_id and an integral-valued ``vector``; shorter vectors count as padded with zeros. A row with the
    query's own id is no candidate; repeated rows of another id each count, and a repeated query is answered once.
    Each range of blocks meets every bundle of queries, one at a time, and returns ``k`` rows per query; no pairs of
    rows are formed outside a block. ``skipped`` counts the pairs of query and block that bounds ruled out: many where
    neighbouring ids have similar vectors, none where vectors are spread at random.
    """
    rows = stored(rows, "vectors")
    ranges = max(1, -(-rows.count() // RANGE))
    blocks = stored(_packed(rows.withColumn("__spread", F.rand(1)).repartitionByRange(ranges, "vec_id", "__spread")
                            .sortWithinPartitions("vec_id").select("vec_id", "vector"), BLOCK, "vectors")
                    .withColumn("range", F.spark_partition_id()), "blocks")
    last = blocks.agg(F.max("range")).first()[0]
    asked = (_packed(queries.dropDuplicates(["vec_id"]).select("vec_id", "vector"), BUNDLE, "vectors")
             .withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(last or 0)))))
    both = (blocks.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
            .repartition("range").sortWithinPartitions("range", "asks").select("range", "asks", "ids", "vectors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, index = None, []
        for batch in batches:
            for at, asks, ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                if at != place:
                    place, index = at, []
                if not asks:
                    index.append((ids, vectors))
                elif index:
                    columns, left_out = search((ids, vectors), index, k)
                    if skipped is not None:
                        skipped.add(left_out)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (both.mapInArrow(run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = quantised(table(spark, folder, "embeddings"))
    return top_k(rows.where(F.col("vec_id") % 50 == 0), rows)
