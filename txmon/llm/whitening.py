"""Whiten embeddings with exact statistics from bit-sliced cross-products.

Components are scaled to integers. A batch of rows is stored bit by bit: each bit plane of each dimension is packed into
64-bit words, row after row. The cross-product of two dimensions is then the sum over pairs of their planes of the bits
set in both, weighted by the planes' values, which is exact. Only the sums over all rows leave the tasks; they are
centred as integers, and the covariance is rounded once, before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from txmon.llm.tables import finite_vector, matrix_of, table

#: Components become integers at this scale, shifted by ``OFFSET``; those beyond 2**30 in size count as 2**30.
SCALE, OFFSET, LARGEST = 1024, 100_000, 2**40
#: Rows whose bit planes are compared together.
ROWS = 4096


def scaled(column: pa.Array, width: int = 1) -> np.ndarray:
    return np.floor(np.clip(matrix_of(column, width) * SCALE, -LARGEST, LARGEST)).astype(np.int64)


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of the integer rows ``x``, as Python integers.

    Columns are shifted to begin at 0, so small ranges need few planes; the shift is put back in the result.
    """
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)
    bits = [int(m).bit_length() for m in shifted.max(0)]
    column = np.repeat(np.arange(len(bits)), bits)
    place = np.concatenate([np.arange(b, dtype=np.uint64) for b in bits] or [np.zeros(0, np.uint64)])
    planes = np.zeros((len(column), -(-len(x) // 64) * 8), np.uint8)
    for plane, c, p in zip(planes, column, place):
        raw = np.packbits((shifted[:, c] >> p & np.uint64(1)).astype(bool))
        plane[:len(raw)] = raw
    words = planes.view(np.uint64)
    counts = np.zeros((len(words), len(words)))
    for k, word in enumerate(words):
        counts[k, k:] = counts[k:, k] = np.bitwise_count(words[k:] & word).sum(1, dtype=np.int64)
    exact = 2 * max(bits, default=0) + len(x).bit_length() <= 53
    weights = np.zeros((len(words), len(bits)), float if exact else object)
    weights[np.arange(len(words)), column] = [2 ** int(p) for p in place]
    products = weights.T @ (counts if exact else counts.astype(np.int64).astype(object)) @ weights
    products = (products.astype(np.int64) if exact else products).astype(object)
    low, total = low.astype(object), shifted.sum(0, dtype=np.uint64).astype(object)
    return products + np.outer(low, total) + np.outer(total, low) + len(x) * np.outer(low, low)


def _totals(rows: DataFrame) -> dict[tuple[int, int], int]:
    """Sums over all rows of products of components i and j, where component 0 is 1 throughout."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = scaled(batch.column(0).slice(at, ROWS))
                own = scatter(np.hstack([np.ones((len(x), 1), np.int64), x]))
                if len(own) > len(total):
                    total, own = own, total
                total[:len(own), :len(own)] += own
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], names=["i", "j", "total"])

    found = rows.mapInArrow(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r.i, r.j): int(r.total) for r in found.collect()}


class Whitening(NamedTuple):
    """What whitening needs: rows, sums of the scaled components, and per part its direction and share of the variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float | None]
    identity_error: float


def fitted(rows: DataFrame, parts: int = 8, vector: str = "embedding") -> Whitening:
    """The ``parts`` directions of greatest variance over all usable vectors of ``rows``, fewer if the vectors are shorter.

    Vectors that are NULL or hold NULL or non-finite components are left out, shorter ones count as padded with zeros,
    and repeated rows count each time. A direction without variance can't be whitened; its column is NaN. The driver
    gets one number per pair of dimensions, whatever the number of rows.
    """
    total = _totals(rows.where(finite_vector(vector)).select(F.col(vector).cast("array<double>")))
    n, width = total.get((0, 0), 0), max((j for _, j in total), default=0)
    if not n:
        return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), [], 0.0)
    sums = [total.get((0, j), 0) for j in range(1, width + 1)]
    centred = np.array([[n * total.get((min(i, j), max(i, j)), 0) - sums[i - 1] * sums[j - 1] for j in range(1, width + 1)]
                        for i in range(1, width + 1)], object)
    covariance = (centred / n**2).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:parts], directions[:, ::-1][:, :parts]
    trace = int(np.trace(centred)) / n**2
    varied = values > max(values.max(), 0) * width * np.finfo(float).eps
    directions = directions / np.sqrt(np.where(varied, values, np.nan))
    own = directions[:, varied]
    error = np.abs(own.T @ covariance @ own - np.eye(own.shape[1])).max(initial=0)
    return Whitening(n, np.array(sums, object), directions, [float(v) / trace if trace else None for v in values], float(error))


def whitened(rows: DataFrame, model: Whitening, keep: list[str] | None = None, vector: str = "embedding") -> DataFrame:
    """Rows with a usable vector, with ``whitened`` and ``deviation`` in place of same-named columns.

    ``whitened`` has an entry per part of the model, with mean 0, variance 1 and no correlation over the fitted rows; NULL
    where the part has no variance. ``deviation`` is the squared distance to the mean, exact, in units of 1 / (scale * n).
    ``keep`` names the input columns to return (default: all).
    """
    kept = [c for c in (keep or rows.columns) if c not in ("whitened", "deviation")]
    own = rows.where(finite_vector(vector)).select(*[F.col(f"`{c}`") for c in kept], F.col(vector).cast("array<double>").alias("__vector"))
    schema = own.drop("__vector").schema.add("whitened", ArrayType(DoubleType())).add("deviation", DecimalType(38, 0))
    width, parts = model.directions.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(batch.column(len(kept)), width)[:, :width]
            small = 2 * (model.n * (int(np.abs(x).max(initial=0)) + 1)).bit_length() + 2 + width.bit_length() < 63
            kind = np.int64 if small else object
            away = model.n * x.astype(kind) - model.sums.astype(kind)
            flat = ((away / model.n).astype(float) @ model.directions).ravel()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1],
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * parts, pa.array(flat, mask=np.isnan(flat))),
                 pa.array((away**2).sum(1).tolist(), pa.decimal128(38, 0))], names=schema.names)

    return own.mapInArrow(run, schema)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each.

    ``deviation`` is NULL where it takes more than 63 bits.
    """
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fitted(rows)
    explained = F.array(*[F.lit(e).cast("double") for e in model.explained] or [F.lit(None).cast("double")])
    return (whitened(rows, model, ["vec_id"])
            .select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
            .select("vec_id", (F.col("component") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("component")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
