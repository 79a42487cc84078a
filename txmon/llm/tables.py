"""Helpers shared by the corpus operators: reading tables, writing stages, and byte-level text in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.sources.store import run_folder

#: Bytes of text that one numpy step works on; a longer document is a step of its own.
STEP_BYTES = 1 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back, which ends its lineage."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str, parts: int) -> Column:
    """The remainder of the id's CRC-32 (of its decimal text; a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % parts


def frugal(run: Callable) -> Callable:
    """``run`` for ``mapInArrow``, after which the worker returns the memory it has freed to the system.

    Workers serve one stage after another, and would otherwise keep what the greediest of them needed.
    """
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return wrapped


def with_columns(df: DataFrame, fields: str, compute: Callable, keep: list[str] | None = None,
                 done: Callable | None = None) -> DataFrame:
    """Append columns computed from ``text`` by ``compute``, batch by batch, in place of columns of the same name.

    ``compute`` takes the batch's text as a binary Arrow array without NULLs and returns one Arrow array per
    field. ``keep`` names the input columns to return (default: all). ``done`` is called as a task ends, to let go of what it kept.
    """
    types = df.sparkSession.createDataFrame([], fields).schema
    new = [f.name for f in types]
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*[F.col(f"`{c}`") for c in kept],
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("__text"))
    schema = df.select(*[F.col(f"`{c}`") for c in kept]).schema
    for f in types:
        schema = schema.add(f)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *compute(batch.column(len(kept)))], names=[*kept, *new])
        if done:
            done()

    return source.mapInArrow(frugal(run), schema)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary Arrow array as one numpy array, and the n + 1 offsets of its values."""
    wide = pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds.astype(np.int64) - bounds[0]


def steps(bounds: np.ndarray, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows whose texts together hold about ``limit`` bytes: first row and the row after the last."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def finite_vector(name: str = "embedding") -> Column:
    """Condition that column ``name`` is a vector without NULL, NaN or infinite components."""
    x = F.col(name).cast("array<double>")
    return F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))), F.lit(False))


def matrix_of(column: pa.Array, width: int = 1) -> np.ndarray:
    """The vectors of a list array without NULLs as rows, padded with zeros to ``width`` or the longest of them."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix
