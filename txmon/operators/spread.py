"""Dealing rows to tasks: joins on keys of which one may have a large share of the rows, and tasks of even size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of tasks over which the rows of one key are spread; the lookup table is repeated as often.
PARTS = 8


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys`` into ``spark.sql.shuffle.partitions`` tasks.

    Adaptive execution merges small partitions by their compressed size, but sorted rows take about ten times that in memory.
    It leaves a given number of partitions as it is, so that a task's memory doesn't grow with the input.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def spread_left_join(rows: DataFrame, lookup: DataFrame, key: str, by: str) -> DataFrame:
    """``rows`` left-joined to ``lookup`` on ``key``, where the rows of one key are spread over tasks by their value of ``by``.

    After a plain join, later grouping by ``key`` and other columns stays in the join's partitioning, which keeps all rows of
    a frequent key in one task and keeps adaptive execution from splitting it. Here such grouping combines rows before a
    shuffle of its own.
    """
    part = F.pmod(F.hash(by), F.lit(PARTS))
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt(rows.withColumn("_part", part), key, "_part").join(repeated, [key, "_part"], "left").drop("_part")
