"""Current rows of a versioned dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """Rows at the greatest ``version_col`` per ``keys``; ties all stay, exact repeats stay repeated.

    Rows with a NULL key or version are ignored. ``rank`` over a per-key window lets Catalyst insert a group
    limit before the shuffle, so only the candidate rows of each key move.
    """
    clean = df.dropna(subset=[*keys, version_col])
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return clean.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
