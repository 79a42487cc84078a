"""Registry tables read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txmon import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``{folder}/{name}.parquet``, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}.parquet")


class Registry:
    """The registry tables of one folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replace(self, **tables: DataFrame) -> "Registry":
        """A registry whose named tables are replaced, such as transactions after amendments."""
        other = Registry(self.spark, self.folder)
        other._cache = {**self._cache, **tables}
        return other
