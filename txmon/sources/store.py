"""Shared folders for the stage outputs of a job."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs write their stage outputs under it")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared root, unique to this run."""
    return f"{shared_root(spark)}/txmon-{label}-{uuid.uuid4().hex[:12]}"


def read_if_written(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet; any other read error is raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
