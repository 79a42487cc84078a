"""Labelled documents for fitting a classifier: a bounded sample, split by the id's checksum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmon.llm.tables import fold

#: Labelled documents that a classifier is fitted on at most; the scores cover all documents.
SAMPLE = 12_000


def sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int, limit: int = SAMPLE) -> DataFrame:
    """text and ``label`` (0 or 1) of at most ``limit`` labelled documents, taken in the order of a hash of their ids.

    Leaves out ids whose checksum falls into the held-out part, and labels that are NULL or neither 0 nor 1; of
    several labels for an id the highest counts. The sample's ids and labels are a few bytes a row, so they are sent
    to the documents rather than the reverse.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold("doc_id", parts) != held_out))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("__label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("__label").alias(label)))
