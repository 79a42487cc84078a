"""Structured Streaming versions of ingest, activity, price series and alert detection.

Each job reads a growing folder of Parquet files as a stream and hands every micro-batch to the batch code of
:mod:`txmon.plans`. Results are written per batch id, so a batch replayed after a failure overwrites its own
output instead of doubling it, and the checkpoint records which batches are complete.
"""
