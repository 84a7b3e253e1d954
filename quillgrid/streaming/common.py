"""Shared pieces of the streaming jobs: running to completion and per-batch logs.

Sinks written from ``foreachBatch`` put each micro-batch into its own folder
``<log>/batch=<id>``.  A micro-batch that is replayed after a failure
rewrites the same folder with the same rows, so replays never duplicate
anything, and the query's checkpoint decides which batches are done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (idempotent on replay)."""
    df.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch={int(batch_id)}"))


def read_log(spark: SparkSession, log_dir: str, schema: str | None = None) -> DataFrame:
    """All batches of a log, with the ``batch`` number as a column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch long")
    return reader.parquet(log_dir)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key (null keys are keys too)."""
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def run_available(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, re-raising failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
