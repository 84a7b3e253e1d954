"""Proximity streams: close pairs and contact counts while person rows arrive.

Both sides of the distance join read the same landing folder as two streams
and are joined stream-to-stream on the grid cell (with the exact distance
test as the residual condition).  Spark keeps the rows of both sides in its
state store, so a new row pairs with rows that arrived earlier or later, and
each pair is emitted once, in the micro-batch where its second row arrives.
Hot-cell salting needs a count over the whole input and is therefore a
batch-only refinement; the streaming join relies on the state store instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.operators.distance_join import distance_join
from quillgrid.plans.proximity import DEFAULT_RADIUS, PAIR_COLUMNS, people_sides
from quillgrid.session import path_exists, scratch_path
from quillgrid.sources.tables import read_stream_table
from quillgrid.streaming.common import read_log, run_available, write_batch


def _pair_stream(spark: SparkSession, source: str, radius: float, max_files_per_trigger: int | None) -> DataFrame:
    person_side, _ = people_sides(read_stream_table(spark, source, "persons", max_files_per_trigger))
    _, connected_side = people_sides(read_stream_table(spark, source, "persons", max_files_per_trigger))
    return distance_join(
        person_side, connected_side, radius,
        left_x="person_x", left_y="person_y", right_x="connected_x", right_y="connected_y",
        left_id="person_id", right_id="connected_id", salt_rows=None,
    ).select(*PAIR_COLUMNS)


def contact_pairs_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         radius: float = DEFAULT_RADIUS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every close pair to a Parquet table; the file sink and checkpoint make it exactly-once."""
    pairs = _pair_stream(spark, source, radius, max_files_per_trigger)
    query = pairs.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target)
    run_available(query)
    return spark.read.parquet(target)


def contact_counts_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          radius: float = DEFAULT_RADIUS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-connected-id contact counts: each batch's new pairs add to the counts.

    Each micro-batch writes its per-id count increments to a log; the current
    counts (the sum of the increments) are written to ``<target>/current`` after the run.
    """
    pairs = _pair_stream(spark, source, radius, max_files_per_trigger)
    log = os.path.join(target, "increments")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("connected_id").agg(F.count(F.lit(1)).alias("n_contacts")), log, batch_id)

    query = pairs.select("connected_id").writeStream.outputMode("append") \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(handle).start()
    run_available(query)
    current = os.path.join(target, "current")
    current_contact_counts(spark, target).write.mode("overwrite").parquet(current)
    return spark.read.parquet(current)


def current_contact_counts(spark: SparkSession, target: str) -> DataFrame:
    log = os.path.join(target, "increments")
    if not path_exists(spark, log):
        return spark.createDataFrame([], "connected_id string, n_contacts long")
    return read_log(spark, log).groupBy("connected_id").agg(F.sum("n_contacts").cast("long").alias("n_contacts"))


# ----------------------------------------------------- entry points on tables

def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def contact_pairs_stream_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_pairs_stream(spark, base_dir, *_paths(spark, "contact_pairs_stream"))


def contact_counts_stream_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_counts_stream(spark, base_dir, *_paths(spark, "contact_counts_stream"))
