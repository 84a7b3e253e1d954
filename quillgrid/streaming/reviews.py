"""Review streams: summaries kept current and the current-reviews upsert.

Reviews arrive as Parquet files in a landing folder, in ``loaded_at`` order,
in batches of any size.  Each job checkpoints its progress; restarting with
the same checkpoint folder continues where it stopped, and the final tables
do not depend on where the batch boundaries fell.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.functions.columns import code_point_length, is_liked_review, utc_day
from quillgrid.operators.materialize import materialize
from quillgrid.plans import reviews as R
from quillgrid.plans import text as X
from quillgrid.session import path_exists, scratch_path
from quillgrid.sources.tables import read_stream_table
from quillgrid.streaming.common import latest_per_key, read_log, run_available, write_batch

DEFAULT_LATENESS_DAYS = 7


def score_stats_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-score summary of liked reviews, kept by a stateful streaming aggregation.

    Each micro-batch writes the updated score rows; the current table is the
    latest row per score.
    """
    reviews = read_stream_table(spark, source, "book_reviews", max_files_per_trigger)
    length = code_point_length("text")
    agg = reviews.where(is_liked_review()).groupBy("score").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(length).alias("avg_len"),
        F.min(length).alias("min_len"), F.max(length).alias("max_len"))
    log = os.path.join(target, "updates")
    query = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).foreachBatch(lambda df, bid: write_batch(df, log, bid)).start()
    run_available(query)
    return current_score_stats(spark, target)


def current_score_stats(spark: SparkSession, target: str) -> DataFrame:
    return latest_per_key(read_log(spark, os.path.join(target, "updates")), ["score"]).select(
        "score", "n_reviews", "avg_len", "min_len", "max_len")


def user_stats_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      min_reviews: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviewer profiles kept by a stateful streaming aggregation; groups appear at min_reviews."""
    reviews = read_stream_table(spark, source, "book_reviews", max_files_per_trigger)
    agg = reviews.where(is_liked_review()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"),
        F.avg(code_point_length("text")).alias("avg_len"))
    log = os.path.join(target, "updates")
    query = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).foreachBatch(lambda df, bid: write_batch(df, log, bid)).start()
    run_available(query)
    return current_user_stats(spark, target, min_reviews)


def current_user_stats(spark: SparkSession, target: str, min_reviews: int = 3) -> DataFrame:
    current = latest_per_key(read_log(spark, os.path.join(target, "updates")), ["user_id"])
    return current.where(F.col("n_reviews") >= min_reviews).select("user_id", "n_reviews", "avg_score", "avg_len")


def daily_review_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        lateness_days: int = DEFAULT_LATENESS_DAYS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews per UTC day of writing; rows loaded more than ``lateness_days`` after writing are late.

    Lateness is decided per row (``loaded_at <= review_time + lateness``), so
    the result never depends on batch boundaries.  Each micro-batch writes its
    late rows to a side table and its per-day partial counts to a log; the
    current table sums the partials.
    """
    reviews = read_stream_table(spark, source, "book_reviews", max_files_per_trigger)
    late_dir = os.path.join(target, "late_rows")
    parts_dir = os.path.join(target, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        delay = F.unix_micros("loaded_at") - F.unix_micros("review_time")
        marked = batch.withColumn("on_time", delay <= F.lit(int(lateness_days) * 86_400_000_000))
        write_batch(marked.where(~F.col("on_time")).drop("on_time"), late_dir, batch_id)
        partial = marked.groupBy(utc_day("review_time").alias("day")).agg(
            F.count_if("on_time").alias("n_reviews"),
            F.sum(F.when(F.col("on_time"), F.col("score"))).alias("sum_score"),
            F.count(F.when(F.col("on_time"), F.col("score"))).alias("n_score"),
            F.count_if(~F.col("on_time")).alias("n_late"),
        )
        write_batch(partial, parts_dir, batch_id)

    query = reviews.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True) \
        .foreachBatch(handle).start()
    run_available(query)
    return current_daily_counts(spark, target)


def current_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    parts = read_log(spark, os.path.join(target, "partials"))
    summed = parts.groupBy("day").agg(
        F.sum("n_reviews").alias("n_reviews"), F.sum("sum_score").alias("sum_score"),
        F.sum("n_score").alias("n_score"), F.sum("n_late").alias("n_late"))
    return summed.select(
        "day", F.col("n_reviews").cast("long").alias("n_reviews"),
        F.when(F.col("n_score") > 0, F.col("sum_score") / F.col("n_score")).alias("avg_score"),
        F.col("n_late").cast("long").alias("n_late"))


def review_ingest_job(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert arriving review deliveries into the current-reviews table at ``target``.

    Each batch is validated against the review schema (rows missing the key
    or the version go to ``<target>_rejected``), reduced to its latest version
    per review, and merged: only versions newer than the one held are added.
    A replayed batch adds nothing, so a restart neither loses nor duplicates.
    """
    reviews = read_stream_table(spark, source, "book_reviews", max_files_per_trigger)
    rejected_dir = target.rstrip("/") + "_rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("review_id").isNotNull() & F.col("loaded_at").isNotNull()
        write_batch(batch.where(~valid), rejected_dir, batch_id)
        R.upsert_current_reviews(batch.sparkSession, batch.where(valid), target)

    query = reviews.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True) \
        .foreachBatch(handle).start()
    run_available(query)
    return R.read_current_reviews(spark, target)


def review_scoring_job(spark: SparkSession, source: str, target: str, checkpoint: str, weights_path: str, pos_lookup_path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each version of arriving reviews once, with stored models.

    Returns ``review_id, loaded_at, sentiment, pos_result``.  A version that an
    earlier batch has scored is left out, and a replayed batch rewrites its own rows.
    """
    weights, lookup = spark.read.parquet(weights_path), spark.read.parquet(pos_lookup_path)
    reviews = read_stream_table(spark, source, "book_reviews", max_files_per_trigger)
    log, version = os.path.join(target, "scored"), ["review_id", "loaded_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(*version, "text").dropDuplicates(version)
        if path_exists(spark, log):
            arrived = arrived.join(read_log(spark, log).where(F.col("batch") != batch_id).select(*version), version, "left_anti")
        docs = materialize(arrived.select(F.struct(*version).alias("doc_id"), "text"), "arrived_reviews")
        sent_tokens = X.sentence_tokens(X.split_sentences(docs))
        sentiment = X.classify_sentiment(docs, X.document_features(X.explode_tokens(sent_tokens)), weights)
        scored = X.annotate(docs, sentiment, None, X.tag_pos(sent_tokens, lookup))
        write_batch(scored.select("doc_id.*", F.col("sentiment_result")[0].alias("sentiment"), "pos_result"), log, batch_id)

    query = reviews.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(handle).start()
    run_available(query)
    return read_log(spark, log).drop("batch")


# ----------------------------------------------------- entry points on tables

def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def score_stats_stream_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_stats_stream(spark, base_dir, *_paths(spark, "score_stats_stream"))


def user_stats_stream_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_stats_stream(spark, base_dir, *_paths(spark, "user_stats_stream"))


def daily_review_counts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_review_counts(spark, base_dir, *_paths(spark, "daily_review_counts"))


def review_ingest_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_ingest_job(spark, base_dir, *_paths(spark, "review_ingest"))


def review_scoring_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both models of the tables, then score all reviews as they arrive."""
    weights, lookup = scratch_path(spark, "sentiment_weights"), scratch_path(spark, "pos_lookup")
    X.store_sentiment_weights(spark, base_dir, weights)
    X.store_pos_lookup(spark, base_dir, lookup)
    return review_scoring_job(spark, base_dir, *_paths(spark, "review_scoring"), weights, lookup)
