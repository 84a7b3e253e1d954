"""Review analytics: liked reviews summarised by score, by user and by category.

*Liked* reviews are the delivered rows as given (re-deliveries and older
versions each count) with score >= 4, text holding some character other than
a space, and a title that is neither null nor empty.  Every statistic below is
over liked reviews.  Null users and null categories form groups of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillgrid.functions.columns import code_point_length, is_liked_review, plain_decimal_to_double
from quillgrid.operators.latest import latest_by_key
from quillgrid.operators.materialize import materialize
from quillgrid.operators.skew import DEFAULT_HOT_ROWS, salted_join
from quillgrid.session import path_exists, scratch_path
from quillgrid.sources.csv_files import CSV_OPTIONS, read_csv_records
from quillgrid.sources.tables import BOOK_REVIEWS_SCHEMA, REVIEW_COLUMNS, read_table

DEFAULT_MIN_SCORE = 4.0
DETAIL_COLUMNS = ["description", "authors", "publisher", "published_date", "categories", "ratings_count"]


def filter_reviews(reviews: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Liked reviews, all columns unchanged, repeats kept."""
    return reviews.where(is_liked_review(min_score=min_score))


def score_stats(liked: DataFrame) -> DataFrame:
    """Per score: count and mean / min / max untrimmed text length (code points)."""
    length = code_point_length("text")
    return liked.groupBy("score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(length).alias("avg_len"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
    )


def user_stats(liked: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Per user (null users as one group): count, mean score, mean text length; count >= min_reviews."""
    return (
        liked.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.avg("score").alias("avg_score"),
            F.avg(code_point_length("text")).alias("avg_len"),
        )
        .where(F.col("n_reviews") >= F.lit(int(min_reviews)))
    )


def join_books(liked: DataFrame, books: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each liked review with every catalogue row of exactly the same title.

    The catalogue is usually small enough for Spark to broadcast by its file
    size; when it is not, titles with very many reviews are salted so that one
    best-seller does not land in a single task.
    """
    details = books.select("title", *DETAIL_COLUMNS)
    joined = salted_join(liked, details, ["title"], "inner", hot_rows)
    return joined.select(*REVIEW_COLUMNS, *DETAIL_COLUMNS)


def _per_title_partials(liked: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Pre-aggregate liked reviews per title (and extra keys) before the join.

    The join then carries one row per title (or title and user) instead of one
    per review, which removes the skew of popular titles from the shuffle.
    """
    return liked.groupBy("title", *extra_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("sum_score"),
        F.count("score").alias("n_score"),
        F.sum("price").alias("sum_price"),
        F.count("price").alias("n_price"),
    )


def _finish_means(grouped: DataFrame, keys: list[str]) -> DataFrame:
    agg = grouped.groupBy(*keys).agg(
        F.sum("n").alias("n_reviews"),
        F.sum("sum_score").alias("sum_score"),
        F.sum("n_score").alias("n_score"),
        F.sum("sum_price").alias("sum_price"),
        F.sum("n_price").alias("n_price"),
    )
    return agg.select(
        *keys,
        "n_reviews",
        (F.col("sum_score") / F.col("n_score")).alias("avg_score"),
        F.when(F.col("n_price") > 0, F.col("sum_price") / F.col("n_price")).alias("avg_price"),
    )


def user_category_stats(liked: DataFrame, books: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Per (user, raw categories text): count, mean score, mean non-null price; count >= min_reviews."""
    partials = _per_title_partials(liked, ["user_id"])
    joined = partials.join(books.select("title", "categories"), "title")
    return _finish_means(joined, ["user_id", "categories"]).where(F.col("n_reviews") >= F.lit(int(min_reviews)))


def category_stats(liked: DataFrame, books: DataFrame) -> DataFrame:
    """Per raw categories text (null as a group): count, mean score, mean non-null price."""
    partials = _per_title_partials(liked, [])
    joined = partials.join(books.select("title", "categories"), "title")
    return _finish_means(joined, ["categories"])


def top_reviewed_books(liked: DataFrame, k: int = 20) -> DataFrame:
    """The k titles with the most liked reviews; ties broken by title (code point order)."""
    counts = liked.groupBy("title").agg(F.count(F.lit(1)).alias("n_reviews"))
    top = counts.orderBy(F.desc("n_reviews"), F.asc("title")).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.desc("n_reviews"), F.asc("title")))
    return top.select(rank.cast("int").alias("rank"), "title", "n_reviews")


def limit_reviews(reviews: DataFrame, n: int = 50_000, accuracy: int = 10_000, max_rounds: int = 4) -> DataFrame:
    """The first n rows in (review_id, loaded_at) order; ties are identical copies.

    A plain ordered limit merges n rows from every input partition in one
    task.  Instead the rows are first narrowed by a cut-off on review_id:
    ``percentile_approx`` at a rank above n (its rank error is at most
    rows/accuracy) keeps at least n rows, so the result stays exact, and each
    round shrinks the candidates until about 2n remain for the final top-n.
    The cut-off filter is pushed down to the Parquet scan.
    """
    n = int(n)
    candidates = reviews
    remaining = candidates.count()
    for _ in range(max_rounds):
        if remaining <= 2 * n:
            break
        fraction = min(1.0, n / remaining + 2.0 / accuracy)
        cut = candidates.agg(F.percentile_approx("review_id", fraction, accuracy)).first()[0]
        candidates = candidates.where(F.col("review_id") <= F.lit(cut))
        remaining = candidates.count()
    return candidates.orderBy("review_id", "loaded_at").limit(n)


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id: the version with the latest loaded_at."""
    return latest_by_key(reviews, "review_id", "loaded_at", REVIEW_COLUMNS)


def approx_text_length_quantiles(liked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per score: exact count and approximate median / 90th percentile of text length.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error
    is at most n / accuracy, and always returns a length that occurs.
    """
    length = code_point_length("text")
    q = F.percentile_approx(length, [0.5, 0.9], accuracy)
    return liked.groupBy("score").agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("q")).select(
        "score", "n_reviews", F.col("q")[0].cast("int").alias("median_len"), F.col("q")[1].cast("int").alias("p90_len")
    )


def approx_distinct_reviewers(liked: DataFrame, books: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per categories text: exact joined-row count and a HyperLogLog count of distinct users.

    Reviews are first reduced to (title, user, count) so the join and the
    sketch see each reviewer of a title once.  The sketch (Apache DataSketches
    HLL, 2^16 buckets, relative standard error about 0.4%) starts sparse and
    only grows for groups with many users; partial sketches merge on the map
    side, so no user list is shuffled per category.
    """
    partials = liked.groupBy("title", "user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = partials.join(books.select("title", "categories"), "title")
    return joined.groupBy("categories").agg(
        F.sum("n").alias("n_reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_users"),
    )


# ------------------------------------------------------------------------ jobs

def review_stats_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read reviews and catalogue, write score, user and user-category summaries.

    Returns the user-category summary read back from its output.
    """
    reviews = read_table(spark, input_dir, "book_reviews")
    books = read_table(spark, input_dir, "book_details")
    liked = filter_reviews(reviews)
    score_stats(liked).write.mode("overwrite").parquet(os.path.join(output_dir, "score_stats"))
    user_stats(liked, 3).write.mode("overwrite").parquet(os.path.join(output_dir, "user_stats"))
    user_category_stats(liked, books, 2).write.mode("overwrite").parquet(
        os.path.join(output_dir, "user_category_stats"))
    return spark.read.parquet(os.path.join(output_dir, "user_category_stats"))


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _csv_options() -> dict[str, str]:
    return CSV_OPTIONS | {"header": "true", "timestampFormat": CSV_TIMESTAMP_FORMAT, "encoding": "UTF-8"}


def write_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Write reviews as quoted CSV with a header; null and empty text are empty fields."""
    reviews.write.mode("overwrite").options(**_csv_options()).csv(path)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read review CSV written by :func:`write_reviews_csv` (records may span lines)."""
    return spark.read.schema(BOOK_REVIEWS_SCHEMA).options(**_csv_options()).option("multiLine", "true") \
        .option("mode", "FAILFAST").csv(path)


def reviews_csv_round_trip(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    write_reviews_csv(reviews, path)
    return read_reviews_csv(spark, path)


def upsert_current_reviews(spark: SparkSession, arriving: DataFrame, target: str, n_buckets: int = 64) -> DataFrame:
    """Merge arriving review rows into the table at ``target``, which holds one row per review.

    The table is split into ``n_buckets`` folders by a hash of ``review_id`` (keep
    the number for the life of a table).  Only folders with a new or newer
    review are rewritten; re-deliveries and stale versions change nothing, so
    merging the same rows again is harmless.
    """
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(int(n_buckets))).cast("int")
    newest = current_reviews(arriving).withColumn("bucket", bucket)
    if not path_exists(spark, target):
        _by_bucket(newest).write.partitionBy("bucket").parquet(target)
        return read_current_reviews(spark, target)
    held = _stored_reviews(spark, target)
    versions = held.select("bucket", "review_id", F.col("loaded_at").alias("_held_at"))
    newer = materialize(
        newest.join(versions, ["bucket", "review_id"], "left").where("_held_at is null or loaded_at > _held_at").drop("_held_at"), "newer_reviews")
    buckets = [r["bucket"] for r in newer.select("bucket").distinct().collect()]
    if buckets:
        kept = held.where(F.col("bucket").isin(buckets)).join(newer.select("bucket", "review_id"), ["bucket", "review_id"], "left_anti")
        merged = materialize(kept.unionByName(newer), "merged_reviews")
        _by_bucket(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target)
    return read_current_reviews(spark, target)


def _by_bucket(rows: DataFrame) -> DataFrame:
    """Bring the rows of a bucket together, so that it gets few files; large buckets are split again."""
    return rows.hint("rebalance", F.col("bucket"))


def _stored_reviews(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(T.StructType([*BOOK_REVIEWS_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])).parquet(target)


def read_current_reviews(spark: SparkSession, target: str) -> DataFrame:
    return _stored_reviews(spark, target).select(*REVIEW_COLUMNS)


# ------------------------------------------------------- original review files

def review_files_job(spark: SparkSession, reviews_path: str, catalogue_path: str, output_dir: str) -> DataFrame:
    """Import the original review and catalogue CSV files and write the summaries of liked reviews.

    Columns are found by their original headers, such as ``review/score``.
    Returns the user-category summary read back from its output.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(output_dir, name)
        table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    records = read_csv_records(spark, reviews_path, os.path.join(output_dir, "quarantine", "reviews"))
    reviews = stored(records.select(
        F.monotonically_increasing_id().alias("record_id"), F.col("Title").alias("title"), plain_decimal_to_double("Price").alias("price"),
        F.col("User_id").alias("user_id"), plain_decimal_to_double("`review/score`").alias("score"), F.col("`review/text`").alias("text")), "reviews")
    records = read_csv_records(spark, catalogue_path, os.path.join(output_dir, "quarantine", "catalogue"))
    books = stored(records.select(F.col("Title").alias("title"), "categories"), "catalogue")
    liked = filter_reviews(reviews)
    stored(score_stats(liked), "score_stats")
    stored(user_stats(liked), "user_stats")
    return stored(user_category_stats(liked, books), "user_category_stats")


# -------------------------------------------------------------- recommendations

#: Readers whose likes are kept as the bits of one number per title.
BUSY_READERS = 64
#: Pairs of titles that one task makes.
PARTITION_PAIRS = 4_000_000


def _first_others(pairs: DataFrame, k: int) -> DataFrame:
    """``nr, other, n_users``: the first ``k`` of each title."""
    order = Window.partitionBy("nr").orderBy(F.desc("n_users"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def _both_read(a: str, b: str) -> F.Column:
    """How many busy readers like both titles."""
    return F.bit_count(F.col(a).bitwiseAND(F.col(b)))


def _liked_by_busy(titles: DataFrame, k: int, min_users: int) -> DataFrame:
    """The first ``k`` others of each title when only busy readers count: ``nr, other, n_users``.

    Titles with the same busy readers share their result, so only different sets
    of readers are compared.  Of a set, no more than ``k + 1`` titles can come
    first (one may be the title itself), nor can titles of more than ``k + 1`` sets.
    """
    titles = titles.where(F.bit_count("busy") >= min_users)
    first = titles.withColumn("at", F.row_number().over(Window.partitionBy("busy").orderBy("nr"))).where(F.col("at") <= k + 1)
    sets = materialize(first.groupBy("busy").agg(F.array_sort(F.collect_list("nr")).alias("others")), "reader_sets")
    spread = sets.select("busy").repartition(sets.count() // 500 + 1, "busy")
    met = spread.join(F.broadcast(sets.withColumnRenamed("busy", "theirs")), _both_read("busy", "theirs") >= min_users)
    best = Window.partitionBy("busy").orderBy(F.desc("n_users"), F.col("others")[0])
    met = met.select("busy", "others", _both_read("busy", "theirs").alias("n_users")).withColumn("at", F.row_number().over(best))
    others = met.where(F.col("at") <= k + 1).select("busy", "n_users", F.explode("others").alias("other"))
    best = Window.partitionBy("busy").orderBy(F.desc("n_users"), "other")
    others = others.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1).drop("at")
    return titles.join(others, "busy").where("nr <> other").select("nr", "other", F.col("n_users").cast("long").alias("n_users"))


def also_liked_books(liked: DataFrame, k: int = 10, min_users: int = 2, busy_readers: int = BUSY_READERS) -> DataFrame:
    """For each title the ``k`` others most often liked by the same reviewers: ``title, rank, other_title, n_users``.

    A title with fewer than ``min_users`` reviewers cannot be part of a result,
    so these are dropped before titles are paired.  A reviewer of n titles makes
    n * n / 2 pairs, most of which come from a few very busy ones.  The likes of
    these are bits of a number beside each title: pairs are made from the likes
    of all others, and the busy readers in common are counted from the bits.
    Titles that only busy readers have in common are found by their sets of bits.
    Titles are numbered in their order, so that numbers stand for them throughout.
    """
    likes = materialize(liked.where("user_id is not null").select("user_id", "title").distinct(), "likes")
    enough = likes.groupBy("title").count().where(F.col("count") >= min_users).select("title")
    names = materialize(enough.orderBy("title").withColumn("nr", F.monotonically_increasing_id()), "liked_titles")
    likes = materialize(likes.join(names, "title").select("user_id", "nr"), "numbered_likes")

    readers = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("user_id")]
    busy = readers.orderBy(*order).limit(busy_readers).select("user_id", (F.row_number().over(Window.orderBy(*order)) - 1).alias("bit"))
    busy = F.broadcast(materialize(busy, "busy_readers"))
    bits = likes.join(busy, "user_id").groupBy("nr").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("busy"))
    titles = materialize(names.select("nr").join(bits, "nr", "left").select("nr", F.coalesce("busy", F.lit(0).cast("long")).alias("busy")), "title_readers")

    rest = materialize(likes.join(busy, "user_id", "left_anti").join(titles, "nr"), "other_likes")
    n_pairs = rest.groupBy("user_id").count().agg(F.sum(F.col("count") * F.col("count") / 2)).first()[0] or 0
    rest = rest.repartition(max(int(n_pairs) // PARTITION_PAIRS + 1, rest.sparkSession.sparkContext.defaultParallelism), "user_id")
    others = rest.select("user_id", F.col("nr").alias("other"), F.col("busy").alias("theirs"))
    pairs = rest.join(others, "user_id").where("nr < other").groupBy("nr", "other", "busy", "theirs").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.select("nr", "other", (F.col("n") + _both_read("busy", "theirs")).alias("n_users")).where(F.col("n_users") >= min_users)
    both = pairs.select(F.inline(F.array(F.struct("nr", "other", "n_users"), F.struct(F.col("other").alias("nr"), F.col("nr").alias("other"), "n_users"))))

    # A pair found both ways has its whole count in the first, and no more than that in the second
    found = _first_others(both, k).unionByName(_liked_by_busy(titles, k, min_users))
    found = found.groupBy("nr", "other").agg(F.max("n_users").alias("n_users"))
    rank = F.row_number().over(Window.partitionBy("nr").orderBy(F.desc("n_users"), "other"))
    top = found.withColumn("rank", rank).where(F.col("rank") <= k)
    named = top.join(names, "nr").join(names.select(F.col("nr").alias("other"), F.col("title").alias("other_title")), "other")
    return named.select("title", "rank", "other_title", "n_users")


# ----------------------------------------------------- entry points on tables

def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_reviews")


def _liked(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_reviews(_reviews(spark, base_dir))


def _books(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_details")


def filter_reviews_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _liked(spark, base_dir)


def score_stats_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_stats(_liked(spark, base_dir))


def user_stats_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_stats(_liked(spark, base_dir))


def join_books_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_books(_liked(spark, base_dir), _books(spark, base_dir))


def user_category_stats_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_category_stats(_liked(spark, base_dir), _books(spark, base_dir))


def category_stats_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_stats(_liked(spark, base_dir), _books(spark, base_dir))


def top_reviewed_books_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_reviewed_books(_liked(spark, base_dir))


def limit_reviews_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return limit_reviews(_reviews(spark, base_dir))


def current_reviews_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_current_reviews(spark, _reviews(spark, base_dir), scratch_path(spark, "current_reviews"))


def approx_text_length_quantiles_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_text_length_quantiles(_liked(spark, base_dir))


def approx_distinct_reviewers_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_reviewers(_liked(spark, base_dir), _books(spark, base_dir))


def review_stats_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_stats_job(spark, base_dir, scratch_path(spark, "review_stats_job"))


def reviews_csv_round_trip_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews_csv_round_trip(spark, _reviews(spark, base_dir), scratch_path(spark, "reviews_csv"))


def also_liked_books_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return also_liked_books(_liked(spark, base_dir))
