"""Review analytics against DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quillgrid.plans import reviews as R
from quillgrid.plans import reviews_sql as sql
from quillgrid.sources.tables import read_table

from conftest import assert_same_rows, duck_query, rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _inputs(spark, base):
    reviews = read_table(spark, base, "book_reviews")
    books = read_table(spark, base, "book_details")
    return R.filter_reviews(reviews), books, reviews


def test_filter_and_score_stats(spark, base):
    liked, _, _ = _inputs(spark, base)
    assert liked.count() == len(duck_query(sql.FILTER_REVIEWS_SQL, base))
    assert_same_rows(rows_of(R.score_stats(liked)), duck_query(sql.SCORE_STATS_SQL, base))


def test_user_stats(spark, base):
    liked, _, _ = _inputs(spark, base)
    assert_same_rows(rows_of(R.user_stats(liked)), duck_query(sql.USER_STATS_SQL, base))


def test_join_books(spark, base):
    liked, books, _ = _inputs(spark, base)
    assert_same_rows(rows_of(R.join_books(liked, books)), duck_query(sql.JOIN_BOOKS_SQL, base))
    # The salted path gives the same rows when every title is hot.
    assert_same_rows(rows_of(R.join_books(liked, books, hot_rows=3)), duck_query(sql.JOIN_BOOKS_SQL, base))


def test_category_summaries(spark, base):
    liked, books, _ = _inputs(spark, base)
    assert_same_rows(rows_of(R.user_category_stats(liked, books)), duck_query(sql.USER_CATEGORY_STATS_SQL, base))
    assert_same_rows(rows_of(R.category_stats(liked, books)), duck_query(sql.CATEGORY_STATS_SQL, base))


def test_top_and_limit(spark, base):
    liked, _, reviews = _inputs(spark, base)
    assert_same_rows(rows_of(R.top_reviewed_books(liked)), duck_query(sql.TOP_REVIEWED_BOOKS_SQL, base))
    assert_same_rows(rows_of(R.limit_reviews(reviews, 1000)),
                     duck_query(sql.LIMIT_REVIEWS_SQL.replace("50000", "1000"), base))


def test_current_reviews(spark, base):
    _, _, reviews = _inputs(spark, base)
    assert_same_rows(rows_of(R.current_reviews(reviews)), duck_query(sql.CURRENT_REVIEWS_SQL, base))


def test_upsert_in_two_runs(spark, base, tmp_out):
    _, _, reviews = _inputs(spark, base)
    cutoff = reviews.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).collect()[0][0]
    early = reviews.where(F.unix_micros("loaded_at") <= cutoff)
    late = reviews.where(F.unix_micros("loaded_at") > cutoff)
    target = tmp_out + "/current"
    R.upsert_current_reviews(spark, early, target)
    R.upsert_current_reviews(spark, late, target)
    again = R.upsert_current_reviews(spark, reviews, target)  # a full replay changes nothing
    assert_same_rows(rows_of(again), duck_query(sql.CURRENT_REVIEWS_SQL, base))


def test_approx_quantiles_within_rank_error(spark, base):
    liked, _, _ = _inputs(spark, base)
    approx = {r.score: r for r in R.approx_text_length_quantiles(liked).collect()}
    lengths = liked.select("score", F.length("text").alias("n")).collect()
    by_score = {}
    for r in lengths:
        by_score.setdefault(r.score, []).append(r.n)
    for score, values in by_score.items():
        values.sort()
        n = len(values)
        row = approx[score]
        assert row.n_reviews == n
        for q, v in ((0.5, row.median_len), (0.9, row.p90_len)):
            first = values.index(v)
            last = n - 1 - values[::-1].index(v)
            target = q * n
            assert first - 0.01 * n - 1 <= target <= last + 1 + 0.01 * n


def test_approx_distinct_reviewers(spark, base):
    liked, books, _ = _inputs(spark, base)
    got = {r.categories: r for r in R.approx_distinct_reviewers(liked, books).collect()}
    exact = duck_query(sql._LIKED + """
        SELECT b.categories, count(*), count(DISTINCT l.user_id)
        FROM liked l JOIN book_details b ON l.title = b.title GROUP BY b.categories""", base)
    assert len(got) == len(exact)
    for cat, n, users in exact:
        row = got[cat]
        assert row.n_reviews == n
        assert abs(row.approx_users - users) <= max(1, 0.02 * users)


def test_csv_round_trip(spark, odd, tmp_out):
    reviews = read_table(spark, odd, "book_reviews")
    back = R.reviews_csv_round_trip(spark, reviews, tmp_out + "/csv")
    assert_same_rows(rows_of(back), duck_query(sql.REVIEWS_CSV_ROUND_TRIP_SQL, odd))


def test_review_stats_job(spark, sf001, tmp_out):
    out = R.review_stats_job(spark, sf001, tmp_out)
    assert_same_rows(rows_of(out), duck_query(sql.USER_CATEGORY_STATS_SQL, sf001))
    assert_same_rows(rows_of(spark.read.parquet(tmp_out + "/score_stats")), duck_query(sql.SCORE_STATS_SQL, sf001))
    assert_same_rows(rows_of(spark.read.parquet(tmp_out + "/user_stats")), duck_query(sql.USER_STATS_SQL, sf001))


def test_limit_reviews_narrowing_is_exact(spark, sf01):
    reviews = read_table(spark, sf01, "book_reviews")
    for n in (1, 37, 500, 4000, 10_000):
        got = R.limit_reviews(reviews, n)
        expected = duck_query(sql.LIMIT_REVIEWS_SQL.replace("50000", str(n)), sf01)
        assert_same_rows(rows_of(got), expected)
