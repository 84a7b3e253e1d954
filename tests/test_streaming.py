"""Streaming jobs: several micro-batches and a restart give the batch results."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from quillgrid.plans import proximity as prox
from quillgrid.plans import reviews as R
from quillgrid.sources.tables import read_table
from quillgrid.streaming import proximity as SP
from quillgrid.streaming import reviews as SR

from conftest import assert_same_rows, duck_query, rows_of
from quillgrid.plans import reviews_sql


def _split(df, folder, n_files, order=None):
    """Write df as n_files Parquet files (in ``order`` when given) and return them sorted."""
    staged = folder + "/staged"
    (df.repartitionByRange(n_files, order) if order else df.repartition(n_files)).write.parquet(staged)
    files = sorted(glob.glob(staged + "/part-*.parquet"))
    return files


def _land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(landing, f"part-{i:03d}-{os.path.basename(f)}"))


def test_review_streams_survive_restart(spark, sf01, tmp_out):
    reviews = read_table(spark, sf01, "book_reviews")
    files = _split(reviews, tmp_out, 6, "loaded_at")
    landing = tmp_out + "/landing"
    runs = {
        "score": (SR.score_stats_stream, R.score_stats(R.filter_reviews(reviews))),
        "user": (SR.user_stats_stream, R.user_stats(R.filter_reviews(reviews))),
        "ingest": (SR.review_ingest_job, R.current_reviews(reviews)),
    }
    _land(files[:3], landing)
    for name, (job, _) in runs.items():
        job(spark, landing, f"{tmp_out}/{name}/t", f"{tmp_out}/{name}/ck", max_files_per_trigger=1)
    _land(files[3:], landing)
    for name, (job, expected) in runs.items():
        got = job(spark, landing, f"{tmp_out}/{name}/t", f"{tmp_out}/{name}/ck", max_files_per_trigger=2)
        assert_same_rows(rows_of(got.select(*expected.columns)), rows_of(expected))


def test_daily_counts_and_late_rows(spark, sf01, tmp_out):
    reviews = read_table(spark, sf01, "book_reviews")
    files = _split(reviews, tmp_out, 5, "loaded_at")
    landing = tmp_out + "/landing"
    _land(files[:2], landing)
    SR.daily_review_counts(spark, landing, tmp_out + "/d/t", tmp_out + "/d/ck", max_files_per_trigger=1)
    _land(files[2:], landing)
    got = SR.daily_review_counts(spark, landing, tmp_out + "/d/t", tmp_out + "/d/ck", max_files_per_trigger=1)
    expected = duck_query(reviews_sql.DAILY_REVIEW_COUNTS_SQL, sf01)
    assert_same_rows(rows_of(got), expected)
    late = spark.read.parquet(tmp_out + "/d/t/late_rows")
    assert late.count() == sum(r[3] for r in expected)


def test_current_reviews_sql_matches_ingest(spark, sf001, tmp_out):
    got = SR.review_ingest_job(spark, sf001, tmp_out + "/t", tmp_out + "/ck")
    assert_same_rows(rows_of(got), duck_query(reviews_sql.CURRENT_REVIEWS_SQL, sf001))


def test_proximity_streams_survive_restart(spark, sf01, tmp_out):
    persons = read_table(spark, sf01, "persons")
    files = _split(persons, tmp_out, 4)
    landing = tmp_out + "/landing"
    _land(files[:2], landing)
    SP.contact_pairs_stream(spark, landing, tmp_out + "/p/t", tmp_out + "/p/ck", max_files_per_trigger=1)
    SP.contact_counts_stream(spark, landing, tmp_out + "/c/t", tmp_out + "/c/ck", max_files_per_trigger=1)
    _land(files[2:], landing)
    pairs = SP.contact_pairs_stream(spark, landing, tmp_out + "/p/t", tmp_out + "/p/ck", max_files_per_trigger=1)
    counts = SP.contact_counts_stream(spark, landing, tmp_out + "/c/t", tmp_out + "/c/ck", max_files_per_trigger=1)
    assert_same_rows(rows_of(pairs), rows_of(prox.contact_pairs(persons)))
    assert_same_rows(rows_of(counts), rows_of(prox.contact_counts(persons)))
    assert pairs.agg(F.count(F.lit(1))).first()[0] == counts.agg(F.sum("n_contacts")).first()[0]
