"""Repeated annotation runs against annotating everything anew, on texts and models made up for the test."""

import os
from datetime import datetime, timedelta

import pytest

from quillgrid.plans.annotation_runs import read_annotations, refresh_annotations
from quillgrid.plans.text import annotate_documents, text_documents


@pytest.fixture(scope="module")
def models(spark):
    return [
        spark.createDataFrame([("good", 5, 0, 1.0), ("bad", 0, 5, -1.0)], "feature string, n_pos long, n_neg long, weight double"),
        spark.createDataFrame([("word", "good", "JJ", 3)], "kind string, context string, tag string, n long"),
        spark.createDataFrame([("Ann Lee", "PER")], "phrase string, entity_type string"),
    ]


def deliveries(spark, *rows):
    day = datetime(2024, 1, 1)
    return spark.createDataFrame([(i, day + timedelta(days=at), text) for i, at, text in rows], "review_id long, loaded_at timestamp, text string")


FIRST = [(1, 0, "A good book."), (2, 0, "Ann Lee is bad."), (3, 0, None), (4, 0, "Gone soon."), (5, 0, ""), (6, 0, None)]
SECOND = [(1, 1, "A good book."), (2, 1, "Ann Lee is good."), *FIRST[:3], (5, 0, ""), (6, 2, ""), (7, 2, "New, by Ann Lee.")]
RUNS = {1: 1, 2: 2, 3: 1, 5: 1, 6: 2, 7: 2}


def check(found, reviews, models, runs):
    expected = {tuple(map(str, r)) for r in annotate_documents(text_documents(reviews), *models).collect()}
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(map(str, r[:4])) for r in rows} == expected
    assert {r.doc_id: r.run for r in rows} == runs


def test_later_runs_annotate_what_changed(spark, tmp_out, models):
    target = os.path.join(tmp_out, "annotated")
    first, second = deliveries(spark, *FIRST), deliveries(spark, *SECOND)
    check(refresh_annotations(first, *models, target), first, models, {r[0]: 1 for r in FIRST})
    check(refresh_annotations(second, *models, target), second, models, RUNS)
    parts = sorted(os.listdir(target))
    assert spark.read.parquet(os.path.join(target, parts[1])).count() == 4  # three texts and the row that is gone
    check(refresh_annotations(second, *models, target), second, models, RUNS)
    assert sorted(os.listdir(target)) == parts


def test_run_that_was_cut_off_is_repeated(spark, tmp_out, models):
    target = os.path.join(tmp_out, "annotated")
    first, second = deliveries(spark, *FIRST), deliveries(spark, *SECOND)
    refresh_annotations(first, *models, target)
    whole = os.path.join(target, os.listdir(target)[0])
    torn = os.path.join(target, "000000002-changes-torn")
    os.mkdir(torn)
    for name in os.listdir(whole):
        if name.endswith(".parquet"):
            os.link(os.path.join(whole, name), os.path.join(torn, name))
    check(read_annotations(spark, target), first, models, {r[0]: 1 for r in FIRST})
    check(refresh_annotations(second, *models, target), second, models, RUNS)


def test_changed_models_renew_all_and_parts_are_merged(spark, tmp_out, models):
    target = os.path.join(tmp_out, "annotated")
    first, second = deliveries(spark, *FIRST), deliveries(spark, *SECOND)
    refresh_annotations(first, *models, target, most_parts=1)
    check(refresh_annotations(second, *models, target, most_parts=1), second, models, RUNS)
    assert sum("-whole-" in name for name in os.listdir(target)) == 1
    changed = [*models[:2], models[2].union(spark.createDataFrame([("book", "OBJ")], models[2].schema))]
    check(refresh_annotations(second, *changed, target), second, changed, dict.fromkeys(RUNS, 3))


def test_no_reviews(spark, tmp_out, models):
    target = os.path.join(tmp_out, "annotated")
    none, first = deliveries(spark), deliveries(spark, *FIRST)
    assert refresh_annotations(none, *models, target).collect() == []
    check(refresh_annotations(first, *models, target), first, models, {r[0]: 2 for r in FIRST})
