"""Annotation stages that are chosen, fitted, saved and loaded."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from quillgrid.plans import annotators, text_sql
from quillgrid.sources.tables import read_table

from conftest import assert_same_rows, duck_query, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_annotated_blurbs_equal_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(rows_of(annotators.blurb_annotation_job_from_tables(spark, base)), duck_query(text_sql.BLURB_ANNOTATION_SQL, base))


def test_saved_stages_and_a_further_stage(spark, sf001, tmp_out):
    fitted = annotators.store_annotation_model(spark, sf001, f"{tmp_out}/all", ["part_of_speech", "sentiment", "entities"])
    books = read_table(spark, sf001, "book_details")
    before = annotators.annotate_blurbs(books, fitted)
    after = annotators.annotate_blurbs(books, PipelineModel.load(f"{tmp_out}/all"))
    assert after.columns == ["title", "description", "sentiment_result", "entities_result", "pos_result"]
    assert_same_rows(rows_of(after), rows_of(before))
    fewer = annotators.blurb_annotation_job(spark, sf001, f"{tmp_out}/two", f"{tmp_out}/blurbs")
    assert_same_rows(rows_of(after.drop("pos_result")), rows_of(fewer))


def test_odd_texts_and_clashing_columns(spark, sf001, tmp_out):
    model = annotators.store_annotation_model(spark, sf001, f"{tmp_out}/model", ["sentiment", "part_of_speech"])
    rows = [(1, None), (2, ""), (3, " \t"), (3, " \t"), (4, "Fine...")]
    texts = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("doc_id", "text", "1 as feature", "2 as tokens")
    found = {row.doc_id: row for row in model.transform(texts).collect()}
    assert len(found) == 4 and model.transform(texts).count() == 5
    assert all(found[i].sentiment_result == ["na"] and found[i].pos_result == [] for i in (1, 2, 3))
    assert len(found[4].pos_result) == 4
    with pytest.raises(ValueError):
        model.transform(texts.withColumnRenamed("feature", "pos_result"))


def test_unknown_stage(spark, sf001):
    with pytest.raises(ValueError):
        annotators.annotation_pipeline(spark, sf001, ["sentiments"])
