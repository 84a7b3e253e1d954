import os

import pytest

import corpus_pipeline


def test_stages_drop_what_they_should(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    docs, ids = raw, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf), "stage")
        assert docs.dtypes == raw.dtypes
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert ids[0] > ids[1] >= ids[2] >= ids[3]
    labels = spark.read.parquet(os.path.join(sf, "labels.parquet")).collect()
    assert sum((r.doc_id in ids[0]) == (r.quality == 1) for r in labels) > 0.95 * len(labels)
    mixed = corpus_pipeline.run(spark, sf)
    assert {r.doc_id for r in mixed.collect()} <= ids[3]
    words = docs.selectExpr("sum(regexp_count(text, '[^ \\t\\n]+'))").first()[0]
    assert abs(mixed.selectExpr("sum(n_words)").first()[0] - 1.5 * words) < 30


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_accept_odd_rows_and_any_further_column(spark, sf001, name, stage):
    plain = "a plain text of some more words than ten, as documents usually have them"
    rows = [(1, plain), (2, plain + "\n"), (3, None), (4, ""), (5, plain.replace("ten", "twelve")), (5, "another text"), (5, "another  text"), (None, "x")]
    extra = ["_id", "_dropped", "_sha", "_found_sha", "rows", "kept", "_size", "row", "label"]
    docs = spark.createDataFrame([(i, text, "en", None, len(text or ""), *extra) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra))
    for table in (docs, docs.limit(0)):
        found = corpus_pipeline.materialize(stage(spark, table, sf001), "stage")
        assert {*docs.columns} <= {*found.columns}
        assert all(tuple(r[c] for c in extra) == tuple(extra) for r in found.collect())
        assert found.count() > 0 or not table.count()
