import os
import random

import numpy as np
import pyarrow as pa
import pytest

from quillgrid.llm.quality import describe, drop_poor_texts, learn, learn_quality, score_quality, text_quality_from_tables


def made_up(seed, good):
    """Plain sentences, or the same with symbols, shouting or one word over and over."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" | ".join(words), "###$ ".join(words), "!! ".join(words).upper(), " ".join([words[0]] * 50)])


def test_held_out_accuracy_on_given_texts(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    found = text_quality_from_tables(spark, sf)
    labels = spark.read.parquet(os.path.join(sf, "labels.parquet"))
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert found.count() == spark.read.parquet(os.path.join(sf, "documents.parquet")).count()


def test_poor_texts_go(spark):
    rows = [(i, made_up(i, i % 4 > 0), "x") for i in range(400)]
    odd = [(None, made_up(900, True), "x"), (901, None, "x"), (902, "", "x"), (1, rows[1][1], "x"), (903, made_up(8, True) * 300, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(301, None), (None, 0)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)]) > 0.95
    assert scores[901] == scores[902] == pytest.approx(226 / 301)
    left = drop_poor_texts(docs, model)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, s in scores.items() if s >= 0.5}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    assert [r.score for r in score_quality(docs, model).collect()] == [1.0]
    assert drop_poor_texts(docs.limit(0), model).count() == 0


def test_scores_do_not_depend_on_neighbouring_rows():
    texts = [made_up(i, i % 2) for i in range(60)]
    counts = describe(pa.array(texts))
    assert np.array_equal(counts, np.concatenate([describe(pa.array([t])) for t in texts]))
    model = learn(counts, np.arange(60) % 2)
    cosines = model.vectors @ model.vectors.T
    assert np.allclose(np.diag(cosines), 1, atol=1e-5)
