from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quillgrid.llm import mixing
from quillgrid.llm.mixing import mix_amounts, mix_documents


def rows():
    out = [(100 * s + i, "word " * (i % 7 + 1), f"s{s}") for s in range(5) for i in range(20 * s + 3)]
    return out + [(9001, None, "s1"), (9002, "", None), (9003, "one two", None), (None, "three", "s2"), (9004, "long " * 5000, "s3")]


def filled(sizes, weights, share):
    """Share out by weight; whoever is above twice its size is held there and the rest is shared anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, held = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in held]
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > 2 * sizes[s]]
        if not over:
            return held | {s: left * weight[s] / total for s in open_}
        for s in over:
            held[s] = 2 * sizes[s]
            left -= held[s]


@pytest.mark.parametrize("range_rows", [1000, 4])
def test_targets_are_met_to_the_word(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    source, sizes = {i: s for i, _, s in data}, defaultdict(int)
    for _, text, s in data:
        sizes[s] += len((text or "").split())
    targets, got = filled(sizes, [3, 1, 2], 1.5), defaultdict(int)
    found = mix_amounts(docs, [3, 1, 2], 1.5).collect()
    assert len(found) == len(data)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        assert r.target // r.source_size * r.size <= r.taken <= 2 * r.size
        got[s] += r.taken
    assert all(abs(got[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(found, key=str) == sorted(mix_amounts(docs.repartition(5), [3, 1, 2], 1.5).collect(), key=str)


def test_documents_repeat_by_pass(spark):
    docs = spark.createDataFrame([(*r, 1) for r in rows()], "doc_id long, text string, source string, target int")
    amounts = {r.doc_id: r.taken for r in mix_amounts(docs, [3, 1, 2], 1.5).collect() if r.taken}
    mixed = mix_documents(docs, [3, 1, 2], 1.5)
    assert mixed.columns == [*docs.columns, "pass", "n_words"]
    total = defaultdict(int)
    for r in mixed.collect():
        total[r.doc_id] += r.n_words
        assert 0 < r.n_words <= len(r.text.split())
    assert total == amounts


def test_better_documents_are_preferred(spark):
    clean, noisy = "plain words only here. ", "Pl4in### w*rds&& |o|nly %%here "
    docs = spark.createDataFrame([(i, (clean if i % 2 else noisy) * 5, "a") for i in range(2000)], "doc_id long, text string, source string")
    taken = mix_amounts(docs, [1], 0.3).where("taken > 0").collect()
    assert sum(r.doc_id % 2 for r in taken) > 0.8 * len(taken)


def test_repeated_and_missing_rows(spark):
    same = spark.createDataFrame([(1, "a b c", "x")] * 4, "doc_id long, text string, source string")
    assert {r.taken for r in mix_amounts(same, [1], 1.5).collect()} == {4}
    assert mix_amounts(same.limit(0), [1], 1.5).count() == 0
    assert {tuple(r) for r in mix_amounts(same.selectExpr("doc_id", "'' text", "source"), [1], 1.5).collect()} == {(1, 0, 0, 0.0, 0)}


def test_scripts_without_case_count_as_plain(spark):
    texts = ["Plain words only, written here.", "今天天气很好，我们去公园散步。 晚上回家吃饭。", "यह एक सरल वाक्य है।", "هذا نص بسيط وواضح."]
    docs = spark.createDataFrame([(i, texts[i % 4] * 5, "a") for i in range(4000)], "doc_id long, text string, source string")
    shares = docs.limit(4).select(mixing.plain_share(F.col("text"))).collect()
    assert all(share > 0.8 for share, in shares)
    noise = spark.createDataFrame([("今天|天气 (((很好 2024年%% cat,dog aBc",)], "text string")
    assert noise.select(mixing.plain_share(F.col("text"))).first()[0] < 0.2


def test_half_of_a_source_in_another_script(spark):
    latin, han = "Plain words are written here. ", "今天天气很好， 我们去公园散步。 晚上回家， 然后吃饭。 很高兴。 "
    docs = spark.createDataFrame([(i, (latin, han)[i % 2] * 4, "a") for i in range(4000)], "doc_id long, text string, source string")
    taken = mix_amounts(docs, [1], 0.25).where("taken > 0").collect()
    assert 0.42 < sum(r.doc_id % 2 for r in taken) / len(taken) < 0.58


def test_ranges_stay_even_with_uneven_weights(spark):
    docs = spark.range(200_000).selectExpr("id as doc_id", "'word' as text", "'a' as source")
    weight = F.when(F.col("doc_id") % 2 == 0, 0.01).otherwise(1.0)
    keyed = mixing.with_keys(docs, weight)
    ranged = mixing._ranged(keyed, mixing._sources(keyed).withColumnRenamed("source", "name"))
    assert ranged.groupBy("range").count().agg(F.max("count")).first()[0] < 1.3 * mixing.RANGE_ROWS
