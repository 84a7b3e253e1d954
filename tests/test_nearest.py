"""The nearest other app user, compared with a search over all pairs."""

from __future__ import annotations

import math
import random

import pytest

from quillgrid.operators import nearest
from quillgrid.operators.materialize import materialize
from quillgrid.operators.nearest import nearest_other
from quillgrid.plans import proximity, proximity_sql

from conftest import assert_same_rows, duck_query, rows_of

SCHEMA = "id string, x double, y double"


def brute_nearest(queries, points):
    best = {}
    for qid, qx, qy in queries:
        for pid, px, py in points:
            if pid != qid:
                found = ((qx - px) * (qx - px) + (qy - py) * (qy - py), pid)
                best[qid] = min(best.get(qid, found), found)
    return [(qid, pid, math.sqrt(d2)) for qid, (d2, pid) in best.items()]


def check(spark, queries, points):
    found = nearest_other(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(points, SCHEMA))
    assert_same_rows(rows_of(found), brute_nearest(queries, points))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_all_pairs_on_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(rows_of(proximity.nearest_connected_from_tables(spark, base)), duck_query(proximity_sql.NEAREST_CONNECTED_SQL, base))


def test_crowds_outliers_and_empty_regions(spark):
    rng = random.Random(5)
    crowd = [(f"c{i}", rng.gauss(0, 1e-3), rng.gauss(0, 1e-3)) for i in range(700)]
    wide = [(f"w{i}", rng.uniform(-1e4, 1e4), rng.uniform(-1e4, 1e4)) for i in range(300)]
    far = [("far1", 1e12, -1e12), ("far2", 1e150, 3.0), ("far3", -1e12, 5.0)]
    everyone = crowd + wide + far
    check(spark, everyone, [row for i, row in enumerate(everyone) if i % 3 == 0])


def test_ties_repeats_and_ids_at_several_places(spark):
    points = [("b", 0.0, 0.0), ("a", 0.0, 0.0), ("c", 0.0, 0.0), ("b", 0.0, 0.0), ("d", 4.0, 0.0), ("d", 9.0, 0.0), ("e", 8.0, 0.0)]
    queries = [*points, ("q", 2.0, 0.0), ("q", 6.0, 0.0), ("d", 8.5, 0.0), ("é", -1.0, -0.0)]
    check(spark, queries, points)


def test_one_or_no_app_user(spark):
    everyone = [(str(i), float(i), 0.0) for i in range(5)]
    check(spark, everyone, everyone[:1])
    nobody = spark.createDataFrame([], SCHEMA)
    people = spark.createDataFrame(everyone, SCHEMA)
    assert nearest_other(people, nobody).count() == 0
    assert nearest_other(nobody, people).count() == 0


def test_distances_are_not_sorted(spark, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, name)

    monkeypatch.setattr(nearest, "materialize", noted)
    people = spark.createDataFrame([(str(i), float(i), 0.0) for i in range(9)], "id string, x double, y double")
    assert nearest.nearest_other(people, people).count() == 9
    assert "HashAggregate" in plans["nearest_distances"] and "SortAggregate" not in plans["nearest_distances"]
