"""Property tests: the grid join and the cell aggregates equal the brute-force theta join."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quillgrid.operators.cell_aggregates import count_close, ids_with_close_partner, summarise_close
from quillgrid.operators.distance_join import distance_join

from brute_distance import brute_force_distance_join

coordinate = st.one_of(
    st.integers(min_value=-30, max_value=30).map(float),
    st.floats(min_value=-30, max_value=30, allow_nan=False, allow_infinity=False),
)
point = st.tuples(st.sampled_from(["a", "b", "c", "d", "e", "f"]), coordinate, coordinate)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(point, min_size=1, max_size=40),
    right=st.lists(point, min_size=1, max_size=15),
    radius=st.sampled_from([0.5, 3.0, 6.0, 17.5]),
)
def test_grid_join_and_cell_aggregates_equal_brute_force(spark, left, right, radius):
    lf = spark.createDataFrame(left, "lid string, lx double, ly double").coalesce(2)
    rf = spark.createDataFrame(right, "rid string, rx double, ry double").coalesce(2)
    args = dict(left_x="lx", left_y="ly", right_x="rx", right_y="ry", left_id="lid", right_id="rid")
    brute = brute_force_distance_join(lf, rf, radius, **args)
    expected = Counter(tuple(r) for r in brute.collect())
    for salt_rows in (None, 2):
        grid = distance_join(lf, rf, radius, salt_rows=salt_rows, **args)
        assert Counter(tuple(r) for r in grid.collect()) == expected
        semi = distance_join(lf, rf, radius, salt_rows=salt_rows, how="left_semi", **args)
        assert Counter(tuple(r) for r in semi.collect()) == Counter(
            tuple(r) for r in brute_force_distance_join(lf, rf, radius, how="left_semi", **args).collect())

    counts = count_close(lf.select(F.col("lid").alias("id"), F.col("lx").alias("x"), F.col("ly").alias("y")),
                         rf.select(F.col("rid").alias("qid"), F.col("rx").alias("qx"), F.col("ry").alias("qy")),
                         radius)
    by_right = Counter(r.rid for r in brute.select("rid").collect())
    assert {r.qid: r.n for r in counts.collect()} == dict(by_right)

    found = ids_with_close_partner(
        lf.select(F.col("lid").alias("qid"), F.col("lx").alias("qx"), F.col("ly").alias("qy")),
        rf.select(F.col("rid").alias("id"), F.col("rx").alias("x"), F.col("ry").alias("y")), radius)
    assert sorted(r.qid for r in found.collect()) == sorted({r.lid for r in brute.select("lid").collect()})


def test_either_side_may_be_copied_to_neighbouring_cells(spark):
    rng = random.Random(5)
    places = [(float(rng.randint(-30, 30)), rng.uniform(-30, 30)) for _ in range(300)]
    places += [(0.0, 0.0), (6.0, 0.0), (-6.0, 0.0), (1e17, 0.0), (1e17, 6.0), (float("inf"), 1.0), (-1e300, -1e300)]
    queries = spark.createDataFrame(places, "qx double, qy double")
    points = spark.createDataFrame([(x, y, 1) for x, y in places[::3] + places[-7:]], "x double, y double, n long")
    by_queries, by_points = (
        {tuple(r) for r in summarise_close(queries, points, 6.0, {"n": F.sum}, few_points=few).collect()} for few in (False, True))
    assert by_points == by_queries
    expected = {(qx, qy): sum((x - qx) * (x - qx) + (y - qy) * (y - qy) <= 36 for x, y in places[::3] + places[-7:]) for qx, qy in places if abs(qx) < 1e9}
    assert {(qx, qy): n for qx, qy, n in by_points if abs(qx) < 1e9} == {k: n for k, n in expected.items() if n}
