"""Summaries of all points within a radius of each query point, without listing pairs.

Counting the rows within ``r`` of a point, or asking whether one exists, does
not need every pair.  Rows at the same point are merged first.  Points are then
grouped into cells of width ``r/sqrt(2)`` with their bounding boxes.  For a query
point and a cell within reach:

* if even the farthest corner of the cell's box is within ``r``, the cell counts
  as a whole;
* if even the nearest edge of the box is beyond ``r``, nothing in it is close;
* otherwise its points are tested one by one -- or, if there are more than
  ``CROWD`` of them, the cell is split into finer ones, for which the same holds.

Double subtraction is monotone, so the corner tests bound the point test exactly.
A crowded spot is thus counted from whole cells but for those that the circle's
edge runs through.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgrid.operators.distance_join import cell_index, cell_range, squared_distance_within

#: Points in a cell from which on it is split, and into how many along each side.
CROWD = 256
SPLIT = 8

_SHRINK = 1.0 - 1e-9


def clique_width(radius: float) -> float:
    """Width of cells whose points are all within ``radius`` of each other."""
    if not radius > 0:
        raise ValueError("radius must be positive")
    return radius / math.sqrt(2.0) * _SHRINK


def _boxes(points: DataFrame, keys: list[str], combine: dict[str, Callable]) -> DataFrame:
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        *[how(name).alias(name) for name, how in combine.items()],
    )


def _possible(pairs: DataFrame, radius: float) -> DataFrame:
    """Query points with boxes that may hold a close point; ``full`` if all of its points are close."""
    far_x = F.greatest(F.col("x1") - F.col("qx"), F.col("qx") - F.col("x0"))
    far_y = F.greatest(F.col("y1") - F.col("qy"), F.col("qy") - F.col("y0"))
    near_x = F.greatest(F.col("x0") - F.col("qx"), F.col("qx") - F.col("x1"), F.lit(0.0))
    near_y = F.greatest(F.col("y0") - F.col("qy"), F.col("qy") - F.col("y1"), F.lit(0.0))
    r2 = F.lit(float(radius) * float(radius))
    return pairs.withColumn("full", far_x * far_x + far_y * far_y <= r2).where(near_x * near_x + near_y * near_y <= r2)


def _around_queries(queries: DataFrame, cells: DataFrame, radius: float, width: float) -> DataFrame:
    """Query points with the cells near them; each query point is copied to all cells in its reach."""
    around = queries.withColumn("gx", F.explode(cell_range(F.col("qx"), radius, width)))
    return around.withColumn("gy", F.explode(cell_range(F.col("qy"), radius, width))).join(cells, ["gx", "gy"])


def _around_cells(queries: DataFrame, cells: DataFrame, radius: float, width: float) -> DataFrame:
    """The same, but each cell is copied to all cells that hold query points in its reach."""
    placed = queries.withColumns({"at_x": cell_index(F.col("qx"), width), "at_y": cell_index(F.col("qy"), width)})
    around = cells.withColumn("at_x", F.explode(cell_range(F.col("x0"), radius, width, F.col("x1"))))
    around = around.withColumn("at_y", F.explode(cell_range(F.col("y0"), radius, width, F.col("y1"))))
    return placed.join(around, ["at_x", "at_y"]).drop("at_x", "at_y")


def summarise_close(queries: DataFrame, points: DataFrame, radius: float, combine: dict[str, Callable], few_points: bool = False) -> DataFrame:
    """For each distinct ``queries(qx, qy)`` the combined values of all ``points(x, y, ...)`` within ``radius``.

    ``combine`` maps each value column to the aggregate that merges it.  Query
    points without a close point are left out.  One side is copied to the cells
    around it, about 14 times: the query points, or with ``few_points`` the cells
    of the points.  The result is the same; it should be the smaller side.
    """
    width = clique_width(radius)
    points = points.withColumns({"gx": cell_index(F.col("x"), width), "gy": cell_index(F.col("y"), width)})
    keys = ["gx", "gy"]
    cells = _boxes(points, keys, combine)
    most = cells.agg(F.max("n_points")).first()[0] or 0
    n_splits = max(0, math.ceil(math.log(max(most, 1) / CROWD, SPLIT * SPLIT)))

    near = _around_cells if few_points else _around_queries
    reached = _possible(near(queries.select("qx", "qy").distinct(), cells, radius, width), radius)
    found = []
    for level in range(1, n_splits + 2):
        found.append(reached.where("full").select("qx", "qy", *combine))
        partial = reached.where(~F.col("full"))
        tested = partial if level > n_splits else partial.where(F.col("n_points") <= CROWD)
        close = squared_distance_within(F.col("x"), F.col("y"), F.col("qx"), F.col("qy"), radius)
        found.append(tested.select("qx", "qy", *keys).join(points, keys).where(close).select("qx", "qy", *combine))
        if level <= n_splits:
            finer = {f"{axis}{level}": cell_index(F.col(axis), width / SPLIT**level) for axis in ("x", "y")}
            finer = {f"g{name}": column for name, column in finer.items()}
            points = points.withColumns(finer)
            crowded = partial.where(F.col("n_points") > CROWD).select("qx", "qy", *keys)
            reached = _possible(crowded.join(_boxes(points, [*keys, *finer], combine), keys), radius)
            keys = [*keys, *finer]
    union = found[0]
    for part in found[1:]:
        union = union.unionByName(part)
    return union.groupBy("qx", "qy").agg(*[how(name).alias(name) for name, how in combine.items()])


def count_close(targets: DataFrame, queries: DataFrame, radius: float) -> DataFrame:
    """For each query row ``(qid, qx, qy)``: how many target rows ``(id, x, y)`` with another id lie within ``radius``.

    Returns ``qid, n`` summed over the query rows sharing ``qid`` (a repeated
    query row counts again; repeated target rows count each time).  Query ids
    with no close target row are left out.  All close rows are counted by point;
    the few with the query's own id are taken off again.
    """
    totals = summarise_close(queries, targets.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")), radius, {"n": F.sum})
    rows = queries.groupBy("qid", "qx", "qy").agg(F.count(F.lit(1)).alias("times"))
    same = targets.groupBy("id", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    close = squared_distance_within(F.col("x"), F.col("y"), F.col("qx"), F.col("qy"), radius)
    own = rows.join(same, F.col("id") == F.col("qid")).where(close).select("qid", (-F.col("n") * F.col("times")).alias("n"))
    all_close = rows.join(totals, ["qx", "qy"]).select("qid", (F.col("n") * F.col("times")).alias("n"))
    return all_close.unionByName(own).groupBy("qid").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") > 0)


def ids_with_close_partner(queries: DataFrame, partners: DataFrame, radius: float, distinct: bool = True) -> DataFrame:
    """``qid`` of query rows with some partner row ``(id, x, y)`` of another id within ``radius``.

    The smallest and largest id close to a point tell whether there is any
    other than the query's own.  With ``distinct=False`` an id may repeat (for a
    sketch that deduplicates anyway).  Make ``partners`` the smaller side: its
    cells are the ones that are copied.
    """
    points = partners.groupBy("x", "y").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    near = summarise_close(queries, points, radius, {"low": F.min, "high": F.max}, few_points=True)
    found = queries.join(near, ["qx", "qy"]).where((F.col("low") != F.col("qid")) | (F.col("high") != F.col("qid"))).select("qid")
    return found.distinct() if distinct else found
