"""Nearest point of another id, however far away, without comparing all pairs.

Both sides are put into the cells of one grid, which gets four times finer along
each side from level to level.  A pair of cells (one of queries, one of points)
is kept only if the boxes around their rows are no further apart than the
farthest corners of some other pair of the same query cell: a closer point is
then certain.  Pairs of small cells are set aside and tested row by row; crowded
pairs are looked at again one level finer.  So each query meets
only the points of a few cells around the nearest one, in dense and in empty
regions alike.

Double subtraction is monotone, so the box distances bound the distances of the
rows exactly.  The grid is laid over ``z / (1 + |z|)`` with ``z`` the coordinate
relative to the quartiles, so that a few far outliers don't press all others into
one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize

#: Up to so many pairs of rows, two cells are tested row by row.
SMALL_PAIR = 4096
#: Four times finer per level: cell numbers stay exact in a double.
MAX_LEVEL = 24


def _squared(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _grid(points: DataFrame) -> dict[str, Column]:
    """Position of ``x`` and ``y`` between 0 and 1, finest where most points are."""
    quartiles = points.agg(*[F.percentile_approx(axis, [0.25, 0.5, 0.75]).alias(axis) for axis in ("x", "y")]).first()
    places = {}
    for axis in ("x", "y"):
        low, middle, high = quartiles[axis] or (0.0, 0.0, 0.0)
        z = (F.col(axis) - F.lit(middle)) / F.lit((high - low) or 1.0)
        place = (z / (F.lit(1.0) + F.abs(z)) + F.lit(1.0)) / F.lit(2.0)
        places[axis] = F.when(F.isnan(place), F.when(z > 0, 1.0).otherwise(0.0)).otherwise(place)
    return places


def _cell(level: int, prefix: str) -> dict[str, Column]:
    """Cell numbers of a row at ``level``."""
    count = 4**level
    return {f"{prefix}c{axis}": F.least(F.floor(F.col(f"u{axis}") * F.lit(float(count))), F.lit(count - 1)) for axis in ("x", "y")}


def _boxes(rows: DataFrame, level: int, prefix: str, *more: Column) -> DataFrame:
    """Cells of ``level`` with their number of rows, the box around them and the cell they lie in one level up."""
    cells = rows.withColumns(_cell(level, prefix)).groupBy(f"{prefix}cx", f"{prefix}cy").agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        *[how(axis).alias(f"{prefix}{axis}{end}") for axis in ("x", "y") for end, how in ((0, F.min), (1, F.max))],
        *more,
    )
    return cells.withColumns({f"{prefix}up{axis}": F.floor(F.col(f"{prefix}c{axis}") / F.lit(4.0)) for axis in ("x", "y")})


def _gap(a0: str, a1: str, b0: str, b1: str) -> Column:
    return F.greatest(F.col(b0) - F.col(a1), F.col(a0) - F.col(b1), F.lit(0.0))


def _reach(a0: str, a1: str, b0: str, b1: str) -> Column:
    return F.greatest(F.col(b1) - F.col(a0), F.col(a1) - F.col(b0))


def _near_cells(queries: DataFrame, points: DataFrame, one_id: bool) -> list[tuple[int, DataFrame]]:
    """Per level the pairs of small cells that may hold a query and its nearest point of another id."""
    found = []
    numbers = ["qcx", "qcy", "pcx", "pcy"]
    parents = queries.sparkSession.createDataFrame(
        [(0, 0, 0, 0, float("inf"))], "qupx long, qupy long, pupx long, pupy long, limit double"
    )
    certain = F.lit(True) if one_id else F.col("low") != F.col("high")
    for level in range(1, MAX_LEVEL + 1):
        query_cells = _boxes(queries, level, "q")
        point_cells = _boxes(points, level, "p", F.min("id").alias("low"), F.max("id").alias("high"))
        pairs = parents.join(query_cells, ["qupx", "qupy"]).join(point_cells, ["pupx", "pupy"])
        farthest = _squared(_reach("qx0", "qx1", "px0", "px1"), _reach("qy0", "qy1", "py0", "py1"))
        closest = _squared(_gap("qx0", "qx1", "px0", "px1"), _gap("qy0", "qy1", "py0", "py1"))
        # Most pairs are too far apart by the limit of the level above and need not be brought together
        pairs = pairs.select(*numbers, "qn", "pn", "limit", F.when(certain, farthest).alias("farthest"), closest.alias("closest"))
        pairs = pairs.where(F.col("closest") <= F.col("limit"))
        sure = F.min(F.least("limit", "farthest")).over(Window.partitionBy("qcx", "qcy"))
        pairs = pairs.withColumn("limit", sure).where(F.col("closest") <= F.col("limit"))
        pairs = materialize(pairs.select(*numbers, "qn", "pn", "limit"), "near_cells")
        crowded = (F.col("qn") * F.col("pn") > SMALL_PAIR) & F.lit(level < MAX_LEVEL)
        found.append((level, pairs.where(~crowded)))
        parents = pairs.where(crowded).select(*[F.col(n).alias(n.replace("c", "up")) for n in numbers], "limit")
        if parents.isEmpty():
            break
    return found


def _near_points(cells: list[tuple[int, DataFrame]], points: DataFrame) -> list[tuple[int, DataFrame]]:
    """Per level the points ``px, py, id`` to test for the queries of a cell."""
    points = points.select("ux", "uy", F.col("x").alias("px"), F.col("y").alias("py"), "id")
    found = []
    for level, pairs in cells:
        near = pairs.select("qcx", "qcy", "pcx", "pcy").join(points.withColumns(_cell(level, "p")), ["pcx", "pcy"])
        found.append((level, materialize(near.select("qcx", "qcy", "px", "py", "id"), "near_points")))
    return found


def _test_rows(near: list[tuple[int, DataFrame]], queries: DataFrame, other: Column) -> DataFrame:
    """For each of ``queries(x, y)`` the closest point for which ``other`` holds, as ``best(d2, id)``.

    First only the smallest distance is kept, a number that is updated in place,
    so that the tests, by far the most rows of all, are never sorted.  Ids are
    then compared among the few points at that distance.
    """
    d2 = _squared(F.col("x") - F.col("px"), F.col("y") - F.col("py"))

    def tests(queries: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
        rows = None
        for level, points in near:
            met = queries.withColumns(_cell(level, "q")).join(points, ["qcx", "qcy"]).where(condition).select("x", "y", *columns)
            rows = met if rows is None else rows.unionByName(met)
        return rows

    closest = materialize(tests(queries, other, d2.alias("d2")).groupBy("x", "y").agg(F.min("d2").alias("d2")), "nearest_distances")
    at_best = tests(queries.join(closest, ["x", "y"]), other & (d2 == F.col("d2")), "d2", "id")
    return at_best.groupBy("x", "y").agg(F.min(F.struct("d2", "id")).alias("best"))


def nearest_other(queries: DataFrame, points: DataFrame) -> DataFrame:
    """For each id of ``queries(id, x, y)`` the nearest row of ``points(id, x, y)`` with another id.

    Returns ``id, other_id, distance``.  Where an id has several rows, the
    smallest distance of any of them counts; among equally near points the
    smallest id does.  Repeated rows change nothing.  Ids without any point of
    another id are left out, so an empty side gives an empty result.

    Ids at one place share one search.  Only an id that is itself the nearest
    there needs a second one, and there is one such id per place.
    """
    places = _grid(points)
    placed = {f"u{axis}": place for axis, place in places.items()}
    # At one place the two smallest ids are enough: one of them is another id
    by_id = Window.partitionBy("x", "y").orderBy("id")
    points = points.select("id", "x", "y").distinct().withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= 2)
    points = materialize(points.select("id", "x", "y", *[c.alias(n) for n, c in placed.items()]), "nearest_points")
    spots = queries.select("x", "y").distinct().select("x", "y", *[c.alias(n) for n, c in placed.items()])
    spots = materialize(spots, "nearest_queries")
    ends = points.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()

    cells = _near_cells(spots, points, ends["low"] == ends["high"])
    near = _near_points(cells, points)
    first = _test_rows(near, spots, F.lit(True))
    first = materialize(first, "nearest_first")
    met = queries.select("id", "x", "y").join(first, ["x", "y"])
    itself = F.col("id") == F.col("best.id")
    again = met.where(itself).select("x", "y", F.col("id").alias("own")).distinct()
    again = materialize(again.select("x", "y", "own", *[c.alias(n) for n, c in placed.items()]), "nearest_again")
    second = again.select("x", "y", F.col("own").alias("id")).join(_test_rows(near, again, F.col("id") != F.col("own")), ["x", "y"])
    best = met.where(~itself).select("id", "best").unionByName(second.select("id", "best"))
    best = best.groupBy("id").agg(F.min("best").alias("best"))
    return best.select("id", F.col("best.id").alias("other_id"), F.sqrt("best.d2").alias("distance"))
