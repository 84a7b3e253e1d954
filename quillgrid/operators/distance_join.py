"""Fixed-radius distance join on the plane, planned as an equi-join on grid cells.

Spark plans a join whose only condition is a distance test as a nested loop
(every pair is tested).  Here each row of the left side gets the single grid
cell that holds it and each row of the right side is copied to every cell its
disk of radius ``r`` can touch; an equi-join on the cell key followed by the
exact distance test (the residual join condition) then finds every pair
exactly once, because a left row lives in one cell only.

Cell width is ``cell_factor * r`` (default ``2r``), so a right row is copied to
at most 4 cells -- about 4x the (small) right side is shuffled and each left
row meets the right rows of a 4r x 4r window.  The replication range is widened
by a few units in the last place, more than double rounding can move a point,
so a pair that passes the test in double arithmetic is never lost to a cell
boundary, and points far from the origin are not copied to more cells.  Cell indexes are clamped
to +-2^52 (a monotone map, so covering is preserved) to keep huge or infinite
coordinates from overflowing.

Skew: one crowded spot can hold a large share of all rows.  In a cell where
either side has more than ``salt_rows`` rows, the left rows are spread over
``S_l = ceil(left / salt_rows)`` salts and the right rows over ``S_r``; each
left row is copied to the S_r right salts and each right row to the S_l left
salts, so every pair meets in one of S_l x S_r tasks of bounded size.  The
hot-cell list has at most ``(left_rows + right_copies) / salt_rows`` rows;
Spark broadcasts it if it is small.  Adaptive execution's skew join stays on as a
second line of defence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_CLAMP = float(2**52)
DEFAULT_SALT_ROWS = 250_000

_GX, _GY, _SALT = "_qg_gx", "_qg_gy", "_qg_salt"
_RGX, _RGY, _RSALT = "_qg_rgx", "_qg_rgy", "_qg_rsalt"
_NSALT_L, _NSALT_R = "_qg_nsalt_l", "_qg_nsalt_r"


def squared_distance_within(x1: Column, y1: Column, x2: Column, y2: Column, radius: float) -> Column:
    """``dx*dx + dy*dy <= radius^2`` in double arithmetic, boundary included."""
    dx = x1 - x2
    dy = y1 - y2
    return (dx * dx + dy * dy) <= F.lit(float(radius) * float(radius))


def cell_width(radius: float, cell_factor: float = 2.0) -> float:
    if radius < 0 or math.isnan(radius):
        raise ValueError("radius must be a non-negative number")
    if cell_factor < 1.0:
        raise ValueError("cell_factor must be at least 1")
    return radius * cell_factor if radius > 0 else 1.0


def cell_index(value: Column, width: float) -> Column:
    scaled = value / F.lit(width)
    clamped = F.greatest(F.least(scaled, F.lit(CELL_CLAMP)), F.lit(-CELL_CLAMP))
    return F.floor(clamped)


def cell_range(value: Column, radius: float, width: float, last: Column | None = None) -> Column:
    """All cell indexes (one axis) that a disk of ``radius`` around ``value`` can touch.

    With ``last``, those of the disks around all values from ``value`` to ``last``.
    """
    def margin(centre: Column) -> Column:
        rounding = (F.lit(float(radius)) + F.abs(centre)) * F.lit(2.0**-50) + F.lit(1e-300)
        return F.when(F.abs(centre) < F.lit(float("inf")), rounding).otherwise(F.lit(0.0))

    last = value if last is None else last
    low = cell_index(value - F.lit(float(radius)) - margin(value), width)
    high = cell_index(last + F.lit(float(radius)) + margin(last), width)
    return F.sequence(low, high)


def assign_cells(df: DataFrame, x: str, y: str, width: float) -> DataFrame:
    """One cell per row: the probe side of the join."""
    return df.withColumns({_GX: cell_index(F.col(x), width), _GY: cell_index(F.col(y), width)})


def replicate_cells(df: DataFrame, x: str, y: str, radius: float, width: float) -> DataFrame:
    """One row per cell the row's disk can touch: the replicated side."""
    return df.withColumn(_RGX, F.explode(cell_range(F.col(x), radius, width))).withColumn(
        _RGY, F.explode(cell_range(F.col(y), radius, width))
    )


def hot_cells(probe: DataFrame, build: DataFrame, salt_rows: int) -> DataFrame:
    """Cells where either side holds more than ``salt_rows`` rows, with a salt count per side.

    The result has at most ``(left_rows + right_copies) / salt_rows`` rows.
    """
    left = probe.groupBy(_GX, _GY).agg(F.count(F.lit(1)).alias("_nl"))
    right = build.groupBy(F.col(_RGX).alias(_GX), F.col(_RGY).alias(_GY)).agg(F.count(F.lit(1)).alias("_nr"))
    limit = F.lit(int(salt_rows))
    both = left.join(right, [_GX, _GY], "full_outer").where((F.col("_nl") > limit) | (F.col("_nr") > limit))
    salts = lambda n: F.greatest(F.ceil(F.coalesce(F.col(n), F.lit(0)) / F.lit(float(salt_rows))), F.lit(1)).cast("int")
    return both.select(_GX, _GY, salts("_nl").alias(_NSALT_L), salts("_nr").alias(_NSALT_R))


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float = 6.0,
    *,
    left_x: str,
    left_y: str,
    right_x: str,
    right_y: str,
    left_id: str | None = None,
    right_id: str | None = None,
    how: str = "inner",
    salt_rows: int | None = DEFAULT_SALT_ROWS,
    cell_factor: float = 2.0,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join rows of ``left`` and ``right`` whose points lie within ``radius``.

    Column names of the two sides must be disjoint.  When both id columns are
    given, pairs whose ids are equal are excluded; ``extra_condition`` is
    added to the residual test.  ``how`` is ``"inner"``
    (every pair, with both rows' columns) or ``"left_semi"`` (left rows with at
    least one partner).  Make ``right`` the smaller side: it is the replicated one.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError("how must be 'inner' or 'left_semi'")
    width = cell_width(radius, cell_factor)

    probe = assign_cells(left, left_x, left_y, width)
    build = replicate_cells(right, right_x, right_y, radius, width)

    keys_equal = (F.col(_GX) == F.col(_RGX)) & (F.col(_GY) == F.col(_RGY))
    # A row is copied to a cell only once, so sides of fewer rows can't crowd one
    if salt_rows and max(left.count(), right.count()) <= salt_rows:
        salt_rows = None
    if salt_rows:
        # Two-sided salting of hot cells: a left row takes salt a < S_l and is
        # copied to every right salt b < S_r; a right row takes b and is copied
        # to every a.  Each (left, right) pair of the cell meets in exactly one
        # (a, b) task, and no task holds more than about salt_rows rows a side.
        hot = hot_cells(probe, build, salt_rows)
        if how == "left_semi":
            # A semi join must see each left row once: salt the left side only.
            hot = hot.withColumn(_NSALT_R, F.lit(1)).where(F.col(_NSALT_L) > 1)
        row_hash = F.xxhash64(F.monotonically_increasing_id())
        # Each row's own salt is fixed in one projection before it is copied in the next.
        probe = probe.join(hot, [_GX, _GY], "left").withColumn(
            _SALT, F.pmod(row_hash, F.coalesce(F.col(_NSALT_L), F.lit(1))).cast("int")
        ).withColumn(
            _RSALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_NSALT_R), F.lit(1)) - F.lit(1)))
        ).drop(_NSALT_L, _NSALT_R)
        build = build.join(hot, (build[_RGX] == hot[_GX]) & (build[_RGY] == hot[_GY]), "left").withColumn(
            "_qg_bsalt_r", F.pmod(row_hash, F.coalesce(hot[_NSALT_R], F.lit(1))).cast("int")
        ).withColumn(
            "_qg_bsalt_l", F.explode(F.sequence(F.lit(0), F.coalesce(hot[_NSALT_L], F.lit(1)) - F.lit(1)))
        ).drop(hot[_GX]).drop(hot[_GY]).drop(hot[_NSALT_L]).drop(hot[_NSALT_R])
        keys_equal = keys_equal & (F.col(_SALT) == F.col("_qg_bsalt_l")) & (F.col(_RSALT) == F.col("_qg_bsalt_r"))

    condition = keys_equal & squared_distance_within(
        F.col(left_x), F.col(left_y), F.col(right_x), F.col(right_y), radius
    )
    if left_id is not None and right_id is not None:
        condition = condition & ~F.col(left_id).eqNullSafe(F.col(right_id))
    if extra_condition is not None:
        condition = condition & extra_condition

    joined = probe.join(build, condition, how)
    internal = [c for c in (_GX, _GY, _SALT, _RGX, _RGY, _RSALT, "_qg_bsalt_l", "_qg_bsalt_r") if c in joined.columns]
    return joined.drop(*internal)
