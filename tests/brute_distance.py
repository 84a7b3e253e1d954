"""The distance join as a plain theta join, to compare small inputs with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgrid.operators.distance_join import squared_distance_within


def brute_force_distance_join(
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
) -> DataFrame:
    """The same join as a plain theta join (nested loop); for checking small inputs only."""
    condition = squared_distance_within(F.col(left_x), F.col(left_y), F.col(right_x), F.col(right_y), radius)
    if left_id is not None and right_id is not None:
        condition = condition & ~F.col(left_id).eqNullSafe(F.col(right_id))
    return left.join(right, condition, how)
