"""Equi-join that splits hot keys of the large side across several tasks.

A key holding a large share of the rows (one best-selling title, say) would
put all of its rows into one join task.  Keys of ``left`` with more than
``hot_rows`` rows are spread over ``ceil(count / hot_rows)`` salt values; the
matching rows of ``right`` are copied once per salt value.  Every pair is
produced exactly once.  The hot-key list has at most ``left_rows / hot_rows``
rows; Spark broadcasts it if it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 1_000_000

_SALT, _NSALT = "_qg_salt", "_qg_nsalt"


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows and their salt counts (null keys excluded)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > F.lit(int(hot_rows)))
        .select(*keys, F.ceil(F.col("count") / F.lit(float(hot_rows))).cast("int").alias(_NSALT))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """``left.join(right, keys, how)`` with hot keys of ``left`` split over salts.

    ``how`` may be ``inner`` or ``left``; key columns appear once, as in a
    join on column names.
    """
    if not hot_rows:
        return left.join(right, keys, how)
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(left, keys, hot_rows)
    salted_left = left.join(hot, keys, "left").withColumn(
        _SALT,
        F.when(F.col(_NSALT).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col(_NSALT)).cast("int")
        ),
    ).drop(_NSALT)
    salted_right = right.join(hot, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_NSALT), F.lit(1)) - F.lit(1)))
    ).drop(_NSALT)
    return salted_left.join(salted_right, keys + [_SALT], how).drop(_SALT)
