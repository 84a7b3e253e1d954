"""Latest version per key: merge re-deliveries and edits into one current row.

Rows sharing the key and the version column are identical copies, so the
latest row is unique.  The merge is an aggregation (``max`` over a struct
led by the version column), which Spark pre-aggregates on the map side, so
copies of one hot key collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATEST = "_qg_latest"


def latest_by_key(df: DataFrame, key: str, version: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (all columns kept)."""
    columns = columns or df.columns
    payload = [c for c in columns if c not in (key, version)]
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(F.col(version), *[F.col(c) for c in payload])).alias(_LATEST))
        .select(key, *[F.col(f"{_LATEST}.{c}").alias(c) for c in [version] + payload])
        .select(*columns)
    )
