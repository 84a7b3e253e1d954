"""Write an intermediate table to the shared checkpoint folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quillgrid.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of re-running
    the plan) and gives the planner the table's real size, which is what its
    broadcast decision is based on.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
