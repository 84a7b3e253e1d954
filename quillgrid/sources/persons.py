"""Person records: validation of the raw text fields, typed views, people files.

The persons table stores every field as text.  A row is *usable* when both
coordinates are plain decimal numbers; other rows are quarantined with their
raw fields and take part in nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillgrid.functions.columns import (
    digits_to_int,
    is_exact_flag,
    is_plain_decimal,
    plain_decimal_to_double,
)

PEOPLE_FILE_COLUMNS = ["id", "x", "y", "name", "age", "email"]
FLAGGED_FILE_COLUMNS = PEOPLE_FILE_COLUMNS + ["handshake"]


def usable_condition() -> F.Column:
    return is_plain_decimal("x") & is_plain_decimal("y")


def usable_persons(persons: DataFrame) -> DataFrame:
    """Usable rows with doubles ``xd``/``yd`` next to the raw columns (repeats kept)."""
    return persons.where(usable_condition()).withColumns(
        {"xd": plain_decimal_to_double("x"), "yd": plain_decimal_to_double("y")}
    )


def quarantined_persons(persons: DataFrame) -> DataFrame:
    """Rows whose coordinates cannot be used, with their raw fields and a reason."""
    reason = (
        F.when(~is_plain_decimal("x") & ~is_plain_decimal("y"), F.lit("x and y not plain decimals"))
        .when(~is_plain_decimal("x"), F.lit("x not a plain decimal"))
        .otherwise(F.lit("y not a plain decimal"))
    )
    return persons.where(~usable_condition()).withColumn("reason", reason)


def typed_persons(persons: DataFrame) -> DataFrame:
    """Typed rows of the usable persons: doubles, int age, and a connected flag."""
    return usable_persons(persons).select(
        "person_id",
        F.col("xd").alias("x"),
        F.col("yd").alias("y"),
        "name",
        digits_to_int("age").alias("age"),
        "email",
        "handshake",
        is_exact_flag("handshake").alias("connected"),
    )


def people_view(persons: DataFrame) -> DataFrame:
    """Usable people as (id, x, y, name, age, email, connected); x, y doubles, age text."""
    return usable_persons(persons).select(
        F.col("person_id").alias("id"),
        F.col("xd").alias("x"),
        F.col("yd").alias("y"),
        "name",
        "age",
        "email",
        is_exact_flag("handshake").alias("connected"),
    )


def connected_people(persons: DataFrame) -> DataFrame:
    """Usable people whose flag is exactly 'yes' (repeats kept), app users only."""
    return people_view(persons).where(F.col("connected")).drop("connected")


# ---------------------------------------------------------------- people files

def people_file_schema(with_flag: bool = False) -> T.StructType:
    cols = FLAGGED_FILE_COLUMNS if with_flag else PEOPLE_FILE_COLUMNS
    return T.StructType([T.StructField(c, T.StringType()) for c in cols])


def read_people_file(spark: SparkSession, path: str, with_flag: bool = False) -> DataFrame:
    """Read a headerless, unquoted comma-separated people file as text columns."""
    return (
        spark.read.schema(people_file_schema(with_flag))
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
