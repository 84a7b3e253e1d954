"""Declared schemas and readers for the input tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers always
pass the declared schema, so a job never depends on inference and the same
schema serves batch and streaming reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quillgrid.session import is_file, path_exists

BOOK_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("helpfulness", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("review_time", T.TimestampType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BOOK_DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("ratings_count", T.DoubleType()),
    ]
)

PERSONS_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("person_id", "x", "y", "name", "age", "email", "handshake")
    ]
)

SENTIMENT_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("annotator", T.StringType()),
    ]
)

POS_TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("tok_idx", T.IntegerType()),
        T.StructField("token", T.StringType()),
        T.StructField("pos", T.StringType()),
    ]
)

ENTITY_GAZETTEER_SCHEMA = T.StructType(
    [T.StructField("phrase", T.StringType()), T.StructField("entity_type", T.StringType())]
)

WORD_VECTORS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("vector", T.ArrayType(T.FloatType()))]
)

LEXICON_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "book_reviews": BOOK_REVIEWS_SCHEMA,
    "book_details": BOOK_DETAILS_SCHEMA,
    "persons": PERSONS_SCHEMA,
    "sentiment_labels": SENTIMENT_LABELS_SCHEMA,
    "pos_training": POS_TRAINING_SCHEMA,
    "entity_gazetteer": ENTITY_GAZETTEER_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
}

REVIEW_COLUMNS = [f.name for f in BOOK_REVIEWS_SCHEMA.fields]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` arriving in ``source_dir`` as a stream.

    ``source_dir`` is a landing folder: either a folder holding ``<name>.parquet``
    (one file per table) or a folder of Parquet part files of that table.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = table_path(source_dir, name)
    if is_file(spark, single):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(source_dir)
    if path_exists(spark, single):
        return reader.load(single)
    return reader.load(source_dir)
