"""Keep annotated reviews between runs, annotating only texts that are new or changed.

The stored table is a folder of parts.  Every run adds one with the rows that it
changed, so a run costs what has changed, not what is stored; readers take the
latest row of each document.  After ``most_parts`` parts, a run writes the whole
table as one.  A part counts once Spark has marked it as complete: a run that was
cut off leaves nothing behind that anyone reads, and is simply repeated.  Older
parts are left in place for readers that still use them.

Each row keeps a digest of its text and of all models, which tells what is up to
date: after a change of a model or of the gazetteer, every text is annotated again.
One run at a time may write to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.operators.latest import latest_by_key
from quillgrid.operators.materialize import materialize
from quillgrid.plans.text import annotate_documents, text_documents
from quillgrid.session import folder_names, is_file

#: Raise this when the rules for splitting or annotating texts change, so that stored annotations are renewed.
RULES = 1

LAYERS = ["sentiment_result", "entities_result", "pos_result"]
STORED = "doc_id long, run int, digest string, " + ", ".join(f"{layer} array<string>" for layer in LAYERS)


def fingerprint(model: DataFrame) -> str:
    """A checksum of a table's rows, whatever their order."""
    row = F.xxhash64(*sorted(model.columns)).cast("decimal(38,0)")
    return "{}:{}".format(*model.agg(F.count(F.lit(1)), F.sum(row)).first())


def _parts(spark: SparkSession, target: str) -> list[str]:
    """Names of the complete parts that hold the table, oldest first: the last whole table and all changes since."""
    names = [name for name in sorted(folder_names(spark, target)) if is_file(spark, f"{target}/{name}/_SUCCESS")]
    whole = [i for i, name in enumerate(names) if "-whole-" in name]
    return names[whole[-1]:] if whole else names


def _latest(spark: SparkSession, target: str, parts: list[str], columns: list[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], STORED).select(*columns)
    rows = spark.read.schema(STORED).parquet(*[f"{target}/{name}" for name in parts])
    return latest_by_key(rows.select(*columns), "doc_id", "run")


def read_annotations(spark: SparkSession, target: str) -> DataFrame:
    """``doc_id, sentiment_result, entities_result, pos_result, run``: the current table; ``run`` last annotated the row."""
    rows = _latest(spark, target, _parts(spark, target), ["doc_id", "run", "digest", *LAYERS])
    return rows.where("digest is not null").select("doc_id", *LAYERS, "run")


def refresh_annotations(reviews: DataFrame, weights: DataFrame, pos_lookup: DataFrame, gazetteer: DataFrame, target: str, most_parts: int = 20) -> DataFrame:
    """Bring the annotated table in ``target`` up to date with all ``reviews``; returns it as :func:`read_annotations` does.

    Reviews that are gone lose their row.  A run that finds nothing changed writes nothing.
    """
    spark = reviews.sparkSession
    parts = _parts(spark, target)
    run = int(parts[-1].split("-")[0]) + 1 if parts else 1
    models = " ".join([str(RULES), *map(fingerprint, (weights, pos_lookup, gazetteer))])
    # A null text differs from an empty one
    digest = F.sha2(F.concat_ws("\n", F.lit(models), F.col("text").isNull().cast("string"), "text"), 256)
    docs = text_documents(reviews).withColumn("digest", digest)
    known = _latest(spark, target, parts, ["doc_id", "run", "digest"]).select("doc_id", F.col("digest").alias("known"))
    changed = docs.join(known, "doc_id", "full").where(~F.col("digest").eqNullSafe(F.col("known"))).drop("known")
    changed = materialize(changed, "changed_texts")
    if parts and changed.isEmpty():
        return read_annotations(spark, target)

    annotated = annotate_documents(changed.where("digest is not null").select("doc_id", "text"), weights, pos_lookup, gazetteer)
    rows = changed.select("doc_id", F.lit(run).alias("run"), "digest").join(annotated, "doc_id", "left")
    kind = "changes"
    if len(parts) >= most_parts:
        stored = _latest(spark, target, parts, rows.columns)
        rows = latest_by_key(stored.unionByName(rows), "doc_id", "run").where("digest is not null")
        kind = "whole"
    rows.write.parquet(f"{target}/{run:09d}-{kind}-{uuid.uuid4().hex[:12]}")
    return read_annotations(spark, target)
