"""Turn a raw text collection into training data: five stages, each on all that the one before kept.

``documents(doc_id, text, lang, source, n_chars)`` come in; ``labels`` teach the
quality stage and ``benchmark`` holds the texts that must not leak into
training.  Every stage but the last keeps the columns of ``documents``.  The
result has a row for each time that a document is read in training, with the
number of words to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillgrid.llm.decontamination import drop_leaking_documents
from quillgrid.llm.exact_copies import drop_exact_copies
from quillgrid.llm.mixing import mix_documents
from quillgrid.llm.near_copies import drop_near_copies
from quillgrid.llm.quality import drop_poor_texts, learn_quality
from quillgrid.operators.materialize import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    return drop_poor_texts(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of those that differ in white space only."""
    return drop_exact_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group that shares four in five of its five-word sequences."""
    return drop_near_copies(docs, n=5, percent=80)


def keep_texts_without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take one and a half times the words there are, sources weighted 3, 1 and 2 in turn."""
    return mix_documents(docs, weights=[3, 1, 2], share=1.5)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_similar_texts),
    ("benchmark decontamination", keep_texts_without_benchmark),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
