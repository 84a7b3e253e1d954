"""Exact copies of documents, white space aside, found by recipes of content-defined chunks.

A text without its white space is cut into chunks where its own content says
so: after the first punctuation mark beyond a least length.  Equal passages
therefore give equal chunks wherever they stand.  A chunk's identifier is a
64-bit hash that is verified: every chunk text travels once, and identifiers
that stand for more than one text get an ordinal for each of them.  From then
on only the lists of identifiers are compared, about a hundredth of the text.

Defined results for odd rows: a null text counts as empty; all empty texts are
copies of each other; a null ``doc_id`` sorts before any other.  Several rows
with the same id and text count as several copies, of which ``drop_exact_copies``
leaves one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize

#: A chunk ends after the first punctuation mark beyond 255 characters, and after 4,096 in any case.
CHUNK = r"(?s).{255,4095}?[.,;:!?]|.{1,4096}"
SPACE = r"[\x20\x09-\x0D]+"
_ORDINALS = "array<struct<at:int,ordinal:bigint>>"


def _squeezed(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def _identifier(chunk: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits)


def _chunked(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        _squeezed(F.col("text")).alias("squeezed"),
    ).withColumn("chunks", F.regexp_extract_all("squeezed", F.lit(CHUNK), F.lit(0)))


def _ordinals(docs: DataFrame, shared: DataFrame, bits: int) -> DataFrame:
    """For texts with a chunk whose identifier stands for several texts: which of these it is, by position."""
    placed = (
        _chunked(docs)
        .select(F.sha2("squeezed", 256).alias("text_sha256"), F.posexplode("chunks").alias("at", "chunk"))
        .withColumn("id", _identifier(F.col("chunk"), bits))
        .join(shared, "id")
    )
    texts = placed.select("id", "chunk").distinct()
    others = texts.select("id", F.col("chunk").alias("other"))
    ranked = texts.join(others, "id").groupBy("id", "chunk").agg(F.count_if(F.col("other") < F.col("chunk")).alias("ordinal"))
    return placed.join(ranked, ["id", "chunk"]).groupBy("text_sha256").agg(
        F.array_sort(F.collect_set(F.struct("at", "ordinal"))).cast(_ORDINALS).alias("ordinals")
    )


def find_exact_copies(docs: DataFrame, identifier_bits: int = 64) -> DataFrame:
    """For every row of ``docs(doc_id, text)`` the document that stands for it.

    Of equal texts the one with the most characters stays, then the smallest
    id.  Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks``.
    Fewer ``identifier_bits`` give the same result, with more clashes to tell apart.
    """
    recipes = materialize(
        _chunked(docs).select(
            "doc_id",
            "n_chars",
            F.sha2("squeezed", 256).alias("text_sha256"),
            F.transform("chunks", lambda chunk: _identifier(chunk, identifier_bits)).alias("recipe"),
        ),
        "recipes",
    )
    shared = materialize(
        _chunked(docs)
        .select(F.explode("chunks").alias("chunk"))
        .groupBy(_identifier(F.col("chunk"), identifier_bits).alias("id"))
        .agg(F.min("chunk").alias("first"), F.max("chunk").alias("last"))
        .where("first <> last")
        .select("id"),
        "shared_identifiers",
    )
    if shared.isEmpty():
        recipes = recipes.withColumn("ordinals", F.array().cast(_ORDINALS))
    else:
        recipes = recipes.join(_ordinals(docs, shared, identifier_bits), "text_sha256", "left").withColumn(
            "ordinals", F.coalesce("ordinals", F.array().cast(_ORDINALS))
        )

    groups = materialize(
        recipes.groupBy("recipe", "ordinals")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).alias("keep"),
        )
        .where("group_size > 1"),
        "copy_groups",
    )
    keep_id = F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id"))
    return recipes.join(groups, ["recipe", "ordinals"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        F.size("recipe").cast("long").alias("n_chunks"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts, all columns unchanged.

    Only ids are joined to the documents, so a short list of copies moves no
    text.  Ids of several rows, if there are any, are told apart by their texts.
    """
    found = materialize(find_exact_copies(docs).select(F.col("doc_id").alias("_id"), "kept", F.col("text_sha256").alias("_found_sha")), "exact_copies")
    per_id = found.groupBy("_id").agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept"))
    leaving = materialize(per_id.where("rows > 1 or not kept").select("_id", "rows"), "ids_of_copies")
    left = docs.join(leaving, docs["doc_id"].eqNullSafe(leaving["_id"]), "left_anti")
    repeated = leaving.where("rows > 1").select("_id")
    if repeated.isEmpty():
        return left
    texts = found.where("kept").join(repeated.withColumnRenamed("_id", "_repeated"), F.col("_id").eqNullSafe(F.col("_repeated")), "left_semi")
    sha = "_" + "_".join(docs.columns)  # longer than any column's name
    hashed = docs.withColumn(sha, F.sha2(_squeezed(F.col("text")), 256))
    same = hashed["doc_id"].eqNullSafe(texts["_id"]) & (hashed[sha] == texts["_found_sha"])
    return left.unionByName(hashed.join(texts, same, "left_semi").dropDuplicates(["doc_id", sha]).drop(sha))


def exact_copies_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all of ``documents``."""
    return find_exact_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
