"""Mix the sources of a text collection to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): in ascending order of these keys, each next document
is one of the rest with a chance in proportion to its weight.  A source's
target is met by complete passes over all its documents first, and then by the
documents that come first in that order, up to the word where the target is
reached.

The order is never built as a whole.  Keys fall into ranges of about
``RANGE_ROWS`` documents, whose sums show which range holds the cut; only that
range is sorted.  A source, however large, is thus spread over many tasks.  The
ranges follow from the distribution of the weights, so that they stay even where
good and bad documents meet.

Defined results for odd rows: a null text has no words; null sources form a
source of their own, last in order; documents without words are never taken;
rows that repeat a ``doc_id`` are taken alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize

RANGE_ROWS = 1000
WORD = r"[^\x20\x09-\x0D]+"
#: A word of letters alone, with at most one punctuation mark behind it.  In scripts without upper
#: case, which may write whole sentences without a space, single marks may also stand between letters.
PLAIN_WORD = (
    r"(?<![^\x20\x09-\x0D])(?:\p{L}[\p{Ll}\p{M}]*+[.,;:!?]?|(?:[\p{Lo}\p{Lm}\p{M}]++\p{P}?+)++)(?![^\x20\x09-\x0D])"
)
#: Documents whose weights differ by less than a factor of 2 form a group; this many either side of 1.
WEIGHT_GROUPS = 30


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight of a text, above 0 and up to 1: the share of its words that are plain."""
    plain = F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0))
    return (plain + F.lit(1.0)) / (word_count(text) + F.lit(1.0))


def with_keys(docs: DataFrame, quality: Column, seed: int = 0) -> DataFrame:
    """Add ``_size`` (words), ``_weight`` and ``_key`` (the sampling key; the same in every run)."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return (
        docs.withColumn("_size", word_count(F.col("text")))
        .withColumn("_weight", quality)
        .withColumn("_key", -F.log(uniform) / F.col("_weight"))
    )


def _targets(sources: DataFrame, weights: list[float], share: float, most_passes: float) -> DataFrame:
    """Share out the words by weight, none above its source's limit; one narrow row per source."""
    limit = F.col("source_size") * F.lit(float(most_passes))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("fill", "number")
    before, onwards = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("number", F.row_number().over(by_name))
        .withColumn("share", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") - 1) % len(weights) + 1))
        .withColumn("fill", limit / F.col("share"))
        # the level a source would get if all that fill up earlier were at their limits
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("share").over(onwards))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("share"), limit)))
        .drop("share", "fill", "budget", "level")
    )


def _sources(keyed: DataFrame) -> DataFrame:
    """Words and documents of each source, with the number and mean weight of its documents by size of weight."""
    group = F.greatest(F.least(F.floor(F.log2("_weight")), F.lit(WEIGHT_GROUPS)), F.lit(-WEIGHT_GROUPS))
    grouped = keyed.groupBy("source", group.alias("group")).agg(
        F.sum("_size").alias("words"), F.count("*").alias("n"), F.avg("_weight").alias("weight")
    )
    return grouped.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.array_sort(F.collect_list(F.struct("weight", "n"))).alias("weights"),
    )


def _ranged(keyed: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's source (from ``sources``, there called ``name``) and the ``range`` of its key."""
    # How many documents of the source are expected to have a smaller key
    place = F.aggregate("weights", F.lit(0.0), lambda sum_, g: sum_ + g["n"] * (1 - F.exp(-F.col("_key") * g["weight"])))
    ranged = keyed.join(sources, F.col("source").eqNullSafe(F.col("name")))
    return ranged.withColumn("range", F.floor(place / F.lit(float(RANGE_ROWS)))).drop("weights")


def plan_mix(keyed: DataFrame, weights: list[float], share: float, most_passes: float = 2.0) -> DataFrame:
    """One row per source: its target, the complete passes and where the last pass is cut.

    ``keyed`` is the output of :func:`with_keys`.  The sources share ``share``
    times all words by ``weights``, dealt out in the order of their names over
    and over; no source gets more than ``most_passes`` times its own words.
    """
    sources = (
        _targets(_sources(keyed), weights, share, most_passes)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
    )
    sources = materialize(sources.withColumnRenamed("source", "name"), "source_targets")

    ranged = _ranged(keyed, sources)
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_ranges = (
        ranged.groupBy("number", "range", "rest")
        .agg(F.sum("_size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where("before < rest and rest <= before + words")
        .select("number", "range", "before")
    )
    in_order = Window.partitionBy("number").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranged.join(materialize(cut_ranges, "cut_ranges"), ["number", "range"])
        .groupBy("number", "rest", "before", "_key", "doc_id")
        .agg(F.sum("_size").alias("words"), F.count("*").alias("rows"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .where("before < rest and rest <= before + words")
        .select("number", F.struct("_key", "doc_id").alias("cut"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"))
    )
    return materialize(sources.join(cuts, "number", "left"), "source_plan")


def take(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to every row its source's ``source_size`` and ``target``, and ``taken``: the words the mix takes of it."""
    own = F.struct("_key", "doc_id")
    last_pass = (
        F.when(F.col("cut").isNull() | (own > F.col("cut")), F.lit(0)).when(own < F.col("cut"), F.col("_size")).otherwise(F.col("cut_words"))
    )
    plan = plan.select("name", "source_size", "target", "passes", "cut", "cut_words")
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "taken", (F.col("passes") * F.col("_size") + last_pass).cast("long")
    )


def mix_amounts(docs: DataFrame, weights: list[float], share: float, quality: Column | None = None) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs(doc_id, text, source)``."""
    quality = plain_share(F.col("text")) if quality is None else quality
    keyed = materialize(with_keys(docs, quality).select("doc_id", "source", "_size", "_weight", "_key"), "sampling_keys")
    return take(keyed, plan_mix(keyed, weights, share)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", "taken"
    )


def mix_documents(docs: DataFrame, weights: list[float], share: float) -> DataFrame:
    """The mixed collection: a row for each pass over a document, with all columns of ``docs``.

    ``pass`` counts from 1; ``n_words`` says how many words of the text this
    pass takes: all of them, but for the one document where a source's mix ends.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = with_keys(docs.select(row, "doc_id", "source", "text"), plain_share(F.col("text")))
    plan = plan_mix(materialize(keyed.drop("row", "text"), "sampling_keys"), weights, share)
    taken = take(keyed, plan).where("taken > 0")
    passes = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("_size")).cast("int"))
    return taken.withColumn("pass", F.explode(passes)).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("pass", "n_words")),
        "pass",
        F.least("_size", F.col("taken") - (F.col("pass") - 1) * F.col("_size")).alias("n_words"),
    )


def source_mix_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all of ``documents``: weights 3, 1, 2 in turn, half as many words again as there are."""
    return mix_amounts(spark.read.parquet(f"{base_dir}/documents.parquet"), weights=[3, 1, 2], share=1.5)
