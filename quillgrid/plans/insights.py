"""Insights over annotated reviews: sentiment, entity and part-of-speech comparisons.

``annotated`` has one row per document: ``doc_id, sentiment_result,
entities_result, pos_result`` (arrays).  A document whose sentiment array holds
both labels counts on both sides.  Mentions are entity elements that are not
null and hold no ASCII apostrophe.  Counts are of mentions and tags, not of
documents, and are case-sensitive.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgrid.operators.latest import latest_by_key
from quillgrid.operators.materialize import materialize
from quillgrid.plans import ner_models as N
from quillgrid.plans import text as X
from quillgrid.session import scratch_path
from quillgrid.sources.csv_files import read_csv_records

LABELS = ("positive", "negative")


def _labels_of(sentiment_result: str = "sentiment_result") -> F.Column:
    """The comparison labels a document holds (0, 1 or 2 of them)."""
    return F.filter(F.array(*[F.lit(x) for x in LABELS]), lambda lab: F.array_contains(sentiment_result, lab))


def sentiment_distribution(annotated: DataFrame) -> DataFrame:
    """Documents per whole sentiment array."""
    return annotated.groupBy("sentiment_result").agg(F.count(F.lit(1)).alias("count"))


def entity_mentions(annotated: DataFrame) -> DataFrame:
    """One row per mention: the document's sentiment array and the entity (apostrophe names dropped)."""
    return annotated.select("sentiment_result", F.explode("entities_result").alias("entity")).where(
        F.col("entity").isNotNull() & ~F.col("entity").contains("'"))


def entity_frequency_by_sentiment(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("sentiment_result", "entity").agg(F.count(F.lit(1)).alias("count"))


def entity_frequency_for(mentions: DataFrame) -> DataFrame:
    """``label, entity, count`` for positive and negative documents, in one pass."""
    return mentions.select(F.explode(_labels_of()).alias("label"), "entity").groupBy("label", "entity").agg(
        F.count(F.lit(1)).alias("count"))


def entity_comparison(mentions: DataFrame) -> DataFrame:
    """``entity, pos_count, neg_count`` (0 for a missing side), one aggregation instead of an outer join."""
    counts = mentions.groupBy("entity").agg(
        F.count_if(F.array_contains("sentiment_result", "positive")).alias("pos_count"),
        F.count_if(F.array_contains("sentiment_result", "negative")).alias("neg_count"),
    )
    return counts.where((F.col("pos_count") + F.col("neg_count")) > 0)


def top_entities(comparison: DataFrame, k: int = 20) -> DataFrame:
    """The k entities with the most positive and the k with the most negative mentions."""
    parts = []
    for by in ("pos_count", "neg_count"):
        order = [F.desc(by), F.asc("entity")]
        top = comparison.orderBy(*order).limit(int(k))
        parts.append(top.select(
            F.lit(by).alias("ranked_by"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "entity", "pos_count", "neg_count"))
    return parts[0].unionByName(parts[1])


def pos_frequency_for(annotated: DataFrame) -> DataFrame:
    """``label, pos, count``: tag occurrences in positive and in negative documents."""
    return annotated.select(F.explode(_labels_of()).alias("label"), "pos_result").select(
        "label", F.explode("pos_result").alias("pos")).groupBy("label", "pos").agg(F.count(F.lit(1)).alias("count"))


def pos_comparison(pos_freq: DataFrame) -> DataFrame:
    """Positive and negative tag counts side by side, with the difference of their shares."""
    per_tag = pos_freq.groupBy("pos").agg(
        F.coalesce(F.sum(F.when(F.col("label") == "positive", F.col("count"))), F.lit(0)).cast("long").alias("pos_count"),
        F.coalesce(F.sum(F.when(F.col("label") == "negative", F.col("count"))), F.lit(0)).cast("long").alias("neg_count"),
    )
    everything = Window.partitionBy()
    pos_total = F.sum("pos_count").over(everything)
    neg_total = F.sum("neg_count").over(everything)
    share = F.coalesce(F.col("pos_count") / F.nullif(pos_total, F.lit(0)), F.lit(0.0)) - F.coalesce(
        F.col("neg_count") / F.nullif(neg_total, F.lit(0)), F.lit(0.0))
    return per_tag.select("pos", "pos_count", "neg_count", share.alias("pos_share"))


def entity_frequency(chunks: DataFrame) -> DataFrame:
    """Occurrences of every entity string, apostrophes included, whatever the sentiment."""
    return chunks.groupBy("entity").agg(F.count(F.lit(1)).alias("count"))


def ner_tag_frequency(tagged: DataFrame) -> DataFrame:
    """Tokens per entity tag (O, B-PER, I-LOC, ...)."""
    return tagged.groupBy(F.col("ner").alias("tag")).agg(F.count(F.lit(1)).alias("count"))


def sentiment_score_agreement(sentiment: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predicted sentiment against the star score of each review's current version.

    The grouped result has a handful of rows per score, so the per-score
    share is a window over that small table.
    """
    scores = latest_by_key(reviews.select("review_id", "loaded_at", "score"), "review_id", "loaded_at")
    docs = sentiment.join(scores.select(F.col("review_id").alias("doc_id"), "score"), "doc_id")
    grouped = docs.groupBy("score", "sentiment").agg(F.count(F.lit(1)).alias("n_docs"))
    per_score = Window.partitionBy("score")
    return grouped.select("score", "sentiment", "n_docs",
                          (F.col("n_docs") / F.sum("n_docs").over(per_score)).alias("share"))


def approx_top_entities(chunks: DataFrame, support: float = 0.01) -> DataFrame:
    """Entities holding at least ``support`` of all mentions, from a one-pass sketch of bounded size.

    The sketch tracks 100 items for each that can reach the support, which keeps
    its error far below the quarter of the support by which the cut is lowered.
    """
    top, tracked = int(2 / support), min(1_000_000, int(100 / support))
    sketch = chunks.agg(F.expr(f"approx_top_k(entity, {top}, {tracked})").alias("top"), F.count("entity").alias("mentions"))
    found = sketch.select("mentions", F.inline("top")).where(F.col("count") >= 0.75 * support * F.col("mentions"))
    return found.select(F.col("item").alias("entity"), F.col("count").cast("double").alias("approx_count"))


# --------------------------------------------------------------------- jobs

def review_text_insights_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Annotate reviews once, then write every comparison from the written table.

    Returns the entity comparison read back from its output.
    """
    return write_comparisons(X.TextPipeline(spark, input_dir).annotated(), output_dir)


def write_comparisons(annotated: DataFrame, output_dir: str) -> DataFrame:
    """Write the annotated table, then every comparison from what was written; returns the entity comparison."""
    def stored(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(output_dir, name)
        table.write.mode("overwrite").parquet(path)
        return table.sparkSession.read.parquet(path)

    annotated = stored(annotated, "annotated")
    mentions = entity_mentions(annotated)
    stored(sentiment_distribution(annotated), "sentiment_distribution")
    stored(entity_frequency_by_sentiment(mentions), "entity_frequency_by_sentiment")
    comparison = stored(entity_comparison(mentions), "entity_comparison")
    stored(top_entities(comparison), "top_entities")
    stored(pos_frequency_for(annotated), "pos_frequency_for")
    return comparison


def review_text_files_job(spark: SparkSession, reviews_path: str, weights_path: str, pos_lookup_path: str, gazetteer_path: str, output_dir: str) -> DataFrame:
    """The whole text job on an original review file, with stored models; returns the entity comparison.

    The text stands under the header ``review/text``.  The file has no key, so each
    record becomes a document with an id of its own.  Records that don't fit the
    header go to ``quarantine``.
    """
    records = read_csv_records(spark, reviews_path, os.path.join(output_dir, "quarantine"))
    path = os.path.join(output_dir, "documents")
    records.select(F.monotonically_increasing_id().alias("doc_id"), F.col("`review/text`").alias("text")).write.mode("overwrite").parquet(path)
    models = [spark.read.parquet(p) for p in (weights_path, pos_lookup_path, gazetteer_path)]
    return write_comparisons(X.annotate_documents(spark.read.parquet(path), *models), output_dir)


def review_text_draft_job(spark: SparkSession, input_dir: str, output_dir: str, load_tagger: Callable[[], N.Tagger] | None = None) -> DataFrame:
    """The draft text job, each step working on what the one before it made.

    Tokens are corrected and normalised; sentence sentiment, entity tags and
    part-of-speech tags come from the normalised tokens.  ``load_tagger`` brings
    a model of one's own for the entity tags; without it a softmax is fitted to
    the gazetteer's tags.  Writes each step and returns the tag frequencies.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        path = os.path.join(output_dir, name)
        table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    pipe = X.TextPipeline(spark, input_dir)
    corrected = stored(X.correct_spelling(pipe.tokens, pipe.table("lexicon")), "corrected_tokens")
    normalized = stored(X.normalize_tokens(corrected), "normalized_tokens")
    tokens = X.deal_out_tokens(normalized.withColumnRenamed("normalized", "token"))
    ordered = F.array_sort(F.collect_list(F.struct("tok_idx", "token")))
    sent_tokens = tokens.groupBy("doc_id", "sent_idx").agg(F.transform(ordered, lambda t: t["token"]).alias("tokens"))

    sentences = stored(X.classify_sentences(tokens, pipe.sentences, pipe.weights), "sentence_sentiment")
    vectors = pipe.table("word_vectors")
    if load_tagger is None:
        params = N.fit_softmax(materialize(N.by_sentence(N.tagged_shapes(pipe, with_pos=False)), "tagger_features"), vectors)
        load_tagger = lambda: N.softmax_tagger(params)
    tagged = N.tag_entities_with(N.by_sentence(N.shape_tokens(tokens)), load_tagger, vectors)
    frequency = stored(ner_tag_frequency(stored(tagged, "entity_tags")), "ner_tag_frequency")
    labelled = sentences.where(F.col("sentiment").isin(*LABELS)).select("doc_id", "sent_idx", F.col("sentiment").alias("label"))
    pos = X.tag_pos(sent_tokens, pipe.pos_lookup).join(labelled, ["doc_id", "sent_idx"])
    stored(pos.groupBy("label", "pos").agg(F.count(F.lit(1)).alias("count")), "pos_frequency_for")
    return frequency


def book_report_job(spark: SparkSession, input_dir: str, output_dir: str, n_entities: int = 5) -> DataFrame:
    """Write a report on every reviewed title: reviews, mean score, sentiment and the names mentioned most."""
    pipe = X.TextPipeline(spark, input_dir)
    columns = ["review_id", "loaded_at", "title", "score"]
    books = latest_by_key(pipe.reviews.select(*columns), "review_id", "loaded_at").where("title <> ''")
    books = books.select(F.col("review_id").alias("doc_id"), "title", "score")
    summary = books.join(pipe.sentiment(), "doc_id").groupBy("title").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"),
        *[F.count_if(F.col("sentiment") == label).alias(f"n_{label}") for label in LABELS])
    mentions = pipe.chunks().where(~F.col("entity").contains("'")).join(books.select("doc_id", "title"), "doc_id")
    counts = mentions.groupBy("title", "entity").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("title").orderBy(F.desc("n"), "entity"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= n_entities).groupBy("title").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "entity"))), lambda e: e["entity"]).alias("top_entities"))
    report = summary.join(top, "title", "left").withColumn("top_entities", F.coalesce("top_entities", F.array().cast("array<string>")))
    path = os.path.join(output_dir, "book_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ----------------------------------------------------- entry points on tables

def _annotated(spark: SparkSession, base_dir: str, entities: bool = True, pos: bool = True) -> DataFrame:
    return X.TextPipeline(spark, base_dir).annotated(entities=entities, pos=pos)


def sentiment_distribution_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentiment_distribution(_annotated(spark, base_dir, entities=False, pos=False))


def entity_mentions_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_mentions(_annotated(spark, base_dir, pos=False))


def entity_frequency_by_sentiment_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_frequency_by_sentiment(entity_mentions(_annotated(spark, base_dir, pos=False)))


def entity_frequency_for_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_frequency_for(entity_mentions(_annotated(spark, base_dir, pos=False)))


def entity_comparison_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_comparison(entity_mentions(_annotated(spark, base_dir, pos=False)))


def top_entities_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_entities(entity_comparison(entity_mentions(_annotated(spark, base_dir, pos=False))))


def pos_frequency_for_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_frequency_for(_annotated(spark, base_dir, entities=False))


def pos_comparison_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_comparison(pos_frequency_for(_annotated(spark, base_dir, entities=False)))


def entity_frequency_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_frequency(X.TextPipeline(spark, base_dir).chunks())


def ner_tag_frequency_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ner_tag_frequency(X.TextPipeline(spark, base_dir).ner())


def sentiment_score_agreement_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    pipe = X.TextPipeline(spark, base_dir)
    return sentiment_score_agreement(pipe.sentiment(), pipe.reviews)


def approx_top_entities_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_entities(X.TextPipeline(spark, base_dir).chunks())


def review_text_insights_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_text_insights_job(spark, base_dir, scratch_path(spark, "review_text_insights"))


def review_text_draft_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_text_draft_job(spark, base_dir, scratch_path(spark, "review_text_draft"))


def book_report_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return book_report_job(spark, base_dir, scratch_path(spark, "book_report"))
