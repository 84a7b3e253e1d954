"""Compare the sources of a text collection, language by language, by the terms they use.

Words are split in two steps.  Each document is first cut at white space and the
chunks are counted; then every different chunk of the whole collection is split
into terms once, and its terms are joined back to the counts.  A term's
documents are told apart by their number within a block of documents, so that a
document counts once however many of its chunks hold the term, and no task meets
all documents of a frequent term.

How far two sources differ is the sum, over all kept terms of the language, of
the distance between the terms' smoothed shares, in parts per thousand million.
All arithmetic is in whole numbers.

Defined results for odd rows: null texts, languages and sources count as empty
strings; a source without terms is compared like the others; a language without
kept terms has differences of 0; repeated rows are documents of their own.  The
comparison of all pairs of a language's sources is held by each task, which suits
some thousand sources.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgrid.llm.words import pieces, slices
from quillgrid.operators.materialize import materialize

#: Runs of letters, everything beyond ASCII included
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Smoothed shares are counted in these parts of one.
UNITS = 1_000_000_000
#: Added to the count of every kept term
SMOOTHING = 5

#: Largest table of kept chunks that is sent to every task; a larger one is joined by a shuffle.
SENT_ROWS = 1_000_000

CHUNKS = "lang string, block long, chunk string, uses array<struct<source: string, n: long>>, n_docs long, docs array<int>"


def _chunk_counts(min_docs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For every language and chunk of a batch: occurrences per source, and the documents.

    Documents are listed if they are fewer than ``min_docs``: a chunk with more
    needs no list to show that its terms are in enough documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            places = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
            groups = sorted(set(places))
            numbers = {group: i for i, group in enumerate(groups)}
            by_group = np.argsort([numbers[place] for place in places], kind="stable")  # documents of a group stand together
            group_of = np.array([numbers[places[i]] for i in by_group.tolist()], np.int64)
            rank = np.empty(len(places), np.int64)
            rank[by_group] = np.arange(len(places))
            keys, counts, names, named = [], [], [], []
            for start, stop in slices(batch):
                for data, words in pieces(batch.column("text").slice(start, stop - start)):
                    different, first = np.unique(words.hashes, return_index=True)
                    pairs, n = np.unique(np.searchsorted(different, words.hashes) * len(places) + rank[words.texts() + start], return_counts=True)
                    keys.append(pairs + len(names) * len(places))
                    counts.append(n)
                    named.append(different)
                    names += [data[a:b].lower() for a, b in zip(words.starts[first].tolist(), words.stops[first].tolist(), strict=True)]
            if not names:
                continue
            _, first, chunk_of = np.unique(np.concatenate(named), return_index=True, return_inverse=True)
            key = np.concatenate(keys)
            key = chunk_of[key // len(places)] * len(places) + key % len(places)
            order = np.argsort(key)
            different = np.flatnonzero(np.diff(key[order], prepend=-1))
            n, key = np.add.reduceat(np.concatenate(counts)[order], different), key[order[different]]
            chunk, doc = key // len(places), key % len(places)
            group = group_of[doc]
            lang = np.unique([g[0] for g in groups], return_inverse=True)[1][group]
            new_row = np.concatenate([[True], (chunk[1:] != chunk[:-1]) | (lang[1:] != lang[:-1])])
            rows, uses = np.flatnonzero(new_row), np.flatnonzero(new_row | np.concatenate([[True], group[1:] != group[:-1]]))
            n_docs = np.diff(np.append(rows, len(doc)))
            listed = n_docs < min_docs
            langs, sources = (pa.array([g[i] for g in groups], pa.string()) for i in range(2))
            yield pa.record_batch([
                langs.take(pa.array(group[rows])), pa.array(np.full(len(rows), task + number)),
                pa.array([names[i] for i in first.tolist()], pa.binary()).take(pa.array(chunk[rows])).cast(pa.string()),
                pa.ListArray.from_arrays(np.append(np.searchsorted(uses, rows), len(uses)).astype(np.int32), pa.StructArray.from_arrays(
                    [sources.take(pa.array(group[uses])), pa.array(np.add.reduceat(n, uses))], ["source", "n"])),
                pa.array(n_docs),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(listed, n_docs, 0))]).astype(np.int32)),
                                         pa.array(doc[np.repeat(listed, n_docs)].astype(np.int32)), mask=pa.array(~listed)),
            ], names=["lang", "block", "chunk", "uses", "n_docs", "docs"])

    return count


def _sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def source_term_counts(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """``lang, source, term, n`` for terms that at least ``min_docs`` documents of the language hold.

    A term is in at least as many documents as any of its chunks, and in at most as
    many as all of them together.  Only where that leaves the question open are the
    documents themselves told apart.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    chunks = materialize(docs.select(*columns).mapInArrow(_chunk_counts(min_docs), CHUNKS), "chunk_counts")
    per_lang = chunks.groupBy("chunk", "lang").agg(F.sum("n_docs").alias("n_docs"))
    different = per_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "n_docs")).alias("langs"))
    split = different.select("chunk", "langs", F.regexp_extract_all("chunk", F.lit(TERM_PATTERN), 0).alias("all"))
    once = split.select("chunk", "langs", "all", F.explode(F.array_distinct("all")).alias("term"))
    times = F.size("all") - F.size(F.array_remove("all", F.col("term")))
    terms = materialize(once.select("chunk", "term", times.alias("times"), F.inline("langs")), "chunk_terms")

    bounds = terms.groupBy("lang", "term").agg(F.max("n_docs").alias("least"), F.sum("n_docs").alias("most")).where(F.col("most") >= min_docs)
    likely = materialize(terms.select("lang", "term", "chunk", "times").join(bounds, ["lang", "term"]), "likely_terms")
    open_chunks = _sent_if_small(likely.where(F.col("least") < min_docs).select("lang", "chunk", "term"))
    in_block = chunks.select("lang", "chunk", "block", "docs").join(open_chunks, ["lang", "chunk"]).groupBy("lang", "term", "block").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("docs")))).alias("n_docs"))
    found = in_block.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs).select("lang", "term")
    kept = found.union(bounds.where(F.col("least") >= min_docs).select("lang", "term"))

    kept_chunks = materialize(likely.join(kept, ["lang", "term"]).select("lang", "chunk", "term", "times"), "kept_chunks")
    used = chunks.select("lang", "chunk", "uses").join(_sent_if_small(kept_chunks), ["lang", "chunk"])
    return used.select("lang", "term", "times", F.inline("uses")).groupBy("lang", "source", "term").agg(F.sum(F.col("n") * F.col("times")).alias("n"))


def _share(n: str, total: str) -> F.Column:
    """Smoothed share of a term in whole units, exact for counts of any size."""
    return F.expr(f"1 + (({n} + {SMOOTHING}) * {UNITS}BD) div ({total} + {SMOOTHING} * n_terms)")


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up, over the terms of a task, how far the shares of any two sources of a language lie apart."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            shares = batch.column("shares").filter(pa.array(langs == lang))
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = sums.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
            for i in range(table.shape[1]):
                total[i] += np.abs(table - table[:, i:i + 1]).sum(axis=0)
    for lang, total in sums.items():
        for i, row in enumerate(total):
            yield pa.record_batch([pa.array([lang] * len(row)), pa.array(np.full(len(row), i)), pa.array(np.arange(len(row))), pa.array(row)],
                                  names=["lang", "one", "other", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far sources differ, and by which terms.

    Part ``pair`` ranks all other sources of the language by their distance; part
    ``term`` ranks the ``top`` terms that the source uses more than its language does.
    """
    counts = materialize(source_term_counts(docs, min_docs), "source_terms")
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    groups = materialize(groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0), "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    absent = F.when(F.col("n_terms") > 0, _share("0", "total"))
    listed = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", absent.alias("share")))).alias("sources"))
    by_term = shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "share"))).alias("used"))
    filled = by_term.join(listed, "lang").select("lang", F.transform("sources", lambda s: F.coalesce(F.col("used")[s["source"]], s["share"])).alias("shares"))
    apart = filled.mapInArrow(_differences, "lang string, one long, other long, value long").groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    numbered = listed.select("lang", F.posexplode("sources").alias("one", "s"), "sources").select("lang", "one", F.col("s.source").alias("source"), "sources")
    pairs = numbered.select("lang", "one", "source", F.posexplode("sources").alias("other", "s")).where("one <> other")
    pairs = pairs.join(apart, ["lang", "one", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("s.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    over_all = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    more = shares.join(over_all, ["lang", "term"]).withColumn("value", F.col("share") - _share("lang_n", "lang_total")).where("value > 0")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(
        typical.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))


def source_divergence_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))
