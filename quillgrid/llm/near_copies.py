"""Near copies of documents: an exact Jaccard join on sets of word n-grams with rare-first prefix filtering.

Two documents are linked when the n-grams they share are at least ``percent``
of all n-grams of either.  With the n-grams of every document in one common
order, linked documents must share one among their first ones (their prefix),
so only documents that share a prefix n-gram are compared.  The order starts
with n-grams that no other document has: most documents have enough of these
to fill their prefix and need no comparison at all.

1. Documents with equal sets become one class, found by a fingerprint of the
   set.  From here on only the first document of each class is read, so copies
   add nothing to what is counted, written or compared.
2. Every n-gram of a class travels once, as four bytes, to be counted with its
   equals.  What comes back is a table of bits for each step of ``STEPS``:
   n-grams that occur in so many classes.  It has a fixed largest size; n-grams
   that share a bit only make the order less sharp, never the result less exact.
3. Classes that share prefix n-grams form clusters, in practice the families of
   near copies.
4. Inside a cluster, pairs that pass the length, positional and suffix filters
   are verified once each, unless links found before connect them already.
   Clusters of more than ``BLOCK`` classes are compared block by block in
   separate tasks.

Defined results for odd rows: a text with fewer words than an n-gram has is
one n-gram as a whole; null and empty texts have none and are linked with
nothing; rows with the same ``doc_id`` are one document; rows without an id are
compared as copies only and belong to the component of their equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.llm.words import SLICE_BYTES, SPACED, ngrams, slices, words_of
from quillgrid.operators.graph import connected_components
from quillgrid.operators.materialize import materialize

#: Numbers of document classes at which an n-gram moves back in the order.
STEPS = (2, 8, 64)
#: Largest table of bits for the first step (64 MB); the next ones take an eighth of the one before.
MOST_BITS = 1 << 29
#: N-grams that are counted together in one group.
GROUP_NGRAMS = 1 << 21
#: Document classes that are compared with each other in one group.
BLOCK = 512
#: What documents with equal sets of n-grams have in common.
CLASS_KEY = ["n_shingles", "sum", "mix"]


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, in ascending order."""
    words = words_of(texts, SPACED)
    runs = ngrams(words.hashes, n)
    for start, stop in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if stop - start >= n:
            yield np.unique(runs[start:stop - n + 1])
        else:
            yield ngrams(words.hashes[start:stop], max(1, stop - start))


def _bits_at(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The bit of each hash in a table of bits, found by the first bits of the hash."""
    bit = hashes >> np.uint64(64 - (len(table) * 8).bit_length() + 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1


class CommonNgrams:
    """Tells for n-gram hashes in how many steps of ``STEPS`` they are, by tables of bits."""

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The hashes with their top two bits replaced by the step: sorting these gives the common order."""
        step = np.zeros(len(hashes), np.uint64)
        for table in self.tables:
            step += _bits_at(table, hashes).astype(np.uint64)
        return step << np.uint64(62) | hashes >> np.uint64(2)


def _packed(hashes: np.ndarray, group_bits: int) -> pa.RecordBatch:
    """Hashes dealt out to groups by their first bits; 32 more bits of each are sent on."""
    hashes = np.sort(hashes)
    groups = (hashes >> np.uint64(64 - group_bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(groups, prepend=-1))
    short = (hashes >> np.uint64(32 - group_bits)).astype(np.uint32)
    return pa.record_batch({"group": pa.array(groups[cuts]), "hashes": pa.array([x.tobytes() for x in np.split(short, cuts[1:])], pa.binary())})


def _spread(n: int, group_bits: int, firsts) -> Callable:
    """Deal out all n-grams of the first documents."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, total = [], 0
        for batch in _only(firsts.value, batches):
            for start, stop in slices(batch):
                for ngram_set in ngram_sets(batch.column("text").slice(start, stop - start), n):
                    kept.append(ngram_set)
                    total += len(ngram_set)
                if total >= 2 * SLICE_BYTES:
                    yield _packed(np.concatenate(kept), group_bits)
                    kept, total = [], 0
        if total:
            yield _packed(np.concatenate(kept), group_bits)

    return spread


def _count(steps: tuple[int, ...], group_bits: int, table_bits: list[int]) -> Callable:
    """Count the hashes of one group and return its part of each table."""

    def count(key: tuple, table: pa.Table) -> pa.Table:
        joined = b"".join(table.column("hashes").to_pylist())
        found, counts = np.unique(np.frombuffer(joined, np.uint32), return_counts=True)
        parts = []
        for least, bits in zip(steps, table_bits, strict=True):
            part = np.zeros(1 << (bits - group_bits), np.uint8)
            part[found[counts >= least] >> np.uint32(32 - (bits - group_bits))] = 1
            parts.append(np.packbits(part, bitorder="little").tobytes())
        numbers = list(range(len(steps)))
        return pa.table({"step": pa.array(numbers, pa.int32()), "group": pa.array([key[0].as_py()] * len(steps)), "bits": pa.array(parts, pa.binary())})

    return count


def _bit_tables(spread: DataFrame, steps: tuple[int, ...], group_bits: int, table_bits: list[int]) -> list[np.ndarray]:
    """For each step a table of bits: hashes that occur at least so often in ``spread(group, hashes)``."""
    parts = spread.groupBy("group").applyInArrow(_count(steps, group_bits, table_bits), "step int, group long, bits binary")
    tables = [np.zeros(1 << (bits - 3), np.uint8) for bits in table_bits]
    for step, group, bits in parts.toLocalIterator():
        tables[step][group * len(bits):(group + 1) * len(bits)] = np.frombuffer(bits, np.uint8)
    return tables


def common_ngrams(docs: DataFrame, n: int, firsts) -> CommonNgrams:
    """Count the n-grams of the first documents; see the module's second step."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    total = max(1, size // 5)
    group_bits = min(16, max(3, (total // GROUP_NGRAMS).bit_length()))
    first = min(MOST_BITS.bit_length() - 1, max(group_bits + 9, total.bit_length()))
    table_bits = [max(group_bits + 3, first - 3 * k) for k in range(len(STEPS))]
    return CommonNgrams(_bit_tables(docs.mapInArrow(_spread(n, group_bits, firsts), "group long, hashes binary"), STEPS, group_bits, table_bits))


def _id_hashes(ids: pa.Array) -> np.ndarray:
    return ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _id_table(ids: DataFrame) -> np.ndarray:
    """A table of bits for ``ids(doc)``, with at least eight bits for each id up to its largest size."""
    bits = min(MOST_BITS.bit_length() - 1, max(12, (8 * ids.count()).bit_length()))
    group_bits = max(3, bits - 20)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _packed(_id_hashes(batch.column("doc")), group_bits)

    return _bit_tables(ids.select("doc").mapInArrow(spread, "group long, hashes binary"), (1,), group_bits, [bits])[0]


def _only(table: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``doc_id`` is in a table of ids; the few others that share a bit with one do no harm."""
    for batch in batches:
        batch = batch.filter(batch.column("doc_id").is_valid())
        batch = batch.filter(pa.array(_bits_at(table, _id_hashes(batch.column("doc_id"))).astype(bool)))
        if batch.num_rows:
            yield batch


def _fingerprint(hashes: np.ndarray) -> tuple[int, int, int]:
    """The number of n-grams of a set and two sums that tell it from other sets."""
    if not len(hashes):
        return 0, 0, 0
    return len(hashes), int(hashes.sum().view(np.int64)), int(np.bitwise_xor.reduce(hashes * (hashes | np.uint64(1))).view(np.int64))


def _fingerprints(n: int) -> Callable:
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch):
                found = [_fingerprint(hashes) for hashes in ngram_sets(batch.column("text").slice(start, stop - start), n)]
                yield pa.record_batch(
                    [batch.column("doc_id").slice(start, stop - start), *[pa.array(values, pa.int64()) for values in zip(*found, strict=True)]],
                    names=["doc_id", *CLASS_KEY],
                )

    return fingerprints


def _sets(n: int, percent: int, sent, firsts) -> Callable:
    """The sets of the first documents in the common order, with the shared part of their prefix; those that are surely alone are left out."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = CommonNgrams(sent.value)
        for batch in _only(firsts.value, batches):
            for start, stop in slices(batch):
                rows = []
                ids = batch.column("doc_id").slice(start, stop - start).to_pylist()
                for doc, hashes in zip(ids, ngram_sets(batch.column("text").slice(start, stop - start), n), strict=True):
                    places = np.sort(common.places(hashes))
                    prefix = places[: len(places) - -(-percent * len(places) // 100) + 1]
                    shared = prefix[prefix >> np.uint64(62) > 0]
                    if len(shared):
                        rows.append((doc, *_fingerprint(hashes), shared.view(np.int64), places.tobytes()))
                if rows:
                    *numbers, prefixes, places = zip(*rows, strict=True)
                    yield pa.record_batch(
                        [*[pa.array(values, pa.int64()) for values in numbers], pa.array(prefixes, pa.list_(pa.int64())), pa.array(places, pa.binary())],
                        names=["doc_id", *CLASS_KEY, "prefix", "places"],
                    )

    return sets


def _overlap_can_reach(a: np.ndarray, b: np.ndarray, need: int, depth: int = 3) -> bool:
    """Suffix filter: halve both sorted sets at the same value; each half shares at most the smaller part."""
    if min(len(a), len(b)) < need:
        return False
    if depth == 0 or len(b) < 8:
        return True
    middle = b[len(b) // 2]
    i, j = int(np.searchsorted(a, middle)), len(b) // 2
    left, right = min(i, j), min(len(a) - i, len(b) - j)
    return left + right >= need and _overlap_can_reach(a[:i], b[:j], need - right, depth - 1) and _overlap_can_reach(a[i:], b[j:], need - left, depth - 1)


def find_links(ids: list[int], places: list[np.ndarray], sides: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links together do.

    With two different ``sides``, only documents of different sides are compared.
    """
    order = sorted(range(len(ids)), key=lambda i: len(places[i]))
    ids, places, sides = [ids[i] for i in order], [places[i] for i in order], np.array([sides[i] for i in order])
    sizes = np.array([len(p) for p in places])
    prefixes = [p[: len(p) - -(-percent * len(p) // 100) + 1] for p in places]
    owner = np.repeat(np.arange(len(ids)), [len(p) for p in prefixes])
    offset = np.concatenate([np.arange(len(p)) for p in prefixes])
    by_ngram = np.argsort(ngram := np.concatenate(prefixes), kind="stable")
    ngram, owner, offset = ngram[by_ngram], owner[by_ngram], offset[by_ngram]
    both_sides = len(set(sides.tolist())) > 1
    component, links = np.arange(len(ids)), []
    for x, prefix in enumerate(prefixes):
        starts, stops = np.searchsorted(ngram, prefix), np.searchsorted(ngram, prefix, "right")
        counts = stops - starts
        entries = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        # the first n-gram that a pair shares, in the common order
        others, first = np.unique(owner[entries], return_index=True)
        at_x, at_y = np.repeat(np.arange(len(prefix)), counts)[first], offset[entries][first]
        need = -(-percent * (sizes[x] + sizes[others]) // (100 + percent))
        fits = (others > x) & (100 * sizes[x] >= percent * sizes[others]) & (np.minimum(sizes[x] - at_x, sizes[others] - at_y) >= need)
        if both_sides:
            fits &= sides[others] != sides[x]
        for y, i, j, least in zip(others[fits], at_x[fits], at_y[fits], need[fits], strict=True):
            if component[x] == component[y] or not _overlap_can_reach(places[y][j + 1:], places[x][i + 1:], int(least) - 1):
                continue
            a, b = places[x], places[y]
            at = np.searchsorted(b, a)
            at[at == len(b)] = 0
            if (b[at] == a).sum() >= least:
                links.append((ids[x], ids[y]))
                component[component == component[y]] = component[x]
    return links


def _compare(percent: int) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(p, np.uint64) for p in table.column("places").to_pylist()]
        links = find_links(table.column("doc").to_pylist(), sets, table.column("side").to_pylist(), percent)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return compare


def _clusters(classes: DataFrame) -> DataFrame:
    """``doc, cluster``: classes that share prefix n-grams, directly or through others."""
    entries = materialize(classes.select("doc", F.explode("prefix").alias("ngram")), "prefix_ngrams")
    firsts = materialize(entries.groupBy("ngram").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last"), "first_documents")
    edges = entries.join(firsts, "ngram").where("doc > first").select(F.col("first").alias("src"), F.col("doc").alias("dst")).distinct()
    return connected_components(edges).select(F.col("node").alias("doc"), F.col("component").alias("cluster"))


def _groups(members: DataFrame) -> DataFrame:
    """Deal clusters out to groups: small ones pooled, large ones as all pairs of blocks."""
    sizes = materialize(members.groupBy("cluster").count(), "cluster_sizes")
    n_pools = (sizes.agg(F.sum("count")).first()[0] or 0) // BLOCK + 1
    placed = members.join(sizes, "cluster").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    pooled = placed.where("blocks = 1").select(
        F.pmod(F.xxhash64("cluster"), F.lit(n_pools)).alias("group"), F.lit(-1).alias("low"), F.lit(-1).alias("high"), F.lit(0).alias("side"), "doc", "places"
    )
    blocked = (
        placed.where("blocks > 1")
        .withColumn("side", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("cluster").alias("group"), F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "doc", "places")
    )
    return pooled.unionByName(blocked)


def near_copy_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    fingerprints = materialize(texts.mapInArrow(_fingerprints(n), "doc_id long, n_shingles long, sum long, mix long"), "ngram_fingerprints")
    firsts = materialize(
        fingerprints.where("doc_id is not null and n_shingles > 0").groupBy(*CLASS_KEY).agg(F.min("doc_id").alias("doc")), "first_of_equals"
    )
    ids = spark.sparkContext.broadcast(_id_table(firsts))
    shared = spark.sparkContext.broadcast(common_ngrams(texts, n, ids).tables)
    sets = texts.mapInArrow(_sets(n, percent, shared, ids), "doc_id long, n_shingles long, sum long, mix long, prefix array<long>, places binary")
    classes = materialize(
        sets.groupBy(*CLASS_KEY).agg(F.min("doc_id").alias("doc"), F.first("prefix").alias("prefix"), F.first("places").alias("places")), "ngram_classes"
    )
    members = materialize(_clusters(classes).join(classes.select("doc", "places"), "doc"), "cluster_members")
    links = _groups(members).groupBy("group", "low", "high").applyInArrow(_compare(percent), "src long, dst long")
    components = materialize(connected_components(links), "near_copy_components")
    found = firsts.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(*CLASS_KEY, F.coalesce("component", "doc").alias("component_id"))
    found = materialize(found, "class_components")
    return fingerprints.join(found, CLASS_KEY, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of near copies, that of the smallest id; all columns unchanged."""
    found = near_copy_components(docs, n, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    found = materialize(found, "dropped_near_copies")
    return docs.join(found, docs["doc_id"] == found["_dropped"], "left_anti")


def near_copies_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all of ``documents``, by sets of four words and 85 in a hundred shared."""
    return near_copy_components(spark.read.parquet(f"{base_dir}/documents.parquet"), n=4, percent=85)
