"""Find passages of benchmark items in documents by spaced-seed hashing, replaced words allowed.

A mask picks some positions of a short run of words and ignores the others, so
two runs still hash alike when words at ignored positions differ.  Hashes of
all runs of the benchmark are kept as an index, those of the documents are
looked up in it, and around every hit the document is compared with the item
word by word.  Only letters and digits count, and no case.

A leak is a stretch of at least ``SHORTEST_STRETCH`` words of which four in
five are equal.  The masks find every such stretch, wherever its replaced words
stand: they do for up to 25 words, and a longer stretch has a part of 13 to 25
words of which four in five are equal.  Items of ``SHORTEST_ITEM`` words or more, but fewer than
``SHORTEST_STRETCH``, must be there word by word; still shorter ones are never
reported, as any text may contain them.

The benchmark is worked through in parts of about ``PART_WORDS`` words, so the
index that each task holds is bounded however long the benchmark is.

Defined results for odd rows: null and empty texts have no leaks; repeated
documents and items are reported each on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.llm.words import ALPHANUMERIC, HashIndex, mix, slices, words_in, words_of

#: 1: compared, 0: ignored
MASKS = ["100101011011", "1111110001", "11000111011", "110110111", "101010000011"]
SHORTEST_STRETCH = 13
SHORTEST_ITEM = 6
PART_WORDS = 2_000_000

SCHEMA = "doc_id long, item_id long, first_word long, last_word long, n_equal long, item_share double"


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of every run of ``len(mask)`` words, ignored positions left out."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, int(mask, 2), np.uint64)
    for at, compared in enumerate(mask):
        if compared == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[at:at + n]
    return mix(total)


def longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """First and last position of the longest stretch that is equal at both ends and at four in five positions."""
    if not equal.any():
        return 0, -1
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -4))])
    highest_after = np.maximum.accumulate(sums[::-1])[::-1]
    # for each start, the last stop whose sum is not below the start's
    stops = np.searchsorted(-highest_after, -sums, "right") - 1
    start = int(np.argmax(stops - np.arange(len(sums))))
    inside = start + np.flatnonzero(equal[start:stops[start]])
    return int(inside[0]), int(inside[-1])


class Benchmark:
    """Index of the masked runs of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.words, masks = [], [], {}
        for item_id, text in items:
            words = words_in(text, ALPHANUMERIC)
            if len(words) >= SHORTEST_ITEM:
                for mask in MASKS if len(words) >= SHORTEST_STRETCH else ["1" * len(words)]:
                    masks.setdefault(mask, []).append(len(self.ids))
                self.ids.append(item_id)
                self.words.append(words)
        self.masks = []
        for mask, numbers in masks.items():
            hashes = [masked_hashes(self.words[i], mask) for i in numbers]
            item = np.repeat(numbers, [len(h) for h in hashes])
            offset = np.concatenate([np.arange(len(h)) for h in hashes])
            order = np.argsort(keys := np.concatenate(hashes), kind="stable")
            index = HashIndex(keys)
            self.masks.append((mask, index, np.searchsorted(keys[order], index.keys), np.searchsorted(keys[order], index.keys, "right"), item[order], offset[order]))

    def alignments(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Item number, and the position among ``words`` where the item's first word would stand."""
        found = set()
        for mask, index, starts, stops, item, offset in self.masks:
            at, place = index.find(masked_hashes(words, mask))
            counts = stops[place] - starts[place]
            entries = np.repeat(starts[place] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.update(zip(item[entries].tolist(), (np.repeat(at, counts) - offset[entries]).tolist(), strict=True))
        return found

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, int, int, int, float]]:
        """Text number, item id, first and last word, equal words, and their share of the item."""
        words, found = words_of(texts, ALPHANUMERIC), set()
        for number, start in self.alignments(words.hashes):
            item = self.words[number]
            middles = {int(np.searchsorted(words.bounds, p, "right")) - 1 for p in (max(start, 0), min(start + len(item), len(words.hashes)) - 1)}
            for text in range(min(middles), max(middles) + 1):
                first, last = max(start, int(words.bounds[text])), min(start + len(item), int(words.bounds[text + 1]))
                equal = words.hashes[first:last] == item[first - start:last - start]
                a, z = longest_stretch(equal)
                if z - a + 1 >= SHORTEST_STRETCH or len(item) < SHORTEST_STRETCH and equal.sum() == len(item):
                    n, offset = int(equal[a:z + 1].sum()), first - int(words.bounds[text])
                    found.add((text, self.ids[number], offset + a, offset + z, n, n / len(item)))
        return sorted(found, key=str)


def _parts(benchmark: DataFrame) -> Iterator[Benchmark]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    n_parts = -(-words // PART_WORDS)
    for part in range(n_parts):
        yield Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).collect()])


def _finder(benchmark: Benchmark) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch):
                if leaks := benchmark.leaks(batch.column("text").slice(start, stop - start)):
                    texts, *columns = zip(*leaks, strict=True)
                    ids = batch.column("doc_id").slice(start, stop - start).take(pa.array(texts))
                    yield pa.record_batch([ids, *map(pa.array, columns)], names=["doc_id", "item_id", "first_word", "last_word", "n_equal", "item_share"])

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every stretch of ``benchmark(item_id, text)`` in ``docs(doc_id, text)``; documents without one have no row.

    ``first_word`` and ``last_word`` count the document's words from 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = [texts.mapInArrow(_finder(part), SCHEMA) for part in _parts(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], SCHEMA)


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any leak, all columns unchanged."""
    for part in _parts(benchmark):
        docs = docs.mapInArrow(_cleaner(part), docs.schema)
    return docs


def _cleaner(benchmark: Benchmark) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for start, stop in slices(batch):
                for text, *_ in benchmark.leaks(batch.column("text").slice(start, stop - start)):
                    keep[start + text] = False
            yield batch.filter(pa.array(keep))

    return clean


def benchmark_leaks_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all of ``documents``."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
