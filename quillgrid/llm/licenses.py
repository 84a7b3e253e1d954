"""Find licence notices in texts by an exact set-similarity join against known wordings.

Texts are cut into blocks of ``2 * STEP`` words, each overlapping the next by
half, so that every stretch of up to ``STEP`` words lies whole in some block.
A block matches a notice if it contains at least ``threshold`` of the notice's
distinct words.  Words are ordered by how often they occur in the collection,
rarest first; a block that misses too many of a notice's first words in this
order cannot reach the threshold, so only blocks with some of these rare words
are looked at (prefix filter), only if they have enough words (length filter),
and only if the rare words they lack still leave enough others (positional
filter): of a notice's first words, ``RARE`` must be there.  Phrases and notices
of up to ``SHORT`` words must occur word by word, as a few common words meet by
chance; they are looked up by their rarest word.

Defined results for odd rows: a null or empty text has no words and no
matches; rows with equal or null ids are scanned each on its own.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.llm.license_texts import NOTICES, PHRASES
from quillgrid.llm.words import ALPHANUMERIC, HashIndex, slices, words_in, words_of

STEP = 32
RARE = 3
SHORT = 5

SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<label: string, first_word: long, last_word: long, containment: double, phrase: boolean>>"
)


class Wording(NamedTuple):
    label: str
    words: np.ndarray
    phrase: bool
    in_order: bool


def _wordings(phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> list[Wording]:
    found = [Wording(label, words_in(text, ALPHANUMERIC), True, True) for label, text in phrases]
    for label, text in notices:
        words = words_in(text, ALPHANUMERIC)
        short = len(words) <= SHORT
        found.append(Wording(label, words if short else np.unique(words), False, short))
    if bad := [w.label for w in found if not 0 < len(w.words) <= STEP]:
        raise ValueError(f"a wording needs 1 to {STEP} words: {', '.join(bad)}")
    return found


def word_frequencies(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of the few given words (hashes) occurs in all texts."""
    index = HashIndex(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.keys), np.int64)
        for batch in batches:
            for start, stop in slices(batch):
                _, which = index.find(words_of(batch.column("text").slice(start, stop - start), ALPHANUMERIC).hashes)
                total += np.bincount(which, minlength=len(total))
        yield pa.record_batch({"word": pa.array(np.arange(len(total))), "n": pa.array(total)})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {int(index.keys[r["word"]]): r["n"] for r in rows}
    return {int(w): found.get(int(w), 0) for w in index.keys}


def _scanner(wordings: list[Wording], frequency: dict[int, int], threshold: float) -> Callable:
    prefixes: dict[int, list[tuple[int, int]]] = defaultdict(list)
    needs, firsts = [], []
    for number, wording in enumerate(wordings):
        rarest_first = sorted(range(len(wording.words)), key=lambda k: (frequency[int(wording.words[k])], int(wording.words[k])))
        need = len(wording.words) if wording.in_order else math.ceil(threshold * len(wording.words) - 1e-9)
        first = len(wording.words) - need + (1 if wording.in_order else min(RARE, need))
        needs.append(need)
        firsts.append(first)
        for k in rarest_first[:first]:
            prefixes[int(wording.words[k])].append((number, k))
    index = HashIndex(np.array(list(prefixes), np.uint64))
    by_place = [prefixes[int(key)] for key in index.keys]

    def matches(words: np.ndarray, hits: list[tuple[int, int]]) -> list[dict]:
        """``hits``: position of a rare word in the text, and its place in the index."""
        found, blocks = {}, defaultdict(set)
        for at, place in hits:
            for number, k in by_place[place]:
                wording = wordings[number]
                if wording.in_order:
                    start = at - k
                    if start >= 0 and np.array_equal(words[start:start + len(wording.words)], wording.words):
                        found[number, start] = (start + len(wording.words) - 1, 1.0)
                else:
                    for block in {max(0, at // STEP - 1), at // STEP}:
                        blocks[number, block].add(k)
        for (number, block), present in blocks.items():
            notice, need = wordings[number].words, needs[number]
            here = words[block * STEP:(block + 2) * STEP]
            missed = firsts[number] - len(present)
            if len(here) < need or len(notice) - missed < need:
                continue
            own = np.flatnonzero(np.isin(here, notice))
            if (n := len(np.unique(here[own]))) >= need:
                start, stop = block * STEP + int(own[0]), block * STEP + int(own[-1])
                found[number, start] = max((stop, n / len(notice)), found.get((number, start), (0, 0.0)))
        return [
            {"label": wordings[number].label, "first_word": start, "last_word": stop, "containment": share, "phrase": wordings[number].phrase}
            for (number, start), (stop, share) in sorted(found.items())
        ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch):
                words = words_of(batch.column("text").slice(start, stop - start), ALPHANUMERIC)
                hits = defaultdict(list)
                at, places = index.find(words.hashes)
                for text, position, place in zip(np.searchsorted(words.bounds, at, "right") - 1, at, places, strict=True):
                    hits[int(text)].append((int(position - words.bounds[text]), int(place)))
                found = [matches(words.of(i), hits[i]) if i in hits else [] for i in range(stop - start)]
                yield pa.record_batch([
                    batch.column("doc_id").slice(start, stop - start),
                    pa.array(words.counts()),
                    pa.array(found, MATCHES),
                ], names=["doc_id", "n_words", "matches"])

    return scan


MATCHES = pa.list_(pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64()), ("phrase", pa.bool_()),
]))


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """``doc_id, n_words, matches`` for every row of ``docs(doc_id, text)``.

    A match has its label, the first and last word (from 0) of the wording's
    words there, and the share of the wording that was found.  A notice is
    reported for every block in which it reaches the threshold.
    """
    wordings = _wordings(phrases, notices)
    frequency = word_frequencies(docs, np.concatenate([w.words for w in wordings]))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scanner(wordings, frequency, threshold), SCHEMA)


def license_labels_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of all ``documents``: those of exact phrases, and with them those of similar notices."""
    found = scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
    phrases = F.filter("matches", lambda m: m["phrase"])

    def joined(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["first_word"])).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
