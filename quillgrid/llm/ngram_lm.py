"""Score texts with a word bigram model whose pair counts are held in a log-frequency Bloom filter.

The filter stores a pair once for each step of its count's logarithm (Talbot
and Osborne).  A count is read back by asking for step after step until one is
missing, so it costs a few bits however long the n-gram is.  With c for counts,
and a text's end counted as a word that also comes before its first one::

    P(w | h) = (c(h w) + PRIOR * P(w)) / (c(h) + PRIOR)
    P(w)     = (c(w) + 1) / (all words + distinct words + 1)

All training texts are counted and no count is left out, however many there
are: the filter is never in one place.  Texts are taken in blocks.  Each block
sends its distinct words and pairs, dealt out by hash, to groups; a group adds
up the counts, fills its own stretch of the filter, as long as it needs, and
sends the counts back to the blocks that asked, in the order of the hashes.
Both a block and a group have a bounded size, and more texts make more of them.

Beside the model stands a plain score from single words.  Counts of single
words are exact in both scores.

Defined results for odd rows: a null text counts as empty, that is one word,
its end; a row without an id is a training text; repeated rows count and are
scored each on their own; without training texts every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.llm.words import SPACED, mix, ngrams, slices, words_of
from quillgrid.operators.materialize import materialize

#: Bytes of text in a block, and for each group.
BLOCK_BYTES = 1 << 24
GROUP_BYTES = 1 << 24
BITS_PER_ENTRY = 12
PROBES = 3
PRIOR = 20.0
END = np.uint64(0xE5D0F7E47)
#: Least count of each step: 1, 2, 3, 4, 6, 8, 11, 16 and so on, doubling every other time.
LEAST_COUNTS = np.unique(np.round(np.exp2(np.arange(0, 100) / 2)).astype(np.int64))
#: What a count is read back as: the middle of its step, 0 for none.
MIDDLES = np.concatenate([[0.0], (LEAST_COUNTS[:-1] + LEAST_COUNTS[1:] - 1) / 2])


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and the length of each text."""
    words = words_of(texts, SPACED)
    return np.insert(words.hashes, words.bounds[1:], END), words.counts() + 1


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; before the first one stands an end."""
    return ngrams(np.concatenate([[END], words]), 2)


class CountFilter:
    """Bits of a log-frequency Bloom filter, in ``2 ** group_bits`` stretches of equal length."""

    def __init__(self, group_bits: int, stretch_bits: int, table: np.ndarray | None = None):
        self.group_bits, self.stretch_bits, self.table = group_bits, stretch_bits, table

    def split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each hash, and 32 more bits of it."""
        return hashes >> np.uint64(64 - self.group_bits), (hashes >> np.uint64(32 - self.group_bits)).astype(np.uint32)

    def places(self, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(short.astype(np.uint64))
        return spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32) | np.uint64(1)

    def stretch(self, short: np.ndarray, counts: np.ndarray) -> bytes:
        """The stretch of one group, with all of its n-grams."""
        steps = np.searchsorted(LEAST_COUNTS, counts, "right")
        start, stride = self.places(short)
        bits = np.zeros(1 << self.stretch_bits, np.uint8)
        for step in range(1, int(steps.max(initial=0)) + 1):
            reached = steps >= step
            for probe in range(PROBES):
                bits[(start[reached] + np.uint64(PROBES * step + probe) * stride[reached]) & np.uint64(len(bits) - 1)] = 1
        return np.packbits(bits, bitorder="little").tobytes()

    @classmethod
    def filled(cls, short: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter of a single stretch that is long enough for these n-grams."""
        entries = int(np.searchsorted(LEAST_COUNTS, counts, "right").sum())
        model = cls(0, max(10, (entries * BITS_PER_ENTRY).bit_length()))
        model.table = np.frombuffer(model.stretch(short, counts), np.uint8)
        return model

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Middle of the step up to which each n-gram is there, 0 if it isn't."""
        return MIDDLES[self.steps(hashes)]

    def steps(self, hashes: np.ndarray) -> np.ndarray:
        """The step up to which each n-gram is there."""
        group, short = self.split(hashes)
        start, stride = self.places(short)
        group = group << np.uint64(self.stretch_bits)
        found, left, step = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        while len(left):
            step += 1
            for probe in range(PROBES):
                bit = group[left] + ((start[left] + np.uint64(PROBES * step + probe) * stride[left]) & np.uint64((1 << self.stretch_bits) - 1))
                left = left[(self.table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            found[left] = step
        return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the texts, and the blocks: texts that follow one another, about ``BLOCK_BYTES`` of them."""
    first, total, row = TaskContext.get().partitionId() << 32, 0, 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        starts = total + np.cumsum(sizes) - sizes
        total += int(sizes.sum())
        rows = pa.array(np.arange(row, row + len(sizes)))
        row += len(sizes)
        yield pa.record_batch([pa.array(first + starts // BLOCK_BYTES), rows, *batch.columns], names=["block", "row", *batch.schema.names])


def _counted(hashes: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and how often each is in a training text; the lowest bit is free for that."""
    marked = np.sort(hashes | trained)
    plain = marked & ~np.uint64(1)
    firsts = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]]))
    return plain[firsts], np.add.reduceat(marked & np.uint64(1), firsts).astype(np.uint32)


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and pairs of all texts, the lowest bit of each cleared, and the length of each text."""
    words, lengths = _with_ends(texts)
    return words & ~np.uint64(1), _pairs(words) & ~np.uint64(1), lengths


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in arrays], pa.binary())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _asker(group_bits: int) -> Callable:
    """Per block and group, the distinct words and pairs and the count of each in the block's training texts.

    A block that is read in several pieces asks for each; ``row`` is the first of the piece.
    """
    limits = np.arange(1, 1 << group_bits, dtype=np.uint64) << np.uint64(64 - group_bits)

    def packed(block: int, row: int, kept: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words, pairs, trained = (np.concatenate(x) for x in zip(*kept, strict=True))
        (words, n_words), (pairs, n_pairs) = _counted(words, trained), _counted(pairs, trained)
        at_words, at_pairs = np.searchsorted(words, limits), np.searchsorted(pairs, limits)
        columns = [np.split(words, at_words), np.split(n_words, at_words), np.split(CountFilter(group_bits, 0).split(pairs)[1], at_pairs), np.split(n_pairs, at_pairs)]
        return pa.record_batch(
            [*(pa.array(np.full(1 << group_bits, x)) for x in (block, row)), pa.array(np.arange(1 << group_bits)), *map(_packed, columns)],
            names=["block", "row", "group", "words", "n_words", "pairs", "n_pairs"],
        )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, following, kept = None, None, []
        for batch in batches:
            blocks, rows = batch.column("block").to_numpy(), batch.column("row").to_numpy()
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(rows) != 1)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)], strict=True):
                if start == stop:
                    continue
                if (int(blocks[start]), int(rows[start])) != following:
                    if kept:
                        yield packed(*piece, kept)
                    piece, kept = (int(blocks[start]), int(rows[start])), []
                following, part = (int(blocks[start]), int(rows[stop - 1]) + 1), batch.slice(start, stop - start)
                for a, z in slices(part):
                    words, pairs, lengths = _hashes(part.column("text").slice(a, z - a))
                    held_out = part.column("held_out").slice(a, z - a).to_numpy(zero_copy_only=False)
                    kept.append((words, pairs, np.repeat((~held_out).astype(np.uint64), lengths)))
        if kept:
            yield packed(*piece, kept)

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one group, and tell each block those of the words and pairs it asked for."""
    words, which = np.unique(_joined(asked["words"], np.uint64), return_inverse=True)
    n_words = np.bincount(which, _joined(asked["n_words"], np.uint32), len(words)).astype(np.int64)
    pairs, which_pair = np.unique(_joined(asked["pairs"], np.uint32), return_inverse=True)
    n_pairs = np.bincount(which_pair, _joined(asked["n_pairs"], np.uint32), len(pairs))
    steps = CountFilter.filled(pairs, n_pairs).steps(pairs.astype(np.uint64) << np.uint64(32)).astype(np.uint8)
    word_ends, pair_ends = (np.cumsum(pc.binary_length(asked[name]).to_numpy()) // size for name, size in (("words", 8), ("pairs", 4)))
    only_first = np.arange(len(asked)) == 0
    return pa.table({
        "block": asked["block"], "row": asked["row"], "group": asked["group"],
        "n_words": _packed(np.split(n_words[which], word_ends[:-1])), "steps": _packed(np.split(steps[which_pair], pair_ends[:-1])),
        "all_words": pa.array(only_first * n_words.sum()), "distinct_words": pa.array(only_first * np.count_nonzero(n_words)),
    })


def _spread(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The value of each hash, from those of the distinct hashes in order."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    found = np.empty(len(hashes), values.dtype)
    found[order] = values[np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))]
    return found


def _scorer(n_words: int, n_distinct: int) -> Callable:
    """Both scores of a block's texts from the counts that were sent back to it."""
    everything = n_words + n_distinct + 1

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [_hashes(batch.column("text").slice(start, stop - start)) for batch in texts.to_batches() for start, stop in slices(batch)]
        words, pairs, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
        firsts = np.cumsum(lengths) - lengths
        single = _spread(_joined(answers["n_words"], np.int64), words)
        alone = (single + 1) / everything
        # an end stands before the first word and after the last one
        logp = np.log10((MIDDLES[_spread(_joined(answers["steps"], np.uint8), pairs)] + PRIOR * alone) / (np.roll(single, 1) + PRIOR))
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(lengths),
            "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), firsts)), "train_tokens": pa.array(np.full(len(lengths), n_words)),
            "base_score": pa.array(np.add.reduceat(np.log10(alone), firsts)), "score": pa.array(np.add.reduceat(logp, firsts)),
        })

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts, answers = texts.sort_by("row"), answers.sort_by([("row", "ascending"), ("group", "ascending")])
        pieces, firsts = np.unique(answers["row"].to_numpy(), return_index=True)
        starts = np.searchsorted(texts["row"].to_numpy(), pieces)
        ends = zip(starts, [*starts[1:], len(texts)], firsts, [*firsts[1:], len(answers)], strict=True)
        return pa.concat_tables([scored(texts.slice(a, z - a), answers.slice(first, last - first)) for a, z, first, last in ends])

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows of ``docs(doc_id, text)`` that aren't held out, and score all rows.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``;
    both scores are base-10 logarithms of the text's probability.
    """
    columns = "doc_id long, held_out boolean, text string"
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    texts = materialize(texts.mapInArrow(_blocks, f"block long, row long, {columns}"), "text_blocks")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group_bits = min(31, max(3, (n_bytes // GROUP_BYTES).bit_length()))
    asked = texts.mapInArrow(_asker(group_bits), "block long, row long, group long, words binary, n_words binary, pairs binary, n_pairs binary")
    answers = materialize(
        asked.groupBy("group").applyInArrow(
            _answer, "block long, row long, group long, n_words binary, steps binary, all_words long, distinct_words long"
        ),
        "ngram_counts",
    )
    n_words, n_distinct = (x or 0 for x in answers.agg(F.sum("all_words"), F.sum("distinct_words")).first())
    return texts.groupBy("block").cogroup(answers.drop("all_words", "distinct_words").groupBy("block")).applyInArrow(
        _scorer(n_words, n_distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def language_scores_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all ``documents``, one in seven of them held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), held_out)
