"""Tell good texts from bad ones by the votes of the most similar labelled texts.

A text is described by its writing, not its topic: by triples of neighbouring
characters, with letters and digits reduced to their kind, and by how often
words repeat ones shortly before.  The square roots of these counts, weighted by rarity, are
projected to the ``DIMENSIONS`` main directions of the labelled texts (latent
semantic analysis).  Every text is compared with all labelled vectors by blocked
matrix products, and the ``NEIGHBOURS`` nearest ones vote, weighted by similarity.

The labelled texts are a bounded sample: at most ``most_labelled`` of each label,
in the order of a hash of their ids.  That bounds what is sent to the tasks;
every text is scored from its whole length.

Defined results for odd rows: a null or empty text has a vector of zeros and
gets the share of good texts among all labels; rows without a label or id teach
nothing; without any labels every score is 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.llm.words import SPACED, slices, words_of

WIDTH = 1024
DIMENSIONS = 48
NEIGHBOURS = 25
#: How far back a word is looked for to count as repeated.
REACH = 8
#: Similarities are raised to this power, so that much nearer neighbours count much more.
SHARPNESS = 8


def _kinds() -> np.ndarray:
    """Lower-case letters and bytes beyond ASCII are one kind, capitals another, digits a third; all else is itself."""
    kinds = np.arange(256)
    kinds[ord("a"):ord("z") + 1] = kinds[128:] = ord("a")
    kinds[ord("A"):ord("Z") + 1] = ord("A")
    kinds[ord("0"):ord("9") + 1] = ord("0")
    return kinds


KINDS = _kinds()


def describe(texts: pa.Array) -> np.ndarray:
    """Counts of hashed character triples and repeated words: one row of ``WIDTH + REACH`` numbers per text."""
    data = (" ".join(t or "" for t in texts.to_pylist()) + " ").encode()
    lengths = np.array([len((t or "").encode()) for t in texts.to_pylist()])
    ends = np.cumsum(lengths + 1) - 1
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    triples = (kinds[:-2] * 16411 + kinds[1:-1] * 257 + kinds[2:]) * 40503 >> 7 & WIDTH - 1
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    inside = text[:-2] * WIDTH + triples
    inside = inside[np.arange(len(inside)) + 2 < ends[text[:-2]]]
    counts = np.bincount(inside, minlength=WIDTH * len(lengths)).reshape(len(lengths), WIDTH)

    words = words_of(texts, SPACED)
    owner = words.texts()
    repeats = [
        np.bincount(owner[back:][(words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])], minlength=len(lengths))
        for back in range(1, REACH + 1)
    ]
    return np.concatenate([counts, np.array(repeats).T], axis=1).astype(np.float32)


class Neighbours(NamedTuple):
    """Labelled vectors with what is needed to bring other texts among them."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = _unit(np.sqrt(counts) * self.weights) @ self.directions
        return _unit(vectors)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of good labels among the nearest neighbours of each text."""
        similar = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(np.float64) ** SHARPNESS
        total = votes.sum(axis=1)
        good = (votes * self.labels[nearest]).sum(axis=1)
        return np.where(total > 0, good / np.where(total > 0, total, 1), self.labels.mean())


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn(counts: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Weight the counts by rarity and find the main directions of the labelled texts."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    rows = _unit(np.sqrt(counts) * weights)
    _, directions = np.linalg.eigh(rows.T.astype(np.float64) @ rows)
    directions = directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return Neighbours(weights, directions, _unit(rows @ directions), labels.astype(np.float64))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch):
            counts = describe(batch.column("text").slice(start, stop - start))
            yield pa.record_batch({"counts": pa.array([row.tobytes() for row in counts], pa.binary()), "label": batch.column("label").slice(start, stop - start)})


def learn_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 2000) -> Neighbours | None:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, 1 for good and 0 for bad texts."""
    sample = [
        labels.where((F.col("quality") == label) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_labelled"), F.lit(label).alias("label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled").limit(most_labelled)
        for label in (0, 1)
    ]
    chosen = F.broadcast(sample[0].unionByName(sample[1]))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_labelled")).select("text", "label")
    rows = texts.mapInArrow(_described, "counts binary, label int").toArrow()
    if not len(rows):
        return None
    order = np.argsort(keys := np.array(rows.column("counts").to_pylist(), object), kind="stable")
    counts = np.frombuffer(b"".join(keys[order]), np.float32).reshape(len(rows), -1)
    return learn(counts, rows.column("label").to_numpy()[order])


def _share(docs: DataFrame, model: Neighbours | None):
    return docs.sparkSession.sparkContext.broadcast(model and tuple(model))


def _scores(shared, batch: pa.RecordBatch) -> np.ndarray:
    if shared.value is None:
        return np.ones(batch.num_rows)
    model = Neighbours(*shared.value)
    parts = [model.scores(describe(batch.column("text").slice(start, stop - start))) for start, stop in slices(batch)]
    return np.concatenate([np.zeros(0), *parts])


def _scorer(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(_scores(shared, batch))})

    return score


def _keeper(shared, least: float) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared, batch) >= least))

    return keep


def score_quality(docs: DataFrame, model: Neighbours | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; the higher, the likelier a good text."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scorer(_share(docs, model)), "doc_id long, score double")


def drop_poor_texts(docs: DataFrame, model: Neighbours | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, all columns unchanged."""
    return docs.mapInArrow(_keeper(_share(docs, model), least), docs.schema)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def text_quality_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all ``documents``; a third of the labels is held out to measure accuracy."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_quality(docs, labels.where(~_held_out(F.col("doc_id"))))
    return score_quality(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
