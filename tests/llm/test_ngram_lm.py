import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillgrid.llm import ngram_lm
from quillgrid.llm.ngram_lm import CountFilter, score_texts


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["</end>"]


def chain(rng, n):
    """Made-up prose in which every word has only three followers."""
    word, out = 0, []
    for _ in range(n):
        word = (word * 7 + rng.randrange(3)) % 101
        out.append(f"W{word}é")
    return " ".join(out)


@pytest.mark.parametrize("size", [1 << 24, 900])
def test_plain_score_is_exact_and_model_close_to_exact_counts(spark, monkeypatch, size):
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", size)
    monkeypatch.setattr(ngram_lm, "GROUP_BYTES", size)
    rng = random.Random(1)
    rows = [(i, chain(rng, rng.randrange(200)) + f" once{i}") for i in range(120)] + [(500, None), (501, ""), (502, " \n"), (None, "W1é new"), (3, "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    found = score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    training = [tokens(t) for i, t in rows if i is None or i % 7 != 2]
    count = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip(["</end>", *t], t))
    total = sum(count.values())
    expected = {}
    for i, text in rows:
        t = tokens(text)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)
        exact = sum(math.log10((pairs[p] + 20 * (count[p[1]] + 1) / (total + len(count) + 1)) / (count[p[0]] + 20)) for p in zip(["</end>", *t], t))
        expected.setdefault((i, len(t), sum(w in count for w in t)), []).append((base, exact))
    assert len(found) == len(rows)
    for r in found:
        base, exact = expected[r.doc_id, r.n_tokens, r.n_known][0]
        assert r.train_tokens == total and r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(exact, abs=0.5 + 0.08 * r.n_tokens)


def test_word_order_matters(spark):
    rng = random.Random(2)
    rows = [(7 * i, chain(rng, 100)) for i in range(100)]
    test = chain(rng, 100)
    shuffled = test.split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([*rows, (2, test), (9, " ".join(shuffled))], "doc_id long, text string")
    score = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 7 == 2).where("held_out").collect()}
    assert score[2].score > score[9].score + 30
    assert score[2].base_score == pytest.approx(score[9].base_score)


def test_no_rows_to_train_on(spark):
    docs = spark.createDataFrame([(2, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in score_texts(docs, F.lit(True)).collect()] == [(2, True, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_filter_reads_counts_back_by_step():
    model = CountFilter(0, 20)
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    counts = np.random.default_rng(1).geometric(0.2, 20_000)
    model.group_bits = 1
    model.table = np.frombuffer(b"".join(
        model.stretch(short[group == g], counts[group == g]) for group, short in [model.split(hashes)] for g in (0, 1)
    ), np.uint8)
    read = model.counts(hashes)
    assert (np.abs(read - counts) <= 0.25 * counts).mean() > 0.9 and (read >= 0.75 * counts).all()
    assert (model.counts(hashes + np.uint64(1 << 40)) > 0).mean() < 0.1


def test_a_frequent_word_is_sent_once_with_its_count():
    sent = list(ngram_lm._asker(3)([pa.record_batch({"block": [5], "row": [0], "held_out": [False], "text": ["the " * 50_000]})]))
    size = {name: sum(len(x) for batch in sent for x in batch.column(name).to_pylist()) for name in ("words", "pairs")}
    assert size == {"words": 2 * 8, "pairs": 3 * 4}
    for name in ("n_words", "n_pairs"):
        assert sum(np.frombuffer(x, np.uint32).sum() for batch in sent for x in batch.column(name).to_pylist()) == 50_001


def test_no_ngram_is_left_out_of_a_full_filter():
    model = CountFilter(0, 12)
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 2000, dtype=np.uint64)
    model.table = np.frombuffer(model.stretch(model.split(hashes)[1], np.ones(2000, np.int64)), np.uint8)
    assert (model.counts(hashes) > 0).all()


def test_a_block_read_in_pieces_gets_the_same_scores():
    rng = random.Random(4)
    rows = pa.table({"block": [5] * 9, "row": range(9), "doc_id": range(9), "held_out": [i == 2 for i in range(9)], "text": [chain(rng, 50) for _ in range(9)]})

    def scores(*pieces):
        asked = pa.Table.from_batches([b for piece in pieces for b in ngram_lm._asker(3)(iter(piece.to_batches()))])
        groups = [ngram_lm._answer(asked.filter(pa.compute.equal(asked["group"], g))) for g in range(8)]
        return ngram_lm._scorer(450, 100)(rows.take(list(reversed(range(9)))), pa.concat_tables(groups)).to_pylist()

    assert scores(rows) == scores(rows.slice(4), rows.slice(0, 4))
