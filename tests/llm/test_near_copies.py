import random
import re

import numpy as np
import pytest

from quillgrid.llm import near_copies
from quillgrid.llm.near_copies import drop_near_copies, find_links, near_copy_components


def shingles(text, n):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(sets, percent):
    """Compare all pairs."""
    ids = sorted(sets)
    own = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and own[a] != own[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((own[a], own[b]))
                own = {i: low if c == high else c for i, c in own.items()}
    return own


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            changed = list(base)
            for _ in range(rng.randint(0, len(base) // 40 + 1)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(" ".join(changed))
    passage = " ".join(rng.choices(words, k=60))
    texts += [" ".join(rng.choices(words, k=50)) + " " + passage for _ in range(10)]
    texts += texts[:5] + [texts[3].upper(), None, None, "", " \n", "one", "One", "one two", "one two three", "one  two\tthree", "x " * 50, "x " * 60]
    rng.shuffle(texts)
    return dict(enumerate(texts, 100))


@pytest.mark.parametrize("seed,n,percent,block", [(1, 4, 85, 512), (2, 5, 80, 3)])
def test_same_components_as_comparing_all_pairs(spark, monkeypatch, seed, n, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    sets = {i: shingles(t, n) for i, t in texts.items()}
    expected = components(sets, percent)
    found = near_copy_components(docs, n, percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), expected[i]) for i, s in sets.items()}
    assert len(found) == len(texts) and len(set(expected.values())) < len(texts)


def test_one_document_of_each_component_stays(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "a"), (3, text.upper(), "b"), (9, "other words in this text here", "c"), (None, text, "d"), (1, None, "e"), (2, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.source for r in drop_near_copies(docs).collect()) == ["b", "c", "d", "e", "f"]
    assert near_copy_components(docs.limit(0)).count() == 0


def test_links_connect_like_all_pairs():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 60, 200, dtype=np.uint64)
    sets = []
    for _ in range(80):
        own = base.copy()
        own[rng.integers(0, 200, rng.integers(1, 30))] += np.uint64(rng.integers(1, 9))
        sets.append(np.unique(own))
    expected = components({i: set(s.tolist()) for i, s in enumerate(sets)}, 85)
    for sides in ([0] * 80, [0, 1] * 40):
        links = find_links(list(range(80)), sets, sides, 85)
        assert all(expected[a] == expected[b] and sides[a] != sides[b] or len(set(sides)) == 1 for a, b in links)
    assert len(find_links(list(range(80)), sets, [0] * 80, 85)) == 80 - len(set(expected.values()))


def test_exact_copies_are_neither_written_nor_compared(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcde", k=6)) for _ in range(40)) for _ in range(20)]
    docs = spark.createDataFrame([(i, texts[i % 20]) for i in range(200)], "doc_id long, text string")
    rows, write = {}, near_copies.materialize

    def counted(df, name):
        table = write(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(near_copies, "materialize", counted)
    found = near_copy_components(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i % 20) for i in range(200)}
    assert rows["first_of_equals"] == 20 and rows["ngram_classes"] == 0
