import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quillgrid.llm import decontamination
from quillgrid.llm.decontamination import MASKS, drop_leaking_documents, find_leaks, longest_stretch

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]


def prose(n):
    return rng.choices(WORDS, k=n)


ITEM, SHORT = prose(40), prose(8)


def with_changes(words, places):
    return [f"new{i}" if i in places else w for i, w in enumerate(words)]


PLANTED = {
    1: prose(300) + ITEM + prose(200),
    2: ITEM,
    3: prose(50) + with_changes(ITEM, {3, 9, 16, 22, 29, 36}) + prose(3),
    4: prose(9) + [w.upper() + "," for w in ITEM[20:33]] + prose(5),
    5: prose(30) + SHORT + prose(30),
}
CLEAN = {
    10: prose(2000),
    11: prose(20) + ITEM[5:17] + prose(20),
    12: prose(20) + with_changes(ITEM, set(range(0, 40, 3))) + prose(20),
    13: prose(20) + SHORT[:7] + prose(20),
    14: ITEM[:7],
    15: ITEM[7:14],
}


def frames(spark):
    docs = [(i, " ".join(w), "x") for i, w in (PLANTED | CLEAN).items()] + [(20, None, "x"), (21, "", "x"), (2, " ".join(ITEM), "x")]
    items = [(7, " ".join(ITEM)), (8, " ".join(SHORT)), (9, "the"), (10, None), (11, "")]
    return spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("part_words", [2_000_000, 10])
def test_finds_all_planted_passages_and_no_others(spark, monkeypatch, part_words):
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    docs, items = frames(spark)
    found = find_leaks(docs, items).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 2, 3, 4, 5]
    first = next(r for r in found if r.doc_id == 1)
    assert tuple(first) == (1, 7, 300, 339, 40, 1.0)
    assert next(r for r in found if r.doc_id == 3).n_equal == 34
    left = drop_leaking_documents(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [*CLEAN, 20, 21]


def test_empty_tables(spark):
    docs, items = frames(spark)
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), items).count() == 0
    assert drop_leaking_documents(docs, items.limit(0)).count() == docs.count()


def test_masks_survive_any_two_replaced_words():
    for places in itertools.combinations(range(13), 2):
        assert any(
            all(mask[p - shift] == "0" for p in places if 0 <= p - shift < len(mask))
            for mask in MASKS for shift in range(13 - len(mask) + 1)
        )


@pytest.mark.parametrize("length", range(13, 26))
def test_masks_survive_one_replaced_word_in_five(length):
    compared = [sum(1 << (shift + i) for i, c in enumerate(mask) if c == "1") for mask in MASKS for shift in range(length - len(mask) + 1)]
    for n in range(length // 5 + 1):
        for places in itertools.combinations(range(1, length - 1), n):
            replaced = sum(1 << p for p in places)
            assert not all(replaced & run for run in compared), places


@given(st.lists(st.booleans(), max_size=40))
def test_longest_stretch_like_trying_all(equal):
    a, z = longest_stretch(np.array(equal, bool))
    best = max((
        j - i for i in range(len(equal)) for j in range(i + 1, len(equal) + 1)
        if equal[i] and equal[j - 1] and 5 * sum(equal[i:j]) >= 4 * (j - i)
    ), default=0)
    assert z - a + 1 <= best
    assert best < 13 or z - a + 1 >= 0.9 * best
