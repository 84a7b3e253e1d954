import hashlib
import re

import pytest

from quillgrid.llm.exact_copies import drop_exact_copies, find_exact_copies

LONG = "Alpha beta, gamma delta. " * 400
ROWS = [
    (1, "a b c"), (2, "abc"), (3, "a\tb\n c  "), (4, "a bc"), (5, None), (6, ""), (7, " \n"),
    (8, LONG), (9, LONG.replace(" ", "\n")), (10, LONG + "x"), (11, "y" + LONG), (12, "z" * 9000), (13, "z" * 9001),
    (14, "Élan vital " * 300), (15, "Élan  vital " * 300), (None, "only one without an id"),
]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = set()
    for squeezed, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out.add((doc_id, keep, len(members), doc_id == keep, hashlib.sha256(squeezed.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("bits", [64, 3])
def test_equal_texts_share_a_representative(spark, bits):
    """With 3-bit identifiers nearly all chunks clash, and the result must not change."""
    docs = spark.createDataFrame([(i, t, "s") for i, t in ROWS], "doc_id long, text string, kept string")
    found = find_exact_copies(docs, identifier_bits=bits).drop("n_chunks").collect()
    assert {tuple(r) for r in found} == expected(ROWS)
    assert len(found) == len(ROWS)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(i, t, str(i)) for i, t in ROWS + ROWS[7:9] + ROWS[:1]], "doc_id long, text string, kept string")
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    kept = {keep for _, keep, *_ in expected(ROWS)}
    assert sorted(left.collect(), key=str) == sorted(((i, t, str(i)) for i, t in ROWS if i in kept), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0
