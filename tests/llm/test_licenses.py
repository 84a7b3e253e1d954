import random
import re

import pytest

from quillgrid.llm.license_texts import NOTICES, PHRASES
from quillgrid.llm.licenses import SHORT, STEP, license_labels_from_tables, scan_licenses

NOTICE = NOTICES[0][1]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    """All phrases and short notices word by word, and every block against every other notice."""
    own, out = words(text), set()
    short = [(label, notice) for label, notice in NOTICES if len(words(notice)) <= SHORT]
    for wordings, is_phrase in ((PHRASES, True), (short, False)):
        for label, wording in wordings:
            p = words(wording)
            out |= {(label, i, is_phrase) for i in range(len(own)) if own[i:i + len(p)] == p}
    for label, notice in NOTICES:
        if (label, notice) in short:
            continue
        n = set(words(notice))
        for b in range(0, max(len(own), 1), STEP):
            block = own[b:b + 2 * STEP]
            if len(n & set(block)) >= 0.8 * len(n):
                out.add((label, b + next(i for i, w in enumerate(block) if w in n), False))
    return out


TEXTS = [
    None, "", "Released UNDER the MIT\nLicense.", "under the mit", "under the mit license under the mit license",
    "x " * 1000 + "Apache License, Version 2.0 " + "y " * 700 + "CC-BY-NC", "cc byé nc", "cc by nc" * 3, NOTICE, NOTICE.replace(" ", "\n"),
    "w " * 29 + NOTICE.upper() + " w" * 90, NOTICE.replace("software", "poem").replace("any", "no"), " ".join(NOTICE.split()[:9]),
    "All of these are rights that she reserved.", "(c) All rights\nreserved. All rights reserved", "This work is licensed under the GNU General Public License, version 3.",
]


def test_same_as_comparing_every_block_with_every_notice(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, matches int")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].n_words == len(words(text))
        assert {(m.label, m.first_word, m.phrase) for m in found[i].matches} == expected(text), text
    assert any(not phrase for t in TEXTS for *_, phrase in expected(t))


def test_labels(spark, tmp_path):
    docs = [(1, TEXTS[4]), (2, None), (3, TEXTS[10]), (3, TEXTS[10])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(tuple(r) for r in license_labels_from_tables(spark, str(tmp_path)).collect())
    assert rows[0] == (1, 8, 2, 0, 4, "mit", "mit", 1.0)
    assert rows[1] == (2, 0, 0, None, None, "", "", 0.0)
    assert rows[2] == rows[3] and rows[2][5:] == ("", "mit", 1.0)


def test_too_long_a_wording_is_refused(spark):
    with pytest.raises(ValueError):
        scan_licenses(spark.createDataFrame([], "doc_id long, text string"), notices=[("long", " ".join(map(str, range(99))))])


def test_common_words_alone_are_no_notice(spark):
    docs = spark.createDataFrame([(1, "All of these are rights that she reserved."), (2, "All Rights Reserved.")], "doc_id long, text string")
    assert {r.doc_id: [m.label for m in r.matches] for r in scan_licenses(docs).collect()} == {1: [], 2: ["all-rights-reserved"]}


def test_any_fifth_of_a_notice_may_be_missing(spark):
    """Whichever words are left out or rare, the filters lose no block that reaches the threshold."""
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        own = words(rng.choice(NOTICES)[1])
        gone = set(rng.sample(sorted(set(own)), rng.randint(0, len(set(own)) // 3)))
        texts.append(" ".join(["w"] * rng.randint(0, 70) + [w for w in own if w not in gone] + ["x"] * rng.randint(0, 40)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in scan_licenses(docs).collect():
        assert {(m.label, m.first_word, m.phrase) for m in row.matches} == expected(texts[row.doc_id]), texts[row.doc_id]
