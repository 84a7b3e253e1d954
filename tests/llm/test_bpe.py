import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quillgrid.llm.bpe import Vocabulary, encode_texts, frequent_words, token_digests
from quillgrid.llm.lexicon import Lexicon, build_lexicon

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " \n\t ", "It's we'll DON'T", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "ΑΣ İI H̱ é ﬁ", "東京 12345  x y",
       "\U0001F600!!! \x00\x1c\x85", "x" * 3000 + " " + "ab1" * 500, "hello " * 20_000]


@given(st.dictionaries(st.binary(min_size=1, max_size=6) | st.text("abc", min_size=1, max_size=6).map(str.encode), st.lists(st.integers(0, 9), max_size=3), max_size=40))
def test_lexicon_finds_its_words_only(entries):
    lexicon = Lexicon(build_lexicon(entries))
    asked = [*entries, b"ab", b"abcabca", b"\xff", b""]
    stops = np.cumsum([len(w) for w in asked])
    places = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), stops - [len(w) for w in asked], stops)
    for word, place in zip(asked, places, strict=True):
        assert (place >= 0) == (word in entries)
        if place >= 0:
            assert lexicon.ids[lexicon.offsets[place]:lexicon.offsets[place + 1]].tolist() == entries[word]


def test_endings_are_shared():
    words = {(a + b + "ing").encode(): [0] for a in "abcdefgh" for b in "klmnop"}
    assert len(Lexicon(build_lexicon(words)).ends) == 6


@given(st.text(max_size=30))
def test_words_are_merged_like_the_library_does(vocabulary, library, text):
    for word in text.split():
        assert vocabulary.encode(word) == library.encode(word, add_special_tokens=False).ids


@given(st.lists(st.text(max_size=12) | st.sampled_from([w for text in ODD if text for w in text.split()]), max_size=12))
def test_many_words_at_once(vocabulary, texts):
    words = [word for text in texts for word in text.split()]
    ids, first, counts = vocabulary.encode_words(words)
    assert [ids[a:a + n].tolist() for a, n in zip(first, counts)] == [vocabulary.encode(word) for word in words]


@pytest.fixture(scope="session")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return Vocabulary(file.read())


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(PATH)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("most", [0, 7, 100_000])
def test_ids_do_not_depend_on_the_frequent_words(spark, library, most):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(ODD)], "doc_id long, text string, ids int")
    found = {r.doc_id: r.ids for r in encode_texts(docs, PATH, most).collect()}
    assert found == {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(ODD)}


def test_digests_of_documents(spark, library, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in token_digests(docs, PATH).collect()}
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert found[row.doc_id] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert token_digests(docs.limit(0), PATH).count() == 0


def test_frequent_words(spark):
    docs = spark.createDataFrame([("b a b",), ("a b c",), (None,)], "text string")
    assert [(bytes(r.word), r.n) for r in frequent_words(docs, 2).collect()] == [(b"b", 3), (b"a", 2)]


def test_unsuitable_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        Vocabulary(file.read())
