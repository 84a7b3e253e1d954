"""Text jobs against plain-Python versions of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_text as B
from quillgrid.plans import text as X
from quillgrid.sources.tables import read_table

# Made-up review texts with the awkward cases: blanks, tabs, CR, apostrophes,
# hyphens, abbreviations, decimals, emoji, repeated punctuation, negation.
ODD_TEXTS = [
    (1, "I loved it. Dr. O'Dara wrote it!! Great?!"),
    (2, None),
    (3, ""),
    (4, "   \t  "),
    (5, "It is not good, but never bad. Not not fine."),
    (6, "3.5 stars\nwell-read  and it’s fun 👍🏽\r\nO’Dara"),
    (7, "...?!"),
    (8, "no\tsemicolon; not here: yes"),
    (9, "Ünïcödé wörds ünd 数字123 ok."),
]


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")


def test_sentences_and_tokens_on_made_up_rows(spark, odd_docs):
    sents = X.split_sentences(odd_docs)
    got = sorted((r.doc_id, r.sent_idx, r.sentence) for r in sents.collect())
    expected = sorted((d, i, s) for d, t in ODD_TEXTS for i, s in enumerate(B.sentences(t)))
    assert got == expected
    toks = X.explode_tokens(X.sentence_tokens(sents))
    got_t = sorted(tuple(r) for r in toks.collect())
    expected_t = sorted((d, si, ti, tok) for d, t in ODD_TEXTS for si, ti, tok in B.doc_tokens(t))
    assert got_t == expected_t
    assert (1, 2, 0, "O'Dara") in got_t and (6, 2, 0, "well-read") in got_t


def test_tokens_on_odd_table(spark, odd):
    reviews = read_table(spark, odd, "book_reviews")
    docs = X.text_documents(reviews)
    got = Counter(tuple(r) for r in X.tokenize(docs).collect())
    expected = Counter()
    for r in docs.collect():
        for si, ti, tok in B.doc_tokens(r.text):
            expected[(r.doc_id, si, ti, tok)] += 1
    assert got == expected


def test_documents_take_latest_text(spark, odd):
    reviews = read_table(spark, odd, "book_reviews")
    docs = {r.doc_id: r.text for r in X.text_documents(reviews).collect()}
    latest = {}
    for r in reviews.select("review_id", "loaded_at", "text").collect():
        if r.review_id not in latest or r.loaded_at > latest[r.review_id][0]:
            latest[r.review_id] = (r.loaded_at, r.text)
    assert docs == {k: v[1] for k, v in latest.items()}


def test_negation_features_on_made_up_rows(spark, odd_docs):
    toks = X.tokenize(odd_docs)
    got = {}
    for r in X.document_features(toks).collect():
        got.setdefault(r.doc_id, set()).add(r.feature)
    for d, t in ODD_TEXTS:
        expected = B.features([tok for _, _, tok in B.doc_tokens(t)])
        assert got.get(d, set()) == expected
    assert {"not_good", "never", "not_bad", "not_not", "fine"} <= got[5]


def test_sentiment_matches_brute_force(spark, sf01):
    pipe = X.TextPipeline(spark, sf01)
    docs = {r.doc_id: r.text for r in pipe.docs.collect()}
    feats = {d: B.features([tok for _, _, tok in B.doc_tokens(t)]) for d, t in docs.items()}
    labels = [(r.review_id, r.label) for r in pipe.table("sentiment_labels").collect()]
    weights = B.fit_weights(feats, labels)
    got_w = {r.feature: r.weight for r in pipe.weights.collect()}
    assert got_w.keys() == weights.keys()
    assert all(abs(got_w[f] - w) < 1e-9 for f, w in weights.items())
    got = {r.doc_id: r.sentiment for r in pipe.sentiment().collect()}
    expected = {d: B.classify(f, weights) for d, f in feats.items()}
    assert got == expected


def test_sentiment_holdout_accuracy(spark, data_root):
    pipe = X.TextPipeline(spark, f"{data_root}/sf0.1")
    row = X.sentiment_model_evaluation(pipe).collect()[0]
    assert row.n_test >= 100
    assert row.accuracy > 0.7


def test_pos_matches_brute_force(spark, odd):
    pipe = X.TextPipeline(spark, odd)
    training = {}
    for r in pipe.table("pos_training").orderBy("sentence_id", "tok_idx").collect():
        training.setdefault(r.sentence_id, []).append((r.token, r.pos))
    lookup = B.fit_pos(training.values())
    got_lookup = {(r.kind, r.context): r.tag for r in pipe.pos_lookup.collect()}
    assert got_lookup == {(k, c): t for k, table in lookup.items() for c, t in table.items()}
    got = {(r.doc_id, r.sent_idx, r.tok_idx): r.pos for r in pipe.pos().collect()}
    expected = {}
    for r in pipe.sent_tokens.collect():
        for i, tag in enumerate(B.tag_pos(r.tokens, lookup)):
            expected[(r.doc_id, r.sent_idx, i)] = tag
    assert got == expected


def test_pos_holdout_accuracy(spark, data_root):
    training = read_table(spark, f"{data_root}/sf0.1", "pos_training")
    row = X.pos_model_evaluation(training).collect()[0]
    assert row.n_tokens >= 1000
    assert row.accuracy > 0.95


def test_gazetteer_tags_and_chunks_match_brute_force(spark, odd):
    pipe = X.TextPipeline(spark, odd)
    index = B.gazetteer_index([(r.phrase, r.entity_type) for r in pipe.table("entity_gazetteer").collect()])
    got_tags = {(r.doc_id, r.sent_idx, r.tok_idx): r.ner for r in pipe.ner().collect()}
    expected_tags, expected_chunks = {}, Counter()
    for r in pipe.sent_tokens.collect():
        tags = B.tag_entities(r.tokens, index)
        for i, tag in enumerate(tags):
            expected_tags[(r.doc_id, r.sent_idx, i)] = tag
        for start, entity, typ in B.chunks(r.tokens, tags):
            expected_chunks[(r.doc_id, r.sent_idx, start, entity, typ)] += 1
    assert got_tags == expected_tags
    got_chunks = Counter(tuple(r) for r in pipe.chunks().collect())
    assert got_chunks == expected_chunks


def test_chunker_on_mixed_tags(spark):
    rows = [(1, 0, i, t, g) for i, (t, g) in enumerate([
        ("Mark", "B-PER"), ("Twain", "I-PER"), ("Homer", "B-PER"), ("saw", "O"),
        ("New", "I-LOC"), ("York", "I-LOC"), ("Times", "I-ORG")])]
    rows.append((1, 1, 0, "Oslo", "I-LOC"))
    df = spark.createDataFrame(rows, "doc_id long, sent_idx int, tok_idx int, token string, ner string")
    got = sorted((r.sent_idx, r.start_tok, r.entity, r.entity_type) for r in X.chunk_entities(df).collect())
    assert got == [(0, 0, "Mark Twain", "PER"), (0, 2, "Homer", "PER"), (0, 4, "New York", "LOC"),
                   (0, 6, "Times", "ORG"), (1, 0, "Oslo", "LOC")]


def test_spelling_matches_brute_force(spark, sf001):
    pipe = X.TextPipeline(spark, sf001)
    lexicon = {r.word: r.frequency for r in pipe.table("lexicon").collect()}
    got = X.correct_spelling(pipe.tokens, pipe.table("lexicon")).collect()
    for r in got:
        assert r.corrected == B.correct(r.token, lexicon), r
    normalized = X.normalize_tokens(spark.createDataFrame(got))
    for r in normalized.collect():
        assert r.normalized and all(ch.isalpha() for ch in r.normalized)


def test_spelling_edge_cases(spark):
    lex = spark.createDataFrame([("about", 10), ("abut", 20), ("boat", 5), ("a", 3), ("i", 3)], "word string, frequency long")
    toks = spark.createDataFrame(
        [(1, 0, 0, "baot"), (1, 0, 1, "abot"), (1, 0, 2, "Aboutt"), (1, 0, 3, "x"), (1, 0, 4, "ab1"), (1, 0, 5, "About")],
        "doc_id long, sent_idx int, tok_idx int, token string")
    got = {r.token: r.corrected for r in X.correct_spelling(toks, lex).collect()}
    # "baot" is "boat" with a swap: two edits, no candidate; 'abot' -> 'abut' (freq 20) beats 'about' and 'boat'
    assert got == {"baot": "baot", "abot": "abut", "Aboutt": "about", "x": "a", "ab1": "ab1", "About": "About"}


def test_embed_zero_vector_and_case(spark, sf001):
    pipe = X.TextPipeline(spark, sf001)
    vectors = pipe.table("word_vectors")
    known = {r.word: list(r.vector) for r in vectors.collect()}
    for r in X.embed_tokens(pipe.tokens, vectors).collect():
        assert list(r.embedding) == known.get(r.token.lower(), [0.0] * 50)


def test_annotate_keeps_blank_documents(spark, odd):
    pipe = X.TextPipeline(spark, odd)
    annotated = pipe.annotated()
    assert annotated.count() == pipe.docs.count()
    blank = pipe.docs.where(F.col("text").isNull() | (F.trim("text") == "")).select("doc_id")
    rows = annotated.join(blank, "doc_id").collect()
    assert rows and all(r.sentiment_result == ["na"] and r.pos_result == [] for r in rows)


def test_splitting_matches_sql(spark, data_root):
    from quillgrid.plans import text_sql
    from conftest import assert_same_rows, duck_query, rows_of
    for base in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        pipe = X.TextPipeline(spark, base)
        assert_same_rows(rows_of(pipe.docs), duck_query(text_sql.TEXT_DOCUMENTS_SQL, base))
        assert_same_rows(rows_of(pipe.sentences), duck_query(text_sql.TEXT_SENTENCES_SQL, base))
        assert_same_rows(rows_of(pipe.tokens), duck_query(text_sql.TEXT_TOKENS_SQL, base))
        assert_same_rows(rows_of(X.token_frequency(pipe.tokens)), duck_query(text_sql.TOKEN_FREQUENCY_SQL, base))


def test_pos_lookup_and_evaluation_match_sql(spark, data_root):
    from quillgrid.plans import text_sql
    from conftest import assert_same_rows, duck_query, rows_of
    for base in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        training = read_table(spark, base, "pos_training")
        assert_same_rows(rows_of(X.fit_pos(training)), duck_query(text_sql.POS_TAG_LOOKUP_SQL, base))
        assert_same_rows(rows_of(X.pos_model_evaluation(training)), duck_query(text_sql.POS_MODEL_EVALUATION_SQL, base))


def test_sentiment_and_pos_paths_match_sql(spark, sf01):
    from quillgrid.plans import insights as I
    from quillgrid.plans import text_sql
    from conftest import assert_same_rows, duck_query, rows_of
    pipe = X.TextPipeline(spark, sf01)
    assert_same_rows(rows_of(pipe.weights), duck_query(text_sql.SENTIMENT_FEATURE_WEIGHTS_SQL, sf01))
    assert_same_rows(rows_of(pipe.sentiment()), duck_query(text_sql.TEXT_SENTIMENT_SQL, sf01))
    assert_same_rows(rows_of(X.sentiment_model_evaluation(pipe)), duck_query(text_sql.SENTIMENT_MODEL_EVALUATION_SQL, sf01))
    assert_same_rows(rows_of(pipe.pos()), duck_query(text_sql.TEXT_POS_SQL, sf01))
    annotated = pipe.annotated(entities=False)
    assert_same_rows(rows_of(I.sentiment_distribution(annotated)), duck_query(text_sql.SENTIMENT_DISTRIBUTION_SQL, sf01))
    freq = I.pos_frequency_for(annotated)
    assert_same_rows(rows_of(freq), duck_query(text_sql.POS_FREQUENCY_FOR_SQL, sf01))
    assert_same_rows(rows_of(I.pos_comparison(freq)), duck_query(text_sql.POS_COMPARISON_SQL, sf01))
    assert_same_rows(rows_of(I.sentiment_score_agreement(pipe.sentiment(), pipe.reviews)),
                     duck_query(text_sql.SENTIMENT_SCORE_AGREEMENT_SQL, sf01))
    assert_same_rows(rows_of(X.embed_tokens(pipe.tokens, pipe.table("word_vectors"))),
                     duck_query(text_sql.TEXT_EMBED_SQL, sf01))


def test_entity_paths_match_sql(spark, sf01):
    from quillgrid.plans import insights as I
    from quillgrid.plans import text_sql
    from conftest import assert_same_rows, duck_query, rows_of
    pipe = X.TextPipeline(spark, sf01)
    tagged = pipe.ner()
    chunks = X.chunk_entities(tagged)
    assert_same_rows(rows_of(tagged), duck_query(text_sql.TEXT_NER_GAZETTEER_SQL, sf01))
    assert_same_rows(rows_of(chunks), duck_query(text_sql.TEXT_ENTITY_CHUNKS_SQL, sf01))
    assert_same_rows(rows_of(I.entity_frequency(chunks)), duck_query(text_sql.ENTITY_FREQUENCY_SQL, sf01))
    assert_same_rows(rows_of(I.ner_tag_frequency(tagged)), duck_query(text_sql.NER_TAG_FREQUENCY_SQL, sf01))
    annotated = pipe.annotated()
    assert_same_rows(rows_of(annotated), duck_query(text_sql.ANNOTATE_REVIEWS_SQL, sf01))
    mentions = I.entity_mentions(annotated)
    assert_same_rows(rows_of(mentions), duck_query(text_sql.ENTITY_MENTIONS_SQL, sf01))
    assert_same_rows(rows_of(I.entity_frequency_by_sentiment(mentions)),
                     duck_query(text_sql.ENTITY_FREQUENCY_BY_SENTIMENT_SQL, sf01))
    assert_same_rows(rows_of(I.entity_frequency_for(mentions)), duck_query(text_sql.ENTITY_FREQUENCY_FOR_SQL, sf01))
    comparison = I.entity_comparison(mentions)
    assert_same_rows(rows_of(comparison), duck_query(text_sql.ENTITY_COMPARISON_SQL, sf01))
    assert_same_rows(rows_of(I.top_entities(comparison)), duck_query(text_sql.TOP_ENTITIES_SQL, sf01))


def test_frequent_entities_within_bounds(spark, sf01):
    from collections import Counter as C
    from quillgrid.plans import insights as I
    pipe = X.TextPipeline(spark, sf01)
    chunks = pipe.chunks()
    exact = C(r.entity for r in chunks.select("entity").collect())
    total = sum(exact.values())
    for support in (0.01, 0.002):
        got = {r.entity: r.approx_count for r in I.approx_top_entities(chunks, support).collect()}
        for entity, c in exact.items():
            if c >= support * total:
                assert entity in got
            if c < 0.5 * support * total:
                assert entity not in got
        for entity, approx in got.items():
            assert abs(approx - exact[entity]) <= 0.5 * support * total


def test_spelling_does_not_shuffle_tokens(spark, sf001):
    pipe = X.TextPipeline(spark, sf001)
    tokens = pipe.tokens.localCheckpoint()
    plan = X.correct_spelling(tokens, pipe.table("lexicon"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_tasks_hold_a_bounded_amount_of_text(spark, sf001, monkeypatch):
    monkeypatch.setattr(X, "PARTITION_BYTES", 2000)
    pipe = X.TextPipeline(spark, sf001)
    size = pipe.reviews.agg(F.sum(F.octet_length("text"))).first()[0]
    assert pipe.ner().rdd.getNumPartitions() > size // 2000 > 20
    assert pipe.annotated(pos=False).count() == pipe.docs.count()


def test_many_corrections_do_not_shuffle_tokens(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        tokens = spark.createDataFrame([(1, 0, 0, "bok"), (1, 0, 1, "."), (1, 0, 2, "book")], "doc_id long, sent_idx int, tok_idx int, token string").localCheckpoint()
        found = X.correct_spelling(tokens, spark.createDataFrame([("book", 3)], "word string, frequency long"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [r.corrected for r in found.orderBy("tok_idx").collect()] == ["book", ".", "book"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_chosen_documents_are_dealt_out_by_their_text(spark, monkeypatch):
    monkeypatch.setattr(X, "PARTITION_BYTES", 100)
    docs = spark.createDataFrame([(i, "A good book.") for i in range(1000)], "doc_id long, text string")
    tokens = X.dealt_tokens(docs)
    assert tokens.rdd.getNumPartitions() > 100 and tokens.count() == 4000
