"""Whole jobs on small made-up input: files in, tables out, repeated and restarted runs."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quillgrid.plans import insights, proximity, reviews, text
from quillgrid.sources.tables import BOOK_REVIEWS_SCHEMA, read_table
from quillgrid.streaming import proximity as proximity_streams
from quillgrid.streaming import reviews as review_streams

PERSONS = "person_id string, x string, y string, name string, age string, email string, handshake string"


def review(review_id, title="T", user="u", score=5.0, text="Good book.", at=0, written=0):
    day = datetime(2024, 3, 1)
    return (review_id, "b", title, None, user, None, "0/0", score, day + timedelta(hours=written), None, text, day + timedelta(hours=at))


def linked_tables(source, target, without):
    """A new folder of links to the tables in ``source``, which may be read-only, but for those that a test writes itself."""
    os.mkdir(target)
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in without:
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    return target


def test_text_queries_see_new_files(spark, sf001, tmp_out):
    base = linked_tables(sf001, os.path.join(tmp_out, "tables"), {"book_reviews"})
    folder = os.path.join(base, "book_reviews.parquet")
    table = pq.read_table(os.path.join(sf001, "book_reviews.parquet"))
    os.mkdir(folder)
    pq.write_table(table, os.path.join(folder, "part-0.parquet"))
    before = text.text_documents_from_tables(spark, base).count()
    labelled = text.text_sentiment_from_tables(spark, base).count()
    ids = pa.array([i + 10_000_000 for i in table.column("review_id").to_pylist()], pa.int64())
    pq.write_table(table.set_column(0, "review_id", ids), os.path.join(folder, "part-1.parquet"))
    assert text.text_documents_from_tables(spark, base).count() == 2 * before
    assert text.text_sentiment_from_tables(spark, base).count() == 2 * labelled
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()


def test_stored_table_has_one_row_per_review(spark, tmp_out):
    target = os.path.join(tmp_out, "current")
    deliveries = [
        [review(1, text="old"), review(2), review(3)],
        [review(1, text="new", at=5), review(2), review(4)],
        [review(1, text="stale", at=3), review(4)],
    ]
    for rows in deliveries + deliveries[:2]:
        reviews.upsert_current_reviews(spark, spark.createDataFrame(rows, BOOK_REVIEWS_SCHEMA), target)
    stored = spark.read.parquet(target).collect()
    assert sorted((r.review_id, r.text) for r in stored) == [(1, "new"), (2, "Good book."), (3, "Good book."), (4, "Good book.")]


def test_lateness_is_elapsed_time(spark, tmp_out):
    source = os.path.join(tmp_out, "in")
    hours = 7 * 24
    rows = [review(1, written=9 * 24, at=9 * 24 + hours), review(2, written=9 * 24, at=9 * 24 + hours + 1)]
    spark.createDataFrame(rows, BOOK_REVIEWS_SCHEMA).write.parquet(os.path.join(source, "book_reviews.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = review_streams.daily_review_counts(spark, source, os.path.join(tmp_out, "t"), os.path.join(tmp_out, "c")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.n_reviews, r.n_late) for r in found] == [(1, 1)]


def test_line_ends_and_missing_numbers(spark, tmp_out):
    rows = [("1", "12\n", "3", None, None, None, "no"), ("2", "12", "3", None, "5\n", None, "no"), ("3", "1", "1", "a\nb", None, None, "yes")]
    persons = spark.createDataFrame(rows, PERSONS)
    assert {(r.person_id, r.age) for r in proximity.scan_persons(persons).collect()} == {("2", None), ("3", None)}
    written = proximity.export_people_files(persons.where("person_id <> '2'"), tmp_out)
    assert {tuple(r) for r in written.collect()} == {("people", 0), ("connected", 0), ("flagged", 0)}
    liked = spark.createDataFrame([review(1, score=float("nan")), review(2, score=None), review(3)], BOOK_REVIEWS_SCHEMA)
    assert [r.review_id for r in reviews.filter_reviews(liked).collect()] == [3]
    docs = spark.createDataFrame([(1, "abc \u2028")], "doc_id long, text string")
    assert text.split_sentences(docs).collect()[0].sentence == "abc \u2028"


def test_people_files(spark, sf001, tmp_out):
    persons = read_table(spark, sf001, "persons")
    proximity.export_people_files(persons, tmp_out)
    paths = {name: os.path.join(tmp_out, name) for name in ("people", "connected", "flagged")}
    with open(os.path.join(paths["people"], "more.txt"), "w") as extra:
        extra.write("too,few\n9,x,1,a,b,c\n")
    expected = Counter(tuple(r) for r in proximity.contact_counts(persons).collect())
    two = proximity.people_files_job(spark, paths["people"], paths["connected"], os.path.join(tmp_out, "two"))
    one = proximity.people_files_job(spark, paths["flagged"], None, os.path.join(tmp_out, "one"))
    assert Counter(map(tuple, two.collect())) == Counter(map(tuple, one.collect())) == expected
    assert sorted(r.value for r in spark.read.text(os.path.join(tmp_out, "two/quarantine/people")).collect()) == ["9,x,1,a,b,c", "too,few"]


def test_people_files_are_parsed_once(spark, tmp_out):
    with open(os.path.join(tmp_out, "people.txt"), "w") as lines:
        lines.write("1, 2,3,a,b,c\ntoo,few\n")
    people = proximity._people_lines(spark, lines.name, proximity.P.PEOPLE_FILE_COLUMNS, os.path.join(tmp_out, "quarantine"))
    assert [(r.id, r.x, r.y) for r in people.collect()] == [("1", 2.0, 3.0)]
    assert not [f for f in people.inputFiles() if f.endswith("people.txt")]


def test_review_files(spark, tmp_out):
    files = {
        "reviews.csv": 'Id,review/text,Title,User_id,Price,review/score\n'
                       '1,"Fine, ""really""\nfine",A,u1,3.5,5.0\n2,good,A,u1,,4.0\n3,good,A,u2,x,5.0\n4,good,,u1,1,5.0\n5, ,A,u1,1,5.0\n6,bad,A,u1,1,n/a\n7,short\n',
        "books.csv": "description,Title,categories\nd,A,['Fiction']\n,B,\n",
    }
    for name, content in files.items():
        with open(os.path.join(tmp_out, name), "w") as f:
            f.write(content)
    out = os.path.join(tmp_out, "out")
    found = reviews.review_files_job(spark, os.path.join(tmp_out, "reviews.csv"), os.path.join(tmp_out, "books.csv"), out)
    assert [tuple(r) for r in found.collect()] == [("u1", "['Fiction']", 2, 4.5, 3.5)]
    imported = spark.read.parquet(os.path.join(out, "reviews"))
    assert imported.count() == imported.select("record_id").distinct().count() == 6
    assert spark.read.parquet(os.path.join(out, "quarantine/reviews")).count() == 1
    assert 'Fine, "really"\nfine' in [r.text for r in imported.collect()]


def test_also_liked_books(spark, sf001):
    liked = reviews.filter_reviews(read_table(spark, sf001, "book_reviews"))
    titles = defaultdict(set)
    for r in liked.where("user_id is not null").collect():
        titles[r.user_id].add(r.title)
    both = Counter((a, b) for own in titles.values() for a in own for b in own if a != b)
    expected = set()
    for title in {a for a, _ in both}:
        others = sorted((-n, b) for (a, b), n in both.items() if a == title and n >= 2)[:10]
        expected |= {(title, rank, b, -n) for rank, (n, b) in enumerate(others, 1)}
    assert {tuple(r) for r in reviews.also_liked_books(liked).collect()} == expected


@pytest.mark.parametrize("busy_readers", [0, 2, 64])
def test_also_liked_books_counts_busy_readers_by_bits(spark, busy_readers):
    chance = random.Random(5)
    names = ["Z", "a", "é", "\uffee", "\U0001f4d6"] + [f"Book {i}" for i in range(40)]
    titles = {f"reader {u}": set(chance.sample(names, 40 // (u + 1) + 2)) for u in range(12)}
    both = Counter((a, b) for own in titles.values() for a in own for b in own if a != b)
    expected = set()
    for title in names:
        others = sorted((-n, b) for (a, b), n in both.items() if a == title and n >= 2)[:4]
        expected |= {(title, rank, b, -n) for rank, (n, b) in enumerate(others, 1)}
    liked = spark.createDataFrame([(u, t) for u, own in titles.items() for t in own] * 2 + [(None, t) for t in names], "user_id string, title string")
    found = [tuple(r) for r in reviews.also_liked_books(liked, k=4, busy_readers=busy_readers).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_scoring_with_stored_models_survives_restart(spark, sf001, tmp_out):
    weights, lookup = os.path.join(tmp_out, "w"), os.path.join(tmp_out, "p")
    text.store_sentiment_weights(spark, sf001, weights)
    text.store_pos_lookup(spark, sf001, lookup)
    source = os.path.join(tmp_out, "in", "book_reviews.parquet")
    table = read_table(spark, sf001, "book_reviews")
    args = (os.path.join(tmp_out, "in"), os.path.join(tmp_out, "t"), os.path.join(tmp_out, "c"), weights, lookup)
    for rows in (table.where("review_id % 2 = 0"), table):
        rows.coalesce(2).write.mode("append").parquet(source)
        found = review_streams.review_scoring_job(spark, *args, max_files_per_trigger=1)
    versions = table.select("review_id", "loaded_at").distinct()
    assert found.count() == versions.count() == found.select("review_id", "loaded_at").distinct().count()
    latest = table.groupBy("review_id").agg({"loaded_at": "max"}).toDF("review_id", "loaded_at")
    scored = {r.review_id: ([r.sentiment], r.pos_result) for r in found.join(latest, ["review_id", "loaded_at"]).collect()}
    annotated = text.annotate_reviews(spark, sf001, os.path.join(tmp_out, "a"), spark.read.parquet(weights), spark.read.parquet(lookup))
    assert scored == {r.doc_id: (r.sentiment_result, r.pos_result) for r in annotated.collect()}


def test_book_report(spark, sf001, tmp_out):
    report = {r.title: r for r in insights.book_report_job(spark, sf001, tmp_out).collect()}
    current = [r for r in reviews.current_reviews(read_table(spark, sf001, "book_reviews")).collect() if r.title]
    pipe = text.TextPipeline(spark, sf001)
    label = {r.doc_id: r.sentiment for r in pipe.sentiment().collect()}
    title = {r.review_id: r.title for r in current}
    names = defaultdict(Counter)
    for r in pipe.chunks().collect():
        if r.doc_id in title and "'" not in r.entity:
            names[title[r.doc_id]][r.entity] += 1
    assert set(report) == set(title.values())
    for name, row in report.items():
        own = [r for r in current if r.title == name]
        scores = [r.score for r in own if r.score is not None]
        assert row.n_reviews == len(own) and row.avg_score == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert row.n_positive == sum(label[r.review_id] == "positive" for r in own)
        assert row.top_entities == sorted(names[name], key=lambda e: (-names[name][e], e))[:5]


def test_corrections_reach_all_steps_of_the_draft_job(spark, sf001, tmp_out):
    def load_tagger():
        return lambda rows, starts: ["B-BOOK" if token == "wonderful" else "O" for token in rows["token"]]

    base = linked_tables(sf001, os.path.join(tmp_out, "tables"), {"book_reviews", "lexicon"})
    # Made up for the test: one misspelled word
    spark.createDataFrame([review(1, text="A wonderfil book.")], BOOK_REVIEWS_SCHEMA).write.parquet(os.path.join(base, "book_reviews.parquet"))
    spark.createDataFrame([("wonderful", 9), ("book", 9), ("a", 9)], "word string, frequency long").write.parquet(os.path.join(base, "lexicon.parquet"))
    tags = insights.review_text_draft_job(spark, base, os.path.join(tmp_out, "out"), load_tagger)
    assert {tuple(r) for r in tags.collect()} == {("B-BOOK", 1), ("O", 2)}


def test_words_used_alike_have_close_vectors(spark):
    sentences = [(i, 0, f"the {pet} sat on a {seat} and {sound}".split()) for i, (pet, seat, sound) in enumerate(
        [("cat", "mat", "purred"), ("dog", "mat", "slept"), ("cat", "rug", "slept"), ("dog", "rug", "purred")] * 5)]
    sentences += [(100, 0, "prices fell sharply after markets closed".split()), (101, 0, ["alone"])]
    found = {r.word: r.vector for r in text.train_word_vectors(spark.createDataFrame(sentences, "doc_id long, sent_idx int, tokens array<string>")).collect()}
    assert set(found) == {w for *_, words in sentences for w in words}

    def cosine(a, b):
        return sum(x * y for x, y in zip(found[a], found[b]))

    assert cosine("cat", "dog") > 0.8 > cosine("cat", "markets") + 0.3


def test_contact_counts_are_a_table_of_the_target(spark, sf001, tmp_out):
    found = proximity_streams.contact_counts_stream(spark, sf001, tmp_out, os.path.join(tmp_out, "checkpoint"))
    stored = spark.read.parquet(os.path.join(tmp_out, "current"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, found.collect()))


def test_text_job_on_an_original_file(spark, tmp_out):
    # Reviews and models made up for the test
    with open(os.path.join(tmp_out, "reviews.csv"), "w") as file:
        file.write('Id,review/text,Title\n1,"Good, says\nAnn Lee.",A\n1,"Good, says\nAnn Lee.",A\n2,Ann Lee is bad. O\'Neil too.,B\n3,,C\n4,x,y,z\n')
    tables = {
        "weights": [[("good", 5, 0, 1.0), ("bad", 0, 5, -1.0)], "feature string, n_pos long, n_neg long, weight double"],
        "lookup": [[("word", "bad", "JJ", 3)], "kind string, context string, tag string, n long"],
        "names": [[("Ann Lee", "PER"), ("O'Neil", "PER")], "phrase string, entity_type string"],
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_out, name))
    paths = [os.path.join(tmp_out, name) for name in ("reviews.csv", *tables, "out")]
    assert [tuple(r) for r in insights.review_text_files_job(spark, *paths).collect()] == [("Ann Lee", 2, 1)]
    out = {name: spark.read.parquet(os.path.join(paths[-1], name)) for name in ("documents", "annotated", "quarantine", "sentiment_distribution", "pos_frequency_for")}
    assert out["documents"].select("doc_id").distinct().count() == out["annotated"].count() == 4
    assert [r.record for r in out["quarantine"].collect()] == ["4,x,y,z"]
    assert {(r[0][0], r[1]) for r in out["sentiment_distribution"].collect()} == {("positive", 2), ("negative", 1), ("na", 1)}
    assert ("negative", "JJ", 1) in {tuple(r) for r in out["pos_frequency_for"].collect()}
