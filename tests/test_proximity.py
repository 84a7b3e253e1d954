"""Proximity analyses against brute-force SQL and hand-written edge cases."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quillgrid.operators.distance_join import distance_join
from quillgrid.plans import proximity as prox
from quillgrid.plans import proximity_sql as sql
from quillgrid.sources.tables import read_table

from brute_distance import brute_force_distance_join
from conftest import assert_same_rows, duck_query, rows_of


def _persons(spark, rows):
    return spark.createDataFrame(rows, "person_id string, x string, y string, name string, age string, email string, handshake string")


# Made-up people on a small plane, covering the boundary and flag cases.
EDGE_ROWS = [
    ("a", "0", "0", "n", "30", "a@example.com", "yes"),
    ("b", "6", "0", "n", "30", None, "no"),          # on the boundary: matches
    ("c", "6.001", "0", "n", "30", "c@example.com", "no"),  # just outside
    ("d", "5", "5", "n", "x", "d@example.com", "no"),        # inside the square, outside the circle
    ("e", "-3", "-4", "n", "30", "e@example.com", "yes"),    # negative cells, both ways
    ("f", " 0 ", "0", "n", None, "f@example.com", "no"),     # padded coordinate, same point
    ("g", "100", "100", "n", "30", "g@example.com", "yes"),  # no contacts
    ("h", "0", "1", "n", "30", "h@example.com", "YES"),      # flag is case-sensitive
    ("i", "NaN", "0", "n", "30", "i@example.com", "yes"),    # unusable
    ("j", "1,5", "0", "n", "30", "j@example.com", "yes"),    # unusable
    ("a", "0", "0", "n", "30", "a@example.com", "yes"),      # exact repeat of a
    ("k", "-1e-17", "0", "n", "30", None, "no"),             # tiny negative: exactly 6 from m in doubles
    ("m", "6", "0", "n", "30", None, "yes"),                 # connected on the boundary of k and a
]


def test_edge_cases_pairs(spark):
    persons = _persons(spark, EDGE_ROWS)
    got = sorted((r.person_id, r.connected_id) for r in prox.contact_pairs(persons).collect())
    people, connected = prox.people_sides(persons)
    brute = brute_force_distance_join(people, connected, 6.0, left_x="person_x", left_y="person_y",
                                      right_x="connected_x", right_y="connected_y",
                                      left_id="person_id", right_id="connected_id")
    expected = sorted((r.person_id, r.connected_id) for r in brute.collect())
    assert got == expected
    assert ("k", "m") in got  # -1e-17 and 6 are exactly 6 apart in doubles
    assert ("b", "a") in got and ("c", "a") not in got and ("d", "a") not in got
    assert ("a", "e") in got and ("e", "a") in got
    assert got.count(("f", "a")) == 2  # a is repeated


def test_edge_cases_counts_and_ids(spark):
    persons = _persons(spark, EDGE_ROWS)
    counts = dict((r.connected_id, r.n_contacts) for r in prox.contact_counts(persons).collect())
    assert "g" not in counts
    pairs = prox.contact_pairs(persons)
    expected = dict((r.connected_id, r["count"]) for r in pairs.groupBy("connected_id").count().collect())
    assert counts == expected
    ids = sorted(r.person_id for r in prox.contact_ids(persons).collect())
    assert ids == sorted(set(r.person_id for r in pairs.collect()))


def test_salted_join_equals_plain(spark):
    # Made-up crowded spot: 300 rows on one point plus scattered rows.
    rows = [(str(i), "10", "10", "n", "1", "e", "yes" if i % 3 == 0 else "no") for i in range(300)]
    rows += [(str(1000 + i), str(i * 3.7 % 50), str(i * 1.3 % 40), "n", "1", "e", "yes" if i % 4 == 0 else "no") for i in range(400)]
    persons = _persons(spark, rows)
    people, connected = prox.people_sides(persons)
    args = dict(left_x="person_x", left_y="person_y", right_x="connected_x", right_y="connected_y",
                left_id="person_id", right_id="connected_id")
    salted = distance_join(people, connected, 6.0, salt_rows=25, **args)
    plain = distance_join(people, connected, 6.0, salt_rows=None, **args)
    assert_same_rows(rows_of(salted), rows_of(plain))
    semi_salted = distance_join(people, connected, 6.0, salt_rows=25, how="left_semi", **args)
    semi_plain = distance_join(people, connected, 6.0, salt_rows=None, how="left_semi", **args)
    assert_same_rows(rows_of(semi_salted), rows_of(semi_plain))


def test_grid_plan_has_no_nested_loop(spark, sf001):
    persons = read_table(spark, sf001, "persons")
    plan = prox.contact_pairs(persons)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_pairs_match_sql(spark, sf01):
    persons = read_table(spark, sf01, "persons")
    assert_same_rows(rows_of(prox.contact_pairs(persons)), duck_query(sql.CONTACT_PAIRS_SQL, sf01))


def test_ids_counts_distribution_match_sql(spark, sf01):
    persons = read_table(spark, sf01, "persons")
    assert_same_rows(rows_of(prox.contact_ids(persons)), duck_query(sql.CONTACT_IDS_SQL, sf01))
    counts = prox.contact_counts(persons)
    assert_same_rows(rows_of(counts), duck_query(sql.CONTACT_COUNTS_SQL, sf01))
    assert_same_rows(rows_of(prox.contact_count_distribution(counts)),
                     duck_query(sql.CONTACT_COUNT_DISTRIBUTION_SQL, sf01))


def test_scan_and_connected_match_sql(spark, odd):
    persons = read_table(spark, odd, "persons")
    assert_same_rows(rows_of(prox.scan_persons(persons)), duck_query(sql.SCAN_PERSONS_SQL, odd))
    assert_same_rows(rows_of(prox.connected_people(persons)), duck_query(sql.CONNECTED_PEOPLE_SQL, odd))


def test_approx_contact_ids_within_two_percent(spark, sf01):
    persons = read_table(spark, sf01, "persons")
    exact = prox.contact_ids(persons).count()
    approx = prox.approx_contact_ids_count(persons).collect()[0][0]
    assert abs(approx - exact) <= 0.02 * exact


def test_flag_sample_is_stable_per_id(spark, sf01):
    persons = read_table(spark, sf01, "persons")
    flagged = prox.flag_sample(persons, 0.1, 7)
    assert flagged.count() == persons.count()
    per_id = flagged.groupBy("person_id").agg(F.countDistinct("handshake").alias("n"))
    assert per_id.where("n > 1").count() == 0
    again = prox.flag_sample(persons, 0.1, 7)
    assert_same_rows(rows_of(flagged), rows_of(again))
    share = per_id.join(flagged.select("person_id", "handshake").distinct(), "person_id") \
        .agg(F.avg((F.col("handshake") == "yes").cast("double"))).collect()[0][0]
    assert 0.07 < share < 0.13


def test_export_people_files_round_trip(spark, odd, tmp_out):
    from quillgrid.sources.persons import read_people_file
    persons = read_table(spark, odd, "persons")
    counts = dict((r.file, r.n_rows) for r in prox.export_people_files(persons, tmp_out).collect())
    people = read_people_file(spark, tmp_out + "/people")
    flagged = read_people_file(spark, tmp_out + "/flagged", with_flag=True)
    assert counts["people"] == people.count() == counts["flagged"] == flagged.count()
    assert counts["connected"] == flagged.where("handshake = 'yes'").count()
    # Fields come back as written text: empty for null, otherwise unchanged.
    usable = prox.scan_persons(persons).count()
    quarantined = spark.read.parquet(tmp_out + "/quarantine").count()
    assert counts["people"] + quarantined == usable


def test_proximity_job_writes_all_outputs(spark, sf001, tmp_out):
    counts = prox.proximity_job(spark, sf001, tmp_out)
    assert_same_rows(rows_of(counts), duck_query(sql.CONTACT_COUNTS_SQL, sf001))
    assert_same_rows(rows_of(spark.read.parquet(tmp_out + "/contact_ids")), duck_query(sql.CONTACT_IDS_SQL, sf001))
    assert spark.read.parquet(tmp_out + "/contact_pairs").count() == len(duck_query(sql.CONTACT_PAIRS_SQL, sf001))


def test_counts_and_ids_in_a_crowd_match_brute_force(spark):
    # Made-up crowded spot: 80 rows within a 3 x 3 square (whole cells fall within
    # reach), some repeated, some ids shared by two points, plus a sparse ring.
    rows = [(f"p{i % 70}", str(50 + (i % 9) * 0.35), str(50 + (i // 9) * 0.35), "n", "1", "e",
             "yes" if i % 6 == 0 else "no") for i in range(80)]
    rows += [("p0", "50", "50", "n", "1", "e", "yes")] * 3
    rows += [(f"r{i}", str(50 + 7 * math.cos(i)), str(50 + 7 * math.sin(i)), "n", "1", "e",
              "yes" if i % 2 else "no") for i in range(30)]
    persons = _persons(spark, rows)
    people, connected = prox.people_sides(persons)
    brute = brute_force_distance_join(people, connected, 6.0, left_x="person_x", left_y="person_y",
                                      right_x="connected_x", right_y="connected_y",
                                      left_id="person_id", right_id="connected_id")
    expected_counts = rows_of(brute.groupBy("connected_id").count())
    assert_same_rows(rows_of(prox.contact_counts(persons)), expected_counts)
    assert_same_rows(rows_of(prox.contact_ids(persons)), rows_of(brute.select("person_id").distinct()))
