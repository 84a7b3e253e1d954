"""People far from the origin, and crowds: same results as comparing all rows, at any coordinate."""

from __future__ import annotations

import random

import pytest

from quillgrid.operators import cell_aggregates
from quillgrid.plans import proximity as prox

SCHEMA = "person_id string, x string, y string, name string, age string, email string, handshake string"


def people(spark, rows):
    return spark.createDataFrame([(i, x, y, None, None, None, flag) for i, x, y, flag in rows], SCHEMA)


def close(a, b):
    dx, dy = float(a[1]) - float(b[1]), float(a[2]) - float(b[2])
    return a[0] != b[0] and dx * dx + dy * dy <= 36.0


def check(spark, rows):
    persons = people(spark, rows)
    pairs = [(p[0], c[0]) for p in rows for c in rows if c[3] == "yes" and close(p, c)]
    counts = {}
    for _, c in pairs:
        counts[c] = counts.get(c, 0) + 1
    assert {r.connected_id: r.n_contacts for r in prox.contact_counts(persons).collect()} == counts
    assert {r.person_id for r in prox.contact_ids(persons).collect()} == {p for p, _ in pairs}
    links = {}
    for a in rows:
        links.setdefault(a[0], set()).update(b[0] for b in rows if close(a, b))
    hops, frontier = {}, {r[0] for r in rows if r[3] == "yes"}
    for hop in range(4):
        hops |= {i: hop for i in frontier}
        frontier = {j for i in frontier for j in links[i]} - set(hops)
    assert {r.person_id: r.hops for r in prox.exposure_hops(persons).collect()} == hops
    cluster = {i: i for i in links}
    for i in sorted(links):
        for j in links[i]:
            low, high = sorted((cluster[i], cluster[j]))
            cluster = {k: low if v == high else v for k, v in cluster.items()}
    sizes = {c: list(cluster.values()).count(c) for c in set(cluster.values())}
    expected = {(i, c, sizes[c]) for i, c in cluster.items() if sizes[c] > 1}
    assert {tuple(r) for r in prox.proximity_clusters(persons).collect()} == expected
    return persons, pairs


def test_far_coordinates(spark):
    rows = [("z", "0", "0", "no")]
    for k, base in enumerate(["1e12", "1e15", "1e16", "1e17", "5e17", "-1e17", "1e300", "1e999", "-1e999"]):
        near = repr(float(base) + 4)
        rows += [(f"a{k}", base, "0", "yes"), (f"b{k}", near, "0", "no"), (f"c{k}", near, "4", "no"), (f"d{k}", "3", base, "yes")]
    persons, pairs = check(spark, rows)
    assert sorted((r.person_id, r.connected_id) for r in prox.contact_pairs(persons).collect()) == sorted(pairs)


@pytest.mark.parametrize("digits", [0, 6])
def test_crowd(spark, monkeypatch, digits):
    monkeypatch.setattr(cell_aggregates, "CROWD", 4)
    rng = random.Random(digits)
    rows = [
        (f"p{rng.randrange(280)}", str(round(rng.uniform(0, 14), digits)), str(round(rng.uniform(0, 14), digits)), rng.choice(["yes", "no"]))
        for _ in range(300)
    ]
    check(spark, rows)
