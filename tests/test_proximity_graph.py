"""Exposure hops and proximity clusters against Python BFS / union-find over all close pairs."""

from __future__ import annotations

from collections import defaultdict, deque

from quillgrid.plans import proximity as prox
from quillgrid.sources.tables import read_table

from conftest import duck_query

_LINKS_SQL = r"""
WITH p AS (
  SELECT person_id AS id, TRY_CAST(trim(x, ' ') AS DOUBLE) AS x, TRY_CAST(trim(y, ' ') AS DOUBLE) AS y, handshake
  FROM persons
  WHERE regexp_full_match(trim(x, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(y, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT DISTINCT a.id, b.id FROM p a JOIN p b
  ON a.id <> b.id AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 36.0
"""

_NODES_SQL = _LINKS_SQL.split("SELECT DISTINCT")[0] + "SELECT id, max(coalesce(handshake = 'yes', false)) FROM p GROUP BY id"


def _graph(rows_links, rows_nodes):
    adj = defaultdict(set)
    for a, b in rows_links:
        adj[a].add(b)
        adj[b].add(a)
    nodes = {n for n, _ in rows_nodes}
    sources = {n for n, c in rows_nodes if c}
    return adj, nodes, sources


def _bfs(adj, sources, max_hops):
    dist = {s: 0 for s in sources}
    queue = deque(sources)
    while queue:
        u = queue.popleft()
        if dist[u] == max_hops:
            continue
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def _components(adj, nodes):
    seen, out = set(), {}
    for n in nodes:
        if n in seen:
            continue
        comp, stack = [], [n]
        seen.add(n)
        while stack:
            u = stack.pop()
            comp.append(u)
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        if len(comp) >= 2:
            cid = min(comp)
            for u in comp:
                out[u] = (cid, len(comp))
    return out


def _check(spark, base):
    persons = read_table(spark, base, "persons")
    adj, nodes, sources = _graph(duck_query(_LINKS_SQL, base), duck_query(_NODES_SQL, base))
    hops = {r.person_id: r.hops for r in prox.exposure_hops(persons).collect()}
    assert hops == _bfs(adj, sources, 3)
    clusters = {r.person_id: (r.cluster_id, r.cluster_size) for r in prox.proximity_clusters(persons).collect()}
    assert clusters == _components(adj, nodes)


def test_graph_on_odd_table(spark, odd):
    _check(spark, odd)


def test_graph_on_made_up_crowd(spark, tmp_out):
    # Made-up plane: a crowded spot, a chain leading away from it, and copies.
    rows = [(f"c{i:03d}", str(100 + (i % 7) * 0.4), str(100 + (i // 7) * 0.4), "n", "1", "e", "yes" if i == 3 else "no")
            for i in range(60)]
    rows += [(f"k{i}", str(100 + 5.5 * (i + 1) + 3), "100", "n", "1", "e", "no") for i in range(6)]
    rows += [("c001", "100", "100", "n", "1", "e", "no"), ("solo", "500", "500", "n", "1", "e", "yes")]
    df = spark.createDataFrame(rows, "person_id string, x string, y string, name string, age string, email string, handshake string")
    df.write.parquet(tmp_out + "/persons.parquet")
    _check(spark, tmp_out)


def test_graph_matches_sql(spark, sf01):
    from quillgrid.plans import proximity_sql
    from conftest import assert_same_rows, rows_of
    persons = read_table(spark, sf01, "persons")
    assert_same_rows(rows_of(prox.exposure_hops(persons)), duck_query(proximity_sql.EXPOSURE_HOPS_SQL, sf01))
    assert_same_rows(rows_of(prox.proximity_clusters(persons)), duck_query(proximity_sql.PROXIMITY_CLUSTERS_SQL, sf01))
