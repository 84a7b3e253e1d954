"""Expected-result SQL (DuckDB dialect) for the proximity analyses.

Each statement reads the ``persons`` table as a view and states the result
as a plain theta join -- no grid -- so it checks the grid join independently.
"""

_PEOPLE = r"""
WITH people AS (
  SELECT person_id AS id,
         TRY_CAST(trim(x, ' ') AS DOUBLE) AS x,
         TRY_CAST(trim(y, ' ') AS DOUBLE) AS y,
         name, age, email, handshake
  FROM persons
  WHERE regexp_full_match(trim(x, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(y, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
connected AS (SELECT * FROM people WHERE handshake = 'yes'),
pairs AS (
  SELECT p.id AS person_id, p.x AS person_x, p.y AS person_y, p.name AS person_name,
         p.age AS person_age, p.email AS person_email,
         c.id AS connected_id, c.x AS connected_x, c.y AS connected_y, c.name AS connected_name,
         c.age AS connected_age, c.email AS connected_email
  FROM people p JOIN connected c
    ON p.id <> c.id
   AND (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) <= 36.0
)
"""

CONTACT_PAIRS_SQL = _PEOPLE + "SELECT * FROM pairs"

#: Pairs for a distance of 10 instead of 6.
CONTACT_PAIRS_RADIUS_SQL = CONTACT_PAIRS_SQL.replace("<= 36.0", "<= 100.0")

CONTACT_IDS_SQL = _PEOPLE + "SELECT DISTINCT person_id FROM pairs"

CONTACT_COUNTS_SQL = _PEOPLE + (
    "SELECT connected_id, CAST(count(*) AS BIGINT) AS n_contacts FROM pairs GROUP BY connected_id"
)

CONTACT_COUNT_DISTRIBUTION_SQL = _PEOPLE + """
SELECT n_contacts, CAST(count(*) AS BIGINT) AS n_connected
FROM (SELECT connected_id, CAST(count(*) AS BIGINT) AS n_contacts FROM pairs GROUP BY connected_id)
GROUP BY n_contacts
"""

CONNECTED_PEOPLE_SQL = _PEOPLE + "SELECT id, x, y, name, age, email FROM connected"

SCAN_PERSONS_SQL = _PEOPLE + r"""
SELECT id AS person_id, x, y, name,
       CASE WHEN regexp_full_match(trim(age, ' '), '[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER) END AS age,
       email, handshake, coalesce(handshake = 'yes', false) AS connected
FROM people
"""

_LINKS = r"""
WITH pts AS (
  SELECT person_id AS id, TRY_CAST(trim(x, ' ') AS DOUBLE) AS x, TRY_CAST(trim(y, ' ') AS DOUBLE) AS y, handshake
  FROM persons
  WHERE regexp_full_match(trim(x, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(y, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
links AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM pts a JOIN pts b
    ON a.id <> b.id AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 36.0
),
nodes AS (SELECT DISTINCT id FROM pts)
"""

EXPOSURE_HOPS_SQL = _LINKS + """,
h0 AS (SELECT DISTINCT id FROM pts WHERE handshake = 'yes'),
h1 AS (SELECT DISTINCT l.dst AS id FROM h0 JOIN links l ON l.src = h0.id WHERE l.dst NOT IN (SELECT id FROM h0)),
h2 AS (SELECT DISTINCT l.dst AS id FROM h1 JOIN links l ON l.src = h1.id
       WHERE l.dst NOT IN (SELECT id FROM h0) AND l.dst NOT IN (SELECT id FROM h1)),
h3 AS (SELECT DISTINCT l.dst AS id FROM h2 JOIN links l ON l.src = h2.id
       WHERE l.dst NOT IN (SELECT id FROM h0) AND l.dst NOT IN (SELECT id FROM h1) AND l.dst NOT IN (SELECT id FROM h2))
SELECT id AS person_id, 0 AS hops FROM h0
UNION ALL SELECT id, 1 FROM h1
UNION ALL SELECT id, 2 FROM h2
UNION ALL SELECT id, 3 FROM h3
"""

PROXIMITY_CLUSTERS_SQL = _LINKS + """,
reach AS (
  WITH RECURSIVE r(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT r.id, l.dst FROM r JOIN links l ON l.src = r.other
  )
  SELECT * FROM r
),
labelled AS (SELECT id, min(other) AS cluster_id FROM reach GROUP BY id),
sized AS (SELECT cluster_id, count(*) AS cluster_size FROM labelled GROUP BY cluster_id)
SELECT l.id AS person_id, l.cluster_id, CAST(s.cluster_size AS BIGINT) AS cluster_size
FROM labelled l JOIN sized s USING (cluster_id) WHERE s.cluster_size >= 2
"""

NEAREST_CONNECTED_SQL = _PEOPLE + """
, places AS (SELECT DISTINCT id, x, y FROM people),
users AS (SELECT DISTINCT id, x, y FROM connected),
gaps AS (
  SELECT p.id AS person_id, c.id AS connected_id,
         (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS d2
  FROM places p JOIN users c ON p.id <> c.id
),
nearest AS (SELECT person_id, min(d2) AS d2 FROM gaps GROUP BY person_id)
SELECT person_id, min(connected_id) AS connected_id, sqrt(d2) AS distance
FROM gaps JOIN nearest USING (person_id, d2) GROUP BY person_id, d2
"""
