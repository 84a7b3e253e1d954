"""Proximity analyses: who is within a given distance of an app user.

People are the usable persons rows (any flag); connected people are the
usable rows whose flag is exactly ``yes``.  A person and a connected person are
*close* when their id texts differ and their squared distance is at most
``radius^2`` in double arithmetic (boundary included).  Pairs are directed and
every input row counts separately, so repeated rows repeat pairs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.functions.columns import plain_decimal_to_double
from quillgrid.operators.cell_aggregates import clique_width, count_close, ids_with_close_partner
from quillgrid.operators.distance_join import DEFAULT_SALT_ROWS, cell_index, distance_join, squared_distance_within
from quillgrid.operators.graph import connected_components
from quillgrid.operators.materialize import materialize
from quillgrid.operators.nearest import nearest_other
from quillgrid.session import scratch_path
from quillgrid.sources import persons as P
from quillgrid.sources.tables import read_table

DEFAULT_RADIUS = 6.0

PAIR_COLUMNS = [
    "person_id", "person_x", "person_y", "person_name", "person_age", "person_email",
    "connected_id", "connected_x", "connected_y", "connected_name", "connected_age", "connected_email",
]


def _prefixed(people: DataFrame, prefix: str) -> DataFrame:
    return people.select(*[F.col(c).alias(f"{prefix}_{c}") for c in P.PEOPLE_FILE_COLUMNS])


def people_sides(persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(people, connected) views with ``person_*`` and ``connected_*`` column names."""
    person_side = _prefixed(P.people_view(persons), "person")
    # The flag test is a plain equality on the raw column, so it reaches the scan.
    connected_side = _prefixed(P.people_view(persons.where(F.col("handshake") == F.lit("yes"))), "connected")
    return person_side, connected_side


def close_pairs(
    person_side: DataFrame,
    connected_side: DataFrame,
    radius: float = DEFAULT_RADIUS,
    how: str = "inner",
    salt_rows: int | None = DEFAULT_SALT_ROWS,
) -> DataFrame:
    return distance_join(
        person_side,
        connected_side,
        radius,
        left_x="person_x",
        left_y="person_y",
        right_x="connected_x",
        right_y="connected_y",
        left_id="person_id",
        right_id="connected_id",
        how=how,
        salt_rows=salt_rows,
    )


def contact_pairs(persons: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Every (person row, connected row) pair within ``radius``, with both records."""
    person_side, connected_side = people_sides(persons)
    return close_pairs(person_side, connected_side, radius).select(*PAIR_COLUMNS)


def _points(persons: DataFrame, connected_only: bool, prefix: str) -> DataFrame:
    src = persons.where(F.col("handshake") == F.lit("yes")) if connected_only else persons
    view = P.people_view(src)
    return view.select(F.col("id").alias(f"{prefix}id"), F.col("x").alias(f"{prefix}x"), F.col("y").alias(f"{prefix}y"))


def contact_ids(persons: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Distinct ids of people within ``radius`` of some other connected person.

    Computed without listing pairs: against each nearby cell of connected
    people, a person is matched outright when the whole cell is within reach
    (and holds another id), and tested point by point only for partly
    covered cells.
    """
    found = ids_with_close_partner(_points(persons, False, "q"), _points(persons, True, ""), radius)
    return found.select(F.col("qid").alias("person_id"))


def contact_counts(persons: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """For each connected id, the number of close people rows, summed over its rows.

    Counts come from cell totals where a whole cell of people is within
    reach, and from point tests only for partly covered cells, so a crowded
    spot is never expanded into its pairs.
    """
    counts = count_close(_points(persons, False, ""), _points(persons, True, "q"), radius)
    return counts.select(F.col("qid").alias("connected_id"), F.col("n").alias("n_contacts"))


def nearest_connected(persons: DataFrame) -> DataFrame:
    """For each person id the nearest other app user, however far away: ``person_id, connected_id, distance``.

    Large distances show where the app is missing.
    """
    found = nearest_other(_points(persons, False, ""), _points(persons, True, ""))
    return found.select(F.col("id").alias("person_id"), F.col("other_id").alias("connected_id"), "distance")


def contact_count_distribution(counts: DataFrame) -> DataFrame:
    """How many connected ids have each number of contacts."""
    return counts.groupBy("n_contacts").agg(F.count(F.lit(1)).alias("n_connected"))


def approx_contact_ids_count(persons: DataFrame, radius: float = DEFAULT_RADIUS, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the number of distinct contact ids (one row).

    Matched ids feed a mergeable sketch (relative standard error about 0.4%
    with 2^16 buckets) directly, so no distinct step or id list is shuffled.
    """
    found = ids_with_close_partner(_points(persons, False, "q"), _points(persons, True, ""), radius, distinct=False)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("qid", lg_config_k))
    return found.agg(estimate.cast("double").alias("approx_contact_ids"))


def scan_persons(persons: DataFrame) -> DataFrame:
    """Typed rows of the usable persons (doubles, int age, connected flag)."""
    return P.typed_persons(persons)


def connected_people(persons: DataFrame) -> DataFrame:
    """Usable rows whose flag is exactly 'yes': id, x, y (doubles), name, age, email as text."""
    return P.connected_people(persons)


def flag_sample(persons: DataFrame, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Replace the flag with 'yes' at probability ``rate``, decided by (seed, person_id).

    The decision is a hash of the seed and the id mapped to [0, 1), so rows
    sharing an id get the same flag and reruns give the same rows.
    """
    fraction = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("person_id")), F.lit(2**53)) / F.lit(float(2**53))
    flag = F.when(fraction < F.lit(float(rate)), F.lit("yes")).otherwise(F.lit("no"))
    return persons.select(
        "person_id", "x", "y", "name", "age", "email", flag.alias("handshake")
    )


# ------------------------------------------------------------------ file jobs

def _line(cols: list[str]) -> F.Column:
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def export_people_files(persons: DataFrame, output_dir: str) -> DataFrame:
    """Write people, connected and flagged files as headerless comma-separated text.

    Usable rows only, fields as given; a null field is written empty.  Rows
    with a comma or a line break inside a field cannot be written in this
    layout and go to a ``quarantine`` folder instead.  Returns (file, n_rows)
    counted from the written files, 0 for a file without lines.
    """
    spark = persons.sparkSession
    usable = persons.where(P.usable_condition()).select(
        F.col("person_id").alias("id"), "x", "y", "name", "age", "email", "handshake"
    )
    unfit = F.lit(False)
    for c in P.FLAGGED_FILE_COLUMNS:
        unfit = unfit | F.coalesce(F.col(c).rlike(r"[,\r\n]"), F.lit(False))
    clean = usable.where(~unfit)
    usable.where(unfit).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))

    clean.select(_line(P.PEOPLE_FILE_COLUMNS).alias("value")).write.mode("overwrite").text(
        os.path.join(output_dir, "people"))
    clean.where(F.col("handshake") == F.lit("yes")).select(_line(P.PEOPLE_FILE_COLUMNS).alias("value")) \
        .write.mode("overwrite").text(os.path.join(output_dir, "connected"))
    clean.select(_line(P.FLAGGED_FILE_COLUMNS).alias("value")).write.mode("overwrite").text(
        os.path.join(output_dir, "flagged"))

    counts = [
        spark.read.text(os.path.join(output_dir, name)).agg(F.lit(name).alias("file"), F.count(F.lit(1)).alias("n_rows"))
        for name in ("people", "connected", "flagged")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def flag_sample_job(spark: SparkSession, input_dir: str, output_dir: str, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """Write the flagged table and its connected subset; return the flagged rows."""
    flagged = flag_sample(read_table(spark, input_dir, "persons"), rate, seed)
    flagged.write.mode("overwrite").parquet(os.path.join(output_dir, "flagged"))
    written = spark.read.parquet(os.path.join(output_dir, "flagged"))
    written.where(F.col("handshake") == "yes").write.mode("overwrite").parquet(os.path.join(output_dir, "connected"))
    return written


def scan_persons_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write typed usable rows and quarantine the rest with their raw fields."""
    persons = read_table(spark, input_dir, "persons")
    P.quarantined_persons(persons).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    P.typed_persons(persons).write.mode("overwrite").parquet(os.path.join(output_dir, "persons_typed"))
    return spark.read.parquet(os.path.join(output_dir, "persons_typed"))


def proximity_job(spark: SparkSession, input_dir: str, output_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Whole proximity job: validate, write pairs, contact ids and contact counts.

    Unusable rows go to ``quarantine``.  Pairs come from the grid join; ids
    and counts come from the cell aggregates, whose work stays linear even
    where the pair list itself is large.  Returns the contact counts read
    back from their output.
    """
    persons = read_table(spark, input_dir, "persons")
    P.quarantined_persons(persons).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    contact_pairs(persons, radius).write.mode("overwrite").parquet(os.path.join(output_dir, "contact_pairs"))
    contact_ids(persons, radius).write.mode("overwrite").parquet(os.path.join(output_dir, "contact_ids"))
    contact_counts(persons, radius).write.mode("overwrite").parquet(os.path.join(output_dir, "contact_counts"))
    return spark.read.parquet(os.path.join(output_dir, "contact_counts"))


def _points_of(side: DataFrame, side_name: str, prefix: str) -> DataFrame:
    return side.select(*[F.col(f"{side_name}_{c}").alias(f"{prefix}{c}") for c in ("id", "x", "y")])


def _people_lines(spark: SparkSession, path: str, columns: list[str], quarantine: str) -> DataFrame:
    """Lines of a headerless people file with doubles ``x, y``; other lines are written to ``quarantine``.

    The fields are written to the shared folder, as each output reads them several times.
    """
    lines = spark.read.text(path).withColumn("fields", F.split("value", ",", -1))
    fields = [F.get("fields", F.lit(i)) for i in range(len(columns))]
    named = lines.select("value", (F.size("fields") == len(columns)).alias("whole"), *[f.alias(c) for f, c in zip(fields, columns, strict=True)])
    usable = F.col("whole") & P.usable_condition()
    named.where(~usable).select("value").write.mode("overwrite").text(quarantine)
    typed = named.where(usable).select(*columns).withColumns({c: plain_decimal_to_double(c) for c in ("x", "y")})
    return materialize(typed, "people_lines")


def people_files_job(
    spark: SparkSession, people_path: str, connected_path: str | None, output_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """The proximity job on headerless people files: write close pairs, contact ids and contact counts.

    Without a ``connected_path``, ``people_path`` holds flagged lines, and those
    whose seventh field is exactly ``yes`` are the connected people.  Lines with
    a wrong number of fields or unusable coordinates go to ``quarantine``.
    Returns the contact counts read back from their output.
    """
    quarantine = os.path.join(output_dir, "quarantine")
    if connected_path is None:
        people = _people_lines(spark, people_path, P.FLAGGED_FILE_COLUMNS, os.path.join(quarantine, "people"))
        connected = people.where(F.col("handshake") == "yes")
    else:
        people = _people_lines(spark, people_path, P.PEOPLE_FILE_COLUMNS, os.path.join(quarantine, "people"))
        connected = _people_lines(spark, connected_path, P.PEOPLE_FILE_COLUMNS, os.path.join(quarantine, "connected"))
    person_side, connected_side = _prefixed(people, "person"), _prefixed(connected, "connected")
    close_pairs(person_side, connected_side, radius).select(*PAIR_COLUMNS).write.mode("overwrite").parquet(os.path.join(output_dir, "contact_pairs"))
    ids = ids_with_close_partner(_points_of(person_side, "person", "q"), _points_of(connected_side, "connected", ""), radius)
    ids.select(F.col("qid").alias("person_id")).write.mode("overwrite").parquet(os.path.join(output_dir, "contact_ids"))
    counts = count_close(_points_of(person_side, "person", ""), _points_of(connected_side, "connected", "q"), radius)
    counts.select(F.col("qid").alias("connected_id"), F.col("n").alias("n_contacts")).write.mode("overwrite").parquet(os.path.join(output_dir, "contact_counts"))
    return spark.read.parquet(os.path.join(output_dir, "contact_counts"))


# ----------------------------------------------------- entry points on tables

def _persons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "persons")


def contact_pairs_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_pairs(_persons(spark, base_dir))


def contact_pairs_radius_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close pairs for a distance of 10."""
    return contact_pairs(_persons(spark, base_dir), radius=10.0)


def contact_ids_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_ids(_persons(spark, base_dir))


def contact_counts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_counts(_persons(spark, base_dir))


def contact_count_distribution_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_count_distribution(contact_counts(_persons(spark, base_dir)))


def approx_contact_ids_count_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_contact_ids_count(_persons(spark, base_dir))


def scan_persons_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_persons(_persons(spark, base_dir))


def connected_people_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return connected_people(_persons(spark, base_dir))


def flag_sample_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_sample_job(spark, base_dir, scratch_path(spark, "flag_sample"))


def export_people_files_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_people_files(_persons(spark, base_dir), scratch_path(spark, "people_files"))


def proximity_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return proximity_job(spark, base_dir, scratch_path(spark, "proximity_job"))


# ------------------------------------------------------------ proximity graph
#
# Nodes are the distinct ids with a usable row; two ids are linked when a
# usable row of one is close to a usable row of the other.

def exposure_hops(persons: DataFrame, max_hops: int = 3, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """``person_id, hops``: fewest links from any connected id, for ids within ``max_hops``.

    Breadth-first search, one round per hop: of the people not reached yet,
    those with a close partner among the ids reached last come next.  No link
    is ever listed, and each round's ids are written to the shared folder.
    """
    people = P.people_view(persons)
    points = materialize(people.select("id", "x", "y").distinct(), "hops_points")
    frontier = materialize(people.where(F.col("connected")).select("id").distinct(), "hops_0")
    reached = frontier.withColumn("hops", F.lit(0))
    for hop in range(1, int(max_hops) + 1):
        left = points.join(reached, "id", "left_anti").select(F.col("id").alias("qid"), F.col("x").alias("qx"), F.col("y").alias("qy"))
        found = ids_with_close_partner(left, points.join(frontier, "id", "left_semi"), radius)
        frontier = materialize(found.select(F.col("qid").alias("id")), f"hops_{hop}")
        reached = reached.unionByName(frontier.withColumn("hops", F.lit(hop)))
    return reached.select(F.col("id").alias("person_id"), F.col("hops").cast("int").alias("hops"))


def _clique_points(persons: DataFrame, radius: float) -> DataFrame:
    """Distinct ``id, x, y`` with ``cx, cy, cell``: a cell's points are all close to each other.

    So far from the origin that cell indexes are no longer exact, every point is
    a cell of its own, without an index.
    """
    width = clique_width(radius)
    people = P.people_view(persons).select("id", "x", "y").distinct()
    exact = F.greatest(F.abs("x"), F.abs("y")) < F.lit(width * 2.0**49)
    cx, cy = (F.when(exact, cell_index(F.col(axis), width)) for axis in ("x", "y"))
    name = F.when(exact, F.concat_ws(":", cx, cy)).otherwise(F.concat_ws(" ", "x", "y"))
    return people.select("id", "x", "y", cx.alias("cx"), cy.alias("cy"), name.alias("cell"))


def _cell_links(points: DataFrame, radius: float) -> DataFrame:
    """``src, dst``: cells of which some point of one is close to some point of the other.

    The bounding boxes of two cells near each other often decide.  Where they
    don't, only points within reach of the other cell's box are tested, and each
    place once, however many people are there.
    """
    places = points.select("x", "y", "cx", "cy", "cell").distinct()
    boxes = places.where("cx is not null").groupBy("cx", "cy", "cell").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    a, b = (boxes.select(*[F.col(c).alias(f"{side}_{c}") for c in boxes.columns]) for side in "ab")
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)])
    around = a.select("*", F.inline(steps)).withColumns({"b_cx": F.col("a_cx") + F.col("dx"), "b_cy": F.col("a_cy") + F.col("dy")})
    pairs = around.join(b, ["b_cx", "b_cy"])
    r2 = F.lit(float(radius) * float(radius))

    def apart(x0: str, x1: str, y0: str, y1: str, other: str) -> F.Column:
        dx = F.greatest(F.col(f"{other}_x0") - F.col(x1), F.col(x0) - F.col(f"{other}_x1"), F.lit(0.0))
        dy = F.greatest(F.col(f"{other}_y0") - F.col(y1), F.col(y0) - F.col(f"{other}_y1"), F.lit(0.0))
        return dx * dx + dy * dy

    far_x = F.greatest(F.col("b_x1") - F.col("a_x0"), F.col("a_x1") - F.col("b_x0"))
    far_y = F.greatest(F.col("b_y1") - F.col("a_y0"), F.col("a_y1") - F.col("b_y0"))
    pairs = pairs.where(apart("a_x0", "a_x1", "a_y0", "a_y1", "b") <= r2).withColumn("full", far_x * far_x + far_y * far_y <= r2)
    partial = pairs.where(~F.col("full"))
    for side, other in ("ab", "ba"):
        own = places.select(F.col("cell").alias(f"{side}_cell"), F.col("x").alias(f"{side}x"), F.col("y").alias(f"{side}y"))
        partial = partial.join(own, f"{side}_cell").where(apart(f"{side}x", f"{side}x", f"{side}y", f"{side}y", other) <= r2)
    close = squared_distance_within(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), radius)
    links = pairs.where("full").select("a_cell", "b_cell").unionByName(partial.where(close).select("a_cell", "b_cell").distinct())

    far = places.where("cx is null").select(F.col("cell").alias("a_cell"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    if not far.isEmpty():
        others = places.select(F.col("cell").alias("b_cell"), F.col("x").alias("bx"), F.col("y").alias("by"))
        found = distance_join(others, far, radius, left_x="bx", left_y="by", right_x="ax", right_y="ay", left_id="b_cell", right_id="a_cell")
        links = links.unionByName(found.select("a_cell", "b_cell"))
    return links.select(F.col("a_cell").alias("src"), F.col("b_cell").alias("dst"))


def proximity_clusters(persons: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """``person_id, cluster_id, cluster_size`` for ids in clusters of two or more.

    Components are formed of cells, not people: all people of a cell belong
    together, and cells are linked by close points or by an id that has rows in
    both.  The cluster id is the smallest member id in code point order.
    """
    points = materialize(_clique_points(persons, radius), "cluster_points")
    members = materialize(points.select("id", "cell").distinct(), "cluster_members")
    homes = members.groupBy("id").agg(F.min("cell").alias("src"), F.max("cell").alias("last")).where("src < last").drop("last")
    bridges = members.join(homes, "id").where("cell > src").select("src", F.col("cell").alias("dst"))
    components = connected_components(_cell_links(points, radius).unionByName(bridges))
    ids = members.join(components.withColumnRenamed("node", "cell"), "cell", "left").select(
        "id", F.coalesce("component", "cell").alias("component")).distinct()
    clusters = ids.groupBy("component").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return ids.join(clusters.where(F.col("cluster_size") >= 2), "component").select(
        F.col("id").alias("person_id"), "cluster_id", "cluster_size")


def exposure_hops_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return exposure_hops(_persons(spark, base_dir))


def proximity_clusters_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return proximity_clusters(_persons(spark, base_dir))


def nearest_connected_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_connected(read_table(spark, base_dir, "persons"))
