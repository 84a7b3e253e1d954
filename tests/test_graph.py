import random

from pyspark.sql import functions as F

from quillgrid.operators.graph import connected_components


def test_components_of_chains_stars_and_loose_edges(spark):
    rng = random.Random(1)
    nodes = list(range(400))
    rng.shuffle(nodes)
    edges = list(zip(nodes[:99], nodes[1:100])) + [(nodes[100], v) for v in nodes[101:300]] + [(nodes[300], nodes[301]), (nodes[302], nodes[302])]
    edges += edges[:5] + [(b, a) for a, b in edges[5:9]]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    expected = {v: min(part) for part in (nodes[:100], nodes[100:300], nodes[300:302]) for v in part}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_edges_that_turn_round_when_read_again(spark):
    """An edge may come out in either direction each time that its source is run."""
    turned = F.rand() < 0.5
    edges = spark.range(300).select(
        F.when(turned, F.col("id")).otherwise(F.col("id") + 1000).alias("src"), F.lit(None).cast("long").alias("dst"))
    edges = edges.withColumn("dst", F.when(F.col("src") < 1000, F.col("src") + 1000).otherwise(F.col("src") - 1000))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {v: v % 1000 for v in [*range(300), *range(1000, 1300)]}
