"""Connected components of very large graphs, as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.session import work_dir, write_and_read


def _nearest(edges: DataFrame) -> DataFrame:
    """For every node a, m: the smallest of a and its neighbours b."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b), root being the smallest
    node that can be reached.

    Distributed union-find by alternating stars: neighbours larger than a node
    move to its smallest neighbour, then the smaller ones do, until every edge
    ends in a root.  Each step moves as many rows as there are edges, counts
    per node are combined before the shuffle, and every step is stored, so a
    lost executor costs one step.  Null ends are ignored; no edges, no rows.
    """
    spark = edges.sparkSession
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = write_and_read(now, work_dir(spark, "edges"))
    before, after = None, state(now)
    while after != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        nearest = _nearest(large)
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(nearest.toDF("a", "b"))
        now = write_and_read(small.where("a <> b").distinct(), work_dir(spark, "edges"))
        before, after = after, state(now)
    roots = now.select("b").distinct()
    return now.toDF("node", "root").unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
