"""Subtree totals of very large trees, by parallel tree contraction.

Rounds alternate two steps.  Rake: every leaf hands its total to its parent and
goes.  Compress: in chains of nodes with one child each, nodes that do not touch
each other are taken out, and their child moves up to their parent.  So a tree
of n nodes is gone after about log n rounds, be it a star, a chain or a comb.
Then the rounds are run backward: a node that was taken out gets its total from
the child it stood above.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.session import work_dir, write_and_read


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, *values): each value summed over the node and all below it.

    tree has the columns node (unique, not null), parent (null at a root) and
    the numbers to sum, as longs without nulls.  There may be several roots; a
    parent that is no node counts as none.  No nodes, no rows.  Every step is
    stored, so a lost executor costs one step.
    """
    spark = tree.sparkSession
    store = lambda df, name: write_and_read(df, work_dir(spark, f"contraction-{name}"))
    carried = [f"carried_{v}" for v in values]
    columns = ["node", "parent", "children", *values, *carried]

    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    zeros = (F.lit(0).cast("long").alias(c) for c in carried)
    start = tree.join(children, "node", "left").select("node", "parent", F.coalesce("children", F.lit(0)).alias("children"), *values, *zeros)
    left = store(start, "nodes")
    raked, spliced = [], []
    while not left.isEmpty():
        leaves = left.where("children = 0")
        raked.append(leaves.select("node", *values))
        left = store(_without_leaves(left, leaves, values, carried).select(*columns), "raked")
        out = store(_removable(left, values, carried, len(raked)), "chains")
        spliced.append(out)
        if not out.isEmpty():
            left = store(_without_removed(left, out, values, carried).select(*columns), "nodes")

    totals = None
    for leaves, out in zip(reversed(raked), reversed(spliced)):
        if totals is not None and not out.isEmpty():
            below = totals.withColumnRenamed("node", "child")
            found = out.alias("o").join(below.alias("b"), "child")
            sums = (F.expr(f"o.{v} + o.below_{v} + b.{v}").alias(v) for v in values)
            totals = totals.unionByName(store(found.select("o.node", *sums), "totals"))
        totals = leaves if totals is None else totals.unionByName(leaves)
    return tree.select("node", *values).limit(0) if totals is None else totals


def _without_leaves(left, leaves, values, carried):
    """Inner nodes, with what their leaves hand up."""
    given = (F.sum(F.col(v) + F.col(c)).alias(f"given_{v}") for v, c in zip(values, carried))
    up = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("gone"), *given)
    inner = left.where("children > 0").join(up, "node", "left").withColumn("children", F.col("children") - F.coalesce("gone", F.lit(0)))
    return reduce(lambda df, v: df.withColumn(v, F.col(v) + F.coalesce(f"given_{v}", F.lit(0))), values, inner)


def _removable(left, values, carried, number):
    """Nodes with one child to take out at once: those that drew heads and
    whose child did not, so that no two of them touch.  below_*: what the child
    carries up to them."""
    heads = lambda node: F.pmod(F.xxhash64(F.lit(number), node), F.lit(2)) == 1
    chosen = (F.col("children") == 1) & heads(F.col("node"))
    only = F.struct(F.col("node").alias("child"), chosen.alias("chosen"), *(F.col(c).alias(f"below_{v}") for v, c in zip(values, carried)))
    child = left.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.first(only).alias("only"))
    return left.where(chosen).join(child, "node").where("not only.chosen").select(*left.columns, "only.*").drop("chosen")


def _without_removed(left, out, values, carried):
    """The rest, each child of a removed node moved up to that node's parent,
    to which it also carries the removed node's sums."""
    adds = [(F.col(v) + F.col(c)).alias(f"more_{v}") for v, c in zip(values, carried)]
    nothing = [F.lit(0).cast("long").alias(f"more_{v}") for v in values]
    moved = out.select(F.col("child").alias("node"), F.lit(False).alias("gone"), F.col("parent").alias("above"), *adds)
    gone = out.select("node", F.lit(True).alias("gone"), F.col("parent").alias("above"), *nothing)
    rest = left.join(moved.unionByName(gone), "node", "left").where("gone is null or not gone")
    rest = rest.withColumn("parent", F.when(F.col("gone").isNull(), F.col("parent")).otherwise(F.col("above")))
    return reduce(lambda df, p: df.withColumn(p[1], F.col(p[1]) + F.coalesce(f"more_{p[0]}", F.lit(0))), zip(values, carried), rest)
