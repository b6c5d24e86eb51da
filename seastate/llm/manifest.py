"""Merkle manifests: one digest for a dataset, and a proof for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a tree above them.  Every node carries the interval of leaf ranks it covers.
Going down from the root, each level's nodes are joined with the nodes whose
interval contains theirs; what the parent's interval has beyond a node's own
are its siblings, whose digests make up the proof.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.operators.numbering import numbered
from seastate.session import work_dir, write_and_read

FAN = 3  # nodes that share a parent
_PATH = "array<struct<before: string, after: string>>"


def row_digest(columns: list[Column]) -> Column:
    """Lower-case hex SHA-256 of the columns' values, each as its number of
    UTF-8 bytes, a colon and the value, or - if null, so that no two rows read
    alike."""
    value = lambda c: F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string"))
    return F.sha2(F.concat(*(F.coalesce(value(c), F.lit("-")) for c in columns)), 256)


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes (tree, size, lo, hi, digest, members) of each level above the
    leaves (tree, size, lo, hi, digest), all trees at once.  A tree ends with
    the node that covers all its leaves, [0, size)."""
    levels, below = [], leaves
    while True:
        parents = below.where("hi - lo < size").groupBy("tree", "size", F.floor(F.col("lo") / FAN ** (len(levels) + 1)).alias("bucket"))
        members = parents.agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("members"))
        last = F.element_at("members", -1)
        nodes = members.select("tree", "size", F.get("members", F.lit(0))["lo"].alias("lo"), last["hi"].alias("hi"), F.sha2(_digests(F.col("members")), 256).alias("digest"), "members")
        below = write_and_read(nodes, work_dir(leaves.sparkSession, "manifest-level"))
        if below.isEmpty():
            return levels
        levels.append(below)


def _whole(nodes: DataFrame) -> DataFrame:
    """The roots among nodes."""
    return nodes.where("lo = 0 and hi = size")


def _proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """leaves with the columns of above (tree, path, ...) for their tree, the
    path beginning with the siblings at each level."""
    extra = [c for c in above.columns if c not in ("tree", "path")]
    parents = None
    for level, nodes in reversed([*enumerate([leaves, *levels])]):
        own = [c for c in nodes.columns if c != "tree"]
        found = _whole(nodes).join(above, "tree").select("tree", *own, *extra, "path")
        if parents is not None:
            width = FAN ** (level + 1)
            p = parents.select("tree", F.floor(F.col("lo") / width).alias("bucket"), F.col("lo").alias("p_lo"), F.col("hi").alias("p_hi"), F.col("members").alias("p_members"), *extra, "path")
            n = nodes.where("hi - lo < size").withColumn("bucket", F.floor(F.col("lo") / width))
            n = n.join(p, ["tree", "bucket"]).where("p_lo <= lo and hi <= p_hi")
            before = _digests(F.filter("p_members", lambda m: m["hi"] <= F.col("lo")))
            after = _digests(F.filter("p_members", lambda m: m["lo"] >= F.col("hi")))
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            found = found.unionByName(n.select("tree", *own, *extra, F.concat(step, "path").alias("path")))
        parents = found
    return parents


def merkle_manifest(rows: DataFrame, order: str, group: str, digest: str, keep: list[str]) -> DataFrame:
    """Per row: the columns of keep, leaf (its digest), subroot (its group's),
    root (of all rows) and proof, an array of struct<before, after> with the
    joined digests of its siblings at each level, from the leaf up.

    rows has a column with each row's digest (see row_digest).  Leaves are
    ordered by order within group, groups by their UTF-8 bytes, nulls first in
    both; rows of one order value by their digest.  FAN nodes in a row make a
    parent, the last of a level from what is left.  Repeated rows are leaves of
    their own; a single row is its own root, with an empty proof.  No rows, no
    result.  Groups can hold any share of the rows.
    """
    spark = rows.sparkSession
    tree = F.struct(F.col(group).isNotNull().alias("known"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name"))
    kept = F.struct(*keep).alias("kept")
    given = write_and_read(rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), kept), work_dir(spark, "leaves"))
    sizes = given.groupBy("tree").agg(F.count("*").alias("size"))
    cover = [F.col("position").alias("lo"), (F.col("position") + 1).alias("hi")]
    ranked = numbered(given, ["tree"], ["order", "digest"], keep=["tree", "digest", "kept"])
    leaves = write_and_read(ranked.join(sizes, "tree").select("tree", "size", *cover, "digest", "kept"), work_dir(spark, "ranked-leaves"))
    levels = _levels(leaves.drop("kept"))

    subroots = reduce(DataFrame.unionByName, (_whole(n).select(F.col("tree").alias("group"), "digest") for n in [leaves, *levels]))
    subroots = write_and_read(subroots, work_dir(spark, "subroots"))
    top = numbered(subroots, [], ["group"]).select(F.lit(0).alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), *cover, "digest", "group")
    top = write_and_read(top, work_dir(spark, "groups"))
    top_levels = _levels(top.drop("group"))
    root = _whole((top_levels or [top])[-1]).select("digest").first()
    start = spark.range(1).select(F.lit(0).alias("tree"), F.array().cast(_PATH).alias("path"))
    above = _proofs(top, top_levels, start).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")
    above = write_and_read(above, work_dir(spark, "group-proofs"))
    out = _proofs(leaves, levels, above)
    return out.select("kept.*", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"), F.col("path").alias("proof"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that leaf and its siblings' digests lead to; it equals the
    manifest's root only if leaf is the digest that went into it."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings' digests, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
