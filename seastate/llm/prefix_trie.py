"""The trie of conversation beginnings: what is shared, and what sharing saves.

Every distinct sequence of first turns is a node.  Its identity is a running
combination of 128-bit turn digests that know their places, so conversations of
any length are cut into blocks that are hashed apart and put together.  Totals
of subtrees come from parallel tree contraction.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.llm.tree_contraction import subtree_totals
from seastate.operators.numbering import numbered
from seastate.session import work_dir, write_and_read

BLOCK = 4096  # turns hashed in one go, and the range of ids joined in one string


def _halves(*parts):
    """Two independent 64-bit numbers of the parts."""
    return [F.xxhash64(F.lit(salt), *parts).alias(f"h{salt}") for salt in (0, 1)]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars) for every turn: the node that the
    conversation reaches with it, the one before, and the turn's code points."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    t = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    t = t.withColumns({"digest": said, "chars": F.length("text").cast("long")})
    t = numbered(t, ["conv_id"], ["turn", "role", "text"], keep=["conv_id", "digest", "chars"])
    t = t.select("conv_id", "position", "chars", F.floor(F.col("position") / BLOCK).alias("block"), *_halves("position", "digest"))
    t = write_and_read(t, work_dir(turns.sparkSession, "turns"))

    whole = t.groupBy("conv_id", "block").agg(F.bit_xor("h0").alias("c0"), F.bit_xor("h1").alias("c1"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select("conv_id", "block", *(F.bit_xor(c).over(before).alias(c) for c in ("c0", "c1"))).where("block > 0")
    running = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    t = t.select("*", *(F.bit_xor(h).over(running).alias(f"r{h[1]}") for h in ("h0", "h1"))).join(carried, ["conv_id", "block"], "left")
    here = [F.col(f"r{k}").bitwiseXOR(F.coalesce(f"c{k}", F.lit(0))) for k in (0, 1)]
    last = [x.bitwiseXOR(F.col(f"h{k}")) for k, x in enumerate(here)]
    pair = lambda x: F.struct(x[0].alias("a"), x[1].alias("b"))
    return t.select("conv_id", (F.col("position") + 1).alias("depth"), pair(here).alias("node"), pair(last).alias("parent"), "chars")


def _root():
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def joined_ids_sha256(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of ends (node, conv_id): the SHA-256 of the node's
    ids in ascending order, comma-joined.

    Ids are first joined by ranges of BLOCK, then hashed as a stream, so a node
    at which most conversations end needs no more memory than any other.
    """
    part = ends.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    part = part.select(F.col("node.a").alias("a"), F.col("node.b").alias("b"), "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digests(batches):
        now, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if now == (a, b):
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    done.append((*now, sha.hexdigest()))
                now, sha = (a, b), hashlib.sha256(ids.encode())
            yield from _digest_batch(done)
        yield from _digest_batch([(*now, sha.hexdigest())] if sha else [])

    hashed = part.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(digests, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _digest_batch(rows):
    if rows:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in turns (conv_id,
    turn, role, text; other columns are not read).

    conv_id: the smallest conversation that begins so; depth: its number of
    turns, 0 for the root, with which all begin; parent_conv_id: the conv_id of
    the beginning one turn shorter, null at the root; n_convs: conversations
    that begin so; n_children; n_leaves: beginnings below it (itself included)
    that none continues; saved_tokens: code points that need no second pass if
    every beginning at or below it is worked out once; ends_sha256: digest of
    the ids of conversations that end here.

    Turns are ordered by turn, nulls first, ties by role and text; repeated rows
    are turns of their own.  Null role or text counts as empty; rows without a
    conv_id belong to no conversation.  conversations (conv_id) names all
    conversations, those without a turn too; by default those of turns.  No
    conversations, no rows.
    """
    spark = turns.sparkSession
    steps = write_and_read(turn_prefixes(turns), work_dir(spark, "prefixes"))
    everyone = (turns if conversations is None else conversations).where("conv_id is not null").select("conv_id").distinct()
    everyone = write_and_read(everyone, work_dir(spark, "conversations"))

    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"))
    top = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = top.select(_root().alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = nodes.unionByName(top)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = write_and_read(nodes, work_dir(spark, "trie"))

    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = subtree_totals(own, ["n_leaves", "saved_tokens"])
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = everyone.join(last, "conv_id", "left").select(F.coalesce("node", _root()).alias("node"), "conv_id")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(totals, "node").join(joined_ids_sha256(ends), "node", "left").join(above, "parent", "left")
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
