"""Shards of near equal bytes that keep like documents together.

A k-d tree over the documents' metadata: a node with several shards to fill
is split along its widest dimension, at the weighted median of the documents'
sizes, until every leaf is one shard.  Medians come from histograms: one over
the upper digits of the position along the dimension, one over the lower
digits inside the bin where the median lies.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.session import work_dir, write_and_read

DIGIT_BITS = 14  # of a position; as many again order documents at one position
ROW_BYTES = 8  # what a row takes besides its text


def positions(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """A place from 0 to 2^DIGIT_BITS - 1 along each dimension, nulls first.

    Numbers keep their order, scaled to the column's range; other values go by
    their hash, so equal ones stay together.
    """
    numeric = [c for c in dimensions if docs.schema[c].dataType.typeName() in ("byte", "short", "integer", "long", "float", "double", "decimal")]
    value = {c: F.nanvl(docs[c].cast("double"), F.lit(None)) for c in numeric}
    ends = docs.select(*(f(value[c]).alias(f"{f.__name__}_{c}") for c in numeric for f in (F.min, F.max))).first() if numeric else {}
    out = []
    for c in dimensions:
        if c in numeric:
            low, high = ends[f"min_{c}"], ends[f"max_{c}"]
            share = (value[c] - F.lit(low)) / F.lit(float(high - low)) if low is not None and high > low else F.lit(0.0)
            place = F.floor(share * ((1 << DIGIT_BITS) - 1))
        else:
            place = F.when(docs[c].isNotNull(), F.pmod(F.xxhash64(docs[c].cast("string")), F.lit(1 << DIGIT_BITS)))
        out.append(F.coalesce(place, F.lit(0)).cast("int"))
    return out


def _of_node(values: dict[int, int]) -> Column:
    """The value listed for a row's node; null for other nodes."""
    return F.element_at(F.create_map(*(F.lit(x).cast("long") for kv in values.items() for x in kv)), F.col("node"))


def _crossing(rows: DataFrame, digit: Column, targets: dict[int, float]) -> dict:
    """Per node, the bin of `digit` in which the running size passes the
    node's target, with the size before it and its own."""
    bins = rows.groupBy("node", digit.alias("digit")).agg(F.sum("size").alias("own"))
    upto = Window.partitionBy("node").orderBy("digit")
    bins = bins.withColumn("upto", F.sum("own").over(upto))
    found = bins.where(F.col("upto") >= _of_node(targets)).groupBy("node").agg(F.min(F.struct("digit", "upto", "own")).alias("at"))
    return {r.node: r["at"] for r in found.collect()}


def split_nodes(rows: DataFrame, open_: dict[int, int], n_dimensions: int) -> Column:
    """The node of every row after all open nodes (first shard -> number of
    shards) are split in two."""
    places = [f"p{k}" for k in range(n_dimensions)]
    inside = rows.where(F.col("node").isin(*open_))
    spread = [(F.max(p) - F.min(p)).alias(p) for p in places]
    stats = {r.node: r for r in inside.groupBy("node").agg(F.sum("size").alias("size"), *spread).collect()}
    if not stats:
        return F.col("node")
    widest = {n: max(range(n_dimensions), key=lambda k, r=r: r[places[k]]) for n, r in stats.items()}
    # ceil, so that a node whose rows are all alike still gives its left side some.
    targets = {n: ceil(r["size"] * (open_[n] // 2) / open_[n]) for n, r in stats.items()}
    upper = F.element_at(F.array(*places), (_of_node(widest) + 1).cast("int")).cast("long")
    placed = inside.where(F.col("node").isin(*stats)).withColumn("upper", upper)
    high = _crossing(placed, F.col("upper"), targets)
    rest = {n: targets[n] - (x["upto"] - x["own"]) for n, x in high.items()}
    low = _crossing(placed.where(F.col("upper") == _of_node({n: x["digit"] for n, x in high.items()})), F.col("tie"), rest)
    last = {}
    for n, x in low.items():  # the last bin goes left if that comes nearer the target
        goes_left = x["upto"] - rest[n] <= rest[n] - (x["upto"] - x["own"])
        last[n] = (high[n]["digit"] << DIGIT_BITS) + x["digit"] - (not goes_left)
    place = F.shiftleft(upper, DIGIT_BITS) + F.col("tie")
    right = F.coalesce(place > _of_node(last), F.lit(False)) if last else F.lit(False)
    return F.when(right, F.col("node") + _of_node({n: k // 2 for n, k in open_.items()})).otherwise(F.col("node"))


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id_col, size (UTF-8 bytes of the text and ROW_BYTES),
    text_crc32, shard (0 to shards - 1) and slot (0, 1, ... in the shard).

    Give the number of shards, or target_bytes for as many as keep them near
    that size.  Shards differ by about one document's size.  A null text has
    no bytes; repeated rows are placed each; an empty table gives no rows, and
    fewer rows than shards leave some shards empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(docs[text_col], F.lit(""))
    places = [p.alias(f"p{k}") for k, p in enumerate(positions(docs, dimensions))]
    size = F.octet_length(text).cast("long") + ROW_BYTES
    rows = docs.select(docs[id_col].alias("id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *places, F.monotonically_increasing_id().alias("row"))
    tie = F.pmod(F.xxhash64("id", "text_crc32", "row"), F.lit(1 << DIGIT_BITS))
    rows = write_and_read(rows.withColumn("tie", tie), work_dir(spark, "shard-rows"))
    if shards is None:
        shards = max(1, ceil((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    rows = rows.withColumn("node", F.lit(0).cast("long"))
    nodes = {0: shards}
    while open_ := {n: k for n, k in nodes.items() if k > 1}:
        rows = rows.withColumn("node", split_nodes(rows, open_, len(dimensions)))
        rows = write_and_read(rows, work_dir(spark, "shard-rows"))
        for n, k in open_.items():
            nodes |= {n: k // 2, n + k // 2: k - k // 2}
    # Slots: rows before this task's, then the row's number within the task.
    rows = rows.withColumn("task", F.shiftright("row", 33))
    before = Window.partitionBy("node").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("node", "task").count().select("node", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("node", "task").orderBy("row"))
    placed = rows.withColumn("number", number).join(first, ["node", "task"])
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", F.col("node").cast("int").alias("shard"), (F.col("first") + F.col("number") - 1).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, like ones together."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    placed = assign_shards(docs, ["lang", "source", "n_chars", "doc_id"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
