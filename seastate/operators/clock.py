"""Device clock repair.

Older firmware stamps temperature rows with the device's 32-bit millisecond
counter.  Each displacement file ties that counter to GPS time through two
anchor pairs, and temperature millis are mapped onto GPS seconds by the line
through them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions.text import FILE_KEY, LINE_KEY, field_number, file_no, split_fields, to_integer
from seastate.sources.cards import distinct_lines

# The counter wraps at 2^32; the firmware's repair adds 2^32 - 1 per wrap,
# detected as a fall of more than 4,294,000,000.
WRAP_ADD = 4294967295
WRAP_DROP = 4294000000
MIN_ANCHOR_INDEX = 10


def clock_anchors(flt: DataFrame) -> DataFrame:
    """Per displacement file, the first (millis, epoch) pair and the first
    pair with the largest millis.

    Rows are decoded before re-delivered copies are removed, so the shuffles
    carry two numbers per line; the window and the aggregation share one
    shuffle by file.
    """
    d = flt.select(*FILE_KEY, "line_no", split_fields().alias("f"))
    pairs = distinct_lines(d.select(
        *FILE_KEY,
        "line_no",
        field_number("f", 0).alias("ms"),
        field_number("f", 1).alias("e"),
    ))
    ok = (F.col("line_no") >= 2) & F.col("ms").isNotNull() & F.col("e").isNotNull()
    w = Window.partitionBy(*FILE_KEY).orderBy(F.col("_ok").desc(), "line_no")
    idx = pairs.select("*", ok.alias("_ok")).select("*", (F.row_number().over(w) - 1).alias("idx"))
    pair = F.struct("ms", "e", "idx")
    agg = idx.groupBy(*FILE_KEY).agg(
        F.min_by(F.when(F.col("_ok"), pair), F.when(F.col("_ok"), F.col("idx"))).alias("first"),
        F.max_by(F.when(F.col("_ok"), pair), F.when(F.col("_ok"), F.struct(F.col("ms"), -F.col("idx")))).alias("top"),
        F.sum(F.col("_ok").cast("int")).alias("n_pairs"),
    )
    return agg.select(
        *FILE_KEY,
        file_no().alias("file_no"),
        F.col("first.ms").alias("ms0"),
        F.col("first.e").alias("e0"),
        F.col("top.ms").alias("ms1"),
        F.col("top.e").alias("e1"),
        F.col("top.idx").cast("int").alias("idx1"),
        F.col("n_pairs").cast("int").alias("n_pairs"),
        F.coalesce(F.col("top.idx") >= MIN_ANCHOR_INDEX, F.lit(False)).alias("valid"),
    )


def _sst_time_rows(sst_distinct: DataFrame) -> DataFrame:
    """SST rows that carry a millis value: not a header, exactly two fields."""
    f = split_fields()
    d = sst_distinct.select(*LINE_KEY, "line", f.alias("f"))
    return d.filter(~F.col("line").contains("millis") & (F.size("f") == 2)).select(
        *LINE_KEY,
        "f",
        to_integer(F.get("f", 0), "long").alias("millis"),
    )


def _unwrap(rows: DataFrame) -> DataFrame:
    """Adds wraps and millis_unwrapped to per-file rows with integer millis."""
    w = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    wrapped = (F.lag("millis").over(w) - F.col("millis")) > WRAP_DROP
    s = rows.select("*", F.coalesce(wrapped, F.lit(False)).cast("int").alias("_w"))
    wraps = F.sum("_w").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    return s.select("*", wraps.alias("wraps")).drop("_w").withColumn(
        "millis_unwrapped", F.col("millis") + F.lit(WRAP_ADD) * F.col("wraps")
    )


def unwrap_millis(sst_distinct: DataFrame) -> DataFrame:
    """Millis with the counter's wraps undone, per temperature file."""
    rows = _sst_time_rows(sst_distinct).filter(F.col("millis").isNotNull())
    return _unwrap(rows).select(*LINE_KEY, "millis", "millis_unwrapped", "wraps")


def sst_clock_files(sst_distinct: DataFrame, sst_files: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per millis-stamped temperature file: its clock anchors, or the reason
    it is skipped (no_flt_file, invalid_anchors or bad_millis: a two-field
    data row whose millis is not an integer).  One row per file."""
    time_rows = _sst_time_rows(sst_distinct)
    bad = time_rows.groupBy(*FILE_KEY).agg(F.max(F.col("millis").isNull().cast("int")).alias("bad_millis"))
    partner = anchors.groupBy("device_id", "file_no").agg(
        F.min_by(F.struct("ms0", "e0", "ms1", "e1", "valid"), "file_name").alias("a")
    )
    files = (
        sst_files.select(*FILE_KEY, "file_no")
        .join(partner, ["device_id", "file_no"], "left")
        .join(bad, FILE_KEY, "left")
    )
    reason = (
        F.when(F.col("a").isNull(), "no_flt_file")
        .when(~F.col("a.valid"), "invalid_anchors")
        .when(F.col("bad_millis") == 1, "bad_millis")
    )
    return files.select(*FILE_KEY, "a", reason.alias("reason"))


def aligned_rows(sst_distinct: DataFrame, decisions: DataFrame) -> DataFrame:
    """Temperature rows of the files kept by sst_clock_files on whole GPS
    seconds: the straight line through the anchors, multiplying before
    dividing, truncated."""
    good = decisions.filter(F.col("reason").isNull()).select(*FILE_KEY, "a")
    rows = _unwrap(_sst_time_rows(sst_distinct).join(good, FILE_KEY, "inner")).select(
        "*", field_number("f", 1).alias("temp_c")
    )
    a = F.col("a")
    epoch = a["e0"] + (F.col("millis_unwrapped") - a["ms0"]) * (a["e1"] - a["e0"]) / (a["ms1"] - a["ms0"])
    return rows.select(
        *LINE_KEY,
        "millis_unwrapped",
        F.when(a["ms1"] != a["ms0"], epoch).cast("long").alias("epoch"),
        "temp_c",
    )


def align_sst_clock(sst_distinct: DataFrame, sst_files: DataFrame, anchors: DataFrame):
    """Temperature rows of millis-stamped files on whole GPS seconds, and the
    skipped files with their reason: (rows, skipped)."""
    decisions = sst_clock_files(sst_distinct, sst_files, anchors)
    skipped = decisions.filter(F.col("reason").isNotNull()).select(*FILE_KEY, "reason")
    return aligned_rows(sst_distinct, decisions), skipped


def clock_drift(anchors: DataFrame) -> DataFrame:
    """Drift of the device clock against GPS time, in parts per million."""
    a = anchors.filter(F.col("valid") & (F.col("e1") > F.col("e0")))
    span = F.col("e1") - F.col("e0")
    return a.select(
        *FILE_KEY,
        span.alias("span_s"),
        (((F.col("ms1") - F.col("ms0")) / (1000 * span) - 1) * 1e6).alias("drift_ppm"),
    )
