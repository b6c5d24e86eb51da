"""Data-quality findings: field counts, sensor faults, damaged files,
re-delivered rows and gaps in displacement series.

Findings are rows, never log lines, so that a fleet report is one more
aggregation over them.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions.text import FILE_KEY, LINE_KEY, is_damaged, split_fields

FINDING_COLUMNS = [*LINE_KEY, "rule", "observed", "expected"]
# Field counts expected by the card validator, per kind and profile.
FIELD_COUNTS = {"FLT": {"legacy": 6, "v3": 7}, "LOC": 5, "SST": 2}
PROFILES = ("legacy", "v3", "auto")
FAULT_TEMPERATURE = "1"
LOST_WHOLE = ("FLT", "LOC", "GPS", "SST")


def validate_field_counts(flt, loc, sst, flt_groups: DataFrame, profile: str = "auto") -> DataFrame:
    """Lines whose number of fields is wrong for the validator profile.

    flt_groups maps assigned FLT files to their compat; under auto a file in
    a compat-3 group uses the v3 width, one in another group the legacy
    width, and an unassigned file v3.  Line 1 of FLT files is exempt.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    n = F.size(split_fields())

    def finding(df, expected):
        return df.filter(n != expected).select(
            *LINE_KEY,
            F.lit("field_count").alias("rule"),
            n.cast("string").alias("observed"),
            expected.cast("string").alias("expected"),
        )

    flt_rows = flt.filter(F.col("line_no") != 1)
    if profile == "auto":
        g = flt_groups.select(*FILE_KEY, "compat")
        flt_rows = flt_rows.join(g, FILE_KEY, "left")
        exp = F.when(F.col("compat").isNull() | (F.col("compat") == 3), F.lit(7)).otherwise(F.lit(6))
    else:
        exp = F.lit(FIELD_COUNTS["FLT"][profile])
    return reduce(
        DataFrame.unionByName,
        [
            finding(flt_rows, exp),
            finding(loc, F.lit(FIELD_COUNTS["LOC"])),
            finding(sst, F.lit(FIELD_COUNTS["SST"])),
        ],
    ).dropDuplicates(LINE_KEY)


def validate_temperature(sst: DataFrame) -> DataFrame:
    """Temperature lines whose second field is exactly the fault code 1."""
    second = F.get(split_fields(), 1)
    return sst.filter(second == FAULT_TEMPERATURE).select(
        *LINE_KEY,
        F.lit("temperature_fault").alias("rule"),
        second.alias("observed"),
        F.lit("not 1").alias("expected"),
    ).dropDuplicates(LINE_KEY)


def first_damaged(lines: DataFrame, kind: str) -> DataFrame:
    """First damaged line of each file that has one."""
    return lines.filter(is_damaged()).groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("first_damaged")
    ).select(*FILE_KEY, F.lit(kind).alias("kind"), "first_damaged")


def corrupt_files(lines_by_kind: dict, spc_records: DataFrame | None) -> DataFrame:
    """Files with a damaged line (or, for SPC, an unreadable ensemble count).

    SPC files keep their records before the first fault; FLT, LOC, GPS and
    SST files are lost whole; SYS files are still read for firmware.
    Only faulty lines and faulty files are aggregated, so the cost is one
    filtered scan per table.  Without SPC among the kinds, spc_records is None.
    """
    damaged = reduce(
        DataFrame.unionByName, [first_damaged(df, k) for k, df in lines_by_kind.items()]
    )
    if spc_records is None:
        kept = F.when(F.col("kind").isin(*LOST_WHOLE), F.lit(0)).cast("int")
        first = F.col("first_damaged").cast("int").alias("first_bad_line")
        return damaged.select(*FILE_KEY, "kind", first, F.lit("damaged").alias("reason"), kept.alias("kept_records"))
    bad_count = (
        spc_records.filter(F.col("ens_count").isNull())
        .groupBy(*FILE_KEY)
        .agg(F.min("line_no").alias("first_bad_count"))
        .select(*FILE_KEY, F.lit("SPC").alias("kind"), "first_bad_count")
    )
    files = damaged.join(bad_count, [*FILE_KEY, "kind"], "full")
    first = F.least("first_damaged", "first_bad_count")
    files = files.select(
        *FILE_KEY,
        "kind",
        first.cast("int").alias("first_bad_line"),
        F.when(F.col("first_damaged") == first, "damaged").otherwise("bad_count").alias("reason"),
    )
    spc_bad = files.filter(F.col("kind") == "SPC").select(*FILE_KEY, "first_bad_line")
    kept = (
        spc_records.select(*LINE_KEY)
        .join(spc_bad, FILE_KEY, "inner")
        .filter(F.col("line_no") < F.col("first_bad_line"))
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("n_kept"))
    )
    out = files.join(kept, FILE_KEY, "left")
    kept_records = (
        F.when(F.col("kind") == "SPC", F.coalesce(F.col("n_kept"), F.lit(0)))
        .when(F.col("kind").isin(*LOST_WHOLE), F.lit(0))
    )
    return out.select(*FILE_KEY, "kind", "first_bad_line", "reason", kept_records.cast("int").alias("kept_records"))


def lost_files(corrupt: DataFrame) -> DataFrame:
    """Files whose data is lost whole (damaged FLT, LOC, GPS and SST files)."""
    return corrupt.filter(F.col("kind").isin(*LOST_WHOLE)).select(*FILE_KEY)


def duplicate_rows(tables: dict) -> DataFrame:
    """Files whose lines were delivered more than once.

    Two-level aggregation: copies collapse in a partial aggregation by line,
    then per-file counts are summed.
    """
    parts = []
    for name, df in tables.items():
        per_line = df.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
        per_file = per_line.groupBy(*FILE_KEY).agg(
            F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        )
        parts.append(per_file.select(F.lit(name).alias("table_name"), *FILE_KEY, "n_rows", "n_distinct"))
    u = reduce(DataFrame.unionByName, parts)
    return u.select("*", (F.col("n_rows") - F.col("n_distinct")).alias("n_extra")).filter("n_extra > 0")


def displacement_gaps(displacement: DataFrame) -> DataFrame:
    """Per displacement file: coverage, gaps over 1 s and backward clock steps."""
    w = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    step = F.col("epoch") - F.lag("epoch").over(w)
    s = displacement.select(*FILE_KEY, "line_no", "epoch", step.alias("step"))
    return s.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("epoch", "line_no").alias("first_epoch"),
        F.max_by("epoch", "line_no").alias("last_epoch"),
        F.count(F.when(F.col("step") > 1.0, 1)).alias("n_gaps"),
        F.max("step").alias("max_step_s"),
        F.count(F.when(F.col("step") < 0, 1)).alias("n_backsteps"),
        F.coalesce(F.max(F.when(F.col("step") < 0, -F.col("step"))), F.lit(0.0)).alias("max_backstep_s"),
    )
