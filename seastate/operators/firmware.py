"""Firmware of each card file set, and the version groups it implies.

Each file set's system log names the firmware build (a hash) and the weight
type of the on-board displacement filter.  The firmware's compatibility
number selects the spectral layout, the phase correction and the clock of
temperature rows.  Files are processed in runs of equal (compat, filter
type): the version groups.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions.text import FILE_KEY, file_no, strip_cr, trim_space
from seastate.operators.catalog import DATA_KINDS

# The firmware writes hash and filter type near the top of each system log;
# lines after this one are not searched.
PROBE_LINES = 81
SHA_MARK = "SHA"
IIR_MARK = "iir weight type"


@dataclass(frozen=True)
class Release:
    version: str
    ordinal: int
    compat: int


def latest_release(registry: DataFrame) -> Release:
    """The released build with the highest ordinal.

    The registry is a fixed dimension table of a few dozen rows, so its one
    top row is read on the driver.
    """
    row = (
        registry.filter(F.col("ordinal").isNotNull())
        .orderBy(F.col("ordinal").desc(), F.col("sha"))
        .select("version", "ordinal", "compat")
        .first()
    )
    if row is None:
        raise ValueError("the firmware registry has no released build")
    return Release(row["version"], int(row["ordinal"]), int(row["compat"]))


def scan_firmware(sys_lines: DataFrame) -> DataFrame:
    """Hash and filter type found near the top of each system log file.

    Lines are read from line 1 and reading stops after line 81, or after the
    first line by which both items have been seen; the last occurrence read
    wins.  Only the few marker lines are collected per file, so the
    aggregation stays small however long the logs are.
    """
    text = strip_cr("line")
    ln = F.col("line_no")
    in_probe = ln.between(1, PROBE_LINES)
    is_sha = text.contains(SHA_MARK)
    is_iir = ~is_sha & text.contains(IIR_MARK)
    value = trim_space(F.substring_index(text, ":", -1))
    hit = F.struct(ln.alias("ln"), is_sha.alias("is_sha"), value.alias("val"))
    agg = sys_lines.groupBy(*FILE_KEY).agg(
        F.min(F.when(in_probe & is_sha, ln)).alias("first_sha"),
        F.min(F.when(in_probe & is_iir, ln)).alias("first_iir"),
        F.collect_set(F.when(in_probe & (is_sha | is_iir), hit)).alias("hits"),
    )
    stop = F.when(
        F.col("first_sha").isNotNull() & F.col("first_iir").isNotNull(),
        F.greatest("first_sha", "first_iir"),
    ).otherwise(F.lit(PROBE_LINES))
    read = F.filter("hits", lambda h: h["ln"] <= stop)
    last_sha = F.array_max(F.filter(read, lambda h: h["is_sha"]))
    last_iir = F.array_max(F.filter(read, lambda h: ~h["is_sha"]))
    return agg.select(
        *FILE_KEY,
        file_no().alias("file_no"),
        last_sha["val"].alias("sha"),
        F.coalesce(last_iir["val"].try_cast("int"), F.lit(0)).alias("iir_type"),
        last_iir.isNotNull().alias("has_iir"),
    )


def resolve_firmware(firmware: DataFrame, registry: DataFrame, latest: Release) -> DataFrame:
    """Release name, order and compatibility number of each file's hash.

    Lookup is exact and case-sensitive.  A hash that is unknown, or known
    but unreleased, gets the latest release with known = false.  Files
    without a hash stay NULL here; they inherit in segment_versions.
    The registry is a fixed table of a few dozen rows, hence the broadcast.
    """
    reg = registry.select(
        "sha",
        F.col("version").alias("r_version"),
        F.col("ordinal").alias("r_ordinal"),
        F.col("compat").alias("r_compat"),
    )
    j = firmware.join(F.broadcast(reg), "sha", "left")
    has = F.col("sha").isNotNull()
    known = has & F.col("r_ordinal").isNotNull()

    def pick(reg_col, latest_value):
        return F.when(known, F.col(reg_col)).when(has, F.lit(latest_value))

    return j.select(
        *FILE_KEY,
        "file_no",
        "sha",
        "iir_type",
        pick("r_version", latest.version).alias("version"),
        pick("r_ordinal", latest.ordinal).cast("int").alias("ordinal"),
        pick("r_compat", latest.compat).cast("int").alias("compat"),
        F.when(has, known).alias("known"),
    )


def segment_versions(catalog: DataFrame, resolved: DataFrame, latest: Release) -> DataFrame:
    """Version group of every system log file of each card.

    Files are taken in name order per device.  A file with a hash uses its
    release and its own filter type; a file without one inherits both from
    the previous file, and a leading file without one gets the latest
    release.  A new group starts whenever (compat, filter type) changes, so
    A, B, A gives three groups.  The window spans the system logs of one
    device, one row per file set.
    """
    sys_files = catalog.filter(F.col("kind") == "SYS").select(*FILE_KEY, "file_no")
    j = sys_files.join(resolved.drop("file_no"), FILE_KEY, "left")
    own_iir = F.coalesce(F.col("iir_type"), F.lit(0))
    has = F.col("sha").isNotNull()
    w = Window.partitionBy("device_id").orderBy("file_name")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.struct(
        F.col("version").alias("version"),
        F.col("ordinal").alias("ordinal"),
        F.col("compat").alias("compat"),
        own_iir.alias("iir_type"),
    )
    fallback = F.struct(
        F.lit(latest.version).alias("version"),
        F.lit(latest.ordinal).alias("ordinal"),
        F.lit(latest.compat).alias("compat"),
        F.first(own_iir).over(upto).alias("iir_type"),
    )
    eff = j.select(
        *FILE_KEY,
        "file_no",
        "sha",
        F.coalesce(F.last(F.when(has, own), ignorenulls=True).over(upto), fallback).alias("e"),
    )
    changed = F.struct("e.compat", "e.iir_type") != F.lag(F.struct("e.compat", "e.iir_type")).over(w)
    return eff.select(
        *FILE_KEY,
        "file_no",
        "sha",
        F.col("e.version").alias("version"),
        F.col("e.ordinal").cast("int").alias("ordinal"),
        F.col("e.compat").cast("int").alias("compat"),
        F.col("e.iir_type").cast("int").alias("iir_type"),
        F.sum(F.coalesce(changed, F.lit(False)).cast("int")).over(upto).cast("int").alias("version_group"),
    )


def _groups_per_device(segments: DataFrame) -> DataFrame:
    return segments.groupBy("device_id").agg(
        F.max("version_group").alias("max_group"),
        F.min_by(F.struct("version_group", "compat", "iir_type"), "file_name").alias("only"),
    )


def _segment_by_number(segments: DataFrame) -> DataFrame:
    # Two system logs could share a number with different extensions; the
    # first by name speaks for the file set.
    return segments.groupBy("device_id", "file_no").agg(
        F.min_by(F.struct("version_group", "compat", "iir_type"), "file_name").alias("own")
    )


def assign_versions(catalog: DataFrame, segments: DataFrame) -> DataFrame:
    """Version group of every data file.

    A data file takes the group of the system log with its number.  Without
    one, it joins the device's only group, or is left out when the device
    has several.  Devices without system logs give no rows.
    """
    data = catalog.filter(F.col("kind").isin(*DATA_KINDS))
    j = data.join(_segment_by_number(segments), ["device_id", "file_no"], "left").join(
        _groups_per_device(segments), "device_id", "left"
    )
    g = F.coalesce(F.col("own"), F.when(F.col("max_group") == 0, F.col("only")))
    return j.select(
        *FILE_KEY, "file_no", "kind", g.alias("g")
    ).filter(F.col("g").isNotNull()).select(
        *FILE_KEY,
        "file_no",
        "kind",
        F.col("g.version_group").alias("version_group"),
        F.col("g.compat").alias("compat"),
        F.col("g.iir_type").alias("iir_type"),
    )


def orphan_files(catalog: DataFrame, segments: DataFrame) -> DataFrame:
    """Data files that no version group admits, with the reason."""
    data = catalog.filter(F.col("kind").isin(*DATA_KINDS))
    j = data.join(_segment_by_number(segments), ["device_id", "file_no"], "left").join(
        _groups_per_device(segments), "device_id", "left"
    )
    unplaced = F.col("own").isNull() & ~F.coalesce(F.col("max_group") == 0, F.lit(False))
    return j.filter(unplaced).select(
        *FILE_KEY,
        "file_no",
        "kind",
        F.when(F.col("max_group").isNull(), "no_firmware").otherwise("no_sys_file").alias("reason"),
    )


def version_summary(segments: DataFrame) -> DataFrame:
    """Per version group: hashes in order of first appearance, their
    releases, and the file numbers of its system logs."""
    files = F.array_sort(
        F.collect_list(F.struct("file_name", "sha", "version", "ordinal", "file_no"))
    )
    g = segments.groupBy("device_id", "version_group").agg(
        files.alias("files"),
        F.first("compat").alias("compat"),
        F.first("iir_type").alias("iir_type"),
    )
    shas = F.array_distinct(
        F.transform(F.filter("files", lambda f: f["sha"].isNotNull()), lambda f: f["sha"])
    )

    def first_of(field):
        return F.transform(
            "shas", lambda s: F.get(F.filter("files", lambda f: f["sha"] == s), 0)[field]
        )

    return g.withColumn("shas", shas).select(
        "device_id",
        "version_group",
        "compat",
        "iir_type",
        "shas",
        first_of("version").alias("versions"),
        first_of("ordinal").cast("array<int>").alias("ordinals"),
        F.transform("files", lambda f: f["file_no"]).alias("file_nos"),
        F.size("files").alias("n_files"),
    )
