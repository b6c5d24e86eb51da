"""Fleet reports built on the decoded products.

Reports that follow a device's timeline (storm episodes, the latest
temperature before a spectrum) never open a window over a whole device: a
frequent buoy may hold a large share of all rows.  They bucket the timeline
(by day, or by the matching horizon) and carry the one row they need across
bucket edges through a small per-bucket summary.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions import spectral as S
from seastate.functions.text import FILE_KEY, LINE_KEY
from seastate.functions.time import epoch_day, epoch_month

RUN_BUCKET_S = 3600


def sea_state_daily(bulk: DataFrame) -> DataFrame:
    """Per buoy and UTC day: counts, mean and largest hm0, and period and
    direction of the record with the largest hm0 (earliest on ties)."""
    has = F.col("hm0").isNotNull()
    order = F.when(has, F.struct(-F.col("hm0"), F.col("epoch"), F.col("file_name"), F.col("line_no")))
    return bulk.groupBy("device_id", epoch_day("epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("hm0").alias("n_hm0"),
        F.avg("hm0").alias("hm0_mean"),
        F.max("hm0").alias("hm0_max"),
        F.min_by(F.when(has, F.struct("tp", "mean_dir")), order).alias("_at"),
    ).select("device_id", "day", "n", "n_hm0", "hm0_mean", "hm0_max",
             F.col("_at.tp").alias("tp_at_max"), F.col("_at.mean_dir").alias("mean_dir_at_max"))


def storm_episodes(bulk: DataFrame, threshold: float = 4.0, max_gap: float = 10800.0) -> DataFrame:
    """Maximal runs of consecutive records (per buoy, by epoch then file and
    line) with hm0 >= threshold and no step longer than max_gap.

    The previous record of each row comes from a window per (device, hour
    bucket); the first row of a bucket takes the last record of the latest
    earlier bucket from a per-bucket summary.  Episode numbers are a running
    count of starts, offset per bucket by the starts of earlier buckets.
    """
    rows = bulk.filter(F.col("hm0").isNotNull()).select(
        "device_id", "file_name", "line_no", "epoch", "hm0",
        F.floor(F.col("epoch") / RUN_BUCKET_S).alias("bucket"),
    )
    order = ["epoch", "file_name", "line_no"]
    w = Window.partitionBy("device_id", "bucket").orderBy(*order)
    rec = F.struct("epoch", "file_name", "line_no", "hm0")
    # one row per (device, bucket): the buckets of a device are few enough
    # (hours of the fleet's time span) for a window over them
    days = rows.groupBy("device_id", "bucket").agg(F.max(rec).alias("last"))
    wd = Window.partitionBy("device_id").orderBy("bucket")
    days = days.select("device_id", "bucket", F.lag("last").over(wd).alias("carry"))
    r = rows.join(days, ["device_id", "bucket"], "left").select(
        "*", F.coalesce(F.lag(rec).over(w), F.when(F.row_number().over(w) == 1, F.col("carry"))).alias("prev")
    )
    storm = F.col("hm0") >= threshold
    prev_storm = F.col("prev.hm0") >= threshold
    joined = prev_storm & ((F.col("epoch") - F.col("prev.epoch")) <= max_gap)
    r = r.select("*", (storm & ~F.coalesce(joined, F.lit(False))).alias("start")).filter(storm)
    starts = r.groupBy("device_id", "bucket").agg(F.sum(F.col("start").cast("long")).alias("n_starts"))
    offset = F.sum("n_starts").over(wd.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select("device_id", "bucket", F.coalesce(offset, F.lit(0)).alias("offset"))
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ep = r.join(starts, ["device_id", "bucket"], "left").select(
        "*", (F.col("offset") + F.sum(F.col("start").cast("long")).over(wr)).alias("episode")
    )
    first = F.struct("epoch", "file_name", "line_no")
    return ep.groupBy("device_id", "episode").agg(
        F.min(first).alias("first"),
        F.max("epoch").alias("end_epoch"),
        F.count(F.lit(1)).alias("n_records"),
        F.max("hm0").alias("hm0_max"),
    ).select(
        "device_id",
        F.col("first.file_name").alias("start_file_name"),
        F.col("first.line_no").alias("start_line_no"),
        F.col("first.epoch").alias("start_epoch"),
        "end_epoch",
        "n_records",
        "hm0_max",
    )


def hm0_quantiles_monthly(bulk: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hm0 per buoy and month.

    percentile_approx keeps a bounded sketch per group: its rank error is at
    most n / accuracy, and it returns values of the group.
    """
    q = F.percentile_approx("hm0", [0.5, 0.9, 0.99], accuracy)
    return bulk.filter(F.col("hm0").isNotNull()).groupBy(
        "device_id", epoch_month("epoch").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "device_id", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def fleet_hm0_quantiles(bulk: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate fleet-wide hm0 percentiles (50, 95, 99.9) per month."""
    q = F.percentile_approx("hm0", [0.5, 0.95, 0.999], accuracy)
    return bulk.filter(F.col("hm0").isNotNull()).groupBy(epoch_month("epoch").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p999"))


def direction_rose(bulk: DataFrame) -> DataFrame:
    """Counts by 22.5-degree direction sector (0 centred on north) and hm0 class."""
    b = bulk.filter(F.col("mean_dir").isNotNull() & F.col("hm0").isNotNull())
    sector = F.floor(F.pmod(F.col("mean_dir") + 11.25, F.lit(360.0)) / 22.5).cast("int")
    hm0_class = (
        F.when(F.col("hm0") < 1, 0).when(F.col("hm0") < 2, 1).when(F.col("hm0") < 4, 2).otherwise(3)
    )
    c = b.groupBy("device_id", sector.alias("sector"), hm0_class.alias("hm0_class")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("device_id"))
    return c.select("device_id", "sector", "hm0_class", "n", (F.col("n") / total).alias("share"))


def mean_spectrum_monthly(density: DataFrame) -> DataFrame:
    """Monthly mean Szz per buoy and bin, over records where the bin is present."""
    # The _outer generator infers no size filter, which the optimizer would
    # otherwise push below the decoding with the whole array expression in it.
    e = density.select("device_id", epoch_month("epoch").alias("month"), F.posexplode_outer("szz").alias("bin", "v"))
    e = e.filter((F.col("bin") >= S.MASKED_BINS) & F.col("v").isNotNull())
    return e.groupBy("device_id", "month", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("szz_mean")
    ).select("device_id", "month", F.col("bin").cast("int").alias("bin"),
             (F.col("bin") * F.lit(S.BUOY.df)).alias("freq"), "n", "szz_mean")


def spectra_long_form(product: DataFrame) -> DataFrame:
    """One row per record, product and bin."""
    e = product.select(
        *LINE_KEY, "version_group", "epoch", "component", F.posexplode_outer("bin_values").alias("bin", "value")
    ).filter(F.col("bin").isNotNull())
    return e.select(
        *LINE_KEY, "version_group", "epoch", "component",
        F.col("bin").cast("int").alias("bin"), (F.col("bin") * F.lit(S.BUOY.df)).alias("freq"), "value",
    )


def firmware_fleet_inventory(segments: DataFrame) -> DataFrame:
    """Per effective release: buoys, system log files, own hashes, inherited files, compat numbers."""
    return segments.groupBy("version").agg(
        F.countDistinct("device_id").alias("n_devices"),
        F.count(F.lit(1)).alias("n_sys_files"),
        F.countDistinct("sha").alias("n_hashes"),
        F.count(F.when(F.col("sha").isNull(), 1)).alias("n_inherited"),
        F.array_sort(F.collect_set("compat")).alias("compats"),
    )


def card_inventory(card_files: DataFrame, catalog: DataFrame, orphans: DataFrame, segments: DataFrame) -> DataFrame:
    """Per card: listed, log, empty, stray and orphan files, bytes and version groups."""
    listed = card_files.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_listed"))
    kinds = catalog.groupBy("device_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k.lower()}") for k in ("FLT", "SPC", "SYS", "LOC", "GPS", "SST")],
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("n_empty"),
        F.count(F.lit(1)).alias("n_logs"),
        F.sum("size_bytes").alias("log_bytes"),
    )
    orph = orphans.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_orphans"))
    groups = segments.groupBy("device_id").agg(F.countDistinct("version_group").alias("n_groups"))
    j = listed.join(kinds, "device_id", "left").join(orph, "device_id", "left").join(groups, "device_id", "left")
    z = F.lit(0).cast("long")
    return j.select(
        "device_id",
        "n_listed",
        *[F.coalesce(F.col(f"n_{k}"), z).alias(f"n_{k}") for k in ("flt", "spc", "sys", "loc", "gps", "sst")],
        F.coalesce("n_empty", z).alias("n_empty"),
        (F.col("n_listed") - F.coalesce("n_logs", z)).alias("n_stray"),
        F.coalesce("n_orphans", z).alias("n_orphans"),
        F.coalesce("log_bytes", z).alias("log_bytes"),
        F.coalesce("n_groups", z).cast("long").alias("n_groups"),
    )


def findings_summary(line_findings: DataFrame, file_findings: DataFrame) -> DataFrame:
    """Number of findings per buoy and rule."""
    u = line_findings.select("device_id", "rule").unionByName(file_findings.select("device_id", "rule"))
    return u.groupBy("device_id", "rule").agg(F.count(F.lit(1)).alias("n"))


def daily_positions(location: DataFrame) -> DataFrame:
    """Fixes, mean position and bounding box per buoy and UTC day."""
    loc = location.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return loc.groupBy("device_id", epoch_day("epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.avg("lat").alias("lat_mean"), F.avg("lon").alias("lon_mean"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
    )


def sst_daily(sst: DataFrame, faults: DataFrame) -> DataFrame:
    """Temperature statistics per buoy and UTC day, without fault codes."""
    t = sst.filter(F.col("temp_c").isNotNull()).join(faults.select(*LINE_KEY), LINE_KEY, "left_anti")
    return t.groupBy("device_id", epoch_day("epoch").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("temp_c").alias("t_min"),
        F.avg("temp_c").alias("t_mean"), F.max("temp_c").alias("t_max"),
    )


def latest_before(left: DataFrame, right: DataFrame, horizon: float, carry_cols, split: int = 15) -> DataFrame:
    """As-of match: for each left row, the right row of the same device with
    the largest epoch not after the left epoch and at most horizon seconds
    before it (ties: highest file_name, then line_no).

    Both sides are cut into time buckets of horizon / split seconds.  A
    window per (device, bucket) finds the latest right row at or before each
    left row in its own bucket; for the rest, a window over the per-bucket
    summaries of a device (one row per bucket) carries the last right row of
    any earlier bucket.  No pairs are formed and fine buckets keep every
    window partition small however dense a buoy's timeline is.
    """
    width = horizon / split

    def bucket(e):
        return F.floor(e / width)

    lt = left.select("*", F.lit(1).alias("_side"), bucket(F.col("epoch")).alias("_bucket"))
    payload = F.struct(F.col("epoch").alias("r_epoch"), "file_name", "line_no", *carry_cols)
    rt = right.select("device_id", "epoch", "file_name", "line_no", payload.alias("_r"),
                      F.lit(0).alias("_side"), bucket(F.col("epoch")).alias("_bucket"))
    both = lt.unionByName(rt, allowMissingColumns=True)
    w = Window.partitionBy("device_id", "_bucket").orderBy("epoch", "_side", "file_name", "line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inb = both.select("*", F.last("_r", ignorenulls=True).over(w).alias("_in")).filter(F.col("_side") == 1)
    last_of_bucket = rt.groupBy("device_id", "_bucket").agg(
        F.max(F.struct(F.col("epoch"), F.col("file_name"), F.col("line_no"), F.col("_r"))).alias("_m")
    ).select("device_id", "_bucket", F.col("_m._r").alias("_last"), F.lit(1).alias("_k"))
    wanted = lt.select("device_id", "_bucket").distinct().select(
        "device_id", "_bucket", F.lit(None).cast(last_of_bucket.schema["_last"].dataType).alias("_last"), F.lit(0).alias("_k")
    )
    wc = Window.partitionBy("device_id").orderBy("_bucket", "_k").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_bucket.unionByName(wanted).select(
        "device_id", "_bucket", "_k", F.last("_last", ignorenulls=True).over(wc).alias("_edge")
    ).filter(F.col("_k") == 0).drop("_k")
    m = inb.join(carry, ["device_id", "_bucket"], "left")
    cand = F.coalesce("_in", "_edge")
    ok = cand.isNotNull() & (F.col("epoch") - cand["r_epoch"] <= horizon)
    return m.select(*left.columns, F.when(ok, cand).alias("match"))


def sea_state_with_sst(bulk: DataFrame, sst: DataFrame, horizon: float = 900.0) -> DataFrame:
    """Each spectrum's sea state with the buoy's latest temperature reading
    at most horizon seconds before it."""
    m = latest_before(bulk.select(*LINE_KEY, "epoch", "hm0", "tp"), sst, horizon, [F.col("temp_c")])
    return m.select(*LINE_KEY, "epoch", "hm0", "tp", F.col("match.r_epoch").alias("sst_epoch"),
                    F.col("match.temp_c").alias("temp_c"))


def spectra_quality(records: DataFrame, spectra: DataFrame, bulk: DataFrame) -> DataFrame:
    """Per SPC file: spectral records read, records kept as completed
    averages, kept spectra that decode, all-zero spectra (no energy above the
    masked bins) and spectra without a wave height.

    records carries the keep flag per record (before decoding); spectra and
    bulk are the decoded spectra and their bulk parameters.
    """
    r = records.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("keep"), 1)).alias("n_kept")
    )
    energy = F.aggregate("szz", F.lit(0.0), lambda acc, v: acc + F.abs(F.coalesce(v, F.lit(0.0))))
    s = spectra.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_spectra"), F.count(F.when(energy == 0, 1)).alias("n_zero_energy")
    )
    b = bulk.groupBy(*FILE_KEY).agg(F.count(F.when(F.col("hm0").isNull(), 1)).alias("n_no_hm0"))
    z = F.lit(0).cast("long")
    return r.join(s, FILE_KEY, "left").join(b, FILE_KEY, "left").select(
        *FILE_KEY, "n_records", "n_kept",
        F.coalesce("n_spectra", z).alias("n_spectra"),
        F.coalesce("n_zero_energy", z).alias("n_zero_energy"),
        F.coalesce("n_no_hm0", z).alias("n_no_hm0"),
    )
