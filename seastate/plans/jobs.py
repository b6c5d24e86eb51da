"""One job per product, check or report.

Every job takes a SparkSession and the folder holding the fleet's tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Options are keyword
arguments with the defaults a data team would use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.text import LINE_KEY
from seastate.operators import bulk as B
from seastate.operators import series as SR
from seastate.operators import spectra as SP
from seastate.operators import quality as Q
from seastate.operators import clock as C
from seastate.plans import products as P
from seastate.plans import reports as R
from seastate.plans.fleet import Fleet
from seastate.plans.resumable import DECODED, process_by_kind
from seastate.session import folder_writer, with_group_types, work_dir, write_and_read
from seastate.sinks.text import LONG_LINES_PER_PART, read_ordered_text
from seastate.sources.cards import LINE_TABLES

# ---- files and firmware ----------------------------------------------------


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Log files of each card by kind."""
    return Fleet(spark, root).catalog


def scan_firmware(spark: SparkSession, root: str) -> DataFrame:
    """Firmware hash and filter type of each system log file."""
    return Fleet(spark, root).firmware


def resolve_firmware(spark: SparkSession, root: str) -> DataFrame:
    """Release, order and compatibility number of each system log's hash."""
    return Fleet(spark, root).resolved


def segment_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version group of each system log file."""
    return Fleet(spark, root).segments


def assign_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version group of each data file that can be placed."""
    return Fleet(spark, root).assignments


def orphan_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files no version group admits."""
    return Fleet(spark, root).orphans


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hashes, releases and file numbers of each version group."""
    return Fleet(spark, root).version_summary


# ---- decoding -----------------------------------------------------------


def clean_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every data line of FLT, LOC, GPS and SST as a number or NULL."""
    fl = Fleet(spark, root)
    parts = [SR.clean_numeric(fl.distinct(k), k) for k in ("FLT", "LOC", "GPS", "SST")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_displacement(spark: SparkSession, root: str) -> DataFrame:
    """Displacement lines in metres with GPS epoch."""
    return Fleet(spark, root).displacement


def scan_location(spark: SparkSession, root: str) -> DataFrame:
    """Location lines as decimal degrees."""
    return SR.scan_location(Fleet(spark, root).lines("LOC"))


def scan_gps(spark: SparkSession, root: str) -> DataFrame:
    """GPS debug lines decoded."""
    return SR.scan_gps(Fleet(spark, root).lines("GPS"))


def scan_sst(spark: SparkSession, root: str) -> DataFrame:
    """Temperature lines with their raw time value."""
    return SR.scan_sst(Fleet(spark, root).lines("SST"))


def decimal_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Decimal degrees of location and GPS lines."""
    fl = Fleet(spark, root)
    return SR.decimal_degrees(fl.distinct("LOC"), fl.distinct("GPS"))


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar fields of every displacement epoch."""
    return SR.calendar_columns(Fleet(spark, root).displacement)


# ---- spectra --------------------------------------------------------------


def spectral_records(spark: SparkSession, root: str) -> DataFrame:
    """Spectral record lines with tag and ensemble count."""
    return Fleet(spark, root).spc_records


def detect_log_mode(spark: SparkSession, root: str) -> DataFrame:
    """debug or production per SPC file."""
    return Fleet(spark, root).log_modes


def final_averages(spark: SparkSession, root: str) -> DataFrame:
    """Completed averages of debug files and all records of production files."""
    return Fleet(spark, root).final_averages


def scan_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Raw component arrays of every spectral record of assigned files."""
    return Fleet(spark, root).raw_spectra


def spectral_density(spark: SparkSession, root: str) -> DataFrame:
    """Kept spectra in m^2/Hz with bins 0-2 masked."""
    return Fleet(spark, root).density


def directional_moments(spark: SparkSession, root: str) -> DataFrame:
    """Per-bin a1, b1, a2, b2 of every kept spectrum."""
    return Fleet(spark, root).spectra.select(*LINE_KEY, "epoch", *SP.MOMENTS)


def coherence(spark: SparkSession, root: str) -> DataFrame:
    """Per-bin coherences gxz, gyz and their blend g."""
    return SP.with_coherence(Fleet(spark, root).spectra).select(*LINE_KEY, "epoch", "gxz", "gyz", "g")


def low_frequency_filter(spark: SparkSession, root: str) -> DataFrame:
    """Base spectra weighted by coherence below its peak."""
    out = SP.low_frequency_filter(Fleet(spark, root).spectra)
    return out.select(*LINE_KEY, "epoch", "cutoff_bin", *SP.BASE)


def select_components(spark: SparkSession, root: str, names=("Szz",)) -> DataFrame:
    """Requested spectral products by name, one row per record and product."""
    return SP.select_components(Fleet(spark, root).spectra, list(names), keep=["epoch"]).select(
        *LINE_KEY, "epoch", "component", "bin_values"
    )


def spectral_moment(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid moments m0, m1 and energy-weighted a1, b1."""
    return B.spectral_moments(Fleet(spark, root).spectra).select(*LINE_KEY, "epoch", "m0", "m1", "a1_w", "b1_w")


def significant_wave_height(spark: SparkSession, root: str) -> DataFrame:
    """hm0 = 4 sqrt(m0) per kept spectrum."""
    return B.bulk_parameters(Fleet(spark, root).spectra, keys=[*LINE_KEY, "epoch"]).select(*LINE_KEY, "epoch", "hm0")


def mean_period(spark: SparkSession, root: str) -> DataFrame:
    """tm01 = m0 / m1 per kept spectrum."""
    return B.bulk_parameters(Fleet(spark, root).spectra, keys=[*LINE_KEY, "epoch"]).select(*LINE_KEY, "epoch", "tm01")


def spectral_peak(spark: SparkSession, root: str) -> DataFrame:
    """Peak bin, frequency and values at the peak."""
    return B.spectral_peak(Fleet(spark, root).spectra).select(
        *LINE_KEY, "epoch", "peak_bin", "fp", "szz_p", "a1_p", "b1_p"
    )


def peak_period(spark: SparkSession, root: str) -> DataFrame:
    """tp = 1 / fp per kept spectrum."""
    return B.bulk_parameters(Fleet(spark, root).spectra, keys=[*LINE_KEY, "epoch"]).select(*LINE_KEY, "epoch", "tp")


def mean_moments(spark: SparkSession, root: str) -> DataFrame:
    """Bulk a1m and b1m per kept spectrum."""
    return B.mean_moments(B.spectral_moments(Fleet(spark, root).spectra)).select(
        *LINE_KEY, "epoch", "a1m", "b1m", "method"
    )


def _one_bulk(name):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return B.bulk_parameters(Fleet(spark, root).spectra, keys=[*LINE_KEY, "epoch"]).select(
            *LINE_KEY, "epoch", name
        )

    return job


def mean_direction(spark: SparkSession, root: str) -> DataFrame:
    """Mean wave direction per kept spectrum."""
    return _one_bulk("mean_dir")(spark, root)


def peak_direction(spark: SparkSession, root: str) -> DataFrame:
    """Wave direction at the spectral peak."""
    return _one_bulk("peak_dir")(spark, root)


def mean_spread(spark: SparkSession, root: str) -> DataFrame:
    """Mean directional spread."""
    return _one_bulk("mean_spread")(spark, root)


def peak_spread(spark: SparkSession, root: str) -> DataFrame:
    """Directional spread at the spectral peak."""
    return _one_bulk("peak_spread")(spark, root)


# ---- clocks -----------------------------------------------------------------


def clock_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Anchor pairs tying each displacement file's millis to GPS time."""
    return Fleet(spark, root).anchors


def unwrap_millis(spark: SparkSession, root: str) -> DataFrame:
    """Temperature millis with counter wraps undone."""
    return C.unwrap_millis(Fleet(spark, root).distinct("SST"))


def align_sst_clock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Temperature millis mapped to whole GPS seconds; the skipped files are
    written with their reason under out."""
    rows, skipped = Fleet(spark, root).sst_alignment
    skipped.write.parquet(f"{_out(spark, out, 'align_sst_clock')}/skipped")
    return rows


def clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """Device clock drift against GPS per displacement file."""
    return C.clock_drift(Fleet(spark, root).anchors)


# ---- quality ---------------------------------------------------------------


def validate_field_counts(spark: SparkSession, root: str, profile: str = "auto") -> DataFrame:
    """Lines with the wrong number of fields."""
    return Fleet(spark, root).field_counts(profile)


def validate_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Temperature lines carrying the fault code 1."""
    return Fleet(spark, root).temperature_faults


def validate_cards(spark: SparkSession, root: str, profile: str = "auto") -> DataFrame:
    """All validator findings of every card."""
    return Fleet(spark, root).validate_cards(profile)


def corrupt_files(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable files and how much of each survives."""
    return Fleet(spark, root).corrupt


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Files with re-delivered rows."""
    fl = Fleet(spark, root)
    return Q.duplicate_rows({t: fl.lines(k) for k, t in LINE_TABLES.items()})


def displacement_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, gaps and backward clock steps per displacement file."""
    return Q.displacement_gaps(Fleet(spark, root).displacement)


# ---- filtering ----------------------------------------------------------------


def iir_filter(spark: SparkSession, root: str, direction: str = "backward") -> DataFrame:
    """The firmware filter run over each version group's displacement series."""
    out = Fleet(spark, root).filtered_displacement(direction, compats=(1, 2, 3), drop_lost=False)
    return out.select(*LINE_KEY, "version_group", "x_m", "y_m", "z_m")


def phase_correct(spark: SparkSession, root: str) -> DataFrame:
    """Displacement with the filter's phase lag removed where firmware needs it."""
    return Fleet(spark, root).displacement_product(drop_lost=False).select(
        *LINE_KEY, "version_group", "epoch", "x_m", "y_m", "z_m"
    )


# ---- products ---------------------------------------------------------------


def _out(spark, out, name):
    return out or work_dir(spark, name)


def bulk_parameters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship: the seven sea-state parameters of every kept spectrum.

    Writes the bulk table as Parquet (partitioned by device and version
    group), one bulk text file per device and version group, and the file
    findings (damaged spectral and system logs, unassigned files, buoys without
    firmware); returns the bulk
    table read back from storage.
    """
    fl = Fleet(spark, root)
    out = _out(spark, out, "bulk_parameters")
    bulk = write_and_read(fl.bulk, f"{out}/bulk", ["device_id", "version_group"])
    P.write_bulk_csv(bulk, f"{out}/bulk_text")
    fl.file_findings(sst_clock=False, kinds=("SPC", "SYS")).write.parquet(f"{out}/findings")
    return bulk


def bulk_noise_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Bulk parameters after the low-frequency noise filter, with the unfiltered
    wave height and peak period: what the filter removes."""
    return B.noise_filtered_bulk(Fleet(spark, root).stored("spectra"))


def _product_job(name, make, text_products=None):
    def job(spark: SparkSession, root: str, out: str | None = None, fleet: Fleet | None = None) -> DataFrame:
        fl = fleet or Fleet(spark, root)
        o = _out(spark, out, name)
        stored = write_and_read(make(fl), f"{o}/table", ["device_id", "version_group"])
        if text_products:
            P.write_series_csv(fl, f"{o}/text", frames={text_products[0]: stored})
        return stored

    return job


def displacement_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Phase-corrected displacement of every card, written per device and
    group, with damaged and unassigned files written as findings."""
    fl = Fleet(spark, root)
    o = _out(spark, out, "displacement_product")
    fl.file_findings(sst_clock=False, kinds=("FLT", "SYS")).write.parquet(f"{o}/findings")
    df = _product_job("displacement_product", lambda f: f.displacement_product(), ["displacement"])(
        spark, root, o, fleet=fl)
    return df.select(*LINE_KEY, "version_group", "epoch", "ts", "x_m", "y_m", "z_m")


def sst_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Temperature on GPS time for every card; skipped files are findings."""
    fl = Fleet(spark, root)
    o = _out(spark, out, "sst_product")
    _, skipped = fl.sst_alignment
    skipped.write.parquet(f"{o}/skipped")
    df = _product_job("sst_product", lambda f: f.sst_product(), ["sst"])(spark, root, o, fleet=fl)
    return df.select(*LINE_KEY, "version_group", "epoch", "ts", "temp_c")


def location_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decimal-degree positions of every card by version group."""
    df = _product_job("location_product", lambda fl: fl.location_product(), ["location"])(spark, root, out)
    return df.select(*LINE_KEY, "version_group", "epoch", "ts", "lat", "lon")


def gps_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decoded GPS debug fixes of every card."""
    df = _product_job("gps_product", lambda fl: fl.gps_product(), ["gps"])(spark, root, out)
    return df.select(*LINE_KEY, "version_group", "epoch", "ts", "lat", "lon", *SR.GPS_EXTRAS)


def spectra_product(spark: SparkSession, root: str, lf_filter: bool = False, out: str | None = None) -> DataFrame:
    """Default spectral products of every kept spectrum, one text table per
    product, device and version group."""
    fl = Fleet(spark, root)
    o = _out(spark, out, "spectra_product")
    prod = write_and_read(fl.spectra_product(lf_filter), f"{o}/table", ["device_id", "version_group"])
    P.write_spectra_csv(prod, f"{o}/text")
    return prod.select(*LINE_KEY, "version_group", "epoch", "dof", "component", "bin_values")


def concat_logs(spark: SparkSession, root: str, kinds=("FLT", "LOC", "GPS", "SYS"), out: str | None = None) -> DataFrame:
    """Merged log per card, kind and version group, written as text."""
    fl = Fleet(spark, root)
    o = _out(spark, out, "concat_logs")
    stored = write_and_read(P.merged_logs_frame(fl, kinds), f"{o}/table")
    P.write_merged_logs(stored, f"{o}/text", stored=True)
    return stored.select(*["device_id", "version_group", "kind", "seq", "file_name", "line"])


def merged_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The merged system and GPS logs of each card and version group."""
    return concat_logs(spark, root, kinds=("SYS", "GPS"), out=_out(spark, out, "merged_logs"))


def merge_spectral_sst_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged spectral and temperature logs, as written without decoding."""
    fl = Fleet(spark, root)
    o = _out(spark, out, "merge_spectral_sst_logs")
    stored = write_and_read(P.spectral_sst_logs(fl), f"{o}/table", ["kind"])
    P.write_merged_logs(stored, f"{o}/text", stored=True, lines_per_part=LONG_LINES_PER_PART)
    return stored.select("device_id", "version_group", "kind", "seq", "file_name", "line")


def write_series_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Displacement, temperature, location and GPS series as text tables."""
    o = _out(spark, out, "write_series_csv")
    P.write_series_csv(Fleet(spark, root), o)
    return P.read_series_csv(spark, o).filter(F.col("seq") >= 0).select("product", "device_id", "version_group", "seq", "line")


def write_spectra_csv(spark: SparkSession, root: str, names: dict | None = None, out: str | None = None) -> DataFrame:
    """One text table per spectral product, device and version group."""
    o = _out(spark, out, "write_spectra_csv")
    P.write_spectra_csv(Fleet(spark, root).stored("spectra_product"), o, names)
    back = read_ordered_text(spark, o, P.SPECTRA_GROUP, first_seq=-1)
    return back.filter(F.col("seq") >= 0).select("component", "device_id", "version_group", "seq", "line")


def write_bulk_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bulk parameters as text tables with two decimals."""
    o = _out(spark, out, "write_bulk_csv")
    P.write_bulk_csv(Fleet(spark, root).stored("bulk"), o)
    back = read_ordered_text(spark, o, P.GROUP, first_seq=-1)
    return back.filter(F.col("seq") >= 0).select("device_id", "version_group", "seq", "line")


def write_compressed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Series and merged logs written gzip-compressed; returns the decompressed lines."""
    fl = Fleet(spark, root)
    o = _out(spark, out, "write_compressed")
    P.write_series_csv(fl, f"{o}/series", compression="gzip")
    P.write_merged_logs(P.merged_logs_frame(fl), f"{o}/logs", compression="gzip")
    logs_back = read_ordered_text(spark, f"{o}/logs", ["kind", *P.GROUP])
    return P.read_series_csv(spark, f"{o}/series").select("product", "device_id", "version_group", "seq", "line").unionByName(
        logs_back.select(F.col("kind").alias("product"), "device_id", "version_group", "seq", "line")
    )


def write_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Single-precision typed export of spectra and series."""
    return P.write_typed(Fleet(spark, root), _out(spark, out, "write_typed"))


def write_by_version(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products written under one directory per device and version group."""
    o = _out(spark, out, "write_by_version")
    P.write_by_version(P.version_products(Fleet(spark, root)), o)
    return P.count_by_version(spark, o)


def reprocess_device(spark: SparkSession, root: str, device_id: int = 1000000000, out: str | None = None) -> DataFrame:
    """Rebuilds the written products of one buoy and leaves the others as
    they are.  Writes the fleet's products per device and version group
    (unless out already holds them), then recomputes the chosen buoy alone
    from filtered scans and replaces only its folders, version groups that it
    no longer has included."""
    o = out
    if o is None:
        o = work_dir(spark, "reprocess_device")
        P.write_by_version(P.version_products(Fleet(spark, root)), o)
    one = Fleet(spark, root, devices=[device_id])
    P.replace_device(P.version_products(one), o, device_id)
    return P.count_by_version(spark, o, device_id=device_id)


SERIES_KINDS = {"displacement": "FLT", "sst": "SST", "location": "LOC", "gps": "GPS"}


def _log_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of each stored merged log."""
    n = with_group_types(spark.read.parquet(path)).groupBy("kind", "device_id", "version_group").agg(F.count(F.lit(1)).alias("n_rows"))
    return n.select(F.concat(F.lit("log_"), F.col("kind")).alias("product"), "device_id", "version_group", "n_rows")


def process_cards(spark: SparkSession, root: str, out: str | None = None, decode=True,
                  spectra_names="all", lf_filter: bool = False, bulk: bool = True,
                  kinds=("FLT", "SPC", "SYS", "LOC", "GPS", "SST"), output: str = "text") -> DataFrame:
    """Every product of every card: series, spectra, bulk table, merged logs
    and findings, under out.  Returns one row per written product, device
    and version group with its row count.

    decode names the kinds to decode, of FLT, SPC, LOC, GPS and SST; the others
    become merged logs (SPC and SST as the spectral and temperature logs).
    True decodes all but GPS, False none.  spectra_names picks spectral
    products; lf_filter applies the low-frequency noise filter, to the bulk
    parameters too; bulk switches the bulk table; output is text, gzip (text
    files compressed) or typed (text plus single-precision Parquet exports).
    """
    if output not in ("text", "gzip", "typed"):
        raise ValueError("output must be text, gzip or typed")
    gz = "gzip" if output == "gzip" else None
    fl = Fleet(spark, root)
    o = _out(spark, out, "process_cards")
    counts = []
    fl.file_findings().write.parquet(f"{o}/findings")
    fl.validate_cards().write.parquet(f"{o}/validation")
    if isinstance(decode, bool):
        decode = DECODED if decode else ()
    decoded = [k for k in kinds if k in decode]
    merged = [k for k in kinds if k not in decode]
    series = [p for p, k in SERIES_KINDS.items() if k in decoded]
    if series:
        P.write_by_version(P.series_frames(fl, series), f"{o}/series")
        stored = {p: with_group_types(spark.read.parquet(f"{o}/series/{p}")) for p in series}
        P.write_series_csv(fl, f"{o}/series_text", frames=stored, compression=gz)
        if output == "typed":
            for p in series:
                _, cols = P.formats.SERIES_FORMATS[p]
                folder_writer(P.typed_series(stored[p], cols), P.GROUP).parquet(f"{o}/typed/{p}")
        counts.append(P.count_by_version(spark, f"{o}/series", series))
    if "SPC" in decoded:
        spec = write_and_read(fl.spectra_product(lf_filter, SP.canonical_products(spectra_names)),
                              f"{o}/spectra", ["device_id", "version_group"])
        P.write_spectra_csv(spec, f"{o}/spectra_text", compression=gz)
        if output == "typed":
            folder_writer(P.typed_spectra(spec), P.GROUP).parquet(f"{o}/typed/spectra")
        counts.append(P.count_by_version(spark, o, ["spectra"]))
        if bulk:
            spectra = SP.low_frequency_filter(fl.spectra) if lf_filter else fl.spectra
            P.write_by_version({"bulk": B.bulk_parameters(spectra)}, o)
            P.write_bulk_csv(with_group_types(spark.read.parquet(f"{o}/bulk")), f"{o}/bulk_text", compression=gz)
            counts.append(P.count_by_version(spark, o, ["bulk"]))
    if "SPC" in merged or "SST" in merged:
        P.spectral_sst_logs(fl).filter(F.col("kind").isin(*merged)).write.parquet(f"{o}/spc_sst_logs")
        P.write_merged_logs(spark.read.parquet(f"{o}/spc_sst_logs"), f"{o}/spc_sst_logs_text", compression=gz,
                            stored=True, lines_per_part=LONG_LINES_PER_PART)
        counts.append(_log_counts(spark, f"{o}/spc_sst_logs"))
    log_kinds = tuple(k for k in ("FLT", "LOC", "GPS", "SYS") if k in merged)
    if log_kinds:
        P.merged_logs_frame(fl, log_kinds).write.parquet(f"{o}/logs")
        P.write_merged_logs(spark.read.parquet(f"{o}/logs"), f"{o}/logs_text", compression=gz, stored=True)
        counts.append(_log_counts(spark, f"{o}/logs"))
    if not counts:
        return spark.createDataFrame([], "product string, device_id bigint, version_group int, n_rows bigint")
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def process_cards_by_kind(spark: SparkSession, root: str, out: str | None = None,
                          kinds=("FLT", "SPC", "SYS", "LOC", "GPS", "SST"), decode=("GPS", "SPC")) -> DataFrame:
    """Cards turned into products with a choice per log kind: left out, merged
    or decoded.  Run again on the same out, it goes on where it was stopped.
    By default spectra and GPS fixes are decoded and all else is merged, as
    needed to look into a buoy's raw behaviour."""
    o = _out(spark, out, "process_cards_by_kind")
    return process_by_kind(spark, root, o, kinds, decode).drop("run")


# ---- reports ---------------------------------------------------------------


def sea_state_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sea-state summary per buoy."""
    return R.sea_state_daily(Fleet(spark, root).stored("bulk"))


def storm_episodes(spark: SparkSession, root: str, threshold: float = 4.0, max_gap: float = 10800.0) -> DataFrame:
    """Runs of spectra with hm0 at or above threshold, per buoy."""
    return R.storm_episodes(Fleet(spark, root).stored("bulk"), threshold, max_gap)


def hm0_quantiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hm0 percentiles per buoy and month."""
    return R.hm0_quantiles_monthly(Fleet(spark, root).stored("bulk"))


def fleet_hm0_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fleet-wide hm0 percentiles per month."""
    return R.fleet_hm0_quantiles(Fleet(spark, root).stored("bulk"))


def direction_rose(spark: SparkSession, root: str) -> DataFrame:
    """Counts by direction sector and wave-height class per buoy."""
    return R.direction_rose(Fleet(spark, root).stored("bulk"))


def mean_spectrum_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean vertical energy spectrum per buoy and bin."""
    return R.mean_spectrum_monthly(Fleet(spark, root).density)


def spectra_long_form(spark: SparkSession, root: str) -> DataFrame:
    """Default spectral products, one row per record, product and bin."""
    return R.spectra_long_form(Fleet(spark, root).spectra_product())


def firmware_fleet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Firmware releases across the fleet."""
    return R.firmware_fleet_inventory(Fleet(spark, root).segments)


def card_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per-card file inventory."""
    fl = Fleet(spark, root)
    return R.card_inventory(fl.card_files, fl.catalog, fl.orphans, fl.segments)


def findings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of data-quality findings per buoy and rule."""
    fl = Fleet(spark, root)
    return R.findings_summary(fl.validate_cards(), fl.file_findings())


def daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """Daily position summary per buoy."""
    return R.daily_positions(Fleet(spark, root).stored("location_product"))


def sst_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature statistics per buoy without fault codes."""
    fl = Fleet(spark, root)
    return R.sst_daily(fl.stored("sst_product"), fl.temperature_faults)


def sea_state_with_sst(spark: SparkSession, root: str) -> DataFrame:
    """Each spectrum's sea state with the latest temperature before it."""
    fl = Fleet(spark, root)
    return R.sea_state_with_sst(fl.stored("bulk"), fl.stored("sst_product"))


def spectra_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per SPC file: records read and kept, decoded spectra, all-zero spectra
    and spectra without a wave height."""
    fl = Fleet(spark, root)
    return R.spectra_quality(fl.spc_pass.select(*LINE_KEY, "keep"), fl.stored("spectra"), fl.stored("bulk"))
