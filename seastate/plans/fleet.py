"""One fleet's card tables and the products derived from them.

Fleet holds the lazily built DataFrames of every stage, so a job that needs
several products (bulk parameters and their findings, say) plans them from
one shared lineage, and Spark can reuse exchanges across them.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.spectral import BUOY, Layout
from seastate.functions.text import FILE_KEY, LINE_KEY
from seastate.functions.time import epoch_to_ts
from seastate.operators import bulk as bulk_ops
from seastate.operators import catalog, clock, filters, firmware, quality, series
from seastate.operators import spectra as spectral
from seastate.session import work_dir, write_and_read
from seastate.sources.cards import LINE_TABLES, distinct_lines, read_table


class Fleet:
    """Stages of processing for the card tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, devices=None, tables: dict | None = None,
                 layout: Layout = BUOY):
        """devices, when given, restricts every card table to those buoys;
        the filter reaches the Parquet scans.  Buoys never affect each
        other's results, so a restricted fleet gives the same rows for them.
        tables replaces named tables by given DataFrames (for instance the
        lines received so far by a stream).  layout describes the spectral
        records, for firmware with other bins than the usual ones."""
        self.spark = spark
        self.root = root
        self.devices = None if devices is None else [int(d) for d in devices]
        self.overrides = dict(tables or {})
        self.layout = layout

    # ---- sources -------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        df = self.overrides.get(name)
        if df is None:
            df = read_table(self.spark, self.root, name)
        if self.devices is not None and name != "firmware_registry":
            df = df.filter(F.col("device_id").isin(*self.devices))
        return df

    def lines(self, kind: str) -> DataFrame:
        """Raw line table of a kind, copies included."""
        return self.table(LINE_TABLES[kind])

    @cached_property
    def _distinct(self) -> dict:
        return {}

    def distinct(self, kind: str) -> DataFrame:
        """Each line of a kind once (copies combined before the shuffle)."""
        if kind not in self._distinct:
            self._distinct[kind] = distinct_lines(self.lines(kind))
        return self._distinct[kind]

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("firmware_registry")

    @cached_property
    def card_files(self) -> DataFrame:
        return self.table("card_files")

    # ---- files and firmware -------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.file_catalog(self.card_files)

    @cached_property
    def latest(self) -> firmware.Release:
        return firmware.latest_release(self.registry)

    @cached_property
    def firmware(self) -> DataFrame:
        return firmware.scan_firmware(self.lines("SYS"))

    @cached_property
    def resolved(self) -> DataFrame:
        return firmware.resolve_firmware(self.firmware, self.registry, self.latest)

    @cached_property
    def segments(self) -> DataFrame:
        return firmware.segment_versions(self.catalog, self.resolved, self.latest)

    @cached_property
    def assignments(self) -> DataFrame:
        return firmware.assign_versions(self.catalog, self.segments)

    @cached_property
    def orphans(self) -> DataFrame:
        return firmware.orphan_files(self.catalog, self.segments)

    def assigned(self, kind: str) -> DataFrame:
        """Assigned files of one kind with group, compat and filter type."""
        return self.assignments.filter(F.col("kind") == kind).select(
            *FILE_KEY, "version_group", "compat", "iir_type"
        )

    @cached_property
    def version_summary(self) -> DataFrame:
        return firmware.version_summary(self.segments)

    # ---- quality --------------------------------------------------------
    @cached_property
    def spc_records(self) -> DataFrame:
        return spectral.spectral_records(self.distinct("SPC"))

    @cached_property
    def corrupt(self) -> DataFrame:
        return self.corrupt_of(LINE_TABLES)

    def corrupt_of(self, kinds) -> DataFrame:
        """Damaged files of these kinds; reads no other kind's lines."""
        lines = {k: self.lines(k) for k in kinds}
        return quality.corrupt_files(lines, self.spc_records if "SPC" in kinds else None)

    def lost(self, kinds) -> DataFrame:
        """Files of these kinds that are lost whole."""
        return quality.lost_files(self.corrupt_of(kinds))

    def usable(self, kind: str) -> DataFrame:
        """Assigned files of a kind that are not lost to damage."""
        return self.assigned(kind).join(self.lost([kind]), FILE_KEY, "left_anti")

    def field_counts(self, profile: str = "auto") -> DataFrame:
        return quality.validate_field_counts(
            self.lines("FLT"), self.lines("LOC"), self.lines("SST"), self.assigned("FLT"), profile
        )

    @cached_property
    def temperature_faults(self) -> DataFrame:
        return quality.validate_temperature(self.lines("SST"))

    def validate_cards(self, profile: str = "auto") -> DataFrame:
        return self.field_counts(profile).unionByName(self.temperature_faults)

    # ---- spectra --------------------------------------------------------
    @cached_property
    def log_modes(self) -> DataFrame:
        return spectral.detect_log_mode(self.lines("SPC"))

    @cached_property
    def spc_pass(self) -> DataFrame:
        """Records before each file's first fault, with mode and keep flag."""
        return spectral.spc_file_pass(self.distinct("SPC"))

    @cached_property
    def final_averages(self) -> DataFrame:
        return self.spc_pass.filter("keep").select(*LINE_KEY, "tag", "ens_count", "mode")

    @cached_property
    def raw_spectra(self) -> DataFrame:
        recs = spectral.annotate_records(self.distinct("SPC")).filter("is_record")
        recs = recs.join(self.assigned("SPC"), FILE_KEY, "inner")
        return spectral.scan_spectra(recs, self.layout)

    @cached_property
    def density(self) -> DataFrame:
        kept = self.spc_pass.filter("keep").join(self.assigned("SPC"), FILE_KEY, "inner")
        raw = spectral.decode_spectra(kept, self.layout).filter(F.col("t0").isNotNull())
        return spectral.spectral_density(raw, self.layout)

    @cached_property
    def spectra(self) -> DataFrame:
        """Density spectra with their directional moments."""
        return spectral.with_moments(self.density, self.layout)

    @cached_property
    def bulk(self) -> DataFrame:
        return bulk_ops.bulk_parameters(self.spectra, freq=None if self.layout == BUOY else "freq")

    def stored(self, name: str) -> DataFrame:
        """A stage written once to a fresh folder under the checkpoint folder
        and read back: later plans start from the stored table instead of
        re-planning (and recomputing) its whole lineage."""
        if name not in self._stored:
            path = f"{work_dir(self.spark, name)}/{name}"
            self._stored[name] = write_and_read(getattr(self, name)() if callable(getattr(self, name)) else getattr(self, name), path)
        return self._stored[name]

    @cached_property
    def _stored(self) -> dict:
        return {}

    def spectra_product(self, lf_filter: bool = False, names=spectral.DEFAULT_PRODUCTS) -> DataFrame:
        s = spectral.low_frequency_filter(self.spectra, self.layout) if lf_filter else self.spectra
        return spectral.select_components(s, names, keep=["version_group", "epoch", "dof"]).select(
            *LINE_KEY, "version_group", "epoch", "dof", "component", "bin_values"
        )

    # ---- series ---------------------------------------------------------
    @cached_property
    def displacement(self) -> DataFrame:
        return series.scan_displacement(self.lines("FLT"))

    @cached_property
    def anchors(self) -> DataFrame:
        return clock.clock_anchors(self.lines("FLT"))

    @cached_property
    def sst_clock_files(self) -> DataFrame:
        """Anchors or skip reason of every millis-stamped temperature file.
        The file-level table is stored once: the row alignment and the
        skipped-file findings both start from it instead of recomputing the
        anchors (a pass over all displacement lines) twice."""
        files = self.assignments.filter((F.col("kind") == "SST") & (F.col("compat") < 3))
        d = clock.sst_clock_files(self.distinct("SST"), files, self.anchors)
        return write_and_read(d, f"{work_dir(self.spark, 'sst_clock_files')}/files")

    @cached_property
    def sst_alignment(self):
        """(rows, skipped) of temperature files stamped with device millis."""
        d = self.sst_clock_files
        skipped = d.filter(F.col("reason").isNotNull()).select(*FILE_KEY, "reason")
        return clock.aligned_rows(self.distinct("SST"), d), skipped

    def displacement_series(self, drop_lost: bool = True) -> DataFrame:
        """Decoded displacement of assigned FLT files with group and filter
        type; drop_lost leaves out files lost to damage."""
        files = self.usable("FLT") if drop_lost else self.assigned("FLT")
        return self.displacement.join(files, FILE_KEY, "inner")

    def filtered_displacement(self, direction: str = "backward", compats=(1, 2, 3), drop_lost: bool = True) -> DataFrame:
        """Displacement with the groups of the given compat numbers filtered;
        other groups pass unchanged."""
        # The filter reads its series in two passes and passes the other
        # groups through; all three read the same line exchange, which
        # adaptive execution reuses instead of shuffling the lines again.
        s = self.displacement_series(drop_lost)
        cols = [*LINE_KEY, "version_group", "iir_type", "epoch", "x_m", "y_m", "z_m"]
        todo = s.filter(F.col("compat").isin(*compats)).select(*cols)
        rest = s.filter(~F.col("compat").isin(*compats)).select(*cols)
        out = filters.iir_filter(todo, direction).unionByName(rest)
        return out.withColumn("ts", epoch_to_ts("epoch"))

    def displacement_product(self, drop_lost: bool = True) -> DataFrame:
        """Phase-corrected displacement: groups of compat 2 and 3 filtered backward."""
        return self.filtered_displacement("backward", compats=(2, 3), drop_lost=drop_lost).select(
            *LINE_KEY, "version_group", "epoch", "ts", "x_m", "y_m", "z_m"
        )

    def sst_product(self) -> DataFrame:
        """Temperature on GPS time: compat 3 carries epochs, older firmware millis."""
        usable = self.usable("SST")
        epoch_files = usable.filter(F.col("compat") == 3)
        direct = series.scan_sst(self.lines("SST")).join(epoch_files, FILE_KEY, "inner").select(
            *LINE_KEY, "version_group", F.col("time_raw").alias("epoch"), "temp_c"
        )
        rows, _ = self.sst_alignment
        aligned = rows.join(usable.filter(F.col("compat") < 3), FILE_KEY, "inner").select(
            *LINE_KEY, "version_group", F.col("epoch").cast("double").alias("epoch"), "temp_c"
        )
        u = direct.unionByName(aligned).filter(F.col("epoch").isNotNull())
        return u.select(*LINE_KEY, "version_group", "epoch", epoch_to_ts("epoch").alias("ts"), "temp_c")

    def location_product(self) -> DataFrame:
        loc = series.scan_location(self.lines("LOC")).join(self.usable("LOC"), FILE_KEY, "inner")
        return loc.select(*LINE_KEY, "version_group", "epoch", "ts", "lat", "lon")

    def gps_product(self) -> DataFrame:
        gps = series.scan_gps(self.lines("GPS")).join(self.usable("GPS"), FILE_KEY, "inner")
        return gps.select(*LINE_KEY, "version_group", "epoch", "ts", "lat", "lon", *series.GPS_EXTRAS)

    # ---- findings -------------------------------------------------------
    def devices_without_firmware(self) -> DataFrame:
        devices = self.card_files.select("device_id").distinct()
        with_sys = self.catalog.filter(F.col("kind") == "SYS").select("device_id").distinct()
        return devices.join(with_sys, "device_id", "left_anti")

    def file_findings(self, sst_clock: bool = True, kinds=tuple(LINE_TABLES)) -> DataFrame:
        """File-level findings: damaged files of the given kinds, orphans,
        devices without firmware and (with sst_clock) skipped temperature
        files, one row each."""
        parts = [
            self.corrupt_of(kinds).select(*FILE_KEY, F.lit("corrupt_file").alias("rule"), F.col("reason").alias("detail")),
            self.orphans.select(*FILE_KEY, F.lit("orphan_file").alias("rule"), F.col("reason").alias("detail")),
            self.devices_without_firmware().select(
                "device_id", F.lit(None).cast("string").alias("file_name"),
                F.lit("no_firmware").alias("rule"), F.lit("no SYS file").alias("detail"),
            ),
        ]
        if sst_clock:
            _, skipped = self.sst_alignment
            parts.append(skipped.select(*FILE_KEY, F.lit("sst_clock_skipped").alias("rule"), F.col("reason").alias("detail")))
        return reduce(DataFrame.unionByName, parts)
