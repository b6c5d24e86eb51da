"""Spectral records: selection, decoding, scaling and derived per-bin arrays.

SPC files hold one spectrum per line: tag, device millis, start and end
epoch, ensemble count, then 128 bins of 12 (or, on compat-1 firmware, 16)
interleaved components.  Debug files also hold every running average of an
ensemble; only the completed averages are kept.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions import spectral as S
from seastate.functions.text import (
    FILE_KEY,
    LINE_KEY,
    field_number,
    is_damaged,
    split_fields,
    to_integer,
    to_number,
    trim_space,
)
from seastate.functions.time import epoch_to_ts

RECORD_TAGS = ("SPEC_AVG", "SPECA")  # SPECA also covers SPECA_CC
CLOSING_TAG = "SPECA_CC"
DEBUG_PROBE_LINES = 11
RECORD_FIELDS = 5  # tag, millis, start, end and ensemble count come before the bins
BASE = ["sxx", "syy", "szz", "cxy", "cxz", "cyz", "qxy", "qxz", "qyz"]
EXTRA = ["snn", "czn", "qzn"]
COMPONENTS = BASE + EXTRA
MOMENTS = ["a1", "b1", "a2", "b2"]


def annotate_records(spc: DataFrame) -> DataFrame:
    """Adds the record columns to SPC lines: fields, tag, ens_count, n_fields,
    is_record (a spectral record line) and damaged."""
    line = F.col("line")
    record = (
        (F.col("line_no") >= 2)
        & (line.startswith(RECORD_TAGS[0]) | line.startswith(RECORD_TAGS[1]))
        & ~is_damaged()
    )
    fields = split_fields()
    return spc.select(
        *spc.columns,
        fields.alias("fields"),
        is_damaged().alias("damaged"),
        record.alias("is_record"),
    ).select(
        "*",
        F.get("fields", 0).alias("tag"),
        F.when(F.size("fields") >= 6, to_integer(trim_space(F.get("fields", 4)))).alias("ens_count"),
        F.size("fields").alias("n_fields"),
    )


def spectral_records(spc_distinct: DataFrame) -> DataFrame:
    """Spectral record lines of SPC files with tag and ensemble count."""
    return (
        annotate_records(spc_distinct)
        .filter("is_record")
        .select(*LINE_KEY, "tag", "ens_count", "n_fields")
    )


def debug_line() -> F.Column:
    line = F.col("line")
    return (F.col("line_no").between(1, DEBUG_PROBE_LINES)) & (
        line.startswith("FFT") | line.startswith("SPEC,")
    )


def detect_log_mode(spc_lines: DataFrame) -> DataFrame:
    """debug if one of the first 11 lines starts FFT or SPEC, else production."""
    return spc_lines.groupBy(*FILE_KEY).agg(
        F.when(F.max(debug_line().cast("int")) == 1, "debug").otherwise("production").alias("mode")
    )


def keep_final_averages(records: DataFrame) -> DataFrame:
    """Adds keep: the completed averages of debug files, every record otherwise.

    records holds one file's records per window partition with columns tag,
    ens_count and mode.  A record is a descent when neither it nor the next
    one is a closing record and the next count is lower; within each run of
    consecutive descents the 1st, 3rd, 5th... are kept, as is every closing
    record.  The last average of a file is never completed.
    """
    w = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    nxt_tag = F.lead("tag").over(w)
    nxt_cnt = F.lead("ens_count").over(w)
    descent = (
        (F.col("tag") != CLOSING_TAG)
        & nxt_tag.isNotNull()
        & (nxt_tag != CLOSING_TAG)
        & (nxt_cnt < F.col("ens_count"))
    )
    step1 = records.select("*", F.coalesce(descent, F.lit(False)).alias("_descent"), F.row_number().over(w).alias("_rn"))
    last_plain = F.max(F.when(~F.col("_descent"), F.col("_rn"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pos = F.col("_rn") - F.coalesce(last_plain, F.lit(0))
    keep = (
        (F.col("mode") == "production")
        | (F.col("tag") == CLOSING_TAG)
        | (F.col("_descent") & (pos % 2 == 1))
    )
    return step1.select("*", keep.alias("keep")).drop("_descent", "_rn")


def spc_file_pass(spc_distinct: DataFrame) -> DataFrame:
    """Record lines of SPC files with mode, first fault and keep flag.

    All file-level facts (mode, first fault, keep flags) are window
    functions over one partitioning by file, so after de-duplication the
    pass shuffles the SPC lines once more, by file, and never joins them
    back to per-file aggregates.  Records at or after a file's first fault (a damaged line
    or an unreadable ensemble count) are dropped.
    """
    a = annotate_records(spc_distinct)
    wf = Window.partitionBy(*FILE_KEY)
    bad = F.col("damaged") | (F.col("is_record") & F.col("ens_count").isNull())
    b = a.select(
        "*",
        F.when(F.max(debug_line().cast("int")).over(wf) == 1, "debug").otherwise("production").alias("mode"),
        F.min(F.when(bad, F.col("line_no"))).over(wf).alias("first_bad_line"),
    ).filter(
        F.col("is_record")
        & (F.col("first_bad_line").isNull() | (F.col("line_no") < F.col("first_bad_line")))
    )
    return keep_final_averages(b)


def decode_spectra(records: DataFrame, layout: S.Layout = S.BUOY) -> DataFrame:
    """De-interleaves record lines into raw component arrays.

    records carries fields, compat and the record columns.  The length of a
    bin's block follows from compat.  Each field is parsed once; components are
    then gathered by index, NULL beyond the line or where a block lacks them.
    """
    values = F.transform("fields", lambda x: to_number(x))
    stride = F.lit(layout.usual)
    for compat, block in layout.blocks.items():
        stride = F.when(F.col("compat") == compat, F.lit(block)).otherwise(stride)
    r = records.select("*", values.alias("_vals"), stride.alias("stride"))

    def gather(name):
        places = {block: o[name] for block, o in layout.offsets.items() if name in o}

        def pick(j):
            out = F.lit(None).cast("double")
            for block, offset in places.items():
                out = F.when(F.col("stride") == block, F.get("_vals", RECORD_FIELDS + block * j + offset)).otherwise(out)
            return out

        arr = F.transform(layout.bins(), pick)
        return F.when(F.col("stride").isin(*places), arr).alias(name)

    return r.select(
        *[c for c in records.columns if c not in ("fields", "line")],
        "stride",
        field_number("fields", 2).alias("t0"),
        field_number("fields", 3).alias("tn"),
        *[gather(c) for c in COMPONENTS],
    )


def scan_spectra(records: DataFrame, layout: S.Layout = S.BUOY) -> DataFrame:
    """Raw spectra of assigned files whose start epoch is numeric."""
    d = decode_spectra(records, layout).filter(F.col("t0").isNotNull())
    return d.select(
        *LINE_KEY,
        "version_group",
        "stride",
        "tag",
        "t0",
        "tn",
        "ens_count",
        *COMPONENTS,
    )


def spectral_density(raw: DataFrame, layout: S.Layout = S.BUOY) -> DataFrame:
    """Energy density in m^2/Hz with bins 0-2 masked, dof and frequencies."""

    def scale(name):
        return F.transform(
            name, lambda v, j: F.when(j >= S.MASKED_BINS, v / layout.raw_scale)
        ).alias(name)

    return raw.select(
        *LINE_KEY,
        "version_group",
        F.col("t0").alias("epoch"),
        epoch_to_ts("t0").alias("ts"),
        (2 * F.col("ens_count")).cast("int").alias("dof"),
        layout.freq_axis().alias("freq"),
        *[scale(c) for c in COMPONENTS],
    )


def with_moments(density: DataFrame, layout: S.Layout = S.BUOY) -> DataFrame:
    """Adds a1, b1, a2, b2 per bin."""
    m = S.directional("sxx", "syy", "szz", "cxy", "qxz", "qyz", layout)
    return density.select("*", *[m[k].alias(k) for k in MOMENTS])


def with_coherence(spectra: DataFrame, layout: S.Layout = S.BUOY) -> DataFrame:
    """Adds gxz, gyz and g per bin (spectra must carry a1 and b1)."""
    c = S.coherences("sxx", "syy", "szz", "cxz", "cyz", "qxz", "qyz", "a1", "b1", layout)
    return spectra.select("*", *[c[k].alias(k) for k in ("gxz", "gyz", "g")])


def low_frequency_filter(spectra: DataFrame, layout: S.Layout = S.BUOY) -> DataFrame:
    """Weights the nine base spectra by g below the coherence peak.

    cutoff_bin is the lowest bin with the largest g.  The directional moments
    are not recomputed.
    """
    c = with_coherence(spectra, layout) if "g" not in spectra.columns else spectra
    c = c.withColumn("cutoff_bin", (F.array_position("g", F.array_max("g")) - 1).cast("int"))
    return c.withColumns({name: S.weight_below(name, "g", "cutoff_bin") for name in BASE})


# Product names, their canonical spelling and the default product set.
PRODUCTS = ["Sxx", "Syy", "Szz", "Cxy", "Cxz", "Cyz", "Qxy", "Qxz", "Qyz", "a1", "b1", "a2", "b2"]
DEFAULT_PRODUCTS = ["Szz", "a1", "b1", "a2", "b2", "Sxx", "Syy", "Qxz", "Qyz", "Cxy"]


def canonical_products(names) -> list[str]:
    """Canonical product names for user spellings.

    Case is ignored and so is the order of the two axis letters (czx means
    Cxz).  'all' means the default set.  Unknown names raise ValueError.
    """
    if isinstance(names, str):
        names = [names]
    lookup = {}
    for p in PRODUCTS:
        lookup[p.lower()] = p
        if p[0] in "SCQ":
            lookup[(p[0] + p[2] + p[1]).lower()] = p
    out: list[str] = []
    unknown = []
    for n in names:
        key = str(n).strip().lower()
        picked = DEFAULT_PRODUCTS if key == "all" else [lookup.get(key)]
        if picked == [None]:
            unknown.append(n)
            continue
        for p in picked:
            if p not in out:
                out.append(p)
    if unknown:
        raise ValueError(f"unknown spectral products: {unknown}; known: {PRODUCTS} or all")
    return out


def select_components(spectra: DataFrame, names, keep=()) -> DataFrame:
    """Long form by product: one row per record and requested product."""
    products = canonical_products(names)
    pairs = F.array(
        *[F.struct(F.lit(p).alias("component"), F.col(p.lower()).alias("bin_values")) for p in products]
    )
    # inline_outer: no inferred size filter for the optimizer to push below
    # the spectral decoding.
    return spectra.select(*LINE_KEY, *keep, F.inline_outer(pairs))
