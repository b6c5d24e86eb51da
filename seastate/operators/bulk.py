"""Bulk sea-state parameters of each spectrum.

Each parameter reduces the frequency axis of one record, so the whole
module is narrow: no shuffle, one pass over the spectra.  Shared
intermediates (m0, m1, the peak bin, the mean moments) are named in an
earlier projection rather than recomputed inside each formula.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions import spectral as S
from seastate.functions.text import LINE_KEY

BULK_COLUMNS = ["hm0", "tm01", "tp", "mean_dir", "peak_dir", "mean_spread", "peak_spread"]


def spectral_moments(spectra: DataFrame, freq=None) -> DataFrame:
    """Adds m0, m1, a1_w, b1_w (trapezoid moments from bin 3 up) to spectra
    that carry szz, a1 and b1."""
    m = spectra.select(
        "*",
        S.trapezoid("szz", None, freq).alias("m0"),
        S.trapezoid("szz", S.freq_weight(freq), freq).alias("m1"),
        S.trapezoid("szz", "a1", freq).alias("_ma1"),
        S.trapezoid("szz", "b1", freq).alias("_mb1"),
    )
    return m.select(
        *[c for c in m.columns if c not in ("_ma1", "_mb1")],
        S.safe_div(F.col("_ma1"), F.col("m0")).alias("a1_w"),
        S.safe_div(F.col("_mb1"), F.col("m0")).alias("b1_w"),
    )


def mean_moments(spectra: DataFrame) -> DataFrame:
    """Adds a1m, b1m and method.

    With Sxx present: a1m = mean(Qxz) / sqrt(mean(Szz) (mean(Sxx) + mean(Syy))),
    b1m likewise with Qyz (method cross).  Without it, the energy-weighted
    a1_w and b1_w (method weighted).
    """
    has_sxx = F.col("sxx").isNotNull()
    root = F.sqrt(S.bin_mean("szz") * (S.bin_mean("sxx") + S.bin_mean("syy")))
    return spectra.select(
        "*",
        F.when(has_sxx, S.safe_div(S.bin_mean("qxz"), root)).otherwise(F.col("a1_w")).alias("a1m"),
        F.when(has_sxx, S.safe_div(S.bin_mean("qyz"), root)).otherwise(F.col("b1_w")).alias("b1m"),
        F.when(has_sxx, "cross").otherwise("weighted").alias("method"),
    )


def spectral_peak(spectra: DataFrame, freq=None) -> DataFrame:
    """Adds peak_bin, fp, szz_p, a1_p and b1_p (NULL values at the peak as 0)."""
    p = spectra.select("*", S.peak_bin("szz").alias("peak_bin"))
    fp = F.col("peak_bin") * F.lit(S.BUOY.df) if freq is None else F.get(F.col(freq), F.col("peak_bin"))
    return p.select(
        "*",
        fp.cast("double").alias("fp"),
        S.at0("szz", F.col("peak_bin")).alias("szz_p"),
        S.at0("a1", F.col("peak_bin")).alias("a1_p"),
        S.at0("b1", F.col("peak_bin")).alias("b1_p"),
    )


def bulk_columns() -> list:
    """The seven bulk parameters from the columns added above."""
    return [
        S.finite_once(4 * F.sqrt("m0")).alias("hm0"),
        S.safe_div(F.col("m0"), F.col("m1")).alias("tm01"),
        S.safe_div(F.lit(1.0), F.col("fp")).alias("tp"),
        S.direction(F.col("a1m"), F.col("b1m")).alias("mean_dir"),
        S.direction(F.col("a1_p"), F.col("b1_p")).alias("peak_dir"),
        S.spread(F.col("a1m"), F.col("b1m")).alias("mean_spread"),
        S.spread(F.col("a1_p"), F.col("b1_p")).alias("peak_spread"),
    ]


def with_bulk_inputs(spectra: DataFrame, freq=None) -> DataFrame:
    """Moments, mean moments and the peak of spectra that carry szz, sxx,
    syy, qxz, qyz, a1 and b1."""
    return spectral_peak(mean_moments(spectral_moments(spectra, freq)), freq)


def bulk_parameters(spectra: DataFrame, keys=None, freq=None) -> DataFrame:
    """Time and the seven bulk parameters of every spectrum."""
    keys = keys or [*LINE_KEY, "version_group", "epoch", "ts"]
    return with_bulk_inputs(spectra, freq).select(*keys, *bulk_columns())


def noise_filtered_bulk(spectra: DataFrame, layout: S.Layout = S.BUOY) -> DataFrame:
    """Bulk parameters of spectra after the low-frequency filter, beside the
    wave height and peak period before it."""
    from seastate.operators.spectra import low_frequency_filter

    plain = spectral_peak(spectral_moments(spectra, "freq"), "freq")
    before = {"hm0": "hm0_unfiltered", "tp": "tp_unfiltered"}
    own = [c.alias(before[n]) for n, c in zip(BULK_COLUMNS, bulk_columns()) if n in before]
    both = low_frequency_filter(plain.select(*spectra.columns, *own), layout)
    keys = [*LINE_KEY, "version_group", "epoch", *before.values()]
    out = bulk_parameters(both, keys, freq="freq")
    return out.select(*keys[:-2], *BULK_COLUMNS, *before.values())


def bulk_from_exports(exports: DataFrame) -> DataFrame:
    """Bulk parameters of exported records (one row per device, version
    group and record), with frequencies from the export header.

    Parameters whose products were not exported are null: hm0, tm01 and tp need
    Szz, the peak's direction and spread a1 and b1 too, the means either those
    or Sxx, Syy, Qxz and Qyz.
    """
    from seastate.operators.spectra import PRODUCTS

    wide = exports.groupBy("device_id", "version_group", "record").pivot("component", PRODUCTS).agg(
        F.first("bin_values")
    )
    meta = exports.groupBy("device_id", "version_group", "record").agg(
        F.first("epoch").alias("epoch"), F.first("freq").alias("freq")
    )
    w = wide.join(meta, ["device_id", "version_group", "record"])
    w = w.select("device_id", "version_group", "record", "epoch", "freq",
                 *[F.col(p).alias(p.lower()) for p in PRODUCTS])
    keys = ["device_id", "version_group", "record", "epoch"]
    out = with_bulk_inputs(w, freq="freq").select("*", *bulk_columns())
    has = lambda names: reduce(lambda a, b: a & b, (F.col(n).isNotNull() for n in names))
    energy, moments = has(["szz"]), has(["szz", "a1", "b1"])
    means = F.when(F.col("sxx").isNull(), moments).otherwise(has(["szz", "syy", "qxz", "qyz"]))
    known = {"hm0": energy, "tm01": energy, "tp": energy, "peak_dir": moments, "peak_spread": moments, "mean_dir": means, "mean_spread": means}
    return out.select(*keys, *(F.when(known[c], F.col(c)).alias(c) for c in BULK_COLUMNS))
