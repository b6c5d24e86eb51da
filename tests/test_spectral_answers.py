"""Known answers of the spectral formulas on hand-built records."""

import math

import pytest
from pyspark.sql import functions as F

from seastate.functions import spectral as S
from seastate.operators import bulk as B
from seastate.operators import spectra as SP

NF = S.BUOY.nf


def spectra_frame(spark, records):
    """records: list of dicts component -> list of 128 values (density units)."""
    rows = []
    for i, rec in enumerate(records):
        row = {"device_id": 1, "file_name": "0001_SPC.CSV", "line_no": i + 2, "version_group": 0,
               "epoch": 1.7e9 + i, "ts": None}
        for c in SP.COMPONENTS:
            row[c] = rec.get(c, [0.0] * NF if c in SP.BASE else None)
        rows.append(row)
    schema = ("device_id bigint, file_name string, line_no int, version_group int, epoch double, ts timestamp, "
              + ", ".join(f"{c} array<double>" for c in SP.COMPONENTS))
    df = spark.createDataFrame(rows, schema)
    return SP.with_moments(df)


def one_bin(j, v, base=0.0):
    a = [base] * NF
    a[j] = v
    return a


def bulk_of(spark, records):
    return B.bulk_parameters(spectra_frame(spark, records)).orderBy("line_no").collect()


def test_wave_height_period_of_single_bin(spark):
    r = bulk_of(spark, [{"szz": one_bin(10, 25.6)}, {"szz": one_bin(3, 51.2)}])
    assert r[0]["hm0"] == pytest.approx(2.0)
    assert r[0]["tm01"] == pytest.approx(10.24)
    assert r[0]["tp"] == pytest.approx(10.24)
    assert r[1]["hm0"] == pytest.approx(2.0)  # an end bin has half weight


def test_hm0_scales_with_square_root_of_energy(spark):
    z = [math.exp(-((j - 20) / 6.0) ** 2) for j in range(NF)]
    r = bulk_of(spark, [{"szz": z}, {"szz": [9 * v for v in z]}])
    assert r[1]["hm0"] == pytest.approx(3 * r[0]["hm0"])
    assert r[1]["tm01"] == pytest.approx(r[0]["tm01"])


def test_peak_ties_go_to_lowest_bin(spark):
    z = [0.0] * NF
    z[10] = z[20] = 5.0
    p = B.spectral_peak(spectra_frame(spark, [{"szz": z}])).first()
    assert p["peak_bin"] == 10


def test_all_zero_spectrum(spark):
    r = bulk_of(spark, [{}])[0]
    assert r["hm0"] == 0.0
    assert r["peak_dir"] == pytest.approx(270.0)
    assert r["peak_spread"] == pytest.approx(81.028468, abs=1e-6)
    assert r["tm01"] is None and r["tp"] is None
    assert r["mean_dir"] is None and r["mean_spread"] is None


@pytest.mark.parametrize("a,b,want", [(1, 0, 270.0), (0, 1, 180.0), (-1, 0, 90.0), (0, -1, 360.0)])
def test_direction(spark, a, b, want):
    v = spark.range(1).select(S.direction(F.lit(float(a)), F.lit(float(b))).alias("d")).first()["d"]
    assert v == pytest.approx(want)


@pytest.mark.parametrize("a,want", [(1.0, 0.0), (0.5, 57.295780), (0.0, 81.028468), (2.0, None)])
def test_spread(spark, a, want):
    v = spark.range(1).select(S.spread(F.lit(a), F.lit(0.0)).alias("s")).first()["s"]
    if want is None:
        assert v is None
    else:
        assert v == pytest.approx(want, abs=1e-6)


def test_directional_moments_and_coherence(spark):
    rec = {"sxx": [3.0] * NF, "syy": [1.0] * NF, "szz": [4.0] * NF, "qxz": [2.0] * NF,
           "qyz": [1.0] * NF, "cxy": [1.0] * NF}
    df = SP.with_coherence(spectra_frame(spark, [rec])).first()
    assert df["a1"][5] == pytest.approx(0.5)
    assert df["b1"][5] == pytest.approx(0.25)
    assert df["a2"][5] == pytest.approx(0.5)
    assert df["b2"][5] == pytest.approx(0.5)
    assert df["gxz"][5] == pytest.approx(1 / 3)
    assert df["gyz"][5] == pytest.approx(0.25)
    assert df["g"][5] == pytest.approx(0.316667, abs=1e-6)


def test_density_masks_low_bins_and_sets_dof(spark):
    raw = {"device_id": 1, "file_name": "0001_SPC.CSV", "line_no": 2, "version_group": 0, "t0": 1.7e9,
           "ens_count": 15}
    for c in SP.COMPONENTS:
        raw[c] = [9765.625] * NF if c in SP.BASE else None
    schema = ("device_id bigint, file_name string, line_no int, version_group int, t0 double, ens_count int, "
              + ", ".join(f"{c} array<double>" for c in SP.COMPONENTS))
    d = SP.spectral_density(spark.createDataFrame([raw], schema)).first()
    assert d["szz"][:4] == [None, None, None, 1.0]
    assert d["dof"] == 30
    assert d["freq"][1] == S.BUOY.df


def test_low_frequency_filter_weights_below_cutoff(spark):
    szz = [4.0] * NF
    sxx = [3.0] * NF
    qxz = [2.0] * NF
    qxz[40] = 3.0  # coherence peaks at bin 40
    rec = {"sxx": sxx, "syy": [1.0] * NF, "szz": szz, "qxz": qxz, "qyz": [1.0] * NF, "cxy": [1.0] * NF}
    out = SP.low_frequency_filter(spectra_frame(spark, [rec])).first()
    assert out["cutoff_bin"] == 40
    assert out["szz"][10] == pytest.approx(4.0 * out["g"][10])
    assert out["szz"][40] == 4.0 and out["szz"][100] == 4.0


def test_product_names():
    assert SP.canonical_products(["czx", "QYX", "szz", "Szz"]) == ["Cxz", "Qxy", "Szz"]
    assert SP.canonical_products("ALL") == SP.DEFAULT_PRODUCTS
    with pytest.raises(ValueError):
        SP.canonical_products(["Sxz"])
