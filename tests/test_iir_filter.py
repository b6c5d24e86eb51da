"""The chunked Spark filter equals the plain sequential recurrence."""

import numpy as np
import pytest

from seastate.operators.filters import BLOCK, IIR_SECTIONS, STATE, end_state, filter_sequential, iir_filter, run_chunk

SCHEMA = ("device_id bigint, file_name string, line_no int, version_group int, iir_type int, "
          "x_m double, y_m double, z_m double")


def test_impulse_responses():
    imp = np.zeros(5)
    imp[0] = 1.0
    assert filter_sequential(imp, 0)[:3] == pytest.approx([0.8972684452, -0.1944358293, -0.1730923868])
    assert filter_sequential(imp, 1)[:3] == pytest.approx([0.9430391609, -0.1104948083, -0.1036726883])
    assert filter_sequential(imp, 2)[:3] == pytest.approx([0.6012434213, 0.4480510788, -0.3646994229])


def series_rows(rng, device_id, group, iir, files):
    rows, values = [], []
    for f, n in files:
        for i in range(n):
            v = rng.normal(size=3) * 0.3
            rows.append((device_id, f, i + 2, group, iir, *map(float, v)))
            values.append(v)
    return rows, np.array(values)


@pytest.mark.parametrize("direction", ["forward", "backward", "filtfilt"])
def test_chunked_filter_matches_recurrence(spark, direction):
    rng = np.random.default_rng(7)
    rows, expected = [], {}
    for dev, iir in ((1, 0), (2, 1), (3, 2)):
        r, v = series_rows(rng, dev, 0, iir, [("0001_FLT.CSV", 1300), ("0002_FLT.CSV", 1200)])
        rows += r
        if direction in ("forward", "filtfilt"):
            v = np.column_stack([filter_sequential(v[:, k], iir) for k in range(3)])
        if direction in ("backward", "filtfilt"):
            v = np.column_stack([filter_sequential(v[::-1, k], iir)[::-1] for k in range(3)])
        expected[dev] = v
    df = spark.createDataFrame(rows, SCHEMA)
    out = iir_filter(df, direction, chunk_lines=1000).orderBy("device_id", "file_name", "line_no").collect()
    for dev in (1, 2, 3):
        got = np.array([[r["x_m"], r["y_m"], r["z_m"]] for r in out if r["device_id"] == dev])
        want = expected[dev]
        assert got.shape == want.shape
        assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_phase_correct_on_tables_matches_recurrence(spark, data_root):
    from seastate.plans import jobs
    from seastate.plans.fleet import Fleet

    root = f"{data_root}/sf0.01"
    fl = Fleet(spark, root)
    series = fl.displacement_series(drop_lost=False).select(
        "device_id", "file_name", "line_no", "version_group", "compat", "iir_type", "x_m", "y_m", "z_m"
    ).collect()
    got = {(r["device_id"], r["file_name"], r["line_no"]): (r["x_m"], r["y_m"], r["z_m"])
           for r in jobs.phase_correct(spark, root).collect()}
    groups = {}
    for r in series:
        groups.setdefault((r["device_id"], r["version_group"]), []).append(r)
    checked = 0
    for rows in groups.values():
        rows.sort(key=lambda r: (r["file_name"], r["line_no"]))
        v = np.array([[r["x_m"], r["y_m"], r["z_m"]] for r in rows])
        if rows[0]["compat"] >= 2:
            v = np.column_stack([filter_sequential(v[::-1, k], rows[0]["iir_type"])[::-1] for k in range(3)])
            checked += 1
        g = np.array([got[(r["device_id"], r["file_name"], r["line_no"])] for r in rows])
        assert np.allclose(g, v, rtol=1e-6, atol=1e-9)
    assert checked > 0


def test_type_1_stays_exact_on_long_series():
    """Against the stated sections in extended precision."""
    x = np.random.default_rng(3).normal(size=150_000) * 0.3
    (b0, b1, b2, a1, a2), (c0, c1, c2, d1, d2) = np.array(IIR_SECTIONS[1], np.longdouble)
    x1 = x2 = u1 = u2 = y1 = y2 = np.longdouble(0)
    want = np.empty(len(x), np.longdouble)
    for n, v in enumerate(x.astype(np.longdouble)):
        u = b0 * v + b1 * x1 + b2 * x2 - a1 * u1 - a2 * u2
        want[n] = c0 * u + c1 * u1 + c2 * u2 - d1 * y1 - d2 * y2
        x2, x1, u2, u1, y2, y1 = x1, v, u1, u, y1, want[n]
    in_blocks = run_chunk(x[:, None], np.zeros((STATE, 1)), 1)[:, 0]
    for got in (filter_sequential(x, 1), in_blocks):
        assert np.all(np.abs(got - want) <= np.maximum(1e-9, 1e-6 * np.abs(want)))


@pytest.mark.parametrize("n", [1, 5, BLOCK - 1, BLOCK, 3 * BLOCK, 3 * BLOCK + 7])
@pytest.mark.parametrize("iir", [0, 1, 2])
def test_blocks_continue_from_a_state(n, iir):
    x = np.random.default_rng(n).normal(size=(900 + n, 3))
    start = end_state(x[:900], np.zeros((STATE, 3)), iir)
    whole = np.column_stack([filter_sequential(x[:, k], iir) for k in range(3)])
    assert np.allclose(run_chunk(x[900:], start, iir), whole[900:], rtol=1e-9, atol=1e-10)
