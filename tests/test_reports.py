"""Report jobs agree with direct computations on the decoded stages."""

from seastate.plans import jobs
from seastate.plans.fleet import Fleet


def test_spectra_quality_counts(spark, tables):
    root = tables("odd")
    fl = Fleet(spark, root)
    q = {(r["device_id"], r["file_name"]): r for r in jobs.spectra_quality(spark, root).collect()}
    spectra = fl.spectra.select("device_id", "file_name", "szz").collect()
    bulk = fl.bulk.select("device_id", "file_name", "hm0").collect()
    records = fl.spc_pass.select("device_id", "file_name", "keep").collect()
    for key, r in q.items():
        recs = [x for x in records if (x[0], x[1]) == key]
        specs = [x for x in spectra if (x[0], x[1]) == key]
        assert r["n_records"] == len(recs)
        assert r["n_kept"] == sum(1 for x in recs if x["keep"])
        assert r["n_spectra"] == len(specs)
        assert r["n_zero_energy"] == sum(1 for x in specs if all((v or 0.0) == 0.0 for v in x["szz"]))
        assert r["n_no_hm0"] == sum(1 for x in bulk if (x[0], x[1]) == key and x["hm0"] is None)
    assert sum(r["n_spectra"] for r in q.values()) == len(spectra)


def test_findings_summary_counts_each_source(spark, data_root):
    from collections import Counter

    root = f"{data_root}/sf0.01"
    got = {(r["device_id"], r["rule"]): r["n"] for r in jobs.findings_summary(spark, root).collect()}
    want = Counter()
    for r in jobs.validate_cards(spark, root).collect():
        want[(r["device_id"], r["rule"])] += 1
    for r in jobs.corrupt_files(spark, root).collect():
        want[(r["device_id"], "corrupt_file")] += 1
    for r in jobs.orphan_files(spark, root).collect():
        want[(r["device_id"], "orphan_file")] += 1
    _, skipped = Fleet(spark, root).sst_alignment
    for r in skipped.collect():
        want[(r["device_id"], "sst_clock_skipped")] += 1
    listed = {r["device_id"] for r in Fleet(spark, root).card_files.select("device_id").collect()}
    with_sys = {r["device_id"] for r in jobs.file_catalog(spark, root).collect() if r["kind"] == "SYS"}
    for d in listed - with_sys:
        want[(d, "no_firmware")] += 1
    assert got == dict(want)


def _rank_ok(values, v, q, tol):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return v in values and at_most >= (q - tol) * n and below <= (q + tol) * n


def test_hm0_percentiles_meet_rank_bounds(spark, data_root):
    import random

    from seastate.plans import reports as R

    rnd = random.Random(5)
    rows = [(d, f"{i:04d}_SPC.CSV", 2, 1.7e9 + i * 1800.0 + d, rnd.lognormvariate(0, 0.5))
            for d in (1, 2) for i in range(3000)]
    bulk = spark.createDataFrame(rows, "device_id bigint, file_name string, line_no int, epoch double, hm0 double")
    from seastate.functions.time import epoch_month
    months = {}
    for r in bulk.select("device_id", epoch_month("epoch").alias("m"), "hm0").collect():
        months.setdefault((r[0], r[1]), []).append(r[2])
    for r in R.hm0_quantiles_monthly(bulk).collect():
        vals = months[(r["device_id"], r["month"])]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, 0.01)
    fleet = {}
    for (d, m), v in months.items():
        fleet.setdefault(m, []).extend(v)
    for r in R.fleet_hm0_quantiles(bulk).collect():
        vals = fleet[r["month"]]
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.999, "p999")):
            assert _rank_ok(vals, r[col], q, 0.005)
