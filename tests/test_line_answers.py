"""Known answers of the line-level operators on small made-up cards."""

import pytest

from seastate.functions.time import calendar_columns
from seastate.operators import clock, firmware, quality, series, spectra
from seastate.operators.catalog import file_catalog

LINES = "device_id bigint, file_name string, line_no int, line string"


def lines(spark, file_name, texts, device_id=1, start=1):
    return spark.createDataFrame(
        [(device_id, file_name, start + i, t) for i, t in enumerate(texts)], LINES
    )


def test_calendar_columns(spark):
    df = spark.createDataFrame([(1666809098.0,), (1610000000.1,)], "epoch double")
    r = df.select(*calendar_columns("epoch")).collect()
    assert tuple(r[0]) == (2022, 10, 26, 18, 31, 38, 0)
    assert r[1]["millisecond"] == 99


def test_decimal_degrees_and_junk_cells(spark):
    loc = lines(spark, "0001_LOC.CSV", ["epoch,a,b,c,d", "100,37,3000000,-122,-1500000",
                                       "101,nan,5,1.#INF,2", "ovf,1,2,3,4", "102,9e999x,,-,1d\r"])
    r = series.scan_location(loc).orderBy("line_no").collect()
    assert [x["line_no"] for x in r] == [2, 3, 5]
    assert r[0]["lat"] == pytest.approx(37.5) and r[0]["lon"] == pytest.approx(-122.25)
    assert r[1]["lat"] is None and r[1]["lon"] is None
    assert r[2]["lat"] is None and r[2]["lon"] is None


def test_clean_numeric_rules(spark):
    df = lines(spark, "0001_SST.CSV", ["h", " 12.5 ,1e999", "", "-3,+.5,1.,1e3"])
    r = {x["line_no"]: x for x in series.clean_numeric(df, "SST").collect()}
    assert r[2]["field_values"] == [12.5, None]
    assert r[3]["n_fields"] == 0 and r[3]["field_values"] == []
    assert r[4]["field_values"] == [-3.0, 0.5, 1.0, 1000.0]


def spc_line(tag, count, n_bins=128, stride=12):
    return ",".join([tag, "1000", "1700000000.0", "1700000100.0", str(count)] + ["1"] * (n_bins * stride))


def kept_counts(spark, tags_counts, first_line="type,millis,t0,tn,n"):
    texts = [first_line, "FFT,1,2,3"] + [spc_line(t, c) for t, c in tags_counts]
    df = lines(spark, "0001_SPC.CSV", texts)
    out = spectra.spc_file_pass(df).filter("keep").orderBy("line_no").collect()
    return [x["line_no"] - 3 for x in out]


def test_final_averages_of_debug_files(spark):
    assert kept_counts(spark, [("SPEC_AVG", c) for c in (1, 2, 3, 1, 2, 3)]) == [2]
    assert kept_counts(spark, [("SPEC_AVG", c) for c in (3, 2, 1, 0)]) == [0, 2]
    assert kept_counts(spark, [("SPEC_AVG", 1), ("SPEC_AVG", 2), ("SPECA_CC", 2), ("SPEC_AVG", 1)]) == [2]


def test_log_mode_probe_window(spark):
    filler = [spc_line("SPECA", 1)] * 9
    eleven = lines(spark, "0001_SPC.CSV", ["h"] + filler + ["FFT,1"])
    twelve = lines(spark, "0002_SPC.CSV", ["h"] + filler + [spc_line("SPECA", 1), "FFT,1"])
    modes = {r["file_name"]: r["mode"] for r in spectra.detect_log_mode(eleven.unionByName(twelve)).collect()}
    assert modes == {"0001_SPC.CSV": "debug", "0002_SPC.CSV": "production"}


def test_unwrap_millis(spark):
    df = lines(spark, "0001_SST.CSV", ["millis,sst", "4294967000,10.0", "200,10.1", "60200,10.2"])
    r = clock.unwrap_millis(df).orderBy("line_no").collect()
    assert [x["millis_unwrapped"] for x in r] == [4294967000, 4294967495, 4295027495]


def flt_rows(n, ms0=1000, e0=1700000000.0, step_ms=400):
    return ["millis,epoch,x,y,z,flag"] + [
        f"{ms0 + i * step_ms},{e0 + i * step_ms / 1000:.3f},1,2,3,0" for i in range(n)
    ]


def test_clock_anchor_validity(spark):
    a = lines(spark, "0001_FLT.CSV", flt_rows(10))
    b = lines(spark, "0002_FLT.CSV", flt_rows(11))
    r = {x["file_name"]: x for x in clock.clock_anchors(a.unionByName(b)).collect()}
    assert not r["0001_FLT.CSV"]["valid"] and r["0001_FLT.CSV"]["idx1"] == 9
    assert r["0002_FLT.CSV"]["valid"] and r["0002_FLT.CSV"]["n_pairs"] == 11


def test_align_sst_clock(spark):
    anchors = spark.createDataFrame(
        [(1, "0001_FLT.CSV", "0001", 1000.0, 1700000000.0, 5000.0, 1700000004.0, 10, 11, True)],
        "device_id bigint, file_name string, file_no string, ms0 double, e0 double, ms1 double, e1 double, "
        "idx1 int, n_pairs int, valid boolean",
    )
    sst = lines(spark, "0001_SST.CSV", ["millis,sst", "3500,10.5", "9000,1"])
    files = spark.createDataFrame([(1, "0001_SST.CSV", "0001")], "device_id bigint, file_name string, file_no string")
    rows, skipped = clock.align_sst_clock(sst, files, anchors)
    assert [r["epoch"] for r in rows.orderBy("line_no").collect()] == [1700000002, 1700000008]
    assert skipped.count() == 0


def test_temperature_fault_is_exact_text(spark):
    df = lines(spark, "0001_SST.CSV", ["millis,sst", "1000,1", "2000,1.00", "3000,1\r"])
    assert sorted(r["line_no"] for r in quality.validate_temperature(df).collect()) == [2, 4]


def sys_file(hash_line_no, total=90, name="0001_SYS.CSV", device_id=1):
    texts = [f"{i:08d} log: line" for i in range(1, total + 1)]
    texts[hash_line_no - 1] = f"{hash_line_no:08d} app SHA: ABC123 "
    return texts


def test_firmware_probe_stops_after_line_81(spark):
    a = lines(spark, "0001_SYS.CSV", sys_file(81))
    b = lines(spark, "0002_SYS.CSV", sys_file(82))
    r = {x["file_name"]: x["sha"] for x in firmware.scan_firmware(a.unionByName(b)).collect()}
    assert r == {"0001_SYS.CSV": "ABC123", "0002_SYS.CSV": None}


def test_version_groups_follow_compat_and_filter_type(spark):
    registry = spark.createDataFrame(
        [("H2", "1.5.1", 4, 2), ("H3", "1.13.0", 19, 3)], "sha string, version string, ordinal int, compat int"
    )
    texts = {
        "0001_SYS.CSV": ["x SHA: H2", "x iir weight type: 0"],
        "0002_SYS.CSV": ["no firmware line here"],
        "0003_SYS.CSV": ["x SHA: H2", "x iir weight type: 1"],
        "0004_SYS.CSV": ["x SHA: H2"],
    }
    df = None
    for name, t in texts.items():
        part = lines(spark, name, t)
        df = part if df is None else df.unionByName(part)
    cards = spark.createDataFrame(
        [(f"/data/cards/1/{n}", 1, n, 10) for n in texts], "path string, device_id bigint, file_name string, size_bytes bigint"
    )
    latest = firmware.latest_release(registry)
    seg = firmware.segment_versions(file_catalog(cards), firmware.resolve_firmware(
        firmware.scan_firmware(df), registry, latest), latest)
    groups = [r["version_group"] for r in seg.orderBy("file_name").collect()]
    assert groups == [0, 0, 1, 2]
