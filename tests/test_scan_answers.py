"""Known answers of scans, merged logs and file findings on made-up cards."""

import pytest

from seastate.operators import catalog, firmware, quality, series, spectra

LINES = "device_id bigint, file_name string, line_no int, line string"


@pytest.fixture
def lines(spark):
    def make(name, *texts):
        return spark.createDataFrame([(1, name, k, t) for k, t in enumerate(texts, 1)], LINES)

    return make


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_file_catalog(spark):
    files = [("/c/1/0001_FLT.CSV", 1), ("/c/1/a +1_SYS.log", 1), ("/c/1/0001_FLT.CSV.bak", 1), ("/c/1/001_FLT.CSV", 1),
             ("/c/1/0001_flt.csv", 1), ("/c/1/0001_BARO.CSV", 1), ("/c/1/LOST.DIR/0001_FLT.CSV", 1), ("/c/2/0009_SST.csv", 1)]
    cards = spark.createDataFrame([(p, d, p.rsplit("/", 1)[1], 0) for p, d in files], "path string, device_id bigint, file_name string, size_bytes bigint")
    assert rows(catalog.file_catalog(cards), "file_name", "file_no", "kind", "ext") == [("0001_FLT.CSV", "0001", "FLT", "CSV"), ("a +1_SYS.log", "a +1", "SYS", "log")]


def test_scan_displacement(lines):
    flt = lines("0001_FLT.CSV", "1,2,3,4,5,6", "0,100.4,1500,-20,7,0", "400,,1,2,3,0", "800,101.2,1,nan,3,0", "900,101.6,0,0,-1000\r")
    again = flt.unionByName(flt)
    assert rows(series.scan_displacement(again), "line_no", "epoch", "x_m", "y_m", "z_m") == [(2, 100.4, 1.5, -0.02, 0.007), (5, 101.6, 0.0, 0.0, -1.0)]


def test_numbers_and_line_ends(lines):
    odd = lines("0001_LOC.CSV", "h", "5., .5,-.5e1,+7 ,1d,nan", "1e400," + "9" * 400 + "," + "0" * 400 + "1,1.2.3", "1,2\r", "1,2\r\r", "\r", "\r1,2")
    got = {r.line_no: r.field_values for r in series.clean_numeric(odd, "LOC").collect()}
    assert got == {2: [5.0, 0.5, -5.0, 7.0, None, None], 3: [None, None, 1.0, None], 4: [1.0, 2.0], 5: [1.0, None], 6: [], 7: [None, 2.0]}


def test_line_ends_take_no_pattern_search(lines, capsys):
    series.scan_displacement(lines("0001_FLT.CSV", "h", "0,1,2,3,4\r")).explain()
    assert "regexp_replace" not in capsys.readouterr().out


def test_scan_gps_and_temperature(lines):
    gps = lines("0001_GPS.CSV", "h", "5,100,-10,-3000000,20,600000,1.5,20,9000,-3", "6,,1,2,3,4,5,6,7,8")
    assert rows(series.scan_gps(gps), "epoch", "lat", "lon", "elevation_m", "sog_mm_s", "cog_mdeg", "vert_mm_s") == [(100.0, -10.5, 20.1, 1.5, 20.0, 9000.0, -3.0)]
    sst = lines("0001_SST.CSV", "h", "1000,12.25", "2000,", "ovf,12", "3000,1,9")
    got = {r.time_raw: r.temp_c for r in series.scan_sst(sst).collect()}
    assert got == {1000.0: 12.25, 2000.0: None, 3000.0: 1.0}


def test_spectral_records(lines):
    spc = lines("0001_SPC.CSV", "SPECA,0,1,2,3,4", "FFT,1", "SPECA,0,1,2, 16 ,4", "SPEC_AVG,0,1,2,1a,4", "SPECA_CC,0,1,2,3", "SPECA,0,1,2,3,�")
    got = {r.line_no: (r.tag, r.ens_count, r.n_fields) for r in spectra.spectral_records(spc).collect()}
    assert got == {3: ("SPECA", 16, 6), 4: ("SPEC_AVG", None, 6), 5: ("SPECA_CC", None, 5)}


def test_field_counts(spark, lines):
    flt = lines("0001_FLT.CSV", "h", "1,2,3,4,5,6", "1,2,3,4,5,6,7", "").unionByName(lines("0002_FLT.CSV", "h", "1,2,3,4,5,6"))
    loc, sst = lines("0001_LOC.CSV", "1,2,3,4,5", "1,2"), lines("0001_SST.CSV", "1,2,3")
    groups = spark.createDataFrame([(1, "0001_FLT.CSV", 2)], "device_id bigint, file_name string, compat int")
    found = quality.validate_field_counts(flt, loc, sst, groups)
    assert rows(found, "file_name", "line_no", "observed", "expected") == [
        ("0001_FLT.CSV", 3, "7", "6"), ("0001_FLT.CSV", 4, "0", "6"), ("0001_LOC.CSV", 2, "2", "5"), ("0001_SST.CSV", 1, "3", "2"), ("0002_FLT.CSV", 2, "6", "7"),
    ]


def test_corrupt_files(lines):
    spc = lines("0001_SPC.CSV", "h", "SPECA,0,1,2,3,4", "SPECA,0,1,2,x,4", "SPECA,0,1,2,3,�").unionByName(lines("0002_SPC.CSV", "h", "SPECA,0,1,2,3,4"))
    flt, sys = lines("0001_FLT.CSV", "h", "�", "1�"), lines("0001_SYS.CSV", "a", "b", "�")
    found = quality.corrupt_files({"SPC": spc, "FLT": flt, "SYS": sys}, spectra.spectral_records(spc))
    got = {r.file_name: (r.kind, r.first_bad_line, r.reason, r.kept_records) for r in found.collect()}
    assert got == {"0001_SPC.CSV": ("SPC", 3, "bad_count", 1), "0001_FLT.CSV": ("FLT", 2, "damaged", 0), "0001_SYS.CSV": ("SYS", 3, "damaged", None)}


def test_unknown_hashes_count_as_the_latest_release(spark, lines):
    registry = spark.createDataFrame([("aa", "1.0", 0, 0), ("bb", "2.0", 9, 3), ("cc", "dev", None, None)], "sha string, version string, ordinal int, compat int")
    logs_ = lines("0001_SYS.CSV", "x SHA: aa ").unionByName(lines("0002_SYS.CSV", "x SHA: AA")).unionByName(lines("0003_SYS.CSV", "x SHA: zz"))
    found = firmware.resolve_firmware(firmware.scan_firmware(logs_), registry, firmware.latest_release(registry))
    assert rows(found, "file_name", "version", "compat") == [("0001_SYS.CSV", "1.0", 0), ("0002_SYS.CSV", "2.0", 3), ("0003_SYS.CSV", "2.0", 3)]
