"""Exported spectral tables made up by hand, of four bins more than the three
masked ones, read in splits of a few bytes."""

import math

import pytest

from seastate.operators.bulk import bulk_from_exports
from seastate.sources.exports import read_spectral_exports

HEAD = "# year,month,day,hour,min,sec,milisec,dof,0.0,0.1,0.2,0.3,0.4,0.5"
TIMES = ("2025 , 04 , 01 , 00 , 00 , 00 , 000 , 32", "2025,4,1,0,30,1,500,30")
TABLES = {
    "Szz": ("nan , nan , nan , 2.000e+00 , 4.000e+00 , 1.000e+00", "nan,nan,nan,1,nan,1\r"),
    "a1": ("nan , nan , nan , 0.5 , 0.6 , 0.5", "0,0,0,0.1,0.2,0.3"),
    "b1": ("nan , nan , nan , 0.0 , 0.0 , 0.0", "0,0,0,0.1,0.2,0.3"),
}


@pytest.fixture
def exported(spark, tmp_path):
    def write(names):
        for name in names:
            folder = tmp_path / f"component={name}/device_id=1000000000/version_group=2/file={name}.csv"
            folder.mkdir(parents=True)
            lines = [HEAD, *(f"{t}{' , ' if ' ' in t else ','}{v}" for t, v in zip(TIMES, TABLES[name]))]
            (folder / "part-0").write_text(lines[0] + "\n" + lines[1] + "\n")  # a table in two parts
            (folder / "part-1").write_text(lines[2])
        return read_spectral_exports(spark, str(tmp_path))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    yield write
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_values_times_and_frequencies(exported):
    rows = {(r.component, r.record): r for r in exported(TABLES).collect()}
    assert rows.keys() == {(c, k) for c in TABLES for k in (0, 1)}
    first, second = rows["Szz", 0], rows["Szz", 1]
    assert (first.device_id, first.version_group, first.dof, first.epoch) == (1000000000, 2, 32, 1743465600.0)
    assert (second.dof, second.epoch) == (30, 1743465600.0 + 1801.5)
    assert first.freq == [0.0, 0.1, 0.2, 0.3, 0.4, 0.5]
    assert first.bin_values == [0, 0, 0, 2, 4, 1] and second.bin_values == [0, 0, 0, 1, 0, 1]


def test_bulk_without_cross_spectra(exported):
    r = bulk_from_exports(exported(TABLES)).orderBy("record").first()
    m0 = 0.1 * (3 + 2.5)
    ma = 0.1 * ((1 + 2.4) / 2 + (2.4 + 0.5) / 2)
    assert (r.hm0, r.tp) == (pytest.approx(4 * math.sqrt(m0)), pytest.approx(2.5))
    assert (r.mean_dir, r.peak_dir) == (pytest.approx(270), pytest.approx(270))
    assert r.mean_spread == pytest.approx(math.degrees(math.sqrt(2 - 2 * ma / m0)))


def test_bulk_of_energy_alone(exported):
    for r in bulk_from_exports(exported(["Szz"])).collect():
        assert r.hm0 > 0 and r.tm01 > 0 and r.tp > 0
        assert r.mean_dir is r.peak_dir is r.mean_spread is r.peak_spread is None
