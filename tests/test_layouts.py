"""Records of other bins than the buoy's, worked out by hand."""

import math
from dataclasses import replace

import pytest

from seastate.functions.spectral import BUOY
from seastate.operators import bulk, spectra

SMALL = replace(BUOY, nf=6, df=0.1, offsets={4: {"szz": 1, "sxx": 0, "syy": 2, "qxz": 3}}, usual=4, blocks={})


@pytest.fixture
def density(spark):
    # Six bins of sxx, szz, syy, qxz; made up for the test.
    values = [(9, 9, 9, 9)] * 3 + [(1e5, 2e5, 1e5, 1e5), (1e5, 4e5, 3e5, 2e5), ("", 1e5, "nan", 1e5)]
    line = "SPECA,0,1000.5,2000,16," + ",".join(str(v) for b in values for v in b)
    rows = spark.createDataFrame([(1, "0001_SPC.CSV", 2, line, 0, 3)], "device_id long, file_name string, line_no int, line string, version_group int, compat int")
    raw = spectra.scan_spectra(spectra.annotate_records(rows).withColumn("compat", rows["compat"]), SMALL)
    return spectra.with_moments(spectra.spectral_density(raw, SMALL), SMALL)


def test_components_come_from_the_layouts_places(density):
    r = density.first()
    assert r.freq == pytest.approx([0, 0.1, 0.2, 0.3, 0.4, 0.5])
    assert r.szz == [None, None, None, 2.0, 4.0, 1.0]
    assert r.sxx == [None, None, None, 1.0, 1.0, None] and r.syy == [None, None, None, 1.0, 3.0, None]
    assert r.cxy is None and r.qxz[3:] == [1.0, 2.0, 1.0]
    assert r.a1[3] == pytest.approx(1 / math.sqrt(2 * 2)) and len(r.a1) == 6
    assert (r.epoch, r.dof) == (1000.5, 32)


def test_bulk_parameters_use_the_layouts_frequencies(density):
    r = bulk.bulk_parameters(density, freq="freq").first()
    m0 = 0.1 * ((2 + 4) / 2 + (4 + 1) / 2)
    m1 = 0.1 * ((2 * 0.3 + 4 * 0.4) / 2 + (4 * 0.4 + 1 * 0.5) / 2)
    assert r.hm0 == pytest.approx(4 * math.sqrt(m0))
    assert r.tm01 == pytest.approx(m0 / m1)
    assert r.tp == pytest.approx(1 / 0.4)
