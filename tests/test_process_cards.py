"""What process_cards writes under its switches."""

import glob
import tempfile

from pyspark.sql import functions as F

from seastate.operators import bulk, spectra
from seastate.plans import jobs
from seastate.plans.fleet import Fleet


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def text_files(path):
    return [f for f in glob.glob(f"{path}/*_text/**/part-*", recursive=True) if "/_lines/" not in f]


def test_filtered_spectra_give_the_bulk_table_and_all_text_is_compressed(spark, tables):
    root, out = tables("sf0.001"), fresh()
    jobs.process_cards(spark, root, out=out, kinds=("SPC", "SST"), decode=("SPC",), lf_filter=True, output="gzip")
    key, values = ["device_id", "file_name", "line_no"], ["hm0", "tm01", "tp"]
    want = bulk.bulk_parameters(spectra.low_frequency_filter(Fleet(spark, root).spectra))
    got = spark.read.parquet(f"{out}/bulk")
    rows = lambda df: sorted(repr(tuple(r)) for r in df.select(*key, *(F.round(v, 9) for v in values)).collect())
    assert rows(got) == rows(want) and got.count() > 0
    names = {f[len(out) + 1 :].split("/")[0] for f in text_files(out)}
    assert names == {"spectra_text", "bulk_text", "spc_sst_logs_text"}
    assert all(f.endswith(".txt.gz") for f in text_files(out))


def test_each_kind_is_decoded_or_merged(spark, tables):
    root, out = tables("sf0.001"), fresh()
    done = jobs.process_cards(spark, root, out=out, kinds=("GPS", "LOC", "SYS"), decode=("GPS",))
    assert {r["product"] for r in done.collect()} == {"gps", "log_LOC", "log_SYS"}
    back = spark.read.parquet(f"{out}/series/gps")
    assert back.count() == jobs.gps_product(spark, root).count() > 0
    lines = spark.read.text(f"{out}/series_text").where("not value like '# %'")
    assert lines.count() == back.count() and lines.where("size(split(value, ',')) <> 13").isEmpty()
