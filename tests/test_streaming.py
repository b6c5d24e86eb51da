"""Streaming and incremental jobs reach the batch jobs' results."""

import os
import tempfile
import time
from pathlib import Path

import pytest
from seastate.plans import jobs
from seastate.plans.fleet import Fleet

BULK = ["device_id", "file_name", "line_no", "version_group", "epoch", "hm0", "tm01", "tp",
        "mean_dir", "peak_dir", "mean_spread", "peak_spread"]


def test_location_reads_no_other_lines(spark, data_root):
    read = {f.rsplit("/", 1)[-1] for f in Fleet(spark, f"{data_root}/sf0.001").location_product().inputFiles()}
    assert {f for f in read if "_lines" in f} == {"loc_lines.parquet", "sys_lines.parquet"}


def _in_files(spark, df, path, n):
    """Writes df's rows dealt over n Parquet files."""
    df.repartition(n).write.parquet(path)
    assert len(list(Path(path).glob("*.parquet"))) == n


def _batches(checkpoint) -> int:
    return len([f for f in os.listdir(checkpoint / "commits") if not f.startswith(".")])
