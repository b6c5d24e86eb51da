"""Line tables of SD cards and the card listing.

A card is one directory of numbered log files.  Each log kind has a line
table with one row per text line: (device_id, file_name, line_no, line).
Rows can be re-delivered; copies are identical in every column, so a line is
identified by (device_id, file_name, line_no).
"""

from pyspark.sql import DataFrame, SparkSession

from seastate.functions.text import LINE_KEY

LINE_TABLES = {
    "SYS": "sys_lines",
    "FLT": "flt_lines",
    "SPC": "spc_lines",
    "LOC": "loc_lines",
    "GPS": "gps_lines",
    "SST": "sst_lines",
}
TABLES = ("card_files", "firmware_registry") + tuple(LINE_TABLES.values())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the fleet: <root>/<name>.parquet."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line once.

    Copies collapse in a map-side partial aggregation before the shuffle by
    line key, so a line re-delivered any number of times moves as one row
    per input split and never piles up in one task.  Per-file windows and
    joins downstream shuffle the de-duplicated rows by file.
    """
    return lines.dropDuplicates(LINE_KEY)
