"""Reader of exported spectral tables (one wide text table per product,
device and version group, as write_spectra_csv lays them out).

Values carry the four significant digits of the export; missing values
(nan) read as 0, and frequencies come from the header.  Any of the products
may be missing.  Files are read in splits, however long they are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators.numbering import continued
from seastate.session import with_group_types, work_dir, write_and_read

EXPORT_GROUPS = ["component", "device_id", "version_group", "file"]
CALENDAR_FIELDS = 7


def _number_or_zero(x):
    v = x.try_cast("double")
    return F.when(F.isnan(v) | v.isNull(), F.lit(0.0)).otherwise(v)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """EXPORT_GROUPS, record (-1 for the header) and fields of every line.

    A table can be one file or parts that follow each other by name.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    fields = F.transform(F.split(F.regexp_replace("value", "\r$", ""), ","), lambda x: F.trim(x))
    # Parts of a table and splits of a part, in one order.
    split = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = raw.select(*EXPORT_GROUPS, split.alias("split"), F.monotonically_increasing_id().alias("place"), fields.alias("f"))
    stored = write_and_read(lines, work_dir(spark, "export-lines"))
    numbered = continued(stored, EXPORT_GROUPS, "split", "place", "line_no")
    return with_group_types(numbered.select(*EXPORT_GROUPS, (F.col("line_no") - 1).alias("record"), "f"))


def read_spectral_exports(spark: SparkSession, path: str) -> DataFrame:
    """Exported records: component, device_id, version_group, record,
    epoch (rebuilt from the calendar columns), dof, freq, bin_values.

    Products that were not exported have no rows; blanks around the commas and
    carriage returns do not matter.
    """
    lines = _numbered_lines(spark, path)
    bins = F.slice("f", CALENDAR_FIELDS + 2, F.size("f"))
    head = lines.where("record = -1").select(*EXPORT_GROUPS, F.transform(bins, lambda x: x.try_cast("double")).alias("freq"))
    cal = [F.get("f", i).try_cast("int") for i in range(CALENDAR_FIELDS)]
    days = F.datediff(F.make_date(cal[0], cal[1], cal[2]), F.lit("1970-01-01").cast("date"))
    epoch = days.cast("double") * 86400 + cal[3] * 3600 + cal[4] * 60 + cal[5] + cal[6] / 1000.0
    data = lines.where("record >= 0").select(
        *EXPORT_GROUPS,
        "record",
        epoch.alias("epoch"),
        F.get("f", CALENDAR_FIELDS).try_cast("int").alias("dof"),
        F.transform(bins, _number_or_zero).alias("bin_values"),
    )
    return data.join(head, EXPORT_GROUPS, "left").select(
        "device_id", "version_group", "component", "record", "epoch", "dof", "freq", "bin_values"
    )
