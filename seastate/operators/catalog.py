"""File catalog: which listed card files are logs, and of which kind."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions.text import file_no

KINDS = ("FLT", "SPC", "SYS", "LOC", "GPS", "SST")
DATA_KINDS = ("FLT", "SPC", "LOC", "GPS", "SST")
# A log file name: any 4 characters, an underscore, the kind, one of three
# extensions.  Matching is case-sensitive.
LOG_NAME_PATTERN = r"^.{4}_(FLT|SPC|SYS|LOC|GPS|SST)\.(CSV|csv|log)$"


def file_catalog(card_files: DataFrame) -> DataFrame:
    """Log files of each card, by kind.

    A log lies directly in the card directory (named by the device id) and
    matches the log name pattern.  Empty files are listed too; backups,
    other kinds and files in subdirectories are strays.
    """
    parent = F.regexp_extract("path", r"([^/]*)/[^/]*$", 1)
    last = F.regexp_extract("path", r"([^/]*)$", 1)
    name = F.col("file_name")
    return card_files.filter(
        (parent == F.col("device_id").cast("string"))
        & (last == name)
        & name.rlike(LOG_NAME_PATTERN)
    ).select(
        "device_id",
        "file_name",
        file_no().alias("file_no"),
        F.regexp_extract(name, LOG_NAME_PATTERN, 1).alias("kind"),
        F.regexp_extract(name, LOG_NAME_PATTERN, 2).alias("ext"),
        "size_bytes",
        "path",
    )
