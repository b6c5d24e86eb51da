"""Row numbers within groups of any size."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.session import work_dir, write_and_read

_PART_BITS = 33  # monotonically_increasing_id holds the partition above these


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str = "position", keep: list[str] | None = None) -> DataFrame:
    """df (its columns keep, or all) with the long column `name`: the place of
    each row in its group, gapless from 0, by the columns of `order`, nulls
    first.

    Rows are dealt out by range, so a group is cut over as many partitions as
    it needs; the number of its rows in earlier partitions is added afterwards.
    Only rows equal in all of `order` can swap places between runs.  Null is a
    group like any other.
    """
    keep = keep or df.columns
    cut = df.withColumn("_tie", F.monotonically_increasing_id())
    by = [*groups, *order, "_tie"]
    cut = cut.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    rows = write_and_read(cut.select(*dict.fromkeys([*keep, *groups]), "_place"), work_dir(df.sparkSession, "numbered"))
    rows = rows.withColumn("_part", F.shiftright("_place", _PART_BITS))
    return continued(rows, groups, "_part", "_place", name).select(*keep, name)


def continued(rows: DataFrame, groups: list[str], part: str, place: str, name: str) -> DataFrame:
    """rows (a stored table) with the long column `name` counting each group's
    rows from 0 through all its parts, in the order of part.

    Within a part of a group, place rises by one from row to row.  Only one row
    per part of a group is shuffled to sum up what lies before it.
    """
    runs = rows.groupBy(*groups, part).agg(F.min(place).alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    runs = runs.select(*(F.col(g).alias(f"_of_{g}") for g in groups), F.col(part).alias("_in"), (F.col("before") - F.col("first")).alias("_shift"))
    runs = write_and_read(runs, work_dir(rows.sparkSession, "runs"))  # of known size: short ones are sent to the rows
    same = reduce(lambda a, g: a & F.col(g).eqNullSafe(F.col(f"_of_{g}")), groups, F.col(part) == F.col("_in"))
    return rows.join(runs, same).select(*rows.columns, (F.col(place) + F.col("_shift")).alias(name))
