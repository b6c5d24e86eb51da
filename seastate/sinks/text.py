"""Ordered text files written in parallel.

A text product (a merged log, a series table) is one logical file per
group.  It is written as the part files of the group's directory: rows are
cut into parts of a fixed number of lines by their position in the group, and
whole parts are range-partitioned, so part names follow their order.  A group
of one part is one file.  Concatenating a directory's part files in name order
gives the whole file; no task ever holds a large group.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.session import with_group_types, work_dir, write_and_read

# Lines per part file, so that many tasks share a large group and a part can be
# read back as one value, of 200 MB at most with all bins of a spectrum a line.
LINES_PER_PART = 250_000
LONG_LINES_PER_PART = 20_000


def _write_parts(rows: DataFrame, path: str, groups, part: list, order: list, line, compression: str | None, lines_per_part: int) -> None:
    """Writes line of each row in the order of groups and order; rows equal in
    groups and part stay in one task."""
    # Without nulls, the writer takes the rows in this order and does not sort them again.
    texts = {g for g, kind in rows.dtypes if g in groups and kind == "string"}
    rows = rows.select(*[F.coalesce(c, F.lit("")).alias(c) if c in texts else c for c in rows.columns])
    out = rows.repartitionByRange(*groups, *part).sortWithinPartitions(*groups, *order)
    w = out.select(*groups, line.alias("value")).write.mode("append").partitionBy(*groups)
    w = w.option("maxRecordsPerFile", lines_per_part)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_ordered_text(df: DataFrame, path: str, groups, seq: str = "seq", line: str = "line",
                       compression: str | None = None, stage: bool = True,
                       lines_per_part: int = LINES_PER_PART) -> None:
    """Writes df's lines to <path>/<group dirs>/part-* in seq order.  seq
    has no gaps and starts at 0, or at -1 with a header.

    Unless df is already a stored table (stage=False), the lines are first
    stored as Parquet under <path>/_lines (a hidden folder that text readers
    skip), so the range sampling and the write read them instead of
    recomputing the lineage twice.
    """
    if stage:
        staged = f"{path}/_lines"
        df.select(*groups, seq, line).write.mode("errorifexists").parquet(staged)
        stored = df.sparkSession.read.parquet(staged)
    else:
        stored = df
    part = F.floor((F.col(seq) + 1) / lines_per_part)
    _write_parts(stored.select(*groups, seq, line), path, groups, [part], [seq], F.col(line), compression, lines_per_part)


def write_text_tables(stored: DataFrame, path: str, groups, line, header: str, compression: str | None = None,
                      lines_per_part: int = LINES_PER_PART) -> None:
    """Writes the rows of a stored table, printed by the expression line, to
    <path>/<group dirs>/part-* in file_name, line_no order below a header.

    Rows move once, as numbers, and are printed where they are written.  Parts
    hold whole card files, but for files of more than lines_per_part rows.
    """
    files = stored.groupBy(*groups, "file_name").agg(F.count("*").alias("n"), F.min("line_no").alias("first_line"))
    earlier = Window.partitionBy(*groups).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # Stored, the list of files has a known size, and a short one is sent to the rows.
    files = write_and_read(files, work_dir(stored.sparkSession, "text-files"))
    rows = stored.join(files, [*groups, "file_name"])
    first = (F.col("before") == 0) & (F.col("line_no") == F.col("first_line"))
    cut = F.when(F.col("n") > lines_per_part, F.floor(F.col("line_no") / lines_per_part) + 1).otherwise(0)
    part = [F.floor(F.col("before") / lines_per_part), cut]  # a file that is cut is the last one of its part
    line = F.concat(F.when(first, F.lit(f"{header}\n")).otherwise(""), line)
    _write_parts(rows, path, groups, part, ["file_name", "line_no"], line, compression, lines_per_part)


def read_ordered_text(spark: SparkSession, path: str, groups, first_seq: int = 0) -> DataFrame:
    """Reads ordered text back with the position of each line.

    Each part file is read whole, exploded into lines and offset by the line counts of earlier parts of the same group.
    seq counts from first_seq, so a header written at -1 stays at -1.
    """
    raw = spark.read.text(path, wholetext=True).select(
        *groups, F.col("_metadata.file_path").alias("part"), F.split(F.regexp_replace("value", "\n\\z", ""), "\n", -1).alias("lines")
    )
    w = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = raw.select(*groups, "part", F.size("lines").alias("n"))
    counts = counts.select(*groups, "part", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    counts = write_and_read(counts, work_dir(spark, "text-parts"))
    lines = raw.join(counts, [*groups, "part"]).select(*groups, "offset", F.posexplode("lines").alias("pos", "line"))
    return with_group_types(lines.select(*groups, (F.col("offset") + F.col("pos") + first_seq).cast("long").alias("seq"), "line"))
