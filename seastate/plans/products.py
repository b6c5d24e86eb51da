"""Written products of a fleet: text tables, merged logs, typed Parquet and
the per-version directory layout.

Jobs return what was written, read back from storage, so callers see the stored
result rather than a recomputation.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions import spectral as S
from seastate.functions.text import FILE_KEY, LINE_KEY
from seastate.functions.time import calendar_columns
from seastate.operators import logs
from seastate.plans.fleet import Fleet
from seastate.sinks import formats
from seastate.session import folder_writer, with_group_types, work_dir, write_and_read
from seastate.sinks.text import LINES_PER_PART, LONG_LINES_PER_PART, read_ordered_text, write_ordered_text, write_text_tables

SERIES = ("displacement", "sst", "location", "gps")
GROUP = ["device_id", "version_group"]


def series_frames(fleet: Fleet, products=SERIES) -> dict:
    makers = {
        "displacement": fleet.displacement_product,
        "sst": fleet.sst_product,
        "location": fleet.location_product,
        "gps": fleet.gps_product,
    }
    return {p: makers[p]() for p in products}


def write_series_csv(fleet: Fleet, out: str, products=SERIES, compression=None, frames: dict | None = None) -> None:
    """One text table per product, device and version group.  frames, when
    given, maps products to already stored tables."""
    if frames is None:
        frames = {p: write_and_read(df, work_dir(fleet.spark, p)) for p, df in series_frames(fleet, products).items()}
    for product, df in frames.items():
        rows = df.select(*GROUP, "file_name", "line_no", "epoch", *formats.SERIES_FORMATS[product][1])
        write_text_tables(rows, f"{out}/product={product}", GROUP, formats.series_line(product),
                          formats.SERIES_HEADERS[product], compression)


def read_series_csv(spark: SparkSession, out: str) -> DataFrame:
    """Lines written by write_series_csv; the header of a table has seq -1."""
    return read_ordered_text(spark, out, ["product", *GROUP], first_seq=-1)


def write_bulk_csv(bulk: DataFrame, out: str, compression=None) -> None:
    """One text table of a stored bulk table per device and version group."""
    write_text_tables(bulk, out, GROUP, formats.bulk_line(), formats.BULK_HEADER, compression)


SPECTRA_GROUP = ["component", *GROUP, "file"]


def write_spectra_csv(product: DataFrame, out: str, names: dict | None = None, compression=None) -> None:
    """One wide table per stored spectral product, device and version group,
    named by names."""
    names = names or {}
    file_of = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))]), F.col("component"))
        if names else F.lit(None).cast("string"),
        F.concat(F.col("component"), F.lit(".csv")),
    )
    write_text_tables(product.withColumn("file", file_of), out, SPECTRA_GROUP, formats.spectra_line(),
                      formats.SPECTRA_HEADER, compression, LONG_LINES_PER_PART)


def merged_logs_frame(fleet: Fleet, kinds=("FLT", "LOC", "GPS", "SYS")) -> DataFrame:
    """concat_logs over the given kinds: SYS files by their own group, data
    files by their assigned group, files lost to damage left out."""
    sys_files = fleet.segments.select(*FILE_KEY, F.lit("SYS").alias("kind"), "version_group")
    data_files = fleet.assignments.select(*FILE_KEY, "kind", "version_group")
    files = sys_files.unionByName(data_files).join(fleet.lost(kinds), FILE_KEY, "left_anti")
    return logs.concat_logs({k: fleet.distinct(k) for k in kinds}, files)


def write_merged_logs(frame: DataFrame, out: str, compression=None, stored: bool = False,
                      lines_per_part: int = LINES_PER_PART) -> None:
    """One merged text file per kind, device and version group; stored says
    frame is already a stored table."""
    groups = ["kind", *GROUP]
    write_ordered_text(frame.select(*groups, "seq", "line"), out, groups, compression=compression,
                       stage=not stored, lines_per_part=lines_per_part)


def spectral_sst_logs(fleet: Fleet) -> DataFrame:
    """Merged SPC and SST logs as written when decoding is switched off."""
    groups = ["device_id", "version_group", "kind"]
    spc_files = fleet.assigned("SPC").select(*FILE_KEY, "version_group")
    sst_files = fleet.assigned("SST").select(*FILE_KEY, "version_group", "compat")
    headers = (
        fleet.distinct("SPC").filter(F.col("line_no") == 1).join(spc_files, FILE_KEY).withColumn("kind", F.lit("SPC"))
        .unionByName(
            fleet.distinct("SST").filter(F.col("line_no") == 1).join(sst_files.drop("compat"), FILE_KEY)
            .withColumn("kind", F.lit("SST"))
        )
    )
    first = headers.groupBy(*groups).agg(F.min_by(F.struct("file_name", "line"), "file_name").alias("h"))
    first = first.select(*groups, F.col("h.file_name").alias("file_name"), F.lit(0).alias("line_no"),
                         F.col("h.line").alias("line"))
    spc = fleet.final_averages.select(*LINE_KEY).join(fleet.distinct("SPC"), LINE_KEY).join(spc_files, FILE_KEY)
    spc = spc.select(*groups[:2], F.lit("SPC").alias("kind"), "file_name", "line_no", "line")
    usable = fleet.usable("SST")
    sst3 = fleet.distinct("SST").filter(F.col("line_no") >= 2).join(
        usable.filter(F.col("compat") == 3).select(*FILE_KEY, "version_group"), FILE_KEY
    ).select("device_id", "version_group", F.lit("SST").alias("kind"), "file_name", "line_no", "line")
    rows, _ = fleet.sst_alignment
    second = F.get(F.split(F.replace("line", F.lit("\r"), F.lit("")), ","), 1)
    aligned = rows.join(fleet.distinct("SST"), LINE_KEY).join(
        sst_files.filter(F.col("compat") < 3).select(*FILE_KEY, "version_group"), FILE_KEY
    ).select("device_id", "version_group", F.lit("SST").alias("kind"), "file_name", "line_no",
             F.concat(F.col("epoch").cast("string"), F.lit(" , "), second).alias("line"))
    body = spc.unionByName(sst3).unionByName(aligned)
    body = logs.sequence_rows(body, groups).select(*groups, (F.col("seq") + 1).alias("seq"), "file_name", "line")
    heads = first.select(*groups, F.lit(0).cast("long").alias("seq"), "file_name", "line")
    u = heads.unionByName(body)
    return u.select(*groups, "seq", "file_name", F.replace("line", F.lit("\r"), F.lit("")).alias("line"))


def typed_spectra(product: DataFrame) -> DataFrame:
    return product.select(
        *GROUP, "file_name", "line_no", "component",
        *[c.cast("smallint") for c in calendar_columns("epoch")],
        F.col("dof").cast("smallint").alias("dof"),
        F.col("bin_values").cast("array<float>").alias("bin_values"),
        S.BUOY.freq_axis().cast("array<float>").alias("freq"),
    )


def typed_series(df: DataFrame, value_cols) -> DataFrame:
    return df.select(
        *GROUP, "file_name", "line_no",
        *[c.cast("smallint") for c in calendar_columns("epoch")],
        *[F.col(c).cast("float").alias(c) for c in value_cols],
    )


def write_typed(fleet: Fleet, out: str) -> DataFrame:
    """Compact typed Parquet of spectra and series; returns the spectra read back."""
    spark = fleet.spark
    folder_writer(typed_spectra(fleet.spectra_product()), GROUP).parquet(f"{out}/spectra")
    for product, df in series_frames(fleet).items():
        _, cols = formats.SERIES_FORMATS[product]
        folder_writer(typed_series(df, cols), GROUP).parquet(f"{out}/{product}")
    back = with_group_types(spark.read.parquet(f"{out}/spectra"))
    return back.select(
        "device_id", "version_group", "file_name", "line_no", "component",
        "year", "month", "day", "hour", "minute", "second", "millisecond", "dof", "bin_values", "freq",
    )


BY_VERSION = ("displacement", "sst", "location", "bulk")


def version_products(fleet: Fleet) -> dict:
    return {
        "displacement": fleet.displacement_product(),
        "sst": fleet.sst_product(),
        "location": fleet.location_product(),
        "bulk": fleet.bulk,
    }


def write_by_version(frames: dict, out: str) -> None:
    """Each product partitioned by device_id and version_group."""
    for product, df in frames.items():
        folder_writer(df, GROUP).parquet(f"{out}/{product}")


def replace_device(frames: dict, out: str, device_id: int) -> None:
    """Makes the products of one device under out hold exactly the rows of
    frames, which have no other device's.

    The device's folder is written anew as a whole, so a version group that its
    products no longer have is gone too.  The rows are stored elsewhere first:
    the old ones stay until all new ones are known.
    """
    for product, df in frames.items():
        new = write_and_read(df.drop("device_id"), work_dir(df.sparkSession, f"new-{product}"))
        (folder_writer(new, ["version_group"]).mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{out}/{product}/device_id={device_id}"))


def count_by_version(spark, out: str, products=BY_VERSION, device_id=None) -> DataFrame:
    parts = []
    for product in products:
        df = with_group_types(spark.read.parquet(f"{out}/{product}"))
        if device_id is not None:
            df = df.filter(F.col("device_id") == device_id)
        parts.append(df.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(product).alias("product"), *GROUP, "n_rows"))
    return reduce(DataFrame.unionByName, parts)
