"""Decoders of the time-series logs: displacement, position, GPS fixes and
sea temperature.

Each decoder parses every stored row (line 2 onwards), then removes
re-delivered copies by key, then drops rows that lack required values.
Copies are identical, so decoding before de-duplication gives the same
rows, the shuffle carries a few doubles instead of the line text, and the
row filter sits above the de-duplication where the optimizer cannot push it
down and repeat the parsing inside it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions.text import LINE_KEY, field_number, split_fields, to_number
from seastate.functions.time import calendar_columns as _calendar, epoch_to_ts
from seastate.sources.cards import distinct_lines

# Minutes are stored times 100,000: degrees + minutes_e5 / 6,000,000.
MINUTES_E5_PER_DEGREE = 6e6


def data_rows(lines: DataFrame) -> DataFrame:
    """Lines after the header, with their fields split."""
    return lines.filter(F.col("line_no") >= 2).select(*LINE_KEY, split_fields().alias("fields"))


def clean_numeric(lines: DataFrame, kind: str) -> DataFrame:
    """Every field of every data line as a finite double or NULL."""
    d = data_rows(lines)
    return d.select(
        *LINE_KEY,
        F.lit(kind).alias("kind"),
        F.size("fields").alias("n_fields"),
        F.transform("fields", lambda x: to_number(x)).alias("field_values"),
    )


def coordinate(fields, deg_index: int) -> F.Column:
    """Decimal degrees from a (degrees, minutes x 1e5) pair; a plain sum."""
    return field_number(fields, deg_index) + field_number(fields, deg_index + 1) / F.lit(MINUTES_E5_PER_DEGREE)


def scan_displacement(flt: DataFrame) -> DataFrame:
    """East, north and vertical displacement in metres, stamped with GPS epoch.

    Rows need numeric fields 1 to 4; other fields are ignored.
    """
    d = data_rows(flt).select(
        *LINE_KEY,
        field_number("fields", 1).alias("epoch"),
        *[field_number("fields", i).alias(c) for i, c in ((2, "x_mm"), (3, "y_mm"), (4, "z_mm"))],
    )
    # Copies are identical, so their largest values are the row's.  Keeping one value
    # a column takes a task less memory than keeping the first row does.
    values = ["epoch", "x_mm", "y_mm", "z_mm"]
    d = d.groupBy(*LINE_KEY).agg(*[F.max(c).alias(c) for c in values]).dropna(subset=values)
    return d.select(
        *LINE_KEY,
        "epoch",
        epoch_to_ts("epoch").alias("ts"),
        (F.col("x_mm") / 1000).alias("x_m"),
        (F.col("y_mm") / 1000).alias("y_m"),
        (F.col("z_mm") / 1000).alias("z_m"),
    )


def scan_location(loc: DataFrame) -> DataFrame:
    """Decimal-degree positions; rows need a numeric epoch, coordinates may be NULL."""
    d = distinct_lines(data_rows(loc).select(
        *LINE_KEY,
        field_number("fields", 0).alias("epoch"),
        coordinate("fields", 1).alias("lat"),
        coordinate("fields", 3).alias("lon"),
    )).filter(F.col("epoch").isNotNull())
    return d.select(*LINE_KEY, "epoch", epoch_to_ts("epoch").alias("ts"), "lat", "lon")


GPS_EXTRAS = ["elevation_m", "sog_mm_s", "cog_mdeg", "vert_mm_s"]


def scan_gps(gps: DataFrame) -> DataFrame:
    """GPS debug fixes: position, elevation, speed, course and vertical
    velocity, the last three in raw units."""
    d = distinct_lines(data_rows(gps).select(
        *LINE_KEY,
        field_number("fields", 1).alias("epoch"),
        coordinate("fields", 2).alias("lat"),
        coordinate("fields", 4).alias("lon"),
        *[field_number("fields", 6 + i).alias(c) for i, c in enumerate(GPS_EXTRAS)],
    )).filter(F.col("epoch").isNotNull())
    return d.select(*LINE_KEY, "epoch", epoch_to_ts("epoch").alias("ts"), "lat", "lon", *GPS_EXTRAS)


def scan_sst(sst: DataFrame) -> DataFrame:
    """Raw time value (millis or epoch, by firmware) and temperature."""
    return distinct_lines(data_rows(sst).select(
        *LINE_KEY,
        field_number("fields", 0).alias("time_raw"),
        field_number("fields", 1).alias("temp_c"),
    )).filter(F.col("time_raw").isNotNull())


def decimal_degrees(loc: DataFrame, gps: DataFrame) -> DataFrame:
    """Decimal-degree latitude and longitude of location and GPS lines."""
    lo = data_rows(loc).select(
        F.lit("LOC").alias("kind"), *LINE_KEY,
        coordinate("fields", 1).alias("lat"), coordinate("fields", 3).alias("lon"),
    )
    gp = data_rows(gps).select(
        F.lit("GPS").alias("kind"), *LINE_KEY,
        coordinate("fields", 2).alias("lat"), coordinate("fields", 4).alias("lon"),
    )
    return lo.unionByName(gp)


def calendar_columns(df: DataFrame, keys=LINE_KEY) -> DataFrame:
    """UTC calendar fields of the epoch column."""
    return df.select(*keys, "epoch", *_calendar("epoch"))
