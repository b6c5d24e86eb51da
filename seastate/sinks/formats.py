"""Text layouts of the products.

Numbers print as C printf does, rounding the binary double itself: 0.125 with
two decimals is 0.12.  Spark's format_string rounds such ties up, so Arrow
batches go through Python's formatter instead.  NULL prints as nan.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from seastate.functions import spectral as S
from seastate.functions.time import calendar_columns

SERIES_FORMATS = {
    "displacement": ("%.5e", ["x_m", "y_m", "z_m"]),
    "sst": ("%5.2f", ["temp_c"]),
    "location": ("%13.8f", ["lat", "lon"]),
    "gps": ("%13.8f", ["lat", "lon", "elevation_m", "sog_mm_s", "cog_mdeg", "vert_mm_s"]),
}
SERIES_HEADERS = {
    "displacement": "# year,month,day,hour,min,sec,milisec,x (m),y (m),z (m)",
    "sst": "# year,month,day,hour,min,sec,milisec,sea surface temperature (C)",
    "location": "# year,month,day,hour,min,sec,milisec,latitude (deg),longitude (deg)",
    "gps": "# year,month,day,hour,min,sec,milisec,latitude (deg),longitude (deg),elevation (m),"
    "speed over ground (mm/s),course (mdeg),vertical velocity (mm/s)",
}
BULK_HEADER = "# year, month, day, hour, min, sec, milisec, hm0, tm01, tp, mean_dir, peak_dir, mean_spread, peak_spread"
SPECTRA_HEADER = "# year,month,day,hour,min,sec,milisec,dof" + "".join("," + repr(f) for f in S.BUOY.freqs)


def fmt(fmt_spec: str, x, width: int = 0) -> Column:
    """x printed with fmt_spec; NULL prints nan, padded to width."""
    nan = "nan".rjust(width)

    def printed(values: pd.Series) -> pd.Series:
        return pd.Series([fmt_spec % v if v == v else nan for v in values.tolist()], dtype=object)

    return F.pandas_udf(printed, "string")((F.col(x) if isinstance(x, str) else x).cast("double"))


def fmt_all(fmt_spec: str, x: str, separator: str) -> Column:
    """The numbers of array column x printed with fmt_spec and joined."""

    def printed(arrays: pd.Series) -> pd.Series:
        lines = [separator.join(["nan" if v != v else fmt_spec % v for v in a.tolist()]) for a in arrays]
        return pd.Series(lines, dtype=object)

    values = F.coalesce(F.col(x), F.array()).cast("array<double>")
    return F.pandas_udf(printed, "string")(values)


def calendar_text(epoch="epoch") -> list[Column]:
    return [c.cast("string") for c in calendar_columns(epoch)]


def series_line(product: str) -> Column:
    spec, cols = SERIES_FORMATS[product]
    return F.concat_ws(",", *calendar_text(), *[fmt(spec, c) for c in cols])


def bulk_line() -> Column:
    parts = [F.concat(c, F.lit(", ")) for c in calendar_text()]
    six = ["hm0", "tm01", "tp", "mean_dir", "peak_dir", "mean_spread"]
    parts += [F.concat(fmt("%6.2f", c, 6), F.lit(", ")) for c in six]
    parts.append(F.concat(fmt("%6.2f", "peak_spread", 6), F.lit(" ")))
    return F.concat(*parts)


def spectra_line() -> Column:
    return F.concat_ws(" , ", *calendar_text(), F.col("dof").cast("string"), fmt_all("%.3e", "bin_values", " , "))

