"""Decoding of comma-separated card lines into typed values.

Card fields are positional; header text is not trusted.  Every helper here is
a built-in Spark expression so that decoding stays inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Text such as nan, inf, 1.#INF, 1d
# or ovf is not a number, whatever Java's parser would accept.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Most numbers: no exponent, and too few digits to be infinite as a double.
PLAIN_PATTERN = r"^[+-]?\d{1,300}+(\.\d{0,300}+)?\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
# Bytes that were not valid text are replaced by U+FFFD when a card is read.
REPLACEMENT_CHAR = "\ufffd"
WHITESPACE_EDGES = r"^\s+|\s+$"

LINE_KEY = ["device_id", "file_name", "line_no"]
FILE_KEY = ["device_id", "file_name"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line="line") -> Column:
    """The line without one trailing carriage return."""
    text = col(line)
    # Looking at the last character alone takes half the time of a pattern search.
    return F.when(F.endswith(text, F.lit("\r")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(line="line") -> Column:
    """Comma-separated fields of a line; an empty line has no fields."""
    text = strip_cr(line)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, ",", -1)
    )


def finite(x: Column) -> Column:
    """x when it is a finite number, else NULL (NaN and infinities become NULL)."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def to_number(field) -> Column:
    """A field as a double if, trimmed of spaces, it is a finite decimal number."""
    t = F.trim(col(field))
    x = t.try_cast("double")
    return F.when(t.rlike(PLAIN_PATTERN), x).when(t.rlike(NUMBER_PATTERN), finite(x))


def to_integer(field, dtype: str = "int") -> Column:
    """A field as an integer if it is exactly an optionally signed run of digits."""
    f = col(field)
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast(dtype))


def field_number(fields, i: int) -> Column:
    """Field i (0-based) of a split line as a number; NULL when absent."""
    return to_number(F.get(col(fields), i))


def trim_space(x) -> Column:
    """Trims all white space (blanks, tabs, carriage returns) from both ends."""
    return F.regexp_replace(col(x), WHITESPACE_EDGES, "")


def is_damaged(line="line") -> Column:
    """True for a line holding bytes that could not be read as text."""
    return F.instr(col(line), REPLACEMENT_CHAR) > 0


def file_no(file_name="file_name") -> Column:
    """The 4-character file number that prefixes a card file name."""
    return F.substring(col(file_name), 1, 4)
