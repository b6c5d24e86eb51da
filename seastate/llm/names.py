"""Names of columns added to tables that may have any columns."""

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """name, or a longer one if df has such a column."""
    while name in df.columns:
        name += "_"
    return name
