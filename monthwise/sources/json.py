"""JSON records, one object per row, as the dashboard receives them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_json_records(df: DataFrame, column: str = "value") -> DataFrame:
    """One JSON object per row keyed by column name; NULLs written as null."""
    return df.select(
        F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                  {"ignoreNullFields": "false"}).alias(column))


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines, keeping NULL fields."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
