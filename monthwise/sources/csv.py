"""CSV in and out, in the dialect of the raw exports.

Spark's CSV defaults differ from the exports' in several ways, so every
reader and writer here sets its options explicitly: doubled quotes are an
escaped quote, fields are never trimmed, timestamps keep the export format,
and the header is taken by position, never by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.schemas import WALLCLOCK_FORMAT, all_strings

_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "true",
}

_WRITE = {
    **_COMMON,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": WALLCLOCK_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
}


def read_raw_csv(spark: SparkSession, path: str, fields, *,
                 multiline: bool = False, keep_empty: bool = False) -> DataFrame:
    """Read a headed CSV export as text fields bound by position.

    The header row is skipped, not used for names, so a repeated header
    name is harmless. Empty fields read as NULL unless ``keep_empty``, which
    keeps ``""`` as an empty string. Multi-line fields stop a file from being
    split across tasks, so they are opt-in.
    """
    reader = (spark.read.schema(all_strings(fields)).options(**_COMMON)
              .option("mode", "FAILFAST")
              .option("multiLine", str(multiline).lower())
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if keep_empty:
        reader = reader.option("nullValue", "\u0000")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as a headed CSV folder, one file per partition."""
    df.write.mode(mode).options(**_WRITE).csv(path)


def export_report(df: DataFrame, path: str, order_by, mode: str = "errorifexists") -> None:
    """Write a small report as one headed CSV file, sorted.

    ISO dates, NULL as an empty field. Only for results whose size is bounded
    by the calendar (one row per month or per month and type); the single
    output partition holds them all.
    """
    ordered = df.coalesce(1).sortWithinPartitions(*order_by)
    write_csv(ordered, path, mode)


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a report written by :func:`export_report`."""
    return (spark.read.schema(schema).options(**_COMMON)
            .option("timestampNTZFormat", WALLCLOCK_FORMAT)
            .option("dateFormat", "yyyy-MM-dd").csv(path))


def empty_to_null(df: DataFrame, columns) -> DataFrame:
    """Turn empty strings into NULL in the given text columns."""
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in columns})
