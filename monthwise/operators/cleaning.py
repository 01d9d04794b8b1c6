"""Repairing the raw exports into typed rows.

Cleaning is a per-row projection: no shuffle, no row dropped, one output row
per input row, repeats included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions.parsing import integer_id, parse_wallclock, truncated_id

USER_COLUMNS = ("id", "name", "program_year", "university_id", "created_at", "updated_at")
SUBSCRIPTION_COLUMNS = ("id", "user_id", "term_start", "term_end", "transaction_type")


def drop_column_at(df: DataFrame, index: int) -> DataFrame:
    """Drop the field at a zero-based position, whatever its name; for
    exports whose header repeats a name."""
    names = df.columns
    renamed = df.toDF(*[f"__field_{i}" for i in range(len(names))])
    return renamed.select(*[F.col(f"__field_{i}").alias(n)
                            for i, n in enumerate(names) if i != index])


def drop_repeated_field(raw: DataFrame, repeated: str = "created_at_2") -> DataFrame:
    """Drop the second copy of a repeated export field; the first is kept."""
    return raw.drop(repeated)


def repair_intervals(df: DataFrame, start: str = "term_start",
                     end: str = "term_end") -> DataFrame:
    """Swap the bounds when both are present and start is after end.

    Equal bounds and a NULL bound are kept as they are, and no row is ever
    dropped. Applying it twice gives the same rows as once.
    """
    s, e = F.col(start), F.col(end)
    swap = s.isNotNull() & e.isNotNull() & (s > e)
    return df.withColumns({start: F.when(swap, e).otherwise(s),
                           end: F.when(swap, s).otherwise(e)})


def clean_users(raw: DataFrame) -> DataFrame:
    """Typed users from the raw user export.

    Float-formatted ids (``id`` and ``university_id``) are truncated toward
    zero, an empty one becomes NULL and any other text fails the job. The
    second ``created_at`` is dropped and timestamps are parsed as wall
    clock, invalid text giving NULL. Names and years are copied unchanged.
    Columns present in ``raw`` beyond these are ignored; a missing
    ``updated_at`` can be filled by :func:`apply_defaults`.
    """
    cols = {
        "id": truncated_id("id"),
        "name": F.col("name"),
        "program_year": F.col("program_year"),
        "university_id": truncated_id("university_id"),
        "created_at": parse_wallclock("created_at"),
    }
    if "updated_at" in raw.columns:
        cols["updated_at"] = parse_wallclock("updated_at")
    return drop_repeated_field(raw).select(*[c.alias(n) for n, c in cols.items()])


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Typed subscriptions from the raw subscription export.

    Integer ids (NULL stays NULL, bad text fails), wall-clock timestamps
    (invalid text gives NULL), reversed bounds swapped, and the transaction
    type copied with its case and spaces.
    """
    typed = raw.select(
        integer_id("id").alias("id"), integer_id("user_id").alias("user_id"),
        parse_wallclock("term_start").alias("term_start"),
        parse_wallclock("term_end").alias("term_end"),
        F.col("transaction_type"))
    return repair_intervals(typed)


def count_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when ``df`` is next written.

    The count rides along with the write, so it costs no second pass.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _literal_timestamp(now) -> Column:
    if now is None:
        return F.localtimestamp().cast("timestamp_ntz")
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return F.lit(now).cast("timestamp_ntz")


def apply_defaults(df: DataFrame, defaults: dict[str, object], now=None) -> DataFrame:
    """Fill each column of ``defaults`` that is absent from ``df``.

    A default of ``"now"`` is the load time (``now``, or the current wall
    clock when None). A column that is present keeps its values: a NULL in
    it stays NULL.
    """
    missing = {}
    for column, default in defaults.items():
        if column in df.columns:
            continue
        missing[column] = (_literal_timestamp(now) if default == "now"
                           else F.lit(default))
    return df.withColumns(missing) if missing else df


# Columns the user and subscription tables default to the load time.
LOAD_TIME_DEFAULTS = {
    "users": {"created_at": "now", "updated_at": "now"},
    "subscriptions": {"term_start": "now", "term_end": "now"},
}

USERS_TYPED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("program_year", T.StringType()), T.StructField("university_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType())])

SUBSCRIPTIONS_TYPED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("term_start", T.TimestampNTZType()),
    T.StructField("term_end", T.TimestampNTZType()),
    T.StructField("transaction_type", T.StringType())])


def clean_users_with_defaults(raw: DataFrame, now=None) -> DataFrame:
    """Clean a user export that may lack fields, filling absent timestamp
    columns with the load time ``now`` (the current wall clock when None)."""
    cleaned = apply_defaults(clean_users(raw), LOAD_TIME_DEFAULTS["users"], now)
    return cleaned.select(*USER_COLUMNS)
