"""Batch merges: the latest version of each key wins.

The winner per key is found with ``max_by`` in one aggregation. Its partial
aggregate runs map-side, so a key with many versions reaches the shuffle as
one row per task, never as a group collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.cleaning import SUBSCRIPTION_COLUMNS, USER_COLUMNS

UPSERT = "upsert"
DELETE = "delete"


def latest_per_key(df: DataFrame, key: str, order_by) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` values.

    ``order_by`` is a column name or a list of them, compared in order with
    NULL lowest. Remaining ties go to the greatest full row, so the result
    is deterministic.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in order_by]
    ordering = F.struct(*order_by, *rest)
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*df.columns), ordering).alias("__row"))
            .select("__row.*"))


def latest_changes(feed: DataFrame, key: str = "id", seq: str = "feed_seq") -> DataFrame:
    """The change with the greatest sequence number per key. Repeated
    deliveries share their sequence number and content, so they count once."""
    return latest_per_key(feed, key, seq)


def apply_changes(base: DataFrame, feed: DataFrame, columns=SUBSCRIPTION_COLUMNS,
                  key: str = "id") -> DataFrame:
    """Merge a change feed into a table.

    Per key only the change with the greatest ``feed_seq`` matters, in any
    order of arrival: ``upsert`` sets the whole row to the change's values
    (NULLs included), creating it when new; ``delete`` removes the key.
    Keys without changes stay as they are. Applying the same feed twice
    gives the same table.
    """
    latest = latest_changes(feed.select("feed_seq", "op", *columns), key)
    kept = base.select(*columns).join(latest.select(key), key, "left_anti")
    upserts = latest.where(F.col("op") == UPSERT).select(*columns)
    return kept.unionByName(upserts)


def upsert_latest(table: DataFrame, export: DataFrame, key: str = "id",
                  version: str = "updated_at", columns=USER_COLUMNS) -> DataFrame:
    """Merge export rows into a table, keeping the latest version of each key.

    Candidates per key are its table row and its distinct export rows; the
    greatest ``version`` wins (NULL lowest), and an export row wins a tie
    with the table row. Keys only in the table stay; keys only in the
    export are added. Merging the same export again changes nothing.
    """
    candidates = (table.select(*columns).withColumn("__from_export", F.lit(0))
                  .unionByName(export.select(*columns).where(F.col(key).isNotNull())
                               .distinct().withColumn("__from_export", F.lit(1))))
    return latest_per_key(candidates, key, [version, "__from_export"]).select(*columns)
