"""Copies of the subscription table laid out for lookups."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.session import table_location
from monthwise.sources import layout, snapshot
from monthwise.sources.tables import read_table, table_path

LOOKUP_COPY_SQL = "SELECT id, user_id, term_start, term_end, transaction_type FROM subscriptions"
BY_LENGTH_TABLE = "subscriptions_by_length"


def subscriptions_by_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store subscriptions so that a filter on the user, on the start or on the end
    of a term skips most of the table, as one index on each would. Returns the copy."""
    day = F.lit("1970-01-01").cast("date")
    keys = [F.col("user_id"), F.date_diff(F.col("term_start").cast("date"), day),
            F.date_diff(F.col("term_end").cast("date"), day)]
    placed = layout.along_curve(read_table(spark, data_dir, "subscriptions"), keys, "_curve")
    path = posixpath.join(table_location(spark, "layouts", "subscriptions_by_curve", data_dir),
                          snapshot.new_version_name())
    layout.write_in_order(placed, path, ["_curve", "user_id", "id"], drop=("_curve",))
    return spark.read.parquet(path)


def subscriptions_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store subscriptions with terms of like length together, by start.

    Terms active in a month start before its end and end after its start. Among
    terms of like length, both bounds leave only a short stretch of starts, so
    such counts read a small part of this copy. :func:`monthwise.plans.monthly.active_count`
    uses it while the table is unchanged. Returns the copy.
    """
    inputs = snapshot.input_state(spark, table_path(data_dir, "subscriptions"))
    subs = read_table(spark, data_dir, "subscriptions").withColumn("_class", layout.term_length_class())
    path = posixpath.join(table_location(spark, "layouts", BY_LENGTH_TABLE, data_dir),
                          snapshot.new_version_name(inputs))
    layout.write_in_order(subs, path, ["_class", "term_start", "id"], drop=("_class",))
    return spark.read.parquet(path)


def subscriptions_for_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions to be filtered on both ends of their terms: the copy by length if
    there is one of the table as it is now, else the table itself."""
    copies = table_location(spark, "layouts", BY_LENGTH_TABLE, data_dir)
    if snapshot.current_version(spark, copies):
        path = snapshot.current_version(
            spark, copies, snapshot.input_state(spark, table_path(data_dir, "subscriptions")))
        if path:
            return spark.read.parquet(path)
    return read_table(spark, data_dir, "subscriptions")
