"""Reading the stored tables of a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

TABLES = ("universities", "users", "subscriptions", "users_raw",
          "subscriptions_raw", "subscription_feed", "user_feed")


def table_path(data_dir: str, name: str) -> str:
    """Location of one table, stored as ``<data_dir>/<name>.parquet``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
