"""Streaming jobs run over a data folder until every file present has been
processed, then stopped; each returns what its sink holds afterwards.

Each run takes a fresh folder for its checkpoint and output. On a live
system the same jobs run with a processing-time trigger against the folder
where exports and feed files land.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from monthwise.plans.changes import APPLY_SUBSCRIPTION_CHANGES_SQL
from monthwise.plans.loading import CLEAN_SUBSCRIPTIONS_SQL
from monthwise.plans.monthly import BUILD_MONTHLY_ROLLUP_SQL
from monthwise.session import fresh_output_path
from monthwise.sources import snapshot
from monthwise.sources.tables import read_table
from monthwise.streaming import jobs
from monthwise.streaming.sources import stream_table


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _folders(spark, name):
    base = fresh_output_path(spark, "streams", name)
    return posixpath.join(base, "checkpoint"), posixpath.join(base, "out")


STREAM_INGEST_SUBSCRIPTIONS_SQL = CLEAN_SUBSCRIPTIONS_SQL


def stream_ingest_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw subscription export as arriving files, cleaning each
    row and appending it to a table."""
    checkpoint, table = _folders(spark, "ingest_subscriptions")
    _run(jobs.ingest_subscriptions(stream_table(spark, data_dir, "subscriptions_raw"),
                                   table, checkpoint))
    return spark.read.parquet(table)


STREAM_MONTHLY_ROLLUP_SQL = BUILD_MONTHLY_ROLLUP_SQL


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the monthly rollup current while subscriptions arrive."""
    checkpoint, table = _folders(spark, "monthly_rollup")
    users = read_table(spark, data_dir, "users")
    _run(jobs.keep_rollup_current(stream_table(spark, data_dir, "subscriptions"), users,
                                  table, checkpoint))
    return snapshot.read_current(spark, table)


STREAM_SUBSCRIPTION_CHANGES_SQL = APPLY_SUBSCRIPTION_CHANGES_SQL


def stream_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into subscriptions continuously as it arrives."""
    checkpoint, table = _folders(spark, "subscription_changes")
    _run(jobs.merge_changes(stream_table(spark, data_dir, "subscription_feed"),
                            read_table(spark, data_dir, "subscriptions"), table, checkpoint))
    return jobs.merged_table(spark, table)


STREAM_FEED_COUNTS_BY_DAY_SQL = """
SELECT CAST(received_at AS DATE) AS day, op, COUNT(DISTINCT feed_seq) AS changes
FROM subscription_feed GROUP BY 1, 2"""


def stream_feed_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of distinct changes per arrival day and operation."""
    checkpoint, table = _folders(spark, "feed_counts_by_day")
    _run(jobs.count_feed_by_day(stream_table(spark, data_dir, "subscription_feed"),
                                table, checkpoint))
    return snapshot.read_current(spark, table)


def stream_new_subscriptions_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of new subscriptions, each hour final once the
    watermark has passed it."""
    checkpoint, table = _folders(spark, "new_subscriptions_hourly")
    known = read_table(spark, data_dir, "subscriptions").select("id")
    _run(jobs.count_new_subscriptions(stream_table(spark, data_dir, "subscription_feed"),
                                      known, table, checkpoint))
    return spark.read.parquet(table)
