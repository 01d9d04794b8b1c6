"""Streaming jobs. Each takes a streaming DataFrame and output locations and
returns the started :class:`~pyspark.sql.streaming.StreamingQuery`."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthwise.functions.calendar import day_of, event_time, wall_clock
from monthwise.operators.cleaning import SUBSCRIPTION_COLUMNS, clean_subscriptions
from monthwise.operators.intervals import combine_deltas, expand_deltas, monthly_deltas
from monthwise.operators.merge import UPSERT, apply_changes, latest_changes
from monthwise.sources import snapshot
from monthwise.streaming.change_log import ChangeLog

ROLLUP_DIMS = ("university_id", "program_year", "transaction_type")


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def ingest_subscriptions(raw_stream: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Clean arriving raw subscription rows and append them to ``table``.

    The Parquet file sink records each committed batch in its own log and
    the checkpoint records the files read, so after a stop and restart no
    row is lost or written twice. Readers of ``table`` see committed
    batches only.
    """
    writer = (clean_subscriptions(raw_stream).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", table))
    return _start(writer, trigger)


def _rollup_changes(changes: DataFrame) -> DataFrame:
    return combine_deltas(ROLLUP_DIMS, changes)


def keep_rollup_current(subs_stream: DataFrame, users: DataFrame, snapshot_table: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the stored rollup current as subscriptions arrive.

    Each batch is reduced to its net monthly changes, as in the batch job, and
    added to a log (:class:`ChangeLog`); the log's few parts together give the
    rollup, published as a new version. A replayed batch is in the log already,
    so no row counts twice, and a late one is never dropped.
    """
    log = ChangeLog(posixpath.join(snapshot_table, "changes"), _rollup_changes)

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.append(monthly_deltas(batch, users, ROLLUP_DIMS), batch_id)
        snapshot.publish(expand_deltas(log.read(batch.sparkSession), ROLLUP_DIMS), snapshot_table,
                         range_by=("month",), sort_by=("month", "university_id"))

    writer = (subs_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _start(writer, trigger)


CHANGE_COLUMNS = ("feed_seq", "op", *SUBSCRIPTION_COLUMNS)


def _merge_log(table: str) -> ChangeLog:
    return ChangeLog(posixpath.join(table, "changes"), latest_changes)


def merge_changes(feed_stream: DataFrame, initial: DataFrame, table: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of the change feed into ``table`` as it arrives.

    The first batch stores ``initial``. Every batch then adds only its own changes
    to a log (:class:`ChangeLog`), which keeps each id's deciding change with its
    ``feed_seq``, deletes included. So an older change that comes later changes
    nothing, and neither does a repeated delivery or a replayed batch. The cost of a
    batch follows its size, not that of the table. :func:`merged_table` puts both together.
    """
    base, log = posixpath.join(table, "base"), _merge_log(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and not snapshot.current_version(batch.sparkSession, base):
            snapshot.publish(initial.select(*SUBSCRIPTION_COLUMNS), base)
        log.append(batch.select(*CHANGE_COLUMNS), batch_id)

    writer = (feed_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    return _start(writer, trigger)


def merged_table(spark, table: str) -> DataFrame:
    """The subscriptions of a table kept by :func:`merge_changes`, as of its last whole batch."""
    return apply_changes(snapshot.read_current(spark, posixpath.join(table, "base")),
                         _merge_log(table).read(spark))


def feed_counts_by_day(feed_stream: DataFrame) -> DataFrame:
    """Distinct changes per arrival day and operation.

    Repeated deliveries are dropped by ``feed_seq``, however late they come; the
    state keeps every sequence number, which is what the RocksDB state store is
    for. Nothing is dropped for its ``received_at``: a change that comes days or
    months late still counts in its own day.
    """
    return (feed_stream.dropDuplicates(["feed_seq"])
            .groupBy(day_of("received_at").alias("day"), "op")
            .agg(F.count(F.lit(1)).alias("changes")))


def count_feed_by_day(feed_stream: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep per-day change counts stored, updated as the feed arrives.

    Counts are one row per day and operation; each batch publishes them all
    as a new version. Restarting from the checkpoint does not count twice.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot.publish(batch, table)

    writer = (feed_counts_by_day(feed_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _start(writer, trigger)


def new_subscriptions_hourly(feed_stream: DataFrame, known_ids: DataFrame,
                             allowed_lateness: str = "2 hours",
                             window: str = "1 hour") -> DataFrame:
    """Hourly counts of new subscriptions from the change feed.

    A new subscription is an upsert for an id that is not in ``known_ids``
    (a static table with column ``id``); an id counts once, with the first
    upsert to arrive, so later updates and repeated deliveries add nothing. A window is final,
    and emitted once, after the watermark passes its end; changes arriving
    later than ``allowed_lateness`` behind the latest seen are dropped.
    """
    inserts = (feed_stream.where(F.col("op") == UPSERT)
               .join(known_ids.select("id"), "id", "left_anti")
               .withColumn("__event", event_time("received_at"))
               .withWatermark("__event", allowed_lateness)
               .dropDuplicates(["id"]))
    return (inserts.groupBy(F.window("__event", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("new_subscriptions"))
            .select(wall_clock("w.start").alias("window_start"),
                    wall_clock("w.end").alias("window_end"), "new_subscriptions"))


def count_new_subscriptions(feed_stream: DataFrame, known_ids: DataFrame, table: str,
                            checkpoint: str, allowed_lateness: str = "2 hours",
                            trigger: dict | None = None) -> StreamingQuery:
    """Append each finalised hourly count to ``table`` (a Parquet file sink)."""
    writer = (new_subscriptions_hourly(feed_stream, known_ids, allowed_lateness)
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, trigger)
