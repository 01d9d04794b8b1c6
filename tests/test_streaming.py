"""Streaming jobs: arrival in several files, restarts, late and repeated changes."""

import datetime as dt
import os

from monthwise.operators import cleaning, intervals, merge
from monthwise.schemas import SUBSCRIPTION_FEED, SUBSCRIPTIONS_RAW
from monthwise.sources import snapshot
from monthwise.sources.tables import read_table
from monthwise.streaming import jobs
from monthwise.streaming.sources import stream_files

ONE = {"availableNow": True}


def land(df, folder, name):
    """Write ``df`` as one more file arriving in ``folder``."""
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_survives_restart_without_loss_or_duplicates(spark, tiny_dir, tmp_path):
    raw = read_table(spark, tiny_dir, "subscriptions_raw")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    source, table, ckpt = (str(tmp_path / p) for p in ("in", "table", "ckpt"))
    land(first, source, "a")
    stream = stream_files(spark, source + "/*", SUBSCRIPTIONS_RAW)
    jobs.ingest_subscriptions(stream, table, ckpt, ONE).awaitTermination()
    land(second, source, "b")
    stream = stream_files(spark, source + "/*", SUBSCRIPTIONS_RAW)
    jobs.ingest_subscriptions(stream, table, ckpt, ONE).awaitTermination()
    jobs.ingest_subscriptions(stream, table, ckpt, ONE).awaitTermination()
    got = spark.read.parquet(table)
    want = cleaning.clean_subscriptions(raw)
    assert got.count() == raw.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_change_stream_ignores_older_changes_arriving_late(spark, tmp_path):
    t = dt.datetime(2025, 7, 1)
    newer = [(10, t, "upsert", 1, 7, t, t, "PAID"), (11, t, "delete", 2, None, None, None, None)]
    older = [(3, t, "upsert", 1, 8, t, t, "FREE_TRIAL"), (4, t, "upsert", 2, 9, t, t, "PAID"),
             (10, t, "upsert", 1, 7, t, t, "PAID")]
    initial = spark.createDataFrame([(1, 1, t, t, "PAID"), (2, 2, t, t, "PAID"),
                                     (3, 3, t, t, "PAID")],
                                    "id long, user_id long, term_start timestamp_ntz, "
                                    "term_end timestamp_ntz, transaction_type string")
    source, table, ckpt = (str(tmp_path / p) for p in ("feed", "table", "ckpt"))
    land(spark.createDataFrame(newer, SUBSCRIPTION_FEED), source, "a")
    stream = stream_files(spark, source + "/*", SUBSCRIPTION_FEED)
    jobs.merge_changes(stream, initial, table, ckpt, ONE).awaitTermination()
    land(spark.createDataFrame(older, SUBSCRIPTION_FEED), source, "b")
    stream = stream_files(spark, source + "/*", SUBSCRIPTION_FEED)
    jobs.merge_changes(stream, initial, table, ckpt, ONE).awaitTermination()
    jobs.merge_changes(stream, initial, table, ckpt, ONE).awaitTermination()
    got = jobs.merged_table(spark, table)
    want = merge.apply_changes(initial, spark.createDataFrame(newer + older, SUBSCRIPTION_FEED))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.id: r.user_id for r in got.collect()} == {1: 7, 3: 3}


def test_rollup_stream_equals_batch_rollup(spark, tiny_dir, tmp_path):
    subs = read_table(spark, tiny_dir, "subscriptions")
    users = read_table(spark, tiny_dir, "users")
    first, second = subs.randomSplit([0.6, 0.4], seed=3)
    source, table, ckpt = (str(tmp_path / p) for p in ("subs", "rollup", "ckpt"))
    land(first, source, "a")
    jobs.keep_rollup_current(stream_files(spark, source + "/*", subs.schema), users, table,
                             ckpt, ONE).awaitTermination()
    land(second, source, "b")
    jobs.keep_rollup_current(stream_files(spark, source + "/*", subs.schema), users, table,
                             ckpt, ONE).awaitTermination()
    got = snapshot.read_current(spark, table)
    want = intervals.monthly_rollup(subs, users)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_feed_counts_survive_restart_and_count_repeats_once(spark, tiny_dir, tmp_path):
    feed = read_table(spark, tiny_dir, "subscription_feed")
    first, second = feed.randomSplit([0.5, 0.5], seed=11)
    source, table, ckpt = (str(tmp_path / p) for p in ("feed", "counts", "ckpt"))
    land(first, source, "a")
    jobs.count_feed_by_day(stream_files(spark, source + "/*", feed.schema), table, ckpt,
                           trigger=ONE).awaitTermination()
    land(second, source, "b")
    jobs.count_feed_by_day(stream_files(spark, source + "/*", feed.schema), table, ckpt,
                           trigger=ONE).awaitTermination()
    got = {(r.day, r.op): r.changes for r in snapshot.read_current(spark, table).collect()}
    want = {}
    for r in feed.select("feed_seq", "received_at", "op").distinct().collect():
        key = (r.received_at.date(), r.op)
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_hourly_new_subscriptions_drop_changes_behind_the_watermark(spark, tmp_path):
    t = dt.datetime(2025, 8, 1, 10, 0)
    h = dt.timedelta(hours=1)

    def change(seq, at, sid, op="upsert"):
        return (seq, at, op, sid, 5, t, t, "PAID")

    first = [change(1, t + dt.timedelta(minutes=5), 100), change(2, t + dt.timedelta(minutes=6), 100),
             change(3, t + dt.timedelta(minutes=7), 1), change(4, t + 5 * h, 101),
             change(5, t + 5 * h, 102, "delete")]
    # Arrives after the watermark has passed 10:00-11:00, so it is dropped.
    # An update hours after its insert is no new subscription.
    late = [change(6, t + dt.timedelta(minutes=30), 103), change(7, t + 6 * h, 100),
            change(8, t + 9 * h, 104), change(9, t + 14 * h, 105)]
    known = spark.createDataFrame([(1,)], "id long")
    source, table, ckpt = (str(tmp_path / p) for p in ("feed", "out", "ckpt"))
    land(spark.createDataFrame(first, SUBSCRIPTION_FEED), source, "a")
    jobs.count_new_subscriptions(stream_files(spark, source + "/*", SUBSCRIPTION_FEED), known,
                                 table, ckpt, trigger=ONE).awaitTermination()
    land(spark.createDataFrame(late, SUBSCRIPTION_FEED), source, "b")
    jobs.count_new_subscriptions(stream_files(spark, source + "/*", SUBSCRIPTION_FEED), known,
                                 table, ckpt, trigger=ONE).awaitTermination()
    got = {r.window_start: r.new_subscriptions for r in spark.read.parquet(table).collect()}
    assert got == {t: 1, t + 5 * h: 1, t + 9 * h: 1}
