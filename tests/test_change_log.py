"""The merged log of changes behind the streams, and the state of input files."""

import os
import time

import pytest
from pyspark.sql import functions as F

from monthwise.operators import intervals
from monthwise.sources import snapshot
from monthwise.sources.tables import read_table
from monthwise.streaming import jobs
from monthwise.streaming.change_log import ChangeLog
from monthwise.streaming.sources import stream_files


def totals(changes):
    return changes.groupBy("key").agg(F.sum("n").alias("n"))


def test_log_stays_short_and_complete(spark, tmp_path):
    log = ChangeLog(str(tmp_path / "log"), totals, fan_in=3)
    with pytest.raises(FileNotFoundError):
        log.read(spark)
    for batch in range(11):
        rows = spark.createDataFrame([(batch % 4, 1), (9, batch)], "key long, n long")
        log.append(rows, batch)
        if batch in (0, 8):
            # A batch replayed after a failure, also one that was merged already.
            log.append(rows, batch)
        spans = [(p.first, p.last) for p in log.parts(spark)]
        assert [0, *(last for _, last in spans)] == [*(first for first, _ in spans), batch + 1]
        assert len(spans) <= 2 * 3
    assert {r.key: r.n for r in log.read(spark).collect()} == {0: 3, 1: 3, 2: 3, 3: 2, 9: sum(range(11))}
    assert log.read(spark).count() == 5
    for other in (3, 25):
        with pytest.raises(ValueError):
            log.append(rows, other)


def test_rollup_stream_over_many_batches(spark, tiny_dir, tmp_path):
    subs, users = (read_table(spark, tiny_dir, t) for t in ("subscriptions", "users"))
    source, table = str(tmp_path / "in"), str(tmp_path / "rollup")
    subs.repartition(10).write.parquet(source)
    stream = stream_files(spark, source, subs.schema, max_files_per_trigger=1)
    jobs.keep_rollup_current(stream, users, table, str(tmp_path / "ckpt")).awaitTermination()
    got, want = snapshot.read_current(spark, table), intervals.monthly_rollup(subs, users)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    parts = ChangeLog(os.path.join(table, "changes"), totals).parts(spark)
    assert [(p.first, p.last) for p in parts] == [(0, 8), (8, 9), (9, 10)]


def test_state_follows_the_files(spark, tmp_path):
    folder = tmp_path / "t.parquet"
    for part in range(3):
        (folder / f"day={part}").mkdir(parents=True)
        (folder / f"day={part}" / "a.parquet").write_text("x")
    state = snapshot.input_state(spark, str(folder))
    assert snapshot.input_state(spark, str(folder)) == state
    (folder / "day=1" / "a.parquet").write_text("xy")
    longer = snapshot.input_state(spark, str(folder))
    (folder / "day=1" / "b.parquet").write_text("x")
    more = snapshot.input_state(spark, str(folder))
    os.utime(folder / "day=2" / "a.parquet", (1, 1))
    assert len({state, longer, more, snapshot.input_state(spark, str(folder))}) == 4


def test_state_of_many_files_is_found_quickly(spark, tmp_path):
    for i in range(5000):
        (tmp_path / f"part-{i}.parquet").write_text("x")
    snapshot.input_state(spark, str(tmp_path))
    start = time.monotonic()
    snapshot.input_state(spark, str(tmp_path))
    assert time.monotonic() - start < 10


def test_newest_whole_version_counts(spark, tmp_path):
    table = str(tmp_path / "odd [name] {a}*")
    assert snapshot.current_version(spark, table) is None
    one = snapshot.publish(spark.range(1), table, inputs="aa")
    two = snapshot.publish(spark.range(2), table, inputs="bb")
    os.mkdir(os.path.join(table, "v9999-unfinished"))
    assert snapshot.current_version(spark, table) == two
    assert snapshot.current_version(spark, table, "aa") == one
    assert snapshot.current_version(spark, table, "cc") is None
