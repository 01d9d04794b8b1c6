"""Differences between tables, and periods of attributes, against brute force. Rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F
from monthwise.operators.sequences import attribute_history, running_totals


def test_totals_of_a_busy_day(spark):
    pick, start = random.Random(5), dt.datetime(2024, 3, 1)
    # One account with many instants in two days, others with few.
    rows = [(pick.choice([1, 1, 1, 2, 3]), start + dt.timedelta(seconds=second), pick.randrange(9))
            for second in pick.sample(range(172_800), 600)]
    frame = spark.createDataFrame(rows, "user_id long, t timestamp_ntz, n long")
    for own in (True, False):
        for backwards in (True, False):
            got = running_totals(frame, {"n": F.sum}, ["t"], own=own, backwards=backwards).collect()
            assert len(got) == len(rows)
            for row in got:
                before = [n for user, t, n in rows if user == row.user_id and (
                    (t > row.t if backwards else t < row.t) or own and t == row.t)]
                assert row.so_far_n == (sum(before) if before else None)


def test_history_has_no_gaps_and_no_idle_changes(spark):
    pick, start = random.Random(7), dt.datetime(2025, 1, 1)
    users = [(user, pick.choice(["A", None]), pick.choice([1, None])) for user in range(30)]
    feed = [(seq, start + dt.timedelta(hours=pick.randrange(60)), pick.randrange(35), pick.choice(["A", "B", None]),
             pick.choice([1, None])) for seq in range(400)]
    feed += feed[:50]
    got = attribute_history(
        spark.createDataFrame(users, "id long, year string, school long"),
        spark.createDataFrame(feed, "seq long, at timestamp_ntz, id long, year string, school long"),
        "id", "at", "seq", ["year", "school"]).collect()
    want = []
    for user, *values in users:
        latest = {at: new for _, at, changed, *new in sorted(feed, key=lambda r: r[0]) if changed == user}
        periods = [(None, values)]
        for at in sorted(latest):
            if latest[at] != periods[-1][1]:
                periods.append((at, latest[at]))
        ends = [at for at, _ in periods[1:]] + [None]
        want += [(user, *held, since, until) for (since, held), until in zip(periods, ends)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
