"""Forecasts and renewal chances: what they count against brute force, and that nothing
from after the cut is used."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.operators.outlook import forecast_active, renewal_chances
from monthwise.sources.tables import read_table

SCHEMA = "id long, user_id long, term_start timestamp_ntz, term_end timestamp_ntz, transaction_type string"


@pytest.fixture(scope="module")
def subs(spark, tiny_dir):
    kept = read_table(spark, tiny_dir, "subscriptions").select("id", "user_id", "term_start", "term_end",
                                                               "transaction_type").cache()
    yield kept
    # Else later plans over the same table would read the kept rows.
    kept.unpersist()


def _without_the_future(subs, cut):
    return subs.where(F.col("term_start") < F.lit(cut).cast("timestamp_ntz"))


@pytest.mark.parametrize("cut", ["2024-07-01", "2023-01-31"])
def test_terms_due_for_renewal(subs, cut):
    day = dt.datetime.fromisoformat(cut)
    until = dt.datetime(2024, 10, 1) if day.day == 1 else dt.datetime(2023, 4, 30)
    paid = [r for r in subs.collect() if r.user_id is not None and r.transaction_type == "PAID"]
    starts = {}
    for r in paid:
        starts.setdefault(r.user_id, []).append(r.term_start)
    expected = {}
    for r in paid:
        renewals = [s for s in starts[r.user_id] if r.term_start < s <= r.term_end + dt.timedelta(days=1)]
        if r.term_start < day <= r.term_end < until and not any(s < day for s in renewals):
            expected[r.id] = bool(renewals)
    found = renewal_chances(subs, cut).collect()
    assert len(found) == len(expected) > 20
    assert {r.id: r.renewed for r in found} == expected
    assert all(0 < r.chance < 1 for r in found)


def test_chances_come_without_the_fitted_model(subs):
    plan = renewal_chances(subs, "2024-07-01")._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan


def test_chances_do_not_know_the_future(subs):
    cut = "2024-07-01"
    now = {r.id: r.chance for r in renewal_chances(subs, cut).collect()}
    then = {r.id: r.chance for r in renewal_chances(_without_the_future(subs, cut), cut).collect()}
    assert now.keys() == then.keys()
    assert all(abs(now[i] - then[i]) < 1e-6 for i in now)


def test_chances_tell_likely_from_unlikely(spark):
    # Made-up users: the even ones always renew on the last day, the odd ones never do.
    rows, number = [], 0
    for user in range(200):
        for quarter in range(8):
            if user % 2 and quarter % 2:
                continue
            start = dt.datetime(2022 + quarter // 4, quarter % 4 * 3 + 1, 1) + dt.timedelta(days=user % 28)
            number += 1
            rows.append((number, user, start, start + dt.timedelta(days=90), "PAID"))
    found = renewal_chances(spark.createDataFrame(rows, SCHEMA), "2023-07-01").collect()
    chances = {kind: [r.chance for r in found if r.user_id % 2 == kind] for kind in (0, 1)}
    assert min(chances[0]) > 0.8 and max(chances[1], default=0) < 0.2


def test_without_history_chances_are_even(spark):
    rows = [(1, 7, dt.datetime(2024, 6, 1), dt.datetime(2024, 8, 1), "PAID"),
            (2, None, dt.datetime(2024, 6, 1), dt.datetime(2024, 8, 1), "PAID"),
            (3, 8, dt.datetime(2024, 6, 1), dt.datetime(2024, 8, 1), None)]
    found = renewal_chances(spark.createDataFrame(rows, SCHEMA), "2024-07-01").collect()
    assert [(r.id, r.renewed, round(r.chance, 6)) for r in found] == [(1, False, 0.5)]
    assert renewal_chances(spark.createDataFrame([], SCHEMA), "2024-07-01").collect() == []


@pytest.mark.parametrize("cut", ["2024-07-01", "2022-11-15", "2035-01-01"])
def test_forecast_counts(subs, cut):
    day = dt.datetime.fromisoformat(cut)
    terms = [(r.term_start, r.term_end.year * 12 + r.term_end.month, r.term_start.year * 12 + r.term_start.month)
             for r in subs.collect()]
    rows = forecast_active(subs, cut).orderBy("month").collect()
    assert len(rows) == 12
    for ahead, row in enumerate(rows):
        month = day.year * 12 + day.month + ahead
        assert row.month.year * 12 + row.month.month == month and row.month.day == 1
        touching = [start for start, last, first in terms if first <= month <= last]
        assert row.actual == len(touching)
        assert row.known == sum(start < day for start in touching) <= row.predicted
    past = forecast_active(_without_the_future(subs, cut), cut).orderBy("month").collect()
    assert [(r.known, r.predicted) for r in past] == [(r.known, r.predicted) for r in rows]


def test_forecast_comes_close(subs):
    for row in forecast_active(subs, "2024-07-01").collect():
        assert abs(row.predicted - row.actual) <= row.actual / 10 + 3 * row.actual ** 0.5


def test_forecast_of_an_empty_table(spark):
    rows = forecast_active(spark.createDataFrame([], SCHEMA), "2024-07-01").collect()
    assert len(rows) == 12 and all((r.known, r.actual, r.predicted) == (0, 0, 0.0) for r in rows)
