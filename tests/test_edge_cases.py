"""Month counting and reports on the hand-made edge fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.operators import intervals, reports
from monthwise.operators import rollup as R
from tests.fixtures import edge_tables

D = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    return edge_tables(spark)


def by_month(df, value="subs"):
    return {r["month"]: r[value] for r in df.collect()}


def test_month_spine_covers_january_to_june(edge):
    _, _, subs = edge
    months = [r.month for r in intervals.month_spine(subs).orderBy("month").collect()]
    assert months == [D(2023, m, 1) for m in range(1, 7)]


@pytest.mark.parametrize("strategy", intervals.STRATEGIES)
def test_rollup_rows_and_total(edge, strategy):
    _, users, subs = edge
    rollup = intervals.monthly_rollup(subs, users, strategy=strategy)
    rows = rollup.collect()
    assert len(rows) == 13
    assert sum(r.subs for r in rows) == 14


def test_rollup_without_repair_loses_reversed_term(spark):
    _, users, subs = edge_tables(spark, repaired=False)
    assert intervals.monthly_rollup(subs, users).agg(F.sum("subs")).first()[0] == 12


def test_three_key_rollup(edge):
    _, users, subs = edge
    rollup = intervals.monthly_rollup(subs, users, dims=("university_id", "transaction_type"))
    assert rollup.count() == 10


def test_total_by_month_has_no_empty_month(edge):
    _, users, subs = edge
    totals = by_month(R.total_by_month(intervals.monthly_rollup(subs, users)), "total_subs")
    assert totals == {D(2023, 1, 1): 3, D(2023, 2, 1): 4, D(2023, 3, 1): 4,
                      D(2023, 4, 1): 2, D(2023, 6, 1): 1}


def test_paid_vs_trials_keeps_null_trials_and_drops_trial_only_months(edge):
    _, users, subs = edge
    rows = {r.month: (r.subs, r.free_trials)
            for r in R.paid_vs_trials(intervals.monthly_rollup(subs, users)).collect()}
    assert rows == {D(2023, 1, 1): (2, None), D(2023, 2, 1): (4, None),
                    D(2023, 3, 1): (3, 1), D(2023, 4, 1): (1, 1)}


def test_subs_over_time_compares_bounds_with_first_of_month(edge):
    _, users, subs = edge
    out = R.subs_over_time(intervals.monthly_rollup(subs, users),
                           start="2023-02-15", end="2023-04-10").collect()
    assert [(r.date, r.total) for r in out] == [("2023-03-01", 4), ("2023-04-01", 2)]


def test_subs_over_time_university_zero_is_a_filter(edge):
    _, users, subs = edge
    assert R.subs_over_time(intervals.monthly_rollup(subs, users), university_id=0).count() == 0


def test_total_subs(edge):
    unis, users, subs = edge
    assert reports.total_subs(subs, users, unis).first().total == 7
    within = reports.total_subs(subs, users, unis, start="2023-02-01", end="2023-04-01")
    assert within.first().total == 2


def test_active_count_and_reconcile(edge):
    _, users, subs = edge
    assert intervals.active_count(subs, "2023-03-17").first().active == 5
    rollup_totals = intervals.count_touches(subs, users, dims=())
    direct = intervals.count_touches(subs, None, dims=())
    rec = {r.month: r.difference
           for r in R.reconcile(rollup_totals, direct, intervals.month_spine(subs)).collect()}
    assert rec[D(2023, 3, 1)] == -1
    assert rec[D(2023, 5, 1)] == 0
    assert all(v <= 0 for v in rec.values())


def test_rollup_rows_by_month(edge):
    _, users, subs = edge
    four = by_month(R.rollup_rows_by_month(intervals.monthly_rollup(subs, users)), "rollup_rows")
    assert four == {D(2023, 1, 1): 3, D(2023, 2, 1): 4, D(2023, 3, 1): 3,
                    D(2023, 4, 1): 2, D(2023, 6, 1): 1}
    three = intervals.monthly_rollup(subs, users, dims=("university_id", "transaction_type"))
    assert by_month(R.rollup_rows_by_month(three), "rollup_rows") == {
        D(2023, 1, 1): 2, D(2023, 2, 1): 2, D(2023, 3, 1): 3, D(2023, 4, 1): 2,
        D(2023, 6, 1): 1}


def test_paid_by_university_year_labels_after_grouping(edge):
    unis, users, subs = edge
    rows = [tuple(r) for r in reports.paid_by_university_year(subs, users, unis).collect()]
    assert rows == [(1, "Alder Medical College", "FIRST_YEAR", 2),
                    (1, "Alder Medical College", "N/A", 1),
                    (1, "Alder Medical College", "N/A", 1)]


def test_paid_by_program_year_keeps_null(edge):
    unis, users, subs = edge
    rows = {r.program_year: r.subs for r in reports.paid_by_program_year(subs, users, unis).collect()}
    assert rows == {"FIRST_YEAR": 2, "N/A": 1, None: 1}


def test_paid_by_university(edge):
    unis, users, subs = edge
    assert [tuple(r) for r in reports.paid_by_university(subs, users, unis).collect()] == [
        (1, "Alder Medical College", 4)]


@pytest.mark.parametrize("q,ids", [("MEDIC", [1, 4, 2]), ("y's", [3]), ("%", [1, 4, 2, 3]),
                                   ("", []), (None, [])])
def test_search_universities(edge, q, ids):
    unis, _, _ = edge
    assert [r.value for r in reports.search_universities(unis, q).collect()] == ids


def test_worked_example_gives_thirteen_months(spark):
    from tests.fixtures import ts
    from monthwise.schemas import SUBSCRIPTIONS
    subs = spark.createDataFrame([(1, 1, ts("2023-08-17 00:00:00"), ts("2024-08-04 00:00:00"),
                                   "PAID")], SUBSCRIPTIONS)
    users = spark.createDataFrame([(1, "A", "FIRST_YEAR", 1, ts("2020-01-01 00:00:00"),
                                    ts("2020-01-01 00:00:00"))], "id long, name string, "
                                  "program_year string, university_id long, "
                                  "created_at timestamp_ntz, updated_at timestamp_ntz")
    assert intervals.subscription_months(subs, users).count() == 13


def test_empty_input_gives_no_rows(spark, edge):
    _, users, subs = edge
    empty = subs.limit(0)
    for strategy in intervals.STRATEGIES:
        assert intervals.monthly_rollup(empty, users, strategy=strategy).count() == 0
