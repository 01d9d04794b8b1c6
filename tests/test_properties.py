"""Operators against brute force on generated subscriptions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from monthwise.operators import intervals, sequences
from monthwise.schemas import SUBSCRIPTIONS, USERS
from tests import brute

BASE = dt.datetime(2022, 11, 1)


@st.composite
def subscription_rows(draw, max_rows=40):
    n = draw(st.integers(0, max_rows))
    rows = []
    for i in range(n):
        # Hours from a base instant keep boundaries, equal instants and
        # month ends common; user 1 plays the part of a hot account.
        start = BASE + dt.timedelta(hours=draw(st.integers(0, 24 * 500)))
        kind = draw(st.sampled_from(["normal", "zero", "reversed", "copy", "long"]))
        if kind == "zero":
            end = start
        elif kind == "reversed":
            end = start - dt.timedelta(hours=draw(st.integers(1, 24 * 60)))
        elif kind == "copy" and rows:
            _, _, start, end, _ = rows[-1]
        elif kind == "long":
            end = start + dt.timedelta(days=draw(st.integers(300, 2000)))
        else:
            end = start + dt.timedelta(hours=draw(st.integers(1, 24 * 400)))
        user = draw(st.sampled_from([None, 1, 1, 1, 2, 3, 4, 99]))
        typ = draw(st.sampled_from(["PAID", "PAID", "FREE_TRIAL", None, "paid"]))
        rows.append((i + 1, user, start, end, typ))
    return rows


USERS_MAP = {1: (17, "OTHER"), 2: (17, None), 3: (None, "THIRD_YEAR"), 4: (5, "N/A")}
_T0 = dt.datetime(2020, 1, 1)
USER_ROWS = [(k, f"user {k}", v[1], v[0], _T0, _T0) for k, v in USERS_MAP.items()]

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=subscription_rows())
def test_strategies_match_brute_force(spark, rows):
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    users = spark.createDataFrame(USER_ROWS, USERS)
    expected = brute.rollup(rows, USERS_MAP)
    for strategy in intervals.STRATEGIES:
        got = {(r.university_id, r.program_year, r.transaction_type, r.month): r.subs
               for r in intervals.monthly_rollup(subs, users, strategy=strategy).collect()}
        assert got == dict(expected), strategy


@SETTINGS
@given(rows=subscription_rows())
def test_overlaps_match_brute_force(spark, rows):
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    got = {r.id: (r.user_id, r.overlaps) for r in sequences.overlapping_terms(subs).collect()}
    assert got == brute.overlaps(rows)


@SETTINGS
@given(rows=subscription_rows())
def test_chains_match_brute_force(spark, rows):
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    want = brute.chains(rows)
    assert sorted(tuple(r) for r in sequences.renewal_chains(subs).collect()) == want


@SETTINGS
@given(rows=subscription_rows())
def test_lapsed_match_brute_force(spark, rows):
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    got = {r.month: r.lapsed for r in sequences.lapsed_users(subs).collect()}
    assert got == brute.lapsed(rows)


def test_chains_gap_of_exactly_one_day_links(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 7, t, t + dt.timedelta(days=10), "PAID"),
            (2, 7, t + dt.timedelta(days=11), t + dt.timedelta(days=20), "PAID"),
            (3, 7, t + dt.timedelta(days=21, microseconds=1), t + dt.timedelta(days=30), "PAID")]
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    got = [(r.terms, r.paid_terms) for r in sequences.renewal_chains(subs)
           .orderBy("chain_start").collect()]
    assert got == [(2, 2), (1, 1)]


def test_hot_account_identical_terms_overlap_each_other(spark):
    # Made-up institutional account: many identical yearly seats.
    t = dt.datetime(2023, 8, 1)
    rows = [(i, 100001, t, t.replace(year=2024), "PAID") for i in range(1, 301)]
    rows.append((1000, 100001, t.replace(year=2024, month=9), t.replace(year=2025), "PAID"))
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    got = {r.id: r.overlaps for r in sequences.overlapping_terms(subs).collect()}
    assert len(got) == 300 and set(got.values()) == {299}
    chains = sequences.renewal_chains(subs).collect()
    assert sorted(r.terms for r in chains) == [1, 300]


def test_active_by_day_matches_expansion(spark):
    t = dt.datetime(2024, 2, 27, 23)
    rows = [(1, 1, t, t + dt.timedelta(days=3), "PAID"), (2, None, t, t, None),
            (3, 2, t + dt.timedelta(days=2), t, "PAID")]
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    got = {r.day: r.active for r in intervals.active_by_day(subs).collect()}
    assert got == {dt.date(2024, 2, 27): 2, dt.date(2024, 2, 28): 1, dt.date(2024, 2, 29): 1,
                   dt.date(2024, 3, 1): 1}


def test_month_counts_ignore_session_time_zone(spark, tiny_dir):
    from monthwise.sources.tables import read_table
    subs, users = read_table(spark, tiny_dir, "subscriptions"), read_table(spark, tiny_dir, "users")
    before = {tuple(r) for r in intervals.monthly_rollup(subs, users).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        after = {tuple(r) for r in intervals.monthly_rollup(subs, users).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_one_busy_user_counts_once(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [(i, 7 if i < 3000 else i, t, t, "PAID") for i in range(3014)]
    subs = spark.createDataFrame(rows, SUBSCRIPTIONS)
    assert [r.subscribers for r in intervals.distinct_users_by_month(subs).collect()] == [15]
