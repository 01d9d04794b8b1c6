"""Strict and lenient loads, and batch merges."""

import datetime as dt
import os

import pytest

from monthwise.operators import merge
from monthwise.operators.cleaning import clean_users
from monthwise.plans.loading import subscription_rules
from monthwise.schemas import (SUBSCRIPTION_FEED, SUBSCRIPTIONS,
                               USERS)

T = dt.datetime(2024, 1, 1)


def test_subscription_rules_accept_null_user_and_report_unknown(spark):
    subs = spark.createDataFrame([(1, None, T, T, "PAID"), (2, 9, T, T, "PAID"),
                                  (3, 1, None, T, "PAID")], SUBSCRIPTIONS.fromJson(
        {**SUBSCRIPTIONS.jsonValue(), "fields": [{**f, "nullable": True}
                                                 for f in SUBSCRIPTIONS.jsonValue()["fields"]]}))
    known = spark.createDataFrame([(1,)], "user_id long")
    got = {(r.rule, r.column_name, r.id) for r in subscription_rules(known)(subs).collect()}
    assert got == {("foreign_key", "user_id", 2), ("not_null", "term_start", 3)}


def feed_rows():
    later = T + dt.timedelta(days=1)
    return [
        (3, later, "upsert", 1, 5, T, later, "PAID"),
        (3, later, "upsert", 1, 5, T, later, "PAID"),
        (2, T, "delete", 1, None, None, None, None),
        (4, T, "delete", 2, None, None, None, None),
        (5, T, "upsert", 9, None, T, T, "FREE_TRIAL"),
        (6, T, "delete", 3, None, None, None, None),
        (1, later, "upsert", 3, 8, T, T, "PAID"),
    ]


def test_apply_changes_latest_sequence_wins_and_is_idempotent(spark):
    base = spark.createDataFrame([(1, 1, T, T, "PAID"), (2, 2, T, T, "PAID"),
                                  (3, 3, T, T, "PAID"), (4, 4, T, T, "PAID")], SUBSCRIPTIONS)
    feed = spark.createDataFrame(feed_rows(), SUBSCRIPTION_FEED)
    once = merge.apply_changes(base, feed)
    got = {r.id: (r.user_id, r.transaction_type) for r in once.collect()}
    assert got == {1: (5, "PAID"), 4: (4, "PAID"), 9: (None, "FREE_TRIAL")}
    twice = merge.apply_changes(once, feed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_export_row_wins_ties_and_null_versions_lose(spark):
    table = spark.createDataFrame([(1, "old", None, 1, T, T), (2, "keep", None, 1, T, T),
                                   (3, "t", None, 1, T, T)], USERS)
    export = spark.createDataFrame([(1, "new", None, 1, T, T), (3, "nulled", None, 1, T, None),
                                    (4, "added", None, None, T, T)],
                                   "id long, name string, program_year string, "
                                   "university_id long, created_at timestamp_ntz, "
                                   "updated_at timestamp_ntz")
    once = merge.upsert_latest(table, export)
    assert {r.id: r.name for r in once.collect()} == {1: "new", 2: "keep", 3: "t", 4: "added"}
    again = merge.upsert_latest(once, export)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_latest_per_key_collapses_hot_key(spark):
    rows = [(1, i, "v") for i in range(500)] + [(2, 0, "w")]
    df = spark.createDataFrame(rows, "k long, seq long, v string")
    got = {r.k: r.seq for r in merge.latest_per_key(df, "k", "seq").collect()}
    assert got == {1: 499, 2: 0}
