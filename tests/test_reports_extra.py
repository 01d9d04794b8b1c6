"""Approximate answers within their bounds, the JSON series, sort orders."""

import json

from pyspark.sql import functions as F

from monthwise.functions.calendar import days_between
from monthwise.plans import behaviour, dashboard, monthly
from monthwise.sources.tables import read_table


def test_quantile_estimates_meet_rank_bounds(spark, small_dir):
    est = {r.transaction_type: r for r in
           behaviour.approx_term_length_quantiles(spark, small_dir).collect()}
    subs = read_table(spark, small_dir, "subscriptions")
    days = subs.select("transaction_type", days_between("term_start", "term_end").alias("d"))
    for typ, row in est.items():
        group = days.where(F.col("transaction_type").eqNullSafe(typ))
        n = row.terms
        assert n == group.count()
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            below = group.where(F.col("d") <= v).count()
            above = group.where(F.col("d") >= v).count()
            assert below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n, (typ, q)


def test_paying_user_estimates_within_five_percent(spark, small_dir):
    est = {r.university_id: r.paying_users
           for r in behaviour.approx_users_by_university(spark, small_dir).collect()}
    subs = read_table(spark, small_dir, "subscriptions").where(F.col("transaction_type") == "PAID")
    users = read_table(spark, small_dir, "users").select(F.col("id").alias("user_id"),
                                                         "university_id")
    exact = {r.university_id: r.n for r in subs.join(users, "user_id")
             .where(F.col("university_id").isNotNull()).groupBy("university_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_json_series_parses_back_to_the_series(spark, tiny_dir):
    series = [tuple(r) for r in monthly.subs_over_time(spark, tiny_dir).collect()]
    parsed = [json.loads(r.value) for r in monthly.subs_over_time_json(spark, tiny_dir).collect()]
    assert all(set(p) == {"date", "total"} for p in parsed)
    assert [(p["date"], p["total"]) for p in parsed] == series


def test_sort_orders(spark, small_dir):
    dates = [r.date for r in monthly.subs_over_time(spark, small_dir).collect()]
    assert dates == sorted(dates)
    subs = [r.subs for r in dashboard.paid_by_program_year(spark, small_dir).collect()]
    assert subs == sorted(subs, reverse=True)
    subs = [r.subs for r in dashboard.paid_by_university(spark, small_dir).collect()]
    assert subs == sorted(subs, reverse=True)
    keys = [(r.university_id, r.school, r.program_year)
            for r in dashboard.paid_by_university_year(spark, small_dir).collect()]
    assert keys == sorted(keys, key=lambda k: tuple((v is None, v) for v in k))


def test_laws_between_reports(spark, small_dir):
    rollup = monthly.live_rollup(spark, small_dir)
    by_uni = monthly.build_monthly_rollup_by_university(spark, small_dir)
    summed = rollup.groupBy("university_id", "transaction_type", "month").agg(
        F.sum("subs").alias("subs"))
    assert summed.exceptAll(by_uni).count() == 0 and by_uni.exceptAll(summed).count() == 0
    totals = {r.month: r.total_subs for r in monthly.total_by_month(spark, small_dir).collect()}
    typed = {}
    for r in monthly.total_by_month_and_type(spark, small_dir).collect():
        typed[r.month] = typed.get(r.month, 0) + r.total_subs
    assert typed == totals
    grand = [dashboard.paid_by_program_year(spark, small_dir).agg(F.sum("subs")).first()[0],
             dashboard.paid_by_university(spark, small_dir).agg(F.sum("subs")).first()[0],
             dashboard.paid_by_university_year(spark, small_dir).agg(F.sum("subs")).first()[0]]
    assert len(set(grand)) == 1
    subscribers = {r.month: r.subscribers
                   for r in monthly.active_subscribers_by_month(spark, small_dir).collect()}
    assert all(subscribers[m] <= totals[m] for m in subscribers)
