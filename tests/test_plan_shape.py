"""What the physical plans look like: pushdown, pruning, no Python UDFs."""

import importlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from monthwise.operators import intervals, sequences
from monthwise.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_active_count_filters_reach_the_scan(spark, tiny_dir):
    subs = read_table(spark, tiny_dir, "subscriptions")
    plan = plan_of(intervals.active_count(subs, "2023-03-01"))
    assert "PushedFilters: [IsNotNull(term_start), IsNotNull(term_end), LessThan(term_start" in plan


def test_rollup_reads_only_needed_columns(spark, tiny_dir):
    subs = read_table(spark, tiny_dir, "subscriptions")
    users = read_table(spark, tiny_dir, "users")
    plan = plan_of(intervals.monthly_rollup(subs, users))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<user_id:bigint,term_start:timestamp_ntz,term_end:timestamp_ntz," \
           "transaction_type:string>" in schemas
    assert all("name" not in s and "created_at" not in s for s in schemas)


LAZY_MODULES = ["monthly", "dashboard", "quality", "behaviour"]
WRITING = {"build_monthly_rollup", "build_monthly_rollup_by_university", "total_by_month",
           "total_by_month_and_type", "paid_vs_trials", "rollup_rows_by_month"}


@pytest.mark.parametrize("module", LAZY_MODULES)
def test_jobs_have_no_python_udfs(spark, tiny_dir, module):
    mod = importlib.import_module(f"monthwise.plans.{module}")
    src = open(mod.__file__).read()
    for fn in re.findall(r"^def ([a-z_]+)\(spark: SparkSession, data_dir: str\)", src, re.M):
        if fn in WRITING:
            continue
        plan = plan_of(getattr(mod, fn)(spark, tiny_dir))
        assert not any(node in plan for node in PYTHON_NODES), fn


def test_rollup_pre_aggregates_before_every_shuffle(spark, tiny_dir):
    subs = read_table(spark, tiny_dir, "subscriptions")
    users = read_table(spark, tiny_dir, "users")
    plan = plan_of(intervals.monthly_rollup(subs, users))
    # Term shapes are counted map-side, and so are the monthly changes.
    assert "partial_count(1)" in plan and "partial_sum(" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_reports_read_only_the_stored_rollup(spark, tiny_dir):
    from monthwise.plans import monthly
    # Plans cut long paths short, so the files themselves are asked for.
    files = monthly.subs_over_time(spark, tiny_dir).inputFiles()
    assert files and all("monthly_rollup" in file for file in files)


def test_subscriptions_are_not_sorted_to_find_their_users(spark, tiny_dir):
    subs = read_table(spark, tiny_dir, "subscriptions")
    users = read_table(spark, tiny_dir, "users")
    plan = plan_of(intervals.subscription_months(subs, users))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_distinct_users_are_not_expanded_into_months(spark, tiny_dir):
    subs = read_table(spark, tiny_dir, "subscriptions")
    plan = plan_of(intervals.distinct_users_by_month(subs))
    explodes = [line for line in plan.splitlines() if "Generate explode" in line]
    assert explodes and all("user_id" not in line for line in explodes if "sequence" in line)


def sorts_by_stage(df) -> Counter:
    """How many sorts each stage of the plan holds: the lines between two exchanges."""
    above, sorts = [], Counter()
    for number, line in enumerate(plan_of(df).splitlines()):
        indent, node = re.match(r"([\s:+-]*)(?:\*\(\d+\) )?(\w*)", line).groups()
        while above and above[-1][0] >= len(indent):
            above.pop()
        if node == "Sort":
            sorts[above[-1][1] if above else None] += 1
        elif node == "Exchange":
            above.append((len(indent), number))
    return sorts


def test_history_holds_few_sorts_at_once(spark, tiny_dir):
    attributes = ["program_year", "university_id"]
    history = sequences.attribute_history(
        read_table(spark, tiny_dir, "users").select("id", *attributes),
        read_table(spark, tiny_dir, "user_feed"), "id", "changed_at", "feed_seq", attributes)
    # As for tables that are too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert 0 < max(sorts_by_stage(history).values()) <= 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_days_are_dealt_out_before_they_are_added_up(spark, tiny_dir):
    ends = read_table(spark, tiny_dir, "subscriptions").groupBy("user_id", "term_end").count()
    plan = plan_of(sequences.running_totals(ends, {"count": F.sum}, ["term_end"]))
    assert re.search(r"hashpartitioning\(user_id#\d+L, __day#\d+, \d+\), REPARTITION_BY_NUM", plan)
