"""Each job with a stated SQL result against DuckDB over the same tables."""

import importlib
import os
import re

import pytest

from tests.compare import assert_matches_sql

MODULES = ["monthly", "dashboard", "loading", "quality", "changes", "behaviour", "history", "streams"]


def _cases():
    cases = []
    for name in MODULES:
        module = importlib.import_module(f"monthwise.plans.{name}")
        src = open(module.__file__).read()
        for fn in re.findall(r"^def ([a-z_]+)\(spark: SparkSession, data_dir: str\)", src, re.M):
            if re.search(rf"^{fn.upper()}_SQL\s*=", src, re.M):
                cases.append((name, fn))
    return cases


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 60


@pytest.mark.parametrize("module,fn", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, module, fn):
    mod = importlib.import_module(f"monthwise.plans.{module}")
    assert_matches_sql(getattr(mod, fn)(spark, odd_dir), getattr(mod, fn.upper() + "_SQL"), odd_dir)


@pytest.mark.parametrize("fn", ["build_monthly_rollup", "total_by_month", "reconcile",
                                "subs_over_time", "paid_vs_trials"])
def test_core_jobs_match_sql_at_smallest_scale(spark, tiny_dir, fn):
    from monthwise.plans import monthly
    assert_matches_sql(getattr(monthly, fn)(spark, tiny_dir), getattr(monthly, fn.upper() + "_SQL"),
                       tiny_dir)


def test_data_folder_is_not_written(spark, tiny_dir):
    from monthwise.plans import monthly
    before = sorted(os.listdir(tiny_dir))
    monthly.build_monthly_rollup(spark, tiny_dir)
    assert before == sorted(os.listdir(tiny_dir))
