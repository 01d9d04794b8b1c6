"""A hot account holding a third of all rows, with distinct terms."""

import datetime as dt
import random

import pytest

from monthwise.plans import behaviour, monthly
from monthwise.schemas import SUBSCRIPTIONS, USERS
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    # Made-up subscriptions: user 1 holds a third of them, each with its own
    # start instant, so nothing collapses before the timelines are built.
    rng = random.Random(5)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(9_000):
        user = 1 if i % 3 == 0 else rng.randrange(2, 1_500)
        start = base + dt.timedelta(seconds=rng.randrange(0, 3 * 365 * 86_400))
        end = start + dt.timedelta(seconds=rng.randrange(-86_400, 400 * 86_400))
        kind = rng.choice(["PAID", "PAID", "FREE_TRIAL", None])
        rows.append((i + 1, user, start, end, kind))
    t0 = dt.datetime(2020, 1, 1)
    users = [(u, f"user {u}", rng.choice(["THIRD_YEAR", None, "OTHER"]), u % 7 or None, t0, t0)
             for u in range(1, 1_500)]
    folder = tmp_path_factory.mktemp("hot")
    spark.createDataFrame(rows, SUBSCRIPTIONS).coalesce(2).write.parquet(
        str(folder / "subscriptions.parquet"))
    spark.createDataFrame(users, USERS).coalesce(1).write.parquet(str(folder / "users.parquet"))
    return str(folder)


@pytest.mark.parametrize("module,name", [
    (behaviour, "overlapping_terms_per_subscription"), (behaviour, "renewal_chains"),
    (behaviour, "lapsed_users_by_month"), (behaviour, "paid_renewal_rate_by_month"),
    (monthly, "build_monthly_rollup"), (monthly, "active_subscribers_by_month"),
])
def test_hot_account_matches_sql(spark, hot_dir, module, name):
    assert_matches_sql(getattr(module, name)(spark, hot_dir),
                       getattr(module, name.upper() + "_SQL"), hot_dir)
