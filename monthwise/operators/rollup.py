"""Reports computed from the monthly rollup.

Each takes the rollup (live or read from its stored snapshot) with columns
``university_id, program_year, transaction_type, month, subs``. The rollup
is small, one row per populated group and month, so these are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.calendar import month_of
from monthwise.functions.predicates import dashboard_filters
from monthwise.schemas import FREE_TRIAL, PAID

_INT_MAX = 2_147_483_647


def strict_int(c: Column, what: str = "value") -> Column:
    """Narrow to int; a value outside int range fails the job."""
    return (F.when(c.isNull() | (F.abs(c) <= F.lit(_INT_MAX)), c.cast("int"))
            .otherwise(F.raise_error(F.lit(f"{what} out of int range")).cast("int")))


def total_by_month(rollup: DataFrame) -> DataFrame:
    """Active subscriptions of all types per month."""
    return rollup.groupBy("month").agg(F.sum("subs").alias("total_subs"))


def total_by_month_and_type(rollup: DataFrame) -> DataFrame:
    """Active subscriptions per month and transaction type, long form."""
    return (rollup.groupBy("month", "transaction_type")
            .agg(F.sum("subs").alias("total_subs")))


def paid_vs_trials(rollup: DataFrame) -> DataFrame:
    """Paid and free-trial counts side by side, for months with paid touches.

    ``free_trials`` is NULL, not 0, in a month without trials; months with
    trials only have no row. One pass over the rollup.
    """
    return (rollup.groupBy("month")
            .agg(F.sum(F.when(F.col("transaction_type") == PAID, F.col("subs"))).alias("subs"),
                 F.sum(F.when(F.col("transaction_type") == FREE_TRIAL, F.col("subs")))
                 .alias("free_trials"))
            .where(F.col("subs").isNotNull()))


def paid_share_by_month(rollup: DataFrame) -> DataFrame:
    """Paid touches, all touches and the paid share per month."""
    return (rollup.groupBy("month")
            .agg(F.sum(F.when(F.col("transaction_type") == PAID, F.col("subs"))
                       .otherwise(F.lit(0))).alias("paid"),
                 F.sum("subs").alias("total"))
            .withColumn("paid_share", F.col("paid").cast("double") / F.col("total")))


def rollup_rows_by_month(rollup: DataFrame) -> DataFrame:
    """Populated rollup groups per month (groups, not subscriptions)."""
    return rollup.groupBy("month").agg(F.count(F.lit(1)).alias("rollup_rows"))


def by_dimension(rollup: DataFrame, *dims: str) -> DataFrame:
    """Rollup counts summed to ``dims`` and month."""
    return rollup.groupBy(*dims, "month").agg(F.sum("subs").alias("subs"))


def subs_over_time(rollup: DataFrame, start=None, end=None, university_id=None,
                   program_year=None) -> DataFrame:
    """The dashboard's monthly series: touches per month, summed over all
    types, for whichever filters are given, ascending by date.

    Date bounds are compared with the first of each month. ``total`` is an
    int; a sum beyond int range fails.
    """
    filters = dashboard_filters(start, end, university_id, program_year)
    return (rollup.where(filters).groupBy("month")
            .agg(strict_int(F.sum("subs"), "total").alias("total"))
            .orderBy("month")
            .select(F.col("month").cast("string").alias("date"), "total"))


def year_over_year(totals: DataFrame) -> DataFrame:
    """Each month's total next to the total twelve months earlier."""
    prior = totals.select(F.add_months("month", 12).alias("month"),
                          F.col("total_subs").alias("prior_subs"))
    return (totals.join(prior, "month", "left")
            .withColumn("growth",
                        F.col("total_subs").cast("double") / F.col("prior_subs") - 1.0))


def top_by_month(counts: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` largest ``key`` values per month by ``subs``, ties by the
    smaller key; rank runs 1..n without gaps. NULL keys are left out.

    The window holds one month's groups, at most one row per key value.
    """
    w = Window.partitionBy("month").orderBy(F.desc("subs"), F.asc(key))
    return (counts.where(F.col(key).isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("month", "rank", key, "subs"))


def reconcile(rollup_totals: DataFrame, direct_totals: DataFrame,
              months: DataFrame) -> DataFrame:
    """Rollup total against a direct count for every month of ``months``.

    Both totals have columns ``month, subs``; a missing side is 0.
    """
    r = rollup_totals.select("month", F.col("subs").alias("rollup_total"))
    d = direct_totals.select("month", F.col("subs").alias("direct_total"))
    joined = months.join(r, "month", "left").join(d, "month", "left")
    return (joined.select(
        "month",
        F.coalesce("rollup_total", F.lit(0).cast("bigint")).alias("rollup_total"),
        F.coalesce("direct_total", F.lit(0).cast("bigint")).alias("direct_total"))
        .withColumn("difference", F.col("rollup_total") - F.col("direct_total")))


def starts_and_ends_by_month(subs: DataFrame) -> DataFrame:
    """Terms starting and terms ending in each month, stored values as is."""
    events = (subs.select(month_of("term_start").alias("month"),
                          F.lit(1).alias("s"), F.lit(0).alias("e"))
              .unionByName(subs.select(month_of("term_end").alias("month"),
                                       F.lit(0).alias("s"), F.lit(1).alias("e"))))
    return (events.groupBy("month")
            .agg(F.sum("s").cast("bigint").alias("started"),
                 F.sum("e").cast("bigint").alias("ended")))
