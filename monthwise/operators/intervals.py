"""Expanding subscription terms into the calendar months they touch.

A subscription touches month M when M lies between the calendar month of
``term_start`` and that of ``term_end``, both included, on the stored
wall-clock values. A term whose start month is after its end month touches
nothing; one reversed inside a single month touches that month once.

The counts are built from *term shapes*: subscriptions collapsed to
``(keys, first_month, last_month, terms)`` before anything is joined or
expanded. Identical terms (an institutional account renewing thousands of
seats on the same day) collapse in the map-side partial aggregate, so a hot
user never reaches a join or a shuffle partition as more rows than it has
distinct month spans, a number bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.calendar import day_of, explode_days, explode_months, month_of
from monthwise.functions.predicates import active_in
from monthwise.operators.joins import user_attributes

USER_DIMENSIONS = ("university_id", "program_year")
ROLLUP_DIMS = ("university_id", "program_year", "transaction_type")
STRATEGIES = ("explode", "sweep", "range")


def with_month_bounds(df: DataFrame, start: str = "term_start",
                      end: str = "term_end") -> DataFrame:
    """Add ``first_month``/``last_month`` and keep terms that touch a month."""
    return (df.withColumns({"first_month": month_of(start), "last_month": month_of(end)})
            .where(F.col("first_month") <= F.col("last_month")))


def term_shapes(subs: DataFrame, keys=("user_id", "transaction_type")) -> DataFrame:
    """Collapse subscriptions to ``(keys, first_month, last_month, terms)``."""
    keys = list(keys)
    return (with_month_bounds(subs.select(*keys, "term_start", "term_end"))
            .groupBy(*keys, "first_month", "last_month")
            .agg(F.count(F.lit(1)).alias("terms")))


def month_spine(subs: DataFrame) -> DataFrame:
    """Every month from the month of the smallest ``term_start`` to that of
    the largest ``term_end``, both included. Reversed terms take part as
    stored. No rows when the first month is after the last."""
    bounds = subs.agg(F.min(month_of("term_start")).alias("lo"),
                      F.max(month_of("term_end")).alias("hi"))
    return explode_months(bounds, "lo", "hi")


def subscription_months(subs: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (subscription, touched month), with the user's university
    and program year. Subscriptions without a known user are dropped; a
    user's NULL or unknown university is kept as stored.

    Every subscription stays a row here, so nothing can be pre-aggregated;
    adaptive execution splits the join partition of a user with very many. A
    task holds its share of the users, and subscriptions pass by unsorted.
    """
    s = subs.select(F.col("id").alias("subscription_id"), "user_id", "term_start",
                    "term_end", "transaction_type")
    held = user_attributes(users, USER_DIMENSIONS).hint("shuffle_hash")
    joined = with_month_bounds(s).join(held, "user_id")
    return explode_months(joined, "first_month", "last_month",
                          ["subscription_id", "user_id", "university_id", "program_year",
                           "term_start", "term_end", "transaction_type"])


def _split_dims(dims, users: DataFrame | None):
    user_dims = [d for d in dims if users is not None and d in USER_DIMENSIONS]
    sub_dims = [d for d in dims if d not in user_dims]
    return user_dims, sub_dims


def shapes_with_users(subs: DataFrame, users: DataFrame | None, dims) -> DataFrame:
    """Term shapes carrying ``dims``; with ``users``, only subscriptions of a
    known user remain and user dimensions come from the user."""
    user_dims, sub_dims = _split_dims(dims, users)
    if users is None:
        return term_shapes(subs, sub_dims)
    keys = ["user_id"] + [d for d in sub_dims if d != "user_id"]
    shapes = term_shapes(subs.where(F.col("user_id").isNotNull()), keys)
    return shapes.join(user_attributes(users, user_dims), "user_id")


def _explode_counts(shapes: DataFrame, dims) -> DataFrame:
    return (explode_months(shapes, "first_month", "last_month", [*dims, "terms"])
            .groupBy(*dims, "month").agg(F.sum("terms").alias("subs")))


def sweep_deltas(shapes: DataFrame, dims) -> DataFrame:
    """Net change in active terms per ``dims`` and month: +terms in a
    shape's first month, -terms in the month after its last. Both changes
    come from one pass over the shapes. At most one row per group and
    calendar month."""
    dims = list(dims)
    changes = F.array(
        F.struct(F.col("first_month").alias("month"), F.col("terms").alias("delta")),
        F.struct(F.add_months("last_month", 1).alias("month"),
                 (-F.col("terms")).alias("delta")))
    return (shapes.select(*dims, F.explode(changes).alias("c"))
            .select(*dims, "c.month", "c.delta")
            .groupBy(*dims, "month").agg(F.sum("delta").alias("delta")))


def expand_deltas(deltas: DataFrame, dims) -> DataFrame:
    """Active count per ``dims`` and month from the net changes: a running
    sum per group gives the count from each change month until the next.
    The window holds one group's change months, a size bounded by the
    calendar; months with no active term get no row."""
    dims = list(dims)
    w = Window.partitionBy(*dims).orderBy("month")
    runs = deltas.select(
        *dims, "month",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("subs"),
        F.lead("month").over(w).alias("next_month"))
    active = runs.where(F.col("subs") > 0).withColumn(
        "until", F.add_months("next_month", -1))
    return explode_months(active, "month", "until", [*dims, "subs"]).select(
        *dims, "month", "subs")


def monthly_deltas(subs: DataFrame, users: DataFrame | None = None,
                   dims=("university_id", "program_year", "transaction_type"),
                   sign: int = 1) -> DataFrame:
    """Net monthly changes of ``subs``'s touch counts per ``dims``, the
    compact form of the rollup (:func:`expand_deltas` turns it into the
    rollup). ``sign=-1`` gives the changes that remove ``subs``."""
    deltas = sweep_deltas(shapes_with_users(subs, users, list(dims)), dims)
    return deltas.withColumn("delta", F.col("delta") * sign) if sign != 1 else deltas


def combine_deltas(dims, *parts: DataFrame) -> DataFrame:
    """Add several tables of net monthly changes."""
    dims = list(dims)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(*dims, "month").agg(F.sum("delta").alias("delta"))


def _sweep_counts(shapes: DataFrame, dims) -> DataFrame:
    return expand_deltas(sweep_deltas(shapes, dims), dims)


def _range_counts(shapes: DataFrame, dims, spine: DataFrame) -> DataFrame:
    # The spine holds one row per calendar month, a size the calendar bounds.
    joined = shapes.join(
        F.broadcast(spine),
        F.col("month").between(F.col("first_month"), F.col("last_month")))
    return joined.groupBy(*dims, "month").agg(F.sum("terms").alias("subs"))


def count_touches(subs: DataFrame, users: DataFrame | None = None,
                  dims=("university_id", "program_year", "transaction_type"),
                  strategy: str = "sweep") -> DataFrame:
    """Number of (subscription, month) touches per ``dims`` and month.

    With ``users``, only subscriptions whose ``user_id`` is a user count,
    and ``university_id``/``program_year`` come from the user. Without it,
    every subscription counts and ``dims`` must be subscription columns.
    Months without touches have no row.

    ``strategy`` picks how months are produced; all give the same rows:
    ``sweep`` (the default) emits a +/- change at each shape's bounds and
    takes running sums per group, so work grows with the number of terms,
    not with their length, and only the small aggregate is expanded into
    months; ``explode`` expands each term shape into its months and counts
    them (work grows with terms times months); ``range`` joins shapes to
    the broadcast month spine.
    """
    dims = list(dims)
    shapes = shapes_with_users(subs, users, dims)
    if strategy == "explode":
        return _explode_counts(shapes, dims)
    if strategy == "sweep":
        return _sweep_counts(shapes, dims)
    if strategy == "range":
        return _range_counts(shapes, dims, month_spine(subs))
    raise ValueError(f"unknown strategy {strategy!r}; use one of {STRATEGIES}")


def monthly_rollup(subs: DataFrame, users: DataFrame,
                   dims=("university_id", "program_year", "transaction_type"),
                   strategy: str = "sweep") -> DataFrame:
    """The stored rollup: touches per university, program year, type and
    month (pass ``dims=("university_id", "transaction_type")`` for the
    three-key form). NULLs form their own groups."""
    counts = count_touches(subs, users, dims, strategy)
    return counts.select(*dims, "month", "subs")


def coverage_changes(subs: DataFrame, keys=("user_id",)) -> DataFrame:
    """Where each user's coverage starts (+1) and ends (-1): ``keys, month,
    change``.

    A user is covered in a month when one of their terms touches it; the end
    is the first month without. The window holds one row per change month of
    one user, a size bounded by the calendar.
    """
    keys = list(keys)
    per_user = sweep_deltas(term_shapes(subs.where(F.col("user_id").isNotNull()), keys), keys)
    upto = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("delta").over(upto)
    runs = per_user.select(*keys, "month", after.alias("after"), (after - F.col("delta")).alias("before"))
    change = (F.col("after") > 0).cast("int") - (F.col("before") > 0).cast("int")
    return runs.select(*keys, "month", change.alias("change")).where("change <> 0")


def distinct_users_by_month(subs: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Distinct users with a subscription touching each month; with ``users``,
    only those in it. No (user, month) rows are made."""
    changes = coverage_changes(subs)
    if users is not None:
        changes = changes.join(user_attributes(users), "user_id", "left_semi")
    deltas = changes.groupBy("month").agg(F.sum("change").alias("delta"))
    return expand_deltas(deltas, []).withColumnRenamed("subs", "subscribers")


def active_count(subs: DataFrame, month) -> DataFrame:
    """Subscriptions touching the month that holds ``month``, with no join.

    One row, 0 when none. The predicate is on the raw columns, so Parquet
    statistics skip data that cannot touch the month.
    """
    return subs.where(active_in(month)).agg(F.count(F.lit(1)).alias("active"))


def active_by_day(subs: DataFrame) -> DataFrame:
    """Subscriptions active on each calendar day, by wall-clock date.

    A running sum over per-day changes: +1 on the first day, -1 on the day
    after the last. The change table has at most one row per calendar day,
    so the single ordered window over it is bounded by the calendar, and a
    term to 2199 adds changes, not rows per day, until the final expansion.
    """
    days = (subs.select(day_of("term_start").alias("first_day"),
                        day_of("term_end").alias("last_day"))
            .where(F.col("first_day") <= F.col("last_day")))
    deltas = (days.select(F.col("first_day").alias("day"), F.lit(1).alias("delta"))
              .unionByName(days.select(F.date_add("last_day", 1).alias("day"),
                                       F.lit(-1).alias("delta")))
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    w = Window.orderBy("day")
    runs = deltas.select(
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("active"),
        F.lead("day").over(w).alias("next_day"))
    active = (runs.where(F.col("active") > 0)
              .select("day", F.date_sub("next_day", 1).alias("until"),
                      F.col("active").cast("bigint").alias("active")))
    return explode_days(active, "day", "until", ["active"]).select("day", "active")
