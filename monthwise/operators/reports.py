"""Reports over the joined tables: paid counts, dashboard totals, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.predicates import (all_of, equals_if_given, name_matches,
                                            of_type, term_within)
from monthwise.operators.joins import university_names, user_attributes
from monthwise.operators.rollup import strict_int
from monthwise.schemas import MISSING_YEAR_LABEL, PAID


def subscriptions_per_user(subs: DataFrame) -> DataFrame:
    """``(user_id, subs)`` counts. The map-side partial aggregate collapses
    a hot user to one row per task before the shuffle."""
    return (subs.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("subs")))


def with_university(per_user: DataFrame, users: DataFrame, universities: DataFrame,
                    user_columns=("university_id", "program_year"),
                    university_columns=("name",)) -> DataFrame:
    """Inner join of per-user counts to users and to universities: a NULL or
    unknown user or university drops the row. The university join stays even
    when none of its columns is used."""
    u = user_attributes(users, list(dict.fromkeys(["university_id", *user_columns])))
    return (per_user.join(u, "user_id")
            .join(university_names(universities, university_columns), "university_id"))


def paid_counts(subs: DataFrame, users: DataFrame, universities: DataFrame,
                keys, university_columns=("name",)) -> DataFrame:
    """Paid subscriptions (type exactly 'PAID') per ``keys`` after the
    three-table join."""
    per_user = subscriptions_per_user(subs.where(of_type(PAID)))
    joined = with_university(per_user, users, universities,
                             university_columns=university_columns)
    return joined.groupBy(*keys).agg(F.sum("subs").alias("subs"))


def paid_by_university_year(subs, users, universities) -> DataFrame:
    """Paid subscriptions per university and program year. Groups use the
    raw year; a NULL year is labelled 'N/A' afterwards, so it and a literal
    'N/A' stay two rows. Sorted by the first three columns, NULLs last."""
    counts = paid_counts(subs, users, universities,
                         ["university_id", "name", "program_year"])
    return (counts.select(
        "university_id", F.col("name").alias("school"),
        F.coalesce("program_year", F.lit(MISSING_YEAR_LABEL)).alias("program_year"),
        "subs")
        .orderBy(F.asc_nulls_last("university_id"), F.asc_nulls_last("school"),
                 F.asc_nulls_last("program_year")))


def paid_by_program_year(subs, users, universities) -> DataFrame:
    """Paid subscriptions per program year as stored, largest first."""
    return (paid_counts(subs, users, universities, ["program_year"])
            .orderBy(F.desc("subs"), F.asc_nulls_last("program_year")))


def paid_by_university(subs, users, universities) -> DataFrame:
    """Paid subscriptions per university, largest first, with no limit."""
    counts = paid_counts(subs, users, universities, ["university_id", "name"])
    return (counts.select("university_id", F.col("name").alias("school"), "subs")
            .orderBy(F.desc("subs"), F.asc("university_id")))


def program_year_share_by_university(subs, users, universities) -> DataFrame:
    """Each program year's share of a university's paid subscriptions.

    The window holds one university's program years, a handful of rows.
    """
    counts = paid_counts(subs, users, universities, ["university_id", "program_year"])
    w = Window.partitionBy("university_id")
    return counts.withColumn("share", F.col("subs") / F.sum("subs").over(w))


def total_subs(subs, users, universities, start=None, end=None, university_id=None,
               program_year=None) -> DataFrame:
    """The dashboard total: subscriptions of any type wholly inside the date
    range (by wall-clock date), for the given university and program year,
    after the three-table join. Always one int row, 0 when nothing matches."""
    per_user = subscriptions_per_user(subs.where(all_of(term_within(start, end))))
    user_filters = (equals_if_given("university_id", university_id)
                    + equals_if_given("program_year", program_year))
    filtered_users = users.where(all_of(user_filters))
    joined = with_university(per_user, filtered_users, universities,
                             university_columns=())
    return joined.agg(strict_int(F.coalesce(F.sum("subs"), F.lit(0)), "total")
                      .alias("total"))


def search_universities(universities: DataFrame, q: str | None) -> DataFrame:
    """The university picker: id and name of every university whose name
    contains ``q`` ignoring case, in linguistic name order, ties by id.
    ``%`` and ``_`` act as wildcards. An empty or missing ``q`` gives no
    rows."""
    out = universities.select(F.col("id").alias("value"), F.col("name").alias("label"))
    if not q:
        return out.limit(0)
    return (out.where(name_matches(q, "label"))
            .orderBy(F.collate("label", "UNICODE"), F.col("value")))
