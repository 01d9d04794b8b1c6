"""Profiles and data-quality checks over tables and raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.calendar import days_between
from monthwise.functions.parsing import parse_wallclock


def value_profile(df: DataFrame, column: str, known, count_name: str = "rows") -> DataFrame:
    """Rows per distinct value as stored (NULL its own row) and whether the
    value is exactly one of ``known``; case and spaces count."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .withColumn("known", F.coalesce(F.col(column).isin(list(known)), F.lit(False))))


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.
    All columns are compared as stored, NULL equal to NULL."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def repeated_ids(df: DataFrame, id_expr, fields=None) -> DataFrame:
    """Ids on two or more rows: ``id, n`` and, when ``fields`` is given,
    ``distinct_rows``, the number of distinct versions among them.

    Rows are first counted per (id, version), so repeated copies of a line
    collapse map-side before any shuffle.
    """
    keyed = df.withColumn("__id", id_expr)
    if fields is None:
        return (keyed.groupBy(F.col("__id").alias("id"))
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    versions = keyed.groupBy("__id", *fields).agg(F.count(F.lit(1)).alias("c"))
    return (versions.groupBy(F.col("__id").alias("id"))
            .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("n") > 1))


def reversed_rows(raw: DataFrame, id_expr) -> DataFrame:
    """Distinct raw rows whose parsed bounds are both present and reversed:
    ``id`` and the bounds as stored, before any swap."""
    parsed = raw.select(id_expr.alias("id"), parse_wallclock("term_start").alias("term_start"),
                        parse_wallclock("term_end").alias("term_end"))
    return parsed.where(F.col("term_start") > F.col("term_end")).distinct()


def timestamp_anomalies(users: DataFrame) -> DataFrame:
    """Users whose update time is strictly before their creation time."""
    return (users.where(F.col("updated_at") < F.col("created_at"))
            .select("id", "created_at", "updated_at",
                    days_between("updated_at", "created_at").alias("gap_days")))


def name_key(c) -> F.Column:
    """Name with surrounding white space removed and letters lower-cased."""
    trimmed = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def name_duplicates(universities: DataFrame) -> DataFrame:
    """Groups of universities whose names match apart from case and
    surrounding spaces. The university table has a fixed, small size, so
    each group's id list is small."""
    return (universities.where(F.col("name").isNotNull())
            .groupBy(name_key("name").alias("name_key"))
            .agg(F.array_sort(F.collect_list("id")).alias("ids"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def users_without_subscriptions(users: DataFrame, subs: DataFrame) -> DataFrame:
    """Users whose id is no subscription's user_id. Subscribers are reduced
    to distinct ids first, so a user with very many terms is one row."""
    subscribers = subs.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return (users.join(subscribers, users["id"] == subscribers["user_id"], "left_anti")
            .select("id", "university_id", "created_at"))
