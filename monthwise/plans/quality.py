"""Data-quality reports over the tables and the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.parsing import integer_id, truncated_id
from monthwise.operators import profiles
from monthwise.operators import validation as V
from monthwise.plans.loading import (CLEAN_SUBSCRIPTIONS_SQL, CLEAN_USERS_SQL,
                                     _KNOWN_USERS, cleaned_subscriptions, cleaned_users,
                                     known_user_ids)
from monthwise.schemas import (PROGRAM_YEARS, SUBSCRIPTIONS_RAW_FIELDS, TEXT_COLUMNS,
                               TRANSACTION_TYPES)
from monthwise.sources.tables import read_table

_TRUNC = "CAST(trunc(CAST(NULLIF(trim({c}), '') AS DOUBLE)) AS BIGINT)"
_FMT = "'%Y-%m-%d %H:%M:%S.%g'"

DUPLICATE_USER_IDS_SQL = f"""
SELECT {_TRUNC.format(c='id')} AS id, COUNT(*) AS n FROM users_raw GROUP BY 1 HAVING COUNT(*) > 1"""


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids the raw export holds on more than one row."""
    return profiles.repeated_ids(read_table(spark, data_dir, "users_raw"), truncated_id("id"))


DUPLICATE_SUBSCRIPTION_IDS_SQL = """
WITH v AS (SELECT CAST(id AS BIGINT) AS pid, id, user_id, term_start, term_end, transaction_type,
                  COUNT(*) AS c FROM subscriptions_raw GROUP BY ALL)
SELECT pid AS id, CAST(SUM(c) AS BIGINT) AS n, COUNT(*) AS distinct_rows
FROM v GROUP BY pid HAVING SUM(c) > 1"""


def duplicate_subscription_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription ids on more than one raw row, with the number of
    distinct versions among them."""
    return profiles.repeated_ids(read_table(spark, data_dir, "subscriptions_raw"),
                                 integer_id("id"), list(SUBSCRIPTIONS_RAW_FIELDS))


DUPLICATE_FEED_DELIVERIES_SQL = """
SELECT feed_seq, COUNT(*) AS n FROM subscription_feed GROUP BY feed_seq HAVING COUNT(*) > 1"""


def duplicate_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed messages delivered more than once."""
    return profiles.repeated_ids(read_table(spark, data_dir, "subscription_feed"),
                                 F.col("feed_seq")).withColumnRenamed("id", "feed_seq")


RAW_DUPLICATE_ROWS_SQL = """
SELECT id, user_id, term_start, term_end, transaction_type, COUNT(*) AS copies
FROM subscriptions_raw GROUP BY ALL HAVING COUNT(*) > 1"""


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that occur more than once in the raw subscription export."""
    return profiles.repeated_rows(read_table(spark, data_dir, "subscriptions_raw"))


NULL_VIOLATIONS_USERS_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL})
SELECT 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS nulls FROM u
UNION ALL SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM u
UNION ALL SELECT 'updated_at', COUNT(*) FILTER (WHERE updated_at IS NULL) FROM u"""


def null_violations_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values in the cleaned user export."""
    return V.null_counts(cleaned_users(spark, data_dir), ["id", "created_at", "updated_at"])


NULL_VIOLATIONS_SUBSCRIPTIONS_SQL = f"""
WITH s AS ({CLEAN_SUBSCRIPTIONS_SQL})
SELECT 'id' AS column_name, COUNT(*) FILTER (WHERE id IS NULL) AS nulls FROM s
UNION ALL SELECT 'term_start', COUNT(*) FILTER (WHERE term_start IS NULL) FROM s
UNION ALL SELECT 'term_end', COUNT(*) FILTER (WHERE term_end IS NULL) FROM s"""


def null_violations_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values in the cleaned subscription export."""
    return V.null_counts(cleaned_subscriptions(spark, data_dir), ["id", "term_start", "term_end"])


ORPHAN_SUBSCRIPTIONS_SQL = f"""
WITH {_KNOWN_USERS}
SELECT DISTINCT CAST(id AS BIGINT) AS id, CAST(user_id AS BIGINT) AS user_id
FROM subscriptions_raw
WHERE user_id IS NOT NULL
  AND CAST(user_id AS BIGINT) NOT IN (SELECT id FROM known WHERE id IS NOT NULL)"""


def orphan_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriptions whose user is in neither user table."""
    raw = read_table(spark, data_dir, "subscriptions_raw").select(
        integer_id("id").alias("id"), integer_id("user_id").alias("user_id"))
    known = known_user_ids(read_table(spark, data_dir, "users"),
                           read_table(spark, data_dir, "users_raw"))
    return V.orphans(raw, "user_id", known.select(F.col("user_id").alias("key"))).distinct()


ORPHAN_USERS_SQL = f"""
SELECT DISTINCT {_TRUNC.format(c='id')} AS id, {_TRUNC.format(c='university_id')} AS university_id
FROM users_raw
WHERE {_TRUNC.format(c='university_id')} IS NOT NULL
  AND {_TRUNC.format(c='university_id')} NOT IN (SELECT id FROM universities)"""


def orphan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw users whose university does not exist."""
    raw = read_table(spark, data_dir, "users_raw").select(
        truncated_id("id").alias("id"), truncated_id("university_id").alias("university_id"))
    unis = read_table(spark, data_dir, "universities").select(F.col("id").alias("key"))
    return V.orphans(raw, "university_id", unis).distinct()


LENGTH_VIOLATIONS_SQL = " UNION ".join(
    [f"""SELECT 'universities' AS table_name, '{c}' AS column_name, id,
       CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length
FROM universities WHERE length(rtrim({c}, ' ')) > 255""" for c in TEXT_COLUMNS["universities"]]
    + [f"""SELECT 'users', '{c}', {_TRUNC.format(c='id')}, CAST(length(rtrim({c}, ' ')) AS INTEGER)
FROM users_raw WHERE length(rtrim({c}, ' ')) > 255""" for c in TEXT_COLUMNS["users"]])


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text over the 255-character limit in universities and the user export."""
    unis = profiles_long(read_table(spark, data_dir, "universities"), "universities",
                         TEXT_COLUMNS["universities"], F.col("id"))
    users = profiles_long(read_table(spark, data_dir, "users_raw"), "users",
                          TEXT_COLUMNS["users"], truncated_id("id"))
    return unis.unionByName(users).distinct()


def profiles_long(df: DataFrame, table: str, columns, id_expr) -> DataFrame:
    found = V.long_values(df.withColumn("__id", id_expr), columns, "__id")
    return found.select(F.lit(table).alias("table_name"), "column_name",
                        F.col("id").cast("bigint").alias("id"), "length")


REVERSED_TERMS_REPORT_SQL = f"""
SELECT DISTINCT CAST(id AS BIGINT) AS id, try_strptime(term_start, {_FMT}) AS term_start,
       try_strptime(term_end, {_FMT}) AS term_end
FROM subscriptions_raw
WHERE try_strptime(term_start, {_FMT}) > try_strptime(term_end, {_FMT})"""


def reversed_terms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriptions whose bounds the cleaner must swap."""
    return profiles.reversed_rows(read_table(spark, data_dir, "subscriptions_raw"),
                                  integer_id("id"))


PROGRAM_YEAR_PROFILE_SQL = """
SELECT program_year, COUNT(*) AS users,
       COALESCE(program_year IN ('FIRST_YEAR', 'SECOND_YEAR', 'THIRD_YEAR', 'FOURTH_YEAR',
                                 'RESEARCH_YEAR', 'POST_GRAD', 'OTHER'), false) AS known
FROM users GROUP BY program_year"""


def program_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per program year, flagging values outside the known list."""
    return profiles.value_profile(read_table(spark, data_dir, "users"), "program_year",
                                  PROGRAM_YEARS, "users")


TRANSACTION_TYPE_PROFILE_SQL = """
SELECT transaction_type, COUNT(*) AS rows,
       COALESCE(transaction_type IN ('PAID', 'FREE_TRIAL'), false) AS known
FROM subscriptions_raw GROUP BY transaction_type"""


def transaction_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction types and their counts, flagging unknown spellings."""
    return profiles.value_profile(read_table(spark, data_dir, "subscriptions_raw"),
                                  "transaction_type", TRANSACTION_TYPES, "rows")


USER_TIMESTAMP_ANOMALIES_SQL = """
SELECT id, created_at, updated_at,
       date_diff('microsecond', updated_at, created_at) / 86400000000.0 AS gap_days
FROM users WHERE updated_at < created_at"""


def user_timestamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users updated before they were created."""
    return profiles.timestamp_anomalies(read_table(spark, data_dir, "users"))


UNIVERSITY_NAME_DUPLICATES_SQL = """
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key,
       list_sort(list(id)) AS ids, COUNT(*) AS n
FROM universities WHERE name IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1"""


def university_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universities whose names differ only in case and surrounding spaces."""
    return profiles.name_duplicates(read_table(spark, data_dir, "universities"))


USERS_WITHOUT_SUBSCRIPTIONS_SQL = """
SELECT id, university_id, created_at FROM users
WHERE id NOT IN (SELECT user_id FROM subscriptions WHERE user_id IS NOT NULL)"""


def users_without_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who never had a subscription."""
    return profiles.users_without_subscriptions(read_table(spark, data_dir, "users"),
                                                read_table(spark, data_dir, "subscriptions"))
