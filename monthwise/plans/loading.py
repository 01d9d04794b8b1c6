"""Cleaning the raw exports and loading them as typed tables.

Strict loads write a table only when it breaks no rule, and report every
violation; lenient loads write the good rows and set the bad ones aside in
a quarantine table with the reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.parsing import lenient_truncated_id
from monthwise.operators import cleaning, intervals
from monthwise.operators import rollup as R
from monthwise.operators import validation as V
from monthwise.operators.loading import (LoadRejected, quarantine_subscriptions,
                                         quarantine_users, strict_load)
from monthwise.operators.merge import latest_per_key
from monthwise.plans.monthly import TOTAL_BY_MONTH_SCHEMA
from monthwise.schemas import TEXT_COLUMNS
from monthwise.session import fresh_output_path, table_location
from monthwise.sources import csv as csv_io
from monthwise.sources import snapshot
from monthwise.sources.tables import read_table

log = logging.getLogger(__name__)

_FMT = "'%Y-%m-%d %H:%M:%S.%g'"
_TRUNC = "CAST(trunc(CAST(NULLIF(trim({c}), '') AS DOUBLE)) AS BIGINT)"
_TS = "try_strptime({c}, " + _FMT + ")"

# The cleaned user export.
CLEAN_USERS_SQL = f"""
SELECT {_TRUNC.format(c='id')} AS id, name, program_year,
       {_TRUNC.format(c='university_id')} AS university_id,
       {_TS.format(c='created_at')} AS created_at, {_TS.format(c='updated_at')} AS updated_at
FROM users_raw"""

# The cleaned subscription export, reversed bounds swapped.
CLEAN_SUBSCRIPTIONS_SQL = f"""
WITH t AS (SELECT CAST(id AS BIGINT) AS id, CAST(user_id AS BIGINT) AS user_id,
                  {_TS.format(c='term_start')} AS s, {_TS.format(c='term_end')} AS e,
                  transaction_type FROM subscriptions_raw)
SELECT id, user_id, CASE WHEN s > e THEN e ELSE s END AS term_start,
       CASE WHEN s > e THEN s ELSE e END AS term_end, transaction_type FROM t"""


def cleaned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(read_table(spark, data_dir, "users_raw"))


def cleaned_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_subscriptions(read_table(spark, data_dir, "subscriptions_raw"))


def _write_cleaned(spark, df, name) -> int:
    observed, obs = cleaning.count_rows(df, name)
    csv_io.write_csv(observed, fresh_output_path(spark, "cleaned", name))
    rows = obs.get["rows"]
    log.info("cleaned %s: %d rows", name, rows)
    return rows


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the raw user export and write it as a headed CSV folder,
    reporting the number of rows cleaned."""
    _write_cleaned(spark, cleaned_users(spark, data_dir), "users")
    return cleaned_users(spark, data_dir)


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the raw subscription export and write it as a headed CSV
    folder, reporting the number of rows cleaned."""
    _write_cleaned(spark, cleaned_subscriptions(spark, data_dir), "subscriptions")
    return cleaned_subscriptions(spark, data_dir)


CLEANING_COUNTS_SQL = """
SELECT 'users' AS file, COUNT(*) AS rows_cleaned FROM users_raw
UNION ALL SELECT 'subscriptions', COUNT(*) FROM subscriptions_raw"""


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning job processes, repeats and bad rows included."""
    def counted(name, df):
        return df.agg(F.count(F.lit(1)).alias("rows_cleaned")) \
            .select(F.lit(name).alias("file"), "rows_cleaned")
    return counted("users", cleaned_users(spark, data_dir)).unionByName(
        counted("subscriptions", cleaned_subscriptions(spark, data_dir)))


# --- strict loads -----------------------------------------------------------

def _strict(spark, typed, rules, table, data_dir) -> DataFrame:
    report = fresh_output_path(spark, "reports", f"load_{table}")
    try:
        strict_load(spark, typed, rules, table_location(spark, "tables", f"loaded_{table}", data_dir),
                    report)
    except LoadRejected as rejected:
        log.warning("%s", rejected)
    return spark.read.parquet(report)


def university_rules(universities: DataFrame) -> DataFrame:
    """Key and length rules of the university table."""
    return V.violations(universities, ["id"], TEXT_COLUMNS["universities"])


LOAD_UNIVERSITIES_SQL = """
SELECT 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS BIGINT) AS id, COUNT(*) AS n
FROM universities WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'unique', 'id', id, COUNT(*) FROM universities
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
""" + "".join(f"""UNION ALL SELECT 'length', '{c}', id, COUNT(*) FROM universities
WHERE length(rtrim({c}, ' ')) > 255 GROUP BY id
""" for c in TEXT_COLUMNS["universities"])


def load_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the university table; returns the violations."""
    return _strict(spark, read_table(spark, data_dir, "universities"), university_rules,
                   "universities", data_dir)


def user_rules(university_ids: DataFrame):
    """Rules of the user table, given the known university ids."""
    def rules(users: DataFrame) -> DataFrame:
        return V.violations(users, ["id", "created_at", "updated_at"], TEXT_COLUMNS["users"],
                            {"university_id": university_ids.select(F.col("id").alias("key"))})
    return rules


LOAD_USERS_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL})
SELECT 'not_null' AS rule, 'id' AS column_name, id, COUNT(*) AS n FROM u WHERE id IS NULL GROUP BY id
UNION ALL SELECT 'not_null', 'created_at', id, COUNT(*) FROM u WHERE created_at IS NULL GROUP BY id
UNION ALL SELECT 'not_null', 'updated_at', id, COUNT(*) FROM u WHERE updated_at IS NULL GROUP BY id
UNION ALL SELECT 'unique', 'id', id, COUNT(*) FROM u WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'foreign_key', 'university_id', id, COUNT(*) FROM u
  WHERE university_id IS NOT NULL AND university_id NOT IN (SELECT id FROM universities) GROUP BY id
UNION ALL SELECT 'length', 'name', id, COUNT(*) FROM u WHERE length(rtrim(name, ' ')) > 255 GROUP BY id
UNION ALL SELECT 'length', 'program_year', id, COUNT(*) FROM u
  WHERE length(rtrim(program_year, ' ')) > 255 GROUP BY id"""


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and load the user export, all or nothing; returns
    the violations."""
    universities = read_table(spark, data_dir, "universities")
    return _strict(spark, cleaned_users(spark, data_dir), user_rules(universities), "users",
                   data_dir)


def known_user_ids(users: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Ids of ``users`` together with the truncated ids of the export."""
    return (users.select(F.col("id").alias("user_id"))
            .unionByName(users_raw.select(lenient_truncated_id("id").alias("user_id")))
            .where(F.col("user_id").isNotNull()))


def subscription_rules(known_users: DataFrame):
    """Rules of the subscription table, given the known user ids."""
    def rules(subs: DataFrame) -> DataFrame:
        return V.violations(subs, ["id", "term_start", "term_end"], TEXT_COLUMNS["subscriptions"],
                            {"user_id": known_users.select(F.col("user_id").alias("key"))})
    return rules


_KNOWN_USERS = f"""known AS (SELECT id FROM users UNION
  SELECT CAST(trunc(TRY_CAST(NULLIF(trim(id), '') AS DOUBLE)) AS BIGINT) FROM users_raw)"""

LOAD_SUBSCRIPTIONS_SQL = f"""
WITH s AS ({CLEAN_SUBSCRIPTIONS_SQL}), {_KNOWN_USERS}
SELECT 'not_null' AS rule, 'id' AS column_name, id, COUNT(*) AS n FROM s WHERE id IS NULL GROUP BY id
UNION ALL SELECT 'not_null', 'term_start', id, COUNT(*) FROM s WHERE term_start IS NULL GROUP BY id
UNION ALL SELECT 'not_null', 'term_end', id, COUNT(*) FROM s WHERE term_end IS NULL GROUP BY id
UNION ALL SELECT 'unique', 'id', id, COUNT(*) FROM s WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'foreign_key', 'user_id', id, COUNT(*) FROM s
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM known WHERE id IS NOT NULL) GROUP BY id
UNION ALL SELECT 'length', 'transaction_type', id, COUNT(*) FROM s
  WHERE length(rtrim(transaction_type, ' ')) > 255 GROUP BY id"""


def load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and load the subscription export, all or nothing;
    returns the violations."""
    known = known_user_ids(read_table(spark, data_dir, "users"),
                           read_table(spark, data_dir, "users_raw"))
    return _strict(spark, cleaned_subscriptions(spark, data_dir), subscription_rules(known),
                   "subscriptions", data_dir)


# --- lenient loads ----------------------------------------------------------

QUARANTINE_RAW_SUBSCRIPTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subscriptions_raw), {_KNOWN_USERS},
x AS (SELECT r.*, TRY_CAST(r.id AS BIGINT) AS pid, TRY_CAST(r.user_id AS BIGINT) AS puid FROM r),
y AS (SELECT x.*, k.id AS kid,
             CASE WHEN pid IS NOT NULL THEN COUNT(*) OVER (PARTITION BY pid) END AS c
      FROM x LEFT JOIN (SELECT DISTINCT id FROM known) k ON k.id = x.puid),
z AS (SELECT id, user_id, term_start, term_end, transaction_type,
  CASE WHEN pid IS NULL OR (user_id IS NOT NULL AND puid IS NULL)
         OR (term_start IS NOT NULL AND try_strptime(term_start, {_FMT}) IS NULL)
         OR (term_end IS NOT NULL AND try_strptime(term_end, {_FMT}) IS NULL) THEN 'bad_value'
       WHEN term_start IS NULL OR term_end IS NULL THEN 'missing_bound'
       WHEN user_id IS NOT NULL AND kid IS NULL THEN 'unknown_user'
       WHEN c > 1 THEN 'duplicate_id' END AS reason FROM y)
SELECT * FROM z WHERE reason IS NOT NULL"""


def quarantine_raw_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient load of the subscription export: good rows, cleaned, become
    the subscriptions table; bad rows go to a quarantine table with their
    reason. Returns the quarantine."""
    known = known_user_ids(read_table(spark, data_dir, "users"),
                           read_table(spark, data_dir, "users_raw"))
    triaged = quarantine_subscriptions(read_table(spark, data_dir, "subscriptions_raw"), known)
    return _lenient(spark, triaged, cleaning.clean_subscriptions, "subscriptions", data_dir)


def _lenient(spark, triaged: DataFrame, clean, table: str, data_dir: str) -> DataFrame:
    staged_path = fresh_output_path(spark, "staging", f"triaged_{table}")
    triaged.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    good = clean(staged.where(F.col("reason").isNull()).drop("reason"))
    snapshot.publish(good, table_location(spark, "tables", f"lenient_{table}", data_dir))
    bad_path = snapshot.publish(
        staged.where(F.col("reason").isNotNull()),
        table_location(spark, "tables", f"lenient_{table}_quarantine", data_dir))
    return spark.read.parquet(bad_path)


_LTRUNC = "CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS BIGINT)"

QUARANTINE_RAW_USERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM users_raw),
x AS (SELECT r.*, {_LTRUNC.format(c='r.id')} AS pid,
             {_LTRUNC.format(c='r.university_id')} AS puni FROM r),
y AS (SELECT x.*, v.id AS vid,
             CASE WHEN pid IS NOT NULL THEN COUNT(*) OVER (PARTITION BY pid) END AS c
      FROM x LEFT JOIN universities v ON v.id = x.puni),
z AS (SELECT id, name, program_year, university_id, created_at, created_at_2, updated_at,
  CASE WHEN pid IS NULL OR (university_id IS NOT NULL AND university_id <> '' AND puni IS NULL)
         OR try_strptime(created_at, {_FMT}) IS NULL OR try_strptime(created_at_2, {_FMT}) IS NULL
         OR try_strptime(updated_at, {_FMT}) IS NULL THEN 'bad_value'
       WHEN length(rtrim(name, ' ')) > 255 OR length(rtrim(program_year, ' ')) > 255 THEN 'too_long'
       WHEN university_id IS NOT NULL AND university_id <> '' AND vid IS NULL
         THEN 'unknown_university'
       WHEN c > 1 THEN 'duplicate_id' END AS reason FROM y)
SELECT * FROM z WHERE reason IS NOT NULL"""


def quarantine_raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient load of the user export: good rows, cleaned, become the users
    table; bad rows go to a quarantine table with their reason. Returns the
    quarantine."""
    triaged = quarantine_users(read_table(spark, data_dir, "users_raw"),
                              read_table(spark, data_dir, "universities"))
    return _lenient(spark, triaged, cleaning.clean_users, "users", data_dir)


# --- end to end -------------------------------------------------------------

RAW_TO_MONTHLY_TOTALS_SQL = f"""
WITH cu AS (SELECT DISTINCT {_TRUNC.format(c='id')} AS id FROM users_raw),
cs AS (SELECT DISTINCT * FROM ({CLEAN_SUBSCRIPTIONS_SQL})),
ok AS (SELECT * FROM cs WHERE term_start IS NOT NULL AND term_end IS NOT NULL
       AND user_id IN (SELECT id FROM cu WHERE id IS NOT NULL)),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', term_start),
             date_trunc('month', term_end), INTERVAL 1 MONTH)) AS DATE) AS month FROM ok)
SELECT month, COUNT(*) AS total_subs FROM m GROUP BY month"""


def raw_to_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the two raw exports to the monthly totals report.

    Cleans both exports and writes them as tables, keeps each distinct
    cleaned subscription with both bounds and a user in the export, builds
    and stores the monthly rollup from the latest version of each user, and
    exports active subscriptions per month as a CSV report.
    """
    users = cleaned_users(spark, data_dir)
    subs = cleaned_subscriptions(spark, data_dir)
    users_path = snapshot.publish(
        users, table_location(spark, "tables", "users_from_export", data_dir))
    subs_path = snapshot.publish(
        subs, table_location(spark, "tables", "subscriptions_from_export", data_dir))
    users = latest_per_key(spark.read.parquet(users_path).where(F.col("id").isNotNull()),
                           "id", "updated_at")
    subs = (spark.read.parquet(subs_path).distinct()
            .where(F.col("term_start").isNotNull() & F.col("term_end").isNotNull()))
    rollup = intervals.monthly_rollup(subs, users)
    stored = snapshot.publish(
        rollup, table_location(spark, "snapshots", "monthly_rollup_from_export", data_dir),
        range_by=("month",), sort_by=("month", "university_id"))
    totals = R.total_by_month(spark.read.parquet(stored))
    report = fresh_output_path(spark, "reports", "raw_to_monthly_totals")
    csv_io.export_report(totals, report, ["month"])
    return csv_io.read_report(spark, report, TOTAL_BY_MONTH_SCHEMA)
