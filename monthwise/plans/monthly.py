"""Monthly rollup jobs and the reports built on it.

The rollup counts, per university, program year, transaction type and
month, the subscriptions active in that month. It is stored as a snapshot
that later reports scan; the jobs below build it from the tables and answer
the saved reports and dashboard series from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.operators import intervals, rollup as R
from monthwise.operators.joins import university_names
from monthwise.plans.layouts import subscriptions_for_intervals
from monthwise.plans.sql import DIRECT_TOUCHES_CTE, ROLLUP_CTE, TOUCHES_CTE
from monthwise.session import fresh_output_path, table_location
from monthwise.sources import csv as csv_io
from monthwise.sources import snapshot
from monthwise.sources.json import to_json_records
from monthwise.sources.tables import read_table, table_path

# Filters the dashboard sends by default in these jobs.
DASHBOARD_START = dt.date(2020, 2, 15)
DASHBOARD_END = dt.date(2024, 4, 10)
DASHBOARD_UNIVERSITY = 17
DASHBOARD_PROGRAM_YEAR = "THIRD_YEAR"
CHECK_MONTH = dt.date(2023, 3, 1)

ROLLUP_TABLE = "monthly_rollup"
ROLLUP_AFTER_CHANGES_TABLE = "monthly_rollup_after_changes"
ROLLUP_BY_UNIVERSITY_TABLE = "monthly_rollup_by_university"


def _tables(spark, data_dir):
    return read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "users")


def touches_by(spark: SparkSession, data_dir: str, *dims: str) -> DataFrame:
    """Touches per ``dims`` and month, counted directly at that grain; the
    same numbers as the four-key rollup summed to ``dims``."""
    subs, users = _tables(spark, data_dir)
    return intervals.count_touches(subs, users, dims)


def live_rollup(spark: SparkSession, data_dir: str, strategy: str = "sweep") -> DataFrame:
    """The four-key rollup computed from the tables, not stored."""
    subs, users = _tables(spark, data_dir)
    return intervals.monthly_rollup(subs, users, strategy=strategy)


def rollup_inputs(spark: SparkSession, folder: str) -> str:
    """State of the tables the rollup is made from."""
    return snapshot.input_state(spark, table_path(folder, "subscriptions"),
                                table_path(folder, "users"))


def store_rollup(spark: SparkSession, rollup: DataFrame, table: str, data_dir: str,
                 inputs: str = "") -> DataFrame:
    """Publish ``rollup`` as a new snapshot version laid out by month and
    university, and read that version back."""
    path = snapshot.publish(rollup, table_location(spark, "snapshots", table, data_dir),
                            range_by=("month",), sort_by=("month", "university_id"), inputs=inputs)
    return spark.read.parquet(path)


def stored_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored four-key rollup, built first if it is absent or if the
    tables have changed since."""
    path = snapshot.current_version(spark, table_location(spark, "snapshots", ROLLUP_TABLE, data_dir),
                                    rollup_inputs(spark, data_dir))
    return spark.read.parquet(path) if path else build_monthly_rollup(spark, data_dir)


# --- build_monthly_rollup ---------------------------------------------------

BUILD_MONTHLY_ROLLUP_SQL = "WITH" + ROLLUP_CTE + "\nSELECT * FROM rollup"


def build_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-key rollup and store it as the snapshot reports read.

    The new snapshot replaces the old one whole: readers see one version or
    the other, never a mix.
    """
    inputs = rollup_inputs(spark, data_dir)
    return store_rollup(spark, live_rollup(spark, data_dir), ROLLUP_TABLE, data_dir, inputs)


BUILD_MONTHLY_ROLLUP_BY_UNIVERSITY_SQL = "WITH" + TOUCHES_CTE + """
SELECT university_id, transaction_type, month, COUNT(*) AS subs
FROM touches GROUP BY ALL"""


def build_monthly_rollup_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the three-key rollup (university, type, month)."""
    subs, users = _tables(spark, data_dir)
    counts = intervals.monthly_rollup(subs, users,
                                      dims=("university_id", "transaction_type"))
    return store_rollup(spark, counts, ROLLUP_BY_UNIVERSITY_TABLE, data_dir)


# --- spine and expansion ----------------------------------------------------

MONTH_SPINE_SQL = """
WITH b AS (SELECT date_trunc('month', MIN(term_start)) AS lo,
                  date_trunc('month', MAX(term_end)) AS hi FROM subscriptions)
SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
FROM b WHERE lo <= hi"""


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month from the earliest term start to the latest term end."""
    return intervals.month_spine(read_table(spark, data_dir, "subscriptions"))


SUBSCRIPTION_MONTHS_SQL = "WITH" + TOUCHES_CTE + "\nSELECT * FROM touches"


def subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscription and calendar month it touches."""
    subs, users = _tables(spark, data_dir)
    return intervals.subscription_months(subs, users)


# --- saved reports ----------------------------------------------------------

def _export(spark, df, name, order_by, schema) -> DataFrame:
    path = fresh_output_path(spark, "reports", name)
    csv_io.export_report(df, path, order_by)
    return csv_io.read_report(spark, path, schema)


TOTAL_BY_MONTH_SQL = "WITH" + ROLLUP_CTE + """
SELECT month, CAST(SUM(subs) AS BIGINT) AS total_subs FROM rollup GROUP BY month"""

TOTAL_BY_MONTH_SCHEMA = T.StructType([T.StructField("month", T.DateType()),
                                      T.StructField("total_subs", T.LongType())])


def total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions of all types per month, exported as the
    subscriptions-by-month CSV report (ascending by month)."""
    totals = touches_by(spark, data_dir).select("month", F.col("subs").alias("total_subs"))
    return _export(spark, totals, "total_by_month", ["month"], TOTAL_BY_MONTH_SCHEMA)


TOTAL_BY_MONTH_AND_TYPE_SQL = "WITH" + ROLLUP_CTE + """
SELECT month, transaction_type, CAST(SUM(subs) AS BIGINT) AS total_subs
FROM rollup GROUP BY ALL"""

TOTAL_BY_MONTH_AND_TYPE_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("transaction_type", T.StringType()),
    T.StructField("total_subs", T.LongType())])


def total_by_month_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions per month and type, exported as a CSV report
    sorted by month then type."""
    totals = R.total_by_month_and_type(touches_by(spark, data_dir, "transaction_type"))
    return _export(spark, totals, "total_by_month_and_type",
                   ["month", F.asc_nulls_last("transaction_type")],
                   TOTAL_BY_MONTH_AND_TYPE_SCHEMA)


PAID_VS_TRIALS_SQL = "WITH" + ROLLUP_CTE + """
SELECT month,
       CAST(SUM(subs) FILTER (WHERE transaction_type = 'PAID') AS BIGINT) AS subs,
       CAST(SUM(subs) FILTER (WHERE transaction_type = 'FREE_TRIAL') AS BIGINT) AS free_trials
FROM rollup GROUP BY month
HAVING SUM(subs) FILTER (WHERE transaction_type = 'PAID') IS NOT NULL"""

PAID_VS_TRIALS_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("subs", T.LongType()),
    T.StructField("free_trials", T.LongType())])


def paid_vs_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and trial counts per month, exported as a CSV report."""
    report = R.paid_vs_trials(touches_by(spark, data_dir, "transaction_type"))
    return _export(spark, report, "paid_vs_trials", ["month"], PAID_VS_TRIALS_SCHEMA)


ROLLUP_ROWS_BY_MONTH_SQL = "WITH" + ROLLUP_CTE + """
SELECT month, COUNT(*) AS rollup_rows FROM rollup GROUP BY month"""


def rollup_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated rollup groups per month, a check on the stored snapshot."""
    return R.rollup_rows_by_month(stored_rollup(spark, data_dir))


PUBLISH_MONTHLY_REPORTS_SQL = "WITH" + ROLLUP_CTE + """
SELECT 'subs_by_month' AS report, month, NULL::VARCHAR AS transaction_type,
       CAST(SUM(subs) AS BIGINT) AS subs, NULL::BIGINT AS free_trials FROM rollup GROUP BY month
UNION ALL
SELECT 'subs_by_month_by_transaction', month, transaction_type, CAST(SUM(subs) AS BIGINT), NULL
FROM rollup GROUP BY month, transaction_type
UNION ALL
SELECT 'subs_vs_free_trials', month, NULL,
       CAST(SUM(subs) FILTER (WHERE transaction_type = 'PAID') AS BIGINT),
       CAST(SUM(subs) FILTER (WHERE transaction_type = 'FREE_TRIAL') AS BIGINT)
FROM rollup GROUP BY month HAVING SUM(subs) FILTER (WHERE transaction_type = 'PAID') IS NOT NULL"""


def publish_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three saved monthly reports, each written as CSV from the stored
    rollup; returns the lines of all three."""
    rollup = stored_rollup(spark, data_dir)
    by_type = ["month", F.asc_nulls_last("transaction_type")]
    reports = [
        ("subs_by_month", R.total_by_month(rollup), ["month"], TOTAL_BY_MONTH_SCHEMA),
        ("subs_by_month_by_transaction", R.total_by_month_and_type(rollup), by_type,
         TOTAL_BY_MONTH_AND_TYPE_SCHEMA),
        ("subs_vs_free_trials", R.paid_vs_trials(rollup), ["month"], PAID_VS_TRIALS_SCHEMA),
    ]
    lines = []
    for name, report, order_by, schema in reports:
        written = _export(spark, report, name, order_by, schema)
        lines.append(written.withColumnRenamed("total_subs", "subs").withColumn("report", F.lit(name)))
    union = lines[0]
    for part in lines[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.select("report", "month", "transaction_type", "subs", "free_trials")


# --- checks -----------------------------------------------------------------

ACTIVE_COUNT_SQL = """
SELECT COUNT(*) AS active FROM subscriptions
WHERE DATE '2023-03-01' BETWEEN date_trunc('month', term_start) AND date_trunc('month', term_end)"""


def active_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions active in March 2023, straight from the table."""
    return intervals.active_count(subscriptions_for_intervals(spark, data_dir), CHECK_MONTH)


RECONCILE_SQL = "WITH" + ROLLUP_CTE + "," + DIRECT_TOUCHES_CTE + """,
b AS (SELECT date_trunc('month', MIN(term_start)) AS lo,
             date_trunc('month', MAX(term_end)) AS hi FROM subscriptions),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
          FROM b WHERE lo <= hi),
r AS (SELECT month, SUM(subs) AS n FROM rollup GROUP BY month),
d AS (SELECT month, COUNT(*) AS n FROM direct GROUP BY month)
SELECT spine.month, CAST(COALESCE(r.n, 0) AS BIGINT) AS rollup_total,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS direct_total,
       CAST(COALESCE(r.n, 0) - COALESCE(d.n, 0) AS BIGINT) AS difference
FROM spine LEFT JOIN r USING (month) LEFT JOIN d USING (month)"""


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup total against a direct count, for every month of the spine.

    The direct count joins nothing, so the difference shows subscriptions
    whose user is missing or unknown.
    """
    subs, users = _tables(spark, data_dir)
    rollup_totals = intervals.count_touches(subs, users, dims=())
    direct_totals = intervals.count_touches(subs, None, dims=())
    return R.reconcile(rollup_totals, direct_totals, intervals.month_spine(subs))


# --- dashboard series -------------------------------------------------------

SUBS_OVER_TIME_SQL = "WITH" + ROLLUP_CTE + """
SELECT CAST(month AS VARCHAR) AS date, CAST(SUM(subs) AS INTEGER) AS total
FROM rollup
WHERE month >= DATE '2020-02-15' AND month <= DATE '2024-04-10' AND university_id = 17
GROUP BY month"""


def subs_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard series for 2020-02-15..2024-04-10 at university 17."""
    return R.subs_over_time(stored_rollup(spark, data_dir), start=DASHBOARD_START,
                            end=DASHBOARD_END, university_id=DASHBOARD_UNIVERSITY)


SUBS_OVER_TIME_BY_PROGRAM_YEAR_SQL = "WITH" + ROLLUP_CTE + """
SELECT CAST(month AS VARCHAR) AS date, CAST(SUM(subs) AS INTEGER) AS total
FROM rollup WHERE program_year = 'THIRD_YEAR' GROUP BY month"""


def subs_over_time_by_program_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard series filtered on program year THIRD_YEAR only."""
    return R.subs_over_time(stored_rollup(spark, data_dir),
                            program_year=DASHBOARD_PROGRAM_YEAR)


def subs_over_time_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard series as JSON records, one object per month."""
    return to_json_records(subs_over_time(spark, data_dir))


# --- breakdowns -------------------------------------------------------------

ACTIVE_BY_PROGRAM_YEAR_MONTH_SQL = "WITH" + TOUCHES_CTE + """
SELECT program_year, month, COUNT(*) AS subs FROM touches GROUP BY ALL"""


def active_by_program_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions per program year and month."""
    return touches_by(spark, data_dir, "program_year").select("program_year", "month", "subs")


ACTIVE_BY_UNIVERSITY_MONTH_SQL = "WITH" + TOUCHES_CTE + """
SELECT t.university_id, v.name AS school, t.month, COUNT(*) AS subs
FROM touches t LEFT JOIN universities v ON t.university_id = v.id GROUP BY ALL"""


def active_by_university_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions per university and month, with the school name
    (NULL for a NULL or unknown university)."""
    counts = touches_by(spark, data_dir, "university_id")
    names = university_names(read_table(spark, data_dir, "universities"))
    return (counts.join(names, "university_id", "left")
            .select("university_id", F.col("name").alias("school"), "month", "subs"))


ACTIVE_BY_COUNTRY_MONTH_SQL = "WITH" + TOUCHES_CTE + """
SELECT v.country, t.month, COUNT(*) AS subs
FROM touches t JOIN universities v ON t.university_id = v.id GROUP BY ALL"""


def active_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions per university country (as stored) and month."""
    counts = touches_by(spark, data_dir, "university_id")
    countries = university_names(read_table(spark, data_dir, "universities"), ("country",))
    return (counts.join(countries, "university_id")
            .groupBy("country", "month").agg(F.sum("subs").alias("subs")))


PAID_SHARE_BY_MONTH_SQL = "WITH" + TOUCHES_CTE + """
SELECT month, COUNT(*) FILTER (WHERE transaction_type = 'PAID') AS paid,
       COUNT(*) AS total,
       COUNT(*) FILTER (WHERE transaction_type = 'PAID') / COUNT(*) AS paid_share
FROM touches GROUP BY month"""


def paid_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active subscriptions that are paid, per month."""
    return R.paid_share_by_month(touches_by(spark, data_dir, "transaction_type"))


TOP_UNIVERSITIES_BY_MONTH_SQL = "WITH" + TOUCHES_CTE + """,
c AS (SELECT month, university_id, COUNT(*) AS subs FROM touches
      WHERE university_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY subs DESC, university_id)
                     AS INTEGER) AS rank FROM c)
SELECT month, rank, university_id, subs FROM r WHERE rank <= 10"""


def top_universities_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten universities with the most active subscriptions each month."""
    counts = touches_by(spark, data_dir, "university_id")
    return R.top_by_month(counts, "university_id", 10)


YEAR_OVER_YEAR_BY_MONTH_SQL = "WITH" + TOUCHES_CTE + """,
t AS (SELECT month, COUNT(*) AS total_subs FROM touches GROUP BY month)
SELECT t.month, t.total_subs, p.total_subs AS prior_subs,
       t.total_subs / p.total_subs - 1 AS growth
FROM t LEFT JOIN t p ON p.month = t.month - INTERVAL 12 MONTH"""


def year_over_year_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions per month against the same month a year before."""
    totals = touches_by(spark, data_dir).select("month", F.col("subs").alias("total_subs"))
    return R.year_over_year(totals)


ACTIVE_SUBSCRIBERS_BY_MONTH_SQL = "WITH" + TOUCHES_CTE + """
SELECT month, COUNT(DISTINCT user_id) AS subscribers FROM touches GROUP BY month"""


def active_subscribers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with an active subscription in each month."""
    subs, users = _tables(spark, data_dir)
    return intervals.distinct_users_by_month(subs, users)


def approx_active_subscribers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per month, as a double.

    Counting where each user's coverage starts and ends costs less than a
    sketch of every (user, month), so the estimate is the exact count.
    """
    return active_subscribers_by_month(spark, data_dir).withColumn(
        "subscribers", F.col("subscribers").cast("double"))


ACTIVE_BY_DAY_SQL = """
WITH d AS (
  SELECT unnest(generate_series(CAST(term_start AS DATE), CAST(term_end AS DATE),
                                INTERVAL 1 DAY)) AS day
  FROM subscriptions)
SELECT CAST(day AS DATE) AS day, COUNT(*) AS active FROM d GROUP BY 1"""


def active_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions active on each calendar day."""
    return intervals.active_by_day(read_table(spark, data_dir, "subscriptions"))


STARTS_AND_ENDS_BY_MONTH_SQL = """
WITH e AS (
  SELECT CAST(date_trunc('month', term_start) AS DATE) AS month, 1 AS s, 0 AS e FROM subscriptions
  UNION ALL
  SELECT CAST(date_trunc('month', term_end) AS DATE), 0, 1 FROM subscriptions)
SELECT month, CAST(SUM(s) AS BIGINT) AS started, CAST(SUM(e) AS BIGINT) AS ended
FROM e GROUP BY month"""


def starts_and_ends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms starting and terms ending in each month."""
    return R.starts_and_ends_by_month(read_table(spark, data_dir, "subscriptions"))


ACTIVE_BY_STATE_MONTH_SQL = "WITH" + TOUCHES_CTE + """
SELECT v.country, v.state, t.month, COUNT(*) AS subs
FROM touches t JOIN universities v ON t.university_id = v.id GROUP BY ALL"""


def active_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions per university country and state (as stored,
    NULL and empty apart) and month."""
    counts = touches_by(spark, data_dir, "university_id")
    places = university_names(read_table(spark, data_dir, "universities"), ("country", "state"))
    return (counts.join(places, "university_id")
            .groupBy("country", "state", "month").agg(F.sum("subs").alias("subs")))
