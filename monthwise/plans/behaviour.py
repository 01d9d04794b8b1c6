"""How users subscribe: renewals, overlaps, lapses, cohorts, conversions,
and per-user and per-type summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.calendar import days_between
from monthwise.operators import sequences
from monthwise.operators.joins import user_attributes
from monthwise.plans.sql import DIRECT_TOUCHES_CTE
from monthwise.schemas import FREE_TRIAL, PAID
from monthwise.sources.tables import read_table


def _subs(spark, data_dir):
    return read_table(spark, data_dir, "subscriptions")


# Brute-force statement of the overlap count, for testing on small tables.
OVERLAPPING_TERMS_PER_SUBSCRIPTION_SQL = """
WITH t AS (SELECT id, user_id, term_start, term_end FROM subscriptions
           WHERE user_id IS NOT NULL AND term_start <= term_end)
SELECT a.id, a.user_id, COUNT(*) AS overlaps
FROM t a JOIN t b ON a.user_id = b.user_id AND a.id <> b.id
 AND b.term_start <= a.term_end AND a.term_start <= b.term_end
GROUP BY a.id, a.user_id"""


def overlapping_terms_per_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each subscription, the other terms of its user that overlap it."""
    return sequences.overlapping_terms(_subs(spark, data_dir))


RENEWAL_CHAINS_SQL = """
WITH t AS (SELECT * FROM subscriptions WHERE user_id IS NOT NULL AND term_start <= term_end),
o AS (SELECT *, MAX(term_end) OVER (PARTITION BY user_id ORDER BY term_start, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM t),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR term_start > prev_end + INTERVAL 1 DAY
                     THEN 1 ELSE 0 END AS opens FROM o),
g AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY term_start, id
        ROWS UNBOUNDED PRECEDING) AS chain FROM f)
SELECT user_id, MIN(term_start) AS chain_start, MAX(term_end) AS chain_end, COUNT(*) AS terms,
       COUNT(*) FILTER (WHERE transaction_type = 'PAID') AS paid_terms
FROM g GROUP BY user_id, chain"""


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's renewals merged into spells, gaps up to one day linking."""
    return sequences.renewal_chains(_subs(spark, data_dir))


LAPSED_USERS_BY_MONTH_SQL = "WITH" + DIRECT_TOUCHES_CTE + """,
a AS (SELECT DISTINCT user_id, month FROM direct WHERE user_id IS NOT NULL),
n AS (SELECT user_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM a),
l AS (SELECT month, COUNT(*) AS lapsed FROM n
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.user_id = n.user_id AND a.month = n.month)
      GROUP BY month)
SELECT m.month, COALESCE(l.lapsed, 0) AS lapsed
FROM (SELECT DISTINCT month FROM n) m LEFT JOIN l USING (month)"""


def lapsed_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in the previous month but not in this one."""
    return sequences.lapsed_users(_subs(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH p AS (SELECT * FROM subscriptions WHERE user_id IS NOT NULL AND transaction_type = 'PAID'),
c AS (SELECT user_id, CAST(date_trunc('month', MIN(term_start)) AS DATE) AS cohort_month
      FROM p GROUP BY user_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT DISTINCT user_id, CAST(unnest(generate_series(date_trunc('month', term_start),
        date_trunc('month', term_end), INTERVAL 1 MONTH)) AS DATE) AS month FROM p),
r AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER)
             AS months_since, COUNT(*) AS retained
      FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT r.cohort_month, r.months_since, s.cohort_size, r.retained FROM r JOIN s USING (cohort_month)"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying users by first paid month, and how many still pay k months on."""
    return sequences.cohort_retention(_subs(spark, data_dir))


TRIAL_CONVERSION_BY_MONTH_SQL = """
WITH t AS (SELECT * FROM subscriptions WHERE user_id IS NOT NULL AND transaction_type = 'FREE_TRIAL'),
p AS (SELECT user_id, MAX(term_start) AS lp FROM subscriptions
      WHERE user_id IS NOT NULL AND transaction_type = 'PAID' GROUP BY user_id)
SELECT CAST(date_trunc('month', t.term_start) AS DATE) AS month, COUNT(*) AS trials,
       COUNT(*) FILTER (WHERE p.lp >= t.term_start) AS converted,
       COUNT(*) FILTER (WHERE p.lp >= t.term_start) / COUNT(*) AS conversion_rate
FROM t LEFT JOIN p USING (user_id) GROUP BY 1"""


def trial_conversion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free trials started each month and how many a paid term followed."""
    return sequences.trial_conversion(_subs(spark, data_dir))


SUBSCRIPTIONS_PER_USER_HISTOGRAM_SQL = """
WITH c AS (SELECT user_id, COUNT(*) AS n FROM subscriptions WHERE user_id IS NOT NULL GROUP BY 1)
SELECT n AS n_subscriptions, COUNT(*) AS users FROM c GROUP BY 1"""


def subscriptions_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have one, two, three or more subscriptions."""
    per_user = (_subs(spark, data_dir).where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_subscriptions")))
    return per_user.groupBy("n_subscriptions").agg(F.count(F.lit(1)).alias("users"))


USER_SUBSCRIPTION_SUMMARY_SQL = """
SELECT user_id, COUNT(*) AS subscriptions,
       COUNT(*) FILTER (WHERE transaction_type = 'PAID') AS paid,
       COUNT(*) FILTER (WHERE transaction_type = 'FREE_TRIAL') AS trials,
       MIN(term_start) AS first_start, MAX(term_end) AS last_end
FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id"""


def user_subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: subscriptions by type and the span they cover."""
    return (_subs(spark, data_dir).where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_if(F.col("transaction_type") == PAID).alias("paid"),
                 F.count_if(F.col("transaction_type") == FREE_TRIAL).alias("trials"),
                 F.min("term_start").alias("first_start"),
                 F.max("term_end").alias("last_end")))


TERM_LENGTH_BY_TYPE_SQL = """
WITH t AS (SELECT transaction_type,
                  date_diff('microsecond', term_start, term_end) / 86400000000.0 AS days
           FROM subscriptions)
SELECT transaction_type, COUNT(*) AS terms, AVG(days) AS avg_days, MIN(days) AS min_days,
       MAX(days) AS max_days FROM t GROUP BY 1"""


def term_length_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term length statistics in days per transaction type."""
    days = days_between("term_start", "term_end")
    return (_subs(spark, data_dir).groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("terms"), F.avg(days).alias("avg_days"),
                 F.min(days).alias("min_days"), F.max(days).alias("max_days")))


def approx_term_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of term length in days per type,
    from mergeable quantile summaries (rank error about 1/10,000)."""
    days = days_between("term_start", "term_end")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], 10_000)
    return (_subs(spark, data_dir).groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("terms"), q.alias("q"))
            .select("transaction_type", "terms", F.col("q")[0].alias("p50_days"),
                    F.col("q")[1].alias("p90_days"), F.col("q")[2].alias("p99_days")))


def approx_users_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying users per university, as a double.

    Paying user ids are de-duplicated before the join: the map-side partial
    aggregate turns an account with millions of terms into one row per task,
    and the ids stay partitioned by user for the join. Counting the
    de-duplicated ids is then exact at no extra cost, so no sketch is used;
    a sketch would also miscount tiny universities.
    """
    payers = (_subs(spark, data_dir).where(F.col("transaction_type") == PAID)
              .select("user_id").where(F.col("user_id").isNotNull()).distinct())
    users = user_attributes(read_table(spark, data_dir, "users"), ["university_id"])
    return (payers.join(users, "user_id").where(F.col("university_id").isNotNull())
            .groupBy("university_id")
            .agg(F.count(F.lit(1)).cast("double").alias("paying_users")))


PAID_RENEWAL_RATE_BY_MONTH_SQL = """
WITH p AS (SELECT * FROM subscriptions
           WHERE user_id IS NOT NULL AND transaction_type = 'PAID' AND term_start <= term_end),
r AS (SELECT a.term_end,
             EXISTS (SELECT 1 FROM p b WHERE b.user_id = a.user_id AND b.term_start > a.term_start
                     AND b.term_start <= a.term_end + INTERVAL 1 DAY) AS renewed
      FROM p a)
SELECT CAST(date_trunc('month', term_end) AS DATE) AS month, COUNT(*) AS ended,
       COUNT(*) FILTER (WHERE renewed) AS renewed,
       COUNT(*) FILTER (WHERE renewed) / COUNT(*) AS renewal_rate
FROM r GROUP BY 1"""


def paid_renewal_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the paid terms ending each month, how many the same user renewed
    with a paid term starting no later than one day after the end."""
    return sequences.paid_renewals(_subs(spark, data_dir))


CHURN_RATE_BY_MONTH_SQL = "WITH" + DIRECT_TOUCHES_CTE + """,
a AS (SELECT DISTINCT user_id, month FROM direct WHERE user_id IS NOT NULL),
n AS (SELECT user_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month FROM a),
l AS (SELECT month, COUNT(*) AS lapsed FROM n
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.user_id = n.user_id AND a.month = n.month)
      GROUP BY month),
b AS (SELECT month, COUNT(*) AS active_before FROM n GROUP BY month)
SELECT b.month, COALESCE(l.lapsed, 0) AS lapsed, b.active_before,
       COALESCE(l.lapsed, 0) / b.active_before AS churn_rate
FROM b LEFT JOIN l USING (month)"""


def churn_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users active in the previous month who lapsed."""
    return sequences.churn_rate(_subs(spark, data_dir))
