"""Dashboard totals, the university picker and the paid-subscription reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators import reports
from monthwise.operators.rollup import subs_over_time
from monthwise.plans.monthly import (DASHBOARD_END, DASHBOARD_START, DASHBOARD_UNIVERSITY,
                                     stored_rollup)
from monthwise.sources.json import to_json_records
from monthwise.sources.tables import read_table

# Search text the university picker is exercised with.
SEARCH_TEXT = "medic"


def _three(spark, data_dir):
    return (read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "users"),
            read_table(spark, data_dir, "universities"))


_PAID_JOIN = """
FROM subscriptions s JOIN users u ON s.user_id = u.id
JOIN universities v ON u.university_id = v.id
WHERE s.transaction_type = 'PAID'"""

PAID_BY_UNIVERSITY_YEAR_SQL = """
SELECT u.university_id, v.name AS school, COALESCE(u.program_year, 'N/A') AS program_year,
       COUNT(*) AS subs""" + _PAID_JOIN + """
GROUP BY u.university_id, v.name, u.program_year"""


def paid_by_university_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid subscriptions per university and program year, NULL year as N/A."""
    return reports.paid_by_university_year(*_three(spark, data_dir))


PAID_BY_PROGRAM_YEAR_SQL = """
SELECT u.program_year, COUNT(*) AS subs""" + _PAID_JOIN + """
GROUP BY u.program_year"""


def paid_by_program_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid subscriptions per program year, largest first."""
    return reports.paid_by_program_year(*_three(spark, data_dir))


PAID_BY_UNIVERSITY_SQL = """
SELECT u.university_id, v.name AS school, COUNT(*) AS subs""" + _PAID_JOIN + """
GROUP BY u.university_id, v.name"""


def paid_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid subscriptions per university, largest first, no limit."""
    return reports.paid_by_university(*_three(spark, data_dir))


PROGRAM_YEAR_SHARE_BY_UNIVERSITY_SQL = """
WITH c AS (SELECT u.university_id, u.program_year, COUNT(*) AS subs""" + _PAID_JOIN + """
           GROUP BY ALL)
SELECT university_id, program_year, subs,
       subs / SUM(subs) OVER (PARTITION BY university_id) AS share FROM c"""


def program_year_share_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program year's share of a university's paid subscriptions."""
    return reports.program_year_share_by_university(*_three(spark, data_dir))


TOTAL_SUBS_SQL = """
SELECT CAST(COUNT(*) AS INTEGER) AS total
FROM subscriptions s JOIN users u ON s.user_id = u.id
JOIN universities v ON u.university_id = v.id
WHERE CAST(s.term_start AS DATE) >= DATE '2020-02-15'
  AND CAST(s.term_end AS DATE) <= DATE '2024-04-10' AND u.university_id = 17"""


def total_subs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard total for 2020-02-15..2024-04-10 at university 17."""
    return reports.total_subs(*_three(spark, data_dir), start=DASHBOARD_START,
                              end=DASHBOARD_END, university_id=DASHBOARD_UNIVERSITY)


TOTAL_SUBS_UNFILTERED_SQL = """
SELECT CAST(COUNT(*) AS INTEGER) AS total
FROM subscriptions s JOIN users u ON s.user_id = u.id
JOIN universities v ON u.university_id = v.id"""


def total_subs_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard total with no filters."""
    return reports.total_subs(*_three(spark, data_dir))


SEARCH_UNIVERSITIES_SQL = """
SELECT id AS value, name AS label FROM universities WHERE name ILIKE '%medic%'"""


def search_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universities whose name contains 'medic', ignoring case."""
    return reports.search_universities(read_table(spark, data_dir, "universities"),
                                       SEARCH_TEXT)


DASHBOARD_JSON_FILTERS = {"start": dt.date(2020, 1, 1), "end": dt.date(2025, 6, 30),
                          "university_id": 17, "program_year": "THIRD_YEAR"}


def dashboard_json(spark: SparkSession, data_dir: str, q: str = "college") -> DataFrame:
    """All that the dashboard fetches for one choice of filters, as JSON records:
    the monthly series from the stored rollup, the total, and the university
    search for ``q``."""
    parts = [
        ("subs-over-time", subs_over_time(stored_rollup(spark, data_dir), **DASHBOARD_JSON_FILTERS)),
        ("total-subs", reports.total_subs(*_three(spark, data_dir), **DASHBOARD_JSON_FILTERS)),
        ("universities", reports.search_universities(read_table(spark, data_dir, "universities"), q)),
    ]
    union = None
    for endpoint, rows in parts:
        records = to_json_records(rows).select(F.lit(endpoint).alias("endpoint"), "value")
        union = records if union is None else union.unionByName(records)
    return union
