"""Looking ahead: terms due for renewal, and active subscriptions to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators import outlook
from monthwise.sources.tables import read_table

# The day from which both jobs look ahead.
CUT = "2024-07-01"


def predict_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid terms about to end and not yet renewed, with the chance that their user
    renews, so that reminders reach the right people."""
    return outlook.renewal_chances(read_table(spark, data_dir, "subscriptions"), CUT)


def forecast_active_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriptions in the next twelve months, renewals and new
    customers included, beside what then happened."""
    return outlook.forecast_active(read_table(spark, data_dir, "subscriptions"), CUT)
