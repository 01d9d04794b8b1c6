"""Join helpers shared by the operators.

No join here forces a broadcast or counts its inputs first: the planner
broadcasts a side whose size it knows to be small, and adaptive execution
decides the rest, and splits skewed partitions, from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_attributes(users: DataFrame, columns=()) -> DataFrame:
    """``users`` keyed by ``user_id`` with the chosen attribute columns."""
    return users.select(F.col("id").alias("user_id"), *columns)


def university_names(universities: DataFrame, columns=("name",)) -> DataFrame:
    """``universities`` keyed by ``university_id`` with the chosen columns."""
    return universities.select(F.col("id").alias("university_id"), *columns)
