"""Table schemas and the value lists the product knows."""

from __future__ import annotations

from pyspark.sql import types as T

# Program years the dashboard offers, in its own order.
PROGRAM_YEARS = (
    "FIRST_YEAR", "SECOND_YEAR", "THIRD_YEAR", "FOURTH_YEAR",
    "RESEARCH_YEAR", "POST_GRAD", "OTHER",
)

# Transaction types a subscription term can have.
PAID = "PAID"
FREE_TRIAL = "FREE_TRIAL"
TRANSACTION_TYPES = (PAID, FREE_TRIAL)

# Label shown for a missing program year in the university report.
MISSING_YEAR_LABEL = "N/A"

# Text columns are VARCHAR(255) in the loaded tables.
MAX_TEXT_LENGTH = 255

# Wall-clock timestamp format of the raw exports.
WALLCLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

UNIVERSITIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("program_year", T.StringType()),
    T.StructField("university_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("term_start", T.TimestampNTZType(), False),
    T.StructField("term_end", T.TimestampNTZType(), False),
    T.StructField("transaction_type", T.StringType()),
])

SUBSCRIPTION_FEED = T.StructType([
    T.StructField("feed_seq", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("op", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("term_start", T.TimestampNTZType()),
    T.StructField("term_end", T.TimestampNTZType()),
    T.StructField("transaction_type", T.StringType()),
])

# Raw exports: every field is text, in the export's field order. The user
# export repeats its created_at header; the second copy is created_at_2.
USERS_RAW_FIELDS = ("id", "name", "program_year", "university_id",
                    "created_at", "created_at_2", "updated_at")
SUBSCRIPTIONS_RAW_FIELDS = ("id", "user_id", "term_start", "term_end",
                            "transaction_type")


def all_strings(fields) -> T.StructType:
    """A schema of nullable strings, one per field name."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


USERS_RAW = all_strings(USERS_RAW_FIELDS)
SUBSCRIPTIONS_RAW = all_strings(SUBSCRIPTIONS_RAW_FIELDS)

ROLLUP_DIMS = ("university_id", "program_year", "transaction_type")
ROLLUP_BY_UNIVERSITY_DIMS = ("university_id", "transaction_type")

# Required (NOT NULL) columns of each loaded table.
REQUIRED = {
    "universities": ("id",),
    "users": ("id", "created_at", "updated_at"),
    "subscriptions": ("id", "term_start", "term_end"),
}

# Length-limited text columns of each loaded table.
TEXT_COLUMNS = {
    "universities": ("name", "short_name", "country", "state"),
    "users": ("name", "program_year"),
    "subscriptions": ("transaction_type",),
}
