"""Small hand-made tables covering the edge cases of month counting."""

import datetime as dt

from monthwise.schemas import SUBSCRIPTIONS, UNIVERSITIES, USERS

T = dt.datetime


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Invented universities: two share a name, one name holds an apostrophe and
# a percent sign, one name is missing.
UNIVERSITY_ROWS = [
    (1, "Alder Medical College", "AMC", "United States", "NY"),
    (2, "birch school of medicine", "BSM", "United States", "MA"),
    (3, "St. Mary's 100% Online", None, "USA", ""),
    (4, "Alder Medical College", "AMC2", "Canada", "ON"),
    (5, None, None, None, None),
]

_C = ts("2022-01-01 00:00:00")
USER_ROWS = [
    (1, "Ann", "FIRST_YEAR", 1, _C, _C),
    (2, "Bo", None, 1, _C, _C),
    (3, "Cy", "N/A", 1, _C, _C),
    (4, "Di", "THIRD_YEAR", 2, _C, _C),
    (5, "Ed", "THIRD_YEAR", None, _C, _C),
    (6, "Flo", "OTHER", 3, _C, _C),
]

SUBSCRIPTION_ROWS = [
    (1, 1, ts("2023-01-15 10:00:00"), ts("2023-03-10 09:00:00"), "PAID"),
    (2, 1, ts("2023-03-10 09:00:00"), ts("2023-04-01 00:00:00"), "PAID"),
    (3, 2, ts("2023-01-31 23:59:59.999"), ts("2023-02-01 00:00:00"), "PAID"),
    (4, 3, ts("2023-02-05 12:00:00"), ts("2023-02-05 12:00:00"), "PAID"),
    (5, 4, ts("2023-04-07 08:00:00"), ts("2023-03-27 08:00:00"), "FREE_TRIAL"),
    (6, 4, ts("2023-06-01 00:00:00"), ts("2023-06-15 00:00:00"), "FREE_TRIAL"),
    (7, 5, ts("2023-02-10 00:00:00"), ts("2023-03-05 00:00:00"), "PAID"),
    (8, None, ts("2023-03-01 00:00:00"), ts("2023-03-31 18:00:00"), "PAID"),
    (9, 4, ts("2023-01-02 00:00:00"), ts("2023-01-20 00:00:00"), None),
]


def edge_tables(spark, repaired: bool = True):
    """(universities, users, subscriptions) of the edge case fixture; with
    ``repaired`` the reversed term is swapped as the cleaner would."""
    from monthwise.operators.cleaning import repair_intervals
    unis = spark.createDataFrame(UNIVERSITY_ROWS, UNIVERSITIES)
    users = spark.createDataFrame(USER_ROWS, USERS)
    subs = spark.createDataFrame(SUBSCRIPTION_ROWS, SUBSCRIPTIONS)
    if repaired:
        subs = repair_intervals(subs)
    return unis, users, subs
