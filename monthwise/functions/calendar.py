"""Calendar expressions over wall-clock (``timestamp_ntz``) columns.

Months are calendar months of the stored wall-clock value: a timestamp is cast
to its date and truncated to the first of the month. Nothing here depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def day_of(c) -> Column:
    """Wall-clock calendar date of a timestamp."""
    return col(c).cast("date")


def month_index(c) -> Column:
    """Months since year 0 of a date or timestamp, for month arithmetic."""
    c = col(c)
    return F.year(c) * 12 + F.month(c) - 1


def months_between_starts(earlier, later) -> Column:
    """Whole calendar months from one month to another."""
    return month_index(later) - month_index(earlier)


def month_from_index(c) -> Column:
    """Inverse of :func:`month_index`: the first day of that month."""
    c = col(c)
    return F.make_date(F.floor(c / F.lit(12)).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def explode_months(df, first, last, keep=(), name: str = "month"):
    """One row per month from ``first`` to ``last`` (both included) for each
    row of ``df``, with the ``keep`` columns; no rows when ``first`` is after
    ``last``.

    The months are generated as integer month numbers and turned into dates
    afterwards, so nothing depends on the session time zone (a date
    sequence with a month step goes through local midnight, which some
    zones skip) and the work stays in generated code.
    """
    lo, hi = month_index(first), month_index(last)
    tmp = "__month_number"
    keep = list(keep)
    return (df.select(*keep, F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias(tmp))
            .select(*keep, month_from_index(tmp).alias(name)))


def explode_days(df, first, last, keep=(), name: str = "day"):
    """One row per date from ``first`` to ``last`` (both included) for each
    row of ``df``; zone-free like :func:`explode_months`."""
    lo, hi = F.unix_date(col(first)), F.unix_date(col(last))
    tmp = "__day_number"
    keep = list(keep)
    return (df.select(*keep, F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias(tmp))
            .select(*keep, F.date_from_unix_date(tmp).alias(name)))


def days_between(start, end) -> Column:
    """``end - start`` in days as a fraction; negative when reversed."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_DAY)


def event_time(c) -> Column:
    """A wall-clock ``timestamp_ntz`` as a ``timestamp`` instant for event-time
    operators (watermarks, windows), reading the wall clock as UTC. Window
    boundaries then fall on wall-clock hours and days whatever the session
    time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col(c)))


def wall_clock(c) -> Column:
    """Inverse of :func:`event_time`: an instant back to ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), epoch)
