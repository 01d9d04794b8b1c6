"""Filters used by the dashboard queries and reports."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.calendar import col, day_of, month_of


def _date(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


def of_type(value: str, column: str = "transaction_type") -> Column:
    """Exact equality on a transaction type; case and spaces count."""
    return F.col(column) == F.lit(value)


def all_of(predicates) -> Column:
    """AND of the given predicates; TRUE when there are none."""
    return reduce(lambda a, b: a & b, predicates, F.lit(True))


def month_in_range(start=None, end=None, month: str = "month") -> list[Column]:
    """Inclusive bounds on a first-of-month column.

    Bounds are compared as given, so a start of 15 February leaves February
    out and an end of 10 April keeps April.
    """
    preds = []
    if start is not None:
        preds.append(F.col(month) >= _date(start))
    if end is not None:
        preds.append(F.col(month) <= _date(end))
    return preds


def term_within(start=None, end=None, term_start: str = "term_start",
                term_end: str = "term_end") -> list[Column]:
    """The whole term lies inside the date range, compared by wall-clock date."""
    preds = []
    if start is not None:
        preds.append(day_of(term_start) >= _date(start))
    if end is not None:
        preds.append(day_of(term_end) <= _date(end))
    return preds


def equals_if_given(column: str, value) -> list[Column]:
    """An equality filter when ``value`` is not None (0 is a real value)."""
    return [] if value is None else [F.col(column) == F.lit(value)]


def dashboard_filters(start=None, end=None, university_id=None, program_year=None,
                      *, dates: str = "month") -> Column:
    """The dashboard's four optional filters, ANDed; TRUE when none is given.

    Values are typed literals, never pasted text. ``dates="month"`` compares
    the bounds with a first-of-month ``month`` column; ``dates="term"``
    keeps terms wholly inside the range. ``0`` is a real university id.
    """
    ranges = month_in_range(start, end) if dates == "month" else term_within(start, end)
    return all_of(ranges + equals_if_given("university_id", university_id)
                  + equals_if_given("program_year", program_year))


def active_in(month, term_start: str = "term_start",
              term_end: str = "term_end") -> Column:
    """The term touches the calendar month holding ``month``.

    Written on the raw columns so that Parquet statistics can skip data: a
    term touches month M when it starts before the next month begins and its
    end falls on or after the first of M, which is exactly "M lies between
    the start month and the end month". A term reversed within one month
    still touches it; one reversed across months touches nothing.
    """
    first = month_of(_date(month))
    following = F.add_months(first, 1)
    return ((F.col(term_start) < following.cast("timestamp_ntz"))
            & (F.col(term_end) >= first.cast("timestamp_ntz")))


# An escaped wildcard or backslash as a unit, or a backslash that escapes nothing.
_BACKSLASH = re.compile(r"(\\[%_\\])|\\")


def contains_pattern(q: str) -> str:
    """ILIKE pattern for 'name contains q'.

    ``%`` and ``_`` in ``q`` stay wildcards, an apostrophe is an ordinary
    character, and a backslash that escapes nothing is dropped.
    """
    return f"%{_BACKSLASH.sub(lambda m: m[1] or '', q)}%"


def name_matches(q: str, column: str = "name") -> Column:
    """Case-insensitive 'contains' match; a NULL name never matches."""
    return F.coalesce(col(column).ilike(contains_pattern(q)), F.lit(False))
