"""Parsing of the raw exports' text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.calendar import col

# The raw exports write timestamps as 'yyyy-MM-dd HH:mm:ss.SSS', wall clock.
WALLCLOCK_REGEX = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d\.\d{3})\z"

# A decimal number; its first group is the part before the point.
DECIMAL_REGEX = r"^ *([+-]?\d*)(?:(?<=\d)\.?|\.(?=\d))\d* *\z"


def parse_wallclock(c) -> Column:
    """Parse export text into ``timestamp_ntz``; anything else gives NULL.

    Built from the text's own fields, so the result never passes through the
    session time zone, and impossible values such as month 13 give NULL.
    """
    c = col(c)
    part = [F.regexp_extract(c, WALLCLOCK_REGEX, i) for i in range(1, 7)]
    parsed = F.try_make_timestamp_ntz(
        years=part[0].cast("int"), months=part[1].cast("int"),
        days=part[2].cast("int"), hours=part[3].cast("int"),
        mins=part[4].cast("int"), secs=part[5].cast("decimal(8,6)"))
    return F.when(c.rlike(WALLCLOCK_REGEX), parsed)


def is_wallclock(c) -> Column:
    """True when the text parses as an export timestamp (NULL for NULL)."""
    c = col(c)
    return F.when(c.isNotNull(), parse_wallclock(c).isNotNull())


def _truncated(c) -> Column:
    """A decimal number without its fraction, every digit kept."""
    whole = F.regexp_extract(col(c), DECIMAL_REGEX, 1)
    scaled = F.trim(col(c)).try_cast("decimal(38,10)").try_cast("bigint")
    return (F.when(whole.rlike(r"\d"), whole.try_cast("bigint"))
            .when(col(c).rlike(DECIMAL_REGEX), F.lit(0).cast("bigint"))
            .when(col(c).rlike(r"^ *[+-]?[\d.]+[eE][+-]?\d+ *\z"), scaled))


def is_numeric_text(c) -> Column:
    """True when the text is a decimal number whose truncation fits a bigint."""
    return _truncated(c).isNotNull()


def is_integer_text(c) -> Column:
    """True when the text is a plain integer that fits a bigint."""
    return col(c).try_cast("bigint").isNotNull()


def truncated_id(c) -> Column:
    """Float-formatted id text to a bigint, truncating toward zero.

    ``'7.0'`` gives 7 and ``'-1.9'`` gives -1. NULL or empty text gives NULL.
    Any other text fails the job, whatever the session's ANSI setting.
    """
    c = col(c)
    empty = c.isNull() | (c == "")
    return (F.when(empty, F.lit(None).cast("bigint"))
            .when(is_numeric_text(c), _truncated(c))
            .otherwise(F.raise_error(F.concat(F.lit("not a numeric id: "), c))
                       .cast("bigint")))


def lenient_truncated_id(c) -> Column:
    """As :func:`truncated_id`, but text that is not a number gives NULL."""
    c = col(c)
    return F.when(is_numeric_text(c), _truncated(c))


def integer_id(c) -> Column:
    """Integer id text to a bigint; NULL stays NULL and bad text fails."""
    c = col(c)
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(is_integer_text(c), c.try_cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit("not an integer id: "), c))
                       .cast("bigint")))
