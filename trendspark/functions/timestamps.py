"""Timestamp parsing and UTC calendar fields as JVM-side column expressions.

Every calendar field (date, year, weekday, time of day) is taken from the UTC
wall clock explicitly, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .util import col_of

# The only accepted instant layout: YYYY-MM-DDTHH:MM:SSZ (UTC).
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def is_instant_text(c) -> Column:
    """True when the text has the accepted layout (the instant may still be impossible)."""
    return col_of(c).rlike(INSTANT_PATTERN)


def parse_instant(c, strict: bool = False) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SSZ` text into a timestamp.

    Lenient (default): anything else, including impossible dates such as hour 25
    or February 30, becomes null. Strict: malformed non-null text raises.
    """
    c = col_of(c)
    # In this layout a cast reads the same instants as the format, many times faster; it would also take a line break at the end.
    parsed = F.when(is_instant_text(c) & (F.length(c) == 20), c.try_cast("timestamp"))
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid timestamp text: "), c)),
    ).otherwise(parsed)


def instant_literal(text: str) -> Column:
    """A timestamp literal from `YYYY-MM-DDTHH:MM:SSZ` text."""
    return F.to_timestamp(F.lit(text), INSTANT_FORMAT)


def is_bad_instant_text(c) -> Column:
    """True when the text is present but does not name a valid instant."""
    c = col_of(c)
    return c.isNotNull() & parse_instant(c).isNull()


def utc_wall(ts) -> Column:
    """The UTC wall-clock reading of an instant, as a timestamp without time zone."""
    return F.convert_timezone(None, F.lit("UTC"), col_of(ts))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall(ts))


def utc_year(ts) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_wall(ts))


def weekday_name(ts) -> Column:
    """Full English weekday name (Monday .. Sunday) of an instant in UTC."""
    return F.date_format(utc_wall(ts), "EEEE")


def days_between(start, end) -> Column:
    """Calendar days in UTC from `start` to `end`; 0 on the same day, negative when `end` is earlier."""
    return F.datediff(utc_date(end), utc_date(start))


def inclusive_span(first, last) -> Column:
    """Calendar days from `first` to `last` in UTC, counting both ends."""
    return days_between(first, last) + F.lit(1)


def is_midnight(ts) -> Column:
    """True when the instant is exactly midnight UTC, to the microsecond."""
    wall = utc_wall(ts)
    return wall == F.date_trunc("day", wall)
