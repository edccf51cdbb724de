"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def to_day(text: Column) -> Column:
    """Parse a date from text already validated by `is_day`, dropping any time component."""
    return F.substring(text, 1, 10).try_cast("date")


def is_day(text: Column) -> Column:
    """Check for a valid `yyyy-MM-dd` date, alone or followed by a space or `T`. Never null."""
    return text.rlike(_DAY_PATTERN) & to_day(text).isNotNull()


def days_between_inclusive(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, inclusive."""
    return F.datediff(end, start) + 1


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from `start` to `end`, or null for an empty range."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from one timezone-naive timestamp to a later one."""
    return (end - start).cast("bigint")
