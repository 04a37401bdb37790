"""Date and time helpers. Timestamps are wall-clock values without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(date_col: Column) -> Column:
    """Midnight at the start of a date, as a timestamp without time zone."""
    return date_col.cast("timestamp_ntz")


def recorded_late(recorded_at: Column, visit_date: Column, days: int = 7) -> Column:
    """True when a row was written more than ``days`` days after its day started."""
    return recorded_at > day_start(visit_date) + F.make_dt_interval(F.lit(days))


def recorded_early(recorded_at: Column, visit_date: Column) -> Column:
    """True when a row was written before its day started."""
    return recorded_at < day_start(visit_date)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def text_to_timestamp(text: Column) -> Column:
    """A 'YYYY-MM-DD hh:mm:ss' text as a time without time zone; null if it isn't a real one."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text.try_cast("timestamp_ntz"))


def text_to_date(text: Column) -> Column:
    """A 'YYYY-MM-DD' text as a date; null if it isn't a real one."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), text.try_cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one stored time to another, whatever the session's time zone."""
    gap = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (days.cast("bigint") * 86400 + hours * 3600 + minutes * 60 + seconds).cast("double")
