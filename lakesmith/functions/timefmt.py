"""ISO-8601 text to timestamps, and calendar context in a value's own offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (ISO order).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_instant(col) -> Column:
    """Parse ISO-8601 text to an instant, honouring its offset; null when unparsable."""
    return _try_cast(_c(col), "timestamp")


def iso_local(col) -> Column:
    """Parse ISO-8601 text to its local wall-clock time, ignoring the offset."""
    return _try_cast(_c(col), "timestamp_ntz")


def _try_cast(col: Column, type_name: str) -> Column:
    # The cast alone would read a bare time of day as today's.
    return F.when(col.rlike(r"^\s*[+-]?\d{4,}-\d{1,2}-\d{1,2}"), col.try_cast(type_name))


def is_business_hour(local_ts: Column, first_hour: int = 9, last_hour: int = 17) -> Column:
    """Hours ``first_hour`` to ``last_hour`` inclusive, on any day; false when null."""
    h = F.hour(local_ts)
    return F.coalesce((h >= first_hour) & (h <= last_hour), F.lit(False))


def day_of_week(local_ts: Column) -> Column:
    """Full English weekday name, 'unknown' when null."""
    return F.coalesce(F.date_format(local_ts, "EEEE"), F.lit("unknown"))


def season(local_ts: Column) -> Column:
    """Meteorological season of the month; 'unknown' when null."""
    m = F.month(local_ts)
    return (F.when(m.isin(12, 1, 2), "winter")
            .when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .when(m.isin(9, 10, 11), "fall")
            .otherwise("unknown"))
