"""Arithmetic on local timestamps (``timestamp_ntz``) that ignores the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input to the session time zone,
which shifts 02:30 to 03:30 on the day daylight saving starts. These functions avoid the conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Build a local timestamp literal; ``lit`` would apply the Python process's time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(column), "month")


def hour_start(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.to_date(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in exact decimal seconds; negative if ``end`` is earlier."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")


def is_in_effect(start: str, end: str, as_of: datetime) -> Column:
    """Check whether ``as_of`` is strictly inside the period. A null bound never matches."""
    return (F.col(start) < timestamp_literal(as_of)) & (
        F.col(end) > timestamp_literal(as_of)
    )


def is_not_expired(end: Column, as_of: Column) -> Column:
    """Check whether a period is open-ended or ends at or after ``as_of``."""
    return end.isNull() | (end >= as_of)
