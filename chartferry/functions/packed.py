"""Parsing and formatting of the packed dates and times in the chart system's result text.

``0:2025061409300000:0.000000:0:0`` encodes 2025-06-14 09:30:00 in characters 3 to 16.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PACKED_PREFIX = "0:"

# A two-character prefix, then year (0001 or later), month, day, and a time up to 23:59:59.
_PACKED_TIMESTAMP_PATTERN = (
    r"(?s)\A..(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
)


def packed_date_sql(column: str) -> str:
    """Return SQL extracting the date as ``YYYY-MM-DD``. Not validated: 30 February is accepted."""
    return _slices_sql(column, "-", (3, 4), (7, 2), (9, 2))


def packed_time_sql(column: str) -> str:
    """Return SQL extracting the time as ``HH:MM:SS``, without validation."""
    return _slices_sql(column, ":", (11, 2), (13, 2), (15, 2))


def parse_packed_timestamp(column: str) -> Column:
    """Parse a packed value as a local timestamp, or return null if it is invalid."""
    text = F.expr(f"{packed_date_sql(column)} || ' ' || {packed_time_sql(column)}")
    return F.when(
        F.col(column).rlike(_PACKED_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def format_timestamp(column: str) -> Column:
    """Format a local timestamp as ``MM/dd/yyyy HH:mm:ss``, regardless of the session time zone."""
    iso = F.col(column).cast("string")
    return F.regexp_replace(iso, r"\A(\d+)-(\d\d)-(\d\d) (.{8}).*", "$2/$3/$1 $4")


def _slices_sql(column: str, separator: str, *slices: tuple[int, int]) -> str:
    parts = (f"substring({column}, {start}, {length})" for start, length in slices)
    return f" || '{separator}' || ".join(parts)
