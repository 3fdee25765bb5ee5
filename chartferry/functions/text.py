"""Matching and parsing of manually entered text."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: str, strip: str = " ") -> Column:
    """Trim ``strip`` characters and lowercase ASCII letters, to help detect data-entry errors."""
    trimmed = F.btrim(column, F.lit(strip))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def matches_wildcard(column: str, pattern: str) -> Column:
    """Check whether the entire string matches a pattern whose only wildcard is ``*``."""
    return F.col(column).like(re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%"))


def parse_numeric_code(column: str) -> Column:
    """Parse a string code as a bigint, or return null if it is not a whole number.

    Spreadsheets add padding and decimals to codes, so ``' 12.00 '`` parses as 12.
    """
    return F.regexp_extract(column, r"\A *([0-9]{1,18})(?:\.0+)? *\z", 1).try_cast(
        "bigint"
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words (runs of letters), preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def to_sql_literals(*values: str) -> str:
    """Format values as comma-separated Spark SQL string literals."""
    # The brace is escaped because Spark would expand ${name} even inside a literal.
    return ", ".join(
        "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'" for value in values
    )
