"""Ordered rules that compile to a ``CASE WHEN`` expression."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A rule that assigns ``value`` to rows matching ``condition``.

    Both are Spark SQL expressions, so a rule set is plain data: it can be declared without a
    session, printed for sign-off, or read from a configuration file.
    """

    condition: str
    value: str


def first_match(rules: Iterable[Rule], otherwise: str = "NULL") -> Column:
    """Return the value of the first matching rule, or ``otherwise`` if none matches."""
    branches = " ".join(
        f"WHEN ({rule.condition}) THEN ({rule.value})" for rule in rules
    )
    return F.expr(f"CASE {branches} ELSE {otherwise} END" if branches else otherwise)
