"""The as-of timestamp and site-specific codes shared by all jobs in a run."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import datetime, time, timedelta


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    No job reads the wall clock, so a run can be repeated or resumed with the same result.

    Attributes:
        as_of: The run's reference time, as a naive datetime in the hospital's local time.
        mrn_pool: The alias pool that holds this site's medical record numbers.
        username_issuer: The alias issuer that identifies chart usernames in the messaging system.
        multi_line_maps: Whether quoted fields in the site's concept map files may span lines.
    """

    as_of: datetime = datetime(2025, 7, 1, 12)
    mrn_pool: int = 7001
    username_issuer: str = "CHART"
    multi_line_maps: bool = False

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must be a local time without a zone, like the tables' times"
            )

    @property
    def today(self) -> datetime:
        """Midnight at the start of the ``as_of`` date."""
        return datetime.combine(self.as_of.date(), time())

    def days_from_today(self, days: int) -> datetime:
        """Return midnight ``days`` days after :attr:`today`, or before it if negative."""
        return self.today + timedelta(days=days)

    def months_ago(self, months: int) -> datetime:
        """Return ``as_of`` minus ``months`` calendar months, preserving the time of day."""
        return months_before(self.as_of, months)


def months_before(start: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the last day of the target month."""
    year, month = divmod(start.year * 12 + start.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return start.replace(year=year, month=month + 1, day=min(start.day, last_day))


DEFAULTS = Settings()
