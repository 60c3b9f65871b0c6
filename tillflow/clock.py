"""Helpers for a run's as-of time. Jobs take it as an argument so that past runs are reproducible."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone


def instant(moment: datetime | date | str | None = None) -> datetime:
    """Convert ``moment`` to a UTC datetime, defaulting to the current time.

    A date is interpreted as midnight, and a naive datetime is assumed to be in UTC.
    """
    if moment is None:
        return datetime.now(timezone.utc)
    parsed = datetime.fromisoformat(str(moment))
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def week_to_date_range(
    as_of: datetime | None = None, weeks_back: int = 0
) -> tuple[date, date]:
    """Return the Monday of the ``as_of`` week and the ``as_of`` date, both shifted back by ``weeks_back`` weeks."""
    end_date = instant(as_of).date() - timedelta(weeks=weeks_back)
    return end_date - timedelta(days=end_date.weekday()), end_date
