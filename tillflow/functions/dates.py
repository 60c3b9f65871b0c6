"""Date and time expressions. Weeks start on Monday, and dates use the session time zone, which is UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.clock import instant

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(time, "week")


def last_week_start(time: Column | str) -> Column:
    """Return the Monday of the previous week for a date or timestamp."""
    return F.date_sub(week_start(time), 7)


def month_start(time: Column | str) -> Column:
    return F.trunc(time, "month")


def weekday_name(day: Column | str) -> Column:
    return F.date_format(day, "EEEE")


def iso_week_of_month(day: Column | str) -> Column:
    """Return the week of the month, where week 1 is the ISO week of the previous month's second-to-last day.

    This is the numbering that the fact tables publish. It starts at 2 in months that begin on a Monday or Tuesday
    and turns negative where ISO weeks wrap at New Year; ``calendar_week_of_month`` does neither.
    """
    return F.weekofyear(day) - F.weekofyear(F.date_sub(month_start(day), 2)) + 1


def calendar_week_of_month(day: Column | str) -> Column:
    """Return the week of the month, starting at 1 on the first of the month and incrementing every Monday."""
    return (F.datediff(day, week_start(month_start(day))) / 7).cast("int") + 1


def calendar_columns(
    time: Column | str, calendar_weeks: bool = False
) -> dict[str, Column]:
    """Derive ``event_date``, ``day`` and ``week_of_month`` from a timestamp, for use with ``withColumns``."""
    event_date = F.to_date(time)
    week_of_month_fn = calendar_week_of_month if calendar_weeks else iso_week_of_month
    return {
        "event_date": event_date,
        "day": weekday_name(event_date),
        "week_of_month": week_of_month_fn(event_date),
    }


def explode_periods(day: str, grains: Sequence[str]) -> Column:
    """Generate one row of ``grain`` and ``period_start`` per requested grain: 'day', 'week', 'month' or 'all'."""
    starts = {
        "day": F.col(day),
        "week": week_start(day),
        "month": month_start(day),
        "all": F.lit(None).cast("date"),
    }
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start"))
                for g in grains
            ]
        )
    )


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket that contains a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / width.total_seconds())


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"


def window_bounds(window: str = "window") -> list[Column]:
    """Flatten a window struct into ``date`` (its start date), ``window_start`` and ``window_end``."""
    return [
        F.to_date(f"{window}.start").alias("date"),
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
    ]


def from_epoch_millis(text: Column) -> Column:
    """Parse a string of epoch milliseconds as a timestamp. Return null if it is not all digits or would overflow."""
    micros = F.try_multiply(text.try_cast("bigint"), F.lit(1000))
    return F.when(text.rlike(r"\A[0-9]+\z"), F.timestamp_micros(micros))


def processed_time(as_of: datetime | None = None) -> Column:
    """Return the processing time: ``as_of`` if given, otherwise the timestamp of the query or micro-batch."""
    return F.current_timestamp() if as_of is None else F.lit(instant(as_of))
