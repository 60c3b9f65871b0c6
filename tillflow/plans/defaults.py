"""Default dates and cutoffs for the predefined queries, based on an autumn 2025 reporting period."""

from datetime import date

from tillflow.clock import instant
from tillflow.reports.payroll import get_pay_dates

FIRST_DAY = date(2025, 9, 1)
LAST_DAY = date(2025, 12, 21)
PAY_DATES = tuple(get_pay_dates(FIRST_DAY, LAST_DAY))

# As-of timestamps for the weekly reports, the jobs that run at the end of the archive period, and the hourly job.
WEEKLY_AS_OF = instant("2025-12-18 12:00")
CLOSING_AS_OF = instant("2025-12-22")
HOURLY_AS_OF = instant("2026-01-11")

# Publication date for daily profit, and the base month for the headcount projection.
PUBLISH_DATE = date(2025, 11, 3)
PROJECTION_BASE_PERIOD = (date(2025, 10, 31), date(2025, 11, 30))

# Training data cutoff for each model.
ATTRITION_CUTOFF = instant("2025-11-01")
EXPENSE_TYPE_CUTOFF = instant("2025-11-24")
FORECAST_ORIGIN = date(2025, 12, 8)

# Arrival-time cutoffs that split a replay into incremental runs.
ARCHIVE_CUTOFFS = ("2025-11-01",)
TOPIC_CUTOFFS = ("2026-01-01",)
DIMENSION_CUTOFFS = ("2025-10-01", "2025-11-15")
LATE_DATA_CUTOFFS = ("2025-10-01 14:30", "2025-11-01 14:30")
RESTART_CUTOFFS = ("2025-12-29", "2026-01-05")
INCREMENTAL_CUTOFFS = ("2025-12-29 14:00", "2026-01-05 14:00")
