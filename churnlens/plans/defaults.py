"""Default reporting period for the predefined queries."""

from datetime import date, datetime, timedelta, timezone

REFERENCE_DATE = date(2024, 3, 31)
FIRST_BILLED_MONTH = date(2023, 1, 1)
BACKFILL_DATES = (date(2024, 1, 31), date(2024, 2, 29), REFERENCE_DATE)
BACK_DATE = date(2024, 2, 29)

# Month ends with mature labels: every membership is past its expiry date and grace period.
LABEL_DATES = tuple(
    date(2023 + n // 12, n % 12 + 1, 1) - timedelta(days=1) for n in range(1, 14)
)

# The week of incremental loads after the reference date, and the run timestamp of its jobs.
REFRESH_DATE = date(2024, 4, 7)
MIDWEEK = datetime(2024, 4, 4, tzinfo=timezone.utc)
RUN_TIME = datetime(2024, 4, 8, tzinfo=timezone.utc)

# Retention cutoff: predictions made before this timestamp are eligible for purging.
RETENTION_START = datetime(2024, 1, 15, tzinfo=timezone.utc)
