"""Default dates for job parameters.

They are constants rather than derived from the current time, so that reruns are deterministic.
Scheduled runs pass their own values.
"""

from datetime import date, datetime, timezone

REPORTING_DATE = date(2025, 1, 31)
RUN_TIME = datetime(2025, 2, 1, 20, tzinfo=timezone.utc)

# Period-end dates that replays and audits use as point-in-time cutoffs.
HALF_YEAR_CLOSE = date(2024, 6, 30)
YEAR_CLOSE = date(2024, 12, 31)

# Train/test cutoffs: models are trained on travel before these dates and evaluated on the rest.
TRAINING_END = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 2)
