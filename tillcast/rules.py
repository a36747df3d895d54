"""Forecast constants and job argument validation."""

from datetime import date

# A model's features are one flag, then the revenue and flag of each of the 30 preceding rows.
LAGS = 30
INPUT_WIDTH = 1 + 2 * LAGS
CONTEXT_DAYS = LAGS + 1

WEEK = 7
REPORT_HORIZON = 31
MAX_HORIZON = 44

# Minimum number of historical fact rows, of any subscription type, for a segmented forecast.
MIN_SEGMENTED_ROWS = 300

# Default as-of date for jobs.
REPORTING_DAY = date(2023, 9, 27)

# Series key columns: one series per market, or a single company-wide series.
MARKET_KEY = ("market_id",)
COMPANY_KEY = ()

# Names of the two stored forecasters and of a user-supplied one.
TOTAL = "total"
SEGMENTED = "segmented"
CUSTOM = "custom"

# Number of most recent rows a model skips, unless it was stored with a different offset.
LAG_OFFSET = 1

# Status of a run or request that passes all validation checks.
OK = "ok"


def validate_horizon(horizon: int) -> None:
    """Raise ValueError if the horizon is outside the range the models support."""
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be from 1 to {MAX_HORIZON} days, not {horizon}")
