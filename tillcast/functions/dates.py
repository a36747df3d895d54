"""Date expressions that are independent of the session time zone."""

import calendar
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str = "report_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month").alias("month_start")


def forecast_date(step: Column) -> Column:
    """Return the target date of a forecast step. Steps are calendar days, and step 1 is `as_of`."""
    return F.date_add("as_of", step - 1)


def forecast_date_sequence(horizon: int) -> Column:
    """Return the target dates of steps 1 to `horizon`."""
    return F.sequence("as_of", F.date_add("as_of", horizon - 1))


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= int(calendar.SATURDAY)


def is_wednesday(day: Column) -> Column:
    """Check whether a date is a Wednesday, the day on which forecasts are issued."""
    return F.weekday(day) == int(calendar.WEDNESDAY)


def make_utc_timestamp(day: date, hour: int = 0) -> datetime:
    """Return the UTC timestamp at the start of the given date and hour."""
    return datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc)
