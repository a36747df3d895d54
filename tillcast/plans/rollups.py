"""Daily aggregates and lag feature tables derived from the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import forecast_date
from tillcast.operators.lags import LAG_NAMES, examples
from tillcast.operators.rollup import fill_gaps, pack_series, roll_up_days
from tillcast.rules import REPORT_HORIZON, REPORTING_DAY, validate_horizon
from tillcast.sources.settings import load_segments
from tillcast.sources.tables import Tables


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue and first non-null flag for each market and date."""
    return roll_up_days(Tables(spark, data_dir).facts())


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by market, segment and date, excluding unmapped or null subscription types."""
    tables = Tables(spark, data_dir)
    return roll_up_days(
        load_segments(tables).assign(tables.facts()), ["market_id", "segment"]
    )


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each market's missing dates and flags so that lags count calendar days."""
    return fill_gaps(daily_rollup(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag features for each market and date with 30 complete preceding rows."""
    lag_exprs = [
        f"x[{index}] AS {name}" for index, name in enumerate(LAG_NAMES, start=1)
    ]
    return examples(pack_series(Tables(spark, data_dir).facts())).selectExpr(
        "market_id",
        "report_date",
        "actual AS revenue",
        "boolean(x[0]) AS flag",
        *lag_exprs,
    )


def flag_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Return each market's planned flags and the forecast dates they apply to.

    A plan advances by daily row, while a forecast advances by calendar date. `shift_days` is the
    offset between the two caused by missing dates.
    """
    validate_horizon(horizon)
    daily_df = roll_up_days(
        Tables(spark, data_dir).facts().filter(F.col("report_date") >= as_of)
    )
    step = F.row_number().over(Window.partitionBy("market_id").orderBy("report_date"))
    steps_df = daily_df.withColumns({"step": step, "as_of": F.lit(as_of)}).filter(
        F.col("step") <= horizon
    )
    forecast_date_col = forecast_date(F.col("step"))
    return steps_df.select(
        "market_id",
        "step",
        "report_date",
        forecast_date_col.alias("forecast_date"),
        F.col("flag").alias("planned_flag"),
        F.datediff("report_date", forecast_date_col).alias("shift_days"),
    )
