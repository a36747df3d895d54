"""Compare replayed or archived forecasts with actual revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum, finite_or_null
from tillcast.operators.dedupe import get_latest_rows


def get_latest_runs(issued_runs: DataFrame) -> DataFrame:
    """Return the latest run per market and as-of date, with non-finite predictions set to null."""
    latest = get_latest_rows(
        issued_runs, ["market_id", "as_of"], ["issued_at", "run_id"]
    )
    return latest.withColumn("predictions", F.transform("predictions", finite_or_null))


def join_actuals(runs: DataFrame) -> DataFrame:
    """Return one row per prediction that matches an `upcoming` day, with its `actual` revenue."""
    exploded = runs.withColumn("day", F.explode("upcoming"))
    days_ahead = F.datediff("day.report_date", "as_of")
    step_cols = {
        "step": days_ahead + 1,
        "forecast_date": F.col("day.report_date"),
        "prediction": F.get("predictions", days_ahead),
        "actual": F.col("day.revenue"),
    }
    return exploded.withColumns(step_cols).filter("prediction IS NOT NULL").drop("day")


def mean_absolute_error(predictions: Column | str) -> Column:
    """Return a run's MAE over its `upcoming` days, or null if none has a prediction."""

    def absolute_error(day: Column) -> Column:
        prediction = F.get(predictions, F.datediff(day.report_date, "as_of"))
        return F.abs(prediction - day.revenue.cast("double"))

    errors = F.array_compact(F.transform("upcoming", absolute_error))
    return F.try_divide(array_sum(errors), F.size(errors))
