"""Compare forecasts replayed on current data with point-in-time forecasts for the same date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import with_pushdown_barrier, last_n
from tillcast.functions.days import days_before
from tillcast.operators.forecasters import TreeForecaster
from tillcast.operators.runs import (
    context_rejection_reason,
    plan_rejection_reason,
    explode_forecasts_by_step,
)
from tillcast.rules import CONTEXT_DAYS

# Keep one extra day: a tail taken at the end of the as-of date may include that date itself.
TAIL_DEPTH = CONTEXT_DAYS + 1

# Maps each forecast variant to the column that holds its input days.
CONTEXT_COLUMNS = {"known": "tail", "hindsight": "context"}


def prepare_replays(runs: DataFrame) -> DataFrame:
    """Select runs with a valid plan, with their context and actual revenue by date (`earned`)."""
    actuals = F.map_from_arrays("upcoming.report_date", "upcoming.revenue").alias(
        "earned"
    )
    return runs.filter(plan_rejection_reason().isNull()).select(
        "market_id", "as_of", "plan", "context", actuals
    )


def predict_known_and_hindsight(
    replays: DataFrame, tails: DataFrame, forecaster: TreeForecaster
) -> DataFrame:
    """Return the `known` and `hindsight` predictions and the `actual` per replay and step.

    `known` uses the point-in-time tail from the end of the as-of date, because the previous day's
    rows only arrive during that date. `hindsight` uses current data. Both use the same plan. A
    variant is null if its context has too few days or a missing flag.
    """
    tails = tails.selectExpr("market_id", "date_sub(known_on, 1) AS as_of", "days")
    joined = replays.join(tails, ["market_id", "as_of"], "left")
    prior_days = days_before(F.coalesce("days", F.array()), F.col("as_of"))
    joined = joined.select(
        "*", with_pushdown_barrier(tail=last_n(prior_days, CONTEXT_DAYS))
    )
    prediction_cols = {
        variant: forecaster.predictions(
            F.when(
                context_rejection_reason(f"array({context_col})").isNull(),
                F.col("plan"),
            ),
            context_col,
        )
        for variant, context_col in CONTEXT_COLUMNS.items()
    }
    forecasts = joined.select(
        "market_id", "as_of", "earned", with_pushdown_barrier(**prediction_cols)
    )
    actual = F.try_element_at("earned", "forecast_date").cast("double")
    return (
        explode_forecasts_by_step(forecasts, list(prediction_cols))
        .withColumn("actual", actual)
        .drop("earned")
    )


def aggregate_errors_by_step(steps: DataFrame) -> DataFrame:
    """Compute each variant's count and MAE per as-of date and step, and count their differences.

    Both MAEs use the same rows, counted in `pairs`: those with both predictions and an actual.
    """
    is_pair = F.expr(
        "known IS NOT NULL AND hindsight IS NOT NULL AND actual IS NOT NULL"
    )
    errors = {
        variant: F.when(is_pair, F.abs(F.col(variant) - F.col("actual")))
        for variant in CONTEXT_COLUMNS
    }
    return steps.groupBy("as_of", "step").agg(
        *[F.count(variant).alias(f"n_{variant}") for variant in CONTEXT_COLUMNS],
        F.expr("count_if(known != hindsight) AS n_moved"),
        F.count_if(is_pair).alias("pairs"),
        *[F.avg(error).alias(f"{variant}_mae") for variant, error in errors.items()],
    )
