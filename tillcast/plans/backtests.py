"""Backtests for evaluating, selecting and calibrating forecasters.

All of a market's backtest runs are sliced from its single series row, and each run includes the
actuals it is evaluated against. Extra dates add scoring, but no scan, join or shuffle of the facts.
"""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import build_error_metrics
from tillcast.functions.dates import is_wednesday
from tillcast.functions.days import days_between
from tillcast.operators.accuracy import mean_absolute_error, join_actuals
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.runs import (
    filter_accepted,
    explode_steps,
    create_runs,
    create_runs_from_series_dates,
    with_plan,
)
from tillcast.rules import OK, REPORT_HORIZON, REPORTING_DAY, SEGMENTED, TOTAL
from tillcast.sources.settings import segmented_forecaster, total_forecaster
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import checkpoint_reliably

INTERVAL_QUANTILES = {"low_ratio": Fraction(1, 20), "high_ratio": Fraction(19, 20)}


def backtest_total(
    spark: SparkSession, data_dir: str, horizon: int = REPORT_HORIZON
) -> DataFrame:
    """Backtest the tree forecast from every Wednesday and report its error by date and step."""
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    runs = with_plan(
        create_runs_from_series_dates(forecaster.pack(tables.facts()), is_wednesday),
        horizon,
    )
    pairs = join_actuals(forecaster.forecast(filter_accepted(forecaster.judge(runs))))
    metrics = build_error_metrics("pairs", "bias", "mae", "rmse", "wape")
    return pairs.groupBy("as_of", "step").agg(*metrics)


def backtest_segments(
    spark: SparkSession, data_dir: str, horizon: int = REPORT_HORIZON
) -> DataFrame:
    """Backtest the segmented forecast from the first of each month to compare the networks."""
    tables = Tables(spark, data_dir)
    forecaster = segmented_forecaster(tables)
    runs = create_runs_from_series_dates(
        forecaster.pack(tables.facts()), lambda day: F.dayofmonth(day) == 1
    )
    runs = filter_accepted(forecaster.judge(with_plan(runs, horizon)))
    date_range = F.col("as_of"), F.date_add("as_of", horizon)
    runs = runs.select(
        "market_id",
        "as_of",
        F.transform("segment_days", lambda days: days_between(days, *date_range)).alias(
            "actuals"
        ),
        forecaster.segment_outputs(F.col("plan")).alias("outputs"),
    )
    segment_runs = runs.select(
        "*", F.posexplode_outer("actuals").alias("at", "upcoming")
    ).select(
        "*",
        forecaster.segments.name_at("at").alias("segment"),
        F.expr("transform(outputs, by_segment -> by_segment[at]) AS predictions"),
    )
    n_pairs, *metrics = build_error_metrics("pairs", "bias", "mae", "wape")
    # Count each market at its first prediction/actual pair to avoid a distinct-count shuffle.
    n_markets = F.expr("count_if(forecast_date = upcoming[0].report_date) AS n_markets")
    by_segment = join_actuals(segment_runs).groupBy("as_of", "segment")
    return by_segment.agg(n_pairs, n_markets, *metrics)


def best_forecaster_per_market(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Forecast each market using the forecaster with the lower MAE over the last `horizon` days.

    The tree forecaster is used unless the segmented one has a strictly lower MAE or is the only one
    to accept the market. Only the selected forecaster is run for `as_of`.
    """
    tables = Tables(spark, data_dir)
    total = total_forecaster(tables)
    segmented = segmented_forecaster(tables)
    series = segmented.pack(tables.facts())

    backtests = with_plan(
        create_runs(series, as_of - timedelta(horizon)), horizon
    ).withColumns(
        {
            "total_trial": total.predictions(total.accepted_plan()),
            "segmented_trial": segmented.predictions(segmented.accepted_plan()),
        }
    )
    evaluated = backtests.select(
        *series.columns,
        mean_absolute_error("total_trial").alias("total_mae"),
        mean_absolute_error("segmented_trial").alias("segmented_mae"),
    )

    prefer_segmented = (total.status() != OK) | (
        F.col("segmented_mae") < F.col("total_mae")
    )
    selected = F.when(
        (segmented.status() == OK) & prefer_segmented, SEGMENTED
    ).otherwise(TOTAL)
    runs = with_plan(create_runs(evaluated, as_of), horizon).withColumn(
        "forecaster", selected
    )
    is_total = F.col("forecaster") == TOTAL
    predictions = F.coalesce(
        total.predictions(F.when(is_total, total.accepted_plan())),
        segmented.predictions(F.when(~is_total, F.col("plan"))),
    )
    return explode_steps(runs, predictions).select(
        "market_id",
        "step",
        "forecaster",
        "total_mae",
        "segmented_mae",
        "forecast_date",
        "prediction",
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Compute 90% prediction intervals for each market's tree forecast from backtest errors.

    Each step's interval spans the exact 5% to 95% quantiles of the actual-to-predicted revenue
    ratio, pooled over all markets and all Wednesdays whose horizon ended before `as_of`.
    """
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    series = checkpoint_reliably(forecaster.pack(tables.facts()))

    def forecast(runs: DataFrame) -> DataFrame:
        return forecaster.forecast(
            filter_accepted(forecaster.judge(with_plan(runs, horizon)))
        )

    cutoff = as_of - timedelta(horizon)
    backtests = create_runs_from_series_dates(
        series, lambda day: is_wednesday(day) & (day <= cutoff)
    )
    backtests = forecast(backtests).select(
        "market_id", "as_of", "upcoming", "predictions"
    )
    ratios = (
        join_actuals(checkpoint_reliably(backtests))
        .filter("prediction > 0")
        .selectExpr(
            "market_id", "as_of", "step", "double(actual) / prediction AS ratio"
        )
    )
    # One row per step, so this is small enough to broadcast.
    quantiles = F.broadcast(
        exact_quantiles(ratios, ["step"], "ratio", INTERVAL_QUANTILES, count="n_ratios")
    )

    bounds = [F.col("prediction") * F.col(ratio) for ratio in INTERVAL_QUANTILES]
    return (
        explode_steps(forecast(create_runs(series, as_of)))
        .join(quantiles, "step", "left")
        .select(
            "market_id",
            "step",
            "forecast_date",
            "prediction",
            F.coalesce("n_ratios", F.lit(0)).alias("n_ratios"),
            F.least(*bounds).alias("lower_bound"),
            F.greatest(*bounds).alias("upper_bound"),
        )
    )
