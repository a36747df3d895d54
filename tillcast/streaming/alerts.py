"""Streaming alerts for days whose actual revenue deviates from the week-ahead forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, money_sum
from tillcast.functions.arrays import finite_or_null
from tillcast.functions.dates import forecast_date
from tillcast.operators.runs import element_at_step
from tillcast.rules import WEEK
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder
from tillcast.streaming.runner import drain, create_batch_writer

ALERT_SCHEMA = (
    "market_id bigint, as_of date, step int, forecast_date date, prediction double,"
    f" actual {MONEY_TYPE}, direction string"
)


def stream_deviation_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    tolerance: float = 0.25,
) -> DataFrame:
    """Maintain `deviation_alerts`: step 1 to 7 predictions with a relative error above `tolerance`.

    The fact and forecast streams feed one aggregate per market and date, so either may arrive first
    and no stream-stream join has to buffer rows. An alert is deleted if late facts or a later
    forecast run invalidate it.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/deviation_alerts"
    alerts = KeyedTable(
        spark, f"{folder}/table", ALERT_SCHEMA, ["market_id", "as_of", "step"]
    )
    prediction = F.col("prediction")
    exceeds_tolerance = (prediction > 0) & (
        F.abs(F.col("actual") - prediction) > tolerance * prediction
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts.commit(
            _explode_comparisons(batch_df),
            batch_id,
            removed=~exceeds_tolerance.eqNullSafe(True),
        )

    daily_df = _aggregate_predictions_and_actuals(
        tables.stream("issued_forecasts", files_per_batch),
        tables.stream("offer_revenue", files_per_batch),
    )
    drain(spark, create_batch_writer(daily_df, f"{folder}/checkpoint", update_alerts))
    return alerts.read()


def _aggregate_predictions_and_actuals(
    forecasts_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Aggregate the running `actual` and the latest predictions (`claims`) per market and date.

    Each run emits steps 1 to 7, with a null where it has no usable prediction, so that it fully
    supersedes an earlier run.
    """
    steps_df = forecasts_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(WEEK)))
    )
    prediction = finite_or_null(element_at_step("predictions")).alias("prediction")
    predictions_df = steps_df.select(
        "market_id",
        forecast_date(F.col("step")).alias("report_date"),
        "step",
        F.struct("issued_at", "run_id", prediction).alias("claim"),
    )
    actuals_df = facts_df.filter("report_date IS NOT NULL").select(
        "market_id", "report_date", "revenue"
    )
    latest_per_step = [
        F.expr(f"max(claim) FILTER (WHERE step = {step})")
        for step in range(1, WEEK + 1)
    ]
    return (
        predictions_df.unionByName(actuals_df, allowMissingColumns=True)
        .groupBy("market_id", "report_date")
        .agg(
            F.when(F.bool_or(F.isnull("step")), money_sum()).alias("actual"),
            F.array(*latest_per_step).alias("claims"),
        )
    )


def _explode_comparisons(daily_df: DataFrame) -> DataFrame:
    """Return one row per prediction for each date that has an actual."""
    exploded_df = daily_df.filter("actual IS NOT NULL").select(
        "*", F.posexplode("claims")
    )
    return exploded_df.filter("col IS NOT NULL").selectExpr(
        "market_id",
        "date_sub(report_date, pos) AS as_of",
        "pos + 1 AS step",
        "report_date AS forecast_date",
        "col.prediction",
        "actual",
        "IF(actual < col.prediction, 'below', 'above') AS direction",
    )
