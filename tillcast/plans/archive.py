"""Publish forecasts to the archive and evaluate archived forecasts against actual revenue.

Runs are deduplicated by market and date, keeping the most recently issued. That run's null and
non-finite predictions are ignored.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import build_error_metrics, money_sum
from tillcast.functions.days import count_days_before, days_between
from tillcast.operators.accuracy import join_actuals, get_latest_runs
from tillcast.operators.dedupe import get_latest_rows
from tillcast.operators.quantiles import estimate_quantiles
from tillcast.operators.rollup import pack_revenue
from tillcast.operators.runs import filter_accepted, explode_steps
from tillcast.rules import REPORTING_DAY, TOTAL, WEEK
from tillcast.sources.settings import total_forecaster
from tillcast.sources.sinks import DayPartitionedTable
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder

RUN_KEY = ("market_id", "as_of")
PRECEDENCE_COLUMNS = ("is_published", "issued_at", "run_id")
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def publish_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Upsert the `as_of` tree forecasts into `forecast_archive` and return all its predictions.

    A published run fully replaces its market's previous run and is never overwritten by an issued
    run. Besides `as_of`, only partitions with a newer run in `issued_forecasts` are rewritten.
    """
    tables = Tables(spark, data_dir)
    archive = DayPartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/forecast_archive"
    )
    issued = tables.read("issued_forecasts").withColumn("is_published", F.lit(False))
    stored = issued.limit(0)
    if archive.days():
        stored = archive.read(issued.schema)
        needs_update = F.col("as_of").isin(
            as_of, *_find_dates_to_update(issued, stored)
        )
        issued = issued.filter(needs_update)
        stored = stored.filter(needs_update)

    forecaster = total_forecaster(tables)
    new_runs = forecaster.forecast(
        filter_accepted(forecaster.prepare(tables.facts(), as_of))
    ).selectExpr(
        *RUN_KEY,
        f"'{TOTAL}' AS model_name",
        "predictions",
        "true AS is_published",
        "true AS is_fresh",
    )
    candidates = (
        get_latest_runs(issued)
        .unionByName(stored)
        .unionByName(new_runs, allowMissingColumns=True)
    )
    merged = get_latest_rows(
        candidates, RUN_KEY, ["is_fresh", *PRECEDENCE_COLUMNS]
    ).drop("is_fresh")
    return explode_steps(archive.replace(merged.hint("rebalance", "as_of"))).select(
        "market_id", "as_of", "step", "forecast_date", "model_name", "prediction"
    )


def issued_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for archived forecasts by market and model.

    `error_ratio` is relative to a seasonal naive baseline that repeats the week before each issue
    date. A value below 1 means the model outperformed the baseline.
    """
    last_week = days_between(F.col("days"), F.date_sub("as_of", WEEK), F.col("as_of"))
    by_weekday = F.transform(
        last_week,
        lambda day: F.struct(F.weekday(day.report_date), day.revenue.cast("double")),
    )
    runs = _load_runs_with_days(spark, data_dir).withColumn(
        "repeated", F.map_from_entries(by_weekday)
    )
    naive_prediction = F.try_element_at("repeated", F.weekday("forecast_date"))
    error_ratio = F.try_divide(
        F.expr(
            "sum(abs(prediction - double(actual))) FILTER (WHERE naive IS NOT NULL)"
        ),
        F.expr("sum(abs(naive - double(actual)))"),
    )
    return (
        join_actuals(runs)
        .withColumn("naive", naive_prediction)
        .groupBy("market_id", "model_name")
        .agg(
            *build_error_metrics("pairs", "bias", "mae"),
            error_ratio.alias("error_ratio"),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 relative error of archived forecasts by model and step."""
    pairs = join_actuals(_load_runs_with_days(spark, data_dir)).filter("actual != 0")
    errors = pairs.selectExpr(
        "model_name",
        "step",
        "abs(prediction - double(actual)) / abs(double(actual)) AS error",
    )
    return estimate_quantiles(
        errors, ["model_name", "step"], "error", ERROR_QUANTILES, count="pairs"
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction changes between consecutive runs for each market and forecast date."""
    # Repartition by market before exploding to avoid shuffling one row per step.
    runs = get_latest_runs(
        Tables(spark, data_dir).read("issued_forecasts")
    ).repartition("market_id")
    window = Window.partitionBy("market_id", "forecast_date").orderBy("as_of")
    revision = F.col("prediction") - F.lag("prediction").over(window)
    return (
        explode_steps(runs)
        .withColumn("revision", revision)
        .groupBy("market_id", "forecast_date")
        .agg(
            F.count("*").alias("issues"),
            F.min_by("prediction", "as_of").alias("first_prediction"),
            F.max_by("prediction", "as_of").alias("last_prediction"),
            F.max("as_of").alias("last_as_of"),
            # Break ties by the earlier run, which has the higher step for a given forecast date.
            F.max_by("revision", F.struct(F.abs("revision"), "step")).alias(
                "largest_revision"
            ),
        )
    )


def revenue_shortfall_episodes(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Find consecutive dates with a market's revenue below `threshold` times its last forecast."""
    shortfall_dates = (
        join_actuals(_load_runs_with_days(spark, data_dir))
        .groupBy("market_id", "forecast_date", "actual")
        .agg(F.max_by("prediction", "as_of").alias("expected"))
        .filter(
            (F.col("expected") > 0) & (F.col("actual") < threshold * F.col("expected"))
        )
    )
    # Gaps and islands: date minus row number is constant within an episode, so it serves as its ID.
    row_num = F.row_number().over(
        Window.partitionBy("market_id").orderBy("forecast_date")
    )
    episodes = (
        shortfall_dates.withColumn("episode", F.unix_date("forecast_date") - row_num)
        .groupBy("market_id", "episode")
        .agg(
            F.min("forecast_date").alias("start_date"),
            F.max("forecast_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            money_sum("actual").alias("actual"),
            F.sum("expected").alias("expected"),
        )
    )
    return episodes.drop("episode").selectExpr(
        "*", "expected - double(actual) AS shortfall"
    )


def _find_dates_to_update(issued: DataFrame, stored: DataFrame) -> list[date]:
    """Return the dates with a new or superseding issued run, without reading any predictions."""
    precedence = F.struct(*PRECEDENCE_COLUMNS)
    incoming = issued.groupBy(*RUN_KEY).agg(F.max(precedence).alias("offered"))
    joined = incoming.join(
        stored.select(*RUN_KEY, precedence.alias("held")), list(RUN_KEY), "left"
    )
    dates = joined.filter("held IS NULL OR offered > held").select("as_of").distinct()
    return [row.as_of for row in dates.collect()]


def _load_runs_with_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest runs with their market's `days` and the `upcoming` days in their horizon."""
    tables = Tables(spark, data_dir)
    runs = get_latest_runs(tables.read("issued_forecasts"))
    start_index = count_days_before(F.col("days"), F.col("as_of")) + 1
    upcoming = F.slice("days", start_index, F.greatest(F.size("predictions"), F.lit(0)))
    return (
        pack_revenue(tables.facts())
        .join(runs, "market_id")
        .withColumn("upcoming", upcoming)
    )
