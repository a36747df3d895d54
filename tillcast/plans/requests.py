"""Batch validation and serving of forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.requests import (
    predict_for_requests,
    validate_request_runs,
    apply_request_defaults,
)
from tillcast.operators.rollup import pack_series
from tillcast.operators.runs import explode_steps
from tillcast.operators.segments import SegmentMap
from tillcast.operators.skew import prefilter_by_keys
from tillcast.rules import MARKET_KEY, OK, SEGMENTED, TOTAL
from tillcast.sources.model_store import chosen_forecaster
from tillcast.sources.settings import load_segments
from tillcast.sources.sinks import replace_table
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    run_concurrently,
)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the forecasters' rules, and report the first failed check.

    In order: `bad_request`, `bad_horizon`, `plan_length`, `null_plan_flag`, `few_rows`,
    `short_history` and `null_history_flag`; otherwise `ok`.
    """
    tables = Tables(spark, data_dir)
    requests = load_validated_requests(
        tables, tables.facts().drop("revenue"), load_segments(tables)
    )
    return requests.select("request_id", "market_id", "history_rows", "status")


def serve_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Forecast each valid request using its own market, forecaster, date, horizon and plan.

    Models come from the input folder, or from a version in the model store at `model_dir`.
    Overwrites `request_answers` and `refused_requests`, and returns `request_answers`.
    """
    tables = Tables(spark, data_dir)
    total, segmented = (
        chosen_forecaster(tables, name, model_dir, model_version)
        for name in (TOTAL, SEGMENTED)
    )
    requests = load_validated_requests(
        tables, tables.facts(), segmented.segments, deal=True
    )
    results = requests.withColumn(
        "predictions", predict_for_requests([total, segmented])
    )
    return write_answers(results, resolve_output_folder(spark, output_dir))


def load_validated_requests(
    tables: Tables,
    facts: DataFrame,
    segments: SegmentMap,
    *extra_columns: str,
    deal: bool = False,
) -> DataFrame:
    """Deduplicate and validate requests, keeping `extra_columns`. Rolls up only requested markets."""
    requests = checkpoint_reliably(
        apply_request_defaults(
            tables.read("forecast_requests"), *extra_columns
        ).distinct()
    )
    series = pack_series(
        prefilter_by_keys(facts, requests, MARKET_KEY), segments=segments
    )
    return validate_request_runs(requests, series, deal)


def write_answers(results: DataFrame, folder: str, *extra_columns: str) -> DataFrame:
    """Overwrite `request_answers` and `refused_requests`; return the former with `extra_columns`."""
    metadata_columns = ["market_id", "forecaster", *extra_columns]
    results = checkpoint_reliably(
        results.select(
            "request_id", *metadata_columns, "as_of", "status", "predictions"
        )
    )
    forecasts = explode_steps(results).select(
        "request_id", "step", *metadata_columns, "forecast_date", "prediction"
    )
    rejected = results.filter(F.col("status") != OK).drop("predictions")
    saved_forecasts, _ = run_concurrently(
        results.sparkSession,
        lambda: replace_table(forecasts, f"{folder}/request_answers"),
        lambda: replace_table(rejected, f"{folder}/refused_requests"),
    )
    return saved_forecasts
