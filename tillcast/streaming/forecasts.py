"""Streaming forecasts triggered by incoming facts and requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE
from tillcast.functions.arrays import array_sum, last_n, last_element
from tillcast.operators.dedupe import deduplicate_stream
from tillcast.operators.reports import first_days
from tillcast.operators.requests import (
    predict_for_requests,
    validate_request_runs,
    apply_request_defaults,
)
from tillcast.operators.rollup import pack_days, roll_up_days
from tillcast.operators.skew import prefilter_by_keys
from tillcast.rules import CONTEXT_DAYS, MARKET_KEY, OK, SEGMENTED, TOTAL
from tillcast.sources import files
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.model_store import chosen_forecaster
from tillcast.sources.settings import total_forecaster
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder, get_shared_folder, staged
from tillcast.streaming.runner import drain, create_batch_writer

NEXT_DAY_SCHEMA = (
    "market_id bigint, last_date date, status string, prediction_on double, prediction_off double,"
    f" context array<struct<report_date: date, revenue: {MONEY_TYPE}, flag: boolean>>"
)
REPLY_SCHEMA = (
    "request_id bigint, status string, today double, tomorrow double, week double,"
    " horizon_total double"
)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh `next_day_predictions`, with the flag on and off, for markets with new rows.

    Each market's row also stores its latest 31 days. Days are updated but never deleted, so a
    refresh only needs to read that context and the days changed by the batch.
    """
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    folder = f"{resolve_output_folder(spark, output_dir)}/next_day_predictions"
    table = KeyedTable(spark, f"{folder}/table", NEXT_DAY_SCHEMA, MARKET_KEY)
    status = F.coalesce(forecaster.history_fault(), F.lit(OK))
    forecast_columns = {
        "last_date": last_element("context").report_date,
        "status": status,
        **{
            name: F.get(forecaster.predictions(F.when(status == OK, F.lit([flag]))), 0)
            for name, flag in {"prediction_on": True, "prediction_off": False}.items()
        },
    }

    def refresh_predictions(changed_days_df: DataFrame, batch_id: int) -> None:
        contexts_df = _update_contexts(table.read(before=batch_id), changed_days_df)
        table.commit(contexts_df.withColumns(forecast_columns), batch_id)

    daily_df = roll_up_days(tables.stream("offer_revenue", files_per_batch))
    drain(
        spark,
        create_batch_writer(daily_df, f"{folder}/checkpoint", refresh_predictions),
    )
    return table.read().drop("context")


def stream_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Serve or reject each incoming request exactly once, writing the reply to `request_replies`.

    Facts are aggregated once per call and bucketed by market. Each batch reads only the buckets
    of the requested markets and shuffles only their series.
    """
    tables = Tables(spark, data_dir)
    total_model, segmented_model = (
        chosen_forecaster(tables, name, model_dir, model_version)
        for name in (TOTAL, SEGMENTED)
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/request_replies"
    replies_table = KeyedTable(spark, f"{folder}/table", REPLY_SCHEMA, ["request_id"])
    metric_columns = {**first_days(), "horizon_total": array_sum("predictions")}
    series_df = segmented_model.pack(tables.facts())
    bucket_spec = BucketSpec("market_id", tables.size("offer_revenue"))

    def serve_requests(
        series_table: KeyedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        if series_table.last_commit() is None:
            series_table.commit(series_df)
        with staged(spark, batch_df) as staged_df:
            validated_df = validate_request_runs(
                staged_df,
                prefilter_by_keys(
                    series_table.read(near=staged_df), staged_df, MARKET_KEY
                ),
            )
            predictions_df = validated_df.withColumn(
                "predictions", predict_for_requests([total_model, segmented_model])
            )
            replies_table.commit(predictions_df.withColumns(metric_columns), batch_id)

    requests_df = apply_request_defaults(
        tables.stream("forecast_requests", files_per_batch)
    )
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        series_table = KeyedTable(
            spark, temp_dir, series_df.schema, MARKET_KEY, division=bucket_spec
        )
        deduplicated_df = deduplicate_stream(requests_df, "request_id")
        drain(
            spark,
            create_batch_writer(
                deduplicated_df,
                f"{folder}/checkpoint",
                partial(serve_requests, series_table),
            ),
        )
    return replies_table.read()


def _update_contexts(stored_df: DataFrame, changed_days_df: DataFrame) -> DataFrame:
    """Merge changed days into each affected market's context, keeping the latest 31 days."""
    changed = last_n("days", CONTEXT_DAYS).alias("changed")
    changes_df = pack_days(changed_days_df).select("market_id", changed)
    unchanged = F.expr(
        "filter(coalesce(context, array()),"
        " day -> NOT array_contains(changed.report_date, day.report_date))"
    )
    context = last_n(F.sort_array(F.concat(unchanged, "changed")), CONTEXT_DAYS)
    return changes_df.join(stored_df, "market_id", "left").select(
        "market_id", context.alias("context")
    )
