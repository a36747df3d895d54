"""Track how late-arriving rows and corrections revise the daily rollups and the forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.history import (
    build_day_history,
    is_unexpired_on,
    build_row_versions,
    is_valid_on,
)
from tillcast.operators.rollup import pack_subsets
from tillcast.operators.runs import explode_forecasts_by_step
from tillcast.rules import MARKET_KEY, REPORT_HORIZON, REPORTING_DAY
from tillcast.sources.model_store import resolve_model_tables
from tillcast.sources.settings import total_forecaster
from tillcast.sources.tables import Tables


def corrected_day_history(
    spark: SparkSession, data_dir: str, known_on: date | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each market day from both loads and corrections.

    A version is valid at the end of each UTC date from `valid_from` up to `valid_to`. Unlike in
    `incremental_daily_rollup`, source rows are deduplicated and can be removed: a day's flag can
    fall back to a later row's, and a day can disappear and reappear. With `known_on`, returns a
    point-in-time snapshot of the daily table as of the end of that date.
    """
    tables = Tables(spark, data_dir)
    versions = build_day_history(
        build_row_versions(tables.facts(), tables.read("revenue_corrections"))
    )
    return versions.filter(is_valid_on(known_on)) if known_on else versions


def forecast_revision_causes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Attribute the change in a forecast since `as_of` to late-arriving rows and corrections.

    `first_prediction` uses the history loaded and the corrections issued by the end of `as_of` in
    UTC. Planned days are included regardless of load time. `loaded_prediction` adds late-arriving
    rows, and `final_prediction` also applies later corrections. Each is null where the market is
    rejected, as is any effect derived from it. The tree model is not additive, so
    `correction_effect` is measured on top of `late_row_effect`. All three share one rollup.
    """
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(
        resolve_model_tables(tables, model_dir, model_version)
    )
    row_versions = build_row_versions(
        tables.facts(), tables.read("revenue_corrections")
    )
    is_uncorrected = F.col("is_original") & is_unexpired_on(as_of)
    filters = {
        "first_prediction": is_valid_on(as_of)
        | (is_uncorrected & (F.col("report_date") >= as_of)),
        "loaded_prediction": is_valid_on(as_of) | is_uncorrected,
        "final_prediction": F.isnull("valid_to"),
    }
    series = pack_subsets(row_versions, MARKET_KEY, filters)
    names = list(filters)
    runs = forecaster.forecast_each(series, names, as_of, horizon).withColumn(
        "as_of", F.lit(as_of)
    )
    return explode_forecasts_by_step(runs, names).selectExpr(
        "market_id",
        "step",
        "forecast_date",
        *names,
        "loaded_prediction - first_prediction AS late_row_effect",
        "final_prediction - loaded_prediction AS correction_effect",
    )
