"""Original and corrected forecasts, updated incrementally from the fact and correction feeds."""

from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.ledger import get_changed_markets
from tillcast.operators.rollup import pack_days
from tillcast.operators.runs import explode_forecasts_by_step
from tillcast.rules import MARKET_KEY, REPORTING_DAY
from tillcast.sources.arrivals import compute_files_fingerprint
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.ledgers import CorrectedDailyTotals, OriginalDailyTotals
from tillcast.sources.model_store import resolve_model_tables
from tillcast.sources.publications import IncrementalPublisher
from tillcast.sources.settings import total_forecaster
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder, run_concurrently, staged
from tillcast.streaming.feeds import process_change_feeds

PREDICTION_COLUMNS = ("old_prediction", "new_prediction")
FORECAST_SCHEMA = (
    "market_id bigint, old_prediction array<double>, new_prediction array<double>"
)

# Approximate size ratio of a market's facts to its two forecasts, used to size the table.
FACTS_PER_FORECAST = 100


def stream_reforecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = REPORTING_DAY,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Maintain each market's original and corrected forecasts, and return the steps that differ.

    The output matches `reforecast_after_corrections`, which scans all facts on every run. This job
    costs more on its first run but never rereads a fact file: each batch updates the affected
    original and corrected daily totals and reforecasts only their markets. A market is deleted from
    the table if both of its forecasts are rejected. If `as_of` or the trees have changed since the
    last run, all markets are reforecast from the stored daily totals.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/reforecasts"
    model_tables = resolve_model_tables(tables, model_dir, model_version)
    n_bytes = tables.size("offer_revenue")
    forecaster = total_forecaster(model_tables)
    original_store = OriginalDailyTotals(spark, f"{folder}/original_days", n_bytes)
    stores = original_store, CorrectedDailyTotals(spark, f"{folder}/corrected", n_bytes)
    bucket_spec = BucketSpec(*MARKET_KEY, n_bytes // FACTS_PER_FORECAST)
    table = KeyedTable(
        spark, f"{folder}/forecasts", FORECAST_SCHEMA, MARKET_KEY, division=bucket_spec
    )
    publisher = IncrementalPublisher(
        spark, f"{folder}/editions", *MARKET_KEY, forecasts=table
    )
    model_fingerprint = compute_files_fingerprint(
        spark, model_tables.path("tree_nodes")
    )
    config_hash = sha256(
        repr((as_of, forecaster.lag_offset, model_fingerprint)).encode()
    ).hexdigest()

    def publish_forecasts(markets_df: DataFrame | None) -> None:
        series_df = _pair_series(*[store.read(markets_df) for store in stores])
        forecasts_df = forecaster.forecast_each(
            series_df, PREDICTION_COLUMNS, as_of
        ).dropna(how="all", subset=PREDICTION_COLUMNS)
        with staged(spark, forecasts_df) as staged_df:
            publisher.publish({"forecasts": staged_df}, markets_df, config_hash)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark, *[partial(store.apply, changes_df, batch_id) for store in stores]
        )
        with staged(spark, get_changed_markets(changes_df)) as changed_markets_df:
            publish_forecasts(
                changed_markets_df if publisher.is_based_on(config_hash) else None
            )

    process_change_feeds(tables, folder, process_batch, files_per_batch)
    if not publisher.is_based_on(config_hash):
        publish_forecasts(None)
    predictions_differ = "NOT old_prediction <=> new_prediction"
    changed_df = (
        publisher.read()["forecasts"]
        .filter(predictions_differ)
        .withColumn("as_of", F.lit(as_of))
    )
    steps_df = explode_forecasts_by_step(changed_df, PREDICTION_COLUMNS).filter(
        predictions_differ
    )
    return steps_df.select("market_id", "step", "forecast_date", *PREDICTION_COLUMNS)


def _pair_series(original_df: DataFrame, corrected_df: DataFrame) -> DataFrame:
    """Join each market's original and corrected series. A missing series becomes an empty array."""
    daily_columns = *MARKET_KEY, "report_date", "revenue", "flag"
    old_df, new_df = (
        pack_days(
            daily_df.select(*daily_columns).dropna(subset="report_date")
        ).withColumnRenamed("days", name)
        for name, daily_df in zip(PREDICTION_COLUMNS, (original_df, corrected_df))
    )
    joined_df = old_df.join(new_df, "market_id", "full")
    return joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in PREDICTION_COLUMNS}
    )
