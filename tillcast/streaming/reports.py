"""The full daily report, updated incrementally from the fact and correction feeds."""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, money_sum
from tillcast.operators import reports
from tillcast.operators.forecasters import TreeForecaster
from tillcast.operators.runs import filter_accepted, create_runs, rejections, with_plan
from tillcast.plans.reports import DAILY_TEMPLATE
from tillcast.rules import MARKET_KEY, OK, REPORT_HORIZON, REPORTING_DAY
from tillcast.sources.arrivals import compute_files_fingerprint
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.ledgers import CorrectedDailyTotals
from tillcast.sources.model_store import resolve_model_tables
from tillcast.sources.publications import IncrementalPublisher
from tillcast.sources.settings import Template, load_templates, total_forecaster
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder, staged
from tillcast.streaming.feeds import process_change_feeds

METRICS_SCHEMA = (
    f"market_id bigint, n_facts bigint, history_revenue {MONEY_TYPE}, today double, tomorrow double,"
    f" week double, base_date date, base_revenue {MONEY_TYPE}, change_pct double"
)
CHART_SCHEMA = (
    "market_id bigint, kind string, chart_date date, amount double, as_of date"
)

# Schema and key columns (in addition to the market key) of each published table.
TABLE_SPECS = {
    "figures": (METRICS_SCHEMA, []),
    "charts": (CHART_SCHEMA, ["kind", "chart_date"]),
    "outbox": (reports.OUTBOX_SCHEMA, ["recipient_id"]),
    "rejections": ("market_id bigint, as_of date, reason string", []),
}


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = REPORTING_DAY,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Maintain a day's metrics, charts, outbox and rejections from facts and corrections.

    Each batch updates the affected daily totals and rebuilds the report for only their markets. A
    market's report is deleted if the market is now rejected or has no facts left. The four tables
    are published atomically as one version of `live_report`. If `as_of`, the trees, the template or
    the recipients have changed since the last version, all reports are rebuilt from the stored
    daily totals.

    Returns every market that has facts, with its metrics (null if rejected) and `messages` count.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    model_tables = resolve_model_tables(tables, model_dir, model_version)
    forecaster = total_forecaster(model_tables)
    template = load_templates(tables)[DAILY_TEMPLATE]
    daily_totals = CorrectedDailyTotals(
        spark, f"{output_folder}/live_report", tables.size("offer_revenue")
    )
    publisher = live_report(spark, output_folder, tables.size("recipients"))
    files_fingerprint = compute_files_fingerprint(
        spark, model_tables.path("tree_nodes"), tables.path("recipients")
    )
    config_hash = sha256(
        repr((as_of, template, forecaster.lag_offset, files_fingerprint)).encode()
    ).hexdigest()

    def publish_report(markets_df: DataFrame | None) -> None:
        with staged(
            spark,
            _build_forecast_runs(daily_totals.read(markets_df), forecaster, as_of),
        ) as runs_df:
            publisher.publish(
                _build_report_tables(runs_df, tables.read("recipients"), template),
                markets_df,
                config_hash,
            )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        daily_totals.apply(changes_df, batch_id)
        if publisher.is_empty() or not publisher.is_based_on(config_hash):
            publish_report(None)
            return
        market_ids_df = changes_df.selectExpr(
            "explode(array(before.market_id, after.market_id)) AS market_id"
        )
        with staged(spark, market_ids_df.dropna().distinct()) as changed_markets_df:
            publish_report(changed_markets_df)

    process_change_feeds(
        tables, f"{output_folder}/live_report", process_batch, files_per_batch
    )
    if not publisher.is_based_on(config_hash):
        publish_report(None)
    report_tables = publisher.read()
    message_counts_df = (
        report_tables["outbox"].groupBy(*MARKET_KEY).agg(F.count("*").alias("messages"))
    )
    return (
        report_tables["figures"]
        .join(message_counts_df, "market_id", "left")
        .fillna(0, "messages")
    )


def live_report(
    spark: SparkSession, output_dir: str, n_bytes: int = 0
) -> IncrementalPublisher:
    """Return the publisher for the tables that `stream_daily_report` writes under `output_dir`."""
    folder = f"{output_dir}/live_report"
    bucket_spec = BucketSpec(*MARKET_KEY, n_bytes)
    tables = {
        name: KeyedTable(
            spark,
            f"{folder}/{name}",
            schema,
            [*MARKET_KEY, *keys],
            division=bucket_spec,
        )
        for name, (schema, keys) in TABLE_SPECS.items()
    }
    return IncrementalPublisher(spark, f"{folder}/editions", *MARKET_KEY, **tables)


def _build_forecast_runs(
    daily_df: DataFrame, forecaster: TreeForecaster, as_of: date
) -> DataFrame:
    """Validate and forecast one run per market, including its `n_facts` and `history_revenue`."""
    day_struct = F.when(
        F.isnotnull("report_date"), F.struct("report_date", "revenue", "flag")
    )
    series_df = daily_df.groupBy(*MARKET_KEY).agg(
        F.sort_array(F.collect_list(day_struct)).alias("days"),
        F.sum("n_rows").alias("n_facts"),
        money_sum(where=F.col("report_date") < as_of).alias("history_revenue"),
    )
    runs_df = forecaster.judge(with_plan(create_runs(series_df, as_of), REPORT_HORIZON))
    return forecaster.forecast(runs_df).drop("days")


def _build_report_tables(
    runs_df: DataFrame, recipients_df: DataFrame, template: Template
) -> dict[str, DataFrame]:
    metrics_df = reports.add_headline_metrics(runs_df)
    masked_metrics = {
        name: F.when(F.col("status") == OK, F.col(name))
        for name in reports.NUMERIC_COLUMNS
    }
    recipient_metrics_df = reports.join_recipients(
        filter_accepted(metrics_df), recipients_df
    )
    return {
        "figures": metrics_df.withColumns(masked_metrics),
        "charts": reports.build_chart_points(filter_accepted(runs_df)),
        "outbox": reports.compose_messages(
            recipient_metrics_df, template.sender, template.body
        ),
        "rejections": rejections(runs_df),
    }
