"""Daily report jobs: headline metrics, chart data and one message per recipient.

Messages are written to an outbox table for a mailer to pick up. Nothing is sent from here. A job's
tables for a day are published atomically and read with `DailyPublisher`. A report can use any
`forecaster` and any version in the model store at `model_dir`; see `chosen_forecaster`.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.days import days_before
from tillcast.operators import reports
from tillcast.operators.accuracy import get_latest_runs
from tillcast.operators.forecasters import Forecaster, pack_series_for_forecasters
from tillcast.operators.reports import NUMERIC_COLUMNS, TEXT_COLUMNS
from tillcast.operators.rollup import pack_revenue
from tillcast.operators.runs import filter_accepted, create_runs, rejections, with_plan
from tillcast.operators.skew import salted_join
from tillcast.rules import (
    COMPANY_KEY,
    CUSTOM,
    REPORT_HORIZON,
    REPORTING_DAY,
    SEGMENTED,
    TOTAL,
    WEEK,
)
from tillcast.sources import files
from tillcast.sources.csv_exports import load_validated_exports, recipients
from tillcast.sources.model_store import chosen_forecaster
from tillcast.sources.publications import DailyPublisher
from tillcast.sources.settings import load_templates, total_forecaster
from tillcast.sources.sinks import DayPartitionedTable
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    run_concurrently,
)

DAILY_TEMPLATE = "daily"
HEADLINE_COLUMNS = ("today", "tomorrow", "week", "change_pct")

# Minimal email validation: exactly one @, a dot in the domain and no whitespace.
EMAIL_PATTERN = r"\A[^@\s]+@[^@\s.]+\.[^@\s]+\z"


def daily_report_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    csv_dir: str | None = None,
    mailing_sheet: str | None = None,
    forecaster: str | Callable | Forecaster = TOTAL,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Run the daily job end to end, from raw CSV exports to one rendered message per recipient.

    Lines come from the CSV files in `csv_dir`, or `revenue_csv_lines` by default. Recipients come
    from the CSV file `mailing_sheet`, or `recipients` by default. A market with a malformed line
    is rejected, because its metrics would be based on incomplete revenue. Publishes the day's
    `outbox`, `charts` and `rejections` in `daily_messages`, and returns `outbox`.
    """
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, forecaster, model_dir, model_version)
    template = load_templates(tables)[DAILY_TEMPLATE]

    lines = load_validated_exports(tables, csv_dir).withColumnRenamed(
        "line_id", "row_seq"
    )
    series = forecaster.pack(
        lines.dropna(subset="market_id"), n_bad=F.isnotnull("reason")
    )
    status = F.when(F.col("n_bad") > 0, "bad_lines").otherwise(forecaster.status())
    runs = with_plan(create_runs(series, as_of), REPORT_HORIZON).withColumn(
        "status", status
    )
    runs = checkpoint_reliably(forecaster.forecast(runs).drop("days"))

    metrics = reports.add_headline_metrics(filter_accepted(runs))
    recipient_reports = reports.join_recipients(
        metrics, recipients(tables, mailing_sheet)
    )
    outputs = {
        "outbox": reports.compose_messages(
            recipient_reports, template.sender, template.body
        ),
        "charts": reports.build_chart_points(filter_accepted(runs)),
        "rejections": rejections(runs),
    }
    return _open_editions(spark, output_dir, "daily_messages").publish(as_of, outputs)[
        "outbox"
    ]


def daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    forecaster: str | Callable | Forecaster = TOTAL,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Compute each market's headline metrics: today, tomorrow, seven days, and today's change.

    The change is relative to the latest actual on or before `as_of`. Publishes the day's
    `figures` and `rejections` in `daily_figures`, and returns `figures`.
    """
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, forecaster, model_dir, model_version)
    runs = forecaster.forecast(forecaster.prepare(tables.facts(), as_of), steps=WEEK)
    runs = checkpoint_reliably(
        reports.add_headline_metrics(runs).select(
            "market_id", "as_of", "status", *NUMERIC_COLUMNS, *TEXT_COLUMNS
        )
    )
    outputs = {
        "figures": filter_accepted(runs).drop("status"),
        "rejections": rejections(runs),
    }
    published = _open_editions(spark, output_dir, "daily_figures").publish(
        as_of, outputs
    )
    return published["figures"].drop("as_of")


def company_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    forecaster: str | Callable | Forecaster = TOTAL,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Build the company-wide daily report, with all facts aggregated into a single series.

    Publishes the day's `figures`, `charts` and an `outbox` for recipients without a market in
    `company_report`, and returns `figures`.
    """
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, forecaster, model_dir, model_version)
    template = load_templates(tables)[DAILY_TEMPLATE]
    run = filter_accepted(forecaster.prepare(tables.facts(), as_of, keys=COMPANY_KEY))
    run = checkpoint_reliably(forecaster.forecast(run).drop("days"))
    metrics = reports.add_headline_metrics(run).select(
        "as_of", *NUMERIC_COLUMNS, *TEXT_COLUMNS
    )

    # There is at most one report row, so attach it to the recipients with a scalar subquery.
    report = metrics.select(F.struct("as_of", *TEXT_COLUMNS)).scalar()
    recipient_reports = (
        tables.read("recipients")
        .filter(F.isnull("market_id") & reports.has_email())
        .withColumn("report", report)
        .filter("report IS NOT NULL")
        .select("*", "report.*")
    )
    outputs = {
        "figures": metrics,
        "charts": reports.build_chart_points(run, COMPANY_KEY),
        "outbox": reports.compose_messages(
            recipient_reports, template.sender, template.body
        ),
    }
    published = _open_editions(spark, output_dir, "company_report").publish(
        as_of, outputs
    )
    return published["figures"].drop("as_of")


def backfill_report_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = REPORTING_DAY - timedelta(WEEK - 1),
    last_day: date = REPORTING_DAY,
    redo: bool = False,
    days_per_pass: int = 31,
    forecaster: str | Callable | Forecaster = TOTAL,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Backfill the daily report for a date range into `backfill_outbox`, and return its messages.

    Each batch of `days_per_pass` dates scans the facts once and is recorded in `finished_dates`.
    A restart skips completed dates unless `redo` is set. Reprocessing a date overwrites only its
    own partition, and never the messages that the daily job built from the exports.
    """
    if last_day < first_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, forecaster, model_dir, model_version)
    template = load_templates(tables)[DAILY_TEMPLATE]
    output_root = resolve_output_folder(spark, output_dir)
    outbox = DayPartitionedTable(spark, f"{output_root}/backfill_outbox")
    marker_dir = f"{output_root}/finished_dates"

    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]
    finished = [] if redo else files.names_in(spark, marker_dir)
    pending = [day for day in days if day.isoformat() not in finished]
    for start in range(0, len(pending), days_per_pass):
        batch = pending[start : start + days_per_pass]
        runs = with_plan(
            create_runs(forecaster.pack(tables.facts()), *batch), REPORT_HORIZON
        )
        runs = forecaster.forecast(filter_accepted(forecaster.judge(runs)), steps=WEEK)
        recipient_reports = reports.join_recipients(
            reports.add_headline_metrics(runs), tables.read("recipients")
        )
        outbox.replace(
            reports.compose_messages(recipient_reports, template.sender, template.body),
            batch,
        )
        for day in batch:
            files.mark(spark, f"{marker_dir}/{day}")
    return outbox.read(StructType.fromDDL(reports.OUTBOX_SCHEMA), days)


def report_with_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    forecasters: (
        str | Sequence[str | Callable | Forecaster]
    ) = f"{TOTAL},{SEGMENTED},{CUSTOM}",
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Run the daily job with each forecaster, and return the messages with their headline metrics.

    `forecasters` is a sequence or a comma-separated string of names. They share one rollup, and
    there is no fallback to another forecaster when one rejects a market. Each publishes the day's
    `figures`, `outbox`, `charts` and `rejections` in `forecaster_reports/<name>`.
    """
    tables = Tables(spark, data_dir)
    specs = forecasters.split(",") if isinstance(forecasters, str) else forecasters
    resolved = [
        chosen_forecaster(tables, spec, model_dir, model_version) for spec in specs
    ]
    if not resolved or len({f.name for f in resolved}) < len(resolved):
        raise ValueError("give one or more forecasters, each with a name of its own")
    series = checkpoint_reliably(pack_series_for_forecasters(resolved, tables.facts()))
    folder = f"{resolve_output_folder(spark, output_dir)}/forecaster_reports"
    _, outbox = write_reports(tables, series, resolved, folder, as_of)
    return outbox.drop("as_of")


def write_reports(
    tables: Tables,
    series: DataFrame,
    forecasters: Sequence[Forecaster],
    folder: str,
    as_of: date,
) -> tuple[DataFrame, DataFrame]:
    """Publish each forecaster's report from packed series, and return the metrics and messages."""
    template = load_templates(tables)[DAILY_TEMPLATE]
    planned_runs = with_plan(create_runs(series, as_of), REPORT_HORIZON)

    def publish_report(forecaster: Forecaster) -> list[DataFrame]:
        runs = forecaster.forecast(forecaster.judge(planned_runs))
        runs = checkpoint_reliably(
            runs.drop("days", "segment_days", "segment_contexts")
        )
        metrics = reports.add_headline_metrics(filter_accepted(runs))
        recipient_reports = reports.join_recipients(
            metrics, tables.read("recipients"), *HEADLINE_COLUMNS
        )
        messages = reports.compose_messages(
            recipient_reports, template.sender, template.body, *HEADLINE_COLUMNS
        )
        outputs = {
            "figures": metrics.select("market_id", "as_of", *NUMERIC_COLUMNS),
            "outbox": messages,
            "charts": reports.build_chart_points(filter_accepted(runs)),
            "rejections": rejections(runs),
        }
        published = DailyPublisher(tables.spark, f"{folder}/{forecaster.name}").publish(
            as_of, outputs
        )
        name_column = F.lit(forecaster.name).alias("forecaster")
        return [
            published[table].select(name_column, "*") for table in ("figures", "outbox")
        ]

    results = run_concurrently(
        tables.spark, *[partial(publish_report, f) for f in forecasters]
    )
    metrics, outbox = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
    return metrics, outbox


def actual_vs_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    forecaster: str | Callable | Forecaster = TOTAL,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Return the report's chart data: each market's latest 31 actuals and its forecast by date."""
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, forecaster, model_dir, model_version)
    runs = filter_accepted(forecaster.prepare(tables.facts(), as_of, horizon))
    return reports.build_chart_points(forecaster.forecast(runs))


def render_issued_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every past report from the archived forecasts, once per template."""
    tables = Tables(spark, data_dir)
    issued = get_latest_runs(tables.read("issued_forecasts"))
    runs = issued.join(pack_revenue(tables.facts()), "market_id", "left")
    metrics = reports.add_headline_metrics(
        runs, days_before(F.col("days"), F.date_add("as_of", 1))
    )
    bodies = [
        F.struct(F.lit(name).alias("template_name"), reports.body(template.body))
        for name, template in load_templates(tables).items()
    ]
    return metrics.select("*", F.inline(F.array(*bodies))).select(
        "market_id", "as_of", "template_name", "run_id", reports.subject(), "body"
    )


def recipient_audit(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Check whether each recipient can receive a report on `as_of`, and give the reason if not.

    `status` is `no_address`, `company` for a recipient of the company-wide report, `no_facts`, the
    market's rejection reason, or `ok`. `is_repeat` flags an address that duplicates an earlier
    row's for the same report, ignoring case and surrounding spaces.
    """
    tables = Tables(spark, data_dir)
    runs = (
        total_forecaster(tables)
        .prepare(tables.facts(), as_of)
        .select("market_id", "status")
    )
    normalized_email = F.when(reports.has_email(), F.lower(F.trim("email")))
    mailing_list = tables.read("recipients").withColumn("address", normalized_email)
    first_ids = mailing_list.groupBy("market_id", "address").agg(
        F.min("recipient_id").alias("first_id")
    )
    status = (
        F.when(F.isnull("address"), "no_address")
        .when(F.isnull("market_id"), "company")
        .otherwise(F.coalesce("status", F.lit("no_facts")))
    )
    return (
        salted_join(mailing_list, runs, "market_id", "recipient_id", "left")
        .join(
            first_ids.select("first_id"),
            F.col("first_id") == F.col("recipient_id"),
            "left",
        )
        .select(
            "recipient_id",
            "market_id",
            "email",
            status.alias("status"),
            (F.isnotnull("address") & ~F.col("address").rlike(EMAIL_PATTERN)).alias(
                "is_malformed"
            ),
            (F.isnotnull("address") & F.isnull("first_id")).alias("is_repeat"),
        )
    )


def _open_editions(
    spark: SparkSession, output_dir: str | None, name: str
) -> DailyPublisher:
    return DailyPublisher(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
