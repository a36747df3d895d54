"""Jobs that incrementally aggregate facts into a day store and read only the data they need."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import is_wednesday
from tillcast.operators import hindsight
from tillcast.operators.rollup import pack_series
from tillcast.operators.runs import (
    create_runs,
    create_runs_from_series_dates,
    with_plan,
)
from tillcast.plans.forecasts import write_runs
from tillcast.rules import (
    CONTEXT_DAYS,
    MIN_SEGMENTED_ROWS,
    REPORT_HORIZON,
    REPORTING_DAY,
    SEGMENTED,
    TOTAL,
    validate_horizon,
)
from tillcast.sources.arrivals import ProcessedFileLog
from tillcast.sources.day_store import DayStore, RecentDaysStore
from tillcast.sources.model_store import chosen_forecaster
from tillcast.sources.tables import Tables
from tillcast.sources.versions import Version, VersionStore
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    small_tasks,
)
from tillcast.streaming.runner import drain, create_batch_writer

BUILD = "build"

# Batches with at least this many bytes of facts are appended to a by-type store in bulk mode.
BULK_BYTES = 64 << 20


def forecast_from_stored_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Run the daily tree forecast at a cost independent of the history length.

    Ingests new fact files into `stored_days`, then reads only the months around `as_of`, plus
    additional months for markets with gaps. Forecasts and rejections match those of
    `forecast_total` and are written to the same tables.
    """
    validate_horizon(horizon)
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    forecaster = chosen_forecaster(tables, TOTAL, model_dir, model_version)
    day_store = update_day_store(tables, output_path, "offer_revenue", files_per_batch)
    runs = with_plan(
        create_runs(day_store.series_around(as_of, CONTEXT_DAYS, horizon), as_of),
        horizon,
    )
    return write_runs(
        forecaster.forecast(forecaster.judge(runs)), f"{output_path}/total", as_of
    )


def forecast_segmented_from_stored_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Run the daily segmented forecast, reading only the required months from the day store.

    Days are stored by subscription type, so the segment mapping may change between runs. A market's
    lookback is extended only for a sparse segment or to reach the 300-row minimum. Forecasts and
    rejections match those of `forecast_segmented` and are written to the same tables.
    """
    validate_horizon(horizon)
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    forecaster = chosen_forecaster(tables, SEGMENTED, model_dir, model_version)
    day_store = update_day_store(
        tables, output_path, "offer_revenue", files_per_batch, by_type=True
    )
    requirements = CONTEXT_DAYS, horizon, forecaster.segments, MIN_SEGMENTED_ROWS
    with small_tasks(spark, tables.size("offer_revenue")):
        runs = with_plan(
            create_runs(day_store.series_around(as_of, *requirements), as_of), horizon
        )
    return write_runs(
        forecaster.forecast(forecaster.judge(runs)), f"{output_path}/segmented", as_of
    )


def known_trailing_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    known_on: date | None = None,
    depth: int = CONTEXT_DAYS,
) -> DataFrame:
    """Return point-in-time snapshots of each market's latest `depth` days to audit forecast inputs.

    Includes only rows loaded before the start of `known_on` (UTC). If no date is given, returns a
    snapshot for the Wednesday after each load, when forecasts are issued. `age` is the 1-based row
    position, newest first. Snapshots are persisted in `stored_days`, and later ones are built
    incrementally from them.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    day_store = update_day_store(tables, output_path, "offer_revenue", files_per_batch)
    wednesdays = day_store.loads().select(F.next_day("load_date", "Wed")).distinct()
    snapshot_dates = (
        [known_on] if known_on else [day for (day,) in wednesdays.collect()]
    )
    with small_tasks(spark, tables.size("offer_revenue")):
        snapshots = RecentDaysStore(day_store, depth).known_on(snapshot_dates)
    exploded = snapshots.selectExpr(
        "known_on", "market_id", "posexplode(reverse(days)) AS (age, day)"
    )
    return exploded.selectExpr("known_on", "market_id", "age + 1 AS age", "day.*").drop(
        "row_seq"
    )


def backtest_as_known(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    horizon: int = REPORT_HORIZON,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Backtest the tree forecast from every Wednesday using only the rows loaded up to that day.

    `backtest_total` includes late-arriving rows, so look-ahead bias can overstate model accuracy.
    This job compares its forecasts with those from point-in-time snapshots. For each date and step,
    it reports the market count and mean absolute error of both, and the number of predictions
    changed by late rows. Plans are known in advance, so they come from all rows, as do the actuals.
    """
    validate_horizon(horizon)
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    forecaster = chosen_forecaster(tables, TOTAL, model_dir, model_version)
    day_store = update_day_store(tables, output_path, "offer_revenue", files_per_batch)
    runs = with_plan(
        create_runs_from_series_dates(pack_series(day_store.loads()), is_wednesday),
        horizon,
    )
    with small_tasks(spark, tables.size("offer_revenue")):
        replays = checkpoint_reliably(hindsight.prepare_replays(runs))
        snapshot_dates = [
            day + timedelta(1)
            for (day,) in replays.select("as_of").distinct().collect()
        ]
        snapshots = RecentDaysStore(day_store, hindsight.TAIL_DEPTH).known_on(
            snapshot_dates
        )
        predictions = hindsight.predict_known_and_hindsight(
            replays, snapshots, forecaster
        )
        return checkpoint_reliably(hindsight.aggregate_errors_by_step(predictions))


def update_day_store(
    tables: Tables,
    output_path: str,
    feed: str,
    files_per_batch: int | None = None,
    by_type: bool = False,
) -> DayStore:
    """Ingest each new file of a feed exactly once and return the feed's day store.

    Rows are not deduplicated, and aggregates cannot be traced back to their source files. If an
    ingested file is rewritten, the store is therefore rebuilt from the current files in a new
    directory. Batch IDs keep increasing across builds, and the old build is retained for active
    readers.
    """
    store_name = "stored_type_days" if by_type else "stored_days"
    builds = VersionStore(tables.spark, f"{output_path}/{store_name}/{feed}")
    build = builds.latest() or _start_build(builds, 0)
    day_store = DayStore(tables.spark, build.path, by_type=by_type)
    file_log = ProcessedFileLog(tables, f"{build.path}/taken_files", feed)
    pending_files = file_log.unseen()
    if any(file["is_rewritten"] for file in pending_files):
        _start_build(builds, max(day_store.last_batch(), build.number) + 1)
        return update_day_store(tables, output_path, feed, files_per_batch, by_type)
    n_bytes = sum(file["length"] for file in pending_files[:files_per_batch])

    def append_batch(facts: DataFrame, batch_id: int) -> None:
        day_store.append(
            facts, build.number + batch_id, in_bulk=by_type and n_bytes >= BULK_BYTES
        )

    with file_log.streaming(pending_files), small_tasks(tables.spark, n_bytes):
        fact_stream = tables.stream(feed, files_per_batch)
        drain(
            tables.spark,
            create_batch_writer(
                fact_stream, f"{day_store.path}/checkpoint", append_batch
            ),
        )
    return day_store


def _start_build(builds: VersionStore, first_batch_id: int) -> Version:
    """Create an empty build that a restarted job can find and resume."""
    with builds.writing(first_batch_id, BUILD) as build_path:
        return Version(first_batch_id, BUILD, build_path)
