"""Incrementally update stored tables with late-arriving rows and corrections."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import make_utc_timestamp
from tillcast.operators import corrections
from tillcast.operators.day_versions import (
    DAY_KEY,
    VERSION_KEY,
    VERSION_SCHEMA,
    aggregate_daily_loads,
    build_version_upserts,
)
from tillcast.operators.ledger import get_current_facts
from tillcast.operators.runs import explode_steps, create_runs, with_plan
from tillcast.operators.skew import prefilter_by_keys
from tillcast.rules import MARKET_KEY, REPORT_HORIZON, REPORTING_DAY
from tillcast.sources.arrivals import new_rows
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.ledgers import FactLedger
from tillcast.sources.settings import total_forecaster
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    small_tasks,
)

# Commit number = ordinal of the last completed load date * COMMITS_PER_DATE + commits since then.
COMMITS_PER_DATE = 100_000


def merge_revenue_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new facts and corrections into the stored `fact_ledger`, and return its current rows.

    Each run processes only new or rewritten files from either table, reads only the affected
    buckets, and commits only changed entries. The result does not depend on duplicates, on the
    order within or between the two tables, or on how the input is batched into runs.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    n_bytes = tables.size("offer_revenue")
    ledger = FactLedger(spark, f"{output_path}/fact_ledger", n_bytes)
    sources = "offer_revenue", "revenue_corrections"
    with new_rows(tables, f"{output_path}/merged_files", *sources) as (
        facts,
        corrections_df,
    ):
        with small_tasks(spark, n_bytes), ledger.changes(
            facts, corrections_df
        ) as changes:
            ledger.apply(changes)
    return get_current_facts(ledger.read())


def incremental_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_date: date | None = None,
    n_runs: int = 2,
) -> DataFrame:
    """Update the SCD Type 2 table `day_versions` through load date `end_date`, and return it.

    A late row closes its day's current version and inserts a new one, preserving earlier values.
    Pending load dates are processed in `n_runs` commits, each reading only the stored dates it
    updates. The commit number encodes the watermark (the last completed load date), so data and
    progress are stored atomically. `end_date` must be fully loaded. If it is omitted, the latest
    load date is treated as incomplete: its versions are stored, and the next run recomputes them.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/day_versions"
    bucket_spec = BucketSpec("report_date", tables.size("offer_revenue"))
    table = KeyedTable(spark, path, VERSION_SCHEMA, VERSION_KEY, division=bucket_spec)

    pending = checkpoint_reliably(
        aggregate_daily_loads(
            _filter_unprocessed_facts(tables.facts(), table, end_date)
        )
    )
    start, latest = pending.agg(F.min("valid_from"), F.max("valid_from")).first()
    batch_ends = {
        start + (latest - start) * run / n_runs for run in range(1, n_runs + 1) if start
    }
    for batch_end in sorted(batch_ends):
        batch = pending.filter(F.col("valid_from").between(start, batch_end))
        existing = table.read(near=batch)
        upserts = build_version_upserts(existing, batch, start)
        watermark = (
            batch_end - timedelta(1)
            if batch_end == latest and end_date is None
            else batch_end
        )
        commit_number = watermark.toordinal() * COMMITS_PER_DATE
        next_number = table.versions.next_number()
        if (
            commit_number >= next_number
            or not upserts.exceptAll(
                prefilter_by_keys(existing, batch, DAY_KEY)
            ).isEmpty()
        ):
            table.commit(upserts, max(commit_number, next_number))
        start = batch_end + timedelta(1)
    return table.read().drop("flag_seq")


def reforecast_after_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Recompute forecasts for markets affected by corrections, and return the changed steps.

    The old and new forecasts both use the current facts, deduplicated by source row.
    `current_forecasts` is initialized with every market's uncorrected forecast. Affected markets
    are upserted, or deleted if now rejected. Later runs aggregate only the affected markets.
    """
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    path = f"{resolve_output_folder(spark, output_dir)}/current_forecasts/{as_of}"
    target = KeyedTable(
        spark, path, "market_id bigint, predictions array<double>", MARKET_KEY
    )
    is_first_run = target.last_commit() is None

    facts = tables.facts()
    corrections_df = tables.read("revenue_corrections")
    facts = (
        facts
        if is_first_run
        else corrections.filter_affected_markets(facts, corrections_df)
    )
    comparison = corrections.compare_corrected_days(facts, corrections_df)
    comparison = comparison.withColumn(
        "new_days", F.expr("IF(touches > 0, new_days, array())")
    )
    for side in ("old", "new"):
        series = comparison.withColumn("days", F.col(f"{side}_days"))
        runs = with_plan(create_runs(series, as_of), REPORT_HORIZON)
        runs = forecaster.forecast(forecaster.judge(runs))
        comparison = runs.select(
            *comparison.columns, F.col("predictions").alias(side)
        ).drop(f"{side}_days")
    comparison = checkpoint_reliably(comparison)

    affected_markets = comparison.filter("touches > 0")
    if is_first_run:
        target.commit(
            comparison.withColumn("predictions", F.col("old")), removed=F.isnull("old")
        )
    target.commit(
        affected_markets.withColumn("predictions", F.col("new")),
        removed=F.isnull("new"),
    )

    pairs = F.expr(
        "zip_with(coalesce(old, array()), coalesce(new, array()),"
        " (old_prediction, new_prediction) -> struct(old_prediction, new_prediction))"
    )
    steps = explode_steps(
        affected_markets.withColumn("as_of", F.lit(as_of)), pairs, "pair"
    )
    steps = steps.select("market_id", "step", "forecast_date", "pair.*")
    return steps.filter("NOT old_prediction <=> new_prediction")


def _filter_unprocessed_facts(
    facts: DataFrame, table: KeyedTable, end_date: date | None
) -> DataFrame:
    """Filter to facts loaded after the watermark and through `end_date`, via predicate pushdown."""
    if (last_commit := table.last_commit()) is not None:
        start_date = date.fromordinal(last_commit // COMMITS_PER_DATE + 1)
        facts = facts.filter(F.col("loaded_at") >= make_utc_timestamp(start_date))
    if end_date is not None:
        facts = facts.filter(
            F.col("loaded_at") < make_utc_timestamp(end_date + timedelta(1))
        )
    return facts
