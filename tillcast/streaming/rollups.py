"""Daily and hourly streaming aggregations of facts and CSV export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, flag_order, money_sum
from tillcast.functions.dates import utc_date
from tillcast.operators.dedupe import deduplicate_stream
from tillcast.operators.rollup import roll_up_days
from tillcast.operators.skew import build_bloom_filter, split_by_bloom_filter
from tillcast.sources.csv_exports import bad_lines, filter_valid_lines, validate_lines
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.seen_keys import SeenKeys
from tillcast.sources.settings import load_segments
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder, small_tasks, staged
from tillcast.streaming.feeds import read_export_stream
from tillcast.streaming.runner import upsert_stream

DAY_KEY = ("market_id", "report_date")

# `row_seq` identifies the row that supplied the flag, so a stored day can merge with later facts.
SEGMENT_DAY_SCHEMA = (
    f"market_id bigint, segment string, report_date date, n_rows bigint, revenue {MONEY_TYPE},"
    " flag boolean, row_seq bigint"
)


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each market's daily revenue and flag in `live_days`, including late rows."""
    facts_df = Tables(spark, data_dir).stream("offer_revenue", files_per_batch)
    daily_df = roll_up_days(facts_df, last_loaded_at=F.max("loaded_at"))
    return upsert_stream(
        daily_df, f"{resolve_output_folder(spark, output_dir)}/live_days", DAY_KEY
    )


def stream_distinct_segment_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `live_segment_days`, deduplicating source rows by `row_seq`.

    Seen rows are tracked in a bitmap, and each batch's new rows are added to the stored totals.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/live_segment_days"
    facts_df = load_segments(tables).assign(
        tables.stream("offer_revenue", files_per_batch)
    )
    keys = ["market_id", "segment"]
    seen_keys = SeenKeys(spark, f"{folder}/seen_rows")
    dated_df = facts_df.filter("report_date IS NOT NULL").drop(
        "subscription_type", "loaded_at"
    )

    def upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
        with seen_keys.arriving(batch_df, "row_seq", batch_id) as bitmap_blocks:
            new_rows_df = deduplicate_stream(batch_df, "row_seq", bitmap_blocks)
            daily_df = roll_up_days(
                new_rows_df, keys, n_rows=F.count("*"), row_seq=F.min(flag_order())
            )
            if not batch_id:
                table.commit(daily_df, batch_id)
                return
            with staged(spark, daily_df) as increments_df:
                table.commit(
                    _merge_daily_totals(table.read(batch_id), increments_df, keys),
                    batch_id,
                )

    with small_tasks(spark, tables.size("offer_revenue")):
        day_key = [*keys, "report_date"]
        stored_df = upsert_stream(
            dated_df, folder, day_key, schema=SEGMENT_DAY_SCHEMA, upsert=upsert_batch
        )
    return stored_df.drop("row_seq")


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Aggregate incoming CSV lines into `live_export_days`, and quarantine invalid lines.

    Lines are read from the CSV files in `csv_dir` if given, otherwise from `revenue_csv_lines`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_export_days"
    if csv_dir is None:
        lines_df = Tables(spark, data_dir).stream("revenue_csv_lines", files_per_batch)
        validated_df = validate_lines(lines_df).withColumn("row_seq", F.col("line_id"))
    else:
        validated_df = read_export_stream(
            spark, csv_dir, f"{folder}/landed", files_per_batch
        )
    quarantine_writer = (
        bad_lines(validated_df)
        .writeStream.format("parquet")
        .options(
            path=f"{folder}/quarantine",
            checkpointLocation=f"{folder}/quarantine_checkpoint",
        )
    )
    daily_df = roll_up_days(filter_valid_lines(validated_df), n_lines=F.count("*"))
    return upsert_stream(
        daily_df.select(*DAY_KEY, "n_lines", "revenue", "flag"),
        folder,
        DAY_KEY,
        quarantine_writer,
    )


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `load_hours`: counts of loaded, late and incomplete rows per UTC hour.

    A row is late if its load date is more than one day after its report date.
    """
    facts_df = Tables(spark, data_dir).stream("offer_revenue", files_per_batch)
    is_late = F.datediff(utc_date("loaded_at"), "report_date") > 1
    is_incomplete = F.expr(
        "report_date IS NULL OR subscription_type IS NULL OR revenue IS NULL OR flag IS NULL"
    )
    hourly_df = facts_df.groupBy(
        F.window("loaded_at", "1 hour").start.alias("hour_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
        money_sum().alias("revenue"),
        F.min("report_date").alias("oldest_report_date"),
    )
    return upsert_stream(
        hourly_df,
        f"{resolve_output_folder(spark, output_dir)}/load_hours",
        ["hour_start"],
    )


def _merge_daily_totals(
    stored_df: DataFrame, increments_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Merge `increments_df` with the stored daily totals, returning only the affected days."""
    day_key = [*keys, "report_date"]
    candidates_df, _ = split_by_bloom_filter(
        stored_df, build_bloom_filter(increments_df, day_key), day_key
    )
    combined_df = increments_df.withColumn("grows", F.lit(True)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    extra_aggregates = {
        "n_rows": F.sum("n_rows"),
        "row_seq": F.min("row_seq"),
        "grows": F.max("grows"),
    }
    return roll_up_days(combined_df, keys, **extra_aggregates).filter("grows")
