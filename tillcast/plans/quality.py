"""Data quality checks for issues that the rollups mask or that would block a forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import money_sum
from tillcast.functions.arrays import array_sum, last_n, last_element
from tillcast.functions.dates import month_start, utc_date
from tillcast.operators.corrections import deduplicate_facts
from tillcast.operators.rollup import pack_series, roll_up_days
from tillcast.operators.runs import context_rejection_reason
from tillcast.operators.territories import with_territory
from tillcast.rules import CONTEXT_DAYS, OK, REPORTING_DAY, TOTAL
from tillcast.sources.settings import load_segments, parse_scalers
from tillcast.sources.tables import Tables


def validate_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Check that each market's total and segment series have enough valid history to forecast.

    A series needs 31 days before `as_of`, and a non-null flag on each of the latest 31.
    """
    tables = Tables(spark, data_dir)
    segments = load_segments(tables)
    # Treat rows on or after `as_of` as undated, so their market still appears in the output.
    past_date = F.when(F.col("report_date") < as_of, F.col("report_date"))
    facts = tables.facts().drop("revenue").withColumn("report_date", past_date)
    series = pack_series(facts, segments=segments)
    all_days = F.array_prepend("segment_days", F.col("days"))
    histories = F.map_from_arrays(F.lit([TOTAL, *segments.names]), all_days)
    exploded = series.select(
        "market_id", F.explode(histories).alias("series", "history")
    )
    return exploded.withColumn("context", last_n("history", CONTEXT_DAYS)).select(
        "market_id",
        "series",
        array_sum("history.n_rows", "bigint").alias("history_rows"),
        F.size("history").cast("bigint").alias("history_days"),
        last_element("history").report_date.alias("last_date"),
        F.size(F.filter("context.flag", F.isnull))
        .cast("bigint")
        .alias("null_flag_days"),
        F.coalesce(context_rejection_reason(), F.lit(OK)).alias("status"),
    )


def revenue_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, negative revenue and conflicting flags per market."""
    facts = Tables(spark, data_dir).facts()
    source_rows = facts.groupBy(
        "row_seq", "market_id", "report_date", "revenue", "flag"
    ).agg((F.count("*") - 1).alias("repeats"))
    daily_stats = source_rows.groupBy("market_id", "report_date").agg(
        F.expr("sum(repeats + 1) AS n_rows"),
        F.expr("sum(repeats) AS repeats"),
        F.expr("sum(revenue * repeats) FILTER (WHERE repeats > 0) AS repeated_revenue"),
        F.expr("count_if(report_date IS NULL) AS undated"),
        F.expr("count_if(revenue IS NULL) AS null_revenue"),
        F.expr("count_if(revenue < 0) AS negative"),
        F.expr("min(flag) != max(flag) AS flags_differ"),
    )
    return daily_stats.groupBy("market_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("repeats").alias("repeated_rows"),
        money_sum("repeated_revenue").alias("repeated_revenue"),
        F.sum("undated").alias("undated_rows"),
        F.sum("null_revenue").alias("null_revenue_rows"),
        F.sum("negative").alias("negative_rows"),
        F.expr("count_if(report_date IS NOT NULL AND flags_differ) AS conflict_days"),
        F.expr(
            "count_if(report_date IS NOT NULL AND flags_differ IS NULL) AS null_flag_days"
        ),
    )


def unmapped_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue included in the total but not mapped to a segment, per market and month."""
    tables = Tables(spark, data_dir)
    by_type = (
        tables.facts()
        .filter("report_date IS NOT NULL")
        .groupBy("market_id", month_start(), "subscription_type")
        .agg(money_sum().alias("revenue"))
    )
    is_segmented = load_segments(tables).segment().isNotNull()
    is_untyped = F.isnull("subscription_type")
    is_unmapped = ~is_segmented & ~is_untyped
    unmapped_types = F.sort_array(
        F.collect_list(F.when(is_unmapped, F.col("subscription_type")))
    )
    return by_type.groupBy("market_id", "month_start").agg(
        money_sum().alias("total_revenue"),
        money_sum(where=is_segmented).alias("segmented_revenue"),
        money_sum(where=is_untyped).alias("untyped_revenue"),
        money_sum(where=is_unmapped).alias("unmapped_revenue"),
        F.array_join(unmapped_types.cast("array<string>"), ",").alias("unmapped_types"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival delays per territory, to help schedule the daily job."""
    tables = Tables(spark, data_dir)
    delay = F.datediff(utc_date("loaded_at"), "report_date")
    with_delay = (
        tables.facts().filter("report_date IS NOT NULL").withColumn("delay_days", delay)
    )
    by_market = (
        deduplicate_facts(with_delay, "market_id", "delay_days", "revenue")
        .groupBy("market_id", "delay_days")
        .agg(F.count("*").alias("n_rows"), money_sum().alias("revenue"))
    )
    by_delay = (
        with_territory(by_market, tables.read("markets"))
        .groupBy("territory", "delay_days")
        .agg(F.sum("n_rows").alias("n_rows"), money_sum().alias("revenue"))
    )
    window = Window.partitionBy("territory")
    cumulative_rows = F.sum("n_rows").over(window.orderBy("delay_days"))
    return by_delay.withColumn(
        "arrived_share", cumulative_rows / F.sum("n_rows").over(window)
    )


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure scaled revenue drift outside the networks' [0, 1] range, per segment and month."""
    tables = Tables(spark, data_dir)
    segments = load_segments(tables)
    scalers = segments.in_order(parse_scalers(tables.read("segment_scalers")))
    segment_days = roll_up_days(
        segments.assign(tables.facts()), ["market_id", "segment"]
    )
    scaled = F.coalesce(
        *[
            F.when(
                F.col("segment") == name,
                scaler.scale_revenue(F.col("revenue").cast("double")),
            )
            for name, scaler in zip(segments.names, scalers)
        ]
    )
    monthly_stats = (
        segment_days.withColumn("scaled", scaled)
        .groupBy("segment", month_start(), "market_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(scaled < 0) AS below"),
            F.expr("count_if(scaled > 1) AS above"),
            F.expr("min(scaled) AS low"),
            F.expr("sum(scaled) AS total"),
            F.expr("max(scaled) AS high"),
        )
    )
    return monthly_stats.groupBy("segment", "month_start").agg(
        F.expr("sum(n) AS n_days"),
        F.expr("sum(below) AS below_range"),
        F.expr("sum(above) AS above_range"),
        F.expr("count_if(below + above > 0) AS markets_outside"),
        F.expr("min(low) AS min_scaled"),
        F.expr("sum(total) / sum(n) AS mean_scaled"),
        F.expr("max(high) AS max_scaled"),
    )
