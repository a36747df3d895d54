"""Profile historical model inputs: lags, flags, segments and market revenue patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import month_start
from tillcast.operators.correlations import (
    compute_autocorrelations,
    compute_type_correlations,
)
from tillcast.operators.levels import detect_level_periods
from tillcast.operators.quantiles import estimate_quantiles
from tillcast.operators.rollup import pack_revenue, roll_up_days
from tillcast.rules import CONTEXT_DAYS, REPORTING_DAY
from tillcast.sources.settings import load_segments
from tillcast.sources.sinks import replace_table
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    small_tasks,
)
from tillcast.training.clusters import cluster_profiles, compute_weekly_profiles

REVENUE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Log2 of the HyperLogLog register count: about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def lag_correlations(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute the autocorrelation of each market's daily revenue at lags 1 to 30."""
    return compute_autocorrelations(
        pack_revenue(Tables(spark, data_dir).facts(before=as_of))
    )


def revenue_level_shifts(
    spark: SparkSession,
    data_dir: str,
    table: str = "drifting_revenue",
    min_days: int = 14,
    penalty: float = 3.0,
) -> DataFrame:
    """Detect lasting level shifts in each market's revenue that make older history misleading.

    Each row is a period of at least `min_days` days, with its mean revenue and the ratio to the
    previous period's mean. A higher `penalty` detects fewer shifts.
    """
    return detect_level_periods(
        pack_revenue(Tables(spark, data_dir).read(table)), min_days, penalty
    )


def subscription_type_correlations(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Average the within-market correlation of subscription type pairs, to validate segments."""
    tables = Tables(spark, data_dir)
    segments = load_segments(tables)
    same_segment = segments.segment("type_a") == segments.segment("type_b")
    correlations = (
        compute_type_correlations(tables.facts(before=as_of), min_dates=CONTEXT_DAYS)
        .groupBy("type_a", "type_b")
        .agg(
            F.count("*").alias("n_markets"),
            F.avg("correlation").alias("mean_correlation"),
        )
        .withColumn("same_segment", F.coalesce(same_segment, F.lit(False)))
    )
    with small_tasks(spark, tables.size("offer_revenue")):
        return checkpoint_reliably(correlations)


def flag_uplift(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute the ratio of mean revenue on flagged to unflagged days, per market and segment."""
    tables = Tables(spark, data_dir)
    keys = ["market_id", "segment"]
    days = roll_up_days(load_segments(tables).assign(tables.facts(before=as_of)), keys)
    flag_totals = days.groupBy(*keys).agg(
        F.expr("count_if(flag) AS days_on"),
        F.expr("count_if(NOT flag) AS days_off"),
        F.expr("double(sum(revenue) FILTER (WHERE flag)) AS revenue_on"),
        F.expr("double(sum(revenue) FILTER (WHERE NOT flag)) AS revenue_off"),
    )
    return flag_totals.selectExpr(
        *keys,
        "days_on",
        "days_off",
        "try_divide(revenue_on, days_on) AS mean_on",
        "try_divide(revenue_off, days_off) AS mean_off",
    ).selectExpr("*", "IF(mean_off > 0, mean_on / mean_off, NULL) AS uplift")


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quantiles by segment and month, for outlier thresholds and scaler ranges."""
    tables = Tables(spark, data_dir)
    segment = F.coalesce(load_segments(tables).segment(), F.lit("unmapped"))
    amounts = (
        tables.facts()
        .filter("report_date IS NOT NULL AND revenue IS NOT NULL")
        .select(
            segment.alias("segment"), month_start(), F.col("revenue").cast("double")
        )
    )
    return estimate_quantiles(
        amounts,
        ["segment", "month_start"],
        "revenue",
        REVENUE_QUANTILES,
        count="n_rows",
    )


def approx_reporting_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct markets reporting each segment per day, week and month.

    Writes `market_sketches`, one HyperLogLog sketch per segment and day. Weekly and monthly counts
    come from unions of the stored sketches, so the facts are scanned only once.
    """
    tables = Tables(spark, data_dir)
    facts = (
        load_segments(tables).assign(tables.facts()).filter("report_date IS NOT NULL")
    )
    sketches = facts.groupBy("segment", "report_date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("market_id", SKETCH_BITS).alias("markets"),
    )
    stored_sketches = replace_table(
        sketches, f"{resolve_output_folder(spark, output_dir)}/market_sketches"
    )
    periods = F.expr(
        "map('day', report_date, 'week', trunc(report_date, 'week'),"
        " 'month', trunc(report_date, 'month'))"
    )
    return (
        stored_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("segment", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("markets")).alias("n_markets"),
        )
    )


def cluster_markets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster markets by weekly revenue pattern to identify those that can share a model.

    Each cluster's ID is its lowest `market_id`. Writes `cluster_centres`.
    """
    days = roll_up_days(Tables(spark, data_dir).facts(before=as_of))
    clustered = cluster_profiles(
        checkpoint_reliably(compute_weekly_profiles(days)), n_clusters
    )
    centroids = clustered.groupBy("cluster", "centre").agg(
        F.min("market_id").alias("cluster_id"), F.count("*").alias("n_markets")
    )
    stored_centroids = replace_table(
        centroids, f"{resolve_output_folder(spark, output_dir)}/cluster_centres"
    )
    # Safe to broadcast: the lookup has at most `n_clusters` rows.
    cluster_ids = F.broadcast(stored_centroids.select("cluster", "cluster_id"))
    return clustered.join(cluster_ids, "cluster").select(
        "market_id", "n_days", "cluster_id", "distance"
    )
