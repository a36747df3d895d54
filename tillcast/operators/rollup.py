"""Aggregate facts into days, and collect days into series.

A day holds the total revenue and the first flag for one date. A series is a single row holding all
of a key's days in date order. Facts are aggregated by day before being collected into arrays, so
series length is bounded by the number of dates, however skewed the keys are.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, first_flag, flag_order, money_sum
from tillcast.functions.arrays import with_pushdown_barrier
from tillcast.operators.segments import SegmentMap
from tillcast.operators.skew import build_bloom_filter, split_by_bloom_filter
from tillcast.rules import MARKET_KEY

# A key is dense if it averages more than this many facts per date and subscription type.
DENSE_TYPE_DAY_THRESHOLD = 1.5


def roll_up_days(
    facts: DataFrame, keys: Sequence[str] = MARKET_KEY, **extra_aggs: Column
) -> DataFrame:
    """Aggregate facts to one row per key and date, with `revenue`, `flag` and any `extra_aggs`.

    Rows with a null date are dropped and date gaps are not filled. Supports streaming DataFrames.
    """
    aggs = {"revenue": money_sum(), "flag": first_flag(), **extra_aggs}
    grouped = (
        _cast_revenue_to_decimal(facts)
        .filter("report_date IS NOT NULL")
        .groupBy(*keys, "report_date")
    )
    return grouped.agg(*[agg.alias(name) for name, agg in aggs.items()])


def pack_subsets(
    facts: DataFrame,
    keys: Sequence[str],
    subsets: Mapping[str, Column | None],
    counts: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key with an array of days for each named subset, in a single scan.

    Each subset is a filter condition on the facts, or None for all rows. `counts` adds a row count
    for each of its conditions, including rows with a null date. A key with only null dates gets
    empty arrays. If `facts` has no `revenue` column, the days omit that field. For pre-aggregated
    input, `weight` names the column holding the number of facts each row represents.
    """
    counts = counts or {}
    day_structs = [
        _build_day_struct(name, "revenue" in facts.columns, weight) for name in subsets
    ]
    membership_cols = {
        f"in_{name}": F.lit(True) if condition is None else condition
        for name, condition in subsets.items()
    }
    daily_df = (
        _cast_revenue_to_decimal(facts)
        .withColumns({**membership_cols, "flag_order": flag_order()})
        .groupBy(*keys, "report_date")
        .agg(
            F.struct("report_date", *day_structs).alias("date"),
            *[F.count_if(condition).alias(name) for name, condition in counts.items()],
        )
    )
    series = _group_by_series(daily_df, keys).agg(
        F.sort_array(F.collect_list("date")).alias("dates"),
        *[F.sum(name).alias(name) for name in counts],
    )
    day_arrays = {name: F.array_compact(f"dates.{name}") for name in subsets}
    return series.select(*keys, with_pushdown_barrier(**day_arrays), *counts)


def pack_series(
    facts: DataFrame,
    keys: Sequence[str] = MARKET_KEY,
    segments: SegmentMap | None = None,
    weight: str | None = None,
    **counts: Column,
) -> DataFrame:
    """Return one row per key with its `days`, plus `segment_days` if `segments` is given."""
    if segments is None:
        return pack_subsets(facts, keys, {"days": None}, counts, weight)
    segment_filters = _build_segment_filters(segments)
    series = pack_subsets(
        facts, keys, {"days": None, **segment_filters}, counts, weight
    )
    return series.select(
        *keys, "days", F.array(*segment_filters).alias("segment_days"), *counts
    )


def pack_typed_series(
    facts: DataFrame, keys: Sequence[str] = MARKET_KEY, **counts: Column
) -> DataFrame:
    """Return one row per key with its `days` and `type_days` (one per date and subscription type).

    Each type day keeps the `row_seq` of the row that supplied its flag, so type days can be
    re-aggregated like facts.

    Sparse keys have about one fact per type day, so pre-aggregation would not reduce the shuffle.
    Their facts are shuffled only once, directly by key. Dense keys are aggregated before being
    repartitioned by key, so task size depends on a key's number of type days, not its fact count.
    """
    facts = _cast_revenue_to_decimal(facts)
    if not keys:
        return _pack_type_days(_aggregate_type_days(facts, keys, counts), keys, counts)
    dense_df, sparse_df = split_by_bloom_filter(
        facts, build_bloom_filter(_find_dense_keys(facts, keys), keys), keys
    )
    type_day_dfs = (
        _aggregate_type_days(
            sparse_df.repartition(*keys), keys, counts, by_sorting=True
        ),
        _aggregate_type_days(dense_df, keys, counts).repartition(*keys),
    )
    return DataFrame.union(*[_pack_type_days(df, keys, counts) for df in type_day_dfs])


def pack_segment_series(
    facts: DataFrame, segments: SegmentMap, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Return one row per key and segment, with that segment's `days`."""
    segment_filters = _build_segment_filters(segments)
    series = pack_subsets(segments.assign(facts), keys, segment_filters)
    return explode_segments(
        series.withColumn("segment_days", F.array(*segment_filters)), segments, keys
    )


def explode_segments(
    series: DataFrame, segments: SegmentMap, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Explode `segment_days` into one row per key and segment, with that segment's `days`."""
    exploded_df = series.select(
        *keys, F.posexplode("segment_days").alias("position", "days")
    )
    return exploded_df.select(
        *keys, segments.name_at("position").alias("segment"), "days"
    )


def pack_days(daily_df: DataFrame, keys: Sequence[str] = MARKET_KEY) -> DataFrame:
    """Collect already aggregated daily rows into one row per key with a sorted `days` array."""
    value_cols = [
        name for name in daily_df.columns if name not in (*keys, "report_date")
    ]
    sorted_days = F.sort_array(F.collect_list(F.struct("report_date", *value_cols)))
    return _group_by_series(daily_df, keys).agg(sorted_days.alias("days"))


def pack_revenue(facts: DataFrame, keys: Sequence[str] = MARKET_KEY) -> DataFrame:
    """Return one row per key with dated facts, omitting flags from `days` so they are not read."""
    return pack_days(roll_up_days(facts, keys).drop("flag"), keys)


def fill_gaps(daily_df: DataFrame, keys: Sequence[str] = MARKET_KEY) -> DataFrame:
    """Return a row for every date from each key's first day to its last.

    Revenue is linearly interpolated and the flag is forward-filled. For a filled row, `gap_days`
    is the number of consecutive missing dates in its gap.
    """
    date_window = Window.partitionBy(*keys).orderBy("report_date")
    spans_df = daily_df.select(
        *keys,
        "report_date",
        F.col("revenue").cast("double"),
        F.last("flag", ignorenulls=True).over(date_window).alias("flag"),
        F.lead("revenue").over(date_window).cast("double").alias("next_revenue"),
        F.datediff(F.lead("report_date").over(date_window), "report_date").alias(
            "span"
        ),
    )
    exploded_df = spans_df.withColumn(
        "ahead", F.explode(F.expr("sequence(0, coalesce(span, 1) - 1)"))
    )
    return exploded_df.selectExpr(
        *keys,
        "date_add(report_date, ahead) AS report_date",
        "IF(ahead = 0, revenue, revenue + (next_revenue - revenue) * ahead / span) AS revenue",
        "flag",
        "IF(ahead = 0, 0, span - 1) AS gap_days",
    )


def _cast_revenue_to_decimal(facts: DataFrame) -> DataFrame:
    """Cast floating-point revenue to decimal so that sums are exact, treating NaN as null."""
    if dict(facts.dtypes).get("revenue") not in ("float", "double"):
        return facts
    return facts.withColumn(
        "revenue", F.expr("CAST(nanvl(revenue, NULL) AS decimal(18,2))")
    )


def _group_by_series(daily_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    # Partial aggregation cannot shrink collect_list data, so shuffle the plain rows first.
    return (daily_df.repartition(*keys) if keys else daily_df).groupBy(*keys)


def _find_dense_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the keys whose row count would shrink when aggregated by date and subscription type.

    This is an estimate. Misclassifying a key affects only performance, not results.
    """
    n_type_days = F.approx_count_distinct(
        F.xxhash64("report_date", "subscription_type"), rsd=0.15
    )
    density_df = facts.groupBy(*keys).agg(
        (F.count("*") / n_type_days).alias("per_type_day")
    )
    return density_df.filter(F.col("per_type_day") > DENSE_TYPE_DAY_THRESHOLD)


def _aggregate_type_days(
    facts: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Column],
    by_sorting: bool = False,
) -> DataFrame:
    """Aggregate by key, date and type. `by_sorting` uses less memory when groups have few rows."""
    flag, row_seq = first_flag(), F.min(flag_order())
    if by_sorting:
        # Spark computes `min` of a struct with one sort, whereas `min_by` builds two hash tables.
        first_row = F.min(F.when(flag_order().isNotNull(), F.struct("row_seq", "flag")))
        flag, row_seq = first_row.flag, first_row.row_seq
    return facts.groupBy(*keys, "report_date", "subscription_type").agg(
        money_sum().alias("revenue"),
        flag.alias("flag"),
        row_seq.alias("row_seq"),
        F.count("*").alias("n_rows"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
    )


def _pack_type_days(
    type_days: DataFrame, keys: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    daily_aggs = money_sum().alias("revenue"), first_flag().alias("flag")
    type_day_struct = F.struct(
        "report_date", "subscription_type", "revenue", "flag", "row_seq", "n_rows"
    )
    date_struct = F.struct(
        F.struct("report_date", *daily_aggs, F.sum("n_rows").alias("n_rows")).alias(
            "day"
        ),
        F.sort_array(F.collect_list(type_day_struct)).alias("types"),
    )
    count_totals = [F.sum(name).alias(name) for name in counts]
    by_date = type_days.groupBy(*keys, "report_date")
    by_date = by_date.agg(
        F.when(F.isnotnull("report_date"), date_struct).alias("date"), *count_totals
    )
    series = by_date.groupBy(*keys).agg(
        F.sort_array(F.collect_list("date")).alias("dates"), *count_totals
    )
    day_arrays = with_pushdown_barrier(
        days=F.col("dates.day"), type_days=F.flatten("dates.types")
    )
    return series.select(*keys, day_arrays, *counts)


def _build_segment_filters(segments: SegmentMap) -> dict[str, Column]:
    return {
        f"segment_{i}": segments.holds(name) for i, name in enumerate(segments.names)
    }


def _build_day_struct(subset: str, has_revenue: bool, weight: str | None) -> Column:
    """Build a subset's day struct, or null if the date is null or has no rows in the subset."""
    # FILTER skips updating the other subsets' sums, whereas `when` would add a null to each.
    filter_clause = f"FILTER (WHERE in_{subset})"
    revenue_sql = (
        f"CAST(coalesce(sum(revenue) {filter_clause}, 0) AS {MONEY_TYPE}) AS revenue,"
    )
    row_count_sql = f"sum({weight})" if weight else "count(*)"
    day_sql = f"""struct(
        report_date,
        {revenue_sql if has_revenue else ""}
        min_by(flag, flag_order) {filter_clause} AS flag,
        {row_count_sql} {filter_clause} AS n_rows)"""
    return F.expr(
        f"IF(report_date IS NOT NULL AND count(*) {filter_clause} > 0, {day_sql}, NULL) {subset}"
    )
