"""Version history (SCD Type 2) of source rows and daily totals across all loads and corrections.

Validity is tracked in UTC dates. A version is valid at the end of each date from `valid_from`
(inclusive) to `valid_to` (exclusive). `valid_to` is null for current versions.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, flag_order
from tillcast.functions.arrays import array_sum
from tillcast.functions.dates import utc_date
from tillcast.operators.corrections import (
    VALUE_COLUMNS,
    build_conflict_bloom_filter,
    deduplicate_facts,
)
from tillcast.operators.dedupe import get_latest_rows
from tillcast.operators.rollup import roll_up_days
from tillcast.operators.skew import split_by_bloom_filter
from tillcast.rules import MARKET_KEY

DAY_KEY = (*MARKET_KEY, "report_date")
VALIDITY_COLUMNS = ("valid_from", "valid_to")
MEASURES = ("revenue", "flag", "n_rows")


def build_row_versions(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each source row, with its validity interval and `is_original`.

    An original is valid from its load date until its first correction, so its interval is empty if
    the correction came first. A correction is valid until the next one, and a delete only closes
    the previous version. Duplicate facts count once. Corrections are reduced to one per row and
    date before the window sort, so even a heavily corrected row has at most one corrected version
    per date. Facts with no duplicates or corrections skip the shuffle.
    """
    dated_corrections = corrections.drop("reason").withColumn(
        "valid_from", utc_date("issued_at")
    )
    daily_corrections = get_latest_rows(
        dated_corrections, ["row_seq", "valid_from"], ["issued_at", "correction_id"]
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("row_seq").orderBy("valid_from")
    )
    corrected = daily_corrections.withColumn("valid_to", next_valid_from).filter(
        "NOT is_delete"
    )

    first_correction_dates = dated_corrections.groupBy("row_seq").agg(
        F.min("valid_from").alias("valid_to")
    )
    loaded = facts.withColumn("valid_from", utc_date("loaded_at"))
    loaded, conflict_free = split_by_bloom_filter(
        loaded, build_conflict_bloom_filter(facts, corrections), ["row_seq"]
    )
    loaded = deduplicate_facts(loaded, *VALUE_COLUMNS, "valid_from").join(
        first_correction_dates, "row_seq", "left"
    )
    version_cols = "row_seq", *VALUE_COLUMNS, *VALIDITY_COLUMNS
    conflict_free = conflict_free.withColumn(
        "valid_to", F.lit(None).cast("date")
    ).select(*version_cols)
    originals = conflict_free.unionByName(loaded).selectExpr(
        *version_cols, "true AS is_original"
    )
    return originals.union(corrected.selectExpr(*version_cols, "false"))


def is_unexpired_on(day: date) -> Column:
    """Return whether a version had not been superseded or deleted by the end of `day`."""
    return F.coalesce(F.col("valid_to") > day, F.lit(True))


def is_valid_on(day: date) -> Column:
    """Return whether a row version or day version was valid at the end of `day`."""
    return (F.col("valid_from") <= day) & is_unexpired_on(day)


def build_day_history(row_versions: DataFrame) -> DataFrame:
    """Return one version per market, day and interval of unchanged `revenue`, `flag` and `n_rows`.

    Intervals in which a day has no rows are omitted. Rows are pre-aggregated by validity interval,
    so each day's collected array is bounded by its distinct intervals rather than its row count.
    Versions are computed within that array, which avoids a sort that could spill to disk.
    """
    effective_versions = row_versions.filter(
        "valid_to IS NULL OR valid_from < valid_to"
    )
    extra_aggs = {"row_seq": F.min(flag_order()), "n_rows": F.count("*")}
    partials = roll_up_days(
        effective_versions, [*MARKET_KEY, *VALIDITY_COLUMNS], **extra_aggs
    ).repartition(*DAY_KEY)
    partial_struct = F.struct("row_seq", "flag", "revenue", "n_rows", *VALIDITY_COLUMNS)
    days = partials.groupBy(*DAY_KEY).agg(
        F.sort_array(F.collect_list(partial_struct)).alias("parts")
    )

    # Fast path: most days load once and never change, so one partial aggregate is the only version.
    partials = F.col("parts")
    single_version = F.struct(
        *[partials[0][name].alias(name) for name in (*VALIDITY_COLUMNS, *MEASURES)]
    )
    versions = F.when(F.size(partials) == 1, F.array(single_version)).otherwise(
        _merge_day_versions(partials)
    )
    return days.select(*DAY_KEY, F.inline(versions)).filter(
        "n_rows > 0 AND valid_from IS NOT NULL"
    )


def _merge_day_versions(partials: Column) -> Column:
    """Merge a day's partial aggregates into intervals over which its measures are constant.

    `partials` must be sorted by flag precedence.
    """

    def snapshot_at(boundary: Column) -> Column:
        active = F.filter(
            partials,
            lambda p: (p.valid_from <= boundary)
            & F.coalesce(boundary < p.valid_to, F.lit(True)),
        )
        return F.struct(
            boundary.alias("valid_from"),
            _evaluate_once(active, aggregate_measures).alias("now"),
        )

    def aggregate_measures(active: Column) -> Column:
        return F.struct(
            array_sum(active.revenue, MONEY_TYPE).alias("revenue"),
            F.get(F.array_compact(active.flag), 0).alias("flag"),
            array_sum(active.n_rows, "bigint").alias("n_rows"),
        )

    def drop_unchanged(snapshots: Column) -> Column:
        return F.filter(
            snapshots,
            lambda snapshot, i: ~snapshot.now.eqNullSafe(F.get(snapshots, i - 1).now),
        )

    def to_intervals(snapshots: Column) -> Column:
        return F.transform(
            snapshots,
            lambda snapshot, i: F.struct(
                snapshot.valid_from.alias("valid_from"),
                F.get(snapshots, i + 1).valid_from.alias("valid_to"),
                *[snapshot.now[name].alias(name) for name in MEASURES],
            ),
        )

    boundaries = F.sort_array(
        F.array_compact(F.array_union(partials.valid_from, partials.valid_to))
    )
    return _evaluate_once(
        _evaluate_once(F.transform(boundaries, snapshot_at), drop_unchanged),
        to_intervals,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
