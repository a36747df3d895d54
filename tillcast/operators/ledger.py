"""Change tracking for the facts and corrections feeds, tolerant of out-of-order arrival.

The ledger has one entry per source row, holding its `original` fact and its latest `correction`.
Either may not have arrived yet. Originals are immutable and a correction is only superseded by a
later one, so an entry does not depend on how the feeds were ordered, replayed or batched. Deletes
are kept as tombstones, so they also override a late-arriving fact or older correction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import money_sum
from tillcast.operators.corrections import (
    VALUE_COLUMNS,
    deduplicate_facts,
    get_latest_corrections,
)
from tillcast.operators.skew import prefilter_by_keys


def current_row(
    original_col: str = "original", correction_col: str = "correction"
) -> Column:
    """Return an entry's current values, or null if its row is deleted or has not arrived."""

    def select_values(struct_col: str) -> Column:
        return F.when(
            F.isnotnull(struct_col),
            F.struct(*[f"{struct_col}.{name}" for name in VALUE_COLUMNS]),
        )

    corrected_values = F.when(
        ~F.col(f"{correction_col}.is_delete"), select_values(correction_col)
    )
    return F.when(F.isnull(correction_col), select_values(original_col)).otherwise(
        corrected_values
    )


def get_current_facts(entries: DataFrame) -> DataFrame:
    """Return the non-deleted rows, each with its `origin` and `changed_at` timestamp."""
    active_df = entries.filter("correction IS NULL OR NOT correction.is_delete")
    return active_df.withColumn("row", current_row()).selectExpr(
        "row_seq",
        "row.*",
        "nvl2(correction, nvl2(original, 'replaced', 'added'), 'kept') AS origin",
        "coalesce(correction.issued_at, original.loaded_at) AS changed_at",
    )


def ledger_changes(
    entries: DataFrame, facts: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the entries to upsert for the incoming rows, with `before` and `after` row images.

    `is_new_fact` marks entries whose original arrived in this batch. Replayed rows and superseded
    corrections produce no changes.
    """
    original = F.struct(*VALUE_COLUMNS, "loaded_at").alias("original")
    correction = F.struct(
        "issued_at", "correction_id", "is_delete", *VALUE_COLUMNS
    ).alias("correction")
    originals_df = deduplicate_facts(facts, *VALUE_COLUMNS, "loaded_at").select(
        "row_seq", original
    )
    latest_corrections_df = get_latest_corrections(corrections).select(
        "row_seq", correction
    )

    incoming_keys_df = facts.select("row_seq").union(corrections.select("row_seq"))
    existing_df = prefilter_by_keys(entries, incoming_keys_df, ["row_seq"]).toDF(
        "row_seq", "old_original", "old_correction"
    )
    merged_df = originals_df.join(latest_corrections_df, "row_seq", "full").join(
        existing_df, "row_seq", "left"
    )
    merged_df = merged_df.withColumns(
        {
            "original": F.coalesce("old_original", "original"),
            "correction": F.greatest("old_correction", "correction"),
            "is_new_fact": F.isnull("old_original") & F.isnotnull("original"),
        }
    )
    return merged_df.filter("is_new_fact OR NOT correction <=> old_correction").select(
        *entries.columns,
        "is_new_fact",
        current_row("old_original", "old_correction").alias("before"),
        current_row().alias("after"),
    )


def build_initial_entries(facts: DataFrame) -> DataFrame:
    """Build the `ledger_changes` rows for new facts that have no duplicates or corrections.

    Columns that would always be null are omitted.
    """
    return facts.select(
        "row_seq",
        F.struct(*VALUE_COLUMNS, "loaded_at").alias("original"),
        F.lit(True).alias("is_new_fact"),
        F.struct(*VALUE_COLUMNS).alias("after"),
    )


def get_changed_markets(changes: DataFrame) -> DataFrame:
    """Return the markets whose original or current rows are affected by `ledger_changes`."""
    market_ids_sql = "array(before.market_id, after.market_id, IF(is_new_fact, original.market_id, NULL))"
    return (
        changes.selectExpr(f"explode({market_ids_sql}) AS market_id")
        .dropna()
        .distinct()
    )


def compute_revenue_deltas(changes: DataFrame) -> DataFrame:
    """Compute original and corrected revenue deltas per market and date from `ledger_changes`."""

    def build_delta_sql(row_col: str, original_delta: str, corrected_delta: str) -> str:
        amounts_sql = (
            f"{original_delta} AS original_move, {corrected_delta} AS corrected_move"
        )
        return f"({row_col}.market_id AS market_id, {row_col}.report_date AS report_date, {amounts_sql})"

    delta_exprs = [
        build_delta_sql("original", "IF(is_new_fact, original.revenue, NULL)", "NULL"),
        build_delta_sql("before", "NULL", "-before.revenue"),
        build_delta_sql("after", "NULL", "after.revenue"),
    ]
    deltas_df = changes.selectExpr(f"inline(array({', '.join(delta_exprs)}))")
    grouped = deltas_df.filter("report_date IS NOT NULL").groupBy(
        "market_id", "report_date"
    )
    totals = [
        money_sum(name).alias(name) for name in ("original_move", "corrected_move")
    ]
    return grouped.agg(*totals).filter("original_move != 0 OR corrected_move != 0")
