"""Apply the latest issued correction to each source row, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.dedupe import get_latest_rows, find_duplicate_candidates
from tillcast.operators.rollup import pack_subsets
from tillcast.operators.skew import build_bloom_filter, prefilter_by_keys
from tillcast.rules import MARKET_KEY

VALUE_COLUMNS = ("market_id", "report_date", "subscription_type", "revenue", "flag")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest issued correction per `row_seq`. Supports streaming DataFrames."""
    return get_latest_rows(
        corrections.drop("reason"), ["row_seq"], ["issued_at", "correction_id"]
    )


def deduplicate_facts(facts: DataFrame, *columns: str) -> DataFrame:
    """Select `row_seq` and `columns`, deduplicated on `row_seq`. Duplicates are identical."""
    return facts.select("row_seq", *columns).dropDuplicates(["row_seq"])


def build_conflict_bloom_filter(
    facts: DataFrame, conflicting_rows: DataFrame
) -> DataFrame:
    """Build a Bloom filter of the `row_seq` values that are duplicated or in `conflicting_rows`.

    All other source rows can skip the shuffle.
    """
    conflict_keys = find_duplicate_candidates(facts, "row_seq").union(
        conflicting_rows.select("row_seq")
    )
    return build_bloom_filter(conflict_keys, ["row_seq"])


def filter_affected_markets(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all facts for the source and target markets of the corrections.

    The filter is approximate, so the result may include a few false positives.
    """
    source_markets = prefilter_by_keys(facts, corrections, ["row_seq"]).select(
        *MARKET_KEY
    )
    target_markets = corrections.filter("NOT is_delete").select(*MARKET_KEY)
    return prefilter_by_keys(facts, source_markets.union(target_markets), MARKET_KEY)


def compare_corrected_days(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each market's days before (`old_days`) and after (`new_days`) corrections.

    `touches` counts how often corrections affect the market. Source rows are deduplicated, and a
    row moved between markets affects both. Superseded corrections also count, since an earlier run
    may have applied them.
    """
    latest_corrections = get_latest_corrections(corrections)
    originals = (
        deduplicate_facts(facts, *VALUE_COLUMNS)
        .join(
            latest_corrections.selectExpr("row_seq", "true AS touch"), "row_seq", "left"
        )
        .selectExpr("*", "true AS is_old", "touch IS NULL AS is_new")
    )
    upserts = latest_corrections.filter("NOT is_delete").selectExpr(
        "row_seq", *VALUE_COLUMNS, "true AS is_new"
    )
    target_markets = corrections.filter("NOT is_delete").selectExpr(
        "market_id", "true AS touch"
    )
    combined = originals.unionByName(upserts, allowMissingColumns=True)
    combined = combined.unionByName(target_markets, allowMissingColumns=True)
    subset_filters = {"old_days": F.col("is_old"), "new_days": F.col("is_new")}
    return pack_subsets(
        combined, MARKET_KEY, subset_filters, {"touches": F.col("touch")}
    )
