"""Daily totals versioned by load date (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, flag_order
from tillcast.functions.dates import utc_date
from tillcast.operators.rollup import roll_up_days
from tillcast.operators.skew import prefilter_by_keys

DAY_KEY = ["market_id", "report_date"]
VERSION_KEY = [*DAY_KEY, "valid_from"]

# `flag_seq` is the sequence number of the row that supplied the flag. A late-arriving row replaces
# the flag only if its sequence number is lower.
VERSION_SCHEMA = (
    f"market_id bigint, report_date date, valid_from date, valid_to date, revenue {MONEY_TYPE},"
    " flag boolean, flag_seq bigint"
)


def aggregate_daily_loads(facts: DataFrame) -> DataFrame:
    """Aggregate facts by market, report date and load date (`valid_from`)."""
    dated_facts = facts.withColumn("valid_from", utc_date("loaded_at"))
    return roll_up_days(
        dated_facts, ["market_id", "valid_from"], flag_seq=F.min(flag_order())
    )


def build_version_upserts(
    versions: DataFrame, loads: DataFrame, since: date
) -> DataFrame:
    """Return the versions to upsert: one per day and load date, plus the versions they close.

    `loads` is the output of `aggregate_daily_loads` and must cover everything loaded on or after
    `since`. The version in effect just before `since` already includes all earlier loads, so older
    facts are not rescanned.
    """
    was_current = (F.col("valid_from") < since) & ~(
        F.col("valid_to") < since
    ).eqNullSafe(True)
    base_versions = prefilter_by_keys(
        versions.filter(was_current), loads, DAY_KEY
    ).drop("valid_to")
    combined = base_versions.selectExpr("*", "false AS is_new").unionByName(
        loads.selectExpr("*", "true AS is_new")
    )
    load_window = Window.partitionBy(*DAY_KEY).orderBy("valid_from")
    updated_versions = combined.select(
        *VERSION_KEY,
        F.lead("valid_from").over(load_window).alias("valid_to"),
        F.sum("revenue").over(load_window).cast(MONEY_TYPE).alias("revenue"),
        F.min_by("flag", "flag_seq").over(load_window).alias("flag"),
        F.min("flag_seq").over(load_window).alias("flag_seq"),
        "is_new",
    )
    return updated_versions.filter("is_new OR valid_to IS NOT NULL").drop("is_new")
