"""Daily revenue restatements, updated incrementally from the fact and correction feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE
from tillcast.operators.ledger import compute_revenue_deltas
from tillcast.operators.skew import prefilter_by_keys
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.ledgers import ROWS_PER_DAY
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder, staged
from tillcast.streaming.feeds import process_change_feeds

DAY_KEY = ["market_id", "report_date"]
ORIGINAL_SCHEMA = f"market_id bigint, report_date date, original {MONEY_TYPE}"
RESTATED_SCHEMA = f"{ORIGINAL_SCHEMA}, corrected {MONEY_TYPE}"


def stream_corrected_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `restated_days`: the days whose corrected revenue differs from the original.

    Facts and corrections may keep arriving in any order. A new fact adds to its day's original
    total. When a row changes, its old amount is subtracted and its new amount is added. Each batch
    reads only the buckets of its own rows and markets, and deletes any day whose corrected revenue
    matches the original again.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/restated_days"
    bucket_spec = BucketSpec("market_id", tables.size("offer_revenue") // ROWS_PER_DAY)
    original_table = KeyedTable(
        spark, f"{folder}/originals", ORIGINAL_SCHEMA, DAY_KEY, division=bucket_spec
    )
    restated_table = KeyedTable(
        spark, f"{folder}/table", RESTATED_SCHEMA, DAY_KEY, division=bucket_spec
    )

    def update_restatements(changes_df: DataFrame, batch_id: int) -> None:
        with staged(spark, compute_revenue_deltas(changes_df)) as deltas_df:
            stored_dfs = (
                table.read(batch_id, near=deltas_df)
                for table in (original_table, restated_table)
            )
            daily_df = _apply_revenue_deltas(deltas_df, *stored_dfs)
            restated_table.commit(
                daily_df, batch_id, removed=F.col("original") == F.col("corrected")
            )
            original_table.commit(daily_df.filter("original_move != 0"), batch_id)

    process_change_feeds(tables, folder, update_restatements, files_per_batch)
    return restated_table.read()


def _apply_revenue_deltas(
    deltas_df: DataFrame, original_df: DataFrame, restated_df: DataFrame
) -> DataFrame:
    """Add the deltas to the stored original and corrected revenue of each affected day."""
    joined_df = deltas_df.join(
        prefilter_by_keys(original_df, deltas_df, DAY_KEY), DAY_KEY, "left"
    )
    joined_df = joined_df.join(
        prefilter_by_keys(restated_df, deltas_df, DAY_KEY).drop("original"),
        DAY_KEY,
        "left",
    )
    return joined_df.selectExpr(
        *DAY_KEY,
        "original_move",
        f"CAST(coalesce(original, 0) + original_move AS {MONEY_TYPE}) AS original",
        f"CAST(coalesce(corrected, original, 0) + corrected_move AS {MONEY_TYPE}) AS corrected",
    )
