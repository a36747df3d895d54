"""The persisted ledger of facts and corrections, and the daily aggregates maintained from it."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, first_flag, flag_order, money_sum
from tillcast.operators.corrections import build_conflict_bloom_filter
from tillcast.operators.ledger import build_initial_entries, ledger_changes
from tillcast.operators.rollup import roll_up_days
from tillcast.operators.skew import prefilter_by_keys, split_by_bloom_filter
from tillcast.rules import MARKET_KEY
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.tables import FACT_VALUES_SCHEMA
from tillcast.sources.workspace import staged

LEDGER_SCHEMA = (
    f"row_seq bigint, original struct<{FACT_VALUES_SCHEMA}, loaded_at timestamp>,"
    " correction struct<issued_at timestamp, correction_id bigint, is_delete boolean,"
    f" {FACT_VALUES_SCHEMA}>"
)

# A large ledger colocates ranges of about half a million consecutive source rows.
RUN_BITS = 19

# Minimum number of facts in a batch for it to be worth splitting off those that need no merge.
LARGE_BATCH = 500_000

# Approximate number of fact rows per daily total, used to size the daily tables.
ROWS_PER_DAY = 10

# Keys cannot be null, so dates are keyed as days since the epoch, with this sentinel for nulls.
UNDATED = -(2**31)
DAY_KEY = ["market_id", "day_no"]
ROW_SCHEMA = (
    "day_no int, row_seq bigint, market_id bigint, revenue decimal(18,2), flag boolean"
)
DAY_SCHEMA = (
    f"market_id bigint, day_no int, revenue {MONEY_TYPE}, flag boolean, n_rows bigint"
)
ORIGINAL_DAY_SCHEMA = f"market_id bigint, report_date date, revenue {MONEY_TYPE}, flag boolean, row_seq bigint"

SIDES = ("before", "after")


def fact_stats_aggregates(is_fact: Column) -> list[Column]:
    """Return aggregates for the facts' `row_seq` range (`lowest`, `highest`) and count (`size`)."""
    row_seq = F.when(is_fact, F.col("row_seq"))
    fact_count = F.count_if(is_fact).alias("size")
    return [F.min(row_seq).alias("lowest"), F.max(row_seq).alias("highest"), fact_count]


class FactLedger(KeyedTable):
    """The ledger table described in `operators.ledger`, sized for about `n_bytes` of facts."""

    def __init__(self, spark: SparkSession, path: str, n_bytes: int):
        bucket_spec = BucketSpec("row_seq", n_bytes, RUN_BITS)
        super().__init__(spark, path, LEDGER_SCHEMA, ["row_seq"], division=bucket_spec)

    @contextmanager
    def changes(
        self,
        facts: DataFrame,
        corrections: DataFrame,
        number: int | None = None,
        stats: Mapping[str, int | None] | None = None,
    ) -> Iterator[DataFrame]:
        """Yield a batch's change set for commit `number`, which defaults to the next commit.

        New facts can touch every bucket, but their `row_seq` is usually above all stored rows, so
        a range filter lets Parquet skip the older files. Corrections read their own buckets, both
        inside and outside that range.

        In a large batch, only duplicate, corrected or already stored facts are shuffled and merged.
        The rest skip the shuffle and are marked `in_order`. The result is cheap to read repeatedly
        and is valid only inside the `with` block.

        Pass the result of `fact_stats_aggregates` as `stats` to avoid an extra scan of the facts.
        """
        stats = stats or facts.agg(*fact_stats_aggregates(F.lit(True))).first().asDict()
        min_seq = stats["lowest"]
        max_seq = stats["highest"]
        fact_count = stats["size"]
        in_range = (
            F.lit(False)
            if min_seq is None
            else F.col("row_seq").between(min_seq, max_seq)
        )
        lookup_keys = (
            facts.select("row_seq")
            .union(corrections.select("row_seq"))
            .filter(in_range)
        )
        in_range_df = self.read(number, near=lookup_keys).filter(in_range)
        out_of_range_df = self.read(number, near=corrections).filter(~in_range)
        with ExitStack() as stack:
            insert_only_df = None
            if fact_count >= LARGE_BATCH:
                rows_per_task = fact_count // facts.rdd.getNumPartitions()
                existing_keys = prefilter_by_keys(
                    in_range_df.select(*self.keys), facts, self.keys
                )
                bloom_filter = build_conflict_bloom_filter(
                    facts, existing_keys.union(corrections.select(*self.keys))
                )
                bloom_filter = stack.enter_context(staged(self.spark, bloom_filter))
                facts, insert_only_df = split_by_bloom_filter(
                    facts, bloom_filter, self.keys
                )
            merged_df = ledger_changes(
                in_range_df.union(out_of_range_df), facts, corrections
            )
            changes = stack.enter_context(staged(self.spark, merged_df))
            changes = changes.withColumns(
                {"in_order": F.lit(False), "task_rows": F.lit(0)}
            )
            if insert_only_df is not None:
                write_hints = {
                    "in_order": F.lit(True),
                    "task_rows": F.lit(rows_per_task),
                }
                new_entries = build_initial_entries(insert_only_df).withColumns(
                    write_hints
                )
                changes = changes.unionByName(new_entries, allowMissingColumns=True)
            yield changes

    def apply(self, changes: DataFrame, number: int | None = None) -> None:
        """Commit `changes`, which must have been computed for the same commit `number`."""
        self.commit(
            changes, number, in_order=F.col("in_order"), task_rows=F.col("task_rows")
        )


class CorrectedDailyTotals:
    """Daily totals per market over corrected facts, updated incrementally from ledger changes.

    A sum can be retracted, but a first flag cannot: when its row is removed, the next row must be
    looked up. The current rows are therefore also stored by date, and each affected day is
    recomputed from them. Only the affected dates are read, and bucketing by date spreads out the
    rows of any one market.
    """

    def __init__(self, spark: SparkSession, path: str, n_bytes: int):
        self.spark = spark
        by_date = BucketSpec("day_no", n_bytes)
        by_market = BucketSpec(*MARKET_KEY, n_bytes // ROWS_PER_DAY)
        row_key = ["day_no", "row_seq"]
        self.rows = KeyedTable(
            spark, f"{path}/rows", ROW_SCHEMA, row_key, division=by_date
        )
        self.days = KeyedTable(
            spark, f"{path}/days", DAY_SCHEMA, DAY_KEY, division=by_market
        )

    def apply(self, changes: DataFrame, number: int) -> None:
        """Apply ledger changes as commit `number`, deleting days that have no rows left.

        The first commit writes every day and deletes none, so it skips the affected-key join.
        """
        deltas = _to_row_deltas(changes)
        self.rows.commit(
            deltas,
            number,
            F.col("leaves"),
            in_order=F.col("in_order"),
            task_rows=F.col("task_rows"),
        )
        if self.rows.versions.latest(number) is None:
            self.days.commit(_aggregate_daily(self.rows.read(number + 1)), number)
            return
        row_images = [
            changes.filter(f"{side} IS NOT NULL").select(f"{side}.*") for side in SIDES
        ]
        day_keys = DataFrame.union(*row_images).selectExpr(
            "market_id", _day_number_expr("report_date")
        )
        with staged(self.spark, day_keys.distinct()) as affected_keys:
            daily_df = _aggregate_daily(
                prefilter_by_keys(
                    self.rows.read(number + 1, near=affected_keys),
                    affected_keys,
                    DAY_KEY,
                )
            )
            self.days.commit(
                affected_keys.join(daily_df, DAY_KEY, "left"),
                number,
                F.isnull("n_rows"),
            )

    def read(self, markets: DataFrame | None = None) -> DataFrame:
        """Read daily totals for `markets` (default: all). Null dates form one group per market."""
        daily_df = self.days.read(near=markets)
        if markets is not None:
            daily_df = prefilter_by_keys(daily_df, markets, MARKET_KEY).join(
                markets, "market_id", "left_semi"
            )
        report_date = F.date_from_unix_date(F.nullif("day_no", F.lit(UNDATED)))
        return daily_df.withColumn("report_date", report_date).drop("day_no")


class OriginalDailyTotals:
    """Daily totals per market over uncorrected facts, updated incrementally from ledger changes.

    Original facts are append-only, so each total stores the `row_seq` that supplied its flag and
    stands in for that row when it is re-aggregated with new facts.
    """

    def __init__(self, spark: SparkSession, path: str, n_bytes: int):
        by_market = BucketSpec(*MARKET_KEY, n_bytes // ROWS_PER_DAY)
        key_cols = [*MARKET_KEY, "report_date"]
        self.days = KeyedTable(
            spark, path, ORIGINAL_DAY_SCHEMA, key_cols, division=by_market
        )

    def apply(self, changes: DataFrame, number: int) -> None:
        """Upsert the daily totals affected by the new facts in `changes`, as commit `number`."""
        facts = changes.filter("is_new_fact").select("row_seq", "original.*")
        facts = facts.select(*self.days.schema.names)
        existing_df = prefilter_by_keys(
            self.days.read(number, near=facts), facts, self.days.keys
        )
        self.days.commit(
            roll_up_days(existing_df.union(facts), row_seq=F.min(flag_order())), number
        )

    def read(self, markets: DataFrame | None = None) -> DataFrame:
        """Read daily totals for `markets` (default: all)."""
        daily_df = self.days.read(near=markets)
        if markets is None:
            return daily_df
        return prefilter_by_keys(daily_df, markets, MARKET_KEY).join(
            markets, "market_id", "left_semi"
        )


def _day_number_expr(report_date: str) -> str:
    return f"coalesce(unix_date({report_date}), {UNDATED}) AS day_no"


def _aggregate_daily(df: DataFrame) -> DataFrame:
    grouped = df.filter("market_id IS NOT NULL").groupBy(*DAY_KEY)
    return grouped.agg(
        money_sum().alias("revenue"),
        first_flag().alias("flag"),
        F.count("*").alias("n_rows"),
    )


def _to_row_deltas(changes: DataFrame) -> DataFrame:
    """Emit an upsert for each row's new date and a delete (`leaves`) for a different old date."""
    image_exprs = [
        f"""IF({side} IS NULL, NULL, struct({_day_number_expr(f"{side}.report_date")}, {side}.market_id,
            {side}.revenue, {side}.flag, {side == "before"} AS leaves)) AS {side}"""
        for side in SIDES
    ]
    deltas_expr = "array(after, IF(before.day_no <=> after.day_no, NULL, before))"
    passthrough_cols = "row_seq", "in_order", "task_rows"
    images_df = changes.selectExpr(*passthrough_cols, *image_exprs)
    return images_df.selectExpr(*passthrough_cols, f"inline({deltas_expr})").filter(
        "leaves IS NOT NULL"
    )
