"""Daily aggregate storage: facts are rolled up once, then read by month or as of a past date."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE, first_flag, flag_order, money_sum
from tillcast.functions.arrays import array_sum
from tillcast.functions.dates import utc_date
from tillcast.functions.days import count_days_before, days_before
from tillcast.operators.rollup import pack_series
from tillcast.operators.segments import SegmentMap
from tillcast.operators.skew import (
    build_bloom_filter,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from tillcast.operators.tails import is_pending_on, advance_tails
from tillcast.rules import CONTEXT_DAYS, MARKET_KEY
from tillcast.sources import files
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.monthly_log import MAX_CHUNKS, MonthlyLog, overwrite_partitions
from tillcast.sources.tables import create_small_df
from tillcast.sources.workspace import checkpoint_reliably

# A load keeps the `row_seq` of the row that supplied its flag, so it can be aggregated like a fact.
DAY_FIELDS = f"report_date date, revenue {MONEY_TYPE}, flag boolean, row_seq bigint"
LOAD_SCHEMA = (
    f"market_id bigint, subscription_type bigint, load_date date, {DAY_FIELDS}, n_rows bigint,"
    " month int, batch bigint"
)
SPAN_SCHEMA = (
    "market_id bigint, subscription_type bigint, first_month int, last_month int"
)
TAIL_SCHEMA = (
    f"market_id bigint, days array<struct<{DAY_FIELDS}>>, known_on date, batch bigint"
)

# Keys cannot be null, so spans use this sentinel for loads with no subscription type.
UNTYPED = -(2**63)
SPAN_KEY = [*MARKET_KEY, "subscription_type"]

# Skew threshold: a market with more facts in a batch is pre-aggregated before repartitioning.
CROWDED_ROWS = 50_000

# Maximum number of tail versions built in one pass over the loads.
VERSIONS_PER_PASS = 32


def to_month_index(day: date) -> int:
    """Convert a date to a month index that is consecutive across years."""
    return 12 * day.year + day.month - 1


class DayStore:
    """Incremental daily aggregates ("loads") per market and load date, partitioned by report month.

    Sums and first flags are mergeable, so a batch only appends its own loads, even for
    late-arriving rows. With `by_type`, subscription types are stored separately, which supports any
    segment map. `spans` tracks the first and last month of each market and type, and committing it
    makes the batch visible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_pieces: int = MAX_CHUNKS,
        by_type: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.by_type = by_type
        self.log = MonthlyLog(
            spark, f"{path}/loads", LOAD_SCHEMA, MARKET_KEY, max_pieces
        )
        self.spans = KeyedTable(spark, f"{path}/spans", SPAN_SCHEMA, SPAN_KEY)

    def append(self, facts: DataFrame, batch: int, in_bulk: bool = False) -> None:
        """Append facts that are in no other batch. Appending the last batch again replaces it.

        Aggregating by type barely reduces the row count. `in_bulk` shuffles the rows once, by
        market, then aggregates and writes them within those partitions.
        """
        if not self.by_type:
            facts = facts.withColumn("subscription_type", F.lit(None).cast("bigint"))
        keys = [*SPAN_KEY, utc_date("loaded_at").alias("load_date"), "report_date"]
        rows_df = facts.select(
            *keys, "revenue", "flag", "row_seq", F.lit(1).alias("n_rows")
        )
        loads_df = _aggregate_daily_loads(
            _partition_by_market(rows_df) if in_bulk else rows_df
        )
        month = 12 * F.year("report_date") + F.month("report_date") - 1
        appended_df = self.log.append(
            loads_df.withColumn("month", month), batch, in_bulk
        )
        type_code = F.coalesce("subscription_type", F.lit(UNTYPED))
        previous_spans_df = self.spans.read(batch)
        spans = previous_spans_df.union(
            appended_df.select("market_id", type_code, "month", "month")
        ).groupBy(*SPAN_KEY)
        spans = spans.agg(F.min("first_month"), F.max("last_month"))
        self.spans.commit(
            spans.toDF(*previous_spans_df.columns).subtract(previous_spans_df), batch
        )

    def last_batch(self) -> int:
        """Return the number of the last committed batch, or -1 if there is none."""
        return self.spans.versions.next_number() - 1

    def loads(self) -> DataFrame:
        """Read all loads. Filtering on `month` prunes partitions."""
        return self.log.read(self.last_batch())

    def series_around(
        self,
        as_of: date,
        lookback_days: int,
        horizon_days: int,
        segments: SegmentMap | None = None,
        min_rows: int = 0,
    ) -> DataFrame:
        """Read each market's daily series around `as_of`.

        `days` includes the last `lookback_days` before that date and `horizon_days` from it onward.
        With `segments`, `segment_days` includes each segment's own last `lookback_days`. The days
        before `as_of` cover at least `min_rows` facts, if the market has that many.

        The months needed for a gap-free series are read for all markets. The range is then doubled,
        first forwards and then backwards, only for markets that still lack data and have more
        outside the range. A market with an incomplete horizon has no plan, so its history is not
        extended. A segment is not searched before its first month, or at all if it has no data.
        """
        if segments and not self.by_type:
            raise ValueError("segments can only be read from a store by type")
        batch, day = self.last_batch(), F.lit(as_of)

        def extend_series(
            series_df: DataFrame, months: range, market_range: tuple | None = None
        ) -> DataFrame:
            loads_df = self.log.read(batch, months)
            if market_range:
                # Files are sorted by market, so the range filter also skips row groups.
                loads_df = prefilter_by_keys(
                    loads_df.filter(F.col("market_id").between(*market_range)),
                    series_df,
                    MARKET_KEY,
                )
            extended_df = _merge_series(
                series_df, pack_series(loads_df, MARKET_KEY, segments, weight="n_rows")
            )
            lacks_plan = (
                F.size("days") - count_days_before(F.col("days"), day) < horizon_days
            )
            earliest_month = _earliest_required_month(
                day, lookback_days, min_rows, segments is not None
            )
            extended_df = extended_df.withColumn(
                "newest", F.when(lacks_plan, F.col("last_month"))
            )
            return checkpoint_reliably(
                extended_df.withColumn("oldest", F.when(~lacks_plan, earliest_month))
            )

        first_month, last_month = (
            to_month_index(as_of + timedelta(n))
            for n in (-lookback_days, horizon_days - 1)
        )
        series_df = extend_series(
            self._without_days(segments), range(first_month, last_month + 1)
        )
        series_df = _expand_month_range(
            series_df, extend_series, F.col("newest"), last_month, 1
        )
        series_df = _expand_month_range(
            series_df, extend_series, F.col("oldest"), first_month, -1
        )
        return series_df.select(
            "market_id", "days", *(["segment_days"] if segments else [])
        )

    def _without_days(self, segments: SegmentMap | None) -> DataFrame:
        """Build an empty series per market, with its month span and each segment's first month."""
        columns = {
            "first_month": F.min("first_month"),
            "last_month": F.max("last_month"),
            "days": F.array(),
        }
        if segments:
            start_months = [
                F.when(segments.holds(name), F.col("first_month"))
                for name in segments.names
            ]
            columns["segment_starts"] = F.array(*map(F.min, start_months))
            columns["segment_days"] = F.array_repeat(F.array(), len(start_months))
        by_market = self.spans.read().groupBy(*MARKET_KEY)
        return by_market.agg(*[column.alias(name) for name, column in columns.items()])


class RecentDaysStore:
    """Point-in-time versions of each market's latest `depth` days, one per requested date.

    The version `known_on` a date contains the days before it, using only rows loaded before it.
    `depth` counts daily rows, not calendar days. A new version is built incrementally by applying
    the missing loads to the nearest stored version, so only the first needs a full history scan.
    """

    def __init__(self, days: DayStore, depth: int = CONTEXT_DAYS):
        self.spark = days.spark
        self.days = days
        self.depth = depth
        self.path = f"{days.path}/tails_of_{depth}"

    def known_on(self, dates: Sequence[date]) -> DataFrame:
        """Return `days` per date and market with data by then, building missing versions first.

        Each version records the last batch it includes. It is rebuilt after a newer batch, because
        a late-arriving file may contain rows with much older load dates.
        """
        batch, batch_by_date = self.days.last_batch(), self._stored()
        missing_dates = sorted(
            {day for day in dates if batch_by_date.get(day) != batch}
        )
        for chunk in batched(missing_dates, VERSIONS_PER_PASS):
            self._make(chunk, batch, batch_by_date)
            batch_by_date |= dict.fromkeys(chunk, batch)
        return self._read(dates, batch)

    def _make(
        self, dates: Sequence[date], batch: int, batch_by_date: dict[date, int]
    ) -> None:
        loads_df = self.days.loads()
        base_df = self._read([], batch)
        if base_date := max(
            (day for day in batch_by_date if day <= dates[0]), default=None
        ):
            base_df = self._read([base_date], batch_by_date[base_date])
            loads_df = loads_df.filter(
                is_pending_on(base_date) | (F.col("batch") > batch_by_date[base_date])
            )
        tails_df = advance_tails(base_df, loads_df, dates, self.depth).withColumn(
            "batch", F.lit(batch)
        )
        overwrite_partitions(tails_df, self.path, "known_on", "batch")
        for day in dates:
            files.mark(self.spark, f"{self.path}/_versions/{day}_{batch:012d}")

    def _stored(self) -> dict[date, int]:
        """Map each date to the last batch included in its latest complete version."""
        markers = (
            name.split("_")
            for name in files.names_in(self.spark, f"{self.path}/_versions")
        )
        return {date.fromisoformat(day): int(batch) for day, batch in markers}

    def _read(self, dates: Sequence[date], batch: int) -> DataFrame:
        partition_paths = {f"{self.path}/known_on={day}/batch={batch}" for day in dates}
        if not (
            partition_paths := [
                path for path in partition_paths if files.exists(self.spark, path)
            ]
        ):
            return create_small_df(self.spark, [], TAIL_SCHEMA).drop("batch")
        reader = self.spark.read.schema(TAIL_SCHEMA).option("basePath", self.path)
        return reader.parquet(*partition_paths).drop("batch")


def _aggregate_daily_loads(df: DataFrame) -> DataFrame:
    return df.groupBy(*SPAN_KEY, "load_date", "report_date").agg(
        money_sum().alias("revenue"),
        first_flag().alias("flag"),
        F.min(flag_order()).alias("row_seq"),
        F.sum("n_rows").alias("n_rows"),
    )


def _partition_by_market(df: DataFrame) -> DataFrame:
    """Repartition by market, pre-aggregating the rows of skewed markets."""
    skewed_keys_df = (
        df.groupBy(*MARKET_KEY).count().filter(F.col("count") > CROWDED_ROWS)
    )
    skewed_df, regular_df = split_by_bloom_filter(
        df,
        checkpoint_reliably(build_bloom_filter(skewed_keys_df, MARKET_KEY)),
        MARKET_KEY,
    )
    return regular_df.unionByName(_aggregate_daily_loads(skewed_df)).repartition(
        *MARKET_KEY
    )


def _merge_series(series_df: DataFrame, additional_df: DataFrame) -> DataFrame:
    """Merge the days from additional months into each market's series."""

    def merge_days(days: Column, additional_days: Column) -> Column:
        return F.sort_array(F.concat(days, F.coalesce(additional_days, F.array())))

    merged_columns = {"days": merge_days(F.col("days"), F.col("more.days"))}
    if "segment_days" in additional_df.columns:
        merged_columns["segment_days"] = F.transform(
            "segment_days",
            lambda days, index: merge_days(days, F.get("more.segment_days", index)),
        )
    additional_df = additional_df.select(
        "market_id", F.struct(*merged_columns).alias("more")
    )
    return (
        series_df.join(additional_df, "market_id", "left")
        .withColumns(merged_columns)
        .drop("more")
    )


def _earliest_required_month(
    as_of: Column, n_days: int, min_rows: int, has_segments: bool
) -> Column:
    """Return the earliest month that may hold history a series needs, or null if it has enough."""
    history = days_before(F.col("days"), as_of)
    lacks_history = (F.size(history) < n_days) | (
        array_sum(history.n_rows, "bigint") < min_rows
    )
    earliest_month = F.when(lacks_history, F.col("first_month"))
    if not has_segments:
        return earliest_month

    def first_month_if_incomplete(days: Column, first_month: Column) -> Column:
        return F.when(count_days_before(days, as_of) < n_days, first_month)

    return earliest_month.otherwise(
        F.array_min(
            F.zip_with("segment_days", "segment_starts", first_month_if_incomplete)
        )
    )


def _expand_month_range(
    series_df: DataFrame,
    extend_series: Callable[..., DataFrame],
    target_month: Column,
    boundary_month: int,
    direction: int,
) -> DataFrame:
    """Extend each series past `boundary_month` until its `target_month` is reached or is null."""
    complete_dfs, months_read = [], 0
    while True:
        needs_more = (
            direction * (target_month - boundary_month) > months_read
        ).eqNullSafe(True)
        incomplete_df = series_df.filter(needs_more)
        min_market_id, max_market_id = incomplete_df.agg(
            F.min("market_id"), F.max("market_id")
        ).first()
        if min_market_id is None:
            return reduce(DataFrame.union, complete_dfs, series_df)
        complete_dfs.append(series_df.filter(~needs_more))
        first_month, last_month = sorted(
            [
                boundary_month + direction * (months_read + 1),
                boundary_month + direction * (2 * months_read + 1),
            ]
        )
        series_df = extend_series(
            incomplete_df,
            range(first_month, last_month + 1),
            (min_market_id, max_market_id),
        )
        months_read = 2 * months_read + 1
