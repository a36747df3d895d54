"""Build and validate runs. A run is a series split at an as-of date, with all inputs in one row.

Splitting adds these columns to a series:

- `as_of`: the first date to predict;
- `history_days`: the number of days before `as_of`;
- `context`: the latest 31 of those days;
- `upcoming`: the days from `as_of` onward, up to the maximum horizon;
- `segment_contexts`: the context for each segment, if the series has segments.

Days are indexed by position, so a missing date shifts lags and plans but never the forecast dates.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum, with_pushdown_barrier, last_n
from tillcast.functions.dates import forecast_date
from tillcast.functions.days import count_days_before, days_before
from tillcast.rules import CONTEXT_DAYS, MARKET_KEY, MAX_HORIZON, OK, validate_horizon


def history() -> Column:
    """Return all of a run's days before `as_of`."""
    return F.slice("days", 1, F.col("history_days"))


def history_rows() -> Column:
    """Return the number of fact rows in a run's history."""
    return array_sum(history().n_rows, "bigint")


def cut(dated_series: DataFrame) -> DataFrame:
    """Split each row's series at that row's `as_of` date."""
    history_days = count_days_before(F.col("days"), F.col("as_of"))
    return _split_at_as_of(
        dated_series.select("*", with_pushdown_barrier(history_days=history_days))
    )


def create_runs(series: DataFrame, *as_of_dates: date) -> DataFrame:
    """Create one run per series and as-of date."""
    return cut(series.withColumn("as_of", F.explode(F.lit(list(as_of_dates)))))


def create_runs_from_series_dates(
    series: DataFrame, date_filter: Callable[[Column], Column]
) -> DataFrame:
    """Create one run per series date that matches `date_filter`, without a join or shuffle."""
    exploded_df = series.select(
        "*", F.posexplode("days.report_date").alias("history_days", "as_of")
    )
    return _split_at_as_of(exploded_df.filter(date_filter(F.col("as_of"))))


def with_plan(runs: DataFrame, horizon: int, plan: Column | None = None) -> DataFrame:
    """Add `horizon` and `plan` columns. The plan defaults to the run's upcoming flags."""
    validate_horizon(horizon)
    plan = F.slice("upcoming.flag", 1, horizon) if plan is None else plan
    return runs.withColumns({"horizon": F.lit(horizon), "plan": plan})


def plan_rejection_reason() -> Column:
    """Return the rejection reason for a run's horizon and plan, or null if they are valid."""
    return F.expr(
        f"""CASE WHEN horizon NOT BETWEEN 1 AND {MAX_HORIZON} THEN 'bad_horizon'
                 WHEN size(plan) != horizon THEN 'plan_length'
                 WHEN exists(plan, flag -> flag IS NULL) THEN 'null_plan_flag' END"""
    )


def context_rejection_reason(contexts_sql: str = "array(context)") -> Column:
    """Return the rejection reason for a run's context or an array of contexts, or null if valid."""
    return F.expr(
        f"""CASE WHEN exists({contexts_sql}, days -> size(days) < {CONTEXT_DAYS}) THEN 'short_history'
                 WHEN exists(flatten({contexts_sql}).flag, flag -> flag IS NULL)
                     THEN 'null_history_flag' END"""
    )


def judged_plan() -> Column:
    """Return the run's plan if its `status` is ok, otherwise null."""
    return F.expr(f"IF(status = '{OK}', plan, NULL)")


def filter_accepted(runs: DataFrame) -> DataFrame:
    """Return the runs that passed validation."""
    return runs.filter(F.col("status") == OK)


def assert_all_accepted(runs: DataFrame, keys: Sequence[str] = MARKET_KEY) -> DataFrame:
    """Add a lazy assertion that fails any action, with the reason, if a run was rejected."""
    error_message = F.concat(
        F.lit("cannot forecast "), F.to_json(F.struct(*keys, "as_of", "status"))
    )
    # Apply the assertion as a filter so that column pruning cannot remove it.
    return runs.filter(F.assert_true(F.col("status") == OK, error_message).isNull())


def rejections(runs: DataFrame, keys: Sequence[str] = MARKET_KEY) -> DataFrame:
    """Return the rejected runs with their rejection reason."""
    return runs.filter(F.col("status") != OK).select(
        *keys, "as_of", F.col("status").alias("reason")
    )


def explode_steps(
    runs: DataFrame,
    values: Column | str = "predictions",
    output_col: str = "prediction",
) -> DataFrame:
    """Explode `values` into one row per non-null element, with its `step` and `forecast_date`."""
    # A non-outer explode would make Spark add a non-empty filter, evaluating the array twice.
    steps_df = runs.select(
        "*", F.posexplode_outer(values).alias("step", output_col)
    ).dropna(subset=output_col)
    step = F.col("step") + 1
    return steps_df.withColumns({"step": step, "forecast_date": forecast_date(step)})


def explode_forecasts_by_step(
    runs: DataFrame, forecast_cols: Sequence[str]
) -> DataFrame:
    """Explode several forecast arrays into one row per run and step, null-padding shorter ones."""
    max_length = F.greatest(F.lit(0), *[F.array_size(name) for name in forecast_cols])
    steps_df = explode_steps(
        runs, F.array_repeat(F.lit(True), max_length), "is_step"
    ).drop("is_step")
    return steps_df.withColumns({name: element_at_step(name) for name in forecast_cols})


def element_at_step(values: Column | str) -> Column:
    """Return the array element at the row's 1-based `step`, or null if it is out of bounds."""
    return F.get(values, F.expr("step - 1"))


def append_predicted_days(days: Column) -> Column:
    """Append a run's predicted days to the given historical days, casting revenue to double."""

    def build_day(report_date: Column, revenue: Column, flag: Column) -> Column:
        day_struct = F.struct(report_date, revenue, flag)
        return day_struct.cast(
            "struct<report_date: date, revenue: double, flag: boolean>"
        )

    return F.concat(
        F.transform(
            days, lambda day: build_day(day.report_date, day.revenue, day.flag)
        ),
        F.transform(
            "predictions",
            lambda p, i: build_day(forecast_date(i + 1), p, F.get("plan", i)),
        ),
    )


def _split_at_as_of(runs: DataFrame) -> DataFrame:
    context_size_sql = f"least(history_days, {CONTEXT_DAYS})"
    split_cols = {
        "context": F.expr(
            f"slice(days, history_days - {context_size_sql} + 1, {context_size_sql})"
        ),
        "upcoming": F.expr(f"slice(days, history_days + 1, {MAX_HORIZON})"),
    }
    if "segment_days" in runs.columns:
        split_cols["segment_contexts"] = F.transform(
            "segment_days",
            lambda days: last_n(days_before(days, F.col("as_of")), CONTEXT_DAYS),
        )
    return runs.select("*", with_pushdown_barrier(**split_cols))
