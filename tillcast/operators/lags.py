"""Build model feature vectors as Spark arrays.

A series is flattened into (revenue, flag) pairs in descending date order, so the lag features for
any day are a single array slice. This needs no shuffle or sort, and is much cheaper than 60 window
functions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import with_pushdown_barrier
from tillcast.rules import LAGS, MARKET_KEY

# Names of the lag features, which follow the current day's flag in the feature vector.
LAG_NAMES = [
    f"{name}_lag_{lag}" for lag in range(1, LAGS + 1) for name in ("revenue", "flag")
]


def examples(
    series: DataFrame, keys: Sequence[str] = MARKET_KEY, lag_offset: int = 0
) -> DataFrame:
    """Return one example per day with complete features, as vector `x` and revenue label `actual`.

    The lags skip the `lag_offset` rows just before each day, but those rows must still have a
    non-null flag.
    """
    window_size = 1 + lag_offset + LAGS
    flag_is_null = F.expr("transform(reverse(days.flag), flag -> flag IS NULL)")
    flattened_df = series.select(
        "*",
        with_pushdown_barrier(
            pairs=_flatten_lag_pairs("days"), lacks_flag=flag_is_null
        ),
    )
    days_df = flattened_df.selectExpr("*", "posexplode(reverse(days)) AS (age, day)")
    complete_df = days_df.filter(
        f"age + {window_size} <= size(lacks_flag)"
        f" AND NOT array_contains(slice(lacks_flag, age + 1, {window_size}), true)"
    )
    lags_sql = f"slice(pairs, 2 * (age + 1 + {lag_offset}) + 1, {2 * LAGS})"
    return complete_df.selectExpr(
        *keys,
        "day.report_date",
        "day.revenue AS actual",
        f"array(double(day.flag)) || {lags_sql} AS x",
    )


def examples_before(
    series: DataFrame, end_date: date, lag_offset: int = 0
) -> DataFrame:
    """Return the `examples` dated strictly before `end_date`."""
    return examples(series, lag_offset=lag_offset).filter(
        F.col("report_date") < end_date
    )


def first_step_input(context_col: str = "context", lag_offset: int = 1) -> Column:
    """Build the feature vector for a run's first step: the first planned flag, then the lags."""
    lags = F.slice(_flatten_lag_pairs(context_col), 2 * lag_offset + 1, 2 * LAGS)
    return F.concat(F.expr("array(double(plan[0]))"), lags)


def _flatten_lag_pairs(days_col: str) -> Column:
    pair_sql = "array(double(day.revenue), double(day.flag))"
    return F.expr(f"flatten(transform(reverse({days_col}), day -> {pair_sql}))")
