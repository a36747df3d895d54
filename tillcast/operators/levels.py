"""Change point detection that splits each series into periods of stable mean revenue."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE
from tillcast.functions.arrays import array_sum
from tillcast.operators.batches import series_udf
from tillcast.rules import MARKET_KEY

# Relative tolerance within which two costs are treated as equal.
TIE = 1e-10


def detect_level_periods(
    series: DataFrame, min_days: int, penalty: float, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Segment each series optimally and return one row per period, with `level` and `level_ratio`.

    Each period has at least `min_days` days, unless it is the only one. Its cost is the sum of
    squared deviations from its mean, plus `penalty` * series variance * log(series length). Ties
    are broken by the shortest first period, then by the shortest second.
    """

    @series_udf("array<int>")
    def find_breakpoints_udf(revenue):
        return find_optimal_breakpoints(revenue, min_days, penalty)

    def build_period(start: Column, index: Column) -> Column:
        end = F.get("edges", index + 1)
        total_revenue = array_sum(
            F.slice("days", start + 1, end - start).revenue, MONEY_TYPE
        )
        return F.struct(
            F.get("days", start).report_date.alias("start_date"),
            F.get("days", end - 1).report_date.alias("end_date"),
            (end - start).alias("n_days"),
            (total_revenue.cast("double") / (end - start)).alias("level"),
        )

    # Subtract as decimals before casting to double to preserve cent precision for large revenues.
    relative_revenue = F.expr(
        "transform(days, day -> double(day.revenue - days[0].revenue))"
    )
    breakpoints_df = series.withColumn("changes", relative_revenue).withColumn(
        "edges", find_breakpoints_udf("changes")
    )
    periods = F.transform(F.slice("edges", 1, F.size("edges") - 1), build_period)
    periods_df = breakpoints_df.select(*keys, periods.alias("periods"))
    return periods_df.select(
        "*", F.posexplode_outer("periods").alias("at", "own")
    ).selectExpr(
        *keys,
        "own.*",
        "try_divide(own.level, get(periods, at - 1).level) AS level_ratio",
    )


def find_optimal_breakpoints(
    values: np.ndarray, min_days: int, penalty: float
) -> list[int]:
    """Return each period's start index, then the last one's end, using dynamic programming."""
    n = len(values)
    if n < 2 * min_days or values.min() == values.max():
        return [0, n]
    standardized = (values - values.mean()) / values.std()
    prefix_sums, prefix_squares = (
        np.append(0, np.cumsum(terms)) for terms in (standardized, standardized**2)
    )
    lengths = np.arange(min_days, n + 1)
    period_penalty = penalty * np.log(n)

    def compute_period_costs(start: int) -> np.ndarray:
        ends = slice(start + min_days, None)
        period_sums = prefix_sums[ends] - prefix_sums[start]
        return (
            prefix_squares[ends]
            - prefix_squares[start]
            - period_sums**2 / lengths[: len(period_sums)]
            + period_penalty
        )

    min_suffix_cost = np.append(np.full(n, np.inf), 0)
    for start in range(n - min_days, -1, -1):
        min_suffix_cost[start] = (
            compute_period_costs(start) + min_suffix_cost[start + min_days :]
        ).min()

    breakpoints = [0]
    cost_budget = min_suffix_cost[0] * (1 + TIE)
    while (start := breakpoints[-1]) < n:
        costs = compute_period_costs(start)
        total_costs = costs + min_suffix_cost[start + min_days :]
        shortest_index = int(
            np.argmax(total_costs <= max(cost_budget, total_costs.min()))
        )
        breakpoints.append(start + min_days + shortest_index)
        cost_budget -= costs[shortest_index]
    return breakpoints
