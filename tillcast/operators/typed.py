"""User-defined forecasters that receive a market's history by subscription type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.days import days_before
from tillcast.operators.forecasters import Forecaster, validate_predictions
from tillcast.operators.rollup import pack_typed_series
from tillcast.rules import CONTEXT_DAYS, MARKET_KEY, WEEK

TYPE_DAYS_SCHEMA = (
    "array<struct<report_date: date, subscription_type: bigint, revenue: double, flag: boolean,"
    " row_seq: bigint, n_rows: bigint>>"
)

# Smoothing factor for `smooth_each_type`: the fraction of a day's error added to each component.
GAIN = 0.1


@dataclass(frozen=True)
class TypedForecaster(Forecaster):
    """Applies a Python function of (horizon, history, plan) to each market's history by type.

    `history` is a pandas DataFrame with one row per `report_date` before the as-of date and
    `subscription_type` (including null and unmapped types), sorted by those columns. Each row has
    the summed `revenue`, the first `flag`, that flag's `row_seq`, and `n_rows`, so re-aggregating
    any set of types gives the same daily rollup as aggregating its facts. `plan` holds the planned
    flags, indexed by forecast date.

    A task receives about one row per date and type for a market, however skewed the facts are.
    The plan is passed in the same row as the history.
    """

    function: Callable[[int, pd.DataFrame, pd.Series], Sequence[float]]
    name: str = "typed"

    def pack(
        self, facts: DataFrame, keys: Sequence[str] = MARKET_KEY, **counts: Column
    ) -> DataFrame:
        return pack_typed_series(facts, keys, **counts)

    def forecast(self, runs: DataFrame, steps: int | None = None) -> DataFrame:
        """Add `predictions`. The function always gets the whole plan, as it may look ahead."""
        return super().forecast(runs).drop("type_days")

    def predictions(self, plan: Column) -> Column:
        function = self.function

        def predict(run: pa.StructScalar) -> np.ndarray:
            flags = run["plan"].as_py()
            dates = np.datetime64(run["as_of"].as_py()) + np.arange(len(flags))
            plan_flags = pd.Series(
                flags, pd.DatetimeIndex(dates, name="forecast_date"), bool
            )
            history = _to_pandas(run["history"].values)
            return validate_predictions(
                function(len(flags), history, plan_flags), len(flags)
            )

        @F.arrow_udf("array<double>")
        def typed_forecast(runs: pa.Array) -> pa.Array:
            results = [predict(run) if run.is_valid else None for run in runs]
            return pa.array(results, pa.list_(pa.float64()))

        history = days_before(F.col("type_days"), F.col("as_of")).cast(TYPE_DAYS_SCHEMA)
        run = F.struct("as_of", plan.alias("plan"), history.alias("history"))
        return typed_forecast(F.when(plan.isNotNull(), run))


def smooth_each_type(
    horizon: int, history: pd.DataFrame, plan: pd.Series
) -> np.ndarray:
    """Sum baseline exponential smoothing forecasts over types with at least 31 days of history.

    Each forecast is a level plus weekday and flag effects. The level starts at the type's first
    revenue, and each component is then updated by a tenth of each day's error.
    """
    weekdays = history["report_date"].dt.weekday.to_numpy()
    revenue = history["revenue"].to_numpy()
    flags = history["flag"].to_numpy(bool, na_value=False)
    types, _ = pd.factorize(history["subscription_type"], use_na_sentinel=False)
    plan_weekdays = plan.index.weekday.to_numpy()
    plan_flags = plan.to_numpy()
    total = np.zeros(horizon)
    for mask in (
        types == code for code in np.flatnonzero(np.bincount(types) >= CONTEXT_DAYS)
    ):
        level = float(revenue[mask][0])
        weekday_effects = [0.0] * WEEK
        flag_effect = 0.0
        days = zip(
            weekdays[mask].tolist(), revenue[mask].tolist(), flags[mask].tolist()
        )
        for weekday, actual, flag in days:
            update = GAIN * (
                actual - (level + weekday_effects[weekday] + flag * flag_effect)
            )
            level = level + update
            flag_effect = flag_effect + flag * update
            weekday_effects[weekday] += update
        total += (
            level + np.take(weekday_effects, plan_weekdays) + plan_flags * flag_effect
        )
    return total


def _to_pandas(days: pa.StructArray) -> pd.DataFrame:
    nullable_types = {pa.int64(): pd.Int64Dtype(), pa.bool_(): pd.BooleanDtype()}
    batch = pa.RecordBatch.from_struct_array(days)
    return batch.to_pandas(
        date_as_object=False, types_mapper=nullable_types.get, use_threads=False
    )
