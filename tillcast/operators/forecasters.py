"""Forecasters that produce one prediction per step from a run's history and flag plan.

Each forecaster adds columns to a DataFrame of runs, so multiple forecasters or plans can be
evaluated in a single pass. All steps of a run are computed within one task.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum, with_pushdown_barrier
from tillcast.models.inputs import forecast_recursively
from tillcast.models.networks import SegmentModel
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.batches import RunBatch, series_udf, revenue_and_flags
from tillcast.operators.rollup import pack_series
from tillcast.operators.runs import (
    explode_steps,
    context_rejection_reason,
    create_runs,
    history,
    history_rows,
    judged_plan,
    plan_rejection_reason,
    with_plan,
)
from tillcast.operators.segments import SegmentMap
from tillcast.rules import (
    CONTEXT_DAYS,
    CUSTOM,
    LAG_OFFSET,
    MARKET_KEY,
    MIN_SEGMENTED_ROWS,
    OK,
    REPORT_HORIZON,
    SEGMENTED,
    TOTAL,
)


class Forecaster(ABC):
    """Base class for forecasters. Subclasses only need to implement `predictions`."""

    name = CUSTOM
    segments: SegmentMap | None = None

    def pack(
        self, facts: DataFrame, keys: Sequence[str] = MARKET_KEY, **counts: Column
    ) -> DataFrame:
        """Aggregate facts into this forecaster's input series, with conditional row `counts`."""
        return pack_series(facts, keys, self.segments, **counts)

    def history_fault(self) -> Column:
        """Return the rejection reason if a run's history is insufficient, otherwise null."""
        return context_rejection_reason()

    @abstractmethod
    def predictions(self, plan: Column) -> Column:
        """Return one prediction per flag in `plan`. Pass a null plan for rejected runs."""

    def status(self) -> Column:
        """Return the first validation failure for a run, or `ok`."""
        return F.coalesce(plan_rejection_reason(), self.history_fault(), F.lit(OK))

    def accepted_plan(self) -> Column:
        """Return the run's plan if the run passes validation, otherwise null."""
        return F.when(self.status() == OK, F.col("plan"))

    def judge(self, runs: DataFrame) -> DataFrame:
        """Validate runs that have a `plan` column and add the result as `status`."""
        return runs.withColumn("status", self.status())

    def prepare(
        self,
        facts: DataFrame,
        as_of: date,
        horizon: int = REPORT_HORIZON,
        keys: Sequence[str] = MARKET_KEY,
        plan: Sequence[bool] | None = None,
    ) -> DataFrame:
        """Build and validate one run per key. `plan` defaults to the flags in each key's facts."""
        if plan is not None and len(plan) != horizon:
            raise ValueError(
                f"the plan has {len(plan)} flags for a horizon of {horizon}"
            )
        flags = None if plan is None else F.lit(list(plan)).cast("array<boolean>")
        return self.judge(
            with_plan(create_runs(self.pack(facts, keys), as_of), horizon, flags)
        )

    def forecast(self, runs: DataFrame, steps: int | None = None) -> DataFrame:
        """Add `predictions` to runs that have a `status`. Rejected runs get null.

        No step depends on a later one, so callers can pass `steps` to compute only that many.
        """
        plan = judged_plan() if steps is None else F.slice(judged_plan(), 1, steps)
        return runs.select(
            "*", with_pushdown_barrier(predictions=self.predictions(plan))
        )


@dataclass(frozen=True)
class TreeForecaster(Forecaster):
    """Forecasts the daily total recursively with boosted trees.

    By default the lags skip the most recent row, so a prediction is first used as an input two
    steps later. Set `lag_offset` to 0 to start the lags at the most recent row.
    """

    trees: TreeEnsemble
    lag_offset: int = LAG_OFFSET
    name = TOTAL

    def predictions(self, plan: Column, context: Column | str = "context") -> Column:
        predict = self.trees.predict
        lag_offset = self.lag_offset

        @F.arrow_udf("array<double>")
        def tree_forecast(
            revenue: pa.Array, flags: pa.Array, plans: pa.Array
        ) -> pa.Array:
            runs = RunBatch(plans)
            context_arrays = runs.matrix(revenue, CONTEXT_DAYS), runs.matrix(
                flags, CONTEXT_DAYS
            )
            return runs.answers(
                forecast_recursively(predict, *context_arrays, runs.plans, lag_offset)
            )

        return tree_forecast(*revenue_and_flags(context), plan)

    def forecast_each(
        self,
        series: DataFrame,
        version_cols: Sequence[str],
        as_of: date,
        horizon: int = REPORT_HORIZON,
    ) -> DataFrame:
        """Replace each of `version_cols`, a version of the series' days, with its predictions.

        Each version uses its own plan and becomes null if rejected. Does not trigger a shuffle.
        """
        for name in version_cols:
            runs = with_plan(
                create_runs(series.withColumn("days", F.col(name)), as_of), horizon
            )
            runs = self.forecast(self.judge(runs)).withColumn(
                name, F.col("predictions")
            )
            series = runs.select(*series.columns)
        return series


class SegmentedForecaster(Forecaster):
    """Forecasts each segment recursively with its own network and sums the results."""

    name = SEGMENTED

    def __init__(
        self,
        segments: SegmentMap,
        models: Mapping[str, SegmentModel],
        lag_offset: int = LAG_OFFSET,
    ):
        self.segments = segments
        self.models = segments.in_order(models)
        self.lag_offset = lag_offset

    def history_fault(self) -> Column:
        return segmented_history_rejection_reason(history_rows())

    def predictions(self, plan: Column) -> Column:
        return F.transform(
            self.segment_outputs(plan), lambda outputs: array_sum(outputs)
        )

    def segment_outputs(self, plan: Column) -> Column:
        """Return an array of per-segment predictions for each flag in `plan`."""
        models, lag_offset = self.models, self.lag_offset

        @F.arrow_udf("array<array<double>>")
        def network_forecast(
            revenue: pa.Array, flags: pa.Array, plans: pa.Array
        ) -> pa.Array:
            runs = RunBatch(plans)
            revenue = runs.matrix(revenue, len(models), CONTEXT_DAYS)
            flags = runs.matrix(flags, len(models), CONTEXT_DAYS)
            outputs = [
                forecast_recursively(
                    model.predict, revenue[:, i], flags[:, i], runs.plans, lag_offset
                )
                for i, model in enumerate(models)
            ]
            return runs.answers(np.stack(outputs, axis=-1))

        return network_forecast(*revenue_and_flags(F.flatten("segment_contexts")), plan)

    def by_segment(self, runs: DataFrame) -> DataFrame:
        """Return one row per accepted run, step and `segment`, with `prediction` and `step_total`."""
        outputs = self.segment_outputs(judged_plan())
        steps = explode_steps(runs, outputs, "outputs").withColumn(
            "step_total", array_sum("outputs")
        )
        segment_rows = steps.select(
            "*", F.posexplode("outputs").alias("segment_no", "prediction")
        )
        return segment_rows.withColumn("segment", self.segments.name_at("segment_no"))


@dataclass(frozen=True)
class FunctionForecaster(Forecaster):
    """Forecasts each series with a user-defined function of (horizon, history, plan).

    `history` is a pandas DataFrame of all days before the as-of date, sorted by date, with the
    columns `report_date`, `revenue` and a nullable `flag`. `plan` is a boolean array.
    """

    function: Callable[[int, pd.DataFrame, np.ndarray], Sequence[float]]

    def predictions(self, plan: Column) -> Column:
        function = self.function

        @series_udf("array<double>")
        def custom_forecast(day_numbers, revenue, flags, plan_flags):
            days = pd.DataFrame(
                {
                    "report_date": day_numbers.astype("datetime64[D]"),
                    "revenue": revenue,
                    "flag": pd.arrays.BooleanArray(flags == 1, np.isnan(flags)),
                }
            )
            return validate_predictions(
                function(len(plan_flags), days, plan_flags == 1), len(plan_flags)
            )

        days = history()
        day_numbers = F.transform(days.report_date, F.unix_date)
        return custom_forecast(day_numbers, *revenue_and_flags(days), plan)


def validate_predictions(result: Sequence[float], horizon: int) -> np.ndarray:
    """Return a user function's result as an array, requiring one finite number per step."""
    predictions = np.asarray(result, float).ravel()
    if len(predictions) != horizon:
        raise ValueError(
            f"got {len(predictions)} predictions for a horizon of {horizon}"
        )
    if not np.isfinite(predictions).all():
        raise ValueError("got a prediction that is missing or not finite")
    return predictions


def pack_series_for_forecasters(
    forecasters: Sequence[Forecaster], facts: DataFrame
) -> DataFrame:
    """Build per-market series with every column the forecasters need, using the fewest rollups."""
    packed_dfs = [forecaster.pack(facts) for forecaster in forecasters]
    series = max(packed_dfs, key=lambda df: len(df.columns))
    for packed_df in packed_dfs:
        if missing_cols := [
            name for name in packed_df.columns if name not in series.columns
        ]:
            series = series.join(
                packed_df.select(*MARKET_KEY, *missing_cols), list(MARKET_KEY)
            )
    return series


def segmented_history_rejection_reason(n_rows: Column) -> Column:
    """Return why a run with `n_rows` history rows cannot be forecast by segment, or null."""
    few_rows = F.when(n_rows < MIN_SEGMENTED_ROWS, "few_rows")
    return F.coalesce(few_rows, context_rejection_reason("segment_contexts"))


def median_by_flag(horizon: int, days: pd.DataFrame, plan: np.ndarray) -> np.ndarray:
    """Forecast each step as the median revenue of days with the same flag, as a baseline.

    Falls back to the median of all days if no day has that flag.
    """
    revenue = days["revenue"].to_numpy()
    flags = days["flag"].to_numpy(float, na_value=np.nan)
    revenue_off, revenue_on = (
        revenue[flags == flag] if (flags == flag).any() else revenue for flag in (0, 1)
    )
    return np.where(plan[:horizon], np.median(revenue_on), np.median(revenue_off))
