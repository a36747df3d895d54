"""What-if analysis: forecast from the same history under alternative flag plans."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum
from tillcast.models.inputs import forecast_recursively
from tillcast.operators.batches import flatten_to_numpy, revenue_and_flags, to_lists
from tillcast.operators.forecasters import Forecaster, TreeForecaster
from tillcast.operators.runs import (
    element_at_step,
    explode_steps,
    append_predicted_days,
)
from tillcast.rules import CONTEXT_DAYS, MARKET_KEY, WEEK


def compare_plans(
    runs: DataFrame,
    forecaster: Forecaster,
    plans: Mapping[str, Column],
    baseline: str,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Return one row per accepted run and named plan, with totals and `gain` over `baseline`."""
    scenarios = [
        F.struct(
            F.lit(name).alias("scenario"),
            plan.alias("flags"),
            forecaster.predictions(plan).alias("predictions"),
        )
        for name, plan in plans.items()
    ]
    scenarios_df = runs.select(*keys, F.array(*scenarios).alias("scenarios"))
    baseline_total = array_sum(
        F.get("scenarios", list(plans).index(baseline)).predictions
    )
    exploded_df = scenarios_df.select(
        *keys, baseline_total.alias("base_total"), F.inline_outer("scenarios")
    )
    horizon_total = array_sum("predictions")
    return exploded_df.select(
        *keys,
        "scenario",
        F.size(F.array_remove("flags", False)).alias("flagged_days"),
        array_sum(F.slice("predictions", 1, WEEK)).alias("week"),
        horizon_total.alias("horizon_total"),
        (horizon_total - F.col("base_total")).alias("gain"),
    )


def compute_single_day_effects(
    runs: DataFrame, forecaster: TreeForecaster, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Compute the same-day and full-horizon effect of each step's flag, per accepted run.

    A flag cannot affect earlier steps, so the counterfactual forecast with the flag inverted reuses
    the planned forecast up to that step. This halves the scoring cost.
    """
    steps_df = explode_steps(
        forecaster.forecast(runs).withColumn(
            "path", append_predicted_days(F.col("context"))
        )
    )
    step = F.col("step")
    planned_flag = element_at_step("plan")
    counterfactual_plan = F.concat(
        F.array(~planned_flag), F.slice("plan", step + 1, F.col("horizon"))
    )
    counterfactual_predictions = forecaster.predictions(
        counterfactual_plan, F.slice("path", step, CONTEXT_DAYS)
    )

    def compute_effect(planned: Column, counterfactual: Column) -> Column:
        return F.when(planned_flag, planned - counterfactual).otherwise(
            counterfactual - planned
        )

    remaining_predictions = F.slice("predictions", step, F.col("horizon"))
    return steps_df.withColumn("other_run", counterfactual_predictions).select(
        *keys,
        "step",
        planned_flag.alias("planned_flag"),
        compute_effect(F.col("prediction"), F.get("other_run", 0)).alias(
            "same_day_effect"
        ),
        compute_effect(array_sum(remaining_predictions), array_sum("other_run")).alias(
            "total_effect"
        ),
    )


def build_greedy_plans(
    runs: DataFrame,
    forecaster: TreeForecaster,
    horizon: int,
    max_flags: int,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Greedily enable up to `max_flags` flags, each time the one that raises the total most.

    The search stops early when no flag improves the total. Returns one row per run and round, where
    round 0 is the plan with no flags. Every run must have a valid context.
    """
    predict = forecaster.trees.predict
    lag_offset = forecaster.lag_offset

    @F.arrow_udf("chosen_step array<int>, horizon_total array<double>")
    def greedy_search_udf(revenue: pa.Array, flags: pa.Array) -> pa.Array:
        revenue, flags = (
            flatten_to_numpy(v).reshape(-1, CONTEXT_DAYS) for v in (revenue, flags)
        )

        def score_plans(run_indices, plans):
            return forecast_recursively(
                predict, revenue[run_indices], flags[run_indices], plans, lag_offset
            ).sum(axis=1)

        results = _pick_greedily(score_plans, len(revenue), horizon, max_flags)
        return pa.StructArray.from_arrays(
            map(to_lists, results), ["chosen_step", "horizon_total"]
        )

    results_df = runs.select(
        *keys, greedy_search_udf(*revenue_and_flags("context")).alias("picks")
    )
    rounds_df = results_df.select(
        "*",
        F.posexplode_outer("picks.horizon_total").alias("round_no", "horizon_total"),
    )
    return rounds_df.filter(~F.isnan("horizon_total")).selectExpr(
        *keys,
        "round_no",
        "nullif(picks.chosen_step[round_no], 0) AS chosen_step",
        "horizon_total",
    )


def _pick_greedily(score_plans, n_runs: int, horizon: int, max_flags: int):
    """Return the chosen step (0 if none) and the total (NaN after stopping) per run and round."""
    plans, active_runs = np.zeros((n_runs, horizon)), np.arange(n_runs)
    chosen_steps = np.zeros((n_runs, max_flags + 1), np.int32)
    totals = np.full(chosen_steps.shape, np.nan)
    totals[:, 0] = score_plans(active_runs, plans)
    for round_no in range(1, max_flags + 1):
        # A step that is already flagged yields the current total, so it is never chosen again.
        candidate_totals = np.column_stack(
            [
                score_plans(active_runs, np.maximum(plans[active_runs], one_hot))
                for one_hot in np.eye(horizon)
            ]
        )
        improves = candidate_totals.max(axis=1) > totals[active_runs, round_no - 1]
        active_runs, candidate_totals = (
            active_runs[improves],
            candidate_totals[improves],
        )
        plans[active_runs, candidate_totals.argmax(axis=1)] = 1
        chosen_steps[active_runs, round_no] = candidate_totals.argmax(axis=1) + 1
        totals[active_runs, round_no] = candidate_totals.max(axis=1)
    return chosen_steps, totals
