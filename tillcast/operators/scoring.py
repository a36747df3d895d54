"""One-step-ahead scoring from actual lags, and feature attribution for the tree ensemble.

Each series is serialized to Python once, where model inputs are built and scored in batches.
A lag table would serialize every value 30 times.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum
from tillcast.models.inputs import build_complete_inputs
from tillcast.models.networks import SegmentModel
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.batches import (
    flatten_to_numpy,
    series_udf,
    revenue_and_flags,
    iter_example_batches,
    to_lists,
)
from tillcast.operators.lags import first_step_input
from tillcast.rules import INPUT_WIDTH, LAGS, MARKET_KEY, TOTAL

# Contributions smaller than this are rounding noise.
EPSILON = 1e-6


def model_output(model: TreeEnsemble | SegmentModel, features: Column | str) -> Column:
    """Return the model's predictions for a column of complete feature vectors."""

    @F.arrow_udf("double")
    def score_inputs(inputs: pa.Array) -> pa.Array:
        return pa.array(
            model.predict(flatten_to_numpy(inputs).reshape(-1, INPUT_WIDTH))
        )

    return score_inputs(features)


def named_model_output(
    models: Mapping[str, TreeEnsemble | SegmentModel],
    name: Column | str,
    features: Column | str,
) -> Column:
    """Score each row's complete feature vector with the model selected by the `name` column."""

    @F.arrow_udf("double")
    def score_by_model(names: pa.Array, inputs: pa.Array) -> pa.Array:
        outputs = np.ma.masked_all(len(names))
        for model_name, model in models.items():
            indices = pc.indices_nonzero(
                pc.and_(pc.equal(names, model_name), inputs.is_valid())
            )
            model_inputs = flatten_to_numpy(inputs.take(indices)).reshape(
                -1, INPUT_WIDTH
            )
            outputs[indices.to_numpy()] = model.predict(model_inputs)
        return pa.array(outputs)

    return score_by_model(name, features)


def score_with_trees(
    series: DataFrame, trees: TreeEnsemble, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Return the `actual` revenue and tree `prediction` for each day with a complete input."""
    return _score_days(series, keys, {TOTAL: trees.predict}, F.lit(TOTAL), "prediction")


def score_with_networks(
    series: DataFrame,
    models: Mapping[str, SegmentModel],
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Return `actual`, `scaled_output` and `prediction` per segment day with a complete input."""
    scorers = {name: model.scaled_output for name, model in models.items()}
    scored = _score_days(
        series, [*keys, "segment"], scorers, F.col("segment"), "scaled_output"
    )
    unscaled = [
        F.when(
            F.col("segment") == name,
            model.scalers.unscale_revenue(F.col("scaled_output")),
        )
        for name, model in models.items()
    ]
    return scored.withColumn(
        "prediction", F.coalesce(*unscaled, F.lit(None).cast("double"))
    )


def explain_first_step(
    runs: DataFrame,
    trees: TreeEnsemble,
    keys: Sequence[str] = MARKET_KEY,
    lag_offset: int = 1,
) -> DataFrame:
    """Compute Shapley values for each accepted run's first prediction, one row per feature.

    The baseline is a constant, unflagged history at the mean of the run's revenue lags.
    """
    inputs = runs.select(*keys, first_step_input(lag_offset=lag_offset).alias("x"))
    mean_revenue = array_sum(F.filter("x", lambda _, i: i % 2 == 1)) / LAGS
    baseline = F.expr("transform(x, (value, at) -> IF(at % 2 = 1, level, 0D))")
    inputs = inputs.withColumn("level", mean_revenue).withColumn("baseline", baseline)

    @F.arrow_udf("array<double>")
    def shapley_values(samples: pa.Array, baselines: pa.Array) -> pa.Array:
        matrices = (
            flatten_to_numpy(arr).reshape(-1, INPUT_WIDTH)
            for arr in (samples, baselines)
        )
        return to_lists(trees.shapley_values(*matrices))

    explained = inputs.withColumns(
        {
            "shares": shapley_values("x", "baseline"),
            "baseline_output": model_output(trees, "baseline"),
        }
    )
    features = explained.select(
        "*", F.posexplode_outer("shares").alias("feature", "share")
    )
    contribution = F.when(F.abs("share") < EPSILON, 0.0).otherwise(F.col("share"))
    return features.select(
        *keys,
        "feature",
        F.get("x", "feature").alias("feature_value"),
        contribution.alias("contribution"),
        "baseline_output",
    )


def compute_ablation_errors(runs: DataFrame, trees: TreeEnsemble) -> DataFrame:
    """Compute the tree ensemble's MAE from `as_of` onward, before and after ablating each feature.

    A feature is ablated by replacing it with its mean over the examples of the same series.
    """

    @series_udf("examples bigint, base_error double, blanked_errors array<double>")
    def sum_abs_errors(first_day, revenue, flags):
        days, inputs = build_complete_inputs(revenue, flags)
        inputs = inputs[days >= first_day]
        actual = revenue[days[days >= first_day]]
        if not len(actual):
            return None
        errors = trees.predict(inputs) - actual
        # Clip so that rounding error cannot shift the mean of a constant feature.
        means = inputs.mean(axis=0).clip(inputs.min(axis=0), inputs.max(axis=0))
        ablated_errors = errors[:, None] + trees.blanking_shifts(inputs, means)
        return (
            len(actual),
            np.abs(errors).sum(),
            np.abs(ablated_errors.T.copy()).sum(axis=1),
        )

    sums = runs.select(
        sum_abs_errors("history_days", *revenue_and_flags("days")).alias("sums")
    )
    features = sums.select(
        "sums.examples",
        "sums.base_error",
        F.posexplode_outer("sums.blanked_errors").alias("feature", "blanked_error"),
    )
    n_examples = F.sum("examples")
    return (
        features.filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(
            n_examples.alias("examples"),
            (F.sum("base_error") / n_examples).alias("base_mae"),
            (F.sum("blanked_error") / n_examples).alias("blanked_mae"),
        )
    )


def _score_days(
    series: DataFrame,
    keys: Sequence[str],
    scorers: Mapping[str, Callable[[np.ndarray], np.ndarray]],
    model_name: Column,
    output_col: str,
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def score_days(
        model_names: pa.Array, revenue: pa.Array, flags: pa.Array
    ) -> pa.Array:
        end_offsets = revenue.value_lengths().fill_null(0).to_numpy().cumsum()
        scores = np.ma.masked_all(end_offsets.max(initial=0))
        for batch in iter_example_batches(model_names, revenue, flags):
            scores[batch.places] = scorers[batch.model](batch.inputs)
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), scores
        )

    scores = score_days(model_name, *revenue_and_flags("days"))
    days = series.select(
        *keys, "days", F.posexplode_outer(scores).alias("at", output_col)
    )
    return days.filter(F.isnotnull(output_col)).selectExpr(
        *keys,
        "days[at].report_date AS report_date",
        "days[at].revenue AS actual",
        output_col,
    )
