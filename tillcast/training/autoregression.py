"""Per-series ridge regression, fitted on each series' own lag features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import with_pushdown_barrier
from tillcast.models.inputs import build_complete_inputs, forecast_recursively
from tillcast.operators.batches import RunBatch, series_udf, revenue_and_flags
from tillcast.operators.forecasters import Forecaster
from tillcast.operators.runs import history
from tillcast.rules import CONTEXT_DAYS, INPUT_WIDTH

L2_PENALTY = 10.0
MIN_EXAMPLES = 31

MODEL_SCHEMA = (
    "train_rows bigint, intercept double, coefficients array<double>, means array<double>,"
    " deviations array<double>"
)


def fit_autoregressions(
    runs: DataFrame, l2_penalty: float = L2_PENALTY, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Add a `model` column fitted on each run's history, dropping runs with too few examples.

    Coefficients apply to standardised features. Constant features are excluded: their standard
    deviation and coefficient are 0.
    """

    @series_udf(MODEL_SCHEMA)
    def fit_ridge(revenue, flags):
        day_indices, features = build_complete_inputs(revenue, flags)
        if len(day_indices) < min_examples:
            return None
        labels = revenue[day_indices]
        has_variance = np.ptp(features, axis=0) > 0
        means = features.mean(axis=0)
        stds = features.std(axis=0) * has_variance
        scaled = _standardise(features, means, stds)
        regularised_gram = scaled.T @ scaled + l2_penalty * np.eye(INPUT_WIDTH)
        coefficients = np.linalg.solve(
            regularised_gram, scaled.T @ (labels - labels.mean())
        )
        return len(day_indices), labels.mean(), coefficients, means, stds

    fitted = runs.select(
        "*", with_pushdown_barrier(model=fit_ridge(*revenue_and_flags(history())))
    )
    return fitted.filter("model IS NOT NULL")


class AutoregressionForecaster(Forecaster):
    """Forecasts each run with its own `model` column, using lags 1 to 30 with no lag offset."""

    def predictions(self, plan: Column) -> Column:
        @F.arrow_udf("array<double>")
        def linear_forecast(
            revenue: pa.Array,
            flags: pa.Array,
            plans: pa.Array,
            model_intercepts: pa.Array,
            model_params: pa.Array,
        ) -> pa.Array:
            batch = RunBatch(plans)
            intercepts = batch.matrix(model_intercepts)
            coefficients, means, stds = batch.matrix(
                model_params, 3, INPUT_WIDTH
            ).swapaxes(0, 1)

            def predict(features, rows):
                scaled = _standardise(features, means[rows], stds[rows])
                return intercepts[rows] + (scaled * coefficients[rows]).sum(axis=1)

            context = batch.matrix(revenue, CONTEXT_DAYS), batch.matrix(
                flags, CONTEXT_DAYS
            )
            return batch.answers(
                forecast_recursively(predict, *context, batch.plans, 0, per_run=True)
            )

        model_params = F.concat("model.coefficients", "model.means", "model.deviations")
        return linear_forecast(
            *revenue_and_flags("context"),
            plan,
            F.array("model.intercept"),
            model_params
        )


def _standardise(
    features: np.ndarray, means: np.ndarray, stds: np.ndarray
) -> np.ndarray:
    return (features - means) / np.where(stds > 0, stds, np.inf)
