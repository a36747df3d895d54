"""Ridge regression refit of each network's linear output layer, with gates and scalers frozen."""

from collections.abc import Mapping
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame

from tillcast.models.networks import SegmentModel
from tillcast.operators.batches import Examples, series_udf, summarise_examples
from tillcast.operators.vectors import sum_vectors

L2_PENALTY = 1e-6


def fit_output_layers(
    segment_series: DataFrame,
    models: Mapping[str, SegmentModel],
    penalty: float = L2_PENALTY,
) -> DataFrame:
    """Return `out_b`, `out_w`, `train_rows` and `rmse` (scaled units) per segment with examples.

    The fit minimises the mean squared error plus `penalty` times the squared weights. It needs
    only the Gram matrix of (1, hidden state, target), which is additive across series, so all
    segments are fitted in a single pass.
    """

    def compute_gram_matrix(batch: Examples) -> tuple[np.ndarray]:
        scalers, network = models[batch.model]
        hidden = network.hidden(scalers.scale_inputs(batch.inputs))
        terms = np.column_stack(
            [np.ones(len(hidden)), hidden, scalers.scale_revenue(batch.actual)]
        )
        return ((terms.T @ terms).ravel(),)

    @series_udf("out_b double, out_w array<double>, train_rows bigint, rmse double")
    def solve_ridge(gram):
        moments = gram.reshape(isqrt(len(gram)), -1) / gram[0]
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        regularised_cov = covariance[:-1, :-1] + penalty * np.eye(len(means) - 1)
        weights = np.linalg.solve(regularised_cov, covariance[:-1, -1])
        residual_coefs = np.append(-weights, 1)
        rmse = np.sqrt(max(residual_coefs @ covariance @ residual_coefs, 0))
        return residual_coefs @ means, weights, int(gram[0]), rmse

    partial_sums_df = summarise_examples(
        segment_series, compute_gram_matrix, "products array<double>"
    )
    gram_df = sum_vectors(partial_sums_df, ["segment"], "products")
    return gram_df.select("segment", solve_ridge("products").alias("fit")).select(
        "segment", "fit.*"
    )


def with_output_layers(networks_df: DataFrame, fits_df: DataFrame) -> DataFrame:
    """Replace each network's output layer with its refit. Networks without a fit are unchanged."""
    joined_df = networks_df.alias("old").join(fits_df.alias("new"), "segment", "left")
    return joined_df.selectExpr(
        "segment",
        "layers",
        "coalesce(new.out_w, old.out_w) AS out_w",
        "coalesce(new.out_b, old.out_b) AS out_b",
    )
