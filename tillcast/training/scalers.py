"""Min-max and standard scalers for each segment's model inputs and target."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.batches import Examples, summarise_examples
from tillcast.rules import INPUT_WIDTH
from tillcast.sources.workspace import checkpoint_reliably

MIN_MAX = "min_max"
STANDARD = "standard"

# Variables are indexed in model input order, with the target last.
TARGET_INDEX = INPUT_WIDTH

MOMENTS_SCHEMA = "n bigint, mean array<double>, var array<double>, low array<double>, high array<double>"


def _compute_moments(stack: Examples) -> tuple:
    values = np.column_stack([stack.inputs, stack.actual])
    mins = values.min(0)
    shifted = values - mins
    return len(values), mins + shifted.mean(0), shifted.var(0), mins, values.max(0)


def fit_scaler_parameters(segment_series: DataFrame) -> DataFrame:
    """Fit `centre` and `scale` per segment, `kind` and `variable_no` on all complete examples.

    Moments are computed within each partition and then pooled. The pooled mean is subtracted before
    squaring to avoid catastrophic cancellation on large, nearly equal values. Constant variables
    get a scale of 1.
    """
    moments_df = checkpoint_reliably(
        summarise_examples(segment_series, _compute_moments, MOMENTS_SCHEMA)
    )
    exploded_df = moments_df.selectExpr(
        "segment",
        "n",
        "posexplode(arrays_zip(mean, var, low, high)) AS (variable_no, of)",
    )
    keys = ["segment", "variable_no"]
    means_df = exploded_df.groupBy(*keys).agg(
        F.expr("sum(n * of.mean) / sum(n) AS pooled_mean")
    )
    # Safe to broadcast: there are 62 means per segment and the number of segments is bounded.
    pooled_df = (
        exploded_df.join(F.broadcast(means_df), keys)
        .groupBy(*keys, "pooled_mean")
        .agg(
            F.expr("sum(n) AS train_rows"),
            F.expr("min(of.low) AS low"),
            F.expr("max(of.high) AS high"),
            F.expr(
                "sqrt(sum(n * (of.var + pow(of.mean - pooled_mean, 2))) / sum(n)) AS deviation"
            ),
        )
    )

    def build_scaler_struct(kind, centre, scale):
        scale = F.when(F.col("low") == F.col("high"), 1.0).otherwise(scale)
        return F.struct(
            F.lit(kind).alias("kind"), centre.alias("centre"), scale.alias("scale")
        )

    scaler_structs = F.array(
        build_scaler_struct(MIN_MAX, F.col("low"), F.col("high") - F.col("low")),
        build_scaler_struct(STANDARD, F.col("pooled_mean"), F.col("deviation")),
    )
    return pooled_df.select(
        "segment", "variable_no", F.inline(scaler_structs), "train_rows"
    )


def build_scaler_table(params_df: DataFrame, kind: str) -> DataFrame:
    """Reshape the parameters of one scaler `kind` to the `segment_scalers` schema."""
    variables = F.sort_array(F.collect_list(F.struct("variable_no", "centre", "scale")))
    filtered_df = params_df.filter(F.col("kind") == kind)
    return (
        filtered_df.groupBy("segment")
        .agg(variables.alias("variables"))
        .selectExpr(
            "segment",
            f"slice(variables.centre, 1, {INPUT_WIDTH}) AS x_centre",
            f"slice(variables.scale, 1, {INPUT_WIDTH}) AS x_scale",
            f"variables[{TARGET_INDEX}].centre AS y_centre",
            f"variables[{TARGET_INDEX}].scale AS y_scale",
        )
    )
