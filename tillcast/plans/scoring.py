"""One-step-ahead scoring, explanation and persistence jobs for the stored models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.networks import NUM_GATES
from tillcast.operators.lags import first_step_input
from tillcast.operators.rollup import pack_segment_series, pack_series
from tillcast.operators.runs import filter_accepted, create_runs
from tillcast.operators.scoring import (
    compute_ablation_errors,
    explain_first_step,
    named_model_output,
    score_with_networks,
    score_with_trees,
)
from tillcast.rules import LAGS, REPORTING_DAY, TOTAL
from tillcast.sources.model_store import MODEL_TABLES, ModelStore
from tillcast.sources.settings import (
    load_lag_offsets,
    load_segment_models,
    load_segments,
    load_trees,
    segmented_forecaster,
    total_forecaster,
)
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import resolve_output_folder

# Revenue at every lag of the constant history used to probe stored models.
PROBE_REVENUE = 100_000.0


def score_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each market day that has complete features, using the tree model and actual lags."""
    tables = Tables(spark, data_dir)
    return score_with_trees(pack_series(tables.facts()), load_trees(tables))


def score_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each segment day that has complete features, using its network and actual lags."""
    tables = Tables(spark, data_dir)
    segments = load_segments(tables)
    models = dict(zip(segments.names, segments.in_order(load_segment_models(tables))))
    return score_with_networks(pack_segment_series(tables.facts(), segments), models)


def scale_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each network's raw and scaled first-step features, for debugging a forecast.

    The networks expect scaled values between 0 and 1.
    """
    tables = Tables(spark, data_dir)
    forecaster = segmented_forecaster(tables)
    runs_df = filter_accepted(forecaster.prepare(tables.facts(), as_of))
    inputs_df = runs_df.select(
        "*", F.posexplode("segment_contexts").alias("at", "own_context")
    ).select(
        "market_id",
        forecaster.segments.name_at("at").alias("segment"),
        first_step_input("own_context", forecaster.lag_offset).alias("x"),
    )
    # Safe to broadcast: the scalers' size was validated when the forecaster loaded them.
    features_df = inputs_df.join(
        F.broadcast(tables.read("segment_scalers")), "segment"
    ).select("*", F.posexplode_outer("x").alias("feature", "feature_value"))
    scaled_expr = (
        "(feature_value - x_centre[feature]) / x_scale[feature] AS scaled_value"
    )
    return features_df.selectExpr(
        "market_id", "segment", "feature", "feature_value", scaled_expr
    )


def explain_total_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Attribute each market's prediction for `as_of` to the planned flag and each lag feature.

    The contributions are exact Shapley values. With `baseline_output` they sum to the prediction.
    """
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    runs_df = filter_accepted(forecaster.prepare(tables.facts(), as_of))
    return explain_first_step(
        runs_df, forecaster.trees, lag_offset=forecaster.lag_offset
    )


def feature_importance(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Measure how much ablating each feature increases the tree model's error from `as_of` on."""
    tables = Tables(spark, data_dir)
    return compute_ablation_errors(
        create_runs(pack_series(tables.facts()), as_of), load_trees(tables)
    )


def model_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all models as a new version of `model_store`, then reload and summarise them.

    Returns each model's size and its output for a constant history, with the flag off and on.
    """
    tables = Tables(spark, data_dir)
    store = ModelStore(spark, f"{resolve_output_folder(spark, output_dir)}/model_store")
    stored_tables = store.load(
        store.save(*map(tables.read, MODEL_TABLES), load_lag_offsets(tables))
    )

    tree_sizes_df = stored_tables.read("tree_nodes").agg(
        F.lit(TOTAL).alias("model_name"),
        F.count_distinct("tree").alias("components"),
        F.expr("count_if(feature < 0) AS units"),
    )
    network_sizes_df = stored_tables.read("segment_networks").selectExpr(
        "segment AS model_name",
        "bigint(size(layers)) AS components",
        f"size(flatten(layers.b)) DIV {NUM_GATES} AS units",
    )
    models = {TOTAL: load_trees(stored_tables), **load_segment_models(stored_tables)}
    constant_history = F.flatten(F.array_repeat(F.lit([PROBE_REVENUE, 0.0]), LAGS))
    probe_cols = {
        name: named_model_output(
            models, "model_name", F.array_prepend(constant_history, flag)
        )
        for name, flag in {"probe_off": 0.0, "probe_on": 1.0}.items()
    }
    return tree_sizes_df.unionByName(network_sizes_df).withColumns(probe_cols)
