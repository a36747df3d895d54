"""Model training jobs. Only facts dated before `as_of` are used for fitting.

Each model is stored with the lag offset used in training and is served with the same offset.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.days import days_from
from tillcast.operators.lags import examples, examples_before
from tillcast.operators.rollup import pack_segment_series, pack_series
from tillcast.operators.runs import (
    filter_accepted,
    element_at_step,
    explode_steps,
    create_runs,
    with_plan,
)
from tillcast.operators.scoring import model_output, score_with_networks
from tillcast.rules import (
    LAG_OFFSET,
    LAGS,
    REPORT_HORIZON,
    REPORTING_DAY,
    SEGMENTED,
    TOTAL,
    WEEK,
    validate_horizon,
)
from tillcast.sources.model_store import MODEL_TABLES, ModelStore, resolve_model_tables
from tillcast.sources.settings import (
    load_lag_offsets,
    load_segment_models,
    load_segments,
    load_trees,
    total_forecaster,
)
from tillcast.sources.sinks import overwrite_day_partition, replace_table
from tillcast.sources.tables import Tables, create_small_df
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    run_concurrently,
    small_tasks,
)
from tillcast.training import scalers
from tillcast.training.autoregression import (
    AutoregressionForecaster,
    fit_autoregressions,
)
from tillcast.training.boosting import (
    BoostingSettings,
    check_stored_copy,
    fit_history,
    repartition_for_training,
    build_node_table,
)
from tillcast.training.continuation import UpdateSettings, continue_boosting
from tillcast.training.networks import NetworkSettings
from tillcast.training.output_layers import fit_output_layers, with_output_layers
from tillcast.training.segments import fit_segments
from tillcast.training.tuning import tune_trees


def train_total_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit boosted trees on all markets' history and score the holdout with the reloaded model.

    Adds a version to the `total_model` store. With no examples, saves nothing and returns no rows.
    """
    tables = Tables(spark, data_dir)
    with small_tasks(spark, tables.size("offer_revenue")):
        series_df = checkpoint_reliably(pack_series(tables.facts()))
    holdout_df = examples(series_df).filter(F.col("report_date") >= as_of)
    model, train_rows = fit_history(series_df, as_of, settings)
    if model:
        store = ModelStore(
            spark, f"{resolve_output_folder(spark, output_dir)}/total_model"
        )
        version = store.save(
            trees=build_node_table(spark, model), lag_offsets={TOTAL: 0}
        )
        stored_model = load_trees(store.load(version))
        check_stored_copy(model, stored_model, holdout_df)
        scored_df = holdout_df.withColumn("prediction", model_output(stored_model, "x"))
    else:
        scored_df = _empty_predictions(holdout_df)
    return scored_df.select(
        "market_id",
        "report_date",
        "actual",
        _train_rows_column(train_rows),
        "prediction",
    )


def update_total_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_from: date = REPORTING_DAY - timedelta(10 * WEEK),
    validate_from: date = REPORTING_DAY - timedelta(2 * WEEK),
    as_of: date = REPORTING_DAY,
    model_dir: str | None = None,
    model_version: int | None = None,
    feed: str = "drifting_revenue",
    settings: UpdateSettings = UpdateSettings(),
) -> DataFrame:
    """Continue boosting a stored model and score the days from `validate_from` on.

    New trees fit the base model's residuals from `train_from` up to `validate_from`. The number
    kept, possibly zero, minimises validation error up to `as_of`. Earlier days only supply lags.

    The base model is a version of the `model_dir` store, used with its lag offset. Without
    `model_dir`, it comes from the input directory, uses a lag offset of 0 and is saved as the first
    version of `updated_model`. The store gets a new version with the base and added trees, plus
    the `validation_errors` of every tree count evaluated.
    """
    if not train_from <= validate_from <= as_of:
        raise ValueError("training must come before validation, and that before as_of")
    tables = Tables(spark, data_dir)
    base_tables = resolve_model_tables(tables, model_dir, model_version)
    base_model = load_trees(base_tables)
    offsets = load_lag_offsets(base_tables)
    store = ModelStore(
        spark, model_dir or f"{resolve_output_folder(spark, output_dir)}/updated_model"
    )
    if store.is_empty():
        store.save(trees=base_tables.read("tree_nodes"), lag_offsets=offsets)
    lag_offset = offsets[TOTAL] if model_dir else 0

    recent_days = days_from(F.col("days"), F.lit(train_from), lead_in=LAGS + lag_offset)
    with small_tasks(spark, tables.size(feed)):
        series_df = checkpoint_reliably(
            pack_series(tables.read(feed)).withColumn("days", recent_days)
        )
    n_examples = examples_before(series_df, as_of, lag_offset).count()
    examples_df = examples_before(
        repartition_for_training(series_df, n_examples or 1), as_of, lag_offset
    )
    is_holdout = F.col("report_date") >= validate_from
    fit_result = continue_boosting(base_model, examples_df, is_holdout, settings)

    error_rows = [
        {"added_trees": n, "mae": error} for n, error in enumerate(fit_result.errors)
    ]
    version = store.save(
        fit_result.nodes(base_tables.read("tree_nodes")),
        *[
            base_tables.read(name)
            for name in MODEL_TABLES[1:]
            if model_dir and base_tables.has(name)
        ],
        lag_offsets=offsets | {TOTAL: lag_offset},
        records={
            "validation_errors": create_small_df(
                spark, error_rows, "added_trees int, mae double"
            )
        },
    )
    updated_model = load_trees(store.load(version))
    holdout_df = examples(series_df, lag_offset=lag_offset).filter(is_holdout)
    fit_result.check_stored_copy(updated_model, holdout_df)
    return holdout_df.select(
        "market_id",
        "report_date",
        "actual",
        model_output(base_model, "x").alias("stored_prediction"),
        _train_rows_column(fit_result.train_rows),
        F.lit(fit_result.added_trees).alias("added_trees"),
        model_output(updated_model, "x").alias("prediction"),
    )


def tune_total_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    depths: Sequence[int] = (3, 6),
    tree_counts: Sequence[int] = (10, 30),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Tune tree depth and count, validating on the previous month and the month to date.

    The best configuration is refitted on all history and saved as a new `total_model` version.
    """
    month_start = as_of.replace(day=1)
    previous_month_start = (month_start - timedelta(1)).replace(day=1)
    series_df = checkpoint_reliably(
        pack_series(Tables(spark, data_dir).facts(before=as_of))
    )
    fold_boundaries = [previous_month_start, month_start, as_of]
    report_df, nodes_df = tune_trees(
        series_df, fold_boundaries, depths, tree_counts, settings
    )
    if nodes_df is not None:
        store = ModelStore(
            spark, f"{resolve_output_folder(spark, output_dir)}/total_model"
        )
        store.save(trees=nodes_df, lag_offsets={TOTAL: 0})
    return report_df


def retrain_and_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train a tree model from scratch, then save it, reload it and forecast.

    Training uses the same lags as the forecast, which skip the latest day. The model is saved to
    the `forecast_model/<as_of>` store, and a restart skips training if it already exists.
    """
    validate_horizon(horizon)
    series_df = checkpoint_reliably(pack_series(Tables(spark, data_dir).facts()))
    train_rows = examples_before(series_df, as_of, LAG_OFFSET).count()
    runs_df = with_plan(create_runs(series_df, as_of), horizon)
    if train_rows:
        store = ModelStore(
            spark, f"{resolve_output_folder(spark, output_dir)}/forecast_model/{as_of}"
        )
        if store.is_empty():
            model, _ = fit_history(series_df, as_of, settings, LAG_OFFSET)
            store.save(
                trees=build_node_table(spark, model), lag_offsets={TOTAL: LAG_OFFSET}
            )
        forecaster = total_forecaster(store.load())
        steps_df = explode_steps(forecaster.forecast(forecaster.judge(runs_df)))
    else:
        steps_df = _empty_predictions(explode_steps(runs_df, "plan"))
    planned_flag = element_at_step("plan").alias("planned_flag")
    return steps_df.select(
        "market_id",
        "step",
        "forecast_date",
        planned_flag,
        _train_rows_column(train_rows),
        "prediction",
    )


def fit_scalers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Fit each segment's min-max and standard scalers for the 61 features and the target.

    Writes `min_max_scalers` and `standard_scalers` with the same schema as `segment_scalers`.
    """
    tables = Tables(spark, data_dir)
    series_df = pack_segment_series(tables.facts(before=as_of), load_segments(tables))
    params_df = checkpoint_reliably(scalers.fit_scaler_parameters(series_df))
    output_path = resolve_output_folder(spark, output_dir)
    write_tasks = [
        partial(
            replace_table,
            scalers.build_scaler_table(params_df, kind),
            f"{output_path}/{kind}_scalers",
        )
        for kind in (scalers.MIN_MAX, scalers.STANDARD)
    ]
    run_concurrently(spark, *write_tasks)
    variable_expr = f"IF(variable_no = {scalers.TARGET_INDEX}, 'y', concat('x_', variable_no)) AS variable"
    return params_df.selectExpr(
        "segment", "kind", variable_expr, "centre", "scale", "train_rows"
    )


def train_segment_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Fit each segment's scalers and network, and score the holdout with the reloaded models.

    Adds a version to the `segment_models` store. Segments without training examples are skipped.
    """
    tables = Tables(spark, data_dir)
    series_df = checkpoint_reliably(
        pack_segment_series(tables.facts(), load_segments(tables))
    )
    fit_result = fit_segments(series_df, as_of, settings)

    store = ModelStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/segment_models"
    )
    version = store.save(
        scalers=fit_result.scalers,
        networks=fit_result.networks,
        lag_offsets={SEGMENTED: 0},
    )
    stored_models = load_segment_models(store.load(version))
    for segment, model in fit_result.models.items():
        if not stored_models[segment].equals(model):
            raise RuntimeError(
                f"the stored model of segment {segment!r} is not the fitted one"
            )

    holdout_df = series_df.withColumn(
        "days", days_from(F.col("days"), F.lit(as_of), lead_in=LAGS)
    )
    # Safe to broadcast: the counts have one row per segment.
    trained_segments_df = holdout_df.join(F.broadcast(fit_result.counts), "segment")
    return score_with_networks(
        trained_segments_df, stored_models, ["market_id", "train_rows"]
    ).select(
        "market_id", "segment", "report_date", "actual", "train_rows", "prediction"
    )


def fit_segment_output_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
) -> DataFrame:
    """Refit only the output layer of each stored network on current history.

    Term 0 is the intercept and the others are the hidden units' weights. Adds a version to the
    `segment_models` store, in which segments without examples keep their existing networks.
    """
    tables = Tables(spark, data_dir)
    segments = load_segments(tables)
    models = dict(zip(segments.names, segments.in_order(load_segment_models(tables))))
    series_df = pack_segment_series(tables.facts(before=as_of), segments)
    output_layers_df = checkpoint_reliably(fit_output_layers(series_df, models))

    ModelStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/segment_models"
    ).save(
        scalers=tables.read("segment_scalers"),
        networks=with_output_layers(tables.read("segment_networks"), output_layers_df),
        lag_offsets={SEGMENTED: 0},
    )
    terms_expr = "posexplode(array_prepend(out_w, out_b)) AS (term, coefficient)"
    return output_layers_df.selectExpr("segment", terms_expr, "train_rows", "rmse")


def fit_market_autoregressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Fit a ridge regression per market on its lag features, and forecast with it.

    Writes coefficients, means and standard deviations to the `market_autoregressions` partition
    for `as_of`.
    """
    forecaster = AutoregressionForecaster()
    runs_df = forecaster.prepare(Tables(spark, data_dir).facts(), as_of, horizon)
    fitted_df = fit_autoregressions(filter_accepted(runs_df))
    models_df = forecaster.forecast(fitted_df).select(
        "market_id", "as_of", "model.*", "predictions"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/market_autoregressions"
    return explode_steps(overwrite_day_partition(models_df, path, as_of)).select(
        "market_id", "step", "forecast_date", "train_rows", "prediction"
    )


def _train_rows_column(train_rows: int) -> Column:
    return F.lit(train_rows).cast("bigint").alias("train_rows")


def _empty_predictions(df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", F.lit(None).cast("double")).limit(0)
