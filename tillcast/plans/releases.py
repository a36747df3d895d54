"""Model release jobs: train models, save them to the model store and serve the saved versions."""

from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import make_utc_timestamp
from tillcast.operators.requests import predict_for_requests
from tillcast.operators.rollup import pack_segment_series, pack_series, explode_segments
from tillcast.operators.segments import SegmentMap
from tillcast.plans.reports import write_reports
from tillcast.plans.requests import load_validated_requests, write_answers
from tillcast.rules import REPORTING_DAY, SEGMENTED, TOTAL, WEEK
from tillcast.sources.model_store import MODEL_TABLES, ModelStore, chosen_forecaster
from tillcast.sources.settings import (
    load_lag_offsets,
    load_segment_models,
    load_segments,
)
from tillcast.sources.sinks import replace_table
from tillcast.sources.tables import Tables, create_small_df
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    run_concurrently,
    small_tasks,
)
from tillcast.training.boosting import BoostingSettings, fit_history, build_node_table
from tillcast.training.networks import NetworkSettings
from tillcast.training.output_layers import fit_output_layers, with_output_layers
from tillcast.training.segments import fit_segments

TRAINED_REPORT_SCHEMA = (
    "forecaster string, market_id bigint, train_rows bigint, today double, tomorrow double,"
    " week double, base_revenue decimal(28,2), change_pct double, messages bigint"
)

# Version numbers of the pretrained models, in service from the start, and of their refit.
GIVEN, REFITTED = 1, 2
UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def train_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    tree_settings: BoostingSettings = BoostingSettings(),
    network_settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train both forecasters from scratch on the facts, save them and publish their reports.

    Both are fitted with a lag offset of 0 and saved as one version in `trained_models/<as_of>`;
    a restart skips training if that version exists. A forecaster is omitted if it has no training
    examples, overall or for any one segment. Each publishes the day's `figures`, `outbox`, `charts`
    and `rejections` in `trained_reports/<name>`. Returns each report's figures and `messages` count.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    segments = load_segments(tables)
    with small_tasks(spark, tables.size("offer_revenue")):
        series = checkpoint_reliably(pack_series(tables.facts(), segments=segments))
    model_dir = f"{output_root}/trained_models/{as_of}"
    if ModelStore(spark, model_dir).is_empty():
        _train_forecasters(
            series, segments, as_of, model_dir, tree_settings, network_settings
        )

    train_rows = spark.read.parquet(f"{model_dir}/train_rows")
    empty_report = create_small_df(spark, [], TRAINED_REPORT_SCHEMA)
    trained = [
        chosen_forecaster(tables, row.forecaster, model_dir)
        for row in train_rows.collect()
    ]
    if not trained:
        return empty_report
    metrics, outbox = write_reports(
        tables, series, trained, f"{output_root}/trained_reports", as_of
    )
    report_keys = ["forecaster", "market_id"]
    message_counts = outbox.groupBy(*report_keys).agg(F.count("*").alias("messages"))
    # Safe to broadcast: `train_rows` has one row per forecaster.
    summary = metrics.join(message_counts, report_keys, "left").join(
        F.broadcast(train_rows), "forecaster"
    )
    return summary.fillna(0, "messages").select(empty_report.columns)


def serve_model_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    released_on: date = REPORTING_DAY,
    rolled_back_on: date = REPORTING_DAY + timedelta(4 * WEEK),
) -> DataFrame:
    """Release and roll back a refit, serving each request with the version active at request time.

    Version 1 in `releases/models` holds the pretrained models. Version 2 refits the networks' output
    layers with a lag offset of 0 on data before `released_on`, and is active from 00:00 UTC that day
    until 00:00 UTC on `rolled_back_on`. It is not released if a segment has no training examples.
    Saved versions are reused. Overwrites `request_answers` and `refused_requests` in `releases`.
    """
    if rolled_back_on <= released_on:
        raise ValueError("a rollback must come after its release")
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/releases"
    segments = load_segments(tables)
    store = ModelStore(spark, f"{folder}/models")
    if not store.has(GIVEN):
        store.save(*map(tables.read, MODEL_TABLES), load_lag_offsets(tables), GIVEN)
    # The initial release is recorded last, so it acts as a completion marker for the others.
    if (UNIX_EPOCH, GIVEN) not in store.releases():
        if _save_refitted_version(tables, segments, store, released_on):
            store.release(GIVEN, make_utc_timestamp(rolled_back_on))
            store.release(REFITTED, make_utc_timestamp(released_on))
        store.release(GIVEN, UNIX_EPOCH)

    requests = load_validated_requests(
        tables, tables.facts(), segments, "requested_at", deal=True
    )
    requests = requests.withColumn(
        "model_version", store.in_service_at(F.col("requested_at"))
    )
    predictions, offsets = [], []
    for version in sorted({version for _, version in store.releases()}):
        uses_version = F.col("model_version") == version
        load = partial(
            chosen_forecaster, model_dir=store.versions.path, model_version=version
        )
        forecasters = [load(tables, name) for name in (TOTAL, SEGMENTED)]
        predictions.append(predict_for_requests(forecasters, only=uses_version))
        offsets += [
            F.when(uses_version & (F.col("forecaster") == f.name), f.lag_offset)
            for f in forecasters
        ]
    result_columns = {
        "predictions": F.coalesce(*predictions),
        "lag_offset": F.coalesce(*offsets),
    }
    return write_answers(
        requests.withColumns(result_columns), folder, "model_version", "lag_offset"
    )


def _train_forecasters(
    series: DataFrame,
    segments: SegmentMap,
    as_of: date,
    model_dir: str,
    tree_settings: BoostingSettings,
    network_settings: NetworkSettings,
) -> None:
    """Fit each trainable forecaster, write `train_rows`, then save the models as one version."""
    spark = series.sparkSession
    (trees, tree_train_rows), segment_fit = run_concurrently(
        spark,
        partial(fit_history, series.drop("segment_days"), as_of, tree_settings),
        partial(
            fit_segments, explode_segments(series, segments), as_of, network_settings
        ),
    )
    models, counts = {}, {}
    if trees:
        models["trees"], counts[TOTAL] = build_node_table(spark, trees), tree_train_rows
    if set(segment_fit.models) == set(segments.names):
        models |= {"scalers": segment_fit.scalers, "networks": segment_fit.networks}
        counts[SEGMENTED] = segment_fit.counts.agg(F.sum("train_rows")).first()[0]
    rows = [{"forecaster": name, "train_rows": count} for name, count in counts.items()]
    train_rows = create_small_df(spark, rows, "forecaster string, train_rows bigint")
    replace_table(train_rows.coalesce(1), f"{model_dir}/train_rows")
    ModelStore(spark, model_dir).save(**models, lag_offsets=dict.fromkeys(counts, 0))


def _save_refitted_version(
    tables: Tables, segments: SegmentMap, store: ModelStore, end: date
) -> bool:
    """Save the refitted version if absent, and return whether every segment had training data."""
    models = dict(zip(segments.names, segments.in_order(load_segment_models(tables))))
    fitted_layers = checkpoint_reliably(
        fit_output_layers(pack_segment_series(tables.facts(end), segments), models)
    )
    if not store.has(REFITTED):
        trees, scalers, networks = map(tables.read, MODEL_TABLES)
        offsets = load_lag_offsets(tables) | {SEGMENTED: 0}
        store.save(
            trees,
            scalers,
            with_output_layers(networks, fitted_layers),
            offsets,
            REFITTED,
        )
    return fitted_layers.count() == len(models)
