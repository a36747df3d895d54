"""Drift monitoring and retraining of the tree model as facts arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import make_utc_timestamp
from tillcast.rules import TOTAL
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.model_store import ModelStore
from tillcast.sources.settings import load_lag_offsets
from tillcast.sources.tables import Tables, create_small_df
from tillcast.sources.workspace import resolve_output_folder, small_tasks
from tillcast.streaming.stored_days import update_day_store
from tillcast.training.drift import (
    FIRST_VERSION,
    REVIEW_SCHEMA,
    DriftMonitor,
    DriftPolicy,
    DriftReview,
)

# A review dated after the latest load is provisional: valid only while `open_at` is the last batch.
REVIEW_LOG_SCHEMA = f"{REVIEW_SCHEMA}, open_at bigint"


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    policy: DriftPolicy = DriftPolicy(),
    feed: str = "drifting_revenue",
) -> DataFrame:
    """Review the model's error every two weeks, retrain on drift, and return all reviews.

    `feed` names any table with the fact schema. When the error is well above its baseline, a
    challenger adds trees to the serving model, trained on days before the review period that the
    model has not seen. It is promoted only if it performs better on the review period.

    Each review is committed on completion, and a restart resumes after the last one. A review dated
    after the latest load is rerun when more rows arrive, so a feed that arrives in load order
    produces the same log however it is batched.

    The model store `drift_watch/<feed>/models` keeps every version, starting with the input trees,
    and releases each on its review date. Pass it to a forecast as `model_dir` to use those releases.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    day_store = update_day_store(tables, output_folder, feed, files_per_batch)
    folder = f"{output_folder}/drift_watch/{feed}"
    batch_id = day_store.last_batch()
    review_log = KeyedTable(
        spark, f"{folder}/reviews", REVIEW_LOG_SCHEMA, ["review_date"]
    )
    model_store = ModelStore(spark, f"{folder}/models")
    if model_store.is_empty():
        offsets = {TOTAL: policy.lag_offset}
        model_store.save(
            trees=tables.read("tree_nodes"), lag_offsets=offsets, number=FIRST_VERSION
        )

    def read_valid_reviews() -> DataFrame:
        return (
            review_log.read()
            .filter(f"coalesce(open_at, {batch_id}) = {batch_id}")
            .drop("open_at")
        )

    last_load_date = day_store.loads().agg(F.max("load_date")).first()[0]
    previous_reviews = sorted(
        DriftReview(*row) for row in read_valid_reviews().collect()
    )
    with small_tasks(spark, tables.size(feed)):
        for review in DriftMonitor(day_store, model_store, policy).reviews(
            previous_reviews
        ):
            # Offset by the batch ID so that a rerun review supersedes its earlier release.
            released_at = make_utc_timestamp(review.review_date) + timedelta(
                microseconds=batch_id
            )
            model_store.release(review.model_version, released_at)
            row = review._asdict() | {
                "open_at": batch_id if last_load_date < review.review_date else None
            }
            review_log.commit(
                create_small_df(spark, [row], REVIEW_LOG_SCHEMA).coalesce(1)
            )
    return read_valid_reviews()


def retrain_on_drifting_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run `retrain_on_drift` with the lag offset used by the daily forecast.

    That offset skips the latest day, so the errors match the first step of production forecasts
    and challengers train on the same lags. Output is stored separately, under `as_forecast`.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/as_forecast"
    policy = DriftPolicy(lag_offset=load_lag_offsets(Tables(spark, data_dir))[TOTAL])
    return retrain_on_drift(spark, data_dir, folder, files_per_batch, policy)
