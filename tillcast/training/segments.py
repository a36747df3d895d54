"""End-to-end training of the segmented forecaster: each segment's scalers, then its network."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.days import days_before
from tillcast.models.networks import SegmentModel
from tillcast.sources.settings import parse_scalers
from tillcast.sources.tables import SCHEMAS, create_small_df
from tillcast.sources.workspace import checkpoint_reliably
from tillcast.training.networks import NetworkSettings, train_networks
from tillcast.training.scalers import (
    STANDARD,
    fit_scaler_parameters,
    build_scaler_table,
)


class SegmentFit(NamedTuple):
    """Fitted models, scaler and network tables, and `train_rows` for segments with examples."""

    models: dict[str, SegmentModel]
    scalers: DataFrame
    networks: DataFrame
    counts: DataFrame


def fit_segments(
    segment_series: DataFrame, end: date, settings: NetworkSettings
) -> SegmentFit:
    """Fit standard scalers and a network on each segment's examples dated before `end`."""
    train_df = segment_series.withColumn("days", days_before(F.col("days"), F.lit(end)))
    params_df = checkpoint_reliably(fit_scaler_parameters(train_df))
    scalers_df = build_scaler_table(params_df, STANDARD)
    counts_df = params_df.select("segment", "train_rows").distinct()
    scalers = parse_scalers(scalers_df)
    networks = train_networks(train_df, scalers, settings)
    rows = [network.to_row(segment) for segment, network in networks.items()]
    return SegmentFit(
        {
            segment: SegmentModel(scalers[segment], network)
            for segment, network in networks.items()
        },
        scalers_df,
        create_small_df(
            train_df.sparkSession, rows, SCHEMAS["segment_networks"]
        ).coalesce(1),
        counts_df,
    )
