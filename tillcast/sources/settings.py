"""Loaders for the small tables that do not grow with the facts: segments, models and templates."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillcast.models.networks import Network, Scalers, SegmentModel
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.forecasters import SegmentedForecaster, TreeForecaster
from tillcast.operators.segments import SegmentMap
from tillcast.rules import CONTEXT_DAYS, LAG_OFFSET, LAGS, SEGMENTED, TOTAL
from tillcast.sources import files
from tillcast.sources.tables import Tables, load_settings
from tillcast.sources.workspace import run_concurrently

# These tables are sent to every task, so their size limits are enforced at load time.
MAX_TREE_NODES = 2_000_000
MAX_MAPPED_TYPES = 10_000
MAX_SEGMENTS = 100
MAX_TEMPLATES = 100

LAG_OFFSETS_TABLE = "lag_offsets"
LAG_OFFSET_SCHEMA = "forecaster string, lag_offset int"


class Template(NamedTuple):
    template_name: str
    sender: str
    body: str


def load_segments(tables: Tables) -> SegmentMap:
    """Load the mapping from each segment to its subscription types."""
    rows = load_settings(tables.read("segment_map"), "segment_map", MAX_MAPPED_TYPES)
    types_by_segment = {}
    for row in rows.sort_by("segment").to_pylist():
        types_by_segment.setdefault(row["segment"], []).append(row["subscription_type"])
    if not 1 <= len(types_by_segment) <= MAX_SEGMENTS:
        raise ValueError(
            f"segment_map must name 1 to {MAX_SEGMENTS} segments, not {len(types_by_segment)}"
        )
    return SegmentMap(types_by_segment)


def load_trees(tables: Tables) -> TreeEnsemble:
    """Load the boosted tree ensemble for daily totals."""
    return parse_tree_ensemble(tables.read("tree_nodes"))


def parse_tree_ensemble(nodes: DataFrame) -> TreeEnsemble:
    """Build a tree ensemble from a DataFrame with the `tree_nodes` schema."""
    return TreeEnsemble.from_nodes(
        load_settings(nodes, "tree_nodes", MAX_TREE_NODES).to_pandas()
    )


def load_segment_models(tables: Tables) -> dict[str, SegmentModel]:
    """Load the network and scalers for each segment."""
    return parse_segment_models(
        tables.read("segment_scalers"), tables.read("segment_networks")
    )


def parse_scalers(scalers: DataFrame) -> dict[str, Scalers]:
    """Build per-segment scalers from a DataFrame with the `segment_scalers` schema."""
    rows = load_settings(scalers, "segment_scalers", MAX_SEGMENTS).to_pylist()
    return {row["segment"]: Scalers.from_row(row) for row in rows}


def parse_segment_models(
    scalers: DataFrame, networks: DataFrame
) -> dict[str, SegmentModel]:
    """Pair networks with scalers by segment, raising if either is missing or dimensions differ."""
    scalers_by_segment, network_rows = run_concurrently(
        networks.sparkSession,
        lambda: parse_scalers(scalers),
        lambda: load_settings(networks, "segment_networks", MAX_SEGMENTS).to_pylist(),
    )
    if unmatched := scalers_by_segment.keys() ^ {
        row["segment"] for row in network_rows
    }:
        raise ValueError(
            f"segments without both a network and scalers: {sorted(unmatched)}"
        )
    return {
        row["segment"]: SegmentModel(
            scalers_by_segment[row["segment"]], Network.from_row(row)
        )
        for row in network_rows
    }


def load_lag_offsets(models: Tables) -> dict[str, int]:
    """Load each forecaster's training lag offset, using the default if the table is absent."""
    offsets = {TOTAL: LAG_OFFSET, SEGMENTED: LAG_OFFSET}
    if files.exists(models.spark, path := models.path(LAG_OFFSETS_TABLE)):
        df = models.spark.read.schema(LAG_OFFSET_SCHEMA).parquet(path)
        offsets |= zip(
            *load_settings(df, LAG_OFFSETS_TABLE, len(offsets)).to_pydict().values()
        )
    if not set(offsets.values()) <= set(range(CONTEXT_DAYS - LAGS + 1)):
        raise ValueError(f"a run's context is too short for the lag offsets {offsets}")
    return offsets


def total_forecaster(models: Tables) -> TreeForecaster:
    """Build a forecaster from the stored trees and the lag offset they were trained with."""
    return TreeForecaster(load_trees(models), load_lag_offsets(models)[TOTAL])


def segmented_forecaster(
    tables: Tables, models: Tables | None = None
) -> SegmentedForecaster:
    """Build a forecaster from the stored networks and the lag offset they were trained with.

    Networks are loaded from `models`, which defaults to `tables`. Every segment must have one.
    """
    models = models or tables
    loaders = partial(load_segments, tables), partial(load_segment_models, models)
    lag_offset = load_lag_offsets(models)[SEGMENTED]
    return SegmentedForecaster(*run_concurrently(tables.spark, *loaders), lag_offset)


def load_templates(tables: Tables) -> dict[str, Template]:
    """Load the report templates, keyed by name."""
    rows = load_settings(
        tables.read("report_templates"), "report_templates", MAX_TEMPLATES
    )
    return {row["template_name"]: Template(**row) for row in rows.to_pylist()}
