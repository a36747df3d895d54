"""Train gradient-boosted trees on cached blocks of examples and export them as a node table.

Binning, splits and boosting steps follow Spark ML's `GBTRegressor` and produce the same trees.
`GBTRegressor` caches several hundred bytes per example, whereas a daily series needs under twenty.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.trees import TreeEnsemble
from tillcast.operators.batches import flatten_to_numpy
from tillcast.operators.lags import examples_before
from tillcast.operators.scoring import model_output
from tillcast.rules import INPUT_WIDTH, MARKET_KEY
from tillcast.sources.tables import SCHEMAS, create_small_df
from tillcast.sources.workspace import checkpoint_reliably
from tillcast.training.histograms import Block, Grid, Node, grow_tree, left_over

# Each level of each tree runs a job that sends one histogram per partition, so avoid small
# partitions. Within these size bounds, use one partition per core.
MIN_PARTITION_ROWS = 40_000
MAX_PARTITION_ROWS = 500_000

# After packing: the maximum partitions coalesced into one task, and the target examples per block.
PARTITIONS_PER_TASK = 10
BLOCK_ROWS = 65_536

# Minimum sample size for computing bin boundaries. The histograms still count every example.
MIN_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Training takes one pass over the examples per tree and level."""

    n_trees: int = 5
    max_depth: int = 7
    max_bins: int = 64
    step_size: float = 0.3
    min_leaf_rows: int = 20
    seed: int = 7

    def __post_init__(self):
        if (
            min(self.n_trees, self.max_depth + 1, self.max_bins - 1, self.min_leaf_rows)
            < 1
        ):
            raise ValueError(
                "boosting needs a tree, a depth from 0, two bins and a row per leaf"
            )
        if not 0 < self.step_size <= 1:
            raise ValueError("step_size must be above 0 and at most 1")


class FittedTrees(NamedTuple):
    """Fitted trees and their weights, in training order."""

    trees: list[list[Node]]
    weights: list[float]

    def rows(self) -> list[dict]:
        return [
            {"tree": tree_index, "node": node_index, "weight": weight, **node._asdict()}
            for tree_index, (tree, weight) in enumerate(zip(self.trees, self.weights))
            for node_index, node in enumerate(tree)
        ]

    def ensemble(self) -> TreeEnsemble:
        return TreeEnsemble.from_nodes(pd.DataFrame(self.rows()))


class BinningSample(NamedTuple):
    """A sampled `fraction` of the examples, sized for `n_bins` regardless of the dataset size."""

    inputs: np.ndarray
    actual: np.ndarray
    fraction: float
    n_bins: int

    def grid(self, weights: np.ndarray, total_weight: float) -> Grid:
        """Compute bin boundaries from the sample weights and the total weight of all examples."""
        return Grid.of(self.inputs, weights, self.fraction * total_weight, self.n_bins)


def repartition_for_training(series: DataFrame, n_examples: int) -> DataFrame:
    """Repartition and checkpoint the series for training on `n_examples` examples.

    Shuffles the packed series, which are 1/30 the size of their lag table. Partitioning and sorting
    by market makes the fit independent of the input partitioning and of days excluded from training.
    """
    n_cores = series.sparkSession.sparkContext.defaultParallelism
    n_active_cores = min(n_cores, ceil(n_examples / MIN_PARTITION_ROWS))
    n_partitions = max(n_active_cores, ceil(n_examples / MAX_PARTITION_ROWS))
    return checkpoint_reliably(
        series.repartition(n_partitions, *MARKET_KEY).sortWithinPartitions(*MARKET_KEY)
    )


def build_example_blocks(
    examples: DataFrame, is_validation: Column, base_model: TreeEnsemble | None = None
) -> RDD:
    """Build (training, validation) block pairs, labelled with `base_model` residuals if given."""

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = _to_feature_matrix(batch["x"])
            labels = batch["actual"].to_numpy()
            block = Block.of(
                features,
                labels - base_model.predict(features) if base_model else labels,
            )
            payload = pickle.dumps(
                (tuple(block), batch["held_out"].to_numpy(zero_copy_only=False))
            )
            yield pa.record_batch([[payload]], names=["block"])

    def split_train_validation(chunks: list[tuple]) -> tuple[Block, Block]:
        blocks, masks = zip(*chunks)
        block = Block.joined(blocks)
        validation_mask = np.concatenate(masks)
        return block.only(~validation_mask), block.only(validation_mask)

    def merge_chunks(rows: Iterator[tuple]) -> Iterator[tuple[Block, Block]]:
        chunks, n_rows = [], 0
        for (payload,) in rows:
            chunks.append(pickle.loads(payload))
            if (n_rows := n_rows + len(chunks[-1][1])) >= BLOCK_ROWS:
                yield split_train_validation(chunks)
                chunks, n_rows = [], 0
        if chunks:
            yield split_train_validation(chunks)

    labelled_points = examples.select(
        "x", F.col("actual").cast("double"), is_validation.alias("held_out")
    )
    serialised = labelled_points.mapInArrow(serialise_batches, "block binary").rdd
    n_cores = serialised.context.defaultParallelism
    tasks_per_core = ceil(
        serialised.getNumPartitions() / (n_cores * PARTITIONS_PER_TASK)
    )
    return serialised.coalesce(n_cores * max(tasks_per_core, 1)).mapPartitions(
        merge_chunks
    )


def draw_binning_sample(
    examples: DataFrame, n_examples: int, settings: BoostingSettings
) -> BinningSample:
    """Sample examples for binning, matching Spark ML's sampling on the same partitions."""
    n_bins = min(settings.max_bins, n_examples)
    fraction = min(max(n_bins**2, MIN_SAMPLE_ROWS) / n_examples, 1.0)
    if fraction < 1:
        spark = examples.sparkSession
        join_key = F.xxhash64(*MARKET_KEY, "report_date")
        keys_jdf = examples.select(join_key.alias("drawn"))._jdf
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            settings.seed
        ).nextInt()
        sampled_keys = keys_jdf.javaRDD().sample(False, fraction, seed)
        sampled_keys = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_keys, keys_jdf.schema()), spark
        )
        examples = examples.join(
            F.broadcast(sampled_keys), join_key == F.col("drawn"), "left_semi"
        )
    sample = examples.select("x", F.col("actual").cast("double")).toArrow()
    return BinningSample(
        _to_feature_matrix(sample["x"].combine_chunks()),
        sample["actual"].to_numpy(),
        fraction,
        n_bins,
    )


@contextmanager
def cached_in_turn() -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that persists successive RDDs, keeping only the latest two cached.

    The caller must materialise each RDD before deriving the next from it. Lost partitions are
    recomputed from the examples. All remaining RDDs are unpersisted on exit.
    """
    cached_rdds = []

    def cache(blocks: RDD) -> RDD:
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        return blocks

    try:
        yield cache
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


def fit_boosted_trees(
    blocks: RDD, grid: Grid, settings: BoostingSettings
) -> FittedTrees:
    """Fit the first tree to the labels and later trees to the negative squared-error gradient."""
    model = FittedTrees([], [])
    blocks = blocks.map(grid.ranked)
    with cached_in_turn() as cache:
        for tree_index in range(settings.n_trees):
            tree = grow_tree(
                cache(blocks), grid, settings.max_depth, settings.min_leaf_rows
            )
            gradient_scale, weight = (2, settings.step_size) if tree_index else (1, 1.0)
            tree = [
                node._replace(leaf_value=gradient_scale * node.leaf_value)
                for node in tree
            ]
            blocks = blocks.map(partial(left_over, grid.for_ranks(tree), weight))
            model.trees.append(tree)
            model.weights.append(weight)
    return model


def fit_trees(examples: DataFrame, settings: BoostingSettings) -> FittedTrees:
    """Fit boosted trees that predict `actual` from `x`, using all examples.

    The examples should come from series prepared by `repartition_for_training`.
    """
    n_examples = examples.count()
    sample = draw_binning_sample(examples, n_examples, settings)
    grid = sample.grid(np.ones(len(sample.inputs)), n_examples)
    return fit_boosted_trees(
        build_example_blocks(examples, F.lit(False)).keys(), grid, settings
    )


def fit_history(
    series: DataFrame, end: date, settings: BoostingSettings, lag_offset: int = 0
) -> tuple[FittedTrees | None, int]:
    """Fit on all examples before `end` and return (trees, example count), or (None, 0) if empty."""
    if not (n_examples := examples_before(series, end, lag_offset).count()):
        return None, 0
    train_examples = examples_before(
        repartition_for_training(series, n_examples), end, lag_offset
    )
    return fit_trees(train_examples, settings), n_examples


def build_node_table(spark: SparkSession, model: FittedTrees) -> DataFrame:
    """Convert the fitted trees to a DataFrame with the `tree_nodes` schema."""
    return create_small_df(spark, model.rows(), SCHEMAS["tree_nodes"]).coalesce(1)


def check_stored_copy(
    model: FittedTrees, stored_model: TreeEnsemble, examples: DataFrame
) -> None:
    """Raise if the stored and fitted models' predictions differ beyond tolerance on any example."""
    expected = model_output(model.ensemble(), "x")
    relative_error = F.abs(model_output(stored_model, "x") - expected) / (
        1 + F.abs(expected)
    )
    max_error = examples.agg(F.max(relative_error)).first()[0]
    if max_error is not None and not max_error < 1e-6:
        raise RuntimeError(
            f"the stored trees are off the fitted ones by a fraction of {max_error}"
        )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return flatten_to_numpy(features).reshape(-1, INPUT_WIDTH)
