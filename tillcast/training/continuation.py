"""Warm-start boosting: fit additional trees to a stored ensemble's residuals, with early stopping.

Trees are added in stages using iteratively reweighted least squares. Before each stage, every
example is weighted by the inverse of its absolute residual. Least squares under those weights
reduces the absolute error, so outliers have no more influence than ordinary errors and labels need
no clipping.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import expm1
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.models.trees import TreeEnsemble
from tillcast.operators.scoring import model_output
from tillcast.training.boosting import (
    BoostingSettings,
    FittedTrees,
    fit_boosted_trees,
    cached_in_turn,
    draw_binning_sample,
    build_example_blocks,
    build_node_table,
)
from tillcast.training.histograms import Block, left_over


@dataclass(frozen=True)
class UpdateSettings:
    """Boosting settings for each `stage` and the early stopping threshold.

    Training stops when a full stage reduces the best validation error so far by no more than the
    relative `tolerance`.
    """

    stage: BoostingSettings = BoostingSettings(
        n_trees=4, max_depth=5, max_bins=128, step_size=0.25
    )
    tolerance: float = 0.005


class WarmStartResult(NamedTuple):
    """The base ensemble (`given`) and all candidate trees fitted on top of it (`added`).

    `errors` holds the mean absolute validation error with 0, 1, 2, ... added trees. It is empty if
    there was no validation data.
    """

    given: TreeEnsemble
    added: FittedTrees
    errors: list[float]
    train_rows: int

    @property
    def added_trees(self) -> int:
        """The number of added trees with the lowest validation error, preferring fewer on ties."""
        return self.errors.index(min(self.errors)) if self.errors else 0

    def nodes(self, given: DataFrame) -> DataFrame:
        """Append the nodes of the selected new trees to the base model's node table, `given`."""
        tree_offset = given.agg(F.max("tree")).first()[0] + 1
        new_nodes = build_node_table(given.sparkSession, self.added).filter(
            F.col("tree") < self.added_trees
        )
        return given.unionByName(
            new_nodes.withColumn("tree", F.col("tree") + tree_offset)
        ).coalesce(1)

    def check_stored_copy(
        self, stored_model: TreeEnsemble, examples: DataFrame
    ) -> None:
        """Raise if stored and fitted model predictions differ beyond tolerance on any example."""
        new_trees = (
            self.added.ensemble().first(self.added_trees) if self.added_trees else None
        )
        prediction = model_output(stored_model, "x")
        expected = sum(
            model_output(trees, "x") for trees in (self.given, new_trees) if trees
        )
        max_error = examples.agg(
            F.max(F.abs(prediction - expected) / (1 + F.abs(prediction)))
        ).first()[0]
        if max_error is not None and not max_error < 1e-6:
            raise RuntimeError(
                f"the stored trees are off the fitted ones by a fraction of {max_error}"
            )


def continue_boosting(
    given: TreeEnsemble,
    examples: DataFrame,
    validates: Column,
    settings: UpdateSettings = UpdateSettings(),
) -> WarmStartResult:
    """Fit trees to the residuals of `given`, holding out the examples where `validates` is true.

    Residuals are updated incrementally, so a stage never re-evaluates earlier trees. Only sums and
    the binning sample are collected to the driver. No trees are fitted if the training or
    validation set is empty, or if all absolute training residuals are below 0.01.
    """
    new_trees = FittedTrees([], [])
    with cached_in_turn() as cache:
        block_pairs = cache(build_example_blocks(examples, validates, given))
        error_sums = _compute_error_sums(block_pairs)
        validation_errors = (
            [error_sums.valid_sum / error_sums.valid_rows]
            if error_sums.valid_rows
            else []
        )
        train_rows = int(error_sums.train_rows)
        if not (validation_errors and error_sums.by_a_cent):
            return WarmStartResult(given, new_trees, validation_errors, train_rows)
        sample = draw_binning_sample(
            examples.filter(~validates), train_rows, settings.stage
        )
        sample_block = Block.of(
            sample.inputs, sample.actual - given.predict(sample.inputs)
        )
        while error_sums.by_a_cent:
            reweight = partial(
                _reweight_by_inverse_error, expm1(error_sums.log_sum / train_rows)
            )
            weighted_blocks, best_error = block_pairs.keys().map(reweight), min(
                validation_errors
            )
            total_weight = weighted_blocks.map(lambda block: block.weights.sum()).sum()
            grid = sample.grid(reweight(sample_block).weights, total_weight)
            stage = fit_boosted_trees(weighted_blocks, grid, settings.stage)
            new_trees = FittedTrees(
                new_trees.trees + stage.trees, new_trees.weights + stage.weights
            )
            staged_errors = (
                block_pairs.values().map(partial(_compute_staged_errors, stage)).sum()
            )
            validation_errors += (staged_errors / error_sums.valid_rows).tolist()
            if min(validation_errors) >= (1 - settings.tolerance) * best_error:
                break
            block_pairs, [sample_block] = cache(
                block_pairs.map(partial(_apply_stage, stage))
            ), _apply_stage(stage, [sample_block])
            error_sums = _compute_error_sums(block_pairs)
    return WarmStartResult(given, new_trees, validation_errors, train_rows)


class ErrorSums(NamedTuple):
    """Row counts and aggregates of absolute residuals for the training and validation sets.

    `by_a_cent` counts absolute training residuals of at least 0.01, and `log_sum` is the sum of
    log1p over all absolute training residuals.
    """

    train_rows: float
    by_a_cent: float
    log_sum: float
    valid_rows: float
    valid_sum: float


def _compute_error_sums(block_pairs: RDD) -> ErrorSums:
    def compute_partial_sums(block_pair: Sequence[Block]) -> list[float]:
        train, valid = (np.abs(block.labels) for block in block_pair)
        return [
            len(train),
            (train >= 0.01).sum(),
            np.log1p(train).sum(),
            len(valid),
            valid.sum(),
        ]

    return ErrorSums(
        *block_pairs.map(compute_partial_sums)
        .fold(np.zeros(len(ErrorSums._fields)), np.add)
        .tolist()
    )


def _reweight_by_inverse_error(typical: float, block: Block) -> Block:
    """Weight each example by the inverse of its absolute residual.

    Weights are capped for residuals below half the `typical` error; otherwise an exactly predicted
    example would dominate. The typical error is a geometric mean, which is robust to outliers.
    """
    return block._replace(
        weights=1 / np.maximum(np.abs(block.labels) / (typical / 2), 1)
    )


def _compute_staged_errors(stage: FittedTrees, block: Block) -> np.ndarray:
    """Return the sum of absolute errors after each tree in the stage."""
    staged_errors = []
    for tree, weight in zip(*stage):
        block = left_over(tree, weight, block)
        staged_errors.append(np.abs(block.labels).sum())
    return np.array(staged_errors)


def _apply_stage(stage: FittedTrees, blocks: Sequence[Block]) -> Sequence[Block]:
    for tree, weight in zip(*stage):
        blocks = [left_over(tree, weight, block) for block in blocks]
    return blocks
