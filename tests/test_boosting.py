"""Tests that trees trained on packed blocks match Spark ML's while using far less memory."""

import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.support.made_up import make_tree_rows
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.lags import examples
from tillcast.operators.rollup import pack_series
from tillcast.operators.scoring import model_output
from tillcast.rules import INPUT_WIDTH
from tillcast.training.boosting import (
    BoostingSettings,
    build_example_blocks,
    fit_trees,
    repartition_for_training,
)
from tillcast.training.continuation import UpdateSettings, continue_boosting
from tillcast.training.histograms import Block, Grid, Node, _build_histograms


@pytest.fixture(scope="module")
def days(spark):
    """Synthetic training examples in two partitions, enough that binning has to sample them."""
    facts = spark.range(60 * 230).selectExpr(
        "id AS row_seq",
        "id % 60 AS market_id",
        "date_from_unix_date(int(id div 60)) AS report_date",
        "pmod(hash(id), 4) = 0 AS flag",
        "double((1 + id % 60) * (50 + pmod(hash(id, 1), 30) + 20 * int(flag))) AS revenue",
    )
    return examples(repartition_for_training(pack_series(facts), 50_000))


def test_block_round_trips_overlapping_and_non_overlapping_inputs():
    rng = np.random.default_rng(1)
    lags = rng.normal(size=300)
    inputs = np.array(
        [[i % 2, *lags[2 * i : 2 * i + INPUT_WIDTH - 1]] for i in range(100)]
    )
    batches = [inputs, rng.permutation(inputs)]
    blocks = [Block.of(batch, np.zeros(100)) for batch in batches]
    assert len(blocks[0].lags) < inputs.size / 20
    assert (Block.joined(blocks).inputs(np.arange(200)) == np.vstack(batches)).all()


def test_bundled_flag_features_produce_same_histograms(monkeypatch):
    rng = np.random.default_rng(2)
    call_sizes = []
    bincount = np.bincount
    inputs = rng.normal(size=(500, INPUT_WIDTH))
    inputs[:, ::2], inputs[:, 3] = inputs[:, ::2] > 0, 7
    block = Block.of(inputs, rng.normal(size=500))._replace(weights=rng.random(500))
    grid = Grid.of(inputs, np.ones(500), 500, 32)

    def bincount_spy(indices, *args, **kwargs):
        call_sizes.append(len(indices))
        return bincount(indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    [[node_stats]] = _build_histograms(grid, [Node(0.0)], [0], [grid.ranked(block)])
    assert sum(call_sizes) < 0.6 * 3 * inputs.size
    for histograms, weights in zip(
        node_stats, (None, block.weights, block.weights * block.labels)
    ):
        for actual, thresholds, values in zip(histograms, grid.thresholds, inputs.T):
            bins = np.searchsorted(thresholds, values)
            assert actual == pytest.approx(bincount(bins, weights, len(actual)))


def test_trees_match_spark_ml(days):
    fitted = fit_trees(days, BoostingSettings(n_trees=3, max_depth=4))
    label = F.expr("double(actual) AS label")
    labeled_df = days.select("x", array_to_vector("x").alias("features"), label)
    gbt = GBTRegressor(
        maxIter=3, maxDepth=4, maxBins=64, stepSize=0.3, minInstancesPerNode=20, seed=7
    )
    abs_diff = F.abs(F.col("prediction") - model_output(fitted.ensemble(), "x"))
    assert (
        gbt.fit(labeled_df).transform(labeled_df).agg(F.max(abs_diff)).first()[0] < 1e-6
    )


def test_weighted_boosting_stages_match_spark_ml(days):
    base_model = TreeEnsemble.from_nodes(pd.DataFrame(make_tree_rows(100.0)))
    is_validation = F.expr("unix_date(report_date) >= 220")
    settings = UpdateSettings(BoostingSettings(n_trees=2, max_depth=2), tolerance=0.5)
    result = continue_boosting(base_model, days, is_validation, settings)

    label = F.expr("double(actual) - 100 AS label")
    labeled_df = days.select(
        "report_date", array_to_vector("x").alias("features"), label
    )
    errors = []
    gbt = GBTRegressor(
        maxIter=2, maxDepth=2, maxBins=64, stepSize=0.3, minInstancesPerNode=20, seed=7
    )
    for _ in range(2):
        train_df = labeled_df.where(~is_validation)
        residual_scale = train_df.selectExpr("expm1(avg(log1p(abs(label))))").first()[0]
        weight = 1 / F.greatest(F.abs("label") / (residual_scale / 2), F.lit(1.0))
        stage_model = gbt.setWeightCol("weight").fit(
            train_df.withColumn("weight", weight)
        )
        errors += stage_model.evaluateEachIteration(
            labeled_df.where(is_validation).withColumn("weight", F.lit(1.0)), "absolute"
        )
        residual = F.col("label") - F.col("prediction")
        labeled_df = (
            stage_model.transform(labeled_df)
            .withColumn("label", residual)
            .drop("prediction")
        )
    assert result.errors[1:] == pytest.approx(errors, rel=1e-9)
    assert result.added.weights == [1, 0.3] * 2


def test_cached_blocks_use_under_a_tenth_of_dense_input_size(days):
    blocks = build_example_blocks(days, F.lit(False)).keys().map(tuple).collect()
    assert sum(len(Block(*block).labels) for block in blocks) == days.count()
    assert len(pickle.dumps(blocks)) < days.count() * 8 * INPUT_WIDTH / 10
