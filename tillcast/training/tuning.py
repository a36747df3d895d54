"""Grid search over tree depth and tree count using time series cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.models.trees import TreeEnsemble
from tillcast.operators.lags import examples
from tillcast.operators.scoring import model_output
from tillcast.sources.settings import parse_tree_ensemble
from tillcast.sources.tables import create_small_df
from tillcast.sources.workspace import run_concurrently
from tillcast.training.boosting import (
    BoostingSettings,
    fit_trees,
    repartition_for_training,
    build_node_table,
)

REPORT_SCHEMA = (
    "max_depth int, n_trees int, fold int, train_rows bigint, valid_rows bigint,"
    " naive_mae double, mae double, chosen boolean"
)


class Fold(NamedTuple):
    """A fold that trains on dates before `start` and validates on [`start`, `end`)."""

    number: int
    start: date
    end: date

    def validates(self) -> Column:
        return (F.col("report_date") >= self.start) & (F.col("report_date") < self.end)


class TuningResult(NamedTuple):
    """Errors per parameter set and fold, and the nodes of the best model refit on all examples."""

    report: DataFrame
    nodes: DataFrame | None


def tune_trees(
    series: DataFrame,
    boundaries: Sequence[date],
    depths: Sequence[int],
    tree_counts: Sequence[int],
    settings: BoostingSettings,
) -> TuningResult:
    """Evaluate every depth and tree count on the folds between consecutive `boundaries`.

    A smaller ensemble is a prefix of a larger one, so one fit per depth and fold covers all tree
    counts. Boosting runs many short sequential jobs, so the fits run concurrently on the same
    repartitioned data.
    """
    spark = series.sparkSession
    count_exprs = [F.count_if(F.col("report_date") < day) for day in boundaries]
    rows_before = dict(zip(boundaries, examples(series).agg(*count_exprs).first()))
    folds = [
        Fold(number, start, end)
        for number, (start, end) in enumerate(zip(boundaries, boundaries[1:]), start=1)
        if 0 < rows_before[start] < rows_before[end]
    ]
    if not folds:
        return TuningResult(create_small_df(spark, [], REPORT_SCHEMA), None)
    examples_df = examples(
        repartition_for_training(series, rows_before[boundaries[-1]])
    )

    def fit(cutoff: date, depth: int, n_trees: int) -> DataFrame:
        params = replace(settings, max_depth=depth, n_trees=n_trees)
        return build_node_table(
            spark, fit_trees(examples_df.filter(F.col("report_date") < cutoff), params)
        )

    def fit_largest(fold: Fold, depth: int) -> TreeEnsemble:
        return parse_tree_ensemble(fit(fold.start, depth, max(tree_counts)))

    trials = list(product(folds, depths))
    models = dict(
        zip(
            trials,
            run_concurrently(
                spark, *[partial(fit_largest, *trial) for trial in trials]
            ),
        )
    )

    grid = list(product(sorted(depths), sorted(tree_counts)))
    naive_mae, mae = {}, {}
    for fold in folds:
        predictions = [
            model_output(models[fold, depth].first(n_trees), "x")
            for depth, n_trees in grid
        ]
        naive_mae[fold], *errors = _errors(
            examples_df.filter(fold.validates()), predictions
        )
        mae[fold] = dict(zip(grid, errors))

    best_params = min(
        grid, key=lambda params: fmean(mae[fold][params] for fold in folds)
    )
    report = [
        {
            "max_depth": depth,
            "n_trees": n_trees,
            "fold": fold.number,
            "train_rows": rows_before[fold.start],
            "valid_rows": rows_before[fold.end] - rows_before[fold.start],
            "naive_mae": naive_mae[fold],
            "mae": mae[fold][depth, n_trees],
            "chosen": (depth, n_trees) == best_params,
        }
        for (depth, n_trees), fold in product(grid, folds)
    ]
    return TuningResult(
        create_small_df(spark, report, REPORT_SCHEMA), fit(boundaries[-1], *best_params)
    )


def _errors(examples_df: DataFrame, predictions: Sequence[Column]) -> Sequence[float]:
    """Return the MAE of the naive previous-day baseline, followed by that of each prediction."""
    actual = F.col("actual").cast("double")
    mae_exprs = [
        F.avg(F.abs(prediction - actual))
        for prediction in [F.get("x", 1), *predictions]
    ]
    return examples_df.agg(*mae_exprs).first()
