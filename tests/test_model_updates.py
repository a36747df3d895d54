"""Tests for continued boosting of a stored model: training window, early stopping, persistence."""

import random
from pathlib import Path
from statistics import fmean, median

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.made_up import day, make_fact, make_tree_rows
from tillcast.plans.forecasts import forecast_total
from tillcast.plans.shared_sql import days, examples
from tillcast.plans.training import update_total_model
from tillcast.sources.model_store import MODEL_TABLES, ModelStore
from tillcast.sources.settings import load_lag_offsets
from tillcast.sources.tables import Tables
from tillcast.training.boosting import BoostingSettings
from tillcast.training.continuation import UpdateSettings

FAST_UPDATE_SETTINGS = UpdateSettings(
    BoostingSettings(n_trees=2, max_depth=2), tolerance=0.2
)


def make_feed(revenue_fn, first: int = -110, end: int = 31) -> list[dict]:
    """Build daily facts for three markets, with the flag set every fourth day."""
    return [
        make_fact(m, offset, revenue_fn(offset), offset % 4 == 0)
        for m in range(3)
        for offset in range(first, end)
    ]


def test_added_trees_reduce_error_and_are_saved_with_base_trees(
    spark, sample_dir, output
):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    results = sorted(update_total_model(spark, data_dir, output).collect())
    rows = fetch_sql_rows(
        f"FROM {examples(days('drifting_revenue'))} ORDER BY 1, 2", data_dir
    )
    holdout_rows = [row for row in rows if row["report_date"] >= day(-14)]
    assert [row[:3] for row in results] == [
        tuple(row.values())[:3] for row in holdout_rows
    ]
    assert results[0].train_rows == sum(
        day(-70) <= row["report_date"] < day(-14) for row in rows
    )

    store = ModelStore(spark, f"{output}/updated_model")
    old_nodes, new_nodes = (
        store.load(version).read("tree_nodes").toArrow().to_pylist()
        for version in (0, 1)
    )
    old_trees = plain.group_rows_by(old_nodes, "tree")
    new_trees = plain.group_rows_by(new_nodes, "tree")
    assert all(new_trees[tree] == nodes for tree, nodes in old_trees.items())
    assert len(new_trees) - len(old_trees) == results[0].added_trees > 0
    for nodes, column in ((old_nodes, "stored_prediction"), (new_nodes, "prediction")):
        expected = map(
            plain.build_tree_predictor(nodes), (row["x"] for row in holdout_rows)
        )
        assert [row[column] for row in results] == pytest.approx(list(expected))

    def get_abs_errors(column: str, is_validation: bool) -> list[float]:
        split_rows = [
            row for row in results if (row.report_date < day(0)) == is_validation
        ]
        return [abs(row[column] - float(row.actual)) for row in split_rows]

    val_errors = dict(sorted(store.record("validation_errors").collect()))
    assert (
        list(val_errors) == list(range(len(val_errors)))
        and min(val_errors, key=val_errors.get) == results[0][5]
    )
    assert val_errors[0] == pytest.approx(
        fmean(get_abs_errors("stored_prediction", True))
    )
    assert min(val_errors.values()) == pytest.approx(
        fmean(get_abs_errors("prediction", True))
    )
    assert min(val_errors.values()) <= 0.9 * val_errors[0]
    assert median(get_abs_errors("prediction", False)) < median(
        get_abs_errors("stored_prediction", False)
    )


def test_days_outside_training_and_validation_windows_do_not_affect_trees(
    spark, folder_with, output
):
    rng = random.Random(4)
    base_revenue = {
        offset: rng.gauss(150, 5) + 40 * (offset % 4 == 0) for offset in range(-130, 31)
    }
    for revenue_fn in (
        base_revenue.get,
        lambda offset: base_revenue[offset] if -100 <= offset < 0 else 7,
    ):
        data_dir = folder_with(
            drifting_revenue=make_feed(revenue_fn, -130),
            tree_nodes=make_tree_rows(100.0),
        )
        assert (
            update_total_model(spark, data_dir, output, settings=FAST_UPDATE_SETTINGS)
            .first()
            .added_trees
            > 0
        )
    store = ModelStore(spark, f"{output}/updated_model")
    assert_same_rows(store.load(1).read("tree_nodes"), store.load(2).read("tree_nodes"))


@pytest.mark.parametrize(
    "facts, train_rows",
    [
        (make_feed(lambda offset: 300 if offset < -14 else 100), 168),
        (make_feed(lambda offset: 100), 168),
        (make_feed(lambda offset: 300, first=-44), 0),
        (
            make_feed(lambda offset: 300, end=-14)
            + make_feed(lambda offset: 300, first=0),
            168,
        ),
    ],
    ids=[
        "the change has passed",
        "nothing is missed",
        "no training days",
        "no validation days",
    ],
)
def test_no_trees_are_added_unless_validation_error_improves(
    spark, folder_with, facts, train_rows
):
    data_dir = folder_with(drifting_revenue=facts, tree_nodes=make_tree_rows(100.0))
    results = update_total_model(
        spark, data_dir, settings=FAST_UPDATE_SETTINGS
    ).collect()
    assert {tuple(row)[3:] for row in results} == {(100, train_rows, 0, 100)}


def test_updated_version_keeps_stored_lag_offsets_and_is_served(
    spark, folder_with, output
):
    facts = make_feed(lambda offset: 150 + 100 * (offset % 2))
    data_dir = folder_with(offer_revenue=facts, tree_nodes=make_tree_rows(100.0))
    store = ModelStore(spark, output)
    store.save(
        *map(Tables(spark, data_dir).read, MODEL_TABLES), {"total": 1, "segmented": 0}
    )
    update_total_model(
        spark,
        data_dir,
        model_dir=output,
        feed="offer_revenue",
        settings=FAST_UPDATE_SETTINGS,
    )

    assert load_lag_offsets(store.load(1)) == {"total": 1, "segmented": 0}
    assert all(map(store.load(1).has, MODEL_TABLES))
    steps = sorted(forecast_total(spark, data_dir, model_dir=output).collect())[:4]
    assert [row.prediction for row in steps] == pytest.approx([150, 250, 150, 250])
    with pytest.raises(ValueError, match="before"):
        update_total_model(spark, data_dir, validate_from=day(1))
