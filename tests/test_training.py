"""Tests that validate fitted models on held-out days or against a closed-form solution."""

import random
from pathlib import Path
from statistics import fmean, median

import numpy as np
import pytest

from tests.support import made_up, plain
from tests.support.compare import assert_same_rows, run_sql, fetch_sql_rows
from tests.support.made_up import day, make_fact
from tillcast.plans import training
from tillcast.plans.shared_sql import (
    ACTUALS,
    AS_OF,
    DAYS,
    SEGMENT_DAYS,
    examples,
    total_runs_sql,
)
from tillcast.sources.model_store import ModelStore
from tillcast.sources.settings import parse_scalers
from tillcast.training.boosting import BoostingSettings
from tillcast.training.networks import (
    NetworkSettings,
    weights_to_network,
    initialise_weights,
)

FAST_BOOSTING_SETTINGS = BoostingSettings(n_trees=2, max_depth=3)
SEGMENT_EXAMPLES = examples(SEGMENT_DAYS, "market_id, segment")


def read_model_rows(
    spark, path: str, table: str, version: int | None = None
) -> list[dict]:
    return ModelStore(spark, path).load(version).read(table).toArrow().to_pylist()


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], float)


def perturb_future_revenue(rows: list[dict]) -> list[dict]:
    """Return the facts in reverse order, with revenue set to 1 from the as-of date onwards."""
    future_mask = [
        row["report_date"] is not None and row["report_date"] >= day(0) for row in rows
    ]
    return [
        {**row, "revenue": 1} if is_future else row
        for row, is_future in zip(rows, future_mask)
    ][::-1]


def test_trained_trees_beat_naive_baseline(spark, sample_dir, output):
    scored_df = training.train_total_model(spark, sample_dir, output)
    scored_rows = scored_df.orderBy("market_id", "report_date").collect()
    rows = fetch_sql_rows(f"FROM {examples()} ORDER BY 1, 2", sample_dir)
    holdout = [row for row in rows if row["report_date"] >= day(0)]
    predict = plain.build_tree_predictor(
        read_model_rows(spark, f"{output}/total_model", "tree_nodes")
    )

    assert [row[:3] for row in scored_rows] == [
        tuple(row.values())[:3] for row in holdout
    ]
    assert {row.train_rows for row in scored_rows} == {len(rows) - len(holdout)}
    assert [row.prediction for row in scored_rows] == pytest.approx(
        [predict(row["x"]) for row in holdout]
    )
    median_error = median(
        abs(row.prediction - float(row.actual)) for row in scored_rows
    )
    assert median_error < 0.8 * median(
        abs(row["x"][1] - float(row["actual"])) for row in holdout
    )


def test_trees_fully_learn_tenfold_flag_effect(spark, folder_with):
    facts = [
        make_fact(market, offset, 100 if offset % 7 else 1_000, offset % 7 == 0)
        for market in range(10)
        for offset in range(-150, 14)
    ]
    scored_rows = training.train_total_model(
        spark, folder_with(offer_revenue=facts)
    ).collect()
    assert {(row.actual, round(row.prediction)) for row in scored_rows} == {
        (100, 100),
        (1_000, 1_000),
    }


@pytest.mark.parametrize("n_days, n_scored", [(30, 0), (31, 2)])
def test_training_requires_only_one_example(spark, folder_with, n_days, n_scored):
    data_dir = folder_with(
        offer_revenue=made_up.make_ramp_history(1, [True, False], n_days)
    )
    for job in (training.train_total_model, training.train_segment_networks):
        results = [
            (row.train_rows, row.prediction) for row in job(spark, data_dir).collect()
        ]
        assert results == [(1, pytest.approx(31, abs=1))] * n_scored


def test_future_revenue_does_not_leak_into_trees(spark, awkward_tables, folder_with):
    facts = awkward_tables["offer_revenue"]
    results = [
        training.retrain_and_forecast(
            spark, folder_with(offer_revenue=rows), settings=FAST_BOOSTING_SETTINGS
        )
        for rows in (facts, perturb_future_revenue(facts))
    ]
    assert_same_rows(*results)


def test_retrained_forecast_beats_naive_baseline(spark, sample_dir, output):
    forecast_df = training.retrain_and_forecast(spark, sample_dir, output)
    runs = {
        run["market_id"]: run
        for run in fetch_sql_rows(f"FROM {total_runs_sql()}", sample_dir)
    }
    actuals = plain.group_rows_by(
        fetch_sql_rows(f"FROM {ACTUALS}", sample_dir), "market_id", "forecast_date"
    )
    training_rows_sql = f"""FROM {DAYS} WHERE report_date < {AS_OF} QUALIFY count(flag) OVER (
        PARTITION BY market_id ORDER BY report_date ROWS 31 PRECEDING) = 32"""

    forecast_rows = forecast_df.collect()
    assert len(forecast_rows) == 31 * len(runs)
    assert {row.train_rows for row in forecast_rows} == {
        len(run_sql(training_rows_sql, sample_dir))
    }
    errors = [
        (abs(row.prediction - actual), abs(runs[row.market_id]["lags"][0] - actual))
        for row in forecast_rows
        for actual_row in actuals.get((row.market_id, row.forecast_date), [])
        for actual in [float(actual_row["actual"])]
    ]
    model_error, naive_error = map(median, zip(*errors))
    assert model_error < 0.8 * naive_error

    rerun_df = training.retrain_and_forecast(
        spark, sample_dir, output, settings=FAST_BOOSTING_SETTINGS
    )
    assert_same_rows(rerun_df, forecast_df)
    assert len(list(Path(output, "forecast_model", str(day(0))).iterdir())) == 1


def test_tuning_uses_time_series_splits_and_saves_best_model(spark, sample_dir, output):
    report_df = training.tune_total_model(
        spark, sample_dir, output, depths=(1, 4), tree_counts=(1, 3)
    )
    cv_results = report_df.collect()
    rows = fetch_sql_rows(f"FROM {examples()} WHERE report_date < {AS_OF}", sample_dir)
    assert len(cv_results) == 8
    for row in cv_results:
        month = 7 + row.fold
        labels = [float(r["actual"]) for r in rows if r["report_date"].month < month]
        validation = [
            (r["x"][1], float(r["actual"]))
            for r in rows
            if r["report_date"].month == month
        ]
        assert (row.train_rows, row.valid_rows) == (len(labels), len(validation))
        assert row.naive_mae == pytest.approx(
            fmean(abs(lag - actual) for lag, actual in validation)
        )
        assert row.mae < fmean(abs(fmean(labels) - actual) for _, actual in validation)

    results_by_params = plain.group_rows_by(cv_results, "max_depth", "n_trees")
    best_params = min(
        sorted(results_by_params),
        key=lambda params: fmean(row.mae for row in results_by_params[params]),
    )
    assert all(row.chosen == (row[:2] == best_params) for row in cv_results)

    refit_settings = BoostingSettings(max_depth=best_params[0], n_trees=best_params[1])
    training.train_total_model(spark, sample_dir, output, settings=refit_settings)
    store = ModelStore(spark, f"{output}/total_model")
    assert_same_rows(store.load(0).read("tree_nodes"), store.load(1).read("tree_nodes"))


def test_tuning_skips_fold_without_training_data(spark, folder_with):
    data_dir = folder_with(offer_revenue=made_up.make_ramp_history(1, [], n_days=70))
    report_df = training.tune_total_model(
        spark, data_dir, depths=(1,), tree_counts=(1,)
    )
    assert [
        (row.fold, row.train_rows, row.valid_rows) for row in report_df.collect()
    ] == [(2, 14, 26)]


def test_fitted_scalers_are_saved_in_format_networks_expect(spark, awkward_dir, output):
    scaler_rows = training.fit_scalers(spark, awkward_dir, output).collect()
    for kind, rows in plain.group_rows_by(scaler_rows, "kind").items():
        saved_scalers = parse_scalers(spark.read.parquet(f"{output}/{kind}_scalers"))
        for row in rows:
            x_centre, x_scale, *target_params = saved_scalers[row.segment]
            feature_params = {f"x_{i}": [x_centre[i], x_scale[i]] for i in range(61)}
            assert [row.centre, row.scale] == {**feature_params, "y": target_params}[
                row.variable
            ]


def test_scaling_is_numerically_stable_for_large_low_variance_revenue(
    spark, folder_with
):
    facts = [
        make_fact(market, offset, 100_000_000 + market)
        for market in (0, 1)
        for offset in range(-40, 2)
    ]
    data_dir = folder_with(offer_revenue=facts)
    scaler_df = training.fit_scalers(spark, data_dir).filter(
        "kind = 'standard' AND variable = 'y'"
    )
    assert [(row.centre, row.scale) for row in scaler_df.collect()] == [
        (100_000_000.5, 0.5)
    ]
    scored_rows = training.train_segment_networks(spark, data_dir).collect()
    assert len(scored_rows) == 4 and all(
        abs(row.prediction - float(row.actual)) < 0.2 for row in scored_rows
    )


@pytest.mark.parametrize(
    "tables, shard_examples", [("sf0.001", 50_000), ("sf0.01", 3_000), ("sf0.001", 400)]
)
def test_trained_networks_at_least_halve_mean_baseline_error(
    spark, sample_dir, tables, shard_examples
):
    sample_dir = str(Path(sample_dir).with_name(tables))
    settings = NetworkSettings(shard_examples=shard_examples)
    scored_df = training.train_segment_networks(spark, sample_dir, settings=settings)
    scored_by_segment = plain.group_rows_by(scored_df.collect(), "segment")
    expected = plain.group_rows_by(
        fetch_sql_rows(f"FROM {SEGMENT_EXAMPLES}", sample_dir), "segment"
    )
    assert set(scored_by_segment) == set(expected)
    for segment, rows in expected.items():
        labels = [float(row["actual"]) for row in rows if row["report_date"] < day(0)]
        assert len(scored_by_segment[segment]) == len(rows) - len(labels)
        assert {row.train_rows for row in scored_by_segment[segment]} == {len(labels)}
        mae = fmean(
            abs(row.prediction - float(row.actual))
            for row in scored_by_segment[segment]
        )
        mean = fmean(labels)
        assert mae <= 0.5 * fmean(
            abs(mean - float(row.actual)) for row in scored_by_segment[segment]
        )


def test_future_revenue_and_other_segments_do_not_leak_into_network(
    spark, awkward_tables, folder_with, output
):
    facts = awkward_tables["offer_revenue"]
    single_segment_facts = [
        row for row in perturb_future_revenue(facts) if row["subscription_type"] == 6
    ]
    settings = NetworkSettings(units=(3, 2), passes=4, shard_examples=100)
    for rows in (facts, single_segment_facts):
        scored_df = training.train_segment_networks(
            spark, folder_with(offer_revenue=rows), output, settings=settings
        )
        assert np.isfinite(scored_df.toArrow()["prediction"].to_numpy()).all()
    versions = [
        read_model_rows(spark, f"{output}/segment_models", "segment_networks", n)
        for n in (0, 1)
    ]
    first, second = (plain.group_rows_by(networks, "segment") for networks in versions)
    assert set(second) == {"6"}
    np.testing.assert_allclose(
        first["6"][0]["layers"][0]["w"], second["6"][0]["layers"][0]["w"]
    )


def test_network_weights_are_invariant_to_sharding_and_data_replication(
    spark, folder_with, output
):
    rng = random.Random(3)
    facts = [
        make_fact(
            market,
            offset,
            100 * market * (1 + 0.3 * (offset % 7 == 0)) + rng.gauss(0, 5),
            offset % 7 == 0,
        )
        for market in range(1, 7)
        for offset in range(-90, 0)
    ]
    replicated_facts = [
        {**row, "market_id": row["market_id"] + 10 * n}
        for n in range(5)
        for row in facts
    ]
    for rows, shard_examples in ((facts, 50_000), (replicated_facts, 17)):
        settings = NetworkSettings(shard_examples=shard_examples)
        data_dir = folder_with(offer_revenue=rows)
        training.train_segment_networks(spark, data_dir, output, settings=settings)
    versions = [
        read_model_rows(spark, f"{output}/segment_models", "segment_networks", n)
        for n in (0, 1)
    ]
    base_weights, replicated_weights = (
        np.array(network["layers"][0]["w"]) for [network] in versions
    )
    np.testing.assert_allclose(base_weights, replicated_weights, atol=1e-9)
    initial_weights = (
        weights_to_network(initialise_weights(settings), settings.units).layers[0].w
    )
    assert (np.abs(base_weights - initial_weights).max(axis=1) > 1e-6).all()


def test_output_layers_match_ridge_regression_solution(spark, awkward_dir, output):
    coefficient_rows = (
        training.fit_segment_output_layers(spark, awkward_dir, output)
        .orderBy("term")
        .collect()
    )
    rows = fetch_sql_rows(
        f"FROM {SEGMENT_EXAMPLES} WHERE report_date < {AS_OF}", awkward_dir
    )
    input_tables = made_up.settings()
    saved_networks = read_model_rows(
        spark, f"{output}/segment_models", "segment_networks"
    )

    for scalers, network in zip(
        input_tables["segment_scalers"], input_tables["segment_networks"]
    ):
        segment_rows = [row for row in rows if row["segment"] == network["segment"]]
        state = (column(segment_rows, "x") - scalers["x_centre"]) / scalers["x_scale"]
        for layer in network["layers"]:
            i, g, o = np.hsplit(
                (state @ np.transpose(layer["w"]) + layer["b"]).clip(-500, 500), 3
            )
            state = np.tanh(np.tanh(g) / (1 + np.exp(-i))) / (1 + np.exp(-o))
        y = (column(segment_rows, "actual") - scalers["y_centre"]) / scalers["y_scale"]
        design = np.column_stack([np.ones(len(y)), state])
        penalty = np.sqrt(1e-6 * len(y)) * np.eye(design.shape[1])[1:]
        coefs = np.linalg.lstsq(
            np.vstack([design, penalty]), np.append(y, [0] * len(penalty))
        )[0]

        fitted_rows = [
            row for row in coefficient_rows if row.segment == network["segment"]
        ]
        assert [row.coefficient for row in fitted_rows] == pytest.approx(
            coefs, rel=1e-7
        )
        assert fitted_rows[0].train_rows == len(y)
        assert fitted_rows[0].rmse == pytest.approx(
            np.sqrt(np.mean((design @ coefs - y) ** 2))
        )
        out_b, *out_w = (row.coefficient for row in fitted_rows)
        assert {**network, "out_w": out_w, "out_b": out_b} in saved_networks


def test_autoregressions_match_closed_form_solution(spark, awkward_dir, output):
    forecast_df = training.fit_market_autoregressions(spark, awkward_dir, output)
    forecasts = plain.group_rows_by(forecast_df.orderBy("step").collect(), "market_id")
    history = fetch_sql_rows(
        f"FROM {examples()} WHERE report_date < {AS_OF}", awkward_dir
    )
    history = plain.group_rows_by(history, "market_id")
    runs = fetch_sql_rows(f"FROM {total_runs_sql()}", awkward_dir)
    runs = [run for run in runs if len(history.get(run["market_id"], [])) >= 31]
    assert set(forecasts) == {run["market_id"] for run in runs} > {12, 13}
    assert spark.read.parquet(f"{output}/market_autoregressions").count() == len(runs)

    for run in runs:
        rows = history[run["market_id"]]
        x, y = column(rows, "x"), column(rows, "actual")
        non_constant = x.min(axis=0) < x.max(axis=0)
        mean = x[:, non_constant].mean(axis=0)
        std = x[:, non_constant].std(axis=0)
        design = np.column_stack([np.ones(len(y)), (x[:, non_constant] - mean) / std])
        penalty = np.sqrt(10) * np.eye(design.shape[1])[1:]
        coefs = np.linalg.lstsq(
            np.vstack([design, penalty]), np.append(y, [0] * len(penalty))
        )[0]
        lags, expected = run["lags"], []
        for flag in run["plan"]:
            x_scaled = (np.array([flag, *lags[:60]])[non_constant] - mean) / std
            expected.append(coefs[0] + coefs[1:] @ x_scaled)
            lags = [expected[-1], flag, *lags]
        assert [row.prediction for row in forecasts[run["market_id"]]] == pytest.approx(
            expected, 1e-9
        )
        assert {row.train_rows for row in forecasts[run["market_id"]]} == {len(y)}
