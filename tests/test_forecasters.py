"""Tests for rollups, lag features and forecasts on small series that can be verified by hand."""

import math
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import made_up, plain
from tests.support.compare import fetch_sql_rows
from tests.support.made_up import day, make_fact, make_ramp_history, make_tree_rows
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.forecasters import Forecaster, TreeForecaster
from tillcast.operators.lags import examples
from tillcast.operators.reports import add_headline_metrics
from tillcast.operators.rollup import pack_series, roll_up_days
from tillcast.plans import forecasts, rollups, scoring
from tillcast.plans.shared_sql import total_runs_sql
from tillcast.sources.settings import segmented_forecaster, total_forecaster
from tillcast.sources.tables import SCHEMAS, Tables

# Predicts 100 for a flagged step, plus 1, 2 or 3 when the first revenue lag is 30, 31 or higher.
PROBE_TREE_ROWS = make_tree_rows(
    (0, 0.5, 0.0, 100.0), (1, 30.0, 1.0, (1, 31.0, 2.0, 3.0))
)
PROBE_ENSEMBLE = TreeEnsemble.from_nodes(pd.DataFrame(PROBE_TREE_ROWS))
FLAG_PLAN = [True, False, True, False]


def create_revenue_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["offer_revenue"])


def test_daily_rollup_takes_first_non_null_flag(spark):
    rows = [
        make_fact(1, 0, 10, None),
        make_fact(1, 0, 5, True),
        make_fact(1, 0, None, False),
    ]
    rows += [make_fact(1, 1, None, None), make_fact(1, None, 7, True)]
    actual = sorted(
        map(tuple, roll_up_days(create_revenue_df(spark, rows[::-1])).collect())
    )
    assert actual == [(1, day(0), Decimal(15), True), (1, day(1), Decimal(0), None)]


def test_float_revenue_is_summed_exactly_ignoring_nan(spark):
    rows = [(i, day(0), amount, True) for i, amount in enumerate([0.1, 0.2, math.nan])]
    facts_df = spark.createDataFrame(
        rows, ["row_seq", "report_date", "revenue", "flag"]
    )
    assert roll_up_days(facts_df, keys=()).first().revenue == Decimal("0.3")
    assert pack_series(facts_df, keys=()).first().days[0].revenue == Decimal("0.3")


def test_subscription_types_map_to_segments(spark, folder_with):
    rows = [
        make_fact(1, 0, 2 ** (code + 1), subscription_type=code)
        for code in range(-1, 10)
    ]
    daily_df = rollups.segment_rollup(spark, folder_with(offer_revenue=rows))
    expected = {"empty": 1, "1_2": 12, "3": 16, "6": 128, "others": 1888}
    assert dict(daily_df.select("segment", "revenue").collect()) == expected


def test_lags_are_interleaved_and_offset_skips_latest_row(spark):
    series_df = pack_series(create_revenue_df(spark, make_ramp_history(1, [True])))
    lags = [value for n in range(30, 0, -1) for value in (n, 1 - n % 2)]
    assert examples(series_df).orderBy("report_date").first().x == [0, *lags]
    assert [
        (row.actual, row.x) for row in examples(series_df, lag_offset=1).collect()
    ] == [(999, [1, *lags])]


@pytest.mark.parametrize(
    "lag_offset, expected", [(1, [101, 2, 103, 1]), (0, [102, 3, 101, 3])]
)
def test_recursive_forecast_lags_by_row_not_date(spark, lag_offset, expected):
    forecaster = TreeForecaster(PROBE_ENSEMBLE, lag_offset)
    facts_df = create_revenue_df(
        spark,
        make_ramp_history(1, FLAG_PLAN) + make_ramp_history(2, FLAG_PLAN, stride=2),
    )
    runs_df = forecaster.forecast(forecaster.prepare(facts_df, day(0), horizon=4))
    assert [row.predictions for row in runs_df.collect()] == [expected, expected]


def test_supports_custom_series_keys_and_explicit_plan(spark):
    facts_df = create_revenue_df(spark, make_ramp_history(1, [])).drop("market_id")
    facts_df = facts_df.withColumns(
        {"shop": F.explode(F.lit(["a", "b"])), "channel": F.lit(7)}
    )
    forecaster = TreeForecaster(PROBE_ENSEMBLE)
    runs_df = forecaster.forecast(
        forecaster.prepare(facts_df, day(0), 4, ["shop", "channel"], FLAG_PLAN)
    )
    actual = dict(runs_df.select("shop", "predictions").collect())
    assert actual == dict.fromkeys("ab", [101, 2, 103, 1])
    with pytest.raises(ValueError, match="4 flags for a horizon of 3"):
        forecaster.prepare(facts_df, day(0), 3, plan=FLAG_PLAN)


def test_rejected_markets_are_recorded_with_reason(spark, folder_with, output):
    null_flag_history = make_ramp_history(4, FLAG_PLAN, n_days=40)
    null_flag_history[34]["flag"] = None
    rows = (
        make_ramp_history(1, FLAG_PLAN)
        + make_ramp_history(2, FLAG_PLAN, n_days=30)
        + make_ramp_history(3, FLAG_PLAN[:3])
        + null_flag_history
    )
    rows += make_ramp_history(5, [True, None, True, True]) + [make_fact(6, None, 1)]
    data_dir = folder_with(offer_revenue=rows, tree_nodes=PROBE_TREE_ROWS)

    steps_df = forecasts.forecast_total(spark, data_dir, output, horizon=4)
    assert sorted(map(tuple, steps_df.collect())) == [
        (1, i + 1, day(i), FLAG_PLAN[i], value)
        for i, value in enumerate([101, 2, 103, 1])
    ]
    rejected_df = spark.read.parquet(f"{output}/total_rejections").select(
        "market_id", "reason"
    )
    assert dict(rejected_df.collect()) == {
        2: "short_history",
        3: "plan_length",
        4: "null_history_flag",
        5: "null_plan_flag",
        6: "plan_length",
    }


def test_strict_mode_raises_on_rejected_market(spark, folder_with):
    data_dir = folder_with(
        offer_revenue=make_ramp_history(1, FLAG_PLAN)
        + make_ramp_history(2, FLAG_PLAN[:3])
    )
    assert (
        forecasts.forecast_total(spark, data_dir, horizon=3, strict=True).count() == 6
    )
    with pytest.raises(Exception, match='cannot forecast ."market_id":2.*plan_length'):
        forecasts.forecast_total(spark, data_dir, horizon=4, strict=True)


@pytest.mark.parametrize("horizon", [0, 45])
@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_total,
        forecasts.forecast_segmented,
        forecasts.custom_forecaster,
    ],
)
def test_out_of_range_horizon_raises(spark, empty_dir, job, horizon):
    with pytest.raises(ValueError, match="from 1 to 44"):
        job(spark, empty_dir, horizon=horizon)


@pytest.mark.parametrize("job", [forecasts.forecast_segmented, scoring.score_networks])
@pytest.mark.parametrize(
    "lacking",
    [
        ["segment_networks"],
        ["segment_scalers"],
        ["segment_networks", "segment_scalers"],
    ],
)
def test_missing_segment_model_raises(spark, folder_with, job, lacking):
    data_dir = folder_with(
        **{table: made_up.settings()[table][1:] for table in lacking}
    )
    with pytest.raises(ValueError, match="empty"):
        job(spark, data_dir)


@pytest.mark.parametrize("load", [total_forecaster, segmented_forecaster])
def test_forecast_depends_only_on_market_history_and_earlier_steps(
    spark, awkward_dir, load
):
    tables = Tables(spark, awkward_dir)
    forecaster = load(tables)

    def get_predictions(facts_df, horizon):
        runs_df = forecaster.forecast(forecaster.prepare(facts_df, day(0), horizon))
        return dict(runs_df.select("market_id", "predictions").collect())[-2]

    masked_revenue = F.when(F.col("report_date") < day(0), F.col("revenue")).otherwise(
        -1
    )
    masked_df = (
        tables.facts().where("market_id < 3").withColumn("revenue", masked_revenue)
    )
    short_forecast = get_predictions(masked_df.repartition(5, "revenue"), 9)
    assert short_forecast == pytest.approx(
        get_predictions(tables.facts(), 44)[:9], rel=1e-12
    )


def test_percentage_change_can_use_previous_day_as_baseline(spark):
    rows = (
        make_ramp_history(1, [], n_days=100)
        + [make_fact(1, 0, 200)]
        + make_ramp_history(2, [])
        + [make_fact(2, 0, 0)]
    )
    forecaster = TreeForecaster(
        TreeEnsemble.from_nodes(pd.DataFrame(make_tree_rows(150.0)))
    )
    runs_df = forecaster.forecast(
        forecaster.prepare(create_revenue_df(spark, rows), day(0), horizon=1)
    )

    def collect_changes(metrics_df):
        return dict(metrics_df.select("market_id", "percentage_change").collect())

    assert collect_changes(add_headline_metrics(runs_df)) == {1: "-25.00", 2: None}
    assert (
        collect_changes(add_headline_metrics(runs_df, F.col("context")))[1] == "50.00"
    )


def test_custom_function_receives_full_sorted_history(spark, folder_with):
    rows = make_ramp_history(1, FLAG_PLAN, n_days=50, stride=2)
    rows[0]["flag"] = None
    random.Random(1).shuffle(rows)

    def summarize_inputs(horizon, history, plan):
        span_days = (history.report_date.iloc[-1] - history.report_date.iloc[0]).days
        return [
            horizon + plan.sum(),
            history.revenue.diff().min(),
            history.flag.isna().sum(),
            span_days,
        ]

    data_dir = folder_with(offer_revenue=rows)
    steps_df = forecasts.custom_forecaster(
        spark, data_dir, horizon=4, forecaster=summarize_inputs
    )
    assert [row.prediction for row in steps_df.orderBy("step").collect()] == [
        6,
        1,
        1,
        98,
    ]
    with pytest.raises(PythonException, match="got 1 predictions for a horizon of 4"):
        forecasts.custom_forecaster(
            spark, data_dir, horizon=4, forecaster=lambda *_: [1]
        ).collect()
    with pytest.raises(PythonException, match="missing or not finite"):
        forecasts.custom_forecaster(
            spark, data_dir, day(0), 1, lambda *_: [None]
        ).collect()


def test_custom_forecaster_supports_column_expression(spark, folder_with):
    class RepeatLastDay(Forecaster):
        def predictions(self, plan):
            return F.transform(plan, lambda _: F.expr("double(context[30].revenue)"))

    data_dir = folder_with(offer_revenue=make_ramp_history(1, FLAG_PLAN))
    steps_df = forecasts.custom_forecaster(
        spark, data_dir, horizon=2, forecaster=RepeatLastDay()
    )
    assert [row.prediction for row in steps_df.collect()] == [31, 31]


def test_explanations_match_first_step_shapley_values(spark, awkward_dir):
    nodes = made_up.settings()["tree_nodes"]
    explanations = (
        scoring.explain_total_forecast(spark, awkward_dir).orderBy("feature").collect()
    )
    rows_by_market = plain.group_rows_by(explanations, "market_id")
    runs = fetch_sql_rows(f"FROM {total_runs_sql()}", awkward_dir)
    assert set(rows_by_market) == {run["market_id"] for run in runs}
    for run in runs:
        features = [float(run["plan"][0]), *run["lags"][2:]]
        baseline = [sum(features[1::2]) / 30 * (i % 2) for i in range(61)]
        rows = rows_by_market[run["market_id"]]
        assert [row.feature_value for row in rows] == pytest.approx(features, rel=1e-15)
        assert {row.baseline_output for row in rows} == {
            plain.build_tree_predictor(nodes)(baseline)
        }
        expected = plain.shapley_values(nodes, features, baseline)
        assert [row.contribution for row in rows] == pytest.approx(expected, abs=1e-6)
