"""Tests for user-defined forecasters on per-subscription-type history and their use in reports."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.made_up import day, make_fact, make_ramp_history
from tests.support.work import work_done
from tillcast.operators.rollup import pack_typed_series
from tillcast.operators.typed import TypedForecaster
from tillcast.plans.forecasts import forecast_from_typed_facts, forecast_segmented
from tillcast.plans.reports import daily_report, report_with_forecaster
from tillcast.sources.settings import load_segment_models, load_segments
from tillcast.sources.tables import Tables


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_custom_forecaster_can_reproduce_segmented_forecast(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segment_types = load_segments(Tables(spark, data_dir)).types
    models = load_segment_models(Tables(spark, data_dir))
    rejected_sentinel = -1e300

    def forecast_by_segment(horizon, history, plan):
        total = np.zeros(horizon)
        for segment, type_codes in segment_types.items():
            segment_pdf = history[
                history.subscription_type.isin(type_codes)
            ].sort_values("row_seq")
            daily_pdf = (
                segment_pdf.groupby("report_date")
                .agg({"revenue": "sum", "flag": "first"})
                .tail(31)
            )
            if (
                history.n_rows.sum() < 300
                or len(daily_pdf) < 31
                or daily_pdf.flag.isna().any()
            ):
                return [rejected_sentinel] * horizon
            lags = daily_pdf.to_numpy(float)[::-1].ravel().tolist()
            for step, flag in enumerate(plan):
                prediction = models[segment].predict(np.array([[flag, *lags[2:62]]]))[0]
                lags, total[step] = [prediction, flag, *lags], total[step] + prediction
        return total

    result_df = forecast_from_typed_facts(
        spark, data_dir, forecaster=forecast_by_segment
    )
    expected_df = forecast_segmented(spark, data_dir).join(
        result_df, "market_id", "left_semi"
    )
    assert expected_df.count() > 0
    assert_same_rows(
        result_df.where(result_df.prediction != rejected_sentinel),
        expected_df.drop("planned_flag"),
    )


def test_forecaster_receives_full_history_strictly_before_as_of_date(
    spark, folder_with
):
    early_facts = [
        make_fact(1, -90, 1, None, subscription_type=None),
        make_fact(1, -90, None, True, subscription_type=2**62 + 1),
        make_fact(1, -90, 2, None, subscription_type=None),
        make_fact(1, None, 7),
    ]
    expected = [
        [pd.Timestamp(day(-90)), None, 3.0, None, None, 2],
        [pd.Timestamp(day(-90)), 2**62 + 1, 0.0, True, early_facts[1]["row_seq"], 1],
    ]
    plan_dates = [day(0), day(1)]

    def check_inputs(horizon, history, plan):
        first_rows = history.head(2).astype(object)
        assert (
            first_rows.where(first_rows.notna(), None).to_numpy().tolist() == expected
        )
        assert list(plan.index.date) == plan_dates and plan.tolist() == [True, False]
        return [len(history), history.revenue.sum()]

    data_dir = folder_with(
        offer_revenue=early_facts + make_ramp_history(1, [True, False])
    )
    forecast_df = forecast_from_typed_facts(
        spark, data_dir, horizon=2, forecaster=check_inputs
    )
    assert [row.prediction for row in sorted(forecast_df.collect())] == [
        33,
        3 + 31 * 32 / 2,
    ]


def test_default_forecaster_matches_hand_computed_values(spark, folder_with, output):
    # After 30 days at 100, a flagged day at 200 adds 10 each to the level, weekday and flag effects.
    steady_facts = [
        make_fact(1, offset, 100 + 100 * (offset == -1), offset in (-1, 0))
        for offset in range(-31, 31)
    ]
    short_history_facts = [
        make_fact(1, offset, 5, subscription_type=None) for offset in range(-30, 0)
    ]
    changing_type_facts = [
        make_fact(2, offset, 5, subscription_type=offset) for offset in range(-31, 31)
    ]
    data_dir = folder_with(
        offer_revenue=steady_facts
        + short_history_facts
        + changing_type_facts
        + make_ramp_history(3, [True] * 31, 30)
    )
    forecast_rows = sorted(
        forecast_from_typed_facts(spark, data_dir, output).where("step <= 7").collect()
    )
    assert [row.prediction for row in forecast_rows] == [
        120,
        110,
        110,
        110,
        110,
        110,
        120,
    ] + [0] * 7
    [rejected] = spark.read.parquet(f"{output}/typed_rejections").collect()
    assert (rejected.market_id, rejected.reason) == (3, "short_history")


def test_rejects_invalid_horizon_or_prediction_count(spark, folder_with):
    data_dir = folder_with(offer_revenue=make_ramp_history(1, [True] * 31))
    with pytest.raises(ValueError, match="horizon"):
        forecast_from_typed_facts(spark, data_dir, horizon=45)
    with pytest.raises(PySparkException, match="got 2 predictions for a horizon of 31"):
        forecast_from_typed_facts(spark, data_dir, forecaster=lambda *_: [1, 2])


def test_reports_run_typed_forecaster_alongside_built_in_forecasters(spark, sample_dir):
    typed_forecaster = TypedForecaster(
        lambda horizon, history, plan: [horizon] * horizon
    )
    report_rows = daily_report(spark, sample_dir, forecaster=typed_forecaster).collect()
    assert {row.week for row in report_rows} == {7 * 31}
    combined_df = report_with_forecaster(
        spark, sample_dir, forecasters=[typed_forecaster, "segmented"]
    )
    segmented_df = report_with_forecaster(spark, sample_dir, forecasters="segmented")
    assert_same_rows(combined_df.where("forecaster = 'segmented'"), segmented_df)
    assert {
        row.today for row in combined_df.where("forecaster = 'typed'").collect()
    } == {31}


@pytest.mark.parametrize("n_hot", [0, 60_000])
def test_packing_shuffles_facts_once_and_preaggregates_skewed_market(spark, n_hot):
    facts_df = spark.range(-n_hot, 20_000, numPartitions=2).selectExpr(
        "id AS row_seq",
        "IF(id < 0, -1, id div 200) AS market_id",
        "date_from_unix_date(int(pmod(id, 200) div 4)) AS report_date",
        "pmod(id, 4) AS subscription_type",
        "CAST(1 AS decimal(18,2)) AS revenue",
        "true AS flag",
    )
    with work_done(spark) as metrics:
        series = pack_typed_series(facts_df).collect()
    assert [len(row.type_days) for row in series] == [200] * (100 + bool(n_hot))
    assert 20_000 <= metrics.rows_shuffled < 22_000


@pytest.mark.parametrize("copies", [1, 5])
@pytest.mark.parametrize("market", [1, None])
def test_packing_handles_nulls_and_nans_regardless_of_duplication(
    spark, market, copies
):
    edge_case_rows = [
        (None, day(0), None, 1.0, False),
        (3, day(0), None, None, True),
        (4, day(0), None, 2.0, False),
        (5, day(0), 7, float("nan"), None),
        (6, None, 7, 9.0, True),
    ]
    regular_rows = [(10 + offset, day(offset), 7, 1.0, True) for offset in range(1, 30)]
    schema = "row_seq long, report_date date, subscription_type long, revenue double, flag boolean"
    facts_df = spark.createDataFrame((edge_case_rows + regular_rows) * copies, schema)
    facts_df = facts_df.withColumn("market_id", F.lit(market).cast("bigint"))
    for keys in (["market_id"], []):
        [series] = pack_typed_series(
            facts_df, keys, undated=F.isnull("report_date")
        ).collect()
        assert series.days[0] == (day(0), 3 * copies, True, 4 * copies)
        assert series.type_days[:2] == [
            (day(0), None, 3 * copies, True, 3, 3 * copies),
            (day(0), 7, 0, None, None, copies),
        ]
        assert (len(series.days), len(series.type_days), series.undated) == (
            30,
            31,
            copies,
        )
    assert pack_typed_series(facts_df.limit(0)).collect() == []
