"""Scalability tests covering physical plan shape and data skew handling."""

import random
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.compare import assert_same_rows
from tillcast.catalog import get_all_jobs
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.skew import prefilter_by_keys, salted_join

JOBS = get_all_jobs()

# Job name -> (number of shuffles, number of Python UDF evaluation nodes).
PLAN_SHAPES = {
    "daily_rollup": (1, 0),
    "segment_rollup": (1, 0),
    "validate_history": (2, 0),
    "actual_vs_forecast": (2, 1),
    "forecast_segment_detail": (2, 1),
    "forecast_aligned_lags": (2, 1),
    "point_in_time_forecast": (2, 1),
    "custom_forecaster": (2, 1),
    "what_if_flag_scenarios": (2, 1),
    "flag_day_effects": (2, 2),
    "greedy_flag_plan": (2, 1),
    "reconcile_segments_to_total": (2, 2),
    "best_forecaster_per_market": (2, 2),
    "month_end_projection": (2, 1),
    "score_trees": (2, 1),
    "score_networks": (2, 1),
    "explain_total_forecast": (2, 1),
    "lag_correlations": (2, 1),
    "feature_importance": (3, 1),
    "backtest_total": (3, 1),
    "backtest_segments": (3, 1),
}


def get_query_plan(df, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAN_SHAPES)
def test_fact_table_is_scanned_once_and_never_joined(spark, awkward_dir, capsys, name):
    plan = get_query_plan(JOBS[name](spark, awkward_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "SinglePartition" not in plan
    assert (plan.count("Exchange"), plan.count("EvalPython")) == PLAN_SHAPES[name]
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    plan = get_query_plan(JOBS["flag_plan"](spark, awkward_dir), capsys, "formatted")
    assert "GreaterThanOrEqual(report_date,2023-09-27)" in plan
    assert (
        "struct<row_seq:bigint,market_id:bigint,report_date:date,flag:boolean>" in plan
    )


@pytest.mark.parametrize(
    "name", ["issued_forecast_accuracy", "lag_correlations", "scaler_drift"]
)
def test_unused_flag_column_is_pruned(spark, awkward_dir, capsys, name):
    plan = get_query_plan(JOBS[name](spark, awkward_dir), capsys, "formatted")
    assert (
        "revenue:decimal" in plan
        and "flag:boolean" not in plan
        and "row_seq:" not in plan
    )


def test_top_movers_applies_partial_top_k_before_shuffle(spark, awkward_dir, capsys):
    assert "5, Partial" in get_query_plan(
        JOBS["top_forecast_movers"](spark, awkward_dir), capsys
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_changing_result(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    skewed_df = session.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, 1, nullif(id % 101, 7)) AS key"
    )
    lookup_df = session.range(90).selectExpr("id AS key", "-id AS value")

    joined_df = salted_join(skewed_df, lookup_df, "key", "id", how, rows_per_share=100)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    hot_key_rows = (
        joined_df.select("key", F.spark_partition_id().alias("task"))
        .filter("key = 1")
        .collect()
    )
    assert (
        max(map(len, plain.group_rows_by(hot_key_rows, "task").values()))
        < len(hot_key_rows) / 4
    )


def test_prefilter_has_no_false_negatives_with_bounded_broadcast(spark):
    df = spark.range(1_000)
    assert prefilter_by_keys(df, spark.range(5), ["id"]).count() == 5
    for n_keys, max_rows in ((5, 300), (500, 1_000)):
        retained_ids = {
            row.id
            for row in prefilter_by_keys(
                df, spark.range(n_keys), ["id"], cells=32
            ).collect()
        }
        assert retained_ids >= set(range(n_keys)) and len(retained_ids) <= max_rows


def test_prefilter_plan_is_independent_of_key_count(spark, capsys):
    for n_keys in (5, 10**12):
        plan = get_query_plan(
            prefilter_by_keys(spark.range(10**13), spark.range(n_keys), ["id"]), capsys
        )
        assert (
            plan.count("BroadcastHashJoin")
            == plan.count("Exchange hashpartitioning")
            == 1
        )


@pytest.mark.parametrize("name", ["validate_requests", "validate_history"])
def test_validators_do_not_read_revenue(spark, awkward_dir, capsys, name):
    plan = get_query_plan(JOBS[name](spark, awkward_dir), capsys, "formatted")
    assert "flag:boolean" in plan and "revenue:decimal" not in plan


def test_request_serving_uses_all_shuffle_partitions_for_small_input(spark, sample_dir):
    responses_df = JOBS["serve_forecast_requests"](spark, sample_dir)
    assert len(responses_df.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_exact_quantiles_match_sorting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 13)
    rng = random.Random(7)
    sizes = (1, 19, 20, 21, 3000)
    groups = {n: [rng.choice([1.0, rng.gauss(1, 3)]) for _ in range(n)] for n in sizes}
    rows = [
        (n, i, value) for n, values in groups.items() for i, value in enumerate(values)
    ]
    levels = {"low": Fraction(1, 20), "middle": Fraction(1, 2), "top": Fraction(1)}

    df = session.createDataFrame(rows, "size int, id int, value double")
    actual = exact_quantiles(df, ["size"], "value", levels, count="n").collect()
    assert sorted(map(tuple, actual)) == [
        (n, n, *[sorted(values)[ceil(level * n) - 1] for level in levels.values()])
        for n, values in groups.items()
    ]
