"""Tests that sketch-based estimates stay within their error bounds and clustering converges."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import fetch_sql_rows
from tests.support.made_up import day, make_fact
from tillcast.plans import archive, profiles
from tillcast.plans.shared_sql import AS_OF, DAYS, ISSUED_PAIRS, SEGMENT_FACTS

parametrize_datasets = pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])


def assert_quantiles_close(
    actual_df, expected: list[dict], levels: dict[str, float]
) -> None:
    """Assert that approximate quantiles are within the allowed rank error.

    Each row of `actual_df` has two grouping keys and a count, followed by the estimates.
    Each row of `expected` has the keys (`a`, `b`) and the group's raw values (`numbers`).
    """
    values_by_key = {(row["a"], row["b"]): sorted(row["numbers"]) for row in expected}
    rows = actual_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in values_by_key.items()
    )
    for row in rows:
        values = values_by_key[row[:2]]
        assert list(row[3:]) == sorted(row[3:])
        for name, level in levels.items():
            epsilon = 1e-12 * abs(row[name])
            min_rank = bisect_left(values, row[name] - epsilon) + 1
            max_rank = bisect_right(values, row[name] + epsilon)
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * len(values) <= max_rank + tolerance
            )


@parametrize_datasets
def test_approx_revenue_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    revenue_sql = """
        SELECT coalesce(segment, 'unmapped') AS a, date_trunc('month', report_date)::DATE AS b,
               list(revenue::DOUBLE) AS numbers
        FROM offer_revenue LEFT JOIN segment_map USING (subscription_type)
        WHERE revenue IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL"""
    actual_df = profiles.approx_revenue_quantiles(spark, data_dir)
    assert_quantiles_close(
        actual_df, fetch_sql_rows(revenue_sql, data_dir), profiles.REVENUE_QUANTILES
    )


@parametrize_datasets
def test_approx_error_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors_sql = f"""
        SELECT model_name AS a, step AS b,
               list(abs(prediction - actual::DOUBLE) / abs(actual::DOUBLE)) AS numbers
        FROM {ISSUED_PAIRS} WHERE actual != 0 GROUP BY ALL"""
    actual_df = archive.approx_error_quantiles(spark, data_dir)
    assert_quantiles_close(
        actual_df, fetch_sql_rows(errors_sql, data_dir), archive.ERROR_QUANTILES
    )


def test_approx_reporting_markets(spark, awkward_tables, folder_with, output):
    high_cardinality_facts = [
        make_fact(1000 + i * (offset + 1), offset, None)
        for offset in range(6)
        for i in range(5000 * offset)
    ]
    data_dir = folder_with(
        offer_revenue=awkward_tables["offer_revenue"] + high_cardinality_facts
    )
    actual = profiles.approx_reporting_markets(spark, data_dir, output).collect()
    expected = {
        (row["segment"], grain, row["start"]): row
        for grain in ("day", "week", "month")
        for row in fetch_sql_rows(
            f"""SELECT segment, date_trunc('{grain}', report_date)::DATE AS start,
                       count(*) AS n_rows, count(DISTINCT market_id) AS n_markets
                FROM {SEGMENT_FACTS} WHERE report_date IS NOT NULL GROUP BY ALL""",
            data_dir,
        )
    }
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        assert row.n_rows == expected[row[:3]]["n_rows"]
        assert row.n_markets == pytest.approx(
            expected[row[:3]]["n_markets"], rel=0.05, abs=1
        )
    sketches_df = spark.read.parquet(f"{output}/market_sketches")
    assert sketches_df.selectExpr("max(length(markets))").first()[0] < 20_000


@parametrize_datasets
def test_clusters_converge_and_beat_weekend_quartile_baseline(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    weekday_means_sql = f"""
        SELECT market_id, sum(n)::BIGINT AS n_days, list(mean ORDER BY weekday) AS means
        FROM (SELECT market_id, isodow(report_date) AS weekday, count(*) AS n, avg(revenue) AS mean
              FROM {DAYS} WHERE report_date < {AS_OF} GROUP BY ALL)
        GROUP BY ALL HAVING n_days >= 31 AND count(*) = 7 AND sum(mean) > 0 ORDER BY 1"""
    markets = fetch_sql_rows(weekday_means_sql, data_dir)
    actual = (
        profiles.cluster_markets(spark, data_dir, output).orderBy("market_id").collect()
    )
    assert [row[:2] for row in actual] == [
        (row["market_id"], row["n_days"]) for row in markets
    ]

    points = np.array([np.divide(row["means"], sum(row["means"])) for row in markets])
    labels = np.array([row.cluster_id for row in actual])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        len(centroids) == 4 == spark.read.parquet(f"{output}/cluster_centres").count()
    )
    for cluster_id, members in plain.group_rows_by(actual, "cluster_id").items():
        assert cluster_id == members[0].market_id
    assert (np.unique(labels)[distances.argmin(axis=1)] == labels).all()
    np.testing.assert_allclose(
        [row.distance for row in actual], distances.min(axis=1), atol=1e-12
    )

    quartiles = np.array_split(points[np.argsort(points[:, 5] + points[:, 6])], 4)
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )
    assert sum(row.distance**2 for row in actual) <= baseline_inertia + 1e-12


@pytest.mark.parametrize("n_shapes", [1, 3, 5])
def test_identical_profiles_share_a_cluster(spark, folder_with, n_shapes):
    def get_revenue(market, offset):
        is_peak = (day(0) + timedelta(offset)).weekday() == market % n_shapes
        return (market + 1) * (3 if is_peak else 1)

    rows = [
        make_fact(m, offset, get_revenue(m, offset))
        for m in range(2 * n_shapes)
        for offset in range(-35, 0)
    ]
    actual = profiles.cluster_markets(spark, folder_with(offer_revenue=rows)).collect()
    cluster_by_market = {row.market_id: row.cluster_id for row in actual}
    assert len(set(cluster_by_market.values())) == min(n_shapes, 4)
    assert all(
        cluster_by_market[market] == cluster_by_market[market + n_shapes]
        for market in range(n_shapes)
    )
