"""Pearson autocorrelations of each series and correlations between subscription types."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.batches import series_udf
from tillcast.operators.rollup import roll_up_days
from tillcast.rules import LAGS, MARKET_KEY

MIN_LAG_PAIRS = 3


def compute_autocorrelations(
    series: DataFrame, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Compute revenue autocorrelation per series and lag, for lags with at least one pair.

    Lags are measured in rows, not calendar days.
    """

    @series_udf("array<double>")
    def autocorrelate(revenue):
        padded = np.concatenate([np.full(LAGS, np.nan), revenue[:-1]])
        lagged = np.lib.stride_tricks.sliding_window_view(padded, len(revenue))[::-1]
        return _pearson(revenue, lagged[: len(revenue) - 1], MIN_LAG_PAIRS)

    revenue = F.col("days.revenue").cast("array<double>")
    n_days = F.size("days")
    lags = series.filter(n_days > 1).select(
        *keys, n_days.alias("n_days"), F.posexplode_outer(autocorrelate(revenue))
    )
    return lags.selectExpr(
        *keys,
        "pos + 1 AS lag_no",
        "bigint(n_days - pos - 1) AS pairs",
        "col AS correlation"
    )


def compute_type_correlations(facts: DataFrame, min_dates: int) -> DataFrame:
    """Compute the daily revenue `correlation` per market for each pair `type_a` < `type_b`.

    Each market's daily totals are pivoted into a type-by-date matrix inside the UDF, which avoids
    a self-join on date. Types with fewer than `min_dates` dates are filtered out before the
    per-market aggregation.
    """

    @series_udf("type_a array<int>, type_b array<int>, correlation array<double>")
    def correlate(lengths, day_numbers, revenue):
        dates, date_indices = np.unique(day_numbers, return_inverse=True)
        pivoted = np.full((len(lengths), len(dates)), np.nan)
        pivoted[
            np.repeat(np.arange(len(lengths)), lengths.astype(int)), date_indices
        ] = revenue
        corr_matrix = np.full((len(pivoted), len(pivoted)), np.nan)
        for i in range(len(pivoted) - 1):
            corr_matrix[i, i + 1 :] = _pearson(pivoted[i], pivoted[i + 1 :], min_dates)
        idx_a, idx_b = np.nonzero(~np.isnan(corr_matrix))
        return idx_a.astype(np.int32), idx_b.astype(np.int32), corr_matrix[idx_a, idx_b]

    keys = ["market_id", "subscription_type"]
    days = roll_up_days(
        facts.filter("subscription_type IS NOT NULL"), keys
    ).repartition("market_id")
    day = F.expr("struct(unix_date(report_date) AS number, double(revenue) AS revenue)")
    types = days.groupBy(*keys).agg(
        F.collect_list(day).alias("days"), F.count("*").alias("length")
    )
    collected_types = F.collect_list(F.struct("subscription_type", "length", "days"))
    markets = (
        types.filter(F.col("length") >= min_dates)
        .groupBy("market_id")
        .agg(F.sort_array(collected_types).alias("types"))
    )
    all_days = F.flatten("types.days")
    correlations = correlate("types.length", all_days.number, all_days.revenue)
    pairs = markets.withColumn("found", correlations).select(
        "*", F.posexplode_outer("found.correlation").alias("at", "correlation")
    )
    return pairs.filter("at IS NOT NULL").selectExpr(
        "market_id",
        "types[found.type_a[at]].subscription_type AS type_a",
        "types[found.type_b[at]].subscription_type AS type_b",
        "correlation",
    )


def _pearson(values: np.ndarray, others: np.ndarray, min_pairs: int) -> np.ndarray:
    """Correlate `values` with each row of `others`, ignoring pairs that contain NaN.

    The result is NaN if fewer than `min_pairs` pairs remain or either side is constant over them.
    """
    valid_mask = ~np.isnan(values + others)
    n_pairs = valid_mask.sum(axis=1, keepdims=True)

    def demean(samples):
        samples = np.broadcast_to(samples, valid_mask.shape)
        # Subtract the first valid value so a constant series is exactly zero, with no rounding error.
        offset = np.take_along_axis(
            samples, valid_mask.argmax(axis=1, keepdims=True), axis=1
        )
        samples = np.where(valid_mask, samples - offset, 0)
        return valid_mask * (
            samples - samples.sum(axis=1, keepdims=True) / np.maximum(n_pairs, 1)
        )

    left, right = demean(values), demean(others)
    denominator = np.sqrt((left * left).sum(axis=1) * (right * right).sum(axis=1))
    is_defined = (n_pairs[:, 0] >= min_pairs) & (denominator > 0)
    return (
        (left * right).sum(axis=1) / np.where(is_defined, denominator, np.nan)
    ).clip(-1, 1)
