"""DuckDB SQL equivalents of the forecast archive job and its exact reports."""

from tillcast.plans.shared_sql import (
    DAYS,
    ISSUED_PAIRS,
    ISSUED_STEPS,
    MONEY,
    TOTAL_STEPS,
)

PUBLISH_FORECASTS = f"""
WITH fresh AS MATERIALIZED (
    SELECT market_id, as_of, step, forecast_date, 'total' AS model_name, prediction
    FROM {TOTAL_STEPS})
SELECT * FROM fresh
UNION ALL
SELECT * FROM {ISSUED_STEPS} ANTI JOIN fresh USING (market_id, as_of)"""

ISSUED_FORECAST_ACCURACY = f"""
SELECT market_id, model_name, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sum(abs(miss)) FILTER (revenue IS NOT NULL)
           / nullif(sum(abs(revenue - actual))::DOUBLE, 0) AS error_ratio
FROM (SELECT *, prediction - actual::DOUBLE AS miss, as_of + ((step - 1) % 7 - 7) AS report_date
      FROM {ISSUED_PAIRS})
LEFT JOIN {DAYS} USING (market_id, report_date) GROUP BY 1, 2"""

FORECAST_REVISIONS = f"""
SELECT market_id, forecast_date, count(*) AS issues,
       first(prediction ORDER BY as_of) AS first_prediction,
       last(prediction ORDER BY as_of) AS last_prediction, max(as_of) AS last_as_of,
       first(revision ORDER BY abs(revision) DESC NULLS LAST, as_of) AS largest_revision
FROM (SELECT *, prediction - lag(prediction) OVER (
                    PARTITION BY market_id, forecast_date ORDER BY as_of) AS revision
      FROM {ISSUED_STEPS})
GROUP BY 1, 2"""

REVENUE_SHORTFALL_EPISODES = f"""
WITH short AS (
    SELECT market_id, forecast_date, actual, arg_max(prediction, as_of) AS expected
    FROM {ISSUED_PAIRS} GROUP BY ALL HAVING expected > 0 AND actual::DOUBLE < 0.75 * expected),
starts AS (
    SELECT market_id, forecast_date AS start_date FROM short
    ANTI JOIN (SELECT market_id, forecast_date + 1 AS forecast_date FROM short)
        USING (market_id, forecast_date))
SELECT short.market_id, start_date, max(forecast_date) AS end_date, count(*)::INT AS n_days,
       sum(actual)::{MONEY} AS actual, sum(expected) AS expected,
       sum(expected) - sum(actual)::DOUBLE AS shortfall
FROM short ASOF JOIN starts ON starts.market_id = short.market_id AND forecast_date >= start_date
GROUP BY 1, 2"""
