"""DuckDB SQL equivalents of the backtest jobs."""

from tillcast.plans.shared_sql import (
    ACTUALS,
    AS_OF,
    SEGMENT_DAYS,
    TOTAL_STEPS,
    network_outputs,
    origins_sql,
    origins_where_sql,
    segment_runs_sql,
    forecast_steps_sql,
    total_runs_sql,
)

_ERROR = "(prediction - actual::DOUBLE)"
_WAPE = f"sum(abs{_ERROR}) / nullif(sum(abs(actual::DOUBLE)), 0)"
_WEDNESDAY = "dayname(report_date) = 'Wednesday'"

BACKTEST_TOTAL = f"""
SELECT as_of, step, count(*) AS pairs, avg{_ERROR} AS bias, avg(abs{_ERROR}) AS mae,
       sqrt(avg({_ERROR} ^ 2)) AS rmse, {_WAPE} AS wape
FROM {forecast_steps_sql(total_runs_sql(origins_where_sql(_WEDNESDAY)))} JOIN {ACTUALS} USING (market_id, forecast_date)
GROUP BY 1, 2"""

BACKTEST_SEGMENTS = f"""
SELECT as_of, segment, count(*) AS pairs, count(DISTINCT market_id) AS n_markets,
       avg{_ERROR} AS bias, avg(abs{_ERROR}) AS mae, {_WAPE} AS wape
FROM {forecast_steps_sql(segment_runs_sql(origins_where_sql("day(report_date) = 1")), network_outputs)}
JOIN (SELECT market_id, segment, report_date AS forecast_date, revenue AS actual
      FROM {SEGMENT_DAYS}) USING (market_id, segment, forecast_date)
GROUP BY 1, 2"""

_TRIAL_AND_CURRENT_ORIGINS = origins_sql(dates=f"[DATE '2023-08-27', {AS_OF}]")

BEST_FORECASTER_PER_MARKET = f"""
WITH forecasts AS MATERIALIZED (
    SELECT 'total' AS forecaster, market_id, as_of, step, forecast_date, prediction
    FROM {forecast_steps_sql(total_runs_sql(_TRIAL_AND_CURRENT_ORIGINS))}
    UNION ALL
    SELECT 'segmented', market_id, as_of, step, forecast_date, sum(prediction)
    FROM {forecast_steps_sql(segment_runs_sql(_TRIAL_AND_CURRENT_ORIGINS), network_outputs)} GROUP BY ALL),
choices AS (
    SELECT market_id,
           avg(abs{_ERROR}) FILTER (as_of < {AS_OF} AND forecaster = 'total') AS total_mae,
           avg(abs{_ERROR}) FILTER (as_of < {AS_OF} AND forecaster = 'segmented') AS segmented_mae,
           list(DISTINCT forecaster) FILTER (as_of = {AS_OF}) AS willing,
           CASE WHEN len(willing) = 1 THEN willing[1]
                WHEN segmented_mae < total_mae THEN 'segmented' ELSE 'total' END AS choice
    FROM forecasts LEFT JOIN {ACTUALS} USING (market_id, forecast_date) GROUP BY market_id)
SELECT market_id, step, forecaster, total_mae, segmented_mae, forecast_date, prediction
FROM forecasts JOIN choices USING (market_id) WHERE as_of = {AS_OF} AND forecaster = choice"""

_PAST_WEDNESDAYS = origins_where_sql(f"{_WEDNESDAY} AND report_date <= '2023-08-27'")

PREDICTION_INTERVALS = f"""
WITH pooled AS (
    SELECT step, count(*) AS n, list_sort(list(actual::DOUBLE / prediction)) AS ratios
    FROM {forecast_steps_sql(total_runs_sql(_PAST_WEDNESDAYS))} JOIN {ACTUALS} USING (market_id, forecast_date)
    WHERE prediction > 0 GROUP BY step),
bands AS (
    SELECT step, n, ratios[(n + 19) // 20] AS low, ratios[(19 * n + 19) // 20] AS high FROM pooled)
SELECT market_id, step, forecast_date, prediction, coalesce(n, 0) AS n_ratios,
       least(prediction * low, prediction * high) AS lower_bound,
       greatest(prediction * low, prediction * high) AS upper_bound
FROM {TOTAL_STEPS} LEFT JOIN bands USING (step)"""
