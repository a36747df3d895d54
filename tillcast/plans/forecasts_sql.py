"""DuckDB SQL equivalents of the market forecast jobs."""

from tillcast.plans.shared_sql import (
    AS_OF,
    COMPANY_FACTS,
    DAYS,
    SEGMENT_STEPS,
    TOTAL_STEPS,
    days,
    histories_sql,
    network_outputs,
    origins_sql,
    plans,
    segment_runs_sql,
    forecast_steps_sql,
    total_runs_sql,
)

FORECAST_TOTAL = f"""
SELECT market_id, step, forecast_date, planned_flag, prediction FROM {TOTAL_STEPS}"""

FORECAST_SEGMENTED = f"""
SELECT market_id, step, forecast_date, planned_flag, sum(prediction) AS prediction
FROM {SEGMENT_STEPS} GROUP BY ALL"""

_SHARE = "prediction / nullif(sum(prediction) OVER (PARTITION BY market_id, step), 0)"

FORECAST_SEGMENT_DETAIL = f"""
SELECT market_id, segment, step, forecast_date, prediction, {_SHARE} AS share
FROM {forecast_steps_sql(segment_runs_sql(horizon=44), network_outputs)}"""

COMPANY_SEGMENT_FORECAST = f"""
SELECT segment, step, forecast_date, prediction, {_SHARE} AS share
FROM {forecast_steps_sql(segment_runs_sql(origins_sql(COMPANY_FACTS), facts=COMPANY_FACTS), network_outputs)}"""

FORECAST_ALIGNED_LAGS = f"""
SELECT market_id, step, forecast_date, aligned.prediction,
       standard.prediction AS standard_prediction
FROM {forecast_steps_sql(total_runs_sql(), lag_offset=0)} aligned
JOIN {TOTAL_STEPS} standard USING (market_id, step, forecast_date)"""

CUSTOM_FORECASTER = f"""
SELECT market_id, step, as_of + (step - 1) AS forecast_date,
       coalesce(median(revenue::DOUBLE) FILTER (flag = planned), median(revenue::DOUBLE))
           AS prediction
FROM (SELECT market_id, as_of, generate_subscripts(plan, 1)::INT AS step, unnest(plan) AS planned
      FROM {total_runs_sql()})
JOIN {DAYS} USING (market_id) WHERE report_date < as_of GROUP BY 1, 2, 3"""

# For each subscription type, `terms` holds the level, the flag effect and seven weekday effects.
FORECAST_FROM_TYPED_FACTS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT market_id, dense_rank() OVER (ORDER BY market_id, subscription_type) AS series,
           row_number() OVER (own ORDER BY report_date) AS place, count(*) OVER own AS n_days,
           revenue::DOUBLE AS revenue, flag IS TRUE AS flagged, 2 + isodow(report_date) AS weekday
    FROM {days(keys="market_id, subscription_type")} WHERE report_date < {AS_OF}
    WINDOW own AS (PARTITION BY market_id, subscription_type)),
smoothed AS (
    SELECT series, 0::BIGINT AS place, [revenue, 0, 0, 0, 0, 0, 0, 0, 0] AS terms
    FROM numbered WHERE place = 1 AND n_days >= 31
    UNION ALL
    SELECT series, place, list_transform(terms, lambda term, k: term + if(
        k IN (1, weekday) OR k = 2 AND flagged,
        0.1 * (revenue - (terms[1] + terms[weekday] + if(flagged, terms[2], 0))), 0))
    FROM (SELECT series, place + 1 AS place, terms FROM smoothed)
    JOIN numbered USING (series, place))
SELECT market_id, step, forecast_date,
       coalesce(sum(terms[1] + terms[2 + isodow(forecast_date)] + if(planned, terms[2], 0)), 0)
           AS prediction
FROM (SELECT *, as_of + (step - 1) AS forecast_date
      FROM (SELECT market_id, as_of, generate_subscripts(plan, 1)::INT AS step,
                   unnest(plan) AS planned
            FROM {total_runs_sql()}))
LEFT JOIN (SELECT market_id, terms FROM smoothed JOIN numbered USING (series, place)
           WHERE place = n_days) USING (market_id)
GROUP BY ALL"""

_KNOWN_DAYS = days(
    "(SELECT * FROM offer_revenue WHERE loaded_at < TIMESTAMPTZ '2023-09-27 06:00:00+00')"
)
_KNOWN_RUNS = f"""(
    SELECT * FROM {histories_sql(origins_sql(), _KNOWN_DAYS)} JOIN {plans(origins_sql())}
        USING (market_id, as_of)
    WHERE is_usable)"""

POINT_IN_TIME_FORECAST = f"""
SELECT market_id, step, forecast_date, known.last_date AS last_known_date, known.prediction,
       hindsight.prediction AS hindsight_prediction
FROM {forecast_steps_sql(_KNOWN_RUNS)} known
LEFT JOIN {TOTAL_STEPS} hindsight USING (market_id, step, forecast_date)"""

EXTEND_HISTORY = f"""
SELECT market_id, report_date, revenue::DOUBLE AS revenue, flag, false AS is_predicted
FROM {DAYS} JOIN {total_runs_sql()} USING (market_id) WHERE report_date < as_of
UNION ALL
SELECT market_id, forecast_date, prediction, planned_flag, true FROM {TOTAL_STEPS}"""
