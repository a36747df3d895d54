"""DuckDB SQL equivalents of forecast request validation and serving."""

from tillcast.plans.shared_sql import (
    SEGMENT_DAYS,
    histories_sql,
    network_outputs,
    forecast_steps_sql,
)

_REQUESTS = """(
    SELECT DISTINCT request_id, market_id, forecaster, as_of, coalesce(n_days, 1) AS horizon,
           coalesce(planned_flags, [true]) AS plan
    FROM forecast_requests)"""
_REQUEST_ORIGINS = "(SELECT DISTINCT market_id, as_of FROM forecast_requests)"
_HISTORIES = f"""(
    SELECT 'total' AS forecaster, * FROM {histories_sql(_REQUEST_ORIGINS)}
    UNION ALL BY NAME
    SELECT 'segmented' AS forecaster, *
    FROM {histories_sql(_REQUEST_ORIGINS, SEGMENT_DAYS, "market_id, segment")})"""

VALIDATE_REQUESTS = f"""
WITH counted AS (
    SELECT market_id, as_of, count(*) AS n_rows
    FROM {_REQUEST_ORIGINS} JOIN offer_revenue USING (market_id) WHERE report_date < as_of GROUP BY ALL),
checked AS (
    SELECT market_id, as_of, forecaster, count(*) FILTER (is_long) AS n_long,
           bool_and(is_usable) AS all_usable
    FROM {_HISTORIES} GROUP BY ALL)
SELECT request_id, market_id, coalesce(n_rows, 0) AS history_rows,
       CASE WHEN as_of IS NULL OR coalesce(forecaster, '') NOT IN ('total', 'segmented')
                THEN 'bad_request'
            WHEN horizon NOT BETWEEN 1 AND 44 THEN 'bad_horizon'
            WHEN len(plan) != horizon THEN 'plan_length'
            WHEN list_count(plan) != horizon THEN 'null_plan_flag'
            WHEN forecaster = 'segmented' AND history_rows < 300 THEN 'few_rows'
            WHEN coalesce(n_long, 0) < if(forecaster = 'total', 1, 5) THEN 'short_history'
            WHEN NOT all_usable THEN 'null_history_flag' ELSE 'ok' END AS status
FROM {_REQUESTS} LEFT JOIN counted USING (market_id, as_of)
LEFT JOIN checked USING (market_id, as_of, forecaster)"""

_ANSWER_COLUMNS = "request_id, step, market_id, forecaster, forecast_date"

SERVE_FORECAST_REQUESTS = f"""
WITH valid AS MATERIALIZED (
    SELECT * FROM {_REQUESTS} JOIN {_HISTORIES} USING (market_id, as_of, forecaster)
    WHERE request_id IN (SELECT request_id FROM ({VALIDATE_REQUESTS}) WHERE status = 'ok'))
SELECT {_ANSWER_COLUMNS}, prediction FROM {forecast_steps_sql("valid WHERE forecaster = 'total'")}
UNION ALL
SELECT {_ANSWER_COLUMNS}, sum(prediction)
FROM {forecast_steps_sql("valid WHERE forecaster = 'segmented'", network_outputs)} GROUP BY ALL"""
