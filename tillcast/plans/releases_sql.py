"""DuckDB SQL for the model version that serves each step of each request.

The refit has no SQL equivalent, so `prediction` always comes from the pretrained models.
"""

from tillcast.plans.requests_sql import SERVE_FORECAST_REQUESTS

VERSIONS_IN_SERVICE = f"""
SELECT request_id, step, market_id, forecaster, model_version,
       if(model_version = 2 AND forecaster = 'segmented', 0, 1) AS lag_offset, forecast_date,
       prediction
FROM ({SERVE_FORECAST_REQUESTS}) JOIN (
    SELECT DISTINCT request_id, if(
        requested_at >= TIMESTAMPTZ '2023-09-27 00:00:00+00'
        AND requested_at < TIMESTAMPTZ '2023-10-25 00:00:00+00', 2, 1) AS model_version
    FROM forecast_requests) USING (request_id)"""
