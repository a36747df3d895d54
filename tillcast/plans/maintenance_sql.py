"""DuckDB SQL queries for the final state of the incrementally maintained tables."""

from tillcast.plans.shared_sql import (
    DISTINCT_FACTS,
    FIRST_FLAG,
    LOAD_DATE,
    REVENUE,
    days,
    origins_sql,
    forecast_steps_sql,
    total_runs_sql,
)

_ROW_COLUMNS = "row_seq, market_id, report_date, subscription_type, revenue, flag"

MERGE_REVENUE_CORRECTIONS = f"""
SELECT {_ROW_COLUMNS}, 'kept' AS origin, loaded_at AS changed_at
FROM {DISTINCT_FACTS} ANTI JOIN revenue_corrections USING (row_seq)
UNION ALL
SELECT {_ROW_COLUMNS}, if(row_seq IN (SELECT row_seq FROM offer_revenue), 'replaced', 'added'), issued_at
FROM revenue_corrections
QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY issued_at DESC, correction_id DESC) = 1
    AND NOT is_delete"""

INCREMENTAL_DAILY_ROLLUP = f"""
SELECT market_id, report_date, valid_from,
       lead(valid_from) OVER (PARTITION BY market_id, report_date ORDER BY valid_from) AS valid_to,
       {REVENUE} AS revenue, {FIRST_FLAG} AS flag
FROM (SELECT DISTINCT market_id, report_date, {LOAD_DATE} AS valid_from FROM offer_revenue)
JOIN offer_revenue USING (market_id, report_date)
WHERE {LOAD_DATE} <= valid_from GROUP BY market_id, report_date, valid_from"""


def _forecast_sql(facts: str) -> str:
    return forecast_steps_sql(total_runs_sql(origins_sql(facts), days(facts)))


REFORECAST_AFTER_CORRECTIONS = f"""
WITH corrected AS MATERIALIZED ({MERGE_REVENUE_CORRECTIONS})
SELECT market_id, step, forecast_date, earlier.prediction AS old_prediction,
       later.prediction AS new_prediction
FROM {_forecast_sql(DISTINCT_FACTS)} earlier
FULL JOIN {_forecast_sql("corrected")} later USING (market_id, step, forecast_date)
WHERE old_prediction IS DISTINCT FROM new_prediction"""
