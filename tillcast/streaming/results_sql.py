"""DuckDB reference queries for each stream's expected output once all input is processed."""

from tillcast.plans.forecasts_sql import FORECAST_SEGMENTED, FORECAST_TOTAL
from tillcast.plans.ingestion_sql import VALIDATED_LINES
from tillcast.plans.maintenance_sql import (
    MERGE_REVENUE_CORRECTIONS,
    REFORECAST_AFTER_CORRECTIONS,
)
from tillcast.plans.reports_sql import figures
from tillcast.plans.requests_sql import SERVE_FORECAST_REQUESTS, VALIDATE_REQUESTS
from tillcast.plans.shared_sql import (
    ACTUALS,
    AS_OF,
    DISTINCT_FACTS,
    FIRST_FLAG,
    ISSUED_PAIRS,
    LOAD_DATE,
    MONEY,
    REVENUE,
    days,
    examples,
    histories_sql,
    origins_sql,
    origins_where_sql,
    plans,
    forecast_steps_sql,
    total_runs_sql,
    tree_outputs,
)

STREAM_DAILY_ROLLUP = f"""
SELECT market_id, report_date, {REVENUE} AS revenue, {FIRST_FLAG} AS flag,
       max(loaded_at) AS last_loaded_at
FROM offer_revenue WHERE report_date IS NOT NULL GROUP BY ALL"""

STREAM_DISTINCT_SEGMENT_ROLLUP = f"""
SELECT market_id, segment, report_date, count(*) AS n_rows, {REVENUE} AS revenue,
       {FIRST_FLAG} AS flag
FROM {DISTINCT_FACTS} JOIN segment_map USING (subscription_type)
WHERE report_date IS NOT NULL GROUP BY ALL"""

STREAM_CSV_INGEST = f"""
SELECT market_id, report_date, count(*) AS n_lines, {REVENUE} AS revenue, {FIRST_FLAG} AS flag
FROM {VALIDATED_LINES} WHERE reason IS NULL AND report_date IS NOT NULL GROUP BY ALL"""

STREAM_LOAD_MONITOR = f"""
SELECT to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
       count(*) FILTER ({LOAD_DATE} > report_date + 1) AS late_rows,
       count(*) FILTER (report_date IS NULL OR subscription_type IS NULL OR revenue IS NULL
                        OR flag IS NULL) AS incomplete_rows,
       {REVENUE} AS revenue, min(report_date) AS oldest_report_date
FROM offer_revenue GROUP BY 1"""

_NEXT_DAY_INPUTS = """(
    SELECT market_id, unnest([[1.0] || lags[3:], [0.0] || lags[3:]]) AS x
    FROM latest WHERE is_usable)"""

STREAM_FORECAST_REFRESH = f"""
WITH latest AS MATERIALIZED {histories_sql(origins_sql(dates="['infinity'::DATE]"))}
SELECT market_id, last_date,
       CASE WHEN is_usable THEN 'ok' WHEN is_long THEN 'null_history_flag'
            ELSE 'short_history' END AS status,
       sum(output) FILTER (x[1] = 1) AS prediction_on,
       sum(output) FILTER (x[1] = 0) AS prediction_off
FROM latest LEFT JOIN {tree_outputs(_NEXT_DAY_INPUTS)} USING (market_id) GROUP BY 1, 2, 3"""

STREAM_FORECAST_REQUESTS = f"""
SELECT request_id, status, sum(prediction) FILTER (step = 1) AS today,
       sum(prediction) FILTER (step = 2) AS tomorrow, sum(prediction) FILTER (step <= 7) AS week,
       sum(prediction) AS horizon_total
FROM ({VALIDATE_REQUESTS}) LEFT JOIN ({SERVE_FORECAST_REQUESTS}) USING (request_id) GROUP BY ALL"""

STREAM_CORRECTED_REVENUE = f"""
SELECT market_id, report_date, coalesce(earlier.revenue, 0) AS original,
       coalesce(later.revenue, 0) AS corrected
FROM {days(DISTINCT_FACTS)} earlier
FULL JOIN {days(f"({MERGE_REVENUE_CORRECTIONS})")} later USING (market_id, report_date)
WHERE original != corrected"""

STREAM_DEVIATION_ALERTS = f"""
SELECT market_id, as_of, step, forecast_date, prediction, actual,
       if(actual::DOUBLE < prediction, 'below', 'above') AS direction
FROM {ISSUED_PAIRS}
WHERE step <= 7 AND prediction > 0 AND abs(actual::DOUBLE - prediction) > 0.25 * prediction"""

STREAM_DAILY_REPORT = f"""
WITH corrected AS MATERIALIZED ({MERGE_REVENUE_CORRECTIONS})
SELECT market_id, n_facts, history_revenue, today, tomorrow, week, base_date, base_revenue,
       change_pct, if(today IS NULL, 0, coalesce(addresses, 0)) AS messages
FROM (SELECT market_id, count(*) AS n_facts,
             coalesce(sum(revenue) FILTER (report_date < {AS_OF}), 0)::{MONEY} AS history_revenue
      FROM corrected GROUP BY market_id)
LEFT JOIN {figures(days("corrected"))} USING (market_id)
LEFT JOIN (SELECT market_id, count(*) AS addresses FROM recipients
           WHERE trim(email, ' ') != '' GROUP BY market_id) USING (market_id)"""

FORECAST_FROM_STORED_DAYS = FORECAST_TOTAL

FORECAST_SEGMENTED_FROM_STORED_DAYS = FORECAST_SEGMENTED

_WEDNESDAYS = origins_where_sql("dayname(report_date) = 'Wednesday'")
_LOADED_BY_THEN = f"""(
    SELECT * FROM offer_revenue JOIN {_WEDNESDAYS} USING (market_id) WHERE {LOAD_DATE} <= as_of)"""
_KNOWN_HISTORIES = histories_sql(
    "(SELECT DISTINCT market_id FROM offer_revenue)",
    days(_LOADED_BY_THEN, "market_id, as_of"),
)
_KNOWN_RUNS = f"""(
    SELECT * FROM {_KNOWN_HISTORIES} JOIN {plans(_WEDNESDAYS)} USING (market_id, as_of)
    WHERE is_usable)"""
_STEP = "market_id, as_of, step, forecast_date"

BACKTEST_AS_KNOWN = f"""
SELECT as_of, step, count(known) AS n_known, count(hindsight) AS n_hindsight,
       count(*) FILTER (known != hindsight) AS n_moved, count(known + hindsight + actual) AS pairs,
       avg(abs(known - actual::DOUBLE)) FILTER (hindsight IS NOT NULL) AS known_mae,
       avg(abs(hindsight - actual::DOUBLE)) FILTER (known IS NOT NULL) AS hindsight_mae
FROM (SELECT {_STEP}, prediction AS known FROM {forecast_steps_sql(_KNOWN_RUNS)})
FULL JOIN (SELECT {_STEP}, prediction AS hindsight FROM {forecast_steps_sql(total_runs_sql(_WEDNESDAYS))})
    USING ({_STEP})
LEFT JOIN {ACTUALS} USING (market_id, forecast_date)
GROUP BY 1, 2"""

_KNOWN_FACTS = f"""(
    offer_revenue JOIN (
        SELECT DISTINCT {LOAD_DATE} + (7 - (isodow({LOAD_DATE}) + 4) % 7)::INT AS known_on
        FROM offer_revenue)
    ON {LOAD_DATE} < known_on AND report_date < known_on)"""

KNOWN_TRAILING_DAYS = f"""
SELECT known_on, market_id,
       row_number() OVER (PARTITION BY known_on, market_id ORDER BY report_date DESC)::INT AS age,
       report_date, revenue, flag
FROM {days(_KNOWN_FACTS, "known_on, market_id")} QUALIFY age <= 31"""

_REVIEWED_FACTS = f"""(
    drifting_revenue JOIN (
        SELECT DISTINCT {AS_OF} + 14 * (floor((report_date - {AS_OF}) / 14)::INT + 1) AS review_date
        FROM drifting_revenue)
    ON {LOAD_DATE} < review_date AND report_date < review_date)"""
_REVIEWED = "review_date, market_id"

# Drift review metrics that are independent of retraining, plus the naive last-day baseline error.
STORED_MODEL_REVIEWS = f"""
WITH known AS MATERIALIZED {examples(days(_REVIEWED_FACTS, _REVIEWED), _REVIEWED)}
SELECT review_date, count(*) AS recent_rows, any_value(older) AS train_rows,
       sum(abs(output - actual)) / sum(abs(actual)) AS stored_error,
       sum(abs(x[2] - actual)) / sum(abs(actual)) AS naive_error
FROM {tree_outputs("(FROM known WHERE report_date >= review_date - 14)")}
JOIN (SELECT review_date, count(*) FILTER (report_date < review_date - 14) AS older
      FROM known GROUP BY review_date) USING (review_date)
GROUP BY review_date HAVING bool_or(actual != 0)"""

STREAM_REFORECASTS = REFORECAST_AFTER_CORRECTIONS
