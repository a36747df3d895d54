"""DuckDB SQL equivalents of the report metrics, charts and messages."""

from tillcast.plans.forecasts_sql import (
    CUSTOM_FORECASTER,
    FORECAST_SEGMENTED,
    FORECAST_TOTAL,
)
from tillcast.plans.ingestion_sql import VALIDATED_LINES
from tillcast.plans.shared_sql import (
    AS_OF,
    COMPANY_FACTS,
    DAYS,
    LATEST_RUNS,
    TOTAL_STEPS,
    days,
    histories_sql,
    origins_sql,
    forecast_steps_sql,
    total_runs_sql,
)

_SUBJECT = "'Rapport du ' || strftime(as_of, '%Y-%m-%d')"
_BODY = r"""array_to_string(list_transform(
    regexp_extract_all(body, '\{\{|\}\}|\{\w+\}|[^{}]+'),
    lambda part: coalesce(CASE part
        WHEN '{{' THEN '{' WHEN '}}' THEN '}'
        WHEN '{prediction_day_1}' THEN prediction_day_1
        WHEN '{prediction_day_2}' THEN prediction_day_2
        WHEN '{weekly_revenue}' THEN weekly_revenue
        WHEN '{percentage_change}' THEN percentage_change ELSE part END, 'n/a')), '')"""


def _formatted_metrics_sql(metrics: str, series: str) -> str:
    return f"""(
    SELECT n.*, report_date AS base_date, revenue AS base_revenue,
           (today / nullif(revenue::DOUBLE, 0) - 1) * 100 AS change_pct,
           printf('%.2f', today / 1e6) AS prediction_day_1,
           printf('%.2f', tomorrow / 1e6) AS prediction_day_2,
           printf('%.2f', week / 1e6) AS weekly_revenue,
           printf('%.2f', change_pct) AS percentage_change
    FROM {metrics} n
    ASOF LEFT JOIN {series} d ON d.market_id = n.market_id AND as_of >= report_date)"""


def _headline_metrics_sql(forecast: str, keys: str = "market_id, as_of") -> str:
    return f"""(
        SELECT {keys}, sum(prediction) FILTER (step = 1) AS today,
               sum(prediction) FILTER (step = 2) AS tomorrow,
               sum(prediction) FILTER (step <= 7) AS week
        FROM {forecast} GROUP BY ALL)"""


def figures(series: str = DAYS, dates: str = f"[{AS_OF}]") -> str:
    return _formatted_metrics_sql(
        _headline_metrics_sql(
            forecast_steps_sql(total_runs_sql(origins_sql(series, dates), series))
        ),
        series,
    )


def messages(reports: str, columns: str = "as_of, recipient_id, market_id") -> str:
    return f"""
    SELECT {columns}, email, sender, {_SUBJECT} AS subject, {_BODY} AS body
    FROM (SELECT *, 'daily' AS template_name FROM {reports})
    JOIN recipients USING (market_id) JOIN report_templates USING (template_name)
    WHERE trim(email, ' ') != ''"""


DAILY_REPORT = f"SELECT * EXCLUDE (as_of) FROM {figures()}"

COMPANY_DAILY_REPORT = (
    f"SELECT * EXCLUDE (market_id, as_of) FROM {figures(days(COMPANY_FACTS))}"
)

DAILY_REPORT_OUTBOX = f"""
WITH clean_lines AS MATERIALIZED (
    SELECT * FROM {VALIDATED_LINES} QUALIFY count(reason) OVER (PARTITION BY market_id) = 0)
{messages(figures(days("clean_lines")))}"""

BACKFILL_REPORT_OUTBOX = messages(
    figures(dates=f"[{AS_OF} - back::INT FOR back IN range(7)]")
)

_FORECASTS_BY_FORECASTER = f"""(
    SELECT 'total' AS forecaster, * FROM ({FORECAST_TOTAL}) UNION ALL BY NAME
    SELECT 'segmented' AS forecaster, * FROM ({FORECAST_SEGMENTED}) UNION ALL BY NAME
    SELECT 'custom' AS forecaster, * FROM ({CUSTOM_FORECASTER}))"""

REPORT_WITH_FORECASTER = messages(
    _formatted_metrics_sql(
        _headline_metrics_sql(
            _FORECASTS_BY_FORECASTER, f"forecaster, market_id, {AS_OF} AS as_of"
        ),
        DAYS,
    ),
    "forecaster, recipient_id, market_id, today, tomorrow, week, change_pct",
)

ACTUAL_VS_FORECAST = f"""
WITH forecast AS MATERIALIZED {TOTAL_STEPS}
SELECT market_id, 'actual' AS kind, report_date AS chart_date, revenue::DOUBLE AS amount,
       {AS_OF} AS as_of
FROM {DAYS} SEMI JOIN forecast USING (market_id) WHERE report_date <= {AS_OF}
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY report_date DESC) <= 31
UNION ALL
SELECT market_id, 'forecast', forecast_date, prediction, as_of FROM forecast"""

_ISSUED_METRICS = f"""(
    SELECT market_id, as_of, run_id, usable[1] AS today, usable[2] AS tomorrow,
           if(list_count(usable) = len(usable), list_sum(usable), NULL) AS week,
           unnest((SELECT list(template_name) FROM report_templates)) AS template_name
    FROM (SELECT *, [if(isfinite(p), p, NULL) FOR p IN predictions[:7]] AS usable
          FROM {LATEST_RUNS}))"""

RENDER_ISSUED_REPORTS = f"""
SELECT market_id, as_of, template_name, run_id, {_SUBJECT} AS subject, {_BODY} AS body
FROM {_formatted_metrics_sql(_ISSUED_METRICS, DAYS)} JOIN report_templates USING (template_name)"""

RECIPIENT_AUDIT = rf"""
WITH planned AS (
    SELECT market_id, list(flag ORDER BY report_date)[:31] AS plan
    FROM {DAYS} WHERE report_date >= {AS_OF} GROUP BY market_id)
SELECT recipient_id, market_id, email,
       CASE WHEN address IS NULL THEN 'no_address' WHEN market_id IS NULL THEN 'company'
            WHEN market_id NOT IN (SELECT market_id FROM offer_revenue) THEN 'no_facts'
            WHEN coalesce(len(plan), 0) < 31 THEN 'plan_length'
            WHEN list_count(plan) < 31 THEN 'null_plan_flag' WHEN is_usable THEN 'ok'
            WHEN is_long THEN 'null_history_flag' ELSE 'short_history' END AS status,
       coalesce(NOT regexp_full_match(address, '[^@\s]+@[^@\s.]+\.[^@\s]+'), false) AS is_malformed,
       address IS NOT NULL AND row_number() OVER (
           PARTITION BY market_id, address ORDER BY recipient_id) > 1 AS is_repeat
FROM (SELECT *, nullif(lower(trim(email, ' ')), '') AS address FROM recipients)
LEFT JOIN planned USING (market_id) LEFT JOIN {histories_sql(origins_sql())} USING (market_id)"""
