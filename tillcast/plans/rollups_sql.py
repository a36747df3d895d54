"""DuckDB SQL reference queries for daily aggregates and lag feature tables."""

from tillcast.plans.shared_sql import AS_OF, DAYS, SEGMENT_DAYS, examples

DAILY_ROLLUP = f"SELECT * FROM {DAYS}"

SEGMENT_ROLLUP = f"SELECT * FROM {SEGMENT_DAYS}"

FILL_CALENDAR_GAPS = f"""
WITH days AS {DAYS},
calendar AS (
    SELECT market_id, first_day + unnest(range(last_day - first_day + 1))::INT AS report_date
    FROM (SELECT market_id, min(report_date) AS first_day, max(report_date) AS last_day
          FROM days GROUP BY ALL)),
spans AS (
    SELECT c.*, a.revenue::DOUBLE AS start, b.revenue::DOUBLE AS finish, known.flag,
           c.report_date - a.report_date AS along, b.report_date - a.report_date AS span
    FROM calendar c
    ASOF JOIN days a ON a.market_id = c.market_id AND c.report_date >= a.report_date
    ASOF JOIN days b ON b.market_id = c.market_id AND c.report_date <= b.report_date
    ASOF LEFT JOIN (SELECT * FROM days WHERE flag IS NOT NULL) known
        ON known.market_id = c.market_id AND c.report_date >= known.report_date)
SELECT market_id, report_date,
       if(span = 0, start, start + (finish - start) * along / span) AS revenue,
       flag, greatest(span - 1, 0)::INT AS gap_days
FROM spans"""

_LAG_COLUMNS = ", ".join(
    f"x[{2 * lag}] AS revenue_lag_{lag}, x[{2 * lag + 1}] AS flag_lag_{lag}"
    for lag in range(1, 31)
)

LAG_FEATURES = f"""
SELECT market_id, report_date, actual AS revenue, x[1] = 1 AS flag, {_LAG_COLUMNS} FROM {examples()}"""

FLAG_PLAN = f"""
SELECT market_id, step, report_date, {AS_OF} + (step - 1) AS forecast_date, flag AS planned_flag,
       (report_date - forecast_date)::INT AS shift_days
FROM (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY report_date)::INT AS step
      FROM {DAYS} WHERE report_date >= {AS_OF})
WHERE step <= 31"""
