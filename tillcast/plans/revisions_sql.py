"""DuckDB SQL reference queries for daily aggregate and forecast revisions."""

from tillcast.plans.shared_sql import (
    AS_OF,
    DISTINCT_FACTS,
    FIRST_FLAG,
    LOAD_DATE,
    REVENUE,
    days,
    origins_sql,
    forecast_steps_sql,
    total_runs_sql,
)

_ROW_COLUMNS = "row_seq, market_id, report_date, revenue, flag"

# A source row's state at any point in time is its highest-precedence event known by then.
_EVENTS = f"""events AS MATERIALIZED (
    SELECT {_ROW_COLUMNS}, false AS is_delete, {LOAD_DATE} AS since, 0 AS precedence FROM {DISTINCT_FACTS}
    UNION ALL
    SELECT {_ROW_COLUMNS}, is_delete, make_timestamp(epoch_us(issued_at))::DATE,
           row_number() OVER (ORDER BY issued_at, correction_id)
    FROM revenue_corrections)"""

CORRECTED_DAY_HISTORY = f"""
WITH {_EVENTS},
members AS (SELECT DISTINCT market_id, report_date, row_seq FROM events),
moments AS (
    SELECT DISTINCT members.market_id, members.report_date, since AS valid_from
    FROM members JOIN events USING (row_seq) WHERE members.report_date IS NOT NULL),
standing AS (
    SELECT moments.*, events.row_seq, revenue, flag
    FROM moments JOIN members USING (market_id, report_date)
    JOIN events ON events.row_seq = members.row_seq AND since <= valid_from
    QUALIFY precedence = max(precedence) OVER (
            PARTITION BY moments.market_id, moments.report_date, valid_from, events.row_seq)
        AND NOT is_delete
        AND events.market_id = moments.market_id AND events.report_date = moments.report_date),
states AS (
    SELECT market_id, report_date, valid_from, {REVENUE} AS revenue, {FIRST_FLAG} AS flag,
           count(row_seq) AS n_rows
    FROM moments LEFT JOIN standing USING (market_id, report_date, valid_from) GROUP BY ALL),
changes AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY market_id, report_date ORDER BY valid_from)
    QUALIFY (revenue, flag, n_rows) IS DISTINCT FROM lag((revenue, flag, n_rows)) OVER in_order)
SELECT * FROM (
    SELECT market_id, report_date, valid_from, lead(valid_from) OVER in_order AS valid_to,
           revenue, flag, n_rows
    FROM changes WINDOW in_order AS (PARTITION BY market_id, report_date ORDER BY valid_from))
WHERE n_rows > 0"""


def _known_days_sql(event_filter: str) -> str:
    current_rows = f"""(
    SELECT * FROM events WHERE {event_filter}
    QUALIFY precedence = max(precedence) OVER (PARTITION BY row_seq) AND NOT is_delete)"""
    return days(current_rows)


def _forecast_sql(snapshot: str) -> str:
    runs = total_runs_sql(origins_sql(f"{snapshot}_days"), f"{snapshot}_days")
    columns = f"market_id, step, forecast_date, prediction AS {snapshot}_prediction"
    return f"(SELECT {columns} FROM {forecast_steps_sql(runs)})"


FORECAST_REVISION_CAUSES = f"""
WITH {_EVENTS},
first_days AS {_known_days_sql(f"since <= {AS_OF} OR precedence = 0 AND report_date >= {AS_OF}")},
loaded_days AS {_known_days_sql(f"since <= {AS_OF} OR precedence = 0")},
final_days AS {_known_days_sql("true")}
SELECT *, loaded_prediction - first_prediction AS late_row_effect,
       final_prediction - loaded_prediction AS correction_effect
FROM {_forecast_sql("first")}
FULL JOIN {_forecast_sql("loaded")} USING (market_id, step, forecast_date)
FULL JOIN {_forecast_sql("final")} USING (market_id, step, forecast_date)"""
