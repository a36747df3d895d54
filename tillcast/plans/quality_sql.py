"""DuckDB SQL equivalents of the data quality checks."""

from tillcast.plans.shared_sql import (
    AS_OF,
    DISTINCT_FACTS,
    LOAD_DATE,
    MONEY,
    REVENUE,
    SEGMENT_DAYS,
    SEGMENT_FACTS,
    TERRITORY,
)

VALIDATE_HISTORY = f"""
WITH wanted AS (
    SELECT market_id,
           unnest(['total'] || (SELECT list(DISTINCT segment) FROM segment_map)) AS series
    FROM (SELECT DISTINCT market_id FROM offer_revenue)),
days AS (
    SELECT market_id, series, report_date, count(*) AS n_rows, count(flag) AS n_flags,
           row_number() OVER (PARTITION BY market_id, series ORDER BY report_date DESC) AS age
    FROM (SELECT market_id, 'total' AS series, report_date, flag FROM offer_revenue
          UNION ALL SELECT market_id, segment, report_date, flag FROM {SEGMENT_FACTS})
    WHERE report_date < {AS_OF} GROUP BY market_id, series, report_date)
SELECT market_id, series, coalesce(sum(n_rows), 0)::BIGINT AS history_rows,
       count(report_date) AS history_days, max(report_date) AS last_date,
       count(*) FILTER (age <= 31 AND n_flags = 0) AS null_flag_days,
       CASE WHEN history_days < 31 THEN 'short_history'
            WHEN null_flag_days > 0 THEN 'null_history_flag' ELSE 'ok' END AS status
FROM wanted LEFT JOIN days USING (market_id, series) GROUP BY market_id, series"""

REVENUE_QUALITY_AUDIT = f"""
WITH copies AS (SELECT *, row_number() OVER (PARTITION BY row_seq) AS copy FROM offer_revenue),
dates AS (
    SELECT market_id, report_date, count(DISTINCT flag) AS n_flags
    FROM offer_revenue WHERE report_date IS NOT NULL GROUP BY ALL)
SELECT market_id, count(*) AS n_rows, count(*) FILTER (copy > 1) AS repeated_rows,
       coalesce(sum(revenue) FILTER (copy > 1), 0)::{MONEY} AS repeated_revenue,
       count(*) FILTER (copy = 1 AND report_date IS NULL) AS undated_rows,
       count(*) FILTER (copy = 1 AND revenue IS NULL) AS null_revenue_rows,
       count(*) FILTER (copy = 1 AND revenue < 0) AS negative_rows,
       (SELECT count(*) FROM dates WHERE market_id = c.market_id AND n_flags = 2) AS conflict_days,
       (SELECT count(*) FROM dates WHERE market_id = c.market_id AND n_flags = 0) AS null_flag_days
FROM copies c GROUP BY market_id"""

UNMAPPED_REVENUE = f"""
SELECT market_id, date_trunc('month', report_date)::DATE AS month_start, {REVENUE} AS total_revenue,
       coalesce(sum(revenue) FILTER (segment IS NOT NULL), 0)::{MONEY} AS segmented_revenue,
       coalesce(sum(revenue) FILTER (subscription_type IS NULL), 0)::{MONEY} AS untyped_revenue,
       (total_revenue - segmented_revenue - untyped_revenue)::{MONEY} AS unmapped_revenue,
       coalesce(array_to_string(
           list_sort(list(DISTINCT subscription_type) FILTER (segment IS NULL)), ','), '')
           AS unmapped_types
FROM offer_revenue LEFT JOIN segment_map USING (subscription_type)
WHERE report_date IS NOT NULL GROUP BY 1, 2"""

LATE_ARRIVAL_PROFILE = f"""
SELECT *, sum(n_rows) OVER (PARTITION BY territory ORDER BY delay_days)
          / sum(n_rows) OVER (PARTITION BY territory) AS arrived_share
FROM (SELECT {TERRITORY} AS territory, ({LOAD_DATE} - report_date)::INT AS delay_days,
             count(*) AS n_rows, {REVENUE} AS revenue
      FROM {DISTINCT_FACTS} LEFT JOIN markets USING (market_id)
      WHERE report_date IS NOT NULL GROUP BY 1, 2)"""

SCALER_DRIFT = f"""
SELECT segment, date_trunc('month', report_date)::DATE AS month_start, count(*) AS n_days,
       count(*) FILTER (scaled < 0) AS below_range, count(*) FILTER (scaled > 1) AS above_range,
       count(DISTINCT market_id) FILTER (scaled NOT BETWEEN 0 AND 1) AS markets_outside,
       min(scaled) AS min_scaled, avg(scaled) AS mean_scaled, max(scaled) AS max_scaled
FROM (SELECT *, (revenue::DOUBLE - y_centre) / y_scale AS scaled
      FROM {SEGMENT_DAYS} JOIN segment_scalers USING (segment))
GROUP BY 1, 2"""
