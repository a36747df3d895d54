"""DuckDB SQL equivalents of the management forecast reports."""

from tillcast.plans.shared_sql import (
    AS_OF,
    DAYS,
    MONEY,
    SEGMENT_STEPS,
    TERRITORY,
    TOTAL_STEPS,
)

TERRITORY_FORECAST_ROLLUP = f"""
SELECT grain, if(grain LIKE 'territory%', {TERRITORY}, 'all') AS territory,
       if(grain LIKE '%segment', segment, 'all') AS segment, forecast_date,
       count(DISTINCT market_id) AS n_markets, sum(prediction) AS prediction
FROM (SELECT *, unnest(['territory_segment', 'territory', 'segment', 'company']) AS grain
      FROM {SEGMENT_STEPS} LEFT JOIN markets USING (market_id))
GROUP BY 1, 2, 3, 4"""

RECONCILE_SEGMENTS_TO_TOTAL = f"""
SELECT market_id, step, segment, part.prediction AS segment_prediction,
       whole.prediction AS total_prediction,
       if(sum(part.prediction) OVER day > 0,
          whole.prediction * part.prediction / sum(part.prediction) OVER day,
          whole.prediction / 5) AS reconciled
FROM {SEGMENT_STEPS} part JOIN {TOTAL_STEPS} whole USING (market_id, step)
WINDOW day AS (PARTITION BY market_id, step)"""

MONTH_END_PROJECTION = f"""
WITH earned AS (
    SELECT market_id,
           coalesce(sum(revenue) FILTER (report_date BETWEEN '2023-09-01' AND '2023-09-26'), 0)
               ::{MONEY} AS to_date_revenue,
           coalesce(sum(revenue) FILTER (report_date BETWEEN '2023-08-01' AND '2023-08-31'), 0)
               ::{MONEY} AS previous_month_revenue
    FROM offer_revenue GROUP BY ALL),
expected AS (
    SELECT market_id, sum(prediction) AS remaining
    FROM {TOTAL_STEPS} WHERE forecast_date <= '2023-09-30' GROUP BY ALL)
SELECT *, to_date_revenue::DOUBLE + remaining AS projection,
       projection / nullif(previous_month_revenue::DOUBLE, 0) AS month_ratio
FROM earned LEFT JOIN expected USING (market_id)"""

TOP_FORECAST_MOVERS = f"""
WITH movers AS (
    SELECT {TERRITORY} AS territory, market_id, market_name, week, past_week,
           week - past_week::DOUBLE AS movement, if(movement > 0, 'up', 'down') AS direction
    FROM (SELECT market_id, sum(prediction) AS week FROM {TOTAL_STEPS} WHERE step <= 7 GROUP BY ALL)
    JOIN (SELECT market_id, list_sum(arg_max(revenue, report_date, 7))::{MONEY} AS past_week
          FROM {DAYS} WHERE report_date < {AS_OF} GROUP BY ALL) USING (market_id)
    LEFT JOIN markets USING (market_id))
SELECT territory, direction,
       row_number() OVER (
           PARTITION BY territory, direction ORDER BY abs(movement) DESC, market_id)::INT AS place,
       market_id, market_name, week, past_week, movement
FROM movers WHERE movement != 0 QUALIFY place <= 5"""
