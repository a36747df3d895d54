"""DuckDB SQL equivalents of the profiling jobs that have exact results."""

from tillcast.plans.shared_sql import AS_OF, DAYS, SEGMENT_DAYS, days

_BOTH_NON_CONSTANT = (
    "min(a.revenue) < max(a.revenue) AND min(b.revenue) < max(b.revenue)"
)

LAG_CORRELATIONS = f"""
WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY report_date) AS place
    FROM {DAYS} WHERE report_date < {AS_OF})
SELECT market_id, (a.place - b.place)::INT AS lag_no, count(*) AS pairs,
       if(pairs >= 3 AND {_BOTH_NON_CONSTANT}, corr(a.revenue, b.revenue), NULL) AS correlation
FROM history a JOIN history b USING (market_id)
WHERE a.place - b.place BETWEEN 1 AND 30 GROUP BY 1, 2"""

SUBSCRIPTION_TYPE_CORRELATIONS = f"""
WITH history AS (
    SELECT * FROM {days(keys="market_id, subscription_type")}
    LEFT JOIN segment_map USING (subscription_type) WHERE report_date < {AS_OF}),
by_market AS (
    SELECT market_id, a.subscription_type AS type_a, b.subscription_type AS type_b,
           coalesce(a.segment = b.segment, false) AS same_segment,
           corr(a.revenue, b.revenue) AS correlation
    FROM history a JOIN history b USING (market_id, report_date)
    WHERE a.subscription_type < b.subscription_type
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 31 AND {_BOTH_NON_CONSTANT})
SELECT type_a, type_b, count(*) AS n_markets, avg(correlation) AS mean_correlation, same_segment
FROM by_market GROUP BY ALL"""

FLAG_UPLIFT = f"""
SELECT market_id, segment,
       count(*) FILTER (flag) AS days_on, count(*) FILTER (NOT flag) AS days_off,
       avg(revenue) FILTER (flag) AS mean_on, avg(revenue) FILTER (NOT flag) AS mean_off,
       if(mean_off > 0, mean_on / mean_off, NULL) AS uplift
FROM {SEGMENT_DAYS} WHERE report_date < {AS_OF} GROUP BY 1, 2"""
