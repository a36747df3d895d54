"""DuckDB SQL reference query for scaler fitting."""

from tillcast.plans.shared_sql import AS_OF, SEGMENT_DAYS, examples

FIT_SCALERS = f"""
WITH cells AS (
    SELECT segment, unnest(['x_' || j FOR j IN range(61)] || ['y']) AS variable,
           unnest(x || [actual::DOUBLE]) AS cell
    FROM {examples(SEGMENT_DAYS, "market_id, segment")} WHERE report_date < {AS_OF})
SELECT segment, unnest(['min_max', 'standard']) AS kind, variable,
       unnest([min(cell), avg(cell)]) AS centre,
       unnest(if(min(cell) = max(cell), [1, 1], [max(cell) - min(cell), stddev_pop(cell)]))
           AS scale,
       count(*) AS train_rows
FROM cells GROUP BY segment, variable"""
