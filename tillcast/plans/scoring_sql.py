"""DuckDB SQL reference queries for one-step-ahead scoring and stored model summaries."""

from tillcast.plans.shared_sql import (
    AS_OF,
    SEGMENT_DAYS,
    examples,
    network_outputs,
    segment_runs_sql,
    tree_outputs,
)

SCORE_TREES = f"""
SELECT market_id, report_date, actual, output AS prediction FROM {tree_outputs(examples())}"""

SCORE_NETWORKS = f"""
SELECT market_id, segment, report_date, actual, scaled_output, output AS prediction
FROM {network_outputs(examples(SEGMENT_DAYS, "market_id, segment"))}"""

SCALE_FEATURES = f"""
SELECT market_id, segment, feature, feature_value, (feature_value - centre) / scale AS scaled_value
FROM (SELECT market_id, segment, unnest(range(61))::INT AS feature,
             unnest([plan[1]::DOUBLE] || lags[3:]) AS feature_value,
             unnest(x_centre) AS centre, unnest(x_scale) AS scale
      FROM {segment_runs_sql()} JOIN segment_scalers USING (segment))"""

_ABLATED_INPUTS = """(
    SELECT feature, actual, base, x[:feature] || [blank] || x[feature + 2:] AS x
    FROM later JOIN blanks USING (market_id))"""

FEATURE_IMPORTANCE = f"""
WITH later AS MATERIALIZED (
    SELECT market_id, actual::DOUBLE AS actual, x, output AS base
    FROM {tree_outputs(f"{examples()} WHERE report_date >= {AS_OF}")}),
blanks AS (
    SELECT market_id, feature, avg(cell) AS blank
    FROM (SELECT market_id, unnest(range(61))::INT AS feature, unnest(x) AS cell FROM later)
    GROUP BY ALL)
SELECT feature, count(*) AS examples, avg(abs(base - actual)) AS base_mae,
       avg(abs(output - actual)) AS blanked_mae
FROM {tree_outputs(_ABLATED_INPUTS)} GROUP BY feature"""

_PROBE_INPUTS = (
    "unnest([[flag] || repeat([1e5, 0.0], 30) FOR flag IN [0.0, 1.0]])::DOUBLE[] AS x"
)
_PROBE_OUTPUTS = "sum(output) FILTER (x[1] = 0) AS probe_off, sum(output) FILTER (x[1] = 1) AS probe_on"
_TREE_SIZES = """(
    SELECT count(DISTINCT tree) AS components, count(*) FILTER (feature = -1) AS units
    FROM tree_nodes)"""
_NETWORK_SIZES = """(
    SELECT segment, len(layers) AS components,
           list_sum([len(layer.w) // 3 FOR layer IN layers])::BIGINT AS units
    FROM segment_networks)"""

MODEL_STORE = f"""
SELECT 'total' AS model_name, components, units, {_PROBE_OUTPUTS}
FROM {tree_outputs(f"(SELECT *, {_PROBE_INPUTS} FROM {_TREE_SIZES})")} GROUP BY ALL
UNION ALL
SELECT segment, components, units, {_PROBE_OUTPUTS}
FROM {network_outputs(f"(SELECT *, {_PROBE_INPUTS} FROM {_NETWORK_SIZES})")} GROUP BY ALL"""
