"""Shared SQL fragments for the jobs' DuckDB reference queries.

Each `*_sql` module holds one query per job in its sibling module. The queries share no code with
the jobs and favour readability over speed; the tests compare their results.
"""

AS_OF = "DATE '2023-09-27'"
MONEY = "DECIMAL(28,2)"
REVENUE = f"coalesce(sum(revenue), 0)::{MONEY}"
FIRST_FLAG = "arg_min(flag, row_seq) FILTER (flag IS NOT NULL)"
LOAD_DATE = "make_timestamp(epoch_us(loaded_at))::DATE"
TERRITORY = "coalesce(territory, 'unknown')"

SEGMENT_FACTS = "(offer_revenue JOIN segment_map USING (subscription_type))"
COMPANY_FACTS = "(SELECT * REPLACE (0 AS market_id) FROM offer_revenue)"
DISTINCT_FACTS = "(SELECT DISTINCT * FROM offer_revenue)"


def days(facts: str = "offer_revenue", keys: str = "market_id") -> str:
    """Return SQL that aggregates the facts by key and date."""
    return f"""(
    SELECT {keys}, report_date, {REVENUE} AS revenue, {FIRST_FLAG} AS flag
    FROM {facts} WHERE report_date IS NOT NULL GROUP BY ALL)"""


DAYS = days()
SEGMENT_DAYS = days(SEGMENT_FACTS, "market_id, segment")
ACTUALS = (
    f"(SELECT market_id, report_date AS forecast_date, revenue AS actual FROM {DAYS})"
)


def examples(series: str = DAYS, keys: str = "market_id") -> str:
    """Return SQL for the daily rows that have a complete feature vector `x`."""
    return f"""(
    SELECT {keys}, report_date, revenue AS actual, flatten(list_reverse(pairs))[2:] AS x
    FROM (SELECT *, list([revenue::DOUBLE, flag::DOUBLE]) OVER recent AS pairs
          FROM {series}
          WINDOW recent AS (PARTITION BY {keys} ORDER BY report_date ROWS 30 PRECEDING)
          QUALIFY count(flag) OVER recent = 31))"""


def tree_outputs(inputs: str) -> str:
    """Return SQL that scores each `x` in `inputs` with the tree model, adding `output`."""
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM {inputs}),
    cells AS MATERIALIZED (
        SELECT id, unnest(range(61)) AS feature, unnest(x) AS cell FROM numbered),
    walk AS (
        SELECT id, unnest((SELECT list(DISTINCT tree) FROM tree_nodes)) AS tree, 0::BIGINT AS node
        FROM numbered
        UNION ALL
        SELECT id, tree, if(cell <= threshold, left_child, right_child)
        FROM walk JOIN tree_nodes USING (tree, node) JOIN cells USING (id, feature))
    SELECT numbered.* EXCLUDE (id), output
    FROM numbered JOIN (
        SELECT id, sum(weight * leaf_value) AS output
        FROM walk JOIN tree_nodes USING (tree, node) WHERE feature < 0 GROUP BY id) USING (id))"""


def network_outputs(inputs: str) -> str:
    """Return SQL that adds the segment network's `scaled_output` and `output` for each `x`."""
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM {inputs}),
    pass AS (
        SELECT id, segment, 0 AS depth,
               list_transform(x, lambda v, j: (v - x_centre[j]) / x_scale[j]) AS h
        FROM numbered JOIN segment_scalers USING (segment)
        UNION ALL
        SELECT id, segment, depth + 1, list_transform(range(1, n + 1), lambda u:
            tanh(tanh(z[n + u]) / (1 + exp(-z[u]))) / (1 + exp(-z[2 * n + u])))
        FROM (SELECT id, segment, depth, len(b) // 3 AS n,
                     list_transform(w, lambda gate, r: list_dot_product(gate, h) + b[r]) AS z
              FROM pass JOIN (
                  SELECT segment, unnest(range(len(layers))) AS depth,
                         unnest(layers, max_depth := 2)
                  FROM segment_networks) USING (segment, depth)))
    SELECT numbered.* EXCLUDE (id), list_dot_product(out_w, h) + out_b AS scaled_output,
           (list_dot_product(out_w, h) + out_b) * y_scale + y_centre AS output
    FROM numbered JOIN pass USING (id, segment)
    JOIN (SELECT segment, len(layers) AS depth, out_w, out_b FROM segment_networks)
        USING (segment, depth)
    JOIN segment_scalers USING (segment))"""


def origins_sql(series: str = DAYS, dates: str = f"[{AS_OF}]") -> str:
    """Return SQL for forecast origins: every market paired with each given as-of date."""
    return f"""(
    SELECT market_id, unnest({dates}) AS as_of FROM (SELECT DISTINCT market_id FROM {series}))"""


def origins_where_sql(condition: str) -> str:
    """Return SQL for forecast origins at each market's report dates that match `condition`."""
    return f"(SELECT market_id, report_date AS as_of FROM {DAYS} WHERE {condition})"


def histories_sql(origins: str, series: str = DAYS, keys: str = "market_id") -> str:
    """Return SQL for the 31 rows before each origin as `lags` (newest first) and their validity."""
    return f"""(
    SELECT {keys}, as_of, count(*) = 31 AS is_long, count(flag) = 31 AS is_usable,
           max(report_date) AS last_date,
           flatten(list([revenue::DOUBLE, flag::DOUBLE] ORDER BY report_date DESC)) AS lags
    FROM (SELECT * FROM {origins} JOIN {series} USING (market_id) WHERE report_date < as_of
          QUALIFY row_number() OVER (PARTITION BY {keys}, as_of ORDER BY report_date DESC) <= 31)
    GROUP BY ALL)"""


def plans(origins: str, series: str = DAYS, horizon: int = 31) -> str:
    """Return SQL for origins with `horizon` non-null flags from `as_of` on, collected as `plan`."""
    return f"""(
    SELECT market_id, as_of, list(flag ORDER BY report_date)[:{horizon}] AS plan
    FROM {origins} JOIN {series} USING (market_id) WHERE report_date >= as_of
    GROUP BY market_id, as_of HAVING list_count(plan) = {horizon})"""


def total_runs_sql(origins: str = origins_sql(), series: str = DAYS) -> str:
    """Return SQL for the runs that pass the tree forecaster's validation."""
    return f"""(
    SELECT * FROM {histories_sql(origins, series)} JOIN {plans(origins, series)} USING (market_id, as_of)
    WHERE is_usable)"""


def segment_histories_sql(origins: str, facts: str = "offer_revenue") -> str:
    """Return SQL for the five segment histories of origins eligible for a segmented forecast."""
    keys = "market_id, segment"
    series = days(f"({facts} JOIN segment_map USING (subscription_type))", keys)
    return f"""(
    SELECT * FROM {histories_sql(origins, series, keys)}
    SEMI JOIN (SELECT market_id, as_of FROM {origins} JOIN {facts} USING (market_id)
               WHERE report_date < as_of GROUP BY ALL HAVING count(*) >= 300)
        USING (market_id, as_of)
    WHERE is_usable
    QUALIFY count(*) OVER (PARTITION BY market_id, as_of) = 5)"""


def segment_runs_sql(
    origins: str = origins_sql(), horizon: int = 31, facts: str = "offer_revenue"
) -> str:
    """Return SQL that joins the segment histories to their market's flag plan."""
    return f"""(
    SELECT * FROM {segment_histories_sql(origins, facts)} JOIN {plans(origins, days(facts), horizon)}
        USING (market_id, as_of))"""


def forecast_steps_sql(runs: str, scoring_fn=tree_outputs, lag_offset: int = 1) -> str:
    """Return SQL that recursively forecasts runs (`as_of`, `lags`, `plan`), one row per step."""
    next_inputs = f"""(
        SELECT *, [plan[step + 1]::DOUBLE] || lags[{1 + 2 * lag_offset}:{60 + 2 * lag_offset}] AS x
        FROM state JOIN (SELECT * EXCLUDE (plan, lags) FROM runs) USING (run)
        WHERE step < len(plan))"""
    return f"""(
    WITH RECURSIVE runs AS MATERIALIZED (SELECT row_number() OVER () AS run, * FROM {runs}),
    state AS (
        SELECT run, 0 AS step, plan, lags FROM runs
        UNION ALL
        SELECT run, step + 1, plan, [output, x[1]] || lags[:60] FROM {scoring_fn(next_inputs)})
    SELECT runs.* EXCLUDE (run, plan, lags), step, as_of + (step - 1) AS forecast_date,
           state.plan[step] AS planned_flag, state.lags[1] AS prediction
    FROM runs JOIN state USING (run) WHERE step > 0)"""


TOTAL_STEPS = forecast_steps_sql(total_runs_sql())
SEGMENT_STEPS = forecast_steps_sql(segment_runs_sql(), network_outputs)

LATEST_RUNS = """(
    SELECT * FROM issued_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY market_id, as_of ORDER BY issued_at DESC, run_id DESC) = 1)"""

ISSUED_STEPS = f"""(
    SELECT market_id, as_of, step, as_of + (step - 1) AS forecast_date, model_name, prediction
    FROM (SELECT *, generate_subscripts(predictions, 1)::INT AS step,
                 unnest(predictions) AS prediction
          FROM {LATEST_RUNS})
    WHERE isfinite(prediction))"""

ISSUED_PAIRS = f"({ISSUED_STEPS} JOIN {ACTUALS} USING (market_id, forecast_date))"
