"""DuckDB SQL equivalents of the flag planning jobs."""

from tillcast.plans.shared_sql import (
    histories_sql,
    origins_sql,
    forecast_steps_sql,
    total_runs_sql,
)

_SCENARIOS = f"""(
    SELECT market_id, as_of, lags, scenario, list_transform(plan, lambda flag, step: CASE scenario
        WHEN 'planned' THEN flag WHEN 'weekends' THEN isodow(as_of + (step - 1)::INT) >= 6
        ELSE scenario = 'all_on' END) AS plan
    FROM (SELECT *, unnest(['planned', 'all_off', 'all_on', 'weekends']) AS scenario
          FROM {total_runs_sql()}))"""

WHAT_IF_FLAG_SCENARIOS = f"""
SELECT *, horizon_total - sum(horizon_total) FILTER (scenario = 'all_off')
                          OVER (PARTITION BY market_id) AS gain
FROM (SELECT market_id, scenario, (count(*) FILTER (planned_flag))::INT AS flagged_days,
             sum(prediction) FILTER (step <= 7) AS week, sum(prediction) AS horizon_total
      FROM {forecast_steps_sql(_SCENARIOS)} GROUP BY ALL)"""

_FORCED_FLAG_RUNS = f"""(
    SELECT market_id, as_of, lags, forced, sign, plan[forced] AS as_planned,
           plan[:forced - 1] || [sign = 1] || plan[forced + 1:] AS plan
    FROM (SELECT *, unnest([1, -1]) AS sign
          FROM (SELECT *, generate_subscripts(plan, 1)::INT AS forced FROM {total_runs_sql()})))"""

FLAG_DAY_EFFECTS = f"""
SELECT market_id, forced AS step, as_planned AS planned_flag,
       sum(sign * prediction) FILTER (runs.step = forced) AS same_day_effect,
       sum(sign * prediction) AS total_effect
FROM {forecast_steps_sql(_FORCED_FLAG_RUNS)} runs GROUP BY 1, 2, 3"""


def _greedy_pick_sql(round_no: int) -> str:
    """Build the CTE that adds the best next flag to each market's plan, if it raises the total."""
    candidates = f"""(
        SELECT market_id, as_of, lags, chosen_step, horizon_total AS to_beat,
               plan[:chosen_step - 1] || [true] || plan[chosen_step + 1:] AS plan
        FROM (SELECT * EXCLUDE (chosen_step), generate_subscripts(plan, 1)::INT AS chosen_step
              FROM pick_{round_no - 1})
        JOIN (SELECT market_id, as_of, lags FROM unflagged) USING (market_id)
        WHERE NOT plan[chosen_step])"""
    return f"""pick_{round_no} AS MATERIALIZED (
    SELECT market_id, {round_no} AS round_no, chosen_step, sum(prediction) AS horizon_total,
           list(planned_flag ORDER BY step) AS plan
    FROM {forecast_steps_sql(candidates)} GROUP BY market_id, chosen_step, to_beat HAVING horizon_total > to_beat
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY horizon_total DESC, chosen_step) = 1)
    """


GREEDY_FLAG_PLAN = f"""
WITH unflagged AS MATERIALIZED (
    SELECT *, repeat([false], 14) AS plan FROM {histories_sql(origins_sql())} WHERE is_usable),
pick_0 AS MATERIALIZED (
    SELECT market_id, 0 AS round_no, NULL::INT AS chosen_step, sum(prediction) AS horizon_total,
           list(planned_flag) AS plan
    FROM {forecast_steps_sql("unflagged")} GROUP BY market_id),
{", ".join(_greedy_pick_sql(round_no) for round_no in range(1, 5))}
{" UNION ALL ".join(f"SELECT * EXCLUDE (plan) FROM pick_{round_no}" for round_no in range(5))}"""
