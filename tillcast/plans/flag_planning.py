"""What-if forecasts under alternative flag plans, for deciding when to enable the flag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import forecast_date_sequence, is_weekend
from tillcast.operators.runs import filter_accepted
from tillcast.operators.scenarios import (
    compare_plans,
    build_greedy_plans,
    compute_single_day_effects,
)
from tillcast.rules import REPORT_HORIZON, REPORTING_DAY, WEEK
from tillcast.sources.settings import total_forecaster
from tillcast.sources.tables import Tables


def what_if_flag_scenarios(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Forecast each market with the flag as planned, always off, always on and on weekends only.

    `gain` is a plan's uplift relative to the `all_off` baseline, summed over the horizon.
    """
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    runs = filter_accepted(forecaster.prepare(tables.facts(), as_of, horizon))
    plans = {
        "planned": F.col("plan"),
        "all_off": F.array_repeat(F.lit(False), horizon),
        "all_on": F.array_repeat(F.lit(True), horizon),
        "weekends": F.transform(forecast_date_sequence(horizon), is_weekend),
    }
    return compare_plans(runs, forecaster, plans, baseline="all_off")


def flag_day_effects(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Compute the marginal effect of flagging each day of the plan, including carryover effects."""
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    runs = filter_accepted(forecaster.prepare(tables.facts(), as_of, horizon))
    return compute_single_day_effects(runs, forecaster)


def greedy_flag_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = 2 * WEEK,
    max_flags: int = 4,
) -> DataFrame:
    """Greedily select up to `max_flags` days to flag per market, by largest forecast uplift."""
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    runs = forecaster.prepare(
        tables.facts(before=as_of), as_of, horizon, plan=[False] * horizon
    )
    return build_greedy_plans(filter_accepted(runs), forecaster, horizon, max_flags)
