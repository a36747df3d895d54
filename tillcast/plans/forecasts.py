"""Per-market revenue forecasts, using the planned flags from each market's facts.

Jobs given a `model_dir` load a version from that model store instead of the input folder's models.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.arrays import last_element
from tillcast.functions.dates import make_utc_timestamp
from tillcast.operators.forecasters import (
    Forecaster,
    SegmentedForecaster,
    median_by_flag,
)
from tillcast.operators.rollup import pack_series, pack_subsets
from tillcast.operators.runs import (
    filter_accepted,
    assert_all_accepted,
    element_at_step,
    explode_steps,
    append_predicted_days,
    create_runs,
    history,
    rejections,
    with_plan,
)
from tillcast.operators.typed import TypedForecaster, smooth_each_type
from tillcast.rules import (
    COMPANY_KEY,
    MARKET_KEY,
    MAX_HORIZON,
    REPORT_HORIZON,
    REPORTING_DAY,
    SEGMENTED,
    TOTAL,
)
from tillcast.sources.model_store import chosen_forecaster
from tillcast.sources.settings import total_forecaster
from tillcast.sources.sinks import overwrite_day_partition
from tillcast.sources.tables import Tables
from tillcast.sources.workspace import (
    checkpoint_reliably,
    resolve_output_folder,
    small_tasks,
)
from tillcast.training.young import YoungMarketForecaster, fit_day_factors


def forecast_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    strict: bool = False,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Forecast each market's daily total recursively with the stored tree model.

    A market needs 31 days of history and `horizon` planned days, all with a non-null flag. Writes
    the `as_of` partitions of `total_forecasts` and `total_rejections`, which gives the reason for
    each rejected market. With `strict`, any rejection fails the job and nothing is overwritten.
    """
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, TOTAL, model_dir, model_version)
    runs = forecaster.forecast(forecaster.prepare(tables.facts(), as_of, horizon))
    return write_runs(
        runs, f"{resolve_output_folder(spark, output_dir)}/total", as_of, strict
    )


def forecast_segmented(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    strict: bool = False,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Forecast each segment with its own neural network and sum the results per market and day.

    A market needs 300 rows of history, a usable context in every segment and a complete plan.
    Writes the `as_of` partitions of `segmented_forecasts` and `segmented_rejections`. With
    `strict`, any rejected market fails the job instead.
    """
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, SEGMENTED, model_dir, model_version)
    runs = forecaster.forecast(forecaster.prepare(tables.facts(), as_of, horizon))
    return write_runs(
        runs, f"{resolve_output_folder(spark, output_dir)}/segmented", as_of, strict
    )


def forecast_segment_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = MAX_HORIZON,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Return each segment's prediction and share of the total, by default to the max horizon."""
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, SEGMENTED, model_dir, model_version)
    return _forecast_by_segment(forecaster, tables.facts(), as_of, horizon, MARKET_KEY)


def company_segment_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Forecast revenue per segment, treating the whole company as a single market."""
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, SEGMENTED, model_dir, model_version)
    return _forecast_by_segment(forecaster, tables.facts(), as_of, horizon, COMPANY_KEY)


def forecast_aligned_lags(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Compare the tree forecast on lags 1-30 with the standard one, which skips the latest day."""
    tables = Tables(spark, data_dir)
    baseline = total_forecaster(tables)
    runs = filter_accepted(
        baseline.prepare(tables.facts(), as_of, horizon)
    ).withColumns(
        {
            "predictions": replace(baseline, lag_offset=0).predictions(F.col("plan")),
            "standard": baseline.predictions(F.col("plan")),
        }
    )
    return explode_steps(runs).select(
        "market_id",
        "step",
        "forecast_date",
        "prediction",
        element_at_step("standard").alias("standard_prediction"),
    )


def custom_forecaster(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    forecaster: Callable | Forecaster = median_by_flag,
) -> DataFrame:
    """Run a user-supplied forecaster on every market that has a usable history and plan.

    `forecaster` is a `Forecaster`, or a function as described in `FunctionForecaster`. The default
    predicts the median revenue of historical days with the same flag as the forecast step.
    """
    tables = Tables(spark, data_dir)
    forecaster = chosen_forecaster(tables, forecaster)
    runs = filter_accepted(forecaster.prepare(tables.facts(), as_of, horizon))
    steps = explode_steps(forecaster.forecast(runs))
    return steps.select("market_id", "step", "forecast_date", "prediction")


def forecast_from_typed_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    strict: bool = False,
    forecaster: Callable = smooth_each_type,
) -> DataFrame:
    """Run a user-supplied forecast function on each market's history by subscription type.

    See `TypedForecaster` for the function's inputs. The default smooths each type's level, weekday
    and flag effects, then sums over types. Markets are validated as in `forecast_total`. Writes the
    `as_of` partitions of `typed_forecasts` and `typed_rejections`. With `strict`, any rejected
    market fails the job instead.
    """
    tables = Tables(spark, data_dir)
    typed_forecaster = TypedForecaster(forecaster)
    runs = typed_forecaster.forecast(
        typed_forecaster.prepare(tables.facts(), as_of, horizon)
    )
    with small_tasks(spark, tables.size("offer_revenue")):
        steps = write_runs(
            runs, f"{resolve_output_folder(spark, output_dir)}/typed", as_of, strict
        )
    return steps.drop("planned_flag")


def forecast_young_markets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Forecast cold-start markets, which have a complete plan but only 1 to 30 days of history.

    That is too short for the lag features, so weekday and flag factors are fitted on all markets'
    history and applied to each young market's own revenue level.
    """
    series = checkpoint_reliably(pack_series(Tables(spark, data_dir).facts()))
    runs = with_plan(create_runs(series, as_of), horizon)
    forecaster = YoungMarketForecaster(fit_day_factors(runs))
    steps = explode_steps(forecaster.forecast(filter_accepted(forecaster.judge(runs))))
    planned_flag = element_at_step("plan").alias("planned_flag")
    return steps.select(
        "market_id", "step", "forecast_date", planned_flag, "history_days", "prediction"
    )


def point_in_time_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
    run_hour: int = 6,
) -> DataFrame:
    """Compare tree forecasts from rows loaded before `run_hour` UTC on `as_of` and from all rows.

    The difference is the effect of late-arriving data. Plans are known in advance, so both
    forecasts read the plan from all rows.
    """
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    before_cutoff = F.col("loaded_at") < make_utc_timestamp(as_of, run_hour)
    series = pack_subsets(
        tables.facts(), MARKET_KEY, {"days": None, "known_days": before_cutoff}
    )

    hindsight_runs = with_plan(create_runs(series, as_of), horizon).select(
        "market_id",
        "horizon",
        "plan",
        forecaster.accepted_plan().alias("hindsight_plan"),
        F.col("context").alias("hindsight_context"),
        F.col("known_days").alias("days"),
    )
    runs = filter_accepted(
        forecaster.judge(create_runs(hindsight_runs, as_of))
    ).withColumns(
        {
            "predictions": forecaster.predictions(F.col("plan")),
            "hindsight": forecaster.predictions(
                F.col("hindsight_plan"), "hindsight_context"
            ),
        }
    )
    return explode_steps(runs).select(
        "market_id",
        "step",
        "forecast_date",
        last_element("context").report_date.alias("last_known_date"),
        "prediction",
        element_at_step("hindsight").alias("hindsight_prediction"),
    )


def extend_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Append each accepted market's tree forecast to its history as a single daily series."""
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    runs = forecaster.forecast(
        filter_accepted(forecaster.prepare(tables.facts(), as_of, horizon))
    )
    days = runs.select("market_id", F.inline(append_predicted_days(history())))
    return days.withColumn("is_predicted", F.col("report_date") >= as_of)


def write_runs(
    runs: DataFrame, prefix: str, as_of: date, strict: bool = False
) -> DataFrame:
    """Overwrite the `as_of` partitions of `<prefix>_forecasts` and `<prefix>_rejections`.

    Returns one row per market and forecast step.
    """
    runs = assert_all_accepted(runs) if strict else runs
    runs = runs.select("market_id", "as_of", "status", "plan", "predictions")
    stored_runs = overwrite_day_partition(runs, f"{prefix}_forecasts", as_of)
    overwrite_day_partition(rejections(stored_runs), f"{prefix}_rejections", as_of)
    return explode_steps(stored_runs).select(
        "market_id",
        "step",
        "forecast_date",
        element_at_step("plan").alias("planned_flag"),
        "prediction",
    )


def _forecast_by_segment(
    forecaster: SegmentedForecaster,
    facts: DataFrame,
    as_of: date,
    horizon: int,
    keys: Sequence[str],
) -> DataFrame:
    segment_steps = forecaster.by_segment(
        forecaster.prepare(facts, as_of, horizon, keys)
    )
    share = F.try_divide("prediction", "step_total").alias("share")
    return segment_steps.select(
        *keys, "segment", "step", "forecast_date", "prediction", share
    )
