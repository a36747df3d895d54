"""Management reports on the current forecasts, by territory, segment and month."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE
from tillcast.functions.arrays import array_sum, with_pushdown_barrier, last_n
from tillcast.functions.days import days_between
from tillcast.operators.runs import filter_accepted, element_at_step
from tillcast.operators.territories import with_territory
from tillcast.rules import OK, REPORT_HORIZON, REPORTING_DAY, WEEK
from tillcast.sources.settings import segmented_forecaster, total_forecaster
from tillcast.sources.tables import Tables


def territory_forecast_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Roll up the markets' segment forecasts to territory, segment and company level.

    Every grain aggregates the same predictions, so totals are consistent across levels.
    """
    tables = Tables(spark, data_dir)
    forecaster = segmented_forecaster(tables)
    runs = forecaster.prepare(tables.facts(), as_of, horizon)
    base_totals = (
        forecaster.by_segment(with_territory(runs, tables.read("markets")))
        .groupBy("territory", "segment", "forecast_date")
        .agg(F.count("*").alias("n_series"), F.sum("prediction").alias("prediction"))
    )
    grains = {
        "territory_segment": ["territory", "segment"],
        "territory": ["territory"],
        "segment": ["segment"],
        "company": [],
    }
    grain = F.get(
        F.lit(list(grains)), 2 * F.grouping("territory") + F.grouping("segment")
    )
    # An accepted market has every segment, so summing across segments counts it once per segment.
    series_per_market = F.when(
        F.grouping("segment") == 1, len(forecaster.segments.names)
    ).otherwise(1)
    rollup_df = base_totals.groupingSets(
        [[*group_cols, "forecast_date"] for group_cols in grains.values()],
        "territory",
        "segment",
        "forecast_date",
    ).agg(
        grain.alias("grain"),
        (F.sum("n_series") / series_per_market).cast("bigint").alias("n_markets"),
        F.sum("prediction").alias("prediction"),
    )
    return rollup_df.fillna("all", ["territory", "segment"]).select(
        "grain", "territory", "segment", "forecast_date", "n_markets", "prediction"
    )


def reconcile_segments_to_total(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    horizon: int = REPORT_HORIZON,
) -> DataFrame:
    """Allocate the tree model's daily total to segments in proportion to their network forecasts.

    If the sum of the segment forecasts is not positive, the total is split evenly.
    """
    tables = Tables(spark, data_dir)
    total_model = total_forecaster(tables)
    segment_model = segmented_forecaster(tables)
    runs = segment_model.prepare(tables.facts(), as_of, horizon).filter(
        total_model.status() == OK
    )
    day_total = element_at_step("predictions")
    step_total = F.col("step_total")
    even_split = day_total / len(segment_model.segments.names)
    reconciled = F.when(step_total > 0, day_total * F.col("prediction") / step_total)
    return segment_model.by_segment(total_model.forecast(runs)).select(
        "market_id",
        "step",
        "segment",
        F.col("prediction").alias("segment_prediction"),
        day_total.alias("total_prediction"),
        reconciled.otherwise(even_split).alias("reconciled"),
    )


def month_end_projection(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Project each market's monthly revenue (actuals plus forecast) and compare with last month."""
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    month_start = as_of.replace(day=1)
    prev_month_start = (month_start - timedelta(1)).replace(day=1)
    days_left = calendar.monthrange(as_of.year, as_of.month)[1] - as_of.day + 1

    def sum_revenue(start: date, end: date) -> Column:
        return array_sum(
            days_between(F.col("days"), F.lit(start), F.lit(end)).revenue, MONEY_TYPE
        )

    runs = forecaster.forecast(
        forecaster.prepare(tables.facts(), as_of), steps=days_left
    )
    projection = F.col("to_date_revenue").cast("double") + F.col("remaining")
    ratio = F.try_divide(projection, F.col("previous_month_revenue").cast("double"))
    return runs.select(
        "market_id",
        sum_revenue(month_start, as_of).alias("to_date_revenue"),
        sum_revenue(prev_month_start, month_start).alias("previous_month_revenue"),
        array_sum("predictions").alias("remaining"),
    ).withColumns({"projection": projection, "month_ratio": ratio})


def top_forecast_movers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, top_n: int = 5
) -> DataFrame:
    """Return each territory's top markets by forecast week-over-week increase and decrease."""
    tables = Tables(spark, data_dir)
    forecaster = total_forecaster(tables)
    runs = forecaster.forecast(
        filter_accepted(forecaster.prepare(tables.facts(), as_of)), steps=WEEK
    )
    weekly_totals = with_pushdown_barrier(
        week=array_sum("predictions"),
        past_week=array_sum(last_n("context", WEEK).revenue, MONEY_TYPE),
    )
    movers = (
        runs.select("market_id", weekly_totals)
        .selectExpr("*", "week - double(past_week) AS movement")
        .filter("movement != 0")
        .selectExpr("*", "IF(movement > 0, 'up', 'down') AS direction")
    )
    # Spark also applies the rank limit before the shuffle, so a large territory causes no skew.
    window = Window.partitionBy("territory", "direction")
    rank = F.row_number().over(window.orderBy(F.abs("movement").desc(), "market_id"))
    ranked = with_territory(movers, tables.read("markets")).withColumn("place", rank)
    return ranked.filter(F.col("place") <= top_n).select(
        "territory",
        "direction",
        "place",
        "market_id",
        "market_name",
        "week",
        "past_week",
        "movement",
    )
