"""Cold-start forecasting from a short history, using weekly seasonality learnt from all markets."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_median
from tillcast.functions.dates import forecast_date, is_weekend
from tillcast.operators.forecasters import Forecaster
from tillcast.operators.quantiles import exact_quantiles
from tillcast.operators.runs import history
from tillcast.rules import LAGS, WEEK

# A day type combines the day of the week with the flag state: off, on or unknown.
N_DAY_TYPES = 3 * WEEK


def fit_day_factors(runs_df: DataFrame) -> list[float]:
    """Return each day type's median ratio of revenue to the market's median, defaulting to 1."""
    markets_df = runs_df.select("market_id", history().alias("past"))
    markets_df = markets_df.withColumn(
        "usual", array_median(F.col("past.revenue").cast("array<double>"))
    )
    ratios_df = markets_df.select("market_id", "usual", F.inline("past")).select(
        "market_id",
        _day_type(F.col("report_date"), F.col("flag")).alias("kind"),
        F.try_divide(F.col("revenue").cast("double"), "usual").alias("ratio"),
    )
    medians_df = exact_quantiles(
        ratios_df.dropna(), ["kind"], "ratio", {"median": Fraction(1, 2)}, "days"
    )
    medians = dict(medians_df.select("kind", "median").collect())
    return [medians.get(day_type, 1.0) for day_type in range(N_DAY_TYPES)]


@dataclass(frozen=True)
class YoungMarketForecaster(Forecaster):
    """Forecasts revenue as the market's level times a global seasonal factor for the day type.

    The level is the median of the deseasonalised history, so it is robust to spikes. Markets differ
    most on weekends, so weekends and working days get separate levels, each shrunk towards the
    overall level. The shrinkage decreases as the market accumulates more of those days.
    """

    factors: Sequence[float]
    name = "young"

    def history_fault(self) -> Column:
        n_days = F.col("history_days")
        return F.when(n_days == 0, "no_history").when(n_days > LAGS, "not_young")

    def predictions(self, plan: Column) -> Column:
        def get_factor(day: Column, flag: Column) -> Column:
            return F.get(F.lit(list(self.factors)), _day_type(day, flag))

        def deseasonalise(day: Column) -> Column:
            return F.try_divide(day.revenue, get_factor(day.report_date, day.flag))

        def get_level(days: Column) -> Column:
            return F.coalesce(
                array_median(F.transform(days, deseasonalise)), F.lit(0.0)
            )

        # Exclude day types with a zero factor, which carry no information about the level.
        valid_days = F.filter("context", lambda day: deseasonalise(day).isNotNull())

        def predict(flag: Column, index: Column) -> Column:
            day = forecast_date(index + 1)
            weekend = is_weekend(day)
            matching = F.filter(
                valid_days, lambda past: is_weekend(past.report_date) == weekend
            )
            level = (get_level(valid_days) + F.size(matching) * get_level(matching)) / (
                1 + F.size(matching)
            )
            return level * get_factor(day, flag)

        return F.transform(plan, predict)


def _day_type(day: Column, flag: Column) -> Column:
    return 3 * F.weekday(day) + F.coalesce(flag.cast("int"), F.lit(2))
