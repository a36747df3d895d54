"""Aggregates shared by the rollups and error reports. All support partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str = "revenue", where: Column | None = None) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TYPE)


def flag_order(where: Column | None = None) -> Column:
    """Return the sort key for selecting a day's flag: `row_seq`, or null if the row has no flag."""
    has_flag = F.isnotnull("flag")
    return F.when(has_flag if where is None else has_flag & where, F.col("row_seq"))


def first_flag(where: Column | None = None) -> Column:
    """Return the non-null flag with the lowest `row_seq`, or null if there is none."""
    return F.min_by("flag", flag_order(where))


def build_error_metrics(*names: str) -> list[Column]:
    """Build the requested metrics of `prediction` vs. `actual`: pairs, bias, mae, rmse or wape."""
    actual = F.col("actual").cast("double")
    error = F.col("prediction") - actual
    metrics = {
        "pairs": F.count(error),
        "bias": F.avg(error),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(F.avg(error * error)),
        "wape": F.try_divide(F.sum(F.abs(error)), F.sum(F.abs(actual))),
    }
    return [metrics[name].alias(name) for name in names]
