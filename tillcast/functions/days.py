"""Date-range slicing for arrays of daily records sorted by date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Descending powers of two whose sum covers the full range of possible dates.
BINARY_SEARCH_STEPS = "array({})".format(
    ", ".join(str(2**power) for power in reversed(range(22)))
)


def count_days_before(days: Column, end: Column) -> Column:
    """Count the daily records before `end`. Returns 0 if `end` is null.

    Spark evaluates lambdas without codegen, so this uses binary search instead of a full `filter`.
    """

    def search_step(count: Column, stride: Column) -> Column:
        probe_index = count + stride
        return F.when(
            F.try_element_at(days, probe_index).report_date < end, probe_index
        ).otherwise(count)

    return F.aggregate(F.expr(BINARY_SEARCH_STEPS), F.lit(0), search_step)


def days_before(days: Column, end: Column) -> Column:
    return F.slice(days, 1, count_days_before(days, end))


def days_from(days: Column, start: Column, lead_in: int = 0) -> Column:
    """Return the daily records on or after `start`, plus up to `lead_in` preceding records."""
    offset = F.greatest(count_days_before(days, start) - lead_in, F.lit(0))
    return F.slice(days, offset + 1, F.size(days))


def days_between(days: Column, start: Column, end: Column) -> Column:
    """Return the daily records from `start` (inclusive) to `end` (exclusive)."""
    offset = count_days_before(days, start)
    return F.slice(days, offset + 1, count_days_before(days, end) - offset)
