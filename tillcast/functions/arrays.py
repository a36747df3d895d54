"""Column expressions for arrays of daily records and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_n(values: Column | str, n: int) -> Column:
    """Return the last `n` elements, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(values), 1, n))


def last_element(values: Column | str) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(values, F.lit(-1))


def array_sum(values: Column | str, dtype: str = "double") -> Column:
    """Sum the elements in order as `dtype`. Returns 0 if empty, or null if any element is null."""
    return F.aggregate(
        values, F.lit(0).cast(dtype), lambda acc, x: (acc + x).cast(dtype)
    )


def array_median(values: Column) -> Column:
    """Return the median, averaging the middle two for an even length, or null if empty."""

    def median_of_sorted(sorted_values: Column) -> Column:
        low, high = (
            F.get(sorted_values, F.shiftright(F.size(sorted_values) - k, 1))
            for k in (1, 0)
        )
        return (low + high) / 2

    return F.transform(F.array(F.sort_array(values)), median_of_sorted)[0]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a `select` so that downstream filters are not pushed through them.

    Predicate pushdown inlines a regular column's expression at every reference in the filter.
    A single-row generator ensures that an expensive expression is evaluated only once.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )
