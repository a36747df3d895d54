"""The crossing from Spark arrays to NumPy and back, over Arrow batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillcast.models.inputs import build_complete_inputs
from tillcast.rules import LAGS

# The inputs of this many days, some 4 MB, are built at a time.
EXAMPLE_BATCH_DAYS = 8_192


def revenue_and_flags(days: Column | str) -> tuple[Column, Column]:
    """An array of days as the two plain arrays that the models read."""
    days = F.col(days) if isinstance(days, str) else days
    return days.revenue.cast("array<double>"), days.flag


def flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    """The elements of all lists as doubles, with NaN for null."""
    return lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class RunBatch:
    """The runs of one batch that are to be forecast, which are those with a plan."""

    def __init__(self, plans: pa.ListArray):
        self._wanted = plans.is_valid()
        self._lengths = plans.value_lengths().fill_null(0).to_numpy()
        lengths = self._lengths[self._wanted.to_numpy(zero_copy_only=False)]
        self._steps = np.arange(lengths.max(initial=0)) < lengths[:, None]
        self.plans = np.full(self._steps.shape, np.nan)
        self.plans[self._steps] = flatten_to_numpy(plans)

    def matrix(self, lists: pa.ListArray, *shape: int) -> np.ndarray:
        """The wanted runs' lists, each arranged in `shape`."""
        return flatten_to_numpy(lists.filter(self._wanted)).reshape(
            len(self.plans), *shape
        )

    def answers(self, by_step: np.ndarray) -> pa.ListArray:
        """Values by wanted run and step as a list per run of the batch, null for the other runs."""
        values = by_step[self._steps]
        offsets = np.concatenate([[0], np.cumsum(self._lengths)]).astype(np.int32)
        elements = pa.array(values) if values.ndim == 1 else to_lists(values)
        unwanted = pa.array(~self._wanted.to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(offsets, elements, mask=unwanted)


class Examples(NamedTuple):
    """Days of many series that one model reads. `places` counts the days of the whole batch."""

    model: str
    places: np.ndarray
    inputs: np.ndarray
    actual: np.ndarray


def iter_example_batches(
    models: pa.Array,
    revenue: pa.ListArray,
    flags: pa.ListArray,
    stack_days: int = EXAMPLE_BATCH_DAYS,
) -> Iterator[Examples]:
    """The days with a complete input, in stacks by the model that each series of a batch names."""
    lengths = revenue.value_lengths().fill_null(0).to_numpy()
    all_revenue = flatten_to_numpy(revenue)
    all_flags = flatten_to_numpy(flags)
    named = models.dictionary_encode()
    for number, model in enumerate(named.dictionary.to_pylist()):
        is_own = named.indices.to_numpy() == number
        # A day without a flag after each series keeps its days from being lags of the next.
        places = np.insert(
            np.flatnonzero(is_own.repeat(lengths)), lengths[is_own].cumsum(), -1
        )
        for start in range(0, len(places) if len(all_flags) else 0, stack_days):
            stack = places[start : start + stack_days + LAGS]
            stack_flags = np.where(stack < 0, np.nan, all_flags[stack])
            days, inputs = build_complete_inputs(all_revenue[stack], stack_flags)
            if len(days):
                yield Examples(model, stack[days], inputs, all_revenue[stack[days]])


def summarise_examples(
    segment_series: DataFrame, summary: Callable[[Examples], tuple], columns: str
) -> DataFrame:
    """One row of `segment` and `columns` for each stack of a segment's examples."""
    schema = DataType.fromDDL(f"segment string, {columns}")
    row_type = to_arrow_type(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (stack.model, *summary(stack))
                for stack in iter_example_batches(*batch.columns)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    plain = segment_series.select("segment", *revenue_and_flags("days"))
    return plain.toDF("segment", "revenue", "flags").mapInArrow(summarise, schema)


def series_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Turn a NumPy function of one series into a function of columns.

    Array arguments arrive as NumPy doubles with NaN for null. A null argument gives a null result.
    """

    def decorate(function: Callable) -> Callable[..., Column]:
        def apply(*arguments: Column | str) -> Column:
            spark_type = DataType.fromDDL(return_type)
            arrow_type = to_arrow_type(spark_type)

            def over_batch(*columns: pa.Array) -> pa.Array:
                results = [
                    None if any(value is None for value in row) else function(*row)
                    for row in zip(*map(row_values, columns))
                ]
                return pa.array(results, arrow_type, from_pandas=True)

            over_batch.__name__ = function.__name__
            return F.arrow_udf(over_batch, spark_type)(*arguments)

        return apply

    return decorate


def row_values(column: pa.Array) -> list:
    """A column's values row by row, with each list as an array of doubles."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = flatten_to_numpy(column)
    rows = []
    start = 0
    for length in column.value_lengths().to_pylist():
        rows.append(None if length is None else values[start : start + length])
        start += length or 0
    return rows
