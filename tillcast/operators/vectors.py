"""Element-wise aggregation of numeric arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_vectors(df: DataFrame, group_cols: Sequence[str], vector_col: str) -> DataFrame:
    """Sum `vector_col` element-wise for each group with a non-null vector, keeping its name.

    Each element uses a built-in sum, so even large groups are partially aggregated pre-shuffle.
    """
    elements = df.select(
        *group_cols, F.posexplode_outer(vector_col).alias("at", "value")
    )
    sums = (
        elements.filter("at IS NOT NULL")
        .groupBy(*group_cols, "at")
        .agg(F.sum("value").alias("sum"))
    )
    sorted_sums = F.sort_array(F.collect_list(F.struct("at", "sum")))
    return sums.groupBy(*group_cols).agg(sorted_sums["sum"].alias(vector_col))
