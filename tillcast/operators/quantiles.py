"""Exact and approximate quantiles for a small number of very large groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.skew import compute_block_offsets
from tillcast.sources.workspace import checkpoint_reliably

# The rank error of an approximate quantile is at most the group size divided by this value.
SKETCH_ACCURACY = 4_000


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Return each group's exact `count` of values and an approximate quantile per named level."""
    approx_df = df.groupBy(*group_cols).agg(
        F.count(value_col).alias(count),
        F.percentile_approx(value_col, list(levels.values()), SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = [F.get("quantiles", i).alias(name) for i, name in enumerate(levels)]
    return approx_df.select(*group_cols, count, *quantile_cols)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, Fraction],
    count: str,
) -> DataFrame:
    """Return each group's `count` n of values and, per level q, the value at rank ceil(q * n).

    Rows are range-partitioned into blocks by value, with a row hash as a tiebreaker to spread
    heavily repeated values across blocks. Block sizes identify which blocks contain a target rank,
    and only those blocks are sorted.
    """
    partitioned_df = df.select(
        *group_cols, value_col, F.xxhash64(*df.columns).alias("tie_break")
    )
    partitioned_df = partitioned_df.repartitionByRange(
        *group_cols, value_col, "tie_break"
    )
    blocks_df = checkpoint_reliably(
        partitioned_df.select(
            *group_cols, value_col, F.spark_partition_id().alias("block")
        )
    )

    target_ranks = {
        name: F.expr(
            f"(group_rows * {q.numerator} - 1) DIV {q.denominator} + 1 - rows_before"
        )
        for name, q in levels.items()
    }
    has_target_rank = F.exists(
        F.array(*levels), lambda rank: rank.between(1, F.col("block_rows"))
    )
    # Safe to broadcast: there are few groups, and at most one target block per group and level.
    target_blocks_df = F.broadcast(
        compute_block_offsets(blocks_df, group_cols)
        .withColumns(target_ranks)
        .filter(has_target_rank)
    )

    rank_in_block = F.row_number().over(
        Window.partitionBy(*group_cols, "block").orderBy(value_col)
    )
    ranked_df = blocks_df.join(target_blocks_df, [*group_cols, "block"]).withColumn(
        "place", rank_in_block
    )
    quantile_cols = [
        F.expr(f"max({value_col}) FILTER (WHERE place = {name}) AS {name}")
        for name in levels
    ]
    return ranked_df.groupBy(*group_cols).agg(
        F.max("group_rows").alias(count), *quantile_cols
    )
