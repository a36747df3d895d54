"""Joins and running totals for data with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per salt bucket of a hot key. The bucket cap allows one for every task in a cluster.
ROWS_PER_SHARE = 1_000
MAX_SALT_BUCKETS = 8_192

# Size limits for broadcast tables.
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_KEYS = 1_000_000


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    cells: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Keys are hashed into `cells` buckets and only the bucket IDs from `keys_df` are broadcast, so
    more keys raise the false positive rate but do not change the query plan. Use this only as an
    optimization before an aggregation or join whose result is the same with or without it.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(cells))
    key_buckets = keys_df.select(bucket.alias("_wanted_cell")).distinct()
    return df.join(
        F.broadcast(key_buckets), bucket == F.col("_wanted_cell"), "left_semi"
    )


def build_bloom_filter(keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bounded-size Bloom filter table from `keys_df` for `split_by_bloom_filter`."""
    bucket, bitmask = _bloom_cell_and_bits(keys)
    return keys_df.groupBy(bucket.alias("_cell")).agg(F.bit_or(bitmask).alias("_marks"))


def split_by_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) without a shuffle. Matches may be false positives."""
    bucket, bitmask = _bloom_cell_and_bits(keys)
    is_match = (bucket == F.col("_cell")) & (
        F.col("_marks").bitwiseAND(bitmask) == bitmask
    )
    bloom_df = F.broadcast(bloom_df)
    return df.join(bloom_df, is_match, "left_semi"), df.join(
        bloom_df, is_match, "left_anti"
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    rows_per_share: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Join `skewed_df` (inner or left) to a table with few rows per key, salting only hot keys.

    A hot key's rows are hashed into salt buckets by `salt_by`, and its lookup rows are replicated
    once per bucket. The broadcast list of hot keys is capped; any excess keys are joined unsalted.
    """
    hot_keys = (
        skewed_df.groupBy(F.col(join_key).alias("_hot_key"))
        .agg(
            F.expr(
                f"least(ceil(count(*) / {rows_per_share}), {MAX_SALT_BUCKETS}) AS _shares"
            )
        )
        .filter("_shares > 1")
        .orderBy(F.desc("_shares"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = F.coalesce("_shares", F.lit(1))

    def add_salt(df, salt):
        # Null keys never match, but they can still skew a left join, so salt them too.
        joined = df.join(
            F.broadcast(hot_keys), F.col(join_key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot_key", "_shares")

    salted_df = add_salt(skewed_df, F.pmod(F.xxhash64(salt_by), n_buckets))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def compute_block_offsets(
    df: DataFrame, group_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute `block_rows`, the `rows_before` offset and `group_rows` per group and `block`.

    If blocks follow the row order, a row's position in its group is `rows_before` plus its position
    in its block. The window runs over one count per block, so no task receives all of a group's
    rows. `extra_aggs` adds named aggregates per block.
    """
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    sizes = df.groupBy(*group_cols, "block").agg(
        F.count("*").alias("block_rows"), *agg_exprs
    )
    window = Window.partitionBy(*group_cols)
    return sizes.withColumns(
        {
            "rows_before": F.sum("block_rows").over(window.orderBy("block"))
            - F.col("block_rows"),
            "group_rows": F.sum("block_rows").over(window),
        }
    )


def _bloom_cell_and_bits(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = f"xxhash64({', '.join(keys)})"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    ]
    return F.expr(f"pmod({key_hash}, {MAX_BROADCAST_KEYS})"), F.expr(" | ".join(bits))
