"""Reduce duplicates and conflicting versions to one row per key, before and after the shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.skew import build_bloom_filter, split_by_bloom_filter

# Sentinel block ID for null keys. No integer key maps to it.
NULL_BLOCK = 2**62


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values per key. Supports streaming DataFrames.

    Uses an aggregate instead of a window so that skewed keys are reduced map-side.
    """
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*")


def build_key_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Build `seen` and `repeated` bitmaps for each `block` of 64 consecutive integer keys.

    `repeated` is exact when no key in the block occurs more than twice. Otherwise it marks every
    key seen in the block as a possible duplicate.
    """
    block, bit = _block_and_bit(key)
    bitmaps = df.groupBy(block.alias("block")).agg(
        F.bit_or(bit).alias("seen"),
        F.bit_or(bit).bitwiseXOR(F.bit_xor(bit)).alias("even"),
        (F.count("*") - F.bit_count(F.bit_or(bit))).alias("surplus"),
    )
    return bitmaps.selectExpr(
        "block", "seen", "IF(surplus = bit_count(even), even, seen) repeated"
    )


def find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all duplicated values of an integer key, including null, with few false positives.

    Keys are shuffled as bitmaps; see `build_key_bitmaps`.
    """
    return _decode_bitmap_keys(build_key_bitmaps(df, key), "repeated", key)


def deduplicate_stream(
    df: DataFrame, key: str, bitmaps: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per integer key in a stream, no matter how late duplicates arrive.

    Spark shuffles every duplicate to the task that holds the key's state. Deduplicating within
    each Arrow batch first prevents a hot key from overloading that task.

    For large feeds, prefer calling this per micro-batch. Pass the batch's `build_key_bitmaps`
    output as `bitmaps`, with an `earlier` bitmap column for the keys seen in previous batches.
    Only potential duplicates are then shuffled.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    if bitmaps is None:
        return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
    bloom_filter = build_bloom_filter(
        _decode_bitmap_keys(bitmaps, "repeated | (seen & earlier)", key), [key]
    )
    candidate_df, unique_df = split_by_bloom_filter(df, bloom_filter, [key])
    prior_bitmaps = bitmaps.filter("seen & earlier != 0").selectExpr(
        "block AS _block", "earlier AS _earlier"
    )
    block, bit = _block_and_bit(key)
    already_seen = (block == F.col("_block")) & (F.col("_earlier").bitwiseAND(bit) != 0)
    return unique_df.unionByName(
        candidate_df.dropDuplicates([key]).join(
            prior_bitmaps, already_seen, "left_anti"
        )
    )


def _block_and_bit(key: str) -> tuple[Column, Column]:
    block = F.coalesce(F.shiftright(key, 6), F.lit(NULL_BLOCK))
    return block, F.expr(f"shiftleft(1L, int(coalesce({key}, 0) & 63))")


def _decode_bitmap_keys(bitmaps: DataFrame, bitmap_expr: str, key: str) -> DataFrame:
    """Return the keys whose bits are set in `bitmap_expr`, a SQL expression over `bitmaps`."""
    first_key_expr = f"shiftleft(nullif(block, {NULL_BLOCK}), 6) AS first"
    nonempty_bitmaps = bitmaps.selectExpr(
        first_key_expr, f"{bitmap_expr} AS named"
    ).filter("named != 0")
    bit_positions = nonempty_bitmaps.selectExpr("*", "explode(sequence(0, 63)) at")
    return bit_positions.filter("bit_get(named, at) = 1").selectExpr(
        f"first + at AS {key}"
    )
