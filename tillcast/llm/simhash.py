"""SimHash near-deduplication with 64-bit fingerprints and exact Hamming-radius matching.

Fingerprints are compared in tiles using XOR and popcount. Comparing all tiles of a corpus would be
quadratic, so fingerprints are first partitioned into pools of bounded size, such that any two
within the radius share at least one pool.
"""

from functools import partial, reduce
from itertools import combinations_with_replacement, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.llm.batches import (
    map_groups,
    offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    concat_ranges,
)
from tillcast.llm.columns import expand_struct
from tillcast.llm.components import connected_components
from tillcast.llm.tables import Store, scratch_tables, exclude_documents
from tillcast.llm.words import SPACE, WHITESPACE_SPLIT_TABLE, Words
from tillcast.operators.skew import salted_join
from tillcast.sources.workspace import checkpoint_reliably

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3

# A task compares a pool of about this many fingerprints, in tiles that fit in the CPU cache.
POOL_SIZE = 8_192
TILE_SIZE = 256

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def add_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> DataFrame:
    """Add a bigint `fingerprint` column with the SimHash of each row's full text.

    Text is split on ASCII whitespace and A-Z is lowercased. Every shingle counts, including
    repeats, and a text with too few words forms a single shingle. A bit is set if it is set in the
    XXH64 of more than half the shingles, so ties leave it clear and null or blank texts hash to 0.
    An existing `fingerprint` column is replaced, and all other columns are preserved.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = apply_text_udf(
        lambda: partial(_compute_fingerprints, shingle_words, seed), pa.int64()
    )
    return expand_struct(docs, F.struct(fingerprint.alias("fingerprint")))


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum `doc_id`).

    Groups are connected components, where two rows match if their fingerprints differ in at most
    `radius` bits. No match is missed, regardless of `pool_size`. Fingerprints are deduplicated
    before comparison, so exact copies cost no more than one text, and texts are never shuffled.

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows each
    produce an output row. Rows with a null `doc_id` are matched too, and a component of only such
    rows has a null id. Other columns are dropped. Empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as store:
        rows = store(_add_row_id(_fingerprint_docs(docs, shingle_words)))
        distinct_fingerprints = store(
            rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), radius, pool_size, store
        )
        return _assign_component_ids(rows, distinct_fingerprints, edges, store)


def extend_simhash_groups(
    groups: DataFrame,
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Incrementally update the `groups` from a previous `group_by_simhash` run with new `docs`.

    The result equals a full recomputation, but existing texts are not read and only buckets with a
    new fingerprint are compared. A new document can merge two existing groups or lower a group's
    id, so all rows are returned. `shingle_words` and `radius` must match the previous run. Nulls
    and duplicates are handled as in `group_by_simhash`, and either input may be empty.
    """
    with scratch_tables(docs.sparkSession) as store:
        existing_rows = groups.selectExpr(
            "doc_id", "fingerprint", "component_id AS earlier"
        )
        new_rows = _fingerprint_docs(docs, shingle_words)
        rows = store(
            _add_row_id(existing_rows.unionByName(new_rows, allowMissingColumns=True))
        )
        min_ids = F.min("doc_id").alias("first_id"), F.min("earlier").alias("earlier")
        distinct_fingerprints = store(rows.groupBy("fingerprint").agg(*min_ids))

        # Existing groups with a null id are indistinguishable from each other, so treat them as new.
        is_new = F.isnull("earlier")
        existing_fingerprints = distinct_fingerprints.filter(~is_new)
        representatives = existing_fingerprints.groupBy("earlier").agg(
            F.min("fingerprint").alias("hub")
        )
        existing_edges = salted_join(
            existing_fingerprints, representatives, "earlier", "fingerprint"
        ).select("fingerprint", "hub")
        new_edges = find_spanning_edges(
            distinct_fingerprints.drop("first_id"), radius, pool_size, store, is_new
        )
        return _assign_component_ids(
            rows,
            distinct_fingerprints.drop("earlier"),
            new_edges.union(existing_edges),
            store,
        )


def drop_simhash_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the rows with the minimum `doc_id` in each SimHash group, plus rows with a null id."""
    return exclude_documents(
        docs, group_by_simhash(docs, **options).filter("doc_id != component_id")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    pool_size: int,
    store: Store,
    is_new: Column | bool = True,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all distinct pairs within `radius`.

    A pair is only guaranteed to be connected if at least one of its fingerprints `is_new`.
    """
    if not 0 <= radius < FINGERPRINT_BITS or pool_size < 2:
        raise ValueError(
            f"radius must be from 0 to {FINGERPRINT_BITS - 1}, and pool_size at least 2"
        )
    members = store(assign_lsh_buckets(fingerprints, radius, pool_size, store, is_new))
    pool_id = F.pmod("bucket", F.lit(ceil(members.count() / pool_size) or 1))
    pools = members.select("fingerprint", pool_id.alias("pool"))
    return map_groups(
        pools, "pool", partial(_find_pool_edges, radius), "a bigint, b bigint"
    )


def assign_lsh_buckets(
    fingerprints: DataFrame,
    radius: int,
    max_size: int,
    store: Store,
    is_new: Column | bool = True,
) -> DataFrame:
    """Return a row per fingerprint and `bucket`, such that any two within `radius` share a bucket.

    The bits are split into `radius` + 1 bands. Two matching fingerprints agree on at least one
    whole band, so each (band, value) pair defines a bucket (Manku et al., 2007). Buckets larger
    than `max_size` are split recursively on the bits that still vary, which handles both large
    corpora and large clusters of near-duplicates. Singleton buckets have no pairs to compare and
    are dropped, as are buckets in which no member `is_new`.
    """
    bit_masks = np.int64(1) << np.arange(FINGERPRINT_BITS)
    band_masks = np.array(
        [bit_masks[band :: radius + 1].sum() for band in range(radius + 1)]
    )
    members = fingerprints.withColumns({"bucket": F.lit(0), "bands": F.lit(band_masks)})
    bucket = F.xxhash64(
        "bucket", "band", F.col("fingerprint").bitwiseAND(F.col("band"))
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    needs_split = (F.col("size") > max_size) & (F.bit_count("varying") > radius)
    bands = F.when(needs_split, _build_band_masks(F.col("varying"), radius + 1)).alias(
        "bands"
    )
    leaf_members = []
    has_new_member = F.bool_or(F.lit(is_new)).alias("has_news")
    aggregations = (
        F.count("*").alias("size"),
        varying_bits.alias("varying"),
        has_new_member,
    )
    while True:
        members = members.withColumn("band", F.explode("bands"))
        members = members.select(*fingerprints.columns, bucket.alias("bucket"))
        bucket_stats = members.groupBy("bucket").agg(*aggregations)
        buckets = store(
            bucket_stats.filter("size > 1 AND has_news").select("bucket", bands)
        )
        members = store(salted_join(members, buckets, "bucket", "fingerprint"))
        leaf_members.append(members.filter("bands IS NULL").drop("bands"))
        if buckets.filter("bands IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, leaf_members)


def find_candidate_tile_pairs(
    popcounts: np.ndarray, radius: int, tile_size: int
) -> list[tuple[slice, slice]]:
    """Return the tile pairs that may contain a match, given `popcounts` in ascending order.

    The difference between two fingerprints' popcounts is a lower bound on their Hamming distance.
    """
    tiles = [
        slice(start, start + tile_size) for start in range(0, len(popcounts), tile_size)
    ]
    pairs = combinations_with_replacement(tiles, 2)
    return [
        (low, high)
        for low, high in pairs
        if popcounts[high][0] <= popcounts[low][-1] + radius
    ]


def _fingerprint_docs(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return add_fingerprints(texts, shingle_words).drop("text")


def _add_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("row_id", F.monotonically_increasing_id())


def _assign_component_ids(
    rows: DataFrame, distinct_fingerprints: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Label each row with the minimum `first_id` in its fingerprint's connected component."""
    roots = connected_components(edges, store).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    with_roots = store(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_fingerprints = salted_join(with_roots, component_ids, "root", "fingerprint")
    labeled_rows = salted_join(rows, labeled_fingerprints, "fingerprint", "row_id")
    return checkpoint_reliably(
        labeled_rows.select("doc_id", "fingerprint", "component_id")
    )


def _build_band_masks(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `n_bands` masks."""
    bit_masks = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_mask)


def _find_pool_edges(radius: int, pool: pa.Table) -> pa.Table:
    """Return a spanning forest of the pool's matches, with at most one edge per fingerprint."""
    fingerprints = np.unique(pool["fingerprint"].to_numpy()).view(np.uint64)
    fingerprints = fingerprints[
        np.argsort(np.bitwise_count(fingerprints), kind="stable")
    ]
    roots = np.arange(len(fingerprints))
    for low, high in find_candidate_tile_pairs(
        np.bitwise_count(fingerprints), radius, TILE_SIZE
    ):
        is_match = (
            np.bitwise_count(fingerprints[low, None] ^ fingerprints[high]) <= radius
        )
        if is_match.any():
            low_idx, high_idx = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            _union_roots(roots, low.start + low_idx, high.start + high_idx)
    fingerprints = fingerprints.view(np.int64)
    is_non_root = fingerprints[roots] != fingerprints
    return pa.table(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the endpoints of each edge in place, compressing paths so nodes point at their root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _compute_fingerprints(shingle_words: int, seed: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, WHITESPACE_SPLIT_TABLE)
    translated = np.frombuffer(
        words.data.tobytes().translate(WHITESPACE_SPLIT_TABLE), np.uint8
    )
    keep_mask = translated != SPACE
    keep_mask[words.ends] = True
    normalized = translated[keep_mask].tobytes()
    word_offsets = offsets(words.ends - words.starts + 1)

    n_words = np.diff(words.first)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word = concat_ranges(words.first[:-1], n_shingles)
    text_idx = offsets_to_segment_ids(offsets(n_shingles))
    ends = (
        word_offsets[np.minimum(first_word + shingle_words, words.first[text_idx + 1])]
        - 1
    )
    shingles = (
        normalized[start:end]
        for start, end in zip(memoryview(word_offsets[first_word]), ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(seed)), "<u8", len(first_word)
    )

    # A histogram per byte position is much cheaper than unpacking every hash into bits.
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())
