"""Build a compressed, globally ordered set of word shingles for each document.

Shingles are ordered by ascending document frequency. A shingle that occurs in only one document
cannot contribute to an overlap, so it is only counted. Shingles that occur in exactly the same
documents are merged into one element, weighted by the number of shingles merged. This reduces a
document and its near-duplicate to a few elements each while preserving all overlap sizes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.batches import (
    split_batches_by_size,
    make_list_array,
    map_batches,
    map_groups,
    offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    splitmix64,
    make_struct_array,
    sanitized_text,
)
from tillcast.llm.tables import Store
from tillcast.llm.words import WHITESPACE_SPLIT_TABLE, Words

# Bytes of input text per aggregation bucket, or about a million shingles.
BUCKET_BYTES = 8 << 20

# Target number of buckets per task, small enough to sort in memory.
BUCKETS_PER_TASK = 4

# Each extra aggregation level shuffles every shingle three more times. That only pays off above
# this many buckets, where a batch would have fewer than about twenty shingles per bucket.
MAX_SINGLE_LEVEL_BUCKETS = 16_384

# In multi-level aggregation, each source partitions its shingles into at most this many buckets.
FAN_OUT = 1_024


def _make_list_fields(**types: pa.DataType) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.list_(element_type)) for name, element_type in types.items()]


# A cohort is the set of documents in one batch that contain a given shingle. The batch manifest
# (`roster`) lists the documents and cohort members, and passes through the aggregation unchanged.
BATCH_MANIFEST_TYPE = pa.struct(
    _make_list_fields(
        doc_ids=pa.int64(), n_shingles=pa.int64(), members=pa.list_(pa.int32())
    )
)
BATCH_FIELDS = [("batch", pa.int64()), ("roster", BATCH_MANIFEST_TYPE)]
OCCURRENCES_SCHEMA = pa.schema(
    [
        *BATCH_FIELDS,
        ("bucket", pa.int64()),
        *_make_list_fields(shingles=pa.int64(), cohorts=pa.int32(), counts=pa.int32()),
    ]
)
# Between levels, a bucket forwards one subtotal per shingle, using its own id as `batch`. The
# global totals for shared shingles are returned in the same schema.
SUBTOTALS_SCHEMA = pa.schema(
    [("batch", pa.int64()), ("bucket", pa.int64())]
    + _make_list_fields(shingles=pa.int64(), counts=pa.int64(), tickets=pa.int64())
)
COHORT_ELEMENTS_SCHEMA = pa.schema(
    BATCH_FIELDS
    + _make_list_fields(
        cohorts=pa.int32(),
        frequencies=pa.int64(),
        elements=pa.int64(),
        weights=pa.int32(),
    )
)
ELEMENT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("frequency", "id", "weight", "remaining")]
)
SETS_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("set_id", "doc_id", "n_shingles")],
        ("elements", pa.list_(ELEMENT_TYPE)),
    ]
)


class AggregationLevel(NamedTuple):
    """A level of `n_ranges` hash ranges, each salted by source into `n_lanes` buckets."""

    n_ranges: int
    n_lanes: int

    def divide(
        self, source_id: int, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition a source's sorted shingles, returning the bucket ids and their offsets."""
        range_ids = ((shingles.view(np.uint64) >> 32) * np.uint64(self.n_ranges)) >> 32
        starts = find_run_starts(range_ids)
        salt = splitmix64(np.array([source_id])) % self.n_lanes
        buckets = range_ids[starts] * self.n_lanes + salt
        return buckets.astype(np.int64), np.append(starts, len(shingles))


def plan_aggregation_levels(n_buckets: int, fan_out: int) -> list[AggregationLevel]:
    """Plan levels of about `n_buckets` each, with ever finer hash ranges. The last is unsalted."""
    levels, n_ranges = [], 1
    while not levels or n_ranges < n_buckets:
        n_ranges *= min(fan_out, ceil(n_buckets / n_ranges))
        levels.append(AggregationLevel(n_ranges, ceil(n_buckets / n_ranges)))
    return levels


def build_ordered_sets(
    docs: DataFrame,
    shingle_words: int,
    store: Store,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int | None = None,
) -> DataFrame:
    """Return a unique `set_id`, the `doc_id`, `n_shingles` and shared `elements` for each row.

    Elements are sorted by `frequency` and `id`. `remaining` is the suffix sum of `weight`,
    including the element itself. Shingles and elements are identified by 64-bit hashes.

    Each batch emits each distinct shingle once and receives results only for shared shingles.
    Up to 128 GB of text, every bucket aggregates directly from all batches. Above that, or when
    the bucket count exceeds an explicit `fan_out`, tree aggregation bounds each bucket's fan-in,
    even for a shingle that occurs in every document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = ceil(n_bytes / bucket_bytes)
    # Sort deterministically so that a retried task produces the same batches.
    texts = texts.sortWithinPartitions("doc_id", "text")
    texts = texts.withColumn("set_id", F.monotonically_increasing_id())
    fan_out = fan_out or (
        n_buckets if n_buckets <= MAX_SINGLE_LEVEL_BUCKETS else FAN_OUT
    )
    first_level, *next_levels = plan_aggregation_levels(n_buckets, fan_out)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        shuffle_partitions, ceil(n_bytes / (BUCKETS_PER_TASK * BUCKET_BYTES))
    )
    emit_occurrences = partial(_emit_occurrences, shingle_words, first_level)
    occurrences = map_batches(
        texts, emit_occurrences, from_arrow_schema(OCCURRENCES_SCHEMA)
    )
    cohort_elements = _aggregate_levels(
        occurrences,
        next_levels,
        _emit_cohort_elements,
        COHORT_ELEMENTS_SCHEMA,
        store,
        n_partitions,
    ).repartition(n_partitions, "batch")
    return map_groups(
        cohort_elements, "batch", _assemble_sets, from_arrow_schema(SETS_SCHEMA)
    )


def extract_distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, in sorted order.

    A non-empty text with fewer than `shingle_words` words yields one shingle of all its words.
    """
    words = Words(texts, WHITESPACE_SPLIT_TABLE)
    # Zero-pad each text so that short texts still fill one window.
    padded = np.insert(words.hashes(), np.repeat(words.first[1:], shingle_words - 1), 0)
    n_words = np.diff(words.first)
    n_windows = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets(n_words + shingle_words - 1)[:-1], n_windows)
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        shingles = splitmix64(shingles + padded[starts + position])
    order = np.argsort(shingles)
    shingles = shingles[order]
    text_idx = offsets_to_segment_ids(offsets(n_windows))[order]
    # Two unstable sorts (by shingle, then by text within it) are faster than one stable sort.
    shingle_ranks = offsets_to_segment_ids(
        np.append(find_run_starts(shingles), len(shingles))
    )
    pairs = np.sort(shingle_ranks << 32 | text_idx)
    first_idx = find_run_starts(pairs)
    return shingles[first_idx], pairs[first_idx] & 0xFFFFFFFF


def _emit_occurrences(
    shingle_words: int, level: AggregationLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's manifest, then one row per bucket with its shingles and their cohorts."""
    for batch in split_batches_by_size(batches):
        batch_id = batch["set_id"][0].as_py()
        shingles, text_idx = extract_distinct_shingles(batch["text"], shingle_words)
        starts = find_run_starts(shingles)
        shingles = shingles[starts]
        counts = np.diff(starts, append=len(text_idx))
        cohorts = pa.array(
            np.add.reduceat(splitmix64(text_idx), starts)
        ).dictionary_encode()
        representatives = np.empty(len(cohorts.dictionary), np.int64)
        representatives[cohorts.indices.to_numpy()] = np.arange(len(starts))
        members = text_idx[
            concat_ranges(starts[representatives], counts[representatives])
        ].astype(np.int32)
        manifest = make_struct_array(
            doc_ids=_to_single_row_list(batch["doc_id"]),
            n_shingles=_to_single_row_list(np.bincount(text_idx, minlength=len(batch))),
            members=_to_single_row_list(
                make_list_array(members, offsets(counts[representatives]))
            ),
        )
        manifest_bucket = splitmix64(np.array([batch_id])) % (
            level.n_ranges * level.n_lanes
        )
        yield _make_record_batch(
            OCCURRENCES_SCHEMA,
            batch=[batch_id],
            bucket=manifest_bucket.astype(np.int64),
            roster=manifest,
        )

        buckets, bounds = level.divide(batch_id, shingles)
        yield _make_record_batch(
            OCCURRENCES_SCHEMA,
            batch=np.full(len(buckets), batch_id),
            bucket=buckets,
            shingles=make_list_array(shingles.view(np.int64), bounds),
            cohorts=make_list_array(cohorts.indices, bounds),
            counts=make_list_array(counts.astype(np.int32), bounds),
        )


def _aggregate_levels(
    rows: DataFrame,
    next_levels: list[AggregationLevel],
    emit_fn: Callable,
    schema: pa.Schema,
    store: Store,
    n_partitions: int,
) -> DataFrame:
    """Aggregate recursively through `next_levels`, then call `emit_fn` per bucket with the totals."""
    if not next_levels:
        partitioned = rows.repartition(n_partitions, "bucket")
        return map_groups(partitioned, "bucket", emit_fn, from_arrow_schema(schema))
    rows = store(rows).repartition(n_partitions, "bucket")
    subtotals = map_groups(
        rows,
        "bucket",
        partial(_forward_subtotals, next_levels[0]),
        from_arrow_schema(SUBTOTALS_SCHEMA),
    )
    totals = _aggregate_levels(
        subtotals,
        next_levels[1:],
        _propagate_totals,
        SUBTOTALS_SCHEMA,
        store,
        n_partitions,
    )
    cogrouped = rows.groupBy("bucket").cogroup(totals.groupBy("batch"))
    return cogrouped.applyInArrow(
        lambda bucket_rows, told: emit_fn(bucket_rows, told), from_arrow_schema(schema)
    )


def _compute_cohort_signatures(rows: pa.Table) -> np.ndarray:
    """Return each shingle occurrence's cohort hash, or the sum of hashes if already aggregated."""
    if "tickets" in rows.column_names:
        return _flatten_column(rows, "tickets").view(np.uint64)
    lengths = pc.list_value_length(rows["shingles"]).fill_null(0).to_numpy()
    batch_hashes = np.repeat(splitmix64(rows["batch"].to_numpy()), lengths)
    return splitmix64(batch_hashes + _flatten_column(rows, "cohorts").astype(np.uint64))


class Sums(NamedTuple):
    """Distinct `shingles` with their summed `counts` and cohort signatures (`tickets`).

    `order` sorts the flattened input by shingle, and `sightings` holds each shingle's run length.
    """

    shingles: np.ndarray
    counts: np.ndarray
    tickets: np.ndarray
    sightings: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Sums":
        shingles = _flatten_column(rows, "shingles").view(np.uint64)
        order = np.argsort(shingles)
        starts = find_run_starts(shingles[order])
        counts = np.add.reduceat(
            _flatten_column(rows, "counts")[order], starts, dtype=np.int64
        )
        signatures = np.add.reduceat(_compute_cohort_signatures(rows)[order], starts)
        run_lengths = np.diff(starts, append=len(order))
        return cls(shingles[order[starts]], counts, signatures, run_lengths, order)


def _find_shared_shingles(
    rows: pa.Table, told: pa.Table | None
) -> tuple[np.ndarray, ...]:
    """Return the index, source id, frequency and element id of each shared shingle occurrence.

    `told` holds the global totals from the next level. At the last level it is None and the
    bucket's own sums are used. An element id is the sum of the signatures of all cohorts with the
    shingle, so shingles that occur in the same documents get the same id, regardless of bucket.
    """
    local_sums = Sums.of(rows)
    if told is not None:
        totals = Sums.of(told)
        indices = np.searchsorted(local_sums.shingles, totals.shingles)
        local_sums.counts[indices], local_sums.tickets[indices] = (
            totals.counts,
            totals.tickets,
        )
    is_shared = local_sums.counts > 1
    indices = local_sums.order[np.repeat(is_shared, local_sums.sightings)]
    run_lengths = local_sums.sightings[is_shared]
    source_ids = rows["batch"].to_numpy()[
        pc.list_parent_indices(rows["shingles"]).to_numpy()[indices]
    ]
    totals = (
        np.repeat(sums[is_shared], run_lengths)
        for sums in (local_sums.counts, local_sums.tickets)
    )
    return indices, source_ids, *totals


def _forward_subtotals(level: AggregationLevel, rows: pa.Table) -> pa.Table:
    """Compute a bucket's subtotals and partition them into the next level's buckets."""
    sums = Sums.of(rows)
    bucket_id = rows["bucket"][0].as_py()
    buckets, bounds = level.divide(bucket_id, sums.shingles)
    columns = [make_list_array(values.view(np.int64), bounds) for values in sums[:3]]
    return pa.table(
        [np.full(len(buckets), bucket_id), buckets, *columns], schema=SUBTOTALS_SCHEMA
    )


def _propagate_totals(rows: pa.Table, told: pa.Table | None = None) -> pa.Table:
    """Return one row per source bucket with the global totals of its shared shingles."""
    indices, source_ids, frequencies, elements = _find_shared_shingles(rows, told)
    order = np.argsort(source_ids)
    bounds = np.append(find_run_starts(source_ids[order]), len(order))
    totals = (
        _flatten_column(rows, "shingles")[indices],
        frequencies,
        elements.view(np.int64),
    )
    columns = {
        name: make_list_array(values[order], bounds)
        for name, values in zip(SUBTOTALS_SCHEMA.names[2:], totals)
    }
    return pa.table(
        _make_record_batch(
            SUBTOTALS_SCHEMA, batch=source_ids[order[bounds[:-1]]], **columns
        )
    )


def _emit_cohort_elements(rows: pa.Table, told: pa.Table | None = None) -> pa.Table:
    """Merge a bucket's shared shingles into elements per batch and cohort, keeping the manifests."""
    indices, batch_ids, frequencies, elements = _find_shared_shingles(rows, told)
    cohorts = _flatten_column(rows, "cohorts")[indices]
    order = np.lexsort((elements, batch_ids))
    starts = find_run_starts((splitmix64(elements) + batch_ids.view(np.uint64))[order])
    first_idx = order[starts]
    bounds = np.append(find_run_starts(batch_ids[first_idx]), len(first_idx))
    cohort_elements = _make_record_batch(
        COHORT_ELEMENTS_SCHEMA,
        batch=batch_ids[first_idx][bounds[:-1]],
        cohorts=make_list_array(cohorts[first_idx], bounds),
        frequencies=make_list_array(frequencies[first_idx], bounds),
        elements=make_list_array(elements[first_idx].view(np.int64), bounds),
        weights=make_list_array(
            np.diff(starts, append=len(order)).astype(np.int32), bounds
        ),
    )
    manifests = rows.select(["batch", "roster"]).drop_null()
    manifest_columns = {
        name: manifests[name].combine_chunks() for name in manifests.column_names
    }
    return pa.Table.from_batches(
        [
            cohort_elements,
            _make_record_batch(COHORT_ELEMENTS_SCHEMA, **manifest_columns),
        ]
    )


def _assemble_sets(rows: pa.Table) -> pa.Table:
    """Expand a batch's cohort elements into one globally ordered set per document."""
    manifest = rows["roster"].drop_null()[0]
    n_shingles = manifest["n_shingles"].values
    ids, first_idx, inverse = np.unique(
        _flatten_column(rows, "elements"), return_index=True, return_inverse=True
    )
    weights = np.bincount(inverse, _flatten_column(rows, "weights"), len(ids)).astype(
        np.int64
    )
    frequencies = _flatten_column(rows, "frequencies")[first_idx]
    frequency_order = np.argsort(frequencies, kind="stable")

    members = manifest["members"].values.take(
        _flatten_column(rows, "cohorts")[first_idx[frequency_order]]
    )
    text_idx = members.flatten().to_numpy()
    text_order = np.argsort(text_idx, kind="stable")
    element_idx = frequency_order[
        pc.list_parent_indices(members).to_numpy()[text_order]
    ]
    bounds = offsets(np.bincount(text_idx, minlength=len(n_shingles)))
    cumulative_weights = offsets(weights[element_idx])
    elements = make_struct_array(
        frequency=frequencies[element_idx],
        id=ids[element_idx],
        weight=weights[element_idx],
        remaining=cumulative_weights[bounds[1:]][text_idx[text_order]]
        - cumulative_weights[:-1],
    )
    set_ids = rows["batch"][0].as_py() + np.arange(len(n_shingles))
    columns = [
        set_ids,
        manifest["doc_ids"].values,
        n_shingles,
        make_list_array(elements, bounds),
    ]
    return pa.table(columns, schema=SETS_SCHEMA)


def _to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return make_list_array(values, np.array([0, len(values)]))


def _flatten_column(rows: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def _make_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch, filling missing columns with nulls."""
    n_rows = len(columns["batch"])
    arrays = [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.record_batch(arrays, schema=schema)
