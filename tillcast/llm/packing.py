"""Best-fit packing of tokenised documents into training sequences, with certified bin counts."""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import (
    split_batches_by_size,
    map_batches,
    map_groups,
    offsets,
    offsets_to_segment_ids,
    find_run_starts,
    sanitized_text,
)
from tillcast.llm.bins import best_fit_decreasing, lower_bound
from tillcast.llm.columns import get_unique_column_name
from tillcast.llm.encoding import Encoder, broadcast_encoder
from tillcast.llm.tables import materialize, hint_hash_join_if_small
from tillcast.sources.workspace import checkpoint_reliably

SEQUENCE_TOKENS = 2048
ID_BYTES = 4

# Approximate hash table footprint of one piece's placement.
PLACEMENT_BYTES = 96

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACEMENTS_SCHEMA = (
    "key bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean,"
    " partition bigint, gap bigint"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Every piece except a document's first is full. A null or empty text
    produces only `end_id`. Rows are processed independently, so null or duplicate `doc_id` values
    pass through unchanged. Other columns are dropped. Empty input gives empty output.
    """
    split_fn = partial(
        _tokenize_and_split_batches,
        broadcast_encoder(docs.sparkSession, tokenizer_file),
        capacity,
        end_id,
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), sanitized_text()),
        split_fn,
        PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = 20_000,
    max_exchanges: int | None = None,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, aiming for the fewest sequences.

    Pieces are hashed into partitions of about `partition_pieces` rows. Each partition is packed with
    best-fit decreasing and compared with a lower bound. Partitions that meet their bound and full
    sequences are optimal, so their pieces are marked `certified`. Partitions with an optimality gap
    exchange their remaining sequences and repack them, never increasing the sequence count. This
    repeats until no sequence is saved or `max_exchanges` is reached. It also stops when only one
    partition has a gap, as repacking its sequences would give the same result.

    The rows are materialised once in the shared folder; inside `passing_results`, that copy is
    deleted when the block exits. Packing uses only the lengths; other columns are shuffled at most
    once, in the final join. Duplicate rows are all packed, and ties in length follow input order.
    Rows whose `length` is null or outside 1 to `capacity` cannot be packed and get nulls. Existing
    columns with an output column's name are overwritten. Empty input gives empty output.
    """
    join_key = get_unique_column_name(pieces, "key")
    keyed_df = pieces.drop("sequence_id", "offset", "certified")
    keyed_df = materialize(
        keyed_df.withColumn(join_key, F.monotonically_increasing_id())
    )

    pending_df = keyed_df.filter(F.col("length").between(1, capacity)).select(
        F.col(join_key).alias("key"),
        F.col("length").cast("bigint"),
        F.col(join_key).alias("sequence_id"),
    )
    n_placements = n_pieces = n_sequences = pending_df.count()
    is_certified = F.col("is_full") | (F.col("gap") == 0)
    certified_dfs = []
    for n_exchanges in count():
        packed_df = _pack_partitions(
            pending_df, max(ceil(n_pieces / partition_pieces), 1), capacity
        )
        certified_dfs.append(packed_df.filter(is_certified))
        pending_df = packed_df.filter(~is_certified)
        n_input_sequences = n_sequences
        n_output_sequences, n_pieces, n_sequences, n_partitions_with_gap = (
            packed_df.agg(
                F.count_if(F.col("offset") == 0),
                F.count_if(~is_certified),
                F.count_if(~is_certified & (F.col("offset") == 0)),
                F.count_distinct(F.when(~is_certified, F.col("partition"))),
            ).first()
        )
        if (
            n_partitions_with_gap < 2
            or n_output_sequences == n_input_sequences
            or n_exchanges == max_exchanges
        ):
            break
    placements_df = reduce(DataFrame.union, [*certified_dfs, pending_df]).select(
        F.col("key").alias(join_key),
        "sequence_id",
        "offset",
        is_certified.alias("certified"),
    )
    return keyed_df.join(
        hint_hash_join_if_small(placements_df, PLACEMENT_BYTES * n_placements),
        join_key,
        "left",
    ).drop(join_key)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `ids`, `length`, and pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    by_sequence = packed_df.filter(F.col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return by_sequence.agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    ).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _tokenize_and_split_batches(
    encoder: Callable[[], Encoder],
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        tokens = encoder().tokens(batch["text"])
        ids = np.insert(tokens.ids, tokens.first[1:], end_id).astype("<u4")
        n_full_pieces, remainder = np.divmod(np.diff(tokens.first), capacity)
        piece_offsets = offsets(n_full_pieces + 1)
        doc_idx = offsets_to_segment_ids(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
        token_offsets = offsets(lengths)
        buffers = [None, pa.py_buffer(token_offsets * ID_BYTES), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": token_offsets[:-1] - token_offsets[piece_offsets[doc_idx]],
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_idx), buffers
                ).cast("binary"),
            }
        )


def _pack_partitions(
    pending_df: DataFrame, n_partitions: int, capacity: int
) -> DataFrame:
    """Hash-partition whole sequences, salting by the partition count, and pack each partition."""
    partition_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(n_partitions)), F.lit(n_partitions)
    )
    partitioned_df = pending_df.select(
        "key", "length", "sequence_id", partition_id.alias("partition")
    )
    return checkpoint_reliably(
        map_groups(
            partitioned_df,
            "partition",
            partial(_repack, capacity=capacity),
            PLACEMENTS_SCHEMA,
        )
    )


def _repack(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing packing if it uses fewer sequences.

    A sequence's ID is its smallest key, which is unique across partitions.
    """
    rows = rows.sort_by("key")
    keys = rows["key"].to_numpy()
    lengths = rows["length"].to_numpy()
    _, existing_bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
    bins = min(best_fit_decreasing(lengths, capacity), existing_bins, key=np.max)
    order = np.argsort(bins, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = find_run_starts(bins)
    token_offsets = offsets(lengths)
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": keys[bin_starts][bins],
            "offset": token_offsets[:-1] - token_offsets[bin_starts][bins],
            "is_full": np.add.reduceat(lengths, bin_starts)[bins] == capacity,
            "partition": rows["partition"],
            "gap": np.full(len(keys), len(bin_starts) - lower_bound(lengths, capacity)),
        }
    )
