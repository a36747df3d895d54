"""Benchmark decontamination: find test items in documents within a maximum edit distance."""

from functools import reduce
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import apply_text_udf, sanitized_text
from tillcast.llm.piece_index import LEAK_FIELDS, PieceIndex
from tillcast.llm.tables import exclude_documents
from tillcast.sources.workspace import checkpoint_reliably

# Approximate text size of each indexed benchmark block. Each pass broadcasts its blocks together.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_PASS = 16

LEAKS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in LEAK_FIELDS]))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 25,
    passage_words: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `distance` and a span for each item found in each document.

    Texts are compared word by word, ignoring case and punctuation. In scripts written without
    spaces, each character counts as a word. An item matches if some span of the document is within
    a word-level edit distance (insertions, deletions and substitutions) of `error_percent` of the
    item's length, so very short items must match exactly. With a budget of k edits, the item is
    split into k + 1 pieces, at least one of which must appear unchanged in any match. Exact piece
    lookup therefore has no false negatives, and only the text around each hit is verified. If
    `passage_words` is set, each item's overlapping passages of that length are searched in the same
    way, which detects truncated items. `n_words` is the length of the longest match.

    `distance` is the minimum edit distance. `start` and `end` are the code point offsets of the
    first span with that distance. Documents of any length are scanned in full and never shuffled.
    Each pass over them covers 64 MB of benchmark text. Larger benchmarks need multiple passes, each
    of which completes before the next index is broadcast.

    Documents and items that are null, empty or contain no words never match, and empty input
    returns no rows. Duplicate items count once, duplicate documents produce duplicate rows, and
    null ids are preserved. Other columns are dropped.
    """
    if not 0 <= error_percent < 100 or (
        passage_words is not None and passage_words < 1
    ):
        raise ValueError(
            "error_percent must be from 0 to 99, and passage_words at least 1"
        )
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text()
    ).distinct()
    n_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = ceil(n_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def build_index(block: int) -> PieceIndex:
        return PieceIndex.of(
            items_df.filter(block_id == block).toArrow(), error_percent, passage_words
        )

    def search_blocks(blocks: tuple[int, ...]) -> DataFrame:
        index = PieceIndex.merged(list(map(build_index, blocks)))
        broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
        matches = apply_text_udf(
            lambda: PieceIndex(*broadcast_index.value).leaks, LEAKS_TYPE
        )
        leaks_df = docs.select("doc_id", F.inline(matches))
        if blocks[-1] + 1 < n_blocks:
            leaks_df = checkpoint_reliably(leaks_df)
            broadcast_index.unpersist()
        return leaks_df

    return reduce(
        DataFrame.union, map(search_blocks, batched(range(n_blocks), blocks_per_pass))
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Remove documents in which `find_leaks` finds a benchmark item, preserving all columns.

    Rows that share a `doc_id` are kept or removed together. Rows with a null `doc_id` are
    evaluated individually.
    """
    clean_df = exclude_documents(
        docs.dropna(subset="doc_id"), find_leaks(docs, benchmark, **options)
    )
    null_id_df = docs.filter(F.col("doc_id").isNull())
    if null_id_df.isEmpty():
        return clean_df
    clean_null_id_df = decontaminate(
        null_id_df.withColumn("doc_id", F.xxhash64("text")), benchmark, **options
    )
    return clean_df.unionByName(clean_null_id_df.withColumn("doc_id", F.lit(None)))
