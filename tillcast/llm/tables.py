"""Helpers for reading corpus tables and managing operators' intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.skew import MAX_BROADCAST_KEYS
from tillcast.sources import files
from tillcast.sources.workspace import (
    checkpoint_reliably,
    new_scratch_path,
    get_shared_folder,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Approximate per-task limit on a hash join's build side, since the hash table cannot spill.
MAX_HASHED_BYTES = 64 << 20

Store = Callable[..., DataFrame]

_backing_store: ContextVar[Store | None] = ContextVar("backing_store", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to Parquet and read it back, so that later failures do not recompute it."""
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in the shared folder until the block exits."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda df, *partition_by: write_and_reload(
            df, f"{folder}/{uuid4().hex}", *partition_by
        )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a table backing a lazy result. It is kept unless made in `passing_results`."""
    store = _backing_store.get()
    return (
        store(df) if store else write_and_reload(df, new_scratch_path(df.sparkSession))
    )


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit. Write or consume results inside it."""
    with scratch_tables(spark) as store:
        reset_token = _backing_store.set(store)
        try:
            yield
        finally:
            _backing_store.reset(reset_token)


def hint_hash_join_if_small(side: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a shuffle hash join on the narrow `side`, of about `n_bytes`, if each partition fits.

    This avoids sorting the wide side. Above the limit, use a sort-merge join, which can spill.
    """
    n_partitions = int(side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return side.hint(
        "shuffle_hash" if n_bytes <= MAX_HASHED_BYTES * n_partitions else "merge"
    )


def exclude_documents(
    docs: DataFrame, excluded_docs: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded_docs`. Rows with a null id are kept.

    Up to `max_broadcast` ids are broadcast. Above that, both sides are shuffled.
    """
    ids = checkpoint_reliably(excluded_docs.select("doc_id").distinct())
    ids = F.broadcast(ids) if ids.count() <= max_broadcast else ids.hint("merge")
    return docs.join(ids, "doc_id", "left_anti")
