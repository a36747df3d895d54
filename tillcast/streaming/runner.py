"""Helpers for starting streaming queries and running them over all available input."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.workspace import is_local

# State without a watermark outgrows the heap, so use RocksDB with changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Jobs on other threads must not start while the session config is being set or restored.
_stream_start_lock = Lock()


def create_batch_writer(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch's updated rows and ID to `batch_handler`.

    After a restart, Spark replays the last batch with the same ID. A handler that commits to a
    `KeyedTable` under that ID therefore takes effect exactly once.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(batch_handler)


def drain(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until each has processed all available input."""
    queries = []
    try:
        with _stream_start_lock, _apply_state_store_conf(spark):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def upsert_stream(
    stream_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    *extra_writers: DataStreamWriter,
    schema: str | None = None,
    upsert: Callable[[KeyedTable, DataFrame, int], None] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into the table under `folder`, and return the table's rows.

    For a stateless stream, pass the table's `schema` and an `upsert` that merges a batch into it.
    """
    spark = stream_df.sparkSession
    table = KeyedTable(spark, f"{folder}/table", schema or stream_df.schema, keys)
    batch_handler = partial(upsert, table) if upsert else table.commit
    drain(
        spark,
        create_batch_writer(stream_df, f"{folder}/checkpoint", batch_handler),
        *extra_writers,
    )
    return table.read()


@contextmanager
def _apply_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    settings = dict(STATE_STORE_CONF)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
