"""An append-only table partitioned by month, with automatic small-file compaction."""

from collections.abc import Container, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.sources.tables import create_small_df

# Maximum number of folders that a reader opens per month.
MAX_CHUNKS = 8


class LogChunk(NamedTuple):
    """A folder holding the rows that batches `first` through `last` appended to one month."""

    first: int
    last: int
    month_folder: str

    @property
    def name(self) -> str:
        return f"{self.first}_{self.last}"

    @property
    def path(self) -> str:
        return f"{self.month_folder}/batches={self.name}"


@dataclass(frozen=True)
class MonthlyLog:
    """A log partitioned by `month`, with rows tagged by `batch` and files sorted by `order`.

    Late data keeps arriving for old months, so without compaction their file counts would grow
    without bound. Compaction writes a new chunk that supersedes the chunks it covers. Nothing is
    deleted, so active readers are unaffected and the log can be read as of any batch. The caller
    must track the last complete batch. Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str
    schema: str
    order: Sequence[str]
    max_pieces: int = MAX_CHUNKS

    def append(self, df: DataFrame, batch_id: int, in_bulk: bool = False) -> DataFrame:
        """Append the next batch, or overwrite the last one on retry, and return the written rows.

        Set `in_bulk` to skip the shuffle when each task has enough rows to write its own files.
        """
        batch_cols = {
            "batch": F.lit(batch_id),
            "batches": F.lit(f"{batch_id}_{batch_id}"),
        }
        self._write(df.withColumns(batch_cols), in_bulk)
        new_chunks = [
            LogChunk(batch_id, batch_id, folder) for folder in self._month_folders()
        ]
        new_chunks = [
            chunk for chunk in new_chunks if files.exists(self.spark, chunk.path)
        ]
        compacted_dfs = [
            self._read(chunks).withColumn(
                "batches", F.lit(chunks[0]._replace(last=batch_id).name)
            )
            for chunks in map(self._to_merge, new_chunks)
            if chunks
        ]
        if compacted_dfs:
            self._write(reduce(DataFrame.union, compacted_dfs))
        return self._read(new_chunks)

    def read(self, last_batch: int, months: Container[int] | None = None) -> DataFrame:
        """Read the log as of `last_batch`. If `months` is given, list only those partitions."""
        return self._read(self.pieces(last_batch, months))

    def pieces(
        self, last_batch: int, months: Container[int] | None = None
    ) -> list[LogChunk]:
        """Return the chunks that `read` scans for the same arguments."""
        folders = self._month_folders(months)
        return [
            chunk for folder in folders for chunk in self._uncovered(folder, last_batch)
        ]

    def _month_folders(self, months: Container[int] | None = None) -> list[str]:
        """List the partition folders for `months` (default: all, including the null partition)."""
        parts = (name.partition("=") for name in files.names_in(self.spark, self.path))
        return [
            f"{self.path}/month={month}"
            for column, _, month in parts
            if column == "month"
            and (months is None or (month.isdigit() and int(month) in months))
        ]

    def _uncovered(self, folder: str, last_batch: int) -> list[LogChunk]:
        """Return a month's chunks as of `last_batch`, oldest first, excluding superseded ones."""
        parts = (name.partition("=") for name in files.names_in(self.spark, folder))
        ranges = [
            map(int, value.split("_"))
            for column, _, value in parts
            if column == "batches"
        ]
        all_chunks = [LogChunk(*batch_range, folder) for batch_range in ranges]
        active = []
        for chunk in sorted(all_chunks, key=lambda chunk: (chunk.first, -chunk.last)):
            if chunk.last <= last_batch and (
                not active or chunk.first > active[-1].last
            ):
                active.append(chunk)
        return active

    def _to_merge(self, new_chunk: LogChunk) -> list[LogChunk]:
        """Select the most recent chunks to compact, oldest first, if a month exceeds `max_pieces`.

        An older chunk is included only if it is no larger than the newer ones combined, so a few
        late rows never trigger a rewrite of most of the month. The selection depends only on
        earlier batches, so it is deterministic across retries.
        """
        existing = self._uncovered(new_chunk.month_folder, new_chunk.last - 1)
        if len(existing) < self.max_pieces:
            return []
        sizes = [files.size(self.spark, chunk.path) for chunk in existing]
        start = len(existing) - 1
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return [*existing[start:], new_chunk]

    def _read(self, chunks: Sequence[LogChunk]) -> DataFrame:
        empty_df = create_small_df(self.spark, [], self.schema)
        if not chunks:
            return empty_df
        reader = self.spark.read.schema(f"{self.schema}, batches string")
        df = reader.option("basePath", self.path).parquet(
            *[chunk.path for chunk in chunks]
        )
        return df.select(*empty_df.columns)

    def _write(self, df: DataFrame, in_bulk: bool = False) -> None:
        partitioned_df = df if in_bulk else df.hint("rebalance", "month")
        sorted_df = partitioned_df.sortWithinPartitions("month", "batches", *self.order)
        overwrite_partitions(sorted_df, self.path, "month", "batches")


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path, compression="zstd")
