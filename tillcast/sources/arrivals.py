"""Detection of new and modified input files for incremental processing."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.tables import Tables, create_small_df

FILE_SCHEMA = "path string, length bigint, modificationTime timestamp"


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the path, length and modification time of each file under `paths` without opening it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select("path", "length", "modificationTime")


def compute_files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hex digest that changes when a file under `paths` is added, removed or rewritten."""
    digest = list_files(spark, *paths).agg(F.bit_xor(F.xxhash64("*"))).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


class ProcessedFileLog:
    """A log of the given tables' files, with each file's metadata when it was last processed.

    A file counts as rewritten when its length or modification time differs. Missing files are
    assumed to have been archived. As with any Spark read, the file names are held in memory on
    the driver.
    """

    def __init__(self, tables: Tables, path: str, *names: str):
        self.tables, self.names = tables, names
        self.noted = KeyedTable(tables.spark, path, FILE_SCHEMA, ["path"])

    def unseen(self) -> list[dict]:
        """Return new or modified files, each with its `table` and an `is_rewritten` flag."""
        spark = self.tables.spark
        get_path = self.tables.path
        listing_dfs = [
            list_files(spark, get_path(n)).withColumn("table", F.lit(n))
            for n in self.names
        ]
        metadata = F.struct("length", "modificationTime")
        processed_df = self.noted.read().select("path", metadata.alias("noted"))
        joined_df = reduce(DataFrame.union, listing_dfs).join(
            processed_df, "path", "left"
        )
        pending_df = joined_df.filter(~metadata.eqNullSafe(F.col("noted")))
        pending_df = pending_df.withColumn("is_rewritten", F.isnotnull("noted")).drop(
            "noted"
        )
        return pending_df.toArrow().to_pylist()

    def rows_of(self, chosen: Sequence[Mapping]) -> list[DataFrame]:
        """Read the given files into one DataFrame per table."""
        return [
            self.tables.read_files(
                name, [file["path"] for file in chosen if file["table"] == name]
            )
            for name in self.names
        ]

    def note(self, files: Sequence[Mapping]) -> None:
        """Mark the given files as processed."""
        if files:
            self.noted.commit(
                create_small_df(self.tables.spark, files, FILE_SCHEMA).coalesce(1)
            )

    @contextmanager
    def streaming(self, pending_files: Sequence[Mapping]) -> Iterator[None]:
        """Log the files consumed by a stream in the block, since streams track only file names.

        `pending_files` are logged up front because an interrupted stream may have consumed some.
        The stream may also consume files that arrive after the listing, so those are logged on exit.
        """
        self.note(pending_files)
        yield
        self.note([file for file in self.unseen() if not file["is_rewritten"]])


@contextmanager
def new_rows(tables: Tables, log_path: str, *names: str) -> Iterator[list[DataFrame]]:
    """Yield one DataFrame per table with the rows of its new or rewritten files.

    Files are marked as processed only if the block succeeds, so they are reread after a failure.
    """
    file_log = ProcessedFileLog(tables, log_path, *names)
    pending_files = file_log.unseen()
    yield file_log.rows_of(pending_files)
    file_log.note(pending_files)
