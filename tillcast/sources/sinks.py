"""Idempotent Parquet sinks: rerunning a write does not duplicate rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources import files
from tillcast.sources.tables import create_small_df

DAY_PARTITION_PREFIX = "as_of="


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table with `rows` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return _read(rows.sparkSession, path, rows.schema)


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by `as_of`, in which each run overwrites only its own partitions."""

    spark: SparkSession
    path: str

    def days(self) -> list[date]:
        """List the table's partition dates."""
        names = [
            n
            for n in files.names_in(self.spark, self.path)
            if n.startswith(DAY_PARTITION_PREFIX)
        ]
        return [
            date.fromisoformat(name.removeprefix(DAY_PARTITION_PREFIX))
            for name in names
        ]

    def read(self, schema: StructType, days: Sequence[date] | None = None) -> DataFrame:
        df = _read(self.spark, self.path, schema)
        return df if days is None else df.filter(F.col("as_of").isin(list(days)))

    def replace(self, rows: DataFrame, days: Sequence[date] | None = None) -> DataFrame:
        """Overwrite the partitions present in `rows` and read back `days` (default: all).

        Spark stages the new files and swaps them in on job commit, so a failed run leaves the
        existing data intact. Dynamic overwrite skips partitions with no new rows, so any of `days`
        left unchanged are truncated afterwards.
        """
        folders = [f"{self.path}/{DAY_PARTITION_PREFIX}{day}" for day in days or ()]
        previous_files = {
            folder: files.names_in(self.spark, folder) for folder in folders
        }
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("as_of").parquet(self.path)
        for folder, names in previous_files.items():
            if names and names == files.names_in(self.spark, folder):
                empty_df = create_small_df(self.spark, [], rows.drop("as_of").schema)
                empty_df.write.mode("overwrite").parquet(folder)
        return self.read(rows.schema, days)


def overwrite_day_partition(rows: DataFrame, path: str, as_of: date) -> DataFrame:
    """Overwrite one partition of a `DayPartitionedTable` with `rows` and read it back."""
    return DayPartitionedTable(rows.sparkSession, path).replace(rows, [as_of])
