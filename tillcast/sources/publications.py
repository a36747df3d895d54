"""Atomic multi-table publishing, so that readers never see a mix of old and new data.

All tables are written first, then a single marker commits them as one version. A reader resolves
the latest version once and reads every table from it. Nothing is overwritten, so its snapshot
stays valid as later versions are published. Only one writer at a time is supported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.skew import prefilter_by_keys, salted_join
from tillcast.sources import files
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.sinks import DAY_PARTITION_PREFIX, DayPartitionedTable
from tillcast.sources.versions import VersionStore
from tillcast.sources.workspace import run_concurrently

BASIS_MARKER_PREFIX = "_BASIS-"


@dataclass(frozen=True)
class DailyPublisher:
    """A publisher for tables partitioned by `as_of`. Each run fully replaces one day."""

    spark: SparkSession
    path: str

    def publish(
        self, as_of: date, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Atomically publish `tables` for `as_of` and return the written tables by name."""
        versions = self._of_day(as_of)
        with versions.writing(versions.next_number()) as folder:
            writes = [
                partial(tables[name].write.parquet, f"{folder}/{name}")
                for name in tables
            ]
            run_concurrently(self.spark, *writes)
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
            for name, df in tables.items()
        }

    def read(self, days: Sequence[date] | None = None) -> dict[str, DataFrame]:
        """Return the tables by name, using the latest version of each of `days` (default: all)."""
        days = (
            DayPartitionedTable(self.spark, self.path).days() if days is None else days
        )
        paths_by_table: dict[str, list[str]] = {}
        for version in filter(None, (self._of_day(day).latest() for day in days)):
            for name in files.names_in(self.spark, version.path):
                if not name.startswith(("_", ".")):
                    paths_by_table.setdefault(name, []).append(f"{version.path}/{name}")
        return {
            name: self.spark.read.parquet(*paths)
            for name, paths in paths_by_table.items()
        }

    def _of_day(self, as_of: date) -> VersionStore:
        return VersionStore(self.spark, f"{self.path}/{DAY_PARTITION_PREFIX}{as_of}")


class IncrementalPublisher:
    """A publisher for keyed tables whose rows are replaced per value of the `owner` column.

    Each version commits only the affected owners' rows, using the same commit number in every
    table. Commits beyond the latest published version are invisible and are superseded by the next
    attempt. Each table's last key column is used as the salt for skewed owners.
    """

    def __init__(
        self, spark: SparkSession, path: str, owner: str, **tables: KeyedTable
    ):
        self.spark = spark
        self.owner = owner
        self.tables = tables
        self.editions = VersionStore(spark, path)

    def read(self) -> dict[str, DataFrame]:
        """Return the latest published tables by name. They are empty before the first publish."""
        next_version = self.editions.next_number()
        return {name: table.read(next_version) for name, table in self.tables.items()}

    def is_empty(self) -> bool:
        """Return True if no version has been published yet."""
        return self.editions.latest() is None

    def is_based_on(self, basis: str) -> bool:
        """Return True if the latest version was published with `basis`, or if none exists."""
        latest = self.editions.latest()
        return latest is None or files.exists(
            self.spark, f"{latest.path}/{BASIS_MARKER_PREFIX}{basis}"
        )

    def publish(
        self,
        updates: Mapping[str, DataFrame],
        owners: DataFrame | None = None,
        basis: str = "",
    ) -> None:
        """Upsert `updates` and delete all other rows of the distinct `owners` (default: all)."""
        number = self.editions.next_number()

        def replace_rows(name: str) -> None:
            table = self.tables[name]
            upserts_df = updates[name]
            current_df = table.read(number, near=owners)
            if owners is not None and number > 0:
                current_df = prefilter_by_keys(current_df, owners, [self.owner])
                current_df = salted_join(current_df, owners, self.owner, table.keys[-1])
            deletes_df = current_df.select(*table.keys).join(
                upserts_df, table.keys, "left_anti"
            )
            deletes_df = deletes_df.withColumn("is_withdrawn", F.lit(True))
            changes = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
            table.commit(changes, number, removed=F.col("is_withdrawn"))

        with self.editions.writing(number) as folder:
            run_concurrently(
                self.spark, *[partial(replace_rows, name) for name in self.tables]
            )
            files.mark(self.spark, f"{folder}/{BASIS_MARKER_PREFIX}{basis}")
