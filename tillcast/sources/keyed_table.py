"""Upserts and deletes on plain Parquet, at a cost proportional to the size of the change."""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.dedupe import get_latest_rows
from tillcast.sources import files
from tillcast.sources.tables import create_small_df
from tillcast.sources.versions import SNAPSHOT, VersionStore

# Version kinds besides a snapshot: one commit's changes, or all changes since the last snapshot.
CHANGES = "changes"
MERGED = "merged"

# Target bucket size, and bounds on the bucket count, for a bucketed table.
BUCKET_BYTES = 64 << 20
MIN_BUCKETS = 8
MAX_BUCKETS = 65_536

# Rows are written without a shuffle only if the output files average at least this many rows.
MIN_FILE_ROWS = 20_000

BUCKET = "_bucket"
BUCKET_COUNT = "_BUCKETS-"


class BucketSpec(NamedTuple):
    """The key column used to hash-bucket a table, and the table's expected size.

    In a large table, integer keys that differ only in their lowest `run_bits` bits share a bucket.
    """

    column: str
    expected_bytes: int = 0
    run_bits: int = 0


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot followed by change sets.

    A commit writes only the changed rows, and a read applies them to the snapshot. Once there are
    `max_changes` change sets, the next commit compacts them, or writes a new snapshot if they
    exceed `rewrite_share` of the old one's size. Commits are atomic and depend only on
    lower-numbered commits, so retrying one with the same number is idempotent. Keys are never null.

    With a bucket spec in `division`, every version has one directory per bucket, so reads can prune
    buckets. The first commit fixes the bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 16,
        rewrite_share: float = 0.25,
        division: BucketSpec | None = None,
    ):
        self.spark = spark
        self.versions = VersionStore(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_changes = max_changes
        self.rewrite_share = rewrite_share
        self.division = division

    def last_commit(self) -> int | None:
        """Return the latest commit number, or None if the table has no commits."""
        latest = self.versions.latest()
        return None if latest is None else latest.number

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state just before commit number `before`.

        For a bucketed table, only the buckets that the rows of `near` hash to are read.
        """
        buckets, (snapshot_path, change_sets) = None, self._layers(before)
        if snapshot_path and self.division and near is not None:
            buckets = {
                bucket for (bucket,) in near.select(self._bucket()).distinct().collect()
            }
        snapshot_dirs = self._folders([snapshot_path] if snapshot_path else [], buckets)
        if not (change_dirs := self._folders(change_sets, buckets)):
            return self._copy(snapshot_dirs)

        changed_buckets = set(change_dirs.values())
        unchanged_dirs = {
            path
            for path, bucket in snapshot_dirs.items()
            if bucket not in changed_buckets
        }
        changes_df = self._changes(change_dirs)
        unchanged_df = self._copy(snapshot_dirs.keys() - unchanged_dirs).join(
            changes_df, self.keys, "left_anti"
        )
        if len(change_sets) > 1:
            changes_df = get_latest_rows(changes_df, self.keys, ["_commit"])
        return reduce(
            DataFrame.unionByName,
            [self._present(changes_df), unchanged_df, self._copy(unchanged_dirs)],
        )

    def commit(
        self,
        df: DataFrame,
        number: int | None = None,
        removed: Column | None = None,
        in_order: Column | None = None,
        task_rows: Column | None = None,
    ) -> None:
        """Upsert `df`, which must have unique keys, and delete the keys where `removed` is true.

        `in_order` marks rows that are cheap to read twice and likely to be clustered by bucket. If
        they are, they are written without a shuffle. `task_rows` is a constant estimate of the
        number of such rows per task, which can avoid the scan that checks their clustering.
        """
        number = self.versions.next_number() if number is None else number
        changes_df = df.select(
            *self.schema.names,
            F.lit(number).cast("bigint").alias("_commit"),
            (F.lit(False) if removed is None else removed.eqNullSafe(True)).alias(
                "_removed"
            ),
            (F.lit(False) if in_order is None else in_order.eqNullSafe(True)).alias(
                "_in_order"
            ),
            (F.lit(0) if task_rows is None else task_rows).alias("_task_rows"),
        )
        snapshot_path, change_sets = self._layers(number)
        kind = self._next_kind(snapshot_path, change_sets)
        needs_compaction = kind != CHANGES and snapshot_path is not None
        clustered_df = None
        if (
            in_order is not None
            and not needs_compaction
            and self._fill_files(changes_df.filter("_in_order"))
        ):
            changes_df, clustered_df = changes_df.filter(
                "NOT _in_order"
            ), changes_df.filter("_in_order")
        output_df = changes_df.drop("_in_order", "_task_rows")
        if needs_compaction:
            # `df` may be a stateful micro-batch, which must not be read twice in one query plan.
            output_df = output_df.unionByName(self._changes(self._folders(change_sets)))
            if kind == SNAPSHOT:
                snapshot_df = self._copy(self._folders([snapshot_path]))
                snapshot_df = snapshot_df.selectExpr(
                    "*", "-1L AS _commit", "false AS _removed"
                )
                output_df = output_df.unionByName(snapshot_df)
            output_df = get_latest_rows(output_df, self.keys, ["_commit"])
        if kind == SNAPSHOT:
            output_df = self._present(output_df)
        writer = output_df.write
        if self.division:
            bucketed_df = output_df.withColumn(BUCKET, self._bucket()).hint(
                "rebalance", BUCKET
            )
            if clustered_df is not None:
                bucketed_df = bucketed_df.union(
                    clustered_df.select(*output_df.columns, self._bucket())
                )
            writer = bucketed_df.write.partitionBy(BUCKET)
        with self.versions.writing(number, kind) as version_path:
            writer.parquet(version_path, compression="zstd")

    def _is_large(self) -> bool:
        return bool(self.division) and self.division.expected_bytes >= BUCKET_BYTES

    def _fill_files(self, df: DataFrame) -> bool:
        """Return whether `df` can be written unshuffled without producing many small files.

        Tasks with enough rows to fill a file in every bucket are excluded from the scan.
        """
        if not self._is_large():
            return False
        n_buckets, _ = self._bucketing()
        small_tasks_df = df.filter(F.col("_task_rows") < n_buckets * MIN_FILE_ROWS)
        task_buckets_df = small_tasks_df.select(
            F.spark_partition_id().alias("task"), self._bucket().alias(BUCKET)
        )
        avg_file_rows = (
            task_buckets_df.groupBy("task", BUCKET)
            .count()
            .agg(F.avg("count"))
            .first()[0]
        )
        return avg_file_rows is None or avg_file_rows >= MIN_FILE_ROWS

    def _bucketing(self) -> tuple[int, int]:
        """Return the bucket count and the number of low-order key bits ignored when hashing."""
        path = self.versions.path
        markers = [
            name
            for name in files.names_in(self.spark, path)
            if name.startswith(BUCKET_COUNT)
        ]
        if markers:
            n_buckets, _, shift_bits = (
                markers[0].removeprefix(BUCKET_COUNT).partition("-")
            )
            n_buckets = int(n_buckets)
            shift_bits = int(shift_bits or 0)
        else:
            n_buckets = min(
                max(self.division.expected_bytes // BUCKET_BYTES, MIN_BUCKETS),
                MAX_BUCKETS,
            )
            shift_bits = self.division.run_bits if self._is_large() else 0
            files.mark(self.spark, f"{path}/{BUCKET_COUNT}{n_buckets}-{shift_bits}")
        return n_buckets, shift_bits

    def _bucket(self) -> Column:
        n_buckets, shift_bits = self._bucketing()
        hash_key = (
            F.shiftright(self.division.column, shift_bits)
            if shift_bits
            else self.division.column
        )
        return F.pmod(F.xxhash64(hash_key), F.lit(n_buckets))

    def _folders(
        self, version_paths: list[str], buckets: set[int] | None = None
    ) -> dict[str, int]:
        """Map the versions' data directories to bucket IDs, optionally restricted to `buckets`."""
        if not self.division:
            return dict.fromkeys(version_paths, 0)
        bucket_by_path = {
            f"{version_path}/{name}": int(name.removeprefix(f"{BUCKET}="))
            for version_path in version_paths
            for name in files.names_in(self.spark, version_path)
            if name.startswith(f"{BUCKET}=")
        }
        return {
            path: bucket
            for path, bucket in bucket_by_path.items()
            if buckets is None or bucket in buckets
        }

    def _next_kind(self, snapshot_path: str | None, change_sets: list[str]) -> str:
        if snapshot_path is None:
            return SNAPSHOT
        if len(change_sets) < self.max_changes:
            return CHANGES
        change_bytes = sum(files.size(self.spark, path) for path in change_sets)
        return (
            SNAPSHOT
            if change_bytes > self.rewrite_share * files.size(self.spark, snapshot_path)
            else MERGED
        )

    def _layers(self, before: int | None) -> tuple[str | None, list[str]]:
        """Return the paths of the latest snapshot and of the change sets that apply to it."""
        change_sets = []
        for version in self.versions.newest_first(before):
            if version.kind == SNAPSHOT:
                return version.path, change_sets
            change_sets.append(version.path)
            if version.kind == MERGED and (
                snapshot := self.versions.latest(version.number, SNAPSHOT)
            ):
                return snapshot.path, change_sets
        if change_sets:
            raise FileNotFoundError(
                f"{self.versions.path} has changes but no whole copy"
            )
        return None, []

    def _copy(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(paths))

    def _changes(self, paths: Collection[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_commit", "long")
            .add("_removed", "boolean")
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _present(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("NOT _removed").select(*self.schema.names)
