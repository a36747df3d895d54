"""Line-level deduplication: remove lines shared by many documents, e.g. menus and legal notices."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.columns import (
    WHITESPACE,
    bind_once,
    lower_ascii,
    coalesce_empty,
    get_unique_column_name,
    expand_struct,
)
from tillcast.llm.tables import hint_hash_join_if_small, write_and_reload
from tillcast.operators.skew import MAX_HOT_KEYS, ROWS_PER_SHARE
from tillcast.sources import files
from tillcast.sources.tables import create_small_df
from tillcast.sources.versions import COMMIT_MARKER
from tillcast.sources.workspace import checkpoint_reliably, get_shared_folder

MIN_DOCUMENTS = 10

# Approximate hash table footprint per document and per line number.
DOCUMENT_BYTES = 144
NUMBER_BYTES = 4

RUN_SCHEMA = "line_hash binary, n_documents bigint"
RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-[0-9a-f]+")


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = 1,
    n_batches: int = 4,
) -> DataFrame:
    """Remove repeated lines from each `text`, and add `n_lines` and `n_dropped` columns.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least `min_chars` characters that occurs in at least
    `min_documents` documents is dropped from all of them. The corpus is added to a `LineIndex` in
    `n_batches` batches and cleaned afterwards, so the result does not depend on the batching.

    A null or empty text counts as one empty line, and a text that loses every line becomes empty.
    Texts are never truncated. A document is identified by its (possibly null) `doc_id` and its
    text: duplicate rows are counted once, and all are retained. Existing columns with an output
    column's name are overwritten. Empty input gives empty output.
    """
    spark = docs.sparkSession
    with files.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        index = LineIndex(spark, f"{temp_dir}/index", min_documents)
        batch_col = F.pmod(F.xxhash64("document"), F.lit(n_batches))
        lines = hash_lines(docs, min_chars).withColumn("batch", batch_col)
        lines = write_and_reload(lines, f"{temp_dir}/lines", "batch")
        for batch_id in range(n_batches):
            index.add(lines.filter(F.col("batch") == batch_id), batch_id)
        return index.clean(docs, lines)


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return each line's `document`, `line_no` and 128-bit `line_hash` (null if too short)."""

    def hash_line(line: Column) -> Column:
        return F.when(F.length(line) >= min_chars, F.unhex(F.md5(line)))

    lines = F.split(lower_ascii(coalesce_empty()), "\n")
    hashes = F.transform(
        lines, lambda line: bind_once(F.btrim(line, F.lit(WHITESPACE)), hash_line)
    )
    keyed_df = docs.select(_document_key().alias("document"), "text")
    return keyed_df.select(
        "document", F.posexplode(hashes).alias("line_no", "line_hash")
    )


class SortedRun(NamedTuple):
    """An immutable, bucketed and sorted table of line counts for batches `first` to `last`."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


class LineIndex:
    """An LSM-style index of document counts per line hash, stored as levelled sorted runs.

    Each batch is anti-joined to the runs with a sort-merge join, so lines already known to be
    repeated are not stored again. The rest is written as a level-0 run. `fan_in` runs of one level
    are compacted into one run of the next. All runs share the same bucketing, so merging them needs
    no shuffle.

    A run is active from its commit until a compaction supersedes it; runs are never deleted. The
    index assumes a single writer at a time, and that each document appears in only one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = MIN_DOCUMENTS,
        fan_in: int = 4,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = f"{path}/from{min_documents}documents"
        self.min_documents = min_documents
        self.fan_in = fan_in

    def ingest(self, docs: DataFrame, batch_id: int, min_chars: int = 1) -> DataFrame:
        """Index a batch of documents and return them without the lines known to be repeated."""
        with files.temporary_folder(
            self.spark, get_shared_folder(self.spark)
        ) as temp_dir:
            lines = write_and_reload(hash_lines(docs, min_chars), temp_dir)
            self.add(lines, batch_id)
            return self.clean(docs, lines)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch's `hash_lines` output, unless this or a later batch is already indexed."""
        runs = self.runs()
        if not runs or runs[-1].last < batch_id:
            shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
            n_buckets = runs[0].buckets if runs else int(shuffle_partitions)
            counts = lines.filter("line_hash IS NOT NULL").groupBy("line_hash")
            counts = counts.agg(F.count_distinct("document").alias("n_documents"))
            new_counts = counts.join(
                self.repeated().hint("merge"), "line_hash", "left_anti"
            )
            runs.append(self._write(new_counts, 0, batch_id, batch_id, n_buckets))
        while len(runs) >= self.fan_in and runs[-self.fan_in].level == runs[-1].level:
            oldest, *_, newest = runs_to_compact = runs[-self.fan_in :]
            run_metadata = oldest.level + 1, oldest.first, newest.last, oldest.buckets
            runs[-self.fan_in :] = [
                self._write(self._totals(runs_to_compact), *run_metadata)
            ]

    def clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove repeated lines from `docs`, given their `hash_lines` output.

        Only hashes and line numbers are joined to the runs. Texts are shuffled at most once, in the
        final join.
        """
        retained_df = self._unrepeated(lines.filter("line_hash IS NOT NULL"))
        retained_df = retained_df.unionByName(lines.filter("line_hash IS NULL"))
        join_key = get_unique_column_name(docs, "document")
        line_nos_col = get_unique_column_name(docs, "kept_lines")
        retained_df = retained_df.groupBy(F.col("document").alias(join_key))
        retained_df = checkpoint_reliably(
            retained_df.agg(F.sort_array(F.collect_set("line_no")).alias(line_nos_col))
        )
        n_bytes = retained_df.agg(
            F.sum(DOCUMENT_BYTES + NUMBER_BYTES * F.size(line_nos_col))
        ).first()[0]
        retained_df = hint_hash_join_if_small(retained_df, n_bytes or 0)

        def rebuild_text(doc_lines: Column) -> Column:
            line_nos = F.coalesce(line_nos_col, F.array())
            return F.struct(
                F.concat_ws("\n", F.transform(line_nos, lambda i: doc_lines[i])).alias(
                    "text"
                ),
                F.size(doc_lines).cast("bigint").alias("n_lines"),
                (F.size(doc_lines) - F.size(line_nos))
                .cast("bigint")
                .alias("n_dropped"),
            )

        joined_df = docs.withColumn(join_key, _document_key()).join(
            retained_df, join_key, "left"
        )
        return expand_struct(
            joined_df, bind_once(F.split(coalesce_empty(), "\n"), rebuild_text)
        ).drop(join_key, line_nos_col)

    def repeated(self) -> DataFrame:
        """Return the `line_hash` of every line that occurs in at least `min_documents` documents."""
        totals = self._totals(self.runs())
        return totals.filter(F.col("n_documents") >= self.min_documents).select(
            "line_hash"
        )

    def runs(self) -> list[SortedRun]:
        """Return the active runs (committed and not superseded), oldest first."""
        all_runs = [
            SortedRun(*map(int, match.groups()), f"{self.path}/{name}")
            for name in files.names_in(self.spark, self.path)
            if (match := RUN_NAME_PATTERN.fullmatch(name))
        ]
        active_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = active_runs and run.first <= active_runs[-1].last
            if not is_superseded and files.exists(
                self.spark, f"{run.path}/{COMMIT_MARKER}"
            ):
                active_runs.append(run)
        return active_runs

    def _unrepeated(self, lines: DataFrame) -> DataFrame:
        """Filter out repeated lines, using a bounded broadcast join for hot keys to avoid skew."""
        repeated = self.repeated().hint("merge")
        hot_keys = (
            lines.groupBy("line_hash").count().filter(F.col("count") > ROWS_PER_SHARE)
        )
        hot_keys = hot_keys.join(repeated, "line_hash", "left_semi")
        hot_keys = hot_keys.orderBy(F.desc("count"), "line_hash").limit(MAX_HOT_KEYS)
        remaining_df = lines.join(F.broadcast(hot_keys), "line_hash", "left_anti")
        return remaining_df.join(repeated, "line_hash", "left_anti")

    def _totals(self, runs: list[SortedRun]) -> DataFrame:
        if not runs:
            return create_small_df(self.spark, [], RUN_SCHEMA)
        return (
            self._read(runs)
            .groupBy("line_hash")
            .agg(F.sum("n_documents").alias("n_documents"))
        )

    def _write(
        self,
        counts: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> SortedRun:
        path = f"{self.path}/level{level}-batches{first_batch}to{last_batch}-buckets{n_buckets}-{uuid4().hex}"
        writer = counts.repartition(n_buckets, "line_hash").write.bucketBy(
            n_buckets, "line_hash"
        )
        with self._table_name() as name:
            writer.sortBy("line_hash").saveAsTable(name, "parquet", path=path)
        files.mark(self.spark, f"{path}/{COMMIT_MARKER}")
        return SortedRun(level, first_batch, last_batch, n_buckets, path)

    def _read(self, runs: list[SortedRun]) -> DataFrame:
        """Read the runs as one bucketed table, so each task reads the same bucket of every run.

        A union of bucketed Parquet scans does not work: Spark 4.1 treats the result as bucketed
        without co-locating the buckets.
        """
        folders = ",".join(run.path.rpartition("/")[2] for run in runs)
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash)"
                f" SORTED BY (line_hash) INTO {runs[0].buckets} BUCKETS LOCATION {{path}}",
                path=f"{self.path}/{{{folders}}}",
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, and drop the table on exit.

        Spark tracks bucketing only in its catalog. Dropping the table leaves its files in place.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _document_key() -> Column:
    return F.struct(F.col("doc_id"), F.xxhash64(coalesce_empty()).alias("text_hash"))
