"""Streaming sources that need preprocessing: facts with corrections, and CSV files with headers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files
from tillcast.sources.arrivals import ProcessedFileLog
from tillcast.sources.csv_exports import VALIDATED_LINE_SCHEMA, validate_export_files
from tillcast.sources.headed_csv import CSV_GLOB
from tillcast.sources.ledgers import FactLedger, fact_stats_aggregates
from tillcast.sources.sinks import replace_table
from tillcast.sources.tables import Tables, create_file_stream_reader
from tillcast.sources.workspace import run_concurrently, small_tasks, staged
from tillcast.streaming.runner import drain, create_batch_writer

FEEDS = ("offer_revenue", "revenue_corrections")

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def process_change_feeds(
    tables: Tables,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
) -> None:
    """Merge new fact and correction files into the ledger under `folder`, in micro-batches.

    `batch_handler` receives each batch's `ledger_changes` and its batch ID. Changes are computed
    against the commits with a lower ID, so a batch replayed after a restart has the same changes.

    A file stream processes each path only once, but an export may be rewritten in place as it
    grows. Rows of such a file that change the ledger are written to a landing folder next to the
    ledger and streamed from there.
    """
    spark = tables.spark
    n_bytes = tables.size("offer_revenue")
    ledger = FactLedger(spark, f"{folder}/ledger", n_bytes)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_fact = F.isnull("correction_id")
        fact_stats = Observation()
        with staged(
            spark, batch_df.observe(fact_stats, *fact_stats_aggregates(is_fact))
        ) as staged_df:
            facts_df = staged_df.filter(is_fact)
            corrections_df = staged_df.filter(~is_fact)
            with ledger.changes(
                facts_df, corrections_df, batch_id, fact_stats.get
            ) as changes_df:
                tasks = [
                    partial(func, changes_df, batch_id)
                    for func in (ledger.apply, batch_handler)
                ]
                run_concurrently(spark, *tasks)

    file_log = ProcessedFileLog(tables, f"{folder}/taken_files", *FEEDS)
    unprocessed_files = file_log.unseen()
    if rewritten_files := [file for file in unprocessed_files if file["is_rewritten"]]:
        _append_changed_rows(
            ledger, *file_log.rows_of(rewritten_files), f"{folder}/rewritten/news"
        )

    feeds_df = _union_feeds(*[tables.stream(feed, files_per_batch) for feed in FEEDS])
    landed_df = (
        create_file_stream_reader(spark)
        .schema(feeds_df.schema)
        .parquet(f"{folder}/rewritten/*")
    )
    with file_log.streaming(unprocessed_files), small_tasks(spark, n_bytes):
        drain(
            spark,
            create_batch_writer(
                feeds_df.union(landed_df), f"{folder}/checkpoint", merge_batch
            ),
        )


def read_export_stream(
    spark: SparkSession, csv_dir: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of the lines of the CSV files in `csv_dir`, with their validation results.

    A stream has a fixed schema, but each file has its own. The source stream therefore carries only
    the paths of new files, which are parsed using their headers and written to `folder`. Lines
    cannot be numbered across batches, so `row_seq` combines the file name with a `line_id` that
    increases within the file.
    """

    def ingest_files(batch_df: DataFrame, batch_id: int) -> None:
        paths = [files.literal(path) for (path,) in batch_df.collect()]
        replace_table(validate_export_files(spark, paths), f"{folder}/lines/{batch_id}")

    reader = create_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    paths_df = reader.load(
        csv_dir, "binaryFile", BINARY_FILE_SCHEMA, pathGlobFilter=CSV_GLOB
    ).select("path")
    drain(spark, create_batch_writer(paths_df, f"{folder}/checkpoint", ingest_files))
    landed_df = (
        create_file_stream_reader(spark)
        .schema(VALIDATED_LINE_SCHEMA)
        .parquet(f"{folder}/lines/*")
    )
    return landed_df.withColumn("row_seq", F.struct("file_name", "line_id"))


def _union_feeds(facts_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Union facts and corrections. Fact rows have a null `correction_id`."""
    return facts_df.unionByName(corrections_df.drop("reason"), allowMissingColumns=True)


def _append_changed_rows(
    ledger: FactLedger, facts_df: DataFrame, corrections_df: DataFrame, path: str
) -> None:
    """Append only the rows that change the ledger to `path`. Duplicate appends are harmless."""
    with ledger.changes(facts_df, corrections_df) as changes_df:
        new_facts_df = changes_df.filter("is_new_fact").select("row_seq", "original.*")
        latest_corrections_df = changes_df.filter("correction IS NOT NULL").select(
            "row_seq", "correction.*"
        )
        _union_feeds(new_facts_df, latest_corrections_df).write.mode("append").parquet(
            path
        )
