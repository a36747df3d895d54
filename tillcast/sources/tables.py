"""Input table schemas, with batch, streaming and size-limited readers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillcast.sources import files

FACT_VALUES_SCHEMA = (
    "market_id bigint, report_date date, subscription_type bigint, revenue decimal(18,2),"
    " flag boolean"
)
FACT_SCHEMA = f"row_seq bigint, {FACT_VALUES_SCHEMA}, loaded_at timestamp"

SCHEMAS = {
    "offer_revenue": FACT_SCHEMA,
    "drifting_revenue": FACT_SCHEMA,
    "revenue_csv_lines": "line_id bigint, market_id bigint, file_name string, line_text string",
    "revenue_corrections": (
        f"correction_id bigint, row_seq bigint, is_delete boolean, {FACT_VALUES_SCHEMA},"
        " issued_at timestamp, reason string"
    ),
    "forecast_requests": (
        "request_id bigint, market_id bigint, forecaster string, as_of date, n_days int,"
        " planned_flags array<boolean>, requested_at timestamp, remark string"
    ),
    "issued_forecasts": (
        "run_id bigint, market_id bigint, as_of date, model_name string, issued_at timestamp,"
        " predictions array<double>"
    ),
    "markets": "market_id bigint, market_name string, territory string",
    "recipients": "recipient_id bigint, market_id bigint, email string",
    "segment_map": "subscription_type bigint, segment string",
    "tree_nodes": (
        "tree bigint, node bigint, weight double, feature int, threshold double,"
        " left_child bigint, right_child bigint, leaf_value double"
    ),
    "segment_scalers": (
        "segment string, x_centre array<double>, x_scale array<double>, y_centre double,"
        " y_scale double"
    ),
    "segment_networks": (
        "segment string, layers array<struct<w: array<array<double>>, b: array<double>>>,"
        " out_w array<double>, out_b double"
    ),
    "report_templates": "template_name string, sender string, body string",
}


@dataclass(frozen=True)
class Tables:
    """A folder of input tables, each stored as a file or folder named `<table>.parquet`.

    Tables not listed in `SCHEMAS` are read with the fact schema.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def schema(self, name: str) -> str:
        return SCHEMAS.get(name, FACT_SCHEMA)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read only the given files of a table."""
        if not paths:
            return create_small_df(self.spark, [], self.schema(name))
        reader = self.spark.read.schema(self.schema(name))
        if files.is_folder(self.spark, self.path(name)):
            reader = reader.option("basePath", self.path(name))
        return reader.parquet(*map(files.literal, paths))

    def size(self, name: str) -> int:
        """Return a table's size on disk in bytes."""
        return files.size(self.spark, self.path(name))

    def facts(self, before: date | None = None) -> DataFrame:
        """Read the revenue facts, optionally filtered to `report_date < before`."""
        facts = self.read("offer_revenue")
        return facts if before is None else facts.where(facts.report_date < before)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            self.schema(name)
        )
        # A plain path must be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def load_settings(df: DataFrame, name: str, max_rows: int) -> pa.Table:
    """Collect a settings or model table needed by every task, raising if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).toArrow()
    if len(rows) > max_rows:
        raise ValueError(
            f"{name} has more than {max_rows} rows, too many to send to every task"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, whose size the optimizer knows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
