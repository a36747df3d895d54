"""Versioned storage for model tables, and forecaster selection for jobs."""

from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.operators.forecasters import (
    Forecaster,
    FunctionForecaster,
    median_by_flag,
)
from tillcast.rules import CUSTOM, SEGMENTED, TOTAL
from tillcast.sources import files
from tillcast.sources.settings import (
    LAG_OFFSET_SCHEMA,
    LAG_OFFSETS_TABLE,
    load_lag_offsets,
    load_segment_models,
    load_trees,
    segmented_forecaster,
    total_forecaster,
)
from tillcast.sources.tables import SCHEMAS, Tables, create_small_df
from tillcast.sources.versions import VersionStore
from tillcast.sources.workspace import run_concurrently

MODEL_TABLES = ("tree_nodes", "segment_scalers", "segment_networks")

# A release is an empty marker file named after its UTC timestamp and version number.
RELEASE_TIME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


class ModelStore:
    """A versioned store for tree ensembles, per-segment networks and scalers, or both.

    Each version has the same layout as the input folder, so the same loaders work on either.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def save(
        self,
        trees: DataFrame | None = None,
        scalers: DataFrame | None = None,
        networks: DataFrame | None = None,
        lag_offsets: Mapping[str, int] | None = None,
        number: int | None = None,
        records: Mapping[str, DataFrame] | None = None,
    ) -> int:
        """Save the tables as version `number` (default: the next) and return the version number.

        `lag_offsets` holds the lag offset each forecaster was trained with, and `records` holds
        small tables of training metadata. The written models are validated by loading them before
        the version is committed, so a malformed model is rejected and never served.
        """
        if (scalers is None) != (networks is None):
            raise ValueError("networks and scalers must be stored together")
        outputs = {
            name: df.to(StructType.fromDDL(SCHEMAS[name]))
            for name, df in zip(MODEL_TABLES, (trees, scalers, networks))
            if df is not None
        }
        outputs |= {name: df.coalesce(1) for name, df in (records or {}).items()}
        if lag_offsets:
            rows = [
                {"forecaster": name, "lag_offset": n} for name, n in lag_offsets.items()
            ]
            outputs[LAG_OFFSETS_TABLE] = create_small_df(
                self.spark, rows, LAG_OFFSET_SCHEMA
            ).coalesce(1)
        loaders = {
            "tree_nodes": load_trees,
            "segment_networks": load_segment_models,
            LAG_OFFSETS_TABLE: load_lag_offsets,
        }
        number = self.versions.next_number() if number is None else number
        with self.versions.writing(number) as folder:
            target = Tables(self.spark, folder)
            writes = [
                partial(outputs[name].write.parquet, target.path(name))
                for name in outputs
            ]
            run_concurrently(self.spark, *writes)
            checks = [
                partial(load, target)
                for name, load in loaders.items()
                if name in outputs
            ]
            run_concurrently(self.spark, *checks)
        return number

    def is_empty(self) -> bool:
        return self.versions.latest() is None

    def has(self, number: int) -> bool:
        latest = self.versions.latest(number + 1)
        return latest is not None and latest.number == number

    def load(self, number: int | None = None) -> Tables:
        """Return the tables of version `number` (default: the latest committed version)."""
        version = self.versions.latest(None if number is None else number + 1)
        if version is None or number not in (None, version.number):
            raise FileNotFoundError(f"{self.versions.path} holds no such model version")
        return Tables(self.spark, version.path)

    def record(self, name: str, number: int | None = None) -> DataFrame:
        """Read one of the metadata tables (`records`) saved with a version."""
        return self.spark.read.parquet(self.load(number).path(name))

    def release(self, number: int, released_at: datetime) -> None:
        """Activate a version from `released_at` onward. Release an older version to roll back."""
        self.load(number)
        name = f"{released_at.astimezone(timezone.utc):{RELEASE_TIME_FORMAT}}-{number}"
        files.mark(self.spark, f"{self.versions.path}/releases/{name}")

    def releases(self) -> list[tuple[datetime, int]]:
        """Return `(timestamp, version)` for every release and rollback, in chronological order."""
        names = files.names_in(self.spark, f"{self.versions.path}/releases")
        parts = (name.split("-") for name in names)
        return sorted((datetime.fromisoformat(ts), int(number)) for ts, number in parts)

    def in_service(self) -> int | None:
        """Return the active version, or None if no release has taken effect yet."""
        released = [
            number for ts, number in self.releases() if ts <= datetime.now(timezone.utc)
        ]
        return released[-1] if released else None

    def in_service_at(self, timestamp: Column) -> Column:
        """Return the version active at `timestamp`, or the first release for any earlier time."""
        (_, first_version), *later_releases = self.releases()
        return F.coalesce(
            *[F.when(timestamp >= ts, n) for ts, n in reversed(later_releases)],
            F.lit(first_version),
        )


def resolve_model_tables(
    tables: Tables, model_dir: str | None, model_version: int | None
) -> Tables:
    """Return the model tables from the store at `model_dir`, or `tables` if no store is given.

    Uses `model_version` if set, falling back to the active version and then the latest.
    """
    if model_dir is not None:
        store = ModelStore(tables.spark, model_dir)
        return store.load(
            store.in_service() if model_version is None else model_version
        )
    if model_version is not None:
        raise ValueError("a model version needs the model store that holds it")
    return tables


def chosen_forecaster(
    tables: Tables,
    forecaster: str | Callable | Forecaster,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> Forecaster:
    """Resolve a forecaster given as an instance, a function or a name.

    `total` and `segmented` load their models from the input folder, or from the store at
    `model_dir` if given. The store uses `model_version`, falling back to the active version and
    then the latest. `custom` uses `median_by_flag`.
    """
    if isinstance(forecaster, Forecaster):
        return forecaster
    if callable(forecaster) or forecaster == CUSTOM:
        return FunctionForecaster(
            forecaster if callable(forecaster) else median_by_flag
        )
    if forecaster not in (TOTAL, SEGMENTED):
        raise ValueError(
            f"forecaster must be {TOTAL}, {SEGMENTED} or {CUSTOM}, not {forecaster!r}"
        )
    models = resolve_model_tables(tables, model_dir, model_version)
    return (
        total_forecaster(models)
        if forecaster == TOTAL
        else segmented_forecaster(tables, models)
    )
