"""The shared folder used for checkpoints and as the default location for job output."""

import atexit
import re
import shutil
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Facts expand to about 20x their on-disk size in a sort or hash table. Each task therefore reads at
# most this many bytes, and shuffles use two partitions per this many bytes.
TASK_BYTES = 16 << 20
PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Per session: the number of active `small_tasks` contexts and the original config to restore.
_sizing = Lock()
_open_blocks = Counter()
_own_settings = {}


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillcast-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a scratch path unique to this run."""
    return output_dir or new_scratch_path(spark)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as a temporary Parquet table, yield it via `spark` and delete it on exit.

    This lets a micro-batch be read repeatedly in a session with adaptive query execution, and lets
    joins be planned from its actual size.
    """
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        rows.write.parquet(folder, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def small_tasks(spark: SparkSession, n_bytes: int = 0) -> Iterator[None]:
    """Temporarily size partitions so that `n_bytes` of facts can be processed without spilling.

    Settings that already give smaller partitions are kept. The original config is restored when
    the session's last active `small_tasks` context exits.
    """
    with _sizing:
        overrides = {
            key: TASK_BYTES
            for key in PARTITION_SIZE_KEYS
            if _parse_byte_size(spark.conf.get(key)) > TASK_BYTES
        }
        if (n_partitions := 2 * n_bytes // TASK_BYTES) > int(
            spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        ):
            overrides[SHUFFLE_PARTITIONS_KEY] = n_partitions
        original_conf = _own_settings.setdefault(spark, {})
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _sizing:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                for key, value in _own_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)
