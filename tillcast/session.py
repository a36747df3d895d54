"""SparkSession configuration for the jobs, which also run in any caller-supplied session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_local_spark_conf(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return a local-mode config that spreads even a few megabytes of data across all cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from `conf` or spark-submit."""
    builder = SparkSession.builder.appName("tillcast")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
