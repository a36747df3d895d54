"""Stream deduplication state: the integer keys seen so far, stored as bitmaps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.dedupe import build_key_bitmaps
from tillcast.operators.skew import prefilter_by_keys
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.workspace import staged


class SeenKeys(KeyedTable):
    """Keys seen in previous batches, as one bitmap (`earlier`) per block of consecutive keys."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "block bigint, earlier bigint", ["block"])

    @contextmanager
    def arriving(
        self, df: DataFrame, key_col: str, batch_id: int
    ) -> Iterator[DataFrame]:
        """Commit a batch's keys and yield its bitmaps in the format `deduplicate_stream` expects.

        Only lower-numbered commits count as already seen, so a retried batch gets the same bitmaps.
        """
        if batch_id and self.last_commit() is None:
            raise FileNotFoundError(
                f"{self.versions.path} lacks the keys of the earlier batches"
            )
        with staged(self.spark, build_key_bitmaps(df, key_col)) as batch_bitmaps:
            existing_bitmaps = prefilter_by_keys(
                self.read(batch_id), batch_bitmaps, self.keys
            )
            bitmaps = batch_bitmaps.join(
                existing_bitmaps, self.keys, "left"
            ).selectExpr(*batch_bitmaps.columns, "coalesce(earlier, 0) AS earlier")
            changed_bitmaps = bitmaps.filter("seen & ~earlier != 0")
            self.commit(
                changed_bitmaps.selectExpr("block", "seen | earlier AS earlier"),
                batch_id,
            )
            yield bitmaps
