"""Streaming deduplication tracks source row keys in bitmaps and counts each row exactly once."""

from pathlib import Path

import pytest

from tests.support.folders import append_file
from tests.support.made_up import make_fact
from tillcast.operators.dedupe import deduplicate_stream
from tillcast.sources.seen_keys import SeenKeys
from tillcast.streaming.rollups import stream_distinct_segment_rollup


def test_deduplicates_keys_across_batches_and_replays_idempotently(spark, output):
    seen_keys = SeenKeys(spark, output)
    first_keys = [None, -(2**63), -1, 63, 64]
    second_keys = [0, 1, 62, -64, 2**62, 2**63 - 1]

    def deduplicate_batch(keys, batch_id):
        df = spark.createDataFrame([(key,) for key in keys], "id bigint")
        with seen_keys.arriving(df, "id", batch_id) as bitmap_blocks:
            return sorted(
                (
                    row.id
                    for row in deduplicate_stream(df, "id", bitmap_blocks).collect()
                ),
                key=str,
            )

    with pytest.raises(FileNotFoundError, match="earlier batches"):
        deduplicate_batch(first_keys, 1)
    assert deduplicate_batch(first_keys + [None, 63, 63], 0) == sorted(
        first_keys, key=str
    )
    for _ in range(2):
        assert deduplicate_batch(first_keys + second_keys + [1], 1) == sorted(
            second_keys, key=str
        )


def test_segment_rollup_deduplicates_without_state_entry_per_row(
    spark, folder_with, output
):
    rows = [
        make_fact(1, 0, 2, flag=row_seq == 0, row_seq=row_seq) for row_seq in range(640)
    ]
    folder = folder_with(offer_revenue=rows[100:])
    stream_distinct_segment_rollup(spark, folder, output)
    append_file(folder, "offer_revenue", rows[:200] * 2)
    [result] = stream_distinct_segment_rollup(spark, folder, output).collect()
    assert (result.n_rows, result.revenue, result.flag) == (640, 1_280, True)
    assert not any(Path(output).rglob("*.changelog"))
    assert SeenKeys(spark, f"{output}/live_segment_days/seen_rows").read().count() == 10
