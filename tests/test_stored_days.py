"""Tests that day-store forecasts and trailing windows match a full scan while reading less data."""

from pathlib import Path

from tests.support.compare import assert_same_rows
from tests.support.folders import append_file, corrupt_files
from tests.support.made_up import (
    day,
    make_fact,
    make_timestamp,
    make_ramp_history,
    make_tree_rows,
)
from tillcast.plans.forecasts import forecast_segmented, forecast_total
from tillcast.sources.day_store import to_month_index
from tillcast.sources.tables import Tables
from tillcast.streaming.stored_days import (
    backtest_as_known,
    forecast_from_stored_days,
    forecast_segmented_from_stored_days,
    known_trailing_days,
    update_day_store,
)

FLAG_PLAN = [True, False, False] * 11


def list_files_before_month(output: str, offset: int) -> list[Path]:
    paths = Path(output).glob("stored_*/*/*/loads/month=[0-9]*/*/*.parquet")
    return [
        path for path in paths if int(path.parts[-3][6:]) < to_month_index(day(offset))
    ]


def test_sparse_new_closed_and_undated_markets_match_full_scan(
    spark, folder_with, output
):
    facts = [
        *make_ramp_history(1, FLAG_PLAN, n_days=400),
        *make_ramp_history(2, FLAG_PLAN, stride=3),
        *make_ramp_history(3, FLAG_PLAN, stride=40),
        *make_ramp_history(4, FLAG_PLAN, n_days=30),
        *make_ramp_history(5, FLAG_PLAN, n_days=30),
        make_fact(5, -3_000, 7),
        *[make_fact(6, offset, 5) for offset in range(-900, -800)],
        *make_ramp_history(7, FLAG_PLAN[:30], stride=9),
        make_fact(8, None, 1),
    ]
    data_dir = folder_with(offer_revenue=facts)
    full_scan_output = f"{output}/whole"
    result_df = forecast_from_stored_days(spark, data_dir, output)
    assert_same_rows(result_df, forecast_total(spark, data_dir, full_scan_output))
    assert {row.market_id for row in result_df.collect()} == {1, 2, 3, 5}
    assert_same_rows(
        *[
            spark.read.parquet(f"{path}/total_rejections")
            for path in (output, full_scan_output)
        ]
    )


def test_forecast_prunes_old_month_partitions(spark, folder_with, output):
    closed_market_facts = [make_fact(3, offset, 5) for offset in range(-2_000, -700)]
    data_dir = folder_with(
        offer_revenue=make_ramp_history(1, FLAG_PLAN, 2_000)
        + make_ramp_history(2, FLAG_PLAN, 5)
        + closed_market_facts
    )
    update_day_store(Tables(spark, data_dir), output, "offer_revenue")
    [first_file] = Path(data_dir, "offer_revenue.parquet").iterdir()
    append_file(data_dir, "offer_revenue", [make_fact(1, -2, 1e6)])
    expected = forecast_total(spark, data_dir).toArrow()

    assert corrupt_files([first_file, *list_files_before_month(output, -31)]) > 60
    assert_same_rows(forecast_from_stored_days(spark, data_dir, output), expected)


def test_sparse_market_extends_lookback_only_as_needed(spark, folder_with, output):
    data_dir = folder_with(
        offer_revenue=make_ramp_history(1, FLAG_PLAN, 1_000)
        + make_ramp_history(2, FLAG_PLAN, 300, stride=3)
    )
    update_day_store(Tables(spark, data_dir), output, "offer_revenue")
    assert corrupt_files(list_files_before_month(output, -125)) > 25
    result_df = forecast_from_stored_days(spark, data_dir, output)
    assert_same_rows(result_df, forecast_total(spark, data_dir))


def test_trailing_days_returns_latest_rows_known_as_of_date(spark, folder_with, output):
    flag_override = make_fact(1, -10, 5, True, loaded_at=make_timestamp(0))
    facts = [
        flag_override,
        *[make_fact(1, offset, 1) for offset in (-700, -300, -10, -5)],
        make_fact(1, -8, 2, None, loaded_at=make_timestamp(3)),
        make_fact(1, 4, 9, True, loaded_at=make_timestamp(-20)),
        make_fact(1, None, 99),
    ]
    data_dir = folder_with(offer_revenue=facts)

    def get_trailing_days(known_on: int) -> list[tuple]:
        df = known_trailing_days(
            spark, data_dir, output, known_on=day(known_on), depth=3
        )
        return [
            ((r.report_date - day(0)).days, r.revenue, r.flag)
            for r in sorted(df.collect())
        ]

    assert get_trailing_days(-800) == []
    assert get_trailing_days(0) == [(-5, 1, False), (-10, 1, False), (-300, 1, False)]
    assert get_trailing_days(1) == [(-5, 1, False), (-10, 6, True), (-300, 1, False)]
    assert get_trailing_days(4) == [(-5, 1, False), (-8, 2, None), (-10, 6, True)]

    # Append a late-arriving file whose rows have old load timestamps.
    append_file(
        data_dir, "offer_revenue", [make_fact(1, -5, 10), make_fact(1, -400, 3)]
    )
    assert get_trailing_days(5) == [(4, 9, True), (-5, 11, False), (-8, 2, None)]
    assert get_trailing_days(0) == [(-5, 11, False), (-10, 1, False), (-300, 1, False)]


def test_segmented_lookback_extends_only_for_sparse_segments_or_too_few_rows(
    spark, folder_with, output
):
    def make_typed_facts(market: int, type_codes: list, offsets: range) -> list[dict]:
        return [
            make_fact(
                market,
                offset,
                1_000 * (offset % 7 + 1),
                offset % 3 == 0,
                subscription_type=code,
            )
            for code in type_codes
            for offset in offsets
        ]

    all_offsets = range(-700, 40)
    four_segments = [-1, 1, 3, 4]
    facts = [
        *[
            row
            for market in (1, 2, 3, 4)
            for row in make_typed_facts(market, four_segments, all_offsets)
        ],
        # At five rows a day, reaching the 300-row minimum takes only one more month of lookback.
        *make_typed_facts(1, [6], all_offsets),
        # The fifth segment is sparse in market 2, new in market 3 and absent from market 4.
        *make_typed_facts(2, [6], all_offsets[::4]),
        *make_typed_facts(3, [6], range(-20, 40)),
        # Rows that map to no segment bring market 5 to exactly 300 rows and market 6 to 299.
        *[
            row
            for market in (5, 6)
            for row in make_typed_facts(market, [*four_segments, 6], range(-31, 40))
        ],
        *make_typed_facts(5, [None] * 145, range(-150, -149)),
        *make_typed_facts(6, [99] * 144, range(-150, -149)),
    ]
    data_dir = folder_with(offer_revenue=facts)
    full_scan_output = f"{output}/whole"
    update_day_store(Tables(spark, data_dir), output, "offer_revenue", by_type=True)
    assert corrupt_files(list_files_before_month(output, -260)) > 12

    result_df = forecast_segmented_from_stored_days(spark, data_dir, output)
    assert_same_rows(result_df, forecast_segmented(spark, data_dir, full_scan_output))
    assert {row.market_id for row in result_df.collect()} == {1, 2, 5}
    rejection_dfs = [
        spark.read.parquet(f"{path}/segmented_rejections")
        for path in (output, full_scan_output)
    ]
    assert_same_rows(*rejection_dfs)


def test_point_in_time_backtest_excludes_late_arriving_rows(spark, folder_with, output):
    midnight = make_timestamp(1)
    facts = [
        # The trees split on the second-latest day's revenue, which a late row raises from 30 to 130.
        *make_ramp_history(1, [False]),
        make_fact(1, -2, 100, loaded_at=midnight),
        # Rows dated on the as-of date are excluded from history, even if they were loaded earlier.
        *make_ramp_history(2, [False]),
        make_fact(2, -1, 100),
        make_fact(2, 0, 0, loaded_at=make_timestamp(-3)),
        # A late-arriving day completes market 3's history and adds a null flag to market 4's.
        *make_ramp_history(3, [False], n_days=30),
        make_fact(3, -40, 1, loaded_at=midnight),
        *make_ramp_history(4, [False], stride=2),
        make_fact(4, -1, 1, None, loaded_at=midnight),
    ]
    data_dir = folder_with(
        offer_revenue=facts, tree_nodes=make_tree_rows((1, 50.0, 899.0, 989.0))
    )
    [row] = backtest_as_known(spark, data_dir, output, horizon=1).collect()
    assert row.asDict() == {
        "as_of": day(0),
        "step": 1,
        "n_known": 3,
        "n_hindsight": 3,
        "n_moved": 1,
        "pairs": 2,
        "known_mae": 100.0,
        "hindsight_mae": 55.0,
    }
