"""Tests that the CLI exposes every job and passes its options through."""

import pytest

from tests.support.made_up import day, make_ramp_history
from tillcast.catalog import get_all_jobs
from tillcast.cli import build_parser, main


def test_cli_passes_options_to_job(spark, folder_with, output):
    input_dir = folder_with(offer_revenue=make_ramp_history(1, [True] * 5))
    options = ["--as-of", str(day(2)), "--horizon", "3", "--output-dir", output]
    main(["forecast_total", input_dir, *options, "--save", f"{output}/result"])
    dates = [
        row.forecast_date for row in spark.read.parquet(f"{output}/result").collect()
    ]
    assert sorted(dates) == [day(2), day(3), day(4)]
    assert spark.read.parquet(f"{output}/total_forecasts").first().as_of == day(2)


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for args in [[], *[[job_name] for job_name in get_all_jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage" in capsys.readouterr().out
