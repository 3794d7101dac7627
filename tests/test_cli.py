"""Tests for the command-line interface."""

import pytest

from channelbook.cli import JOBS, build_parser, main


@pytest.mark.parametrize(
    "words", [["--help"], *([name, "--help"] for name in JOBS)], ids=str
)
def test_help_prints_usage_for_every_command(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args(words)
    assert "usage: channelbook" in capsys.readouterr().out


def test_plan_actual_forecast_writes_csv_files(spark, messy_dir, tmp_path):
    period_args = ["--from", "2023-12-01", "--to", "2023-12-20", "--horizon", "11"]
    path_args = ["--input", messy_dir, "--output", str(tmp_path)]
    assert main(["plan_actual_forecast", *path_args, *period_args]) == 0
    output_files = {path.name for path in tmp_path.iterdir()}
    assert output_files >= {"actuals.csv", "forecast.csv", "plan_actual_forecast.csv"}


def test_result_is_written_to_parquet_or_printed(spark, messy_dir, tmp_path, capsys):
    command = ["top_voucher_codes", "--input", messy_dir, "--count", "1"]
    assert main([*command, "--output", str(tmp_path)]) == 0
    ranks_df = spark.read.parquet(f"{tmp_path}/top_voucher_codes.parquet").select(
        "code_rank"
    )
    assert ranks_df.distinct().collect() == [(1,)]
    assert main(command) == 0
    assert "spend_share" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["bus_report", "--from", "2024-01-01"], "before its start"),
        (["export_channel_rows", "--vertical", "ferry"], "Unknown vertical 'ferry'"),
        (["export_channel_rows", "--channel", "sms"], "No order rows"),
        (["budget_reallocation", "--max-move", "1"], "max_move"),
        (["forecast_daily", "--horizon", "-1"], "horizon must be at least 0"),
        (["forecast_backtest", "--cutoff-day", "31"], "cutoff_day"),
        (["rolling_cost_per_order", "--window-days", "0"], "window_days"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, messy_dir, capsys, words, message
):
    assert main([*words, "--input", messy_dir]) == 2
    assert message in capsys.readouterr().err
