from datetime import date
from pathlib import Path

from martwright.cli import discover_jobs, build_parser, main


def test_arguments_are_parsed_using_job_parameter_types():
    parse = build_parser().parse_args
    daily = parse(["warehouse_load_day", "in", "out", "2024-03-28"])
    assert (daily.order_date, daily.load_date) == (date(2024, 3, 28), None)
    forecast = parse(
        ["product_demand_forecast", "in", "--weeks=2", "--closed-days", "2024-04-01"]
    )
    assert (forecast.weeks, forecast.closed_days) == (2, [date(2024, 4, 1)])


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (build_parser().format_help(), readme):
        assert [name for name in discover_jobs() if name not in text] == []


def test_report_is_printed_or_saved(spark, sample_dir, tmp_path, capsys):
    assert main(["job_summary_for", sample_dir, "--job-titles", "salesman"]) == 0
    assert "|salesman " in capsys.readouterr().out
    assert main(["global_totals", sample_dir, "--save", str(tmp_path / "totals")]) == 0
    assert spark.read.parquet(str(tmp_path / "totals")).count() == 1


def test_rejected_load_exits_with_error(spark, empty_dir, tmp_path, capsys):
    assert main(["warehouse_load_day", empty_dir, str(tmp_path), "2024-03-28"]) == 1
    assert "Error 50001" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []
