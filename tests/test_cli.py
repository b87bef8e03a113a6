import pytest

from feedscope import cli
from feedscope.functions.dates import Period
from tests.support import day, feed_row, write_input_files, to_tuples


def parse(*args: str) -> dict:
    return vars(cli.build_parser().parse_args(args))


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_options_are_parsed_using_job_parameter_types():
    dir_args = ["in", "--output-dir=out"]
    options = parse(
        "backtest_model_choice",
        *dir_args,
        "--by=os",
        "--training=2023-09-01..2023-09-30",
        "--forecast-dau"
    )
    assert options["by"] == ["os"] and options["forecast_dau"] is True
    assert options["training"] == Period(day("2023-09-01"), day("2023-09-30"))
    assert parse("ab_test_study", *dir_args, "--experiment-ids", "3", "4")[
        "experiment_ids"
    ] == [3, 4]
    query_options = parse(
        "sql_query_run", *dir_args, "--period=2023-09-01", "--parameters", "city=a=b"
    )
    assert query_options["parameters"] == {"city": "a=b"}


@pytest.mark.parametrize(
    "job, option",
    [
        ("daily_slices_load", "--run-date=2023-11-09"),
        ("daily_slices_load", "--output-dir=out"),
        ("activity_forecast_study", "--output-dir=out"),
    ],
)
def test_jobs_require_dates_and_output_dir(job, option):
    with pytest.raises(SystemExit):
        parse(job, "in", option)


def test_main_runs_job_and_saves_result(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)
    data_dir = write_input_files(tmp_path, feed_actions=[feed_row(1, "2023-10-02")])
    output_dir = str(tmp_path / "result")
    cli.main(["feed_daily_kpis", data_dir, "--by", "city", "--save", output_dir])
    assert to_tuples(spark.read.parquet(output_dir)) == [
        (day("2023-10-02"), "Port", 1, 1, 0, 0.0)
    ]
    assert "Port" in capsys.readouterr().out
