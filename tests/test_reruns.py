"""Stored outputs cover the full history and reflect input corrections on rerun."""

from datetime import timedelta

from feedscope.plans import campaigns, etl, experiments, reports
from tests.support import (
    assert_rows_equal,
    campaign_row,
    day,
    experiment_row,
    feed_row,
    write_input_files,
    message_row,
)


def test_chart_tables_cover_full_two_year_history(spark, tmp_path):
    days = [day("2021-11-15") + timedelta(offset) for offset in range(734)]
    feed = [feed_row(1, str(date)) for date in days]
    contest = campaign_row(1, "contest", "2023-10-12", "2023-10-18")
    data_dir = write_input_files(
        tmp_path / "in", feed_actions=feed, campaigns=[contest]
    )
    reports.app_daily_report(
        spark, data_dir, run_date=day("2023-11-19"), output_dir=str(tmp_path)
    )
    campaigns.contest_impact_study(spark, data_dir, output_dir=str(tmp_path))
    weekly_df = spark.read.parquet(
        str(tmp_path / "app_report/2023-11-19/weekly_audience")
    )
    assert_rows_equal(
        weekly_df, [(days[0], 1, 0, 0), *((monday, 0, 1, 0) for monday in days[7::7])]
    )
    daily_df = spark.read.parquet(str(tmp_path / "daily_series"))
    assert_rows_equal(
        daily_df.filter("metric = 'dau'"), [(date, "dau", 1.0) for date in days]
    )


def test_incremental_report_reads_earlier_weeks_from_stored_table(spark, tmp_path):
    history_dir = write_input_files(
        tmp_path / "old",
        feed_actions=[feed_row(1, "2023-10-02"), feed_row(2, "2023-10-09")],
    )
    recent_dir = write_input_files(
        tmp_path / "new",
        feed_actions=[feed_row(1, "2023-10-09"), feed_row(3, "2023-10-12")],
    )
    for data_dir in (history_dir, recent_dir):
        reports.app_daily_report(
            spark,
            data_dir,
            run_date=day("2023-10-12"),
            changed_since=day("2023-10-11"),
            output_dir=str(tmp_path),
        )
    weekly_df = spark.read.parquet(
        str(tmp_path / "app_report/2023-10-12/weekly_audience")
    )
    assert_rows_equal(
        weekly_df, [(day("2023-10-02"), 1, 0, 0), (day("2023-10-09"), 0, 1, 0)]
    )


def test_reload_clears_partition_when_day_has_no_slices(spark, tmp_path):
    dates = ["2023-10-02", "2023-10-03"]
    feed = [feed_row(1, date) for date in dates]
    messages = [message_row(1, 2, date) for date in dates]
    original_dir = write_input_files(
        tmp_path / "in", feed_actions=feed, message_actions=messages
    )
    corrected_dir = write_input_files(tmp_path / "corrected", feed_actions=feed)
    for data_dir, run_date in [
        (original_dir, "2023-10-03"),
        (original_dir, "2023-10-04"),
        (corrected_dir, "2023-10-04"),
    ]:
        slices_df = etl.daily_slices_load(
            spark, data_dir, run_date=day(run_date), output_dir=str(tmp_path)
        )
    assert_rows_equal(slices_df.select("event_date"), [(day("2023-10-02"),)] * 3)


def test_rerun_removes_stale_units_when_experiment_dates_change(spark, tmp_path):
    def run_job(name: str, start_date: str, **options):
        experiment_rows = [
            experiment_row(exp_id, "ab", 1, 2, start_date, "2023-10-09")
            for exp_id in (1, 2)
        ]
        data_dir = write_input_files(
            tmp_path / name,
            feed_actions=[feed_row(7, "2023-10-02")],
            experiments=experiment_rows,
        )
        return experiments.experiment_units(
            spark, data_dir, output_dir=str(tmp_path), **options
        )

    run_job("planned", "2023-10-01")
    assert_rows_equal(
        run_job("moved", "2023-10-05", experiment_ids=[1]), [(2, 1, 7, 0, 1, 0.0)]
    )
    assert_rows_equal(run_job("all_moved", "2023-10-05"), [])
