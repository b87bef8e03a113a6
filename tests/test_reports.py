from pathlib import Path

from feedscope.plans import reports, reports_sql
from tests.support import (
    assert_matches_sql,
    day,
    feed_row,
    index_by_key,
    write_input_files,
    message_row,
)


def read_report_text(report_dir: Path) -> str:
    return "".join(file.read_text() for file in (report_dir / "text").glob("*.txt"))


def test_feed_report_flags_missing_previous_day_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    data_dir = write_input_files(
        tmp_path / "in",
        feed_actions=[feed_row(1, "2023-11-17"), feed_row(1, "2023-11-19")],
    )
    report_dir = tmp_path / "feed_report" / "2023-11-19"
    reports.feed_daily_report(spark, data_dir, output_dir=str(tmp_path))
    assert (
        read_report_text(report_dir)
        == "Feed report for 2023-11-18\nNo data for this day.\n"
    )

    write_input_files(
        tmp_path / "in",
        feed_actions=[feed_row(1, "2023-11-18")] * 8
        + [feed_row(2, "2023-11-18", "like")],
    )
    reports.feed_daily_report(spark, data_dir, output_dir=str(tmp_path))
    assert (
        read_report_text(report_dir)
        == "Feed report for 2023-11-18\n- DAU: 2\n- Views: 8\n- Likes: 1\n- CTR: 0.12\n"
    )
    assert spark.read.parquet(str(report_dir / "daily_metrics")).count() == 2


def test_app_report_metrics_match_reference_sql(spark, odd_dir):
    report_df = reports.app_daily_report(spark, odd_dir)
    assert_matches_sql(
        report_df.drop("report_line"), odd_dir, reports_sql.APP_REPORT_FIGURES
    )


def test_app_report_shows_negative_changes_and_missing_values(spark, tmp_path):
    prior_week_messages = [message_row(sender, 9, "2023-11-11") for sender in (1, 2, 3)]
    data_dir = write_input_files(
        tmp_path / "in",
        message_actions=[
            *prior_week_messages,
            message_row(1, 9, "2023-11-18"),
            message_row(1, None, "2023-11-18"),
        ],
        feed_actions=[feed_row(5, "2023-11-11", "like"), feed_row(5, "2023-11-20")],
    )
    reports.app_daily_report(spark, data_dir, output_dir=str(tmp_path))
    report_dir = tmp_path / "app_report" / "2023-11-19"
    assert read_report_text(report_dir).splitlines() == [
        "App report for 2023-11-18, compared with 2023-11-11",
        "Feed-only users: 0 (change: -100.00%)",
        "Messenger-only users: 1 (change: -66.67%)",
        "Feed DAU: 0 (change: -100.00%)",
        "CTR: n/a (change: n/a)",
        "Messenger DAU: 1 (change: -66.67%)",
        "Messages: 2 (change: -33.33%)",
        "Messages per user: 2.00 (change: +100.00%)",
    ]
    assert list(
        index_by_key(
            spark.read.parquet(str(report_dir / "weekly_audience")), "week_start"
        )
    ) == [day("2023-11-06")]
    assert spark.read.parquet(str(report_dir / "feed_metrics")).count() == 4


def test_app_report_includes_all_metrics_for_empty_input(spark, tmp_path):
    report = index_by_key(
        reports.app_daily_report(spark, write_input_files(tmp_path)), "metric"
    )
    assert len(report) == 7
    assert (report["messages"]["value"], report["ctr"]["value"]) == (0, None)
