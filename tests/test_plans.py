"""Tests for physical plan properties that determine whether a job scales to large logs."""

import re

import pytest

from feedscope.cli import discover_jobs
from feedscope.sources.catalog import run_sql
from tests.support import feed_row, write_input_files, physical_plan, to_tuples


@pytest.mark.parametrize(
    "name, columns",
    [
        ("feed_daily_kpis", {"user_id", "action", "time", "os", "source"}),
        ("whole_app_slices", {"user_id", "action", "time", "os", "gender", "age"}),
        ("mann_whitney_test", {"user_id", "action", "time", "exp_group"}),
        ("impact_by_city", {"user_id", "post_id", "action", "time", "country", "city"}),
        ("trend_forecast_by_city", {"action", "time", "city"}),
        ("trend_baseline_scores", {"action", "time", "country"}),
    ],
)
def test_feed_is_scanned_once_with_column_pruning(spark, odd_dir, name, columns):
    plan = physical_plan(discover_jobs()[name](spark, odd_dir))
    scans = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert [scan for scan in scans if "action" in scan] == [columns]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["campaign_lift", "period_overlay", "sql_query_run", "backtest_rolling"]
)
def test_date_filters_are_pushed_down(spark, odd_dir, name):
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(time",
        physical_plan(discover_jobs()[name](spark, odd_dir)),
    )


def test_default_sql_prunes_date_partitions(spark, tmp_path):
    data_dir = write_input_files(
        tmp_path / "in",
        feed_actions=[feed_row(1, "2023-10-02"), feed_row(1, "2023-12-02")],
    )
    discover_jobs()["event_logs_by_day"](
        spark, data_dir, output_dir=str(tmp_path / "by_day")
    )
    plan = physical_plan(
        discover_jobs()["sql_query_run"](spark, str(tmp_path / "by_day"))
    )
    assert re.search(
        r"PartitionFilters: \[.*event_date#\d+ >= 2023-09-03.*<= 2023-11-03", plan
    )


def test_namespace_placeholder_is_not_substituted_in_quoted_text(spark):
    sql = "SELECT '{db}', 'it\\'s {db}' /* ' */, r'\\', \"{db}\" AS `{db} name`"
    assert tuple(run_sql(spark, sql, "anywhere").first()) == (
        "{db}",
        "it's {db}",
        "\\",
        "{db}",
    )


def test_whole_app_slices_scans_messages_once(spark, odd_dir):
    assert (
        len(
            re.findall(
                "ReadSchema: .*receiver_id",
                physical_plan(discover_jobs()["whole_app_slices"](spark, odd_dir)),
            )
        )
        == 1
    )
