"""Compare each job that has a reference SQL query against it, using sample data mixed with edge-case rows."""

import importlib
import shutil

import pytest

from feedscope.cli import discover_jobs
from tests.support import assert_matches_sql, write_input_files


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{discover_jobs()[name].__module__}_sql"),
        name.upper(),
        None,
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if get_reference_sql(name)]
)
def test_job_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, odd_dir), odd_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", ["ctr_mid_ranks", "smoothed_ctr", "campaign_lift", "top_posts"]
)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, no_broadcasts, name
):
    assert_matches_sql(
        discover_jobs()[name](spark, odd_dir), odd_dir, get_reference_sql(name)
    )


@pytest.fixture(scope="module")
def by_day_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("by_day")
    discover_jobs()["event_logs_by_day"](spark, odd_dir, output_dir=str(output_dir))
    shutil.copytree(
        f"{odd_dir}/experiments.parquet", output_dir / "experiments.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "daily_slices_load",
        "experiment_daily_readout",
        "sql_query_run",
        "stream_user_profiles",
    ],
)
def test_job_matches_reference_sql_on_date_partitioned_logs(
    spark, odd_dir, by_day_dir, name
):
    assert_matches_sql(
        discover_jobs()[name](spark, by_day_dir), odd_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_slices_late_repair",
        "dau_drop_diagnosis",
        "experiment_daily_readout",
        "feed_sorted_extract",
        "intraday_dashboard",
        "single_service_users",
        "stream_weekly_lifecycle",
    ],
)
def test_job_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_input_files(tmp_path)
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), data_dir, get_reference_sql(name)
    )
