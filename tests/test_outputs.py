"""Tests for the outputs that jobs write and overwrite on rerun."""

import pyarrow.parquet as pq
import pytest

from feedscope.cli import discover_jobs
from feedscope.sources import schemas
from feedscope.sources.readers import check_log_files
from feedscope.sources.schemas import SchemaError
from tests.support import (
    experiment_row,
    feed_row,
    write_input_files,
    message_row,
    to_records,
)


@pytest.fixture
def small_dir(tmp_path):
    return write_input_files(
        tmp_path / "in",
        feed_actions=[
            feed_row(1, "2023-11-08", exp_group=1),
            feed_row(2, "2023-11-08", exp_group=2),
        ],
        message_actions=[message_row(1, 2, "2023-11-08")],
        experiments=[experiment_row(5, "ab", 1, 2, "2023-11-08", "2023-11-08")],
    )


@pytest.mark.parametrize(
    "name, table, rows",
    [
        ("history_dashboard", "history_dashboard", 3),
        ("service_overlap_dashboard", "service_overlap", 2),
        ("feed_only_users", "feed_only_user_count", 1),
        ("user_profiles", "user_profiles", 2),
        ("event_log_validation", "log_findings", 2),
        ("segment_feed_reports", "segment_feed_reports/event_date=2023-11-08", 1),
        ("experiment_units", "experiment_units/experiment_id=5", 2),
        ("bucket_tests", "bucket_ctr_histogram", 100),
        ("linearization_study", "linearized_likes_histogram", 100),
    ],
)
def test_rerun_overwrites_output_table(spark, small_dir, tmp_path, name, table, rows):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    for _ in range(2):
        discover_jobs()[name](spark, small_dir, output_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / table)).count() == rows
    assert unrelated_file.exists()


def test_writing_selected_experiments_preserves_other_partitions(
    spark, small_dir, tmp_path
):
    write_input_files(
        tmp_path / "in",
        experiments=[experiment_row(6, "ab", 1, 3, "2023-11-01", "2023-11-30")],
    )
    for ids, expected_ids in [([6], [6]), ([5], [5, 5, 6])]:
        units_df = discover_jobs()["experiment_units"](
            spark, small_dir, experiment_ids=ids, output_dir=str(tmp_path)
        )
        assert (
            sorted(row["experiment_id"] for row in to_records(units_df)) == expected_ids
        )


@pytest.mark.parametrize(
    "name", ["daily_slices_load", "event_log_validation", "stream_daily_slices"]
)
def test_missing_column_fails_job_before_writing(spark, small_dir, tmp_path, name):
    [file] = (tmp_path / "in" / "message_actions.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("receiver_id"), file)
    with pytest.raises(
        SchemaError, match="message_actions: column receiver_id is missing"
    ):
        discover_jobs()[name](spark, small_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("column", ["action", "age", "post_id", "time"])
def test_detects_column_missing_from_single_file(spark, tmp_path, column):
    data_dir = write_input_files(
        tmp_path / "some logs",
        feed_actions=[feed_row(1, "2023-11-08", age=-(2**31) + 1)],
    )
    check_log_files(spark, data_dir)
    write_input_files(
        tmp_path / "some logs",
        feed_actions=pq.read_table(f"{data_dir}/feed_actions.parquet").drop_columns(
            column
        ),
    )
    for name in ("daily_slices_load", "event_log_validation"):
        with pytest.raises(
            SchemaError,
            match=f"part-001.parquet of feed_actions: column {column} is missing",
        ):
            discover_jobs()[name](spark, data_dir)


def test_sentinel_values_in_data_neither_trigger_file_checks_nor_mask_missing_columns(
    spark, tmp_path, monkeypatch
):
    checked_files = []
    monkeypatch.setattr(
        schemas, "conform", lambda df, schema, name: checked_files.append(name)
    )
    for user_id in range(3):
        data_dir = write_input_files(
            tmp_path, feed_actions=[feed_row(user_id, "2023-11-08", age=-(2**31) + 1)]
        )
    log_path = f"{data_dir}/feed_actions.parquet"
    schemas.check_files(spark, [log_path], schemas.FEED)
    assert checked_files == []
    write_input_files(tmp_path, feed_actions=pq.read_table(log_path).drop_columns("os"))
    schemas.check_files(spark, [log_path], schemas.FEED)
    assert len(checked_files) == 1 and checked_files[0].endswith(
        "part-003.parquet of feed_actions"
    )
