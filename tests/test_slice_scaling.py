"""Slice jobs must scale by adding partitions, keeping partition size bounded as the input grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from feedscope import execution
from feedscope.operators import slices
from feedscope.plans import etl, etl_sql, streams, streams_sql
from tests.support import (
    assert_matches_sql,
    feed_row,
    write_input_files,
    message_row,
    to_tuples,
)

NOON, LATE = "2023-11-08 12:00:00", "2023-11-12"


@pytest.fixture
def growing_logs(tmp_path, monkeypatch):
    """Write logs for 2,000 and 8,000 users, who each view the feed and message the next user and user 0 (a hot key)."""

    def write_logs(num_users):
        feed = [
            feed_row(user, NOON, loaded_at=load_time)
            for user in range(num_users)
            for load_time in (NOON, LATE)
        ]
        messages = [
            message_row(user, receiver, NOON)
            for user in range(num_users)
            for receiver in (0, user + 1)
        ]
        return write_input_files(
            tmp_path / str(num_users), feed_actions=feed, message_actions=messages
        )

    monkeypatch.setattr(execution, "INPUT_BYTES_PER_TASK", 8000)
    return write_logs(2000), write_logs(8000)


@pytest.fixture
def sliced_user_days(monkeypatch):
    """Record the largest partition's row count for each batch user-day DataFrame passed to ``dimension_slices``."""
    partition_sizes = []
    dimension_slices = slices.dimension_slices

    def dimension_slices_spy(user_days_df):
        if not user_days_df.isStreaming:
            partition_sizes.append(max_partition_rows(user_days_df))
        return dimension_slices(user_days_df)

    monkeypatch.setattr(slices, "dimension_slices", dimension_slices_spy)
    return partition_sizes


def max_partition_rows(df):
    return max(
        row_count
        for _, row_count in to_tuples(df.groupBy(spark_partition_id()).count())
    )


def assert_partition_size_bounded(spark, job, sql, data_dirs, partition_sizes):
    max_sizes = []
    for data_dir in data_dirs:
        partition_sizes.clear()
        assert_matches_sql(job(spark, data_dir), data_dir, sql)
        max_sizes.append(max(partition_sizes))
    assert max_sizes[1] < 2 * max_sizes[0]


def test_backfill_partition_size_is_bounded(spark, growing_logs, sliced_user_days):
    job = etl.daily_slices_backfill
    sql = etl_sql.DAILY_SLICES_BACKFILL
    assert_partition_size_bounded(spark, job, sql, growing_logs, sliced_user_days)


def test_late_repair_partition_size_is_bounded(spark, growing_logs, sliced_user_days):
    job = etl.daily_slices_late_repair
    sql = etl_sql.DAILY_SLICES_LATE_REPAIR
    assert_partition_size_bounded(spark, job, sql, growing_logs, sliced_user_days)


def test_micro_batch_partition_size_is_bounded(spark, growing_logs, sliced_user_days):
    job = streams.stream_daily_slices
    sql = streams_sql.STREAM_DAILY_SLICES
    assert_partition_size_bounded(spark, job, sql, growing_logs, sliced_user_days)


def test_user_day_measures_partition_size_is_bounded(spark, growing_logs):
    small_df, large_df = (
        etl.user_day_measures(spark, data_dir) for data_dir in growing_logs
    )
    assert_matches_sql(large_df, growing_logs[1], etl_sql.USER_DAY_MEASURES)
    assert max_partition_rows(large_df) < 2 * max_partition_rows(small_df)


def test_whole_app_slices_partition_size_is_bounded(
    spark, growing_logs, sliced_user_days
):
    job = etl.whole_app_slices
    sql = etl_sql.WHOLE_APP_SLICES
    assert_partition_size_bounded(spark, job, sql, growing_logs, sliced_user_days)
