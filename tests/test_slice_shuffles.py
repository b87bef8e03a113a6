"""The streaming slice job must minimize shuffles of its partial aggregates and still match the nightly batch load."""

import re

import pytest

from feedscope.execution import materialize
from feedscope.operators import slices
from feedscope.plans import streams, streams_sql
from feedscope.sources.readers import read_logs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    feed_row,
    write_input_files,
    message_row,
    physical_plan,
)

NOON = "2023-11-08 12:00:00"


@pytest.fixture(scope="module")
def shuffled_columns(spark, odd_dir):
    """Return the input columns of each shuffle between a micro-batch's merged aggregates and its user-day rows."""
    plans = []
    dimension_slices = slices.dimension_slices

    def dimension_slices_spy(user_days_df):
        if not user_days_df.isStreaming:
            plans.append(physical_plan(user_days_df))
        return dimension_slices(user_days_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slices, "dimension_slices", dimension_slices_spy)
        assert_matches_sql(
            streams.stream_daily_slices(spark, odd_dir),
            odd_dir,
            streams_sql.STREAM_DAILY_SLICES,
        )
    [plan] = plans
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def make_edge_case_logs():
    """Build synthetic events with null keys and attributes, duplicates, a tie, a self-message and a receive-only user."""
    null_attrs = {"os": None, "gender": None, "age": None}
    null_time = {"time": None}
    feed = [feed_row(user, NOON) for user in (1, 1, 4, None)]
    feed += [
        feed_row(1, NOON, "like", os=""),
        feed_row(2, NOON, None, **null_attrs),
        feed_row(1, NOON) | null_time,
    ]
    pairs = [(1, 2), (1, 2), (1, 1), (1, 3), (4, None), (5, 2), (None, 1)]
    messages = [message_row(*pair, NOON, age=31) for pair in pairs] + [
        message_row(1, 2, NOON) | null_time
    ]
    return {"feed_actions": feed, "message_actions": messages}


def test_merged_aggregates_are_not_merged_again(shuffled_columns):
    assert shuffled_columns and not any(
        "receiver_id" in columns for columns in shuffled_columns
    )


def test_profiles_and_feed_counts_are_shuffled_once(shuffled_columns):
    assert [
        sum(name in columns for columns in shuffled_columns)
        for name in ("profile", "views")
    ] == [1, 1]


def test_skewed_receiver_and_sender_keys_are_preaggregated(spark, tmp_path):
    messages = [
        message_row(*pair, NOON)
        for user in range(2, 502)
        for pair in [(user, 0), (1, user)]
    ]
    counts_df = slices.merge_tallies(
        slices.event_tallies(
            *read_logs(spark, write_input_files(tmp_path, message_actions=messages))
        )
    )
    subtotals_df = slices._aggregate_by_kind(
        counts_df.selectExpr("*", "NULL AS profile")
    ).filter("user_id < 2")
    expected = [(0, 0, 500), (1, 500, 0), (1, None, None)]
    assert_rows_equal(
        subtotals_df.select("user_id", "users_sent", "users_received"), expected
    )


@pytest.mark.parametrize(
    "logs",
    [(), ("feed_actions",), ("message_actions",), ("feed_actions", "message_actions")],
)
def test_stored_aggregates_and_raw_events_give_same_results(spark, tmp_path, logs):
    counts_df = slices.event_tallies(
        *read_logs(
            spark,
            write_input_files(
                tmp_path, **{log: make_edge_case_logs()[log] for log in logs}
            ),
        )
    )
    merged_df = materialize(slices.merge_tallies(counts_df))
    assert_rows_equal(
        slices.slices_of(merged_df, stored=True), slices.slices_of(counts_df)
    )
    assert_rows_equal(
        slices.user_days(merged_df, stored=True), slices.user_days(merged_df)
    )
