"""Tests that the user profile stream avoids sorting raw events and preserves user state across micro-batches."""

import re
from datetime import datetime

from feedscope import execution
from feedscope.plans import streams
from feedscope.sources.readers import stream_logs
from feedscope.streaming import per_user
from feedscope.streaming.upsert_table import BATCHES_PER_SNAPSHOT, UpsertTable
from tests.support import (
    DEFAULT_ATTRIBUTES,
    assert_rows_equal,
    feed_row,
    write_input_files,
    message_row,
    physical_plan,
)

MORNING = "2023-11-08 08:00:00"
NOON = "2023-11-08 12:00:00"


def test_events_are_hash_aggregated_before_any_sort(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    plans = []
    monkeypatch.setattr(
        UpsertTable,
        "upsert",
        lambda table, changes, batch_id: plans.append(physical_plan(changes)),
    )
    query = per_user.user_profiles(*stream_logs(spark, odd_dir), str(tmp_path)).query
    query.awaitTermination()
    query.explain()
    stream_plan = capsys.readouterr().out
    assert "FileScan" in stream_plan and not re.search(
        "Sort|post_id|receiver_id|loaded_at", stream_plan
    )
    [batch_plan] = plans
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Sort)\b", batch_plan, re.MULTILINE
    )
    assert operators[: operators.index("Sort")] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_handles_nulls_ties_and_duplicates_across_batches_and_snapshots(
    spark, tmp_path, monkeypatch
):
    def run_batch(**logs):
        profiles_df = streams.stream_user_profiles(
            spark, write_input_files(tmp_path / "in", **logs), output_dir=str(tmp_path)
        )
        return profiles_df.select(
            "user_id", "os", "city", "last_seen", "feed_rows", "message_rows"
        )

    # Synthetic events: a latest row with null attributes, a timestamp tie across batches, a null user ID and a null time.
    null_attrs_row = feed_row(1, NOON, **dict.fromkeys(DEFAULT_ATTRIBUTES))
    null_time_row = feed_row(3, NOON) | {"time": None}
    run_batch(
        feed_actions=[
            null_attrs_row,
            null_attrs_row,
            feed_row(2, NOON, os="", city=None),
            feed_row(None, NOON),
            null_time_row,
        ]
    )
    run_batch(
        message_actions=[
            message_row(2, None, NOON, os=None),
            message_row(None, 9, MORNING, os="Android"),
        ]
    )
    run_batch(feed_actions=[])
    num_late_rows = BATCHES_PER_SNAPSHOT - 2
    noon = datetime.fromisoformat(NOON)
    for _ in range(num_late_rows):
        profiles_df = run_batch(feed_actions=[feed_row(1, MORNING)])
    other_profiles = [
        (1, None, None, noon, 2 + num_late_rows, 0),
        (2, "", None, noon, 1, 1),
        (None, "iOS", "Port", noon, 1, 1),
    ]
    assert_rows_equal(profiles_df, [*other_profiles, (3, "iOS", "Port", None, 1, 0)])

    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", -1)
    profiles_df = run_batch(message_actions=[message_row(3, 1, NOON, city="")])
    assert_rows_equal(profiles_df, [*other_profiles, (3, "iOS", "", noon, 1, 1)])
