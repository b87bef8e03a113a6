import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedscope.plans import ingest_sql, streams, streams_sql
from feedscope.sources.daily_table import DailyTable
from feedscope.sources.readers import read_feed, read_logs, stream_table
from feedscope.streaming import daily, ingest, per_user, runner
from feedscope.streaming.upsert_table import BATCHES_PER_SNAPSHOT, UpsertTable
from tests.odd_rows import GOOD_FEED_LINE, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    feed_row,
    make_df,
    write_input_files,
    query,
    to_records,
    to_tuples,
)

STREAMED_TABLES = ("feed_actions", "message_actions", "export_lines")


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make sinks fail after writing a micro-batch but before it is committed, so the next run replays it."""

    def start_with_failing_sink(stream_df, sink, *args, **kwargs):
        def failing_sink(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return runner.start(stream_df, failing_sink, *args, **kwargs)

    for module in (daily, ingest, per_user):
        patch.setattr(module, "start", start_with_failing_sink)


def run_with_out_of_order_batches(spark, job, base_dir: Path):
    """Run the job on three out-of-order batches of edge-case rows. The second run crashes and the third recovers."""
    tables = make_edge_case_tables()
    output_dir = str(base_dir / "out")
    for name in STREAMED_TABLES:
        random.Random(0).shuffle(tables[name])
    data_dir = write_input_files(base_dir / "in", experiments=tables["experiments"])

    def write_batch_and_run(batch_index):
        write_input_files(
            base_dir / "in",
            **{name: tables[name][batch_index::3] for name in STREAMED_TABLES},
        )
        return job(spark, data_dir, output_dir=output_dir)

    write_batch_and_run(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_failure_before_commit(patch)
        write_batch_and_run(1)
    return write_batch_and_run(2), data_dir, output_dir


@pytest.mark.parametrize(
    "name",
    [
        "stream_intraday_kpis",
        "stream_daily_slices",
        "stream_both_services",
        "stream_user_profiles",
        "stream_weekly_lifecycle",
        "stream_experiment_monitor",
    ],
)
def test_results_are_unaffected_by_late_data_restarts_and_replays(
    spark, tmp_path, name
):
    result_df, data_dir, _ = run_with_out_of_order_batches(
        spark, getattr(streams, name), tmp_path
    )
    assert_matches_sql(result_df, data_dir, getattr(streams_sql, name.upper()))


def test_export_lines_are_stored_exactly_once(spark, tmp_path):
    ledger_df, data_dir, output_dir = run_with_out_of_order_batches(
        spark, streams.stream_export_ingest, tmp_path
    )
    assert_matches_sql(ledger_df, data_dir, streams_sql.STREAM_EXPORT_INGEST)
    assert_rows_equal(spark.read.parquet(f"{output_dir}/ledger"), ledger_df)
    tables = ("feed_actions.parquet", "message_actions.parquet", "quarantine")
    stored_ids = [
        row
        for table in tables
        for row in to_tuples(
            spark.read.parquet(f"{output_dir}/{table}").select("line_id")
        )
    ]
    expected_ids = query(
        data_dir,
        f"SELECT line_id FROM ({ingest_sql.VALIDATED_LINES}) WHERE status <> 'header'",
    )
    assert_rows_equal(stored_ids, to_tuples(expected_ids))
    assert sum(df.count() for df in read_logs(spark, output_dir)) == sum(
        row["accepted"] for row in to_records(ledger_df)
    )


def test_downstream_query_does_not_double_count_replayed_ingest_batch(spark, tmp_path):
    line = {
        "line_id": 1,
        "file_name": "a.tsv",
        "log_name": "feed_actions",
        "line": GOOD_FEED_LINE,
    }
    data_dir = write_input_files(tmp_path / "in", export_lines=[line])
    logs_dir = str(tmp_path / "logs")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_failure_before_commit(patch)
        streams.stream_export_ingest(spark, data_dir, output_dir=logs_dir)
    streams.stream_user_profiles(spark, logs_dir, output_dir=str(tmp_path))
    streams.stream_export_ingest(spark, data_dir, output_dir=logs_dir)
    streams.stream_user_profiles(spark, logs_dir, output_dir=str(tmp_path))
    assert to_tuples(
        per_user.read_user_profiles(spark, str(tmp_path)).select("user_id", "feed_rows")
    ) == [(7, 1)]


def test_micro_batch_rewrites_only_affected_partitions(spark, tmp_path):
    def list_partition_files(date):
        return set(
            (tmp_path / "intraday_kpis" / f"event_date={date}").glob("*.parquet")
        )

    data_dir = write_input_files(
        tmp_path / "in",
        feed_actions=[feed_row(1, "2023-10-02"), feed_row(1, "2023-10-03")],
    )
    streams.stream_intraday_kpis(spark, data_dir, output_dir=str(tmp_path))
    before = list_partition_files("2023-10-02"), list_partition_files("2023-10-03")
    write_input_files(tmp_path / "in", feed_actions=[feed_row(2, "2023-10-02")])
    # Simulate a file moved in from an archive, which keeps its old modification time.
    os.utime(tmp_path / "in" / "feed_actions.parquet" / "part-001.parquet", (1e9, 1e9))
    streams.stream_intraday_kpis(spark, data_dir, output_dir=str(tmp_path))
    assert (
        list_partition_files("2023-10-02") != before[0]
        and list_partition_files("2023-10-03") == before[1]
    )


def test_query_keeps_running_with_trigger_interval(spark, tmp_path):
    data_dir = write_input_files(
        tmp_path / "in", feed_actions=[feed_row(1, "2023-10-02")]
    )
    stream = daily.intraday_kpis(
        stream_table(spark, data_dir, "feed_actions"),
        str(tmp_path),
        interval="200 milliseconds",
    )
    try:
        stream.query.processAllAvailable()
        assert to_tuples(stream.read().select("active_users", "views")) == [(1, 1)]
        # Write to a staging directory first so the running query never sees a partially written file.
        write_input_files(
            tmp_path / "next",
            feed_actions=[feed_row(1, "2023-10-02"), feed_row(2, "2023-10-02")],
        )
        os.link(
            tmp_path / "next/feed_actions.parquet/part-000.parquet",
            f"{data_dir}/feed_actions.parquet/next.parquet",
        )
        # Wait twice: the first call may return after a trigger that listed the directory just before the file appeared.
        for _ in range(2):
            stream.query.processAllAvailable()
        assert to_tuples(stream.read().select("active_users", "views")) == [(2, 3)]
    finally:
        stream.query.stop()


@pytest.mark.parametrize(
    "job", [streams.stream_intraday_kpis, streams.stream_weekly_lifecycle]
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    (tmp_path / "in" / "feed_actions.parquet").mkdir(parents=True)
    assert job(spark, str(tmp_path / "in"), output_dir=str(tmp_path)).count() == 0
    data_dir = write_input_files(
        tmp_path / "in", feed_actions=[feed_row(1, "2023-10-02")]
    )
    assert job(spark, data_dir, output_dir=str(tmp_path)).count() == 1


def test_stream_reads_timezone_aware_timestamps_same_as_batch(spark, tmp_path):
    feed_df = read_feed(
        spark,
        write_input_files(
            tmp_path / "plain", feed_actions=[feed_row(1, "2023-10-02 10:00")]
        ),
    )
    feed_df.withColumn("time", feed_df.time.cast("timestamp")).write.parquet(
        str(tmp_path / "feed_actions.parquet")
    )
    kpis_df = streams.stream_intraday_kpis(spark, str(tmp_path))
    assert to_tuples(kpis_df.select("bucket_start")) == [(datetime(2023, 10, 2, 10),)]


def test_single_file_table_can_be_streamed(spark, sample_dir):
    assert_matches_sql(
        streams.stream_user_profiles(spark, sample_dir),
        sample_dir,
        streams_sql.STREAM_USER_PROFILES,
    )


def test_read_volume_stays_constant_across_micro_batches(spark, tmp_path, monkeypatch):
    read_stats = []
    read_folders = DailyTable.read_folders

    def read_folders_spy(table, folders):
        files = [file for folder in folders for file in Path(folder).rglob("*.parquet")]
        read_stats.append(
            (len(files), sum(pq.read_metadata(file).num_rows for file in files))
        )
        return read_folders(table, folders)

    monkeypatch.setattr(DailyTable, "read_folders", read_folders_spy)
    # Clock skew can put event times far in the past or future; those events must still be counted.
    times = [
        datetime(1969, 12, 31, 23),
        datetime(2023, 10, 2, 10),
        datetime(2030, 1, 1),
    ]
    for _ in range(30):
        data_dir = write_input_files(
            tmp_path / "in",
            feed_actions=[
                feed_row(1, str(time), loaded_at="2023-10-02") for time in times
            ],
        )
    stream = daily.intraday_kpis(
        stream_table(spark, data_dir, "feed_actions", files_per_batch=1), str(tmp_path)
    )
    stream.query.awaitTermination()
    assert read_stats == [(3, 3)] * 29
    assert_rows_equal(
        stream.read().select("bucket_start", "active_users", "views"),
        [(time, 1, 30) for time in times],
    )


def test_upsert_table_matches_reference_dict_across_ring_buffer_wraparound(
    spark, tmp_path
):
    schema = "id long, value long"
    rng = random.Random(8)
    expected = {}
    table = UpsertTable(spark, str(tmp_path), make_df(spark, [], schema).schema, ["id"])
    assert to_tuples(table.read()) == []
    for batch_id in range(2 * BATCHES_PER_SNAPSHOT + 2):
        changes = {rng.randrange(25): batch_id for _ in range(batch_id % 5)}
        expected.update(changes)
        is_snapshot = batch_id % BATCHES_PER_SNAPSHOT == 0
        for _ in range(2 if is_snapshot else 1):
            table.upsert(make_df(spark, changes.items(), schema), batch_id)
        assert_rows_equal(table.read(), list(expected.items()))
    assert len(list(tmp_path.iterdir())) == 2 * BATCHES_PER_SNAPSHOT
    with pytest.raises(ValueError, match="not written by the stream"):
        table.upsert(make_df(spark, [], schema), 0)
