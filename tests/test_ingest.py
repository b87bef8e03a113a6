import pytest

from feedscope.plans import dashboards, ingest
from feedscope.sources.readers import read_messages
from tests.odd_rows import GOOD_FEED_LINE, GOOD_MESSAGE_LINE
from tests.support import assert_rows_equal, write_input_files, message_row, to_tuples


def make_export_lines(log_name: str, lines: dict[int, str | None]) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "a.tsv", "log_name": log_name, "line": line}
        for line_id, line in lines.items()
    ]


def test_feed_lines_are_ingested_or_quarantined_exactly_once(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir = write_input_files(
        tmp_path / "in",
        export_lines=make_export_lines(
            "feed_actions", {1: "user_id", 2: GOOD_FEED_LINE, 3: None}
        ),
    )
    ingest.feed_export_ingest(spark, data_dir, output_dir=output_dir)
    write_input_files(
        tmp_path / "in",
        export_lines=make_export_lines("feed_actions", {4: GOOD_FEED_LINE, 5: "1\t2"}),
    )
    ingested_df = ingest.feed_export_ingest(spark, data_dir, output_dir=output_dir)

    assert_rows_equal(ingested_df.select("line_id"), [(2,), (4,)])
    quarantine_df = spark.read.parquet(f"{output_dir}/feed_actions_quarantine")
    assert_rows_equal(
        quarantine_df.drop("log_name"),
        [(3, "a.tsv", "empty", None), (5, "a.tsv", "field_count", "1\t2")],
    )
    assert to_tuples(
        dashboards.feed_daily_kpis(spark, output_dir).select("dau", "views")
    ) == [(1, 2)]


def test_message_ingest_appends_to_log_copy_idempotently(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir = write_input_files(
        tmp_path / "in",
        message_actions=[message_row(1, 2, "2023-10-01")] * 2
        + [message_row(3, None, "2023-10-02")],
        export_lines=make_export_lines(
            "message_actions", {1: GOOD_MESSAGE_LINE, 2: GOOD_MESSAGE_LINE, 3: ""}
        ),
    )
    for _ in range(2):
        status_df = ingest.message_export_ingest(spark, data_dir, output_dir=output_dir)
        assert_rows_equal(
            status_df.select("line_id", "status"), [(1, "ok"), (2, "ok"), (3, "empty")]
        )

    ingested_df = read_messages(spark, output_dir).filter("loaded_at IS NOT NULL")
    assert_rows_equal(ingested_df.select("user_id"), [(1,), (1,), (3,), (7,), (7,)])
    assert spark.read.parquet(f"{output_dir}/message_actions_quarantine").count() == 1
    assert read_messages(spark, data_dir).count() == 3


def test_new_source_rows_sync_to_partitions_with_ingested_lines(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir = write_input_files(
        tmp_path / "in",
        export_lines=make_export_lines("message_actions", {1: GOOD_MESSAGE_LINE}),
    )
    for senders in ([], [1], [2, 3]):
        write_input_files(
            tmp_path / "in",
            message_actions=[
                message_row(sender, 9, "2023-10-01") for sender in senders
            ],
        )
        ingest.message_export_ingest(spark, data_dir, output_dir=output_dir)
    assert_rows_equal(
        read_messages(spark, output_dir).select("user_id"), [(1,), (2,), (3,), (7,)]
    )


@pytest.mark.parametrize(
    "job", [ingest.message_export_ingest, ingest.event_logs_by_day]
)
def test_rejects_output_dir_equal_to_input_dir(spark, tmp_path, job):
    with pytest.raises(ValueError, match="its own data folder"):
        job(spark, write_input_files(tmp_path), output_dir=f"file://{tmp_path}/")
