import pytest

from feedscope.functions.dates import Period
from feedscope.plans import etl, etl_sql
from feedscope.sources.daily_table import DailyTable
from feedscope.sources.schemas import MEASURES, SLICES
from feedscope.sources.tsv import read_tsv
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    feed_row,
    index_by_key,
    write_input_files,
    message_row,
    to_tuples,
)

NOON = "2023-11-08 12:00:00"


@pytest.fixture
def graph_dir(tmp_path):
    """Write inputs where users 1, 2 and 5 use the feed, user 3 only sends messages and user 4 only receives them.

    User 1 is also active on the following day.
    """
    pairs = [(1, 2), (1, 2), (3, 2), (2, 1), (1, 4)]
    messages = [
        message_row(*pair, NOON, os="Android" if pair[0] == 3 else "iOS")
        for pair in pairs
    ]
    history = [
        {
            "event_date": day(date),
            "dimension": "os",
            "dimension_value": "stale",
            **dict.fromkeys(MEASURES, 9),
        }
        for date in ("2023-07-01", "2023-07-01", "2023-11-08", "2023-11-09")
    ]
    return write_input_files(
        tmp_path / "in",
        feed_actions=[
            feed_row(1, NOON),
            feed_row(2, NOON, "like"),
            feed_row(5, NOON),
            feed_row(1, "2023-11-09"),
        ],
        message_actions=[*messages, message_row(1, 1, "2023-11-09")],
        slice_history=history,
    )


def test_message_counts_have_one_row_per_user_including_receive_only_users(
    spark, graph_dir
):
    counts = etl.user_message_counts(
        spark, graph_dir, period=Period.parse("2023-11-08")
    ).drop("event_date")
    assert_rows_equal(
        counts, [(1, 3, 2, 1, 1), (2, 1, 1, 3, 2), (3, 1, 1, 0, 0), (4, 0, 0, 1, 1)]
    )


def test_whole_app_slices_do_not_assign_sender_attributes_to_receivers(
    spark, graph_dir
):
    by_os = etl.whole_app_slices(spark, graph_dir).filter(
        "dimension = 'os' AND event_date = '2023-11-08'"
    )
    assert_rows_equal(
        by_os.drop("event_date", "dimension"),
        [
            ("iOS", 2, 1, 4, 4, 3, 3),
            ("Android", 0, 0, 0, 1, 0, 1),
            ("unknown", 0, 0, 1, 0, 1, 0),
        ],
    )


def test_daily_load_is_idempotent(spark, graph_dir, tmp_path):
    options = {"namespace": "mart", "output_dir": str(tmp_path)}
    for run_date in ("2023-11-09", "2023-11-10", "2023-11-09"):
        table = etl.daily_slices_load(
            spark, graph_dir, run_date=day(run_date), **options
        )
    rows = index_by_key(table, "event_date", "dimension")
    assert len(rows) == 6
    assert [rows[day("2023-11-08"), "age"][measure] for measure in MEASURES] == [
        1,
        1,
        4,
        4,
        3,
        3,
    ]
    assert_rows_equal(spark.table("mart.daily_slices").select(SLICES.names), table)
    tsv_export = read_tsv(
        spark, str(tmp_path / "daily_slices_tsv" / "2023-11-08"), SLICES
    )
    assert_rows_equal(tsv_export, table.filter("event_date = '2023-11-08'"))


def test_backfill_overwrites_only_requested_period_and_recovers_from_interruption(
    spark, graph_dir, tmp_path
):
    def get_stale_dates(df):
        return sorted(
            str(row[0]) for row in to_tuples(df.filter("dimension_value = 'stale'"))
        )

    output_dir = str(tmp_path / "out")
    partial_backfill = etl.daily_slices_backfill(
        spark, graph_dir, period=Period.parse("2023-11-08"), output_dir=output_dir
    )
    assert get_stale_dates(partial_backfill) == [
        "2023-07-01",
        "2023-07-01",
        "2023-11-09",
    ]
    # Simulate the staging files left by an interrupted write.
    staging_dir = (
        tmp_path / "out" / "daily_slices" / ".spark-staging-1" / "event_date=2023-11-09"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_text("half a file")
    full_backfill = etl.daily_slices_backfill(spark, graph_dir, output_dir=output_dir)
    assert_matches_sql(full_backfill, graph_dir, etl_sql.DAILY_SLICES_BACKFILL)


def test_late_repair_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    late = feed_row(
        1, "2023-11-08 13:00:00", os="Android", loaded_at="2023-11-09 23:00:00"
    )
    on_time = feed_row(1, NOON, loaded_at="2023-11-09 22:59:00")
    data_dir = write_input_files(
        tmp_path / "in",
        feed_actions=[on_time, late],
        message_actions=[message_row(1, 2, NOON)],
    )
    output_dir = str(tmp_path / "out")

    assert (
        to_tuples(
            etl.daily_slices_late_repair(
                spark, data_dir, loaded_since=day("2023-11-10"), output_dir=output_dir
            )
        )
        == []
    )
    changes = etl.daily_slices_late_repair(spark, data_dir, output_dir=output_dir)
    assert_rows_equal(
        changes.select("dimension_value", "change", "views"),
        [
            ("iOS", "delete", None),
            ("Android", "insert", 2),
            ("0", "update", 2),
            ("30", "update", 2),
        ],
    )
    assert (
        to_tuples(etl.daily_slices_late_repair(spark, data_dir, output_dir=output_dir))
        == []
    )
    assert_matches_sql(
        DailyTable(spark, f"{output_dir}/daily_slices", SLICES).read(),
        data_dir,
        etl_sql.DAILY_SLICES,
    )
