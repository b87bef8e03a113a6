from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from feedscope.functions.dates import Period
from feedscope.plans import dashboards, extracts, extracts_sql, ingest, streams
from feedscope.sources import catalog, exports
from feedscope.sources.daily_table import DailyTable
from feedscope.sources.readers import conform_input, read_feed
from feedscope.sources.schemas import FEED, SchemaError
from feedscope.sources.tsv import read_tsv, write_tsv
from tests.odd_rows import FIELD_CASES, feed_line_with_field
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    feed_row,
    make_df,
    write_input_files,
    to_tuples,
)

MONDAY = day("2023-10-02")
TUESDAY = day("2023-10-03")
WEDNESDAY = day("2023-10-04")


def test_schema_error_lists_invalid_columns(spark, odd_dir):
    feed_df = read_feed(spark, odd_dir)
    with pytest.raises(SchemaError, match="post_id is missing.*age is string, not int"):
        conform_input(
            feed_df.drop("post_id").withColumn("age", feed_df.age.cast("string")), FEED
        )


def test_accepts_narrower_integers_and_timezone_aware_timestamps(spark, tmp_path):
    feed_df = read_feed(
        spark, write_input_files(tmp_path, feed_actions=[feed_row(1, "2023-10-02")])
    )
    compatible_columns = {
        "user_id": feed_df.user_id.cast("int"),
        "time": feed_df.time.cast("timestamp"),
    }
    conformed_df = conform_input(feed_df.withColumns(compatible_columns), FEED)
    assert conformed_df.dtypes == feed_df.dtypes and to_tuples(
        conformed_df
    ) == to_tuples(feed_df)


def test_date_partitioned_reads_use_partition_pruning(spark, tmp_path):
    data_dir = write_input_files(
        tmp_path / "in",
        feed_actions=[feed_row(1, "2023-10-02"), feed_row(2, "2023-10-03")],
    )
    ingest.event_logs_by_day(spark, data_dir, output_dir=str(tmp_path / "out"))
    for file in (
        tmp_path / "out" / "feed_actions.parquet" / "event_date=2023-10-02"
    ).glob("*.parquet"):
        # Corrupt the file so the reads below succeed only if this partition is pruned.
        file.write_text("not parquet")
    tuesday_df = read_feed(spark, str(tmp_path / "out"), Period(TUESDAY, TUESDAY))
    assert to_tuples(tuesday_df.select("user_id", "event_date")) == [(2, TUESDAY)]
    dashboard_df = dashboards.intraday_dashboard(spark, str(tmp_path / "out"))
    assert to_tuples(dashboard_df) == [(datetime(2023, 10, 3), 1, 1, 0, 0, 1)]


def test_jobs_read_catalog_tables_of_any_format(spark, tmp_path):
    data_dir = write_input_files(
        tmp_path,
        feed_actions=[feed_row(1, "2023-10-02"), feed_row(2, "2023-10-03", "like")],
    )
    catalog.create_namespace(spark, "lake", data_dir)
    read_feed(spark, data_dir).write.format("orc").partitionBy(
        "event_date"
    ).saveAsTable("lake.feed_actions")
    for job in (
        dashboards.intraday_dashboard,
        extracts.sql_query_run,
        streams.stream_intraday_kpis,
    ):
        assert_rows_equal(job(spark, "catalog:lake"), job(spark, data_dir))


def test_daily_table_overwrites_partitions_and_inserts_missing_data(spark, tmp_path):
    def make_daily_df(*rows):
        return make_df(spark, rows, "event_date date, id long")

    table = DailyTable.open(spark, str(tmp_path / "table"), make_daily_df().schema)
    assert to_tuples(table.read()) == [] and to_tuples(table.read([MONDAY])) == []
    table.replace_days(make_daily_df((MONDAY, 1), (TUESDAY, 2)))
    table.replace_days(make_daily_df((TUESDAY, 3)))
    table.add_missing_days(make_daily_df((MONDAY, 4), (WEDNESDAY, 5)))
    table.add_missing_rows(make_daily_df((MONDAY, 1), (MONDAY, 6)), "id")
    assert_rows_equal(
        table.read(), [(MONDAY, 1), (MONDAY, 6), (TUESDAY, 3), (WEDNESDAY, 5)]
    )
    assert_rows_equal(table.read([TUESDAY, day("2030-01-01")]), [(TUESDAY, 3)])


def test_daily_table_rejects_directory_not_partitioned_by_date(spark, odd_dir):
    with pytest.raises(ValueError, match="not laid out by day"):
        DailyTable.open(
            spark, f"{odd_dir}/feed_actions.parquet", read_feed(spark, odd_dir).schema
        )


_TEXT = st.none() | st.text("\\Ntnr0\t\n\r\0\"' ,#é\ufeff\u2028\x85\x1a") | st.text()


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(st.lists(st.tuples(_TEXT, _TEXT), min_size=100, max_size=200))
@example(
    [
        ("", ""),
        (" ", " "),
        (None, r"\N"),
        ("\\\\N", "\\t\\"),
        ("a", "b"),
        ("#", '"'),
        ("x" * 50_000, "\r\n"),
    ]
)
def test_tsv_round_trip(spark, tmp_path_factory, rows):
    df = make_df(spark, rows, "a string, b string")
    path = write_tsv(df, str(tmp_path_factory.mktemp("tsv")), "export")
    assert_rows_equal(read_tsv(spark, path, df.schema), rows)


def test_write_tsv_includes_header_and_overwrites_on_rerun(spark, tmp_path):
    rows = [
        (MONDAY, datetime(2023, 9, 3, 0, 30, 0, 1), 0.1 + 0.2, "a\tb"),
        (None, None, None, None),
    ]
    df = make_df(spark, rows, "day date, time timestamp_ntz, ctr double, city string")
    write_tsv(df.repartition(2), str(tmp_path), "export")
    path = write_tsv(df.coalesce(1), str(tmp_path), "export")
    assert [file.read_text() for file in Path(path).glob("*.tsv")] == [
        "day\ttime\tctr\tcity\n2023-10-02\t2023-09-03 00:30:00.000001\t0.30000000000000004\ta\\tb\n\\N\t\\N\t\\N\t\\N\n"
    ]
    assert to_tuples(read_tsv(spark, path, df.schema)) == rows


def test_parse_lines_assigns_validation_status(spark):
    rows = [(FEED, feed_line_with_field(field, text)) for field, text, _ in FIELD_CASES]
    lines_df = make_df(spark, rows, "log_name string, line string")
    assert to_tuples(exports.parse_lines(lines_df).select("status")) == [
        (status,) for *_, status in FIELD_CASES
    ]


def test_sql_runs_in_named_namespace_and_binds_parameters(spark, odd_dir, sample_dir):
    assert_matches_sql(
        extracts.sql_query_run(spark, odd_dir, namespace="team"),
        odd_dir,
        extracts_sql.SQL_QUERY_RUN,
    )
    # This simulated SQL injection must be bound as a string literal.
    injection_params = {"city": "' OR 1 = 1 --"}
    result_df = catalog.run_sql(
        spark,
        "SELECT count(*) FROM {db}.feed_actions WHERE city = :city",
        "team",
        injection_params,
    )
    assert to_tuples(result_df) == [(0,)]
    with pytest.raises(ValueError, match="not a plain SQL name"):
        catalog.run_sql(
            spark, "SELECT * FROM {db}.feed_actions", "team.feed_actions; --"
        )
    with pytest.raises(ValueError, match="does not read"):
        extracts.sql_query_run(spark, sample_dir, namespace="team")
