import pytest
from pyspark.sql.functions import col, lit

from feedscope.operators import audience as lifecycle
from feedscope.operators import sketches
from feedscope.plans import audience, audience_sql, dashboards, dashboards_sql
from tests.support import (
    assert_rows_equal,
    day,
    feed_row,
    index_by_key,
    write_input_files,
    query,
    to_tuples,
)


def assert_estimates(
    estimates: dict, exact: dict, columns: list[str], tolerance: float = 0.05
) -> None:
    assert estimates.keys() == exact.keys()
    for key, row in exact.items():
        for column in columns:
            assert estimates[key][column] == pytest.approx(
                row[column], rel=tolerance
            ), (key, column)


def test_weekly_statuses_change_at_monday_midnight(spark, tmp_path):
    week1 = "2023-10-08 23:59:59.999999"
    week2 = "2023-10-09 00:00:00"
    week3 = "2023-10-18"
    visits = [(1, week1), (1, week2), (1, week3), (2, week1), (2, week3), (3, week2)]
    data_dir = write_input_files(
        tmp_path, feed_actions=[feed_row(*visit) for visit in visits]
    )
    assert_rows_equal(
        audience.weekly_lifecycle(spark, data_dir),
        [
            (day("2023-10-02"), 2, 0, 0, 0),
            (day("2023-10-09"), 1, 1, 0, -1),
            (day("2023-10-16"), 0, 1, 1, -1),
        ],
    )
    assert to_tuples(
        audience.weekly_audience(spark, data_dir, as_of=day("2023-10-08"))
    ) == [(day("2023-10-02"), day("2023-09-25"), "new", 2)]


def test_detects_outage_and_ranks_affected_city_first(spark, tmp_path):
    rows = [
        feed_row(user, f"2023-10-{date:02d}", city="Dark" if user < 3 else "Port")
        for user in range(8)
        for date in range(1, 13)
        if not (user < 3 and date == 10)
    ]
    data_dir = write_input_files(tmp_path, feed_actions=rows)
    cities = (
        audience.dau_drop_diagnosis(spark, data_dir)
        .filter("dimension = 'city'")
        .drop("dimension")
    )
    assert_rows_equal(
        cities,
        [
            (day("2023-10-10"), "Dark", 3.0, 0, -3.0, 1),
            (day("2023-10-10"), "Port", 5.0, 5, 0.0, 2),
        ],
    )
    absent_users = audience.absent_users_by_city(spark, data_dir).filter(
        "absent_users > 0"
    )
    assert to_tuples(absent_users) == [
        (day("2023-10-10"), "Aland", "Dark", 3, 3, 3, 1.0)
    ]


def test_rolling_active_user_estimates_are_within_tolerance(spark, sample_dir):
    estimates = index_by_key(
        dashboards.active_users_approx(spark, sample_dir), "service", "event_date"
    )
    exact = index_by_key(
        query(sample_dir, dashboards_sql.TRAILING_ACTIVE_USERS), "service", "event_date"
    )
    assert_estimates(estimates, exact, ["dau", "wau", "mau"])


def test_rolling_active_users_reuse_sketches_from_previous_runs(spark, tmp_path):
    for date, users in [
        ("2023-10-01", [1, 2]),
        ("2023-10-07", [2, 3]),
        ("2023-10-31", [4]),
    ]:
        data_dir = write_input_files(
            tmp_path / date, feed_actions=[feed_row(user, date) for user in users]
        )
        active_users = dashboards.active_users_approx(
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert_rows_equal(
        active_users.filter("service = 'app'").select("dau", "wau", "mau"),
        [(2, 2, 2), (2, 3, 3), (1, 1, 3)],
    )


def test_weekly_estimates_are_exact_for_small_audiences(spark, odd_dir):
    exact = to_tuples(query(odd_dir, audience_sql.WEEKLY_AUDIENCE_BY_COUNTRY))
    assert_rows_equal(audience.weekly_audience_approx(spark, odd_dir), exact)


def test_weekly_estimates_detect_single_churned_user_in_large_audience(spark):
    def make_events(country, date, start_id, end_id):
        return spark.range(start_id, end_id).select(
            lit(country).alias("country"),
            col("id").alias("user_id"),
            lit(day(date)).alias("event_date"),
        )

    events = (
        make_events("loyal", "2023-10-02", 0, 70_000)
        .union(make_events("loyal", "2023-10-09", 1, 70_002))
        .union(make_events("fickle", "2023-10-02", 0, 70_000))
        .union(make_events("fickle", "2023-10-09", 35_000, 105_000))
    )
    key = "country", "week_start", "status"
    visits = lifecycle.weeks_visited(
        lifecycle.active_weeks(events, ["country"]), ["country"]
    )
    exact = lifecycle.week_over_week_lifecycle(
        lifecycle.weekly_lifecycle(visits, ["country"])
    )
    estimates, repartitioned_estimates = (
        index_by_key(sketches.estimate_weekly_audience(df, ["country"]), *key)
        for df in (events, events.union(events).repartition(3))
    )
    assert_estimates(
        estimates,
        index_by_key(lifecycle.unpivot_statuses(exact, ["country"]), *key),
        ["num_users"],
    )
    assert estimates["loyal", day("2023-10-09"), "gone"]["num_users"] == -1
    assert repartitioned_estimates == estimates
