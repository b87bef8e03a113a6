"""Check jobs against hand-calculated results on small logs covering ties, nulls and period boundaries."""

import math
from datetime import timedelta

import pytest

from feedscope.cli import discover_jobs
from feedscope.functions.dates import Period
from feedscope.sources.schemas import SLICES
from tests.support import (
    assert_rows_equal,
    campaign_row,
    day,
    experiment_row,
    feed_row,
    write_input_files,
    message_row,
)

LAST_INSTANT = "23:59:59.999999"


def october_date(day_num: int):
    return day("2023-09-30") + timedelta(day_num)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a factory that writes the given input tables and returns a function to run any job on them by name."""

    def make_job_runner(**tables):
        data_dir = write_input_files(tmp_path, **tables)
        return lambda name, **options: discover_jobs()[name](spark, data_dir, **options)

    return make_job_runner


def test_retention(run):
    run_job = run(
        feed_actions=[
            # User 1 has three rows tied for the earliest timestamp; the minimum source, 'ads', breaks the tie.
            *(
                feed_row(1, "2023-10-23", source=source)
                for source in ("organic", None, "ads")
            ),
            feed_row(1, f"2023-10-25 {LAST_INSTANT}", None),
            *[feed_row(2, "2023-10-23", source="ads")] * 2,
            feed_row(2, "2023-10-26"),
            feed_row(3, "2023-10-25", source=None, os=None),
            feed_row(4, "2023-10-25"),
            feed_row(4, "2023-10-26", source="ads"),
        ],
        campaigns=[
            campaign_row(1, "ads", "2023-10-20", "2023-10-23"),
            campaign_row(2, "ads", "2023-10-24", "2023-10-26"),
            campaign_row(3, "contest", "2023-10-23", "2023-10-23"),
        ],
    )
    paid_rows = [
        (october_date(23), "ads", offset, 2, active, active / 2)
        for offset, active in enumerate([2, 0, 1])
    ]
    organic_row = (october_date(25), "organic", 0, 1, 1, 1.0)
    assert_rows_equal(run_job("cohort_retention_by_source"), [*paid_rows, organic_row])
    assert_rows_equal(run_job("cohort_retention_by_source", cohorts=2), [organic_row])
    paid_curve = [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 2, 1, 0.5)]
    assert_rows_equal(
        run_job("retention_curves"),
        [("ads", "iOS", *point) for point in paid_curve]
        + [("organic", "iOS", 0, 1, 1, 1.0), ("organic", "iOS", 1, 1, 1, 1.0)]
        + [("unknown", "unknown", 0, 1, 1, 1.0), ("unknown", "unknown", 1, 1, 0, 0.0)],
    )
    assert_rows_equal(
        run_job("campaign_retention"),
        [(1, "campaign", *point) for point in paid_curve]
        + [(1, "other", 0, 2, 2, 1.0), (1, "other", 1, 2, 1, 0.5)],
    )


def test_weekly_activity(run):
    run_job = run(
        feed_actions=[
            feed_row(1, f"2023-10-08 {LAST_INSTANT}"),
            feed_row(1, "2023-10-09"),
            feed_row(2, "2023-10-02"),
        ],
        message_actions=[
            message_row(2, None, "2023-10-15"),
            message_row(3, 1, "2023-10-16"),
        ],
    )
    week1 = october_date(2)
    week2 = october_date(9)
    week3 = october_date(16)
    assert_rows_equal(
        run_job("user_weeks_visited"), [(1, [week1, week2], 1, 0), (2, [week1], 0, 1)]
    )
    assert_rows_equal(
        run_job("weekly_audience_by_service"),
        [("feed", week1, 2, 0, 0), ("feed", week2, 0, 1, -1), ("feed", week3, 0, 0, -1)]
        + [("messenger", week2, 1, 0, 0), ("messenger", week3, 1, 0, -1)]
        + [("app", week1, 2, 0, 0), ("app", week2, 0, 2, 0), ("app", week3, 1, 0, -2)],
    )


def test_daily_metrics(run):
    run_job = run(
        feed_actions=[
            *[feed_row(1, "2023-10-02")] * 2,
            feed_row(1, f"2023-10-02 {LAST_INSTANT}", "like"),
            feed_row(2, "2023-10-02", "LIKE", None, os="ios"),
            feed_row(1, "2023-10-09", "like", os=None),
        ],
        message_actions=[
            *(
                message_row(1, receiver, "2023-10-09", country=None)
                for receiver in (1, None)
            ),
            message_row(3, 9, "2023-10-09", country=None),
        ],
    )
    monday = october_date(2)
    next_monday = october_date(9)
    assert_rows_equal(
        run_job("user_feed_counts"),
        [(monday, 1, 2, 1), (monday, 2, 0, 0), (next_monday, 1, 0, 1)],
    )
    assert_rows_equal(
        run_job("messenger_daily_kpis"), [(next_monday, "unknown", 2, 3, 1.5)]
    )
    assert_rows_equal(
        run_job("audience_breakdown").filter("dimension IN ('os', 'age')"),
        [
            ("age", "30", 2, 1.0, 5),
            ("os", "iOS", 1, 0.5, 3),
            ("os", "ios", 1, 0.5, 1),
            ("os", "unknown", 1, 0.5, 1),
        ],
    )
    assert_rows_equal(
        run_job("user_day_activity").select(
            "event_date", "user_id", "country", "os", "feed_events", "messages"
        ),
        [
            (monday, 1, "Aland", "iOS", 3, 0),
            (monday, 2, "Aland", "ios", 1, 0),
            (next_monday, 1, "Aland", None, 1, 0),
        ]
        + [(next_monday, 1, None, "iOS", 0, 1), (next_monday, 3, None, "iOS", 0, 1)],
    )
    previous = {"dau": 2.0, "views": 2.0, "likes": 1.0, "ctr": 0.5}
    latest = {"dau": 1.0, "views": 0.0, "likes": 1.0}
    latest["ctr"] = None
    assert_rows_equal(
        run_job("daily_metric_series"),
        [
            ("Aland", monday, *metric)
            for metric in (previous | {"avg_posts": 1.5}).items()
        ]
        + [
            ("Aland", next_monday, *metric)
            for metric in (latest | {"avg_posts": 1.0}).items()
        ],
    )
    assert_rows_equal(
        run_job("period_overlay", run_date=october_date(10)),
        [("previous", monday, 7, *metric) for metric in previous.items()]
        + [("latest", next_monday, 7, *metric) for metric in latest.items()],
    )
    assert_rows_equal(
        run_job("week_over_week")
        .filter("event_date = '2023-10-09'")
        .drop("event_date"),
        [("Aland", "feed_dau", 1.0, 2.0, -50.0), ("Aland", "views", 0.0, 2.0, -100.0)]
        + [("Aland", "likes", 1.0, 1.0, 0.0), ("Aland", "ctr", None, 0.5, None)]
        + [
            ("unknown", "messenger_dau", 2.0, None, None),
            ("unknown", "messages", 3.0, None, None),
        ]
        + [("unknown", "messages_per_user", 1.5, None, None)],
    )
    assert_rows_equal(
        run_job("segment_app_reports", run_date=october_date(10)).filter(
            "metric LIKE '%only%' OR metric = 'messages_per_user'"
        ),
        [
            ("Aland", "feed_only_users", 1.0, 2.0, -50.0),
            ("Aland", "messenger_only_users", 0.0, 0.0, None),
        ]
        + [
            ("unknown", "feed_only_users", 0.0, 0.0, None),
            ("unknown", "messenger_only_users", 2.0, 0.0, None),
        ]
        + [
            ("Aland", "messages_per_user", None, None, None),
            ("unknown", "messages_per_user", 1.5, None, None),
        ],
    )


def test_cross_service_usage(run):
    week = [october_date(2 + offset) for offset in range(7)]
    run_job = run(
        feed_actions=[feed_row(user, str(date)) for user in (1, 1, 2) for date in week]
        + [feed_row(2, "2023-11-01", None)],
        # User 2's Sunday message has a null receiver, so it does not count as messenger activity.
        message_actions=[message_row(1, 7, str(date)) for date in week]
        + [
            message_row(2, None if date == week[6] else 7, str(date))
            for date in [*week, october_date(32)]
        ],
    )
    assert_rows_equal(
        run_job("everyday_users_activity"), [(date, week[0], 1, 2, 1) for date in week]
    )
    assert_rows_equal(
        run_job("single_service_users"),
        [("2023-10", 1, 0, 0), ("2023-11", 0, 1, 0), ("all", 1, 1, 1)],
    )


def test_post_rankings_and_campaign_lift(run):
    likes = [
        (1, 4),
        (1, 4),
        (1, 3),
        (2, 3),
        (1, 9),
        (1, 9),
        (1, 9),
        (1, 5),
        (1, 6),
        (1, None),
    ]
    run_job = run(
        feed_actions=[
            feed_row(1, f"2023-10-09 {LAST_INSTANT}", post_id=9),
            *(feed_row(user, "2023-10-10", "like", post) for user, post in likes),
            *[feed_row(2, "2023-10-11", post_id=6)] * 2,
            feed_row(3, "2023-10-19", "like", 6),
        ],
        campaigns=[campaign_row(1, "contest", "2023-10-10", "2023-10-11")],
    )
    assert_rows_equal(
        run_job("contest_winning_posts"),
        [(1, 1, 3, 2, 2), (1, 2, 4, 2, 1), (1, 3, 5, 1, 1)],
    )
    assert_rows_equal(
        run_job("top_posts", places=3),
        [(1, 6, 2, 2, 1, 1.0), (2, 9, 1, 3, 1, 3.0), (3, 3, 0, 2, 0, None)],
    )
    assert_rows_equal(
        run_job("campaign_lift").drop("campaign_id"),
        [("dau", 1.0, 1.5, None, 50.0, None), ("views", 1.0, 1.0, None, 0.0, None)]
        + [("likes", 0.0, 5.0, None, None, None), ("ctr", 0.0, 0.0, None, None, None)]
        + [("avg_posts", 1.0, 3.25, None, 225.0, None)],
    )


def test_experiments(run):
    # Final CTRs are 0 and 1 in control, 2 and 3 in treatment. User 2 is in both arms, and user 4 has no views.
    day1_events = [
        (1, 0, "view"),
        (2, 0, "view"),
        (2, 0, "like"),
        (2, 1, "view"),
        (2, 1, "like"),
    ]
    day2_events = [(2, 1, "like"), (3, 1, "view"), *[(3, 1, "like")] * 3]
    events = {
        "2023-10-02": day1_events,
        f"2023-10-03 {LAST_INSTANT}": day2_events,
        "2023-10-01": [(1, 0, "like")],
    }
    run_job = run(
        feed_actions=[
            feed_row(user, ts, action, exp_group=arm)
            for ts in events
            for user, arm, action in events[ts]
        ]
        + [feed_row(4, "2023-10-02", "like", exp_group=1, os=None)],
        experiments=[experiment_row(1, "ab", 0, 1, "2023-10-02", "2023-10-08")],
    )
    t_stat = -math.sqrt(8)
    p_value = 1 - math.sqrt(8 / 10)
    assert_rows_equal(
        run_job("experiment_daily_readout"),
        [
            (1, october_date(2), 2, 1, 0.5, 1.0, None, None),
            (1, october_date(3), 2, 2, 0.5, 2.5, t_stat, p_value),
        ],
    )
    assert_rows_equal(
        run_job("welch_test_by_segment", dimensions=["os"]),
        [
            (1, "os", "iOS", 2, 2, 0.5, 2.5, t_stat, 2.0, p_value),
            (1, "os", "unknown", 0, 0, *[None] * 5),
        ],
    )
    assert_rows_equal(
        run_job("arm_balance_check"), [(1, 2, 3, 1, 0.5, math.erfc(math.sqrt(0.1)))]
    )


def test_forecast_inputs_and_baselines(run):
    users_by_day = {10: 1, 11: 2, 12: 3, 13: 9}
    september_counts = [1, 2, 3, 4, 5, 6, 7, *[10] * 7]
    run_job = run(
        feed_actions=[
            feed_row(user, str(october_date(d)))
            for d in users_by_day
            for user in range(users_by_day[d])
        ]
        + [feed_row(1, "2023-10-09")]
        + [
            feed_row(1, f"2023-09-{d:02}", country=None)
            for d, n in enumerate(september_counts, 3)
            for _ in range(n)
        ],
        message_actions=[
            message_row(1, None if d == 12 else 2, str(october_date(d)))
            for d in (10, 10, 11, 12, 13)
        ],
    )
    assert_rows_equal(
        run_job(
            "forecast_features", training=Period(october_date(9), october_date(12))
        ),
        [
            (october_date(10), 1, 1, 2, 3, 0, -1.0, None),
            (october_date(11), 2, 2, 1, 3, 0, 0.0, None),
        ]
        + [(october_date(12), 3, 3, 0, 3, 1, 1.0, None)],
    )
    # The September linear trend forecasts 8 through 14, so the absolute errors are 2, 1, 0, 1, 2, 3 and 4.
    smape = 2 * (2 / 18 + 1 / 19 + 1 / 21 + 2 / 22 + 3 / 23 + 4 / 24) / 7
    scores = {
        "mae": 13 / 7,
        "mse": 5.0,
        "mape": 13 / 70,
        "wmape": 13 / 70,
        "smape": smape,
        "rmsse": math.sqrt(5),
    }
    assert_rows_equal(
        run_job(
            "trend_baseline_scores", training=Period.parse("2023-09-03..2023-09-16")
        ).filter("trend = 'linear'"),
        [("unknown", "linear", *score) for score in scores.items()],
    )


def test_slice_audit(run):
    def slice_row(day_num: int, dimension: str, views: int = 1) -> dict:
        return dict(
            zip(
                SLICES.names,
                (october_date(day_num), dimension, "x", views, 0, 0, 0, 0, 0),
            )
        )

    valid_rows = [slice_row(1, "os"), slice_row(1, "gender"), slice_row(1, "age")]
    rerun_rows = [
        slice_row(3, "os"),
        slice_row(3, "os"),
        slice_row(3, "gender"),
        slice_row(3, "gender", 5),
        slice_row(3, "age", 2),
    ]
    assert_rows_equal(
        run(
            slice_history=[
                *valid_rows,
                *rerun_rows,
                slice_row(4, "os"),
                slice_row(4, "age"),
            ]
        )("slice_history_audit"),
        [
            (october_date(1), 3, 0, 0, 3, True, False),
            (october_date(2), 0, 0, 0, 0, None, True),
        ]
        + [
            (october_date(3), 5, 2, 1, 3, False, True),
            (october_date(4), 2, 0, 0, 2, True, True),
        ],
    )
