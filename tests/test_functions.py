import math
from decimal import Decimal
from fractions import Fraction

import pytest
import xxhash

from feedscope.functions.dates import Period, is_on_dates
from feedscope.functions.distributions import (
    normal_p_value,
    student_critical_value,
    student_p_value,
)
from feedscope.functions.metrics import rounded_ratio
from tests.support import day, make_df, to_tuples


def test_period_bounds_are_inclusive():
    week = Period.before(day("2023-11-19"), 7)
    assert week == Period.parse("2023-11-12..2023-11-18")
    assert week.days == 7
    assert Period.parse("2023-11-12").days == 1
    with pytest.raises(ValueError):
        Period.parse("2023-11-12..2023-11-11")


def test_date_filter_handles_hundreds_of_non_contiguous_dates(spark):
    calendar_df = spark.range(600).selectExpr(
        "date_add(DATE '2020-01-01', int(id)) AS event_date"
    )
    dates = [row[0] for row in to_tuples(calendar_df)]
    selected_dates = sorted({*dates[::2], *dates[100:110]})
    assert [
        row[0] for row in to_tuples(calendar_df.filter(is_on_dates(selected_dates)))
    ] == selected_dates


def test_ratios_round_half_to_even_on_the_exact_fraction(spark):
    pairs = [(likes, views) for views in (1, 3, 8, 40, 200) for likes in range(45)] + [
        (10**15 + 1, 8 * 10**15)
    ]
    counts_df = make_df(spark, [*pairs, (1, 0)], "likes long, views long")
    ratios = [
        row[0] for row in to_tuples(counts_df.select(rounded_ratio("likes", "views")))
    ]
    assert ratios == [
        Decimal(round(Fraction(100 * likes, views))) / 100 for likes, views in pairs
    ] + [None]


def test_student_p_values_match_closed_forms(spark):
    closed_forms = {
        1.0: lambda t: 1 - 2 * math.atan(abs(t)) / math.pi,
        2.0: lambda t: 1 - abs(t) / math.sqrt(2 + t * t),
        1e9: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    cases = [
        (t, dof) for dof in closed_forms for t in (0.0, 1e-4, -0.5, 1.0, 1.96, -4.0)
    ]
    t_stats_df = make_df(
        spark, [*cases, (50.0, 100.0), (None, 3.0)], "t double, dof double"
    )
    p_values = [
        row[0] for row in to_tuples(t_stats_df.select(student_p_value("t", "dof")))
    ]
    assert p_values[:-2] == pytest.approx(
        [closed_forms[dof](t) for t, dof in cases], rel=1e-6
    )
    assert p_values[-2:] == [0.0, None]


def test_normal_p_values(spark):
    z_scores_df = make_df(
        spark, [(0.0,), (-1.959963984540054,), (8.0,), (None,)], "z double"
    )
    assert to_tuples(z_scores_df.select(normal_p_value("z"))) == [
        (1.0,),
        (pytest.approx(0.05),),
        (0.0,),
        (None,),
    ]


@pytest.mark.parametrize(
    "dof, expected", [(1, 12.706205), (2, 4.302653), (6, 2.446912), (29, 2.045230)]
)
def test_student_critical_values_match_t_table(dof, expected):
    assert student_critical_value(0.95, dof) == pytest.approx(expected, abs=1e-6)
