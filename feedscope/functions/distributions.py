"""Tail probabilities, evaluated by the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

MIN_P_VALUE = 1e-12

_INCOMPLETE_BETA = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
_ERFC = "'org.apache.commons.math3.special.Erf', 'erfc'"


def student_p_value(t: str, dof: str) -> Column:
    """Return the two-sided Student's t p-value from two double columns. Values below 1e-12 are reported as 0."""
    t_squared = f"{t} * {t}"
    tail_prob = f"try_reflect({_INCOMPLETE_BETA}, {dof} / ({dof} + {t_squared}), {dof} / 2, 0.5D)"
    # With millions of users and a small t, dof / (dof + t^2) is so close to 1 that it loses precision.
    central_prob = f"try_reflect({_INCOMPLETE_BETA}, {t_squared} / ({dof} + {t_squared}), 0.5D, {dof} / 2)"
    return _zero_small_p_value(
        f"CASE WHEN {t_squared} < 1 THEN 1 - double({central_prob}) WHEN {t_squared} >= 1 THEN double({tail_prob}) END"
    )


def normal_p_value(z: str) -> Column:
    """Return the two-sided standard normal p-value. Values below 1e-12 are reported as 0."""
    return _zero_small_p_value(f"double(try_reflect({_ERFC}, abs({z}) / sqrt(2)))")


def _zero_small_p_value(p_value: str) -> Column:
    return expr(f"if({p_value} < {MIN_P_VALUE}, 0D, {p_value})")


def student_critical_value(coverage: float, dof: int) -> float:
    """Return the critical value c such that P(|T| <= c) = `coverage` for Student's t with `dof` degrees of freedom."""
    low, high = 0.0, math.pi / 2
    while high - low > 1e-15:
        angle = (low + high) / 2
        low, high = (
            (angle, high) if _student_coverage(angle, dof) < coverage else (low, angle)
        )
    return math.sqrt(dof) * math.tan(low)


def _student_coverage(angle: float, dof: int) -> float:
    """Compute P(|T| < sqrt(dof) tan(angle)) using the finite series in Abramowitz and Stegun 26.7.3 and 26.7.4."""
    parity = dof % 2
    series, term = 0.0, math.cos(angle) ** parity
    for power in range(parity, dof - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return (
        (angle + math.sin(angle) * series) * 2 / math.pi
        if parity
        else math.sin(angle) * series
    )
