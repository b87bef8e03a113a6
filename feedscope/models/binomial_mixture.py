"""Maximum likelihood estimation of a two-component binomial mixture using multi-start EM.

The best starting points are refined with squared extrapolation (SQUAREM); see Varadhan and Roland, "Simple and
globally convergent methods for accelerating the convergence of any EM algorithm", 2008.
"""

from itertools import combinations

import numpy as np

FIT_SCHEMA = "low_ctr double, high_ctr double, high_share double, log_likelihood double, single_log_likelihood double"

_PROBABILITY_EPSILON = 1e-15
_OUTLIERS, _FINALISTS = 6, 6
_TRIAL_STEPS, _MOST_STEPS = 3, 300
_MIN_GAIN = 1e-7


def fit(likes: np.ndarray, views: np.ndarray, units: np.ndarray) -> dict[str, float]:
    """Estimate two rates and the higher one's mixture weight. `units` is the frequency of each (likes, views) pair."""
    counts = np.stack([likes, views - likes]).astype(float)
    pooled_rate = units @ counts[0] / (units @ counts.sum(axis=0))
    rates = likes / views
    pooled_log_liks = _log_probabilities(np.array([pooled_rate]))[0] @ counts

    # A single heavy user can form a component, so also try the worst-fitting rates as low-weight components.
    outliers = np.argsort(
        pooled_log_liks - (_log_probabilities(rates) * counts.T).sum(axis=1),
        kind="stable",
    )[:_OUTLIERS]
    rate_order = np.argsort(rates, kind="stable")
    quantiles = np.interp(
        [0.05, 0.25, 0.5, 0.75, 0.95],
        units[rate_order].cumsum() / units.sum(),
        rates[rate_order],
    )
    typical_rates = [pooled_rate, *quantiles]
    extreme_rates = [0, 1, rates[views.argmax()], *rates[outliers]]
    starts = [
        (*pair, 0.5)
        for pair in combinations([*typical_rates, rates[views.argmax()]], 2)
    ]
    starts += [
        (pooled_rate, rate, weight)
        for rate in extreme_rates
        for weight in (0.05, 1 / (1 + units.sum()))
    ]

    trial_fits = sorted(
        _run_em(np.clip(start, 1e-9, 1 - 1e-9), counts, units, _TRIAL_STEPS)
        for start in starts
    )
    refined_fits = [
        _run_em(np.array(start), counts, units, _MOST_STEPS)
        for _, start in trial_fits[-_FINALISTS:]
    ]
    log_lik, (rate_a, rate_b, weight) = max(
        [*refined_fits, (units @ pooled_log_liks, (pooled_rate, pooled_rate, 0.0))]
    )
    return {
        "low_ctr": min(rate_a, rate_b),
        "high_ctr": max(rate_a, rate_b),
        "high_share": weight if rate_a <= rate_b else 1 - weight,
        "log_likelihood": log_lik,
        "single_log_likelihood": units @ pooled_log_liks,
    }


def _log_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Return log(p) and log(1 - p) for each probability p."""
    return np.log(
        np.maximum(
            np.stack([probabilities, 1 - probabilities], axis=1), _PROBABILITY_EPSILON
        )
    )


def _em_step(
    params: np.ndarray, counts: np.ndarray, units: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood of `params` (two rates and the second one's weight) and their EM update."""
    log_joint = (
        _log_probabilities(params[:2]) @ counts + _log_probabilities(1 - params[2:]).T
    )
    log_liks = np.logaddexp(*log_joint)
    responsibilities = units * np.exp(log_joint - log_liks)
    expected_counts = responsibilities @ counts.T
    rates = expected_counts[:, 0] / np.maximum(
        expected_counts.sum(axis=1), np.finfo(float).tiny
    )
    return units @ log_liks, np.append(
        rates, responsibilities[1].sum() / units.sum()
    ).clip(_PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)


def _run_em(
    params: np.ndarray, counts: np.ndarray, units: np.ndarray, max_iter: int
) -> tuple[float, tuple[float, ...]]:
    log_lik, first_update = _em_step(params, counts, units)
    for _ in range(max_iter):
        baseline_log_lik, second_update = _em_step(first_update, counts, units)
        delta = first_update - params
        curvature = second_update - 2 * first_update + params
        step_size = max(
            np.linalg.norm(delta)
            / max(np.linalg.norm(curvature), _PROBABILITY_EPSILON),
            1,
        )
        while True:
            extrapolated = (
                params + 2 * step_size * delta + step_size**2 * curvature
            ).clip(second_update / 10, 1 - (1 - second_update) / 10)
            candidate = _em_step(extrapolated, counts, units)[1]
            candidate_log_lik, next_update = _em_step(candidate, counts, units)
            if candidate_log_lik >= baseline_log_lik or step_size == 1:
                break
            step_size = max(step_size / 4, 1)
        gain = candidate_log_lik - log_lik
        log_lik = candidate_log_lik
        params = candidate
        first_update = next_update
        if gain < _MIN_GAIN:
            break
    return log_lik, tuple(params)
