"""Estimation for the local level model: a random walk with observation noise.

See Durbin and Koopman, "Time Series Analysis by State Space Methods", chapter 2.
"""

from collections.abc import Iterator

import numpy as np

FIT_SCHEMA = (
    "noise_variance double, level_variance double, final_level double, final_variance double, "
    "log_likelihood double"
)

AVERAGE_SCHEMA = (
    "noise_variance double, level_variance double, final_level double, final_variance double, "
    "predictions array<double>, prediction_variances array<double>"
)

_GRID_POINTS = (65, 17, 17)
_LEVEL_SHARES = np.linspace(0, 1, 41)


def fit(series: np.ndarray) -> dict[str, np.ndarray]:
    """Fit each row of `series` by maximum likelihood. A constant row has zero variances and a NaN log-likelihood.

    The total variance (noise plus level) has a closed form, so only the level's share needs a grid search.
    The grid is densest near zero, where the likelihood changes fastest, and is then refined around the best point.
    """
    rows = np.arange(len(series))
    low = np.zeros(len(series))
    high = np.ones(len(series))
    for n_points in _GRID_POINTS:
        grid = np.linspace(low, high, n_points, axis=1)
        candidates = _kalman_filter(series, grid**4)
        best_idx = np.argmax(candidates["log_likelihood"], axis=1)
        low = grid[rows, np.maximum(best_idx - 1, 0)]
        high = grid[rows, np.minimum(best_idx + 1, n_points - 1)]
    fitted = {name: values[rows, best_idx] for name, values in candidates.items()}
    fitted["final_level"] = fitted["final_level"].clip(
        series.min(axis=1), series.max(axis=1)
    )
    return fitted


def average(series: np.ndarray) -> dict[str, np.ndarray]:
    """Compute each row's likelihood-weighted average fit over a uniform grid of the level's variance share.

    Drift and noise are hard to separate in short series, so the maximum likelihood fit often misses real drift.
    Variances include the between-fit variance. `predictions` are one step ahead, starting from the second day.
    """
    fits = _kalman_filter(series, _LEVEL_SHARES[None])
    levels, variances = (
        np.stack(history[:-1])
        for history in zip(*_filtered_levels(series, _LEVEL_SHARES[None]))
    )
    variances = (variances + 1) * (fits["noise_variance"] + fits["level_variance"])
    log_likelihoods = np.nan_to_num(fits["log_likelihood"])
    weights = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    weights /= weights.sum(axis=1, keepdims=True)

    def pool_moments(
        fit_means: np.ndarray, fit_variances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mean = (
            (weights * fit_means)
            .sum(axis=-1)
            .clip(series.min(axis=1), series.max(axis=1))
        )
        return (
            mean.T,
            (weights * (fit_variances + (fit_means - mean[..., None]) ** 2))
            .sum(axis=-1)
            .T,
        )

    averages = {
        name: (weights * fits[name]).sum(axis=1)
        for name in ("noise_variance", "level_variance")
    }
    averages["final_level"], averages["final_variance"] = pool_moments(
        fits["final_level"], fits["final_variance"]
    )
    averages["predictions"], averages["prediction_variances"] = pool_moments(
        levels, variances
    )
    return averages


def _filtered_levels(
    series: np.ndarray, level_share: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each day's filtered level and its variance, in units of the total (noise plus level) variance."""
    noise_share = 1 - level_share
    level = series[:, :1] * np.ones_like(level_share)
    variance = noise_share
    yield level, variance
    for observed in series.T[1:]:
        gain = (variance + level_share) / (variance + 1)
        level = level + gain * (observed[:, None] - level)
        variance = gain * noise_share
        yield level, variance


def _kalman_filter(
    series: np.ndarray, level_share: np.ndarray
) -> dict[str, np.ndarray]:
    states = _filtered_levels(series, level_share)
    level, variance = next(states)
    weighted_sse = np.zeros_like(level)
    log_variance_sum = np.zeros_like(level)
    for observed in series.T[1:]:
        weighted_sse += (observed[:, None] - level) ** 2 / (variance + 1)
        log_variance_sum += np.log(variance + 1)
        level, variance = next(states)
    n_steps = max(series.shape[1] - 1, 1)
    scale = weighted_sse / n_steps
    log_scale = np.log(
        2 * np.pi * scale, out=np.full_like(scale, np.nan), where=scale > 0
    )
    return {
        "noise_variance": scale * (1 - level_share),
        "level_variance": scale * level_share,
        "final_level": level,
        "final_variance": scale * variance,
        "log_likelihood": -(n_steps * (log_scale + 1) + log_variance_sum) / 2,
    }
