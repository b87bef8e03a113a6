"""Least squares for a regression whose errors follow a damped local trend.

Each day, with a local level l and drift b that start at zero:

    error = value - intercept - slope * axis - weights . regressors - l - DAMPING * b
    l, b = l + DAMPING * b + alpha * error, DAMPING * b + alpha * gamma * error

See Gardner and McKenzie, "Forecasting trends in time series", Management Science, 1985.
"""

from itertools import combinations, product

import numpy as np

DAMPING = 0.8
SMOOTHING_GRID = (0.1, 0.3, 0.5, 0.7, 0.9)
FIT_SCHEMA = (
    "alpha double, gamma double, intercept double, slope double, weights array<double>, "
    "level double, drift double, sse double"
)

# In standardized units. Regularizes constant and collinear columns and stops rounding errors from breaking ties.
_RIDGE = 1e-11

# Slope penalty when `cautious` is set, equivalent to this many additional days with no trend.
_FLAT_DAYS = 7


def smooth(
    columns: np.ndarray, alpha: np.ndarray, gamma: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the smoothing recursion on `columns` (series, column, day) for `alpha` and `gamma` (series, setting).

    Returns the cross-product matrices of the columns' errors, the final levels and the final drifts. The
    recursion is linear, so the results for any linear combination of the columns can be derived from these.
    """
    alpha, gamma = alpha[..., None], gamma[..., None]
    cross_products = 0.0
    level = drift = np.zeros_like(alpha)
    for observed in np.moveaxis(columns, 2, 0):
        predicted = level + DAMPING * drift
        error = observed[:, None, :] - predicted
        level = predicted + alpha * error
        drift = DAMPING * drift + alpha * gamma * error
        cross_products = cross_products + error[..., :, None] * error[..., None, :]
    return cross_products, level, drift


def standardize(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return an intercept column and the z-scores of `columns` as (series, column, day), plus means and scales."""
    raw = np.stack([np.ones_like(columns[0]), *columns], axis=1)
    mean = raw.mean(axis=2)
    scale = np.where(np.ptp(raw, axis=2) > 0, raw.std(axis=2), 1.0)
    mean[:, 0] = 0
    return (raw - mean[..., None]) / scale[..., None], mean, scale


def fit(
    values: np.ndarray,
    axis: np.ndarray,
    *regressors: np.ndarray,
    cautious: bool = False
) -> dict[str, np.ndarray]:
    """Fit each row of `values` by least squares, with a grid search over the smoothing parameters.

    `cautious` regularizes the fit by shrinking the slope and fixing gamma at the smallest grid value. Use it for
    series that may be as short as a week or end in a spike, where least squares extrapolates poorly.
    """
    columns, mean, scale = standardize(axis, *regressors, values)
    alphas, gammas = np.array(
        list(
            product(SMOOTHING_GRID, SMOOTHING_GRID[:1] if cautious else SMOOTHING_GRID)
        )
    ).T
    cross_products, _, _ = smooth(columns, alphas[None], gammas[None])
    cross_products[..., 1, 1] += _FLAT_DAYS if cautious else 0
    candidates, errors = _non_negative_least_squares(cross_products)
    best_idx = np.argmin(errors, axis=1)
    solution = candidates[np.arange(len(values)), best_idx]
    alpha = alphas[best_idx]
    gamma = gammas[best_idx]

    coefficients = solution * scale[:, -1:] / scale[:, :-1]
    residuals = (
        columns[:, -1] - (solution[..., None] * columns[:, :-1]).sum(axis=1)
    ) * scale[:, -1:]
    sse, level, drift = (
        arr.ravel()
        for arr in smooth(residuals[:, None], alpha[:, None], gamma[:, None])
    )
    return {
        "alpha": alpha,
        "gamma": gamma,
        "intercept": mean[:, -1]
        + coefficients[:, 0]
        - (coefficients * mean[:, :-1]).sum(axis=1),
        "slope": coefficients[:, 1],
        "weights": coefficients[:, 2:],
        "level": level,
        "drift": drift,
        "sse": sse,
    }


def _non_negative_least_squares(
    cross_products: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for each subset of the regressors and return the best solution with non-negative weights, and its SSE."""
    n_terms = cross_products.shape[-1] - 1
    best = np.zeros((*cross_products.shape[:-2], n_terms))
    best_sse = np.full(cross_products.shape[:-2], np.inf)
    for subset in (
        combo
        for size in range(n_terms - 1)
        for combo in combinations(range(2, n_terms), size)
    ):
        active = [0, 1, *subset]
        gram = cross_products[..., active, :][..., active]
        moments = cross_products[..., active, -1]
        solution = np.zeros_like(best)
        solution[..., active] = np.linalg.solve(
            gram + _RIDGE * np.eye(len(active)), moments[..., None]
        )[..., 0]
        sse = cross_products[..., -1, -1] - (solution[..., active] * moments).sum(
            axis=-1
        )
        is_better = (solution[..., 2:] >= 0).all(axis=-1) & (
            sse < best_sse - 100 * _RIDGE
        )
        best[is_better], best_sse[is_better] = solution[is_better], sse[is_better]
    return best, best_sse
