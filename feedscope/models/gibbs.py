"""Metropolis-within-Gibbs posterior sampling for the `damped_trend` model.

Priors, on standardized data: uniform smoothing parameters, intercept and slope, standard half-normal
regressor weights, and a vague inverse gamma on the variance of the normal errors. The intercept and slope
are marginalized out to improve mixing, then drawn from their exact conditional distribution.
"""

import numpy as np

from feedscope.models.damped_trend import DAMPING, smooth, standardize

PARAMETERS = (
    "alpha",
    "gamma",
    "sigma",
    "intercept",
    "slope",
    "dau_weight",
    "flag_weight",
)

# Error cross-products are precomputed on this grid, so the cost of an MCMC step is independent of series length.
_SMOOTHING_GRID = (np.arange(25) + 0.5) / 25
_MAX_STEP_SIZES = np.array([4, 12])
_VARIANCE_SHAPE, _VARIANCE_SCALE = 1.0, 1e-6


def sample(
    values: np.ndarray, inputs: np.ndarray, seeds: list[int], warmup: int, draws: int
) -> np.ndarray:
    """Run one chain per row. `inputs` is (chain, column, day): trend axis, DAU and flag, including future days.

    Returns (chain, quantity, draw), where the quantities are `PARAMETERS` followed by each future day's value.
    If future DAU is NaN, an auxiliary chain samples it under a linear trend, giving one DAU path per draw.
    """
    n_days, n_chains = values.shape[1], len(values)
    missing = np.flatnonzero(np.isnan(inputs[:, 1, n_days:]).any(axis=1))
    inputs, dau_inputs = inputs.copy(), np.zeros_like(inputs[missing])
    inputs[missing, 1, n_days:], dau_inputs[:, 0] = 0, np.arange(inputs.shape[2])
    series = np.concatenate([values, inputs[missing, 1, :n_days]])
    all_seeds = [*seeds, *(~seeds[i] for i in missing)]
    traces = _sample_series(
        series, np.concatenate([inputs, dau_inputs]), all_seeds, warmup, draws
    )
    dau_weights = traces[missing, PARAMETERS.index("dau_weight"), None]
    traces[missing, len(PARAMETERS) :] += dau_weights * np.maximum(
        traces[n_chains:, len(PARAMETERS) :], 0
    )
    return traces[:n_chains]


def _sample_series(
    values: np.ndarray, inputs: np.ndarray, seeds: list[int], warmup: int, draws: int
) -> np.ndarray:
    n_days = values.shape[1]
    chains = np.arange(len(values))[:, None]
    rngs = [np.random.default_rng(seed % 2**64) for seed in seeds]
    columns, mean, scale = standardize(*inputs[..., :n_days].swapaxes(0, 1), values)
    alphas, gammas = (
        grid.ravel()
        for grid in np.meshgrid(_SMOOTHING_GRID, _SMOOTHING_GRID, indexing="ij")
    )
    cross_products, levels, drifts = smooth(columns, alphas[None], gammas[None])

    trend_cov = np.linalg.inv(cross_products[..., :2, :2])
    trend_coefs = trend_cov @ cross_products[..., :2, 2:]
    residual_products = (
        cross_products[..., 2:, 2:] - cross_products[..., 2:, :2] @ trend_coefs
    )
    trace = _run_chains(
        residual_products,
        np.linalg.slogdet(trend_cov)[1] / 2,
        n_days - 2,
        rngs,
        warmup + draws,
    )
    cells, sigma, weights = (arr[:, warmup:] for arr in trace)

    def draw_normals(*shape: int) -> np.ndarray:
        return np.stack([rng.standard_normal((draws, *shape)) for rng in rngs])

    noise = (
        sigma[..., None, None]
        * np.linalg.cholesky(trend_cov)[chains, cells]
        @ draw_normals(2, 1)
    )
    coefs = np.concatenate(
        [(noise - trend_coefs[chains, cells] @ weights[..., None])[..., 0], weights],
        axis=2,
    )

    target_scale = scale[:, -1:]
    alpha = alphas[cells]
    gamma = gammas[cells]
    sigma = sigma * target_scale
    slopes = coefs[..., 1:-1] * (target_scale / scale[:, 1:-1])[:, None]
    intercept = (
        mean[:, -1:]
        + coefs[..., 0] * target_scale
        - (slopes @ mean[:, 1:-1, None])[..., 0]
    )
    level, drift = (
        -(state[chains, cells] * coefs).sum(axis=2) * target_scale
        for state in (levels, drifts)
    )
    quantities = [alpha, gamma, sigma, intercept, *np.moveaxis(slopes, 2, 0)]
    for regression in np.moveaxis(slopes @ inputs[..., n_days:], 2, 0):
        local_trend = level + DAMPING * drift
        error = sigma * draw_normals()
        quantities.append(intercept + regression + local_trend + error)
        level = local_trend + alpha * error
        drift = DAMPING * drift + alpha * gamma * error
    return np.stack(quantities, axis=1, dtype=np.float32)


def _run_chains(
    cross_products: np.ndarray,
    half_logdets: np.ndarray,
    dof: int,
    rngs: list[np.random.Generator],
    n_steps: int,
) -> list[np.ndarray]:
    """Return traces of the grid cell, sigma and the weights, which end with a fixed -1 for the target series."""
    chains = np.arange(len(rngs))
    n_weights = cross_products.shape[-1] - 1
    shape = _VARIANCE_SHAPE + dof / 2
    grid_dims = (len(_SMOOTHING_GRID), len(_SMOOTHING_GRID))
    moves = [
        rng.integers(-_MAX_STEP_SIZES, _MAX_STEP_SIZES + 1, (n_steps, 2))
        for rng in rngs
    ]
    gamma_draws = [rng.gamma(shape, size=n_steps) for rng in rngs]
    exp_draws = [rng.exponential(size=(n_steps, n_weights + 1)) for rng in rngs]
    uniforms = [rng.random((n_steps, n_weights)) for rng in rngs]
    cell = np.array([rng.integers(cross_products.shape[1]) for rng in rngs])
    weights = np.tile([0.0] * n_weights + [-1.0], (len(chains), 1))
    trace = []

    def posterior_scale(cells: np.ndarray) -> np.ndarray:
        return (
            _VARIANCE_SCALE
            + np.einsum("ci,cij,cj->c", weights, cross_products[chains, cells], weights)
            / 2
        )

    for move, gamma_draw, exp_draw, uniform in zip(
        *(np.stack(x, 1) for x in (moves, gamma_draws, exp_draws, uniforms))
    ):
        proposed = np.ravel_multi_index(
            np.unravel_index(cell, grid_dims) + move.T, grid_dims, mode="wrap"
        )
        logp, proposed_logp = (
            half_logdets[chains, i] - shape * np.log(posterior_scale(i))
            for i in (cell, proposed)
        )
        cell = np.where(logp - proposed_logp < exp_draw[:, -1], proposed, cell)
        gram = cross_products[chains, cell]
        variance = posterior_scale(cell) / gamma_draw
        for term in range(n_weights):
            # Slice-sample the weight from its normal conditional, truncated to non-negative values.
            diagonal = gram[:, term, term]
            weight = weights[:, term]
            precision = diagonal / variance + 1
            mean = (
                (diagonal * weight - (gram[:, term] * weights).sum(axis=1))
                / variance
                / precision
            )
            half_width = np.sqrt(
                (weight - mean) ** 2 + 2 * exp_draw[:, term] / precision
            )
            lower = np.maximum(mean - half_width, 0)
            weights[:, term] = (
                lower + uniform[:, term] * (mean + half_width - lower)
            ) * (diagonal > 1e-9)
        trace.append((cell, np.sqrt(variance), weights.copy()))
    return [np.stack(samples, axis=1) for samples in zip(*trace)]
