"""Inverted file index with product quantisation of residuals (IVF-PQ; Jegou, Douze and Schmid, 2011) for unit vectors."""

import numpy as np

from feedscope.llm.arrays import RaggedArray
from feedscope.llm.vectors import normalize_rows

SUBSPACE_WIDTH = 8
CODEBOOK_SIZE = 256

_K_MEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 1024
_MIN_TRIALS = 8192
# Distances used only for candidate selection are computed in float32; this tolerance covers the rounding error.
_ROUNDING_TOLERANCE = 5e-3


class Quantizer:
    """Coarse centroids that partition vectors into inverted lists, plus one codebook per residual subspace.

    A vector can only have a neighbour in another list if it is close to the hyperplane bisecting the two centroids.
    `margin` is the distance threshold, calibrated to reach the target `recall` on simulated neighbours at exactly the
    minimum `cosine` similarity. Dense regions, which span many lists, therefore get as many probes as they need.
    """

    def __init__(
        self, sample: np.ndarray, lists: int, cosine: float, recall: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        self.radius = float(np.sqrt(2 - 2 * cosine))
        self.centroids = k_means(sample.astype(np.float32), lists, rng).astype(
            np.float64
        )
        residuals = _split_subspaces(
            sample - self.centroids[nearest_centroids(sample, self.centroids)]
        )
        self.codebooks = np.stack(
            [
                k_means(subspace[: 32 * CODEBOOK_SIZE], CODEBOOK_SIZE, rng)
                for subspace in residuals
            ]
        )
        self.margin = (
            self._needed_margin(sample, cosine, recall, rng) + _ROUNDING_TOLERANCE
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list id, PQ codes and reconstruction error of each unit vector."""
        list_ids = nearest_centroids(vectors, self.centroids)
        residuals = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.stack(
            [
                nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def probed_lists(self, vectors: np.ndarray, list_ids: np.ndarray) -> RaggedArray:
        """Return the lists each vector probes: its own, plus those within the margin that `forward_list_mask` allows."""
        probed = []
        for batch in _batch_slices(len(vectors)):
            within_margin = (
                self._border_distances(vectors[batch], list_ids[batch]) <= self.margin
            )
            probed.extend(
                map(
                    np.flatnonzero,
                    within_margin
                    & forward_list_mask(list_ids[batch], len(self.centroids)),
                )
            )
        return RaggedArray.of_lengths(np.concatenate(probed), list(map(len, probed)))

    def may_be_near(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of shape (list members, queries) marking the pairs that may be within the radius.

        The asymmetric distance from a query to an encoded member is a sum of table lookups. By the triangle
        inequality it is off by at most the member's reconstruction error, so allowing for that avoids false negatives.
        """
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, codebook, subspace_codes in zip(
            _split_subspaces(queries - self.centroids[list_id]), self.codebooks, codes.T
        ):
            sq_distances += _squared_distances(codebook, subspace)[subspace_codes]
        return (
            sq_distances <= ((self.radius + errors + _ROUNDING_TOLERANCE) ** 2)[:, None]
        )

    def _border_distances(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        sq_distances = _squared_distances(vectors, self.centroids)
        centroid_distances = np.sqrt(
            np.maximum(
                _squared_distances(self.centroids[list_ids], self.centroids), 1e-12
            )
        )
        return (
            sq_distances - sq_distances[np.arange(len(vectors)), list_ids, None]
        ) / (2 * centroid_distances)

    def _needed_margin(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> float:
        if recall >= 1 or sample.shape[1] == 1:
            return self.radius
        queries = sample[np.arange(max(len(sample), _MIN_TRIALS)) % len(sample)]
        # Simulate neighbours in the direction of other sample vectors, so they follow the variance of the data.
        tangents = rng.permutation(queries) + rng.normal(0, 1e-6, queries.shape)
        tangents = normalize_rows(
            tangents - queries * (tangents * queries).sum(axis=1, keepdims=True)
        )
        list_ids = nearest_centroids(queries, self.centroids)
        target_ids = nearest_centroids(
            cosine * queries + np.sqrt(1 - cosine**2) * tangents, self.centroids
        )
        margins = [
            np.take_along_axis(
                self._border_distances(queries[batch], list_ids[batch]),
                target_ids[batch, None],
                axis=1,
            )
            for batch in _batch_slices(len(queries))
        ]
        return float(np.quantile(np.concatenate(margins), recall))


def forward_list_mask(list_ids: np.ndarray, lists: int) -> np.ndarray:
    """Return a mask selecting each given list and the next half of the lists in circular order.

    For any two lists, exactly one is ahead of the other. Each pair is therefore searched in one direction only, and
    probes are balanced across lists.
    """
    offsets = (np.arange(lists) - list_ids[:, None]) % lists
    return (2 * offsets < lists) | (
        (2 * offsets == lists) & (2 * list_ids[:, None] < lists)
    )


def k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `n_clusters` centroids with Lloyd's algorithm, initialised from randomly chosen points."""
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, component, len(centroids)) for component in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (points[batch] @ centroids.T - half_sq_norms).argmax(axis=1)
            for batch in _batch_slices(len(points))
        ]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (-2 * left) @ right.T
    sq_distances += (left**2).sum(axis=1)[:, None]
    sq_distances += (right**2).sum(axis=1)
    return sq_distances


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Reshape vectors to (subspace, row, component), zero-padding the last subspace."""
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH))
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _batch_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, n_rows, _ROWS_PER_BATCH)
    ]
