"""Executor-side steps of the Jaccard similarity join: shingling, prefix selection and the per-block self-join.

Given a global shingle order, if two sets share `overlap` shingles, the first `m` of those lie within the first
`size - overlap + m` shingles of each set. A prefix extended by `m - 1` can therefore require `m` matches without
false negatives. Each set chooses its own `m`, and a pair requires the smaller of the two.
"""

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from feedscope.llm.arrays import (
    ASCII_LOWER,
    RaggedArray,
    mix64,
    concat_ranges,
    prefix_sums,
    translate,
    hash_words,
)

# Candidate multipliers for a set's minimum number of prefix matches.
_PREFIX_EXTENSIONS = np.array([1, 2, 3, 5])

Numbers = TypeVar("Numbers")


class JaccardThreshold:
    """Size and overlap bounds implied by a minimum Jaccard similarity, in exact integer arithmetic."""

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self.part, self.whole = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def is_met(self, overlap: Numbers, total_size: Numbers) -> Numbers:
        """Return whether two sets meet the threshold, given their overlap and summed sizes as arrays or columns."""
        return self.whole * overlap >= self.part * (total_size - overlap)

    def overlap_with_any(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any similar set, which is also that set's minimum size."""
        return -(-sizes * self.part // self.whole)

    def overlap_with_larger(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * 2 * self.part // (self.whole + self.part))

    def least_matches(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum match count, extending each prefix by a fifth as false-positive cost scales with size."""
        min_overlap = self.overlap_with_any(sizes)
        return np.minimum(1 + (sizes - min_overlap) // 5, min_overlap)


class Prefixes(NamedTuple):
    shingles: (
        RaggedArray  # probe prefix, rarest first; long enough to find any similar set
    )
    indexed: (
        np.ndarray
    )  # index prefix length; long enough to find similar sets of equal or larger size
    matches: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under `shingle_words` words is one shingle."""
    utf8 = RaggedArray.of_binary(texts)
    words = hash_words(utf8.holding(translate(utf8.values, ASCII_LOWER)))
    counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = words.values[starts]
    for offset in range(1, shingle_words):
        hashes = mix64(hashes) + words.values.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
    shingles = RaggedArray.of_lengths(hashes, counts)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    return RaggedArray.of_lengths(hashes[is_first], shingles.holding(is_first).sums())


def select_adaptive_prefixes(
    sets: RaggedArray, frequencies: np.ndarray, threshold: JaccardThreshold
) -> Prefixes:
    """Sort each set by shingle frequency and select the prefix with the lowest estimated cost.

    A prefix matches `hits` other sets in total, counted once per shared shingle. If `m` matches are required, at
    most `hits / m` candidates are verified, each at a cost equal to the set size.
    """
    order = np.argsort(sets.rows() << 40 | frequencies, kind="stable")
    sizes = sets.lengths[:, None]
    starts = sets.offsets[:-1, None]
    min_overlap = threshold.overlap_with_any(sizes)
    match_options = np.minimum(
        threshold.least_matches(sizes) * _PREFIX_EXTENSIONS, min_overlap
    )
    lengths = sizes - min_overlap + match_options
    cumulative_hits = prefix_sums(frequencies[order] - 1)
    hits = (cumulative_hits[starts + lengths] - cumulative_hits[starts]).astype(float)
    best = np.arange(len(sets)), np.argmin(
        lengths + hits + sizes * hits / np.maximum(match_options, 1), axis=1
    )
    index_lengths = (
        sets.lengths - threshold.overlap_with_larger(sets.lengths) + match_options[best]
    )
    return Prefixes(
        sets.holding(sets.values[order]).heads(lengths[best]),
        index_lengths,
        match_options[best],
    )


def find_spanning_edges(
    sets: RaggedArray, labels: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return verified pairs of row indices that span the connected components of the similarity graph of `sets`.

    Rows with the same label are already connected, so those pairs are skipped. A block of near-duplicates
    therefore needs only one verification per row.
    """
    size_order = np.argsort(sets.lengths, kind="stable")
    sets = sets.take(size_order)
    labels = labels[size_order]
    _, shingle_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    sets, sizes = sets.holding(shingle_ids), sets.lengths
    prefixes = select_adaptive_prefixes(sets, frequencies[shingle_ids], threshold)
    index_prefixes = prefixes.shingles.heads(prefixes.indexed)
    postings = index_prefixes.rows()[np.argsort(index_prefixes.values, kind="stable")]
    postings = RaggedArray.of_lengths(
        postings, np.bincount(index_prefixes.values, minlength=len(frequencies))
    )
    min_sizes = threshold.overlap_with_any(sizes)
    in_probe = np.zeros(len(frequencies), bool)
    edges = []
    for probe in range(1, len(sets)):
        match_counts = np.bincount(
            postings.take(prefixes.shingles[probe]).values, minlength=probe
        )[:probe]
        has_enough_matches = match_counts >= np.clip(
            prefixes.matches[:probe], 1, max(prefixes.matches[probe], 1)
        )
        candidates = np.flatnonzero(
            has_enough_matches & (sizes[:probe] >= min_sizes[probe])
        )
        candidates = candidates[np.argsort(-match_counts[candidates], kind="stable")]
        batch_size = 1
        in_probe[sets[probe]] = True
        while len(candidates := candidates[labels[candidates] != labels[probe]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            candidate_sets = sets.take(batch)
            overlaps = candidate_sets.holding(in_probe[candidate_sets.values]).sums()
            for neighbour in batch[
                threshold.is_met(overlaps, sizes[batch] + sizes[probe])
            ]:
                if labels[neighbour] != labels[probe]:
                    labels[labels == labels[probe]] = labels[neighbour]
                    edges.append((neighbour, probe))
        in_probe[sets[probe]] = False
    return size_order[np.array(edges, np.int64).reshape(-1, 2)]
