"""Interpolated Kneser-Ney character n-gram models, stored in sorted hash arrays.

Text is normalized to lowercase words, each followed by a boundary symbol; digits, punctuation and layout carry
little language signal. Symbols are 16 bits wide, so a 64-bit n-gram packs a symbol and its three predecessors, with
the oldest in the highest bits. Its context can then be extracted with a shift, and its suffixes with a mask.
"""

import numpy as np
import pyarrow.compute as pc

from feedscope.llm.arrays import (
    RaggedArray,
    all_characters,
    decode_code_points,
    mix64,
    find_word_bounds,
)

ORDER = 4
SYMBOL_BITS = 16
STEPS_PER_BIT = 2**20

_BOUNDARY = 0


def build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters outside the Basic Multilingual Plane share the surrogate range."""
    characters = all_characters()
    lowercase = decode_code_points(RaggedArray.of_binary(pc.utf8_lower(characters)))[
        0
    ].values
    symbols = np.where(
        lowercase < 2**SYMBOL_BITS, lowercase, 0xD800 + lowercase % 0x800
    )
    return np.where(pc.utf8_is_alpha(characters), symbols, _BOUNDARY).astype(np.uint16)


def extract_char_ngrams(texts: RaggedArray, symbols: np.ndarray) -> RaggedArray:
    """Extract one n-gram per letter and per word end of each text. Contexts never extend into the previous word."""
    code_points = decode_code_points(texts)[0]
    encoded = symbols[code_points.values]
    starts, ends = find_word_bounds(code_points, encoded != _BOUNDARY)
    words = RaggedArray.of_lengths(encoded[encoded != _BOUNDARY], ends - starts)
    sequence = np.insert(words.values, words.offsets[1:], _BOUNDARY)
    ngrams = np.zeros((len(sequence), ORDER), "<u2")
    in_word = np.ones(len(sequence), bool)
    ngrams[:, 0] = sequence
    for lag in range(1, ORDER):
        in_word[lag:] &= sequence[:-lag] != _BOUNDARY
        ngrams[lag:, lag] = sequence[:-lag] * in_word[lag:]
    word_offsets = np.searchsorted(starts, code_points.offsets)
    return RaggedArray(
        ngrams.view("<u8").ravel(), words.offsets[word_offsets] + word_offsets
    )


class HashArray:
    """Key-value lookup backed by two arrays sorted by key hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes := mix64(keys))
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self._hashes, hashes, "right") - 1
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


class GramLookup:
    """Sorted lookup hashes of n-grams and their contexts at each order, computed once and shared by all models."""

    def __init__(self, ngrams: np.ndarray):
        self.size = len(ngrams)
        suffixes = [_gram_suffix(ngrams, order) for order in range(1, ORDER + 1)]
        self.grams = [np.unique(mix64(keys), return_inverse=True) for keys in suffixes]
        self.contexts = [
            np.unique(mix64(keys >> np.uint64(SYMBOL_BITS)), return_inverse=True)
            for keys in suffixes
        ]


class KneserNey:
    """Model for one language, estimated from its distinct n-grams and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        probs = np.bincount(_gram_suffix(ngrams, 1).astype(np.int64), counts) / max(
            counts.sum(), 1
        )
        self.symbol_entropy = float(
            -(probs[probs > 0] * np.log2(probs[probs > 0])).sum()
        )
        self._levels = []
        for order in range(ORDER if len(ngrams) else 0, 0, -1):
            histories = ngrams >> np.uint64(SYMBOL_BITS)
            contexts, context_idx, n_successors = np.unique(
                histories, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            discount = estimate_discount(
                np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            )
            discounted_probs = HashArray(
                ngrams, (counts - discount) / totals[context_idx]
            )
            self._levels.insert(
                0,
                (
                    discounted_probs,
                    HashArray(contexts, discount * n_successors / totals),
                ),
            )
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(
                _gram_suffix(ngrams, order - 1), return_counts=True
            )

    def bits(self, lookup: GramLookup) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol, given its context."""
        probability = np.full(lookup.size, 2.0**-SYMBOL_BITS)
        for (
            (discounted_probs, backoff_weights),
            (ngrams, ngram_idx),
            (contexts, context_idx),
        ) in zip(self._levels, lookup.grams, lookup.contexts):
            probability = (
                discounted_probs.get(ngrams, 0)[ngram_idx]
                + backoff_weights.get(contexts, 1)[context_idx] * probability
            )
        return -np.log2(probability)


def estimate_discount(n1, n2):
    """Estimate the discount n1 / (n1 + 2 n2) from numbers or columns, smoothed towards 0.75 for small counts."""
    return (n1 + 3) / (n1 + 2 * n2 + 4)


def _gram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (SYMBOL_BITS * length) - 1)
