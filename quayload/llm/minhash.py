"""Shingle sets, MinHash signatures and the sequential Bayesian test of candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from quayload.llm.hashing import mix64, window_hashes
from quayload.llm.words import split_words

SIGNATURE_TYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. They become candidates if their signatures match on a whole band; the defaults
    miss a pair at the threshold 5 times in a million. Signatures are then compared ``batch_size``
    hashes at a time, and a pair is pruned once the posterior probability that it reaches the
    threshold falls below ``miss_probability``.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    batch_size: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_size, self.batch_size) < 1:
            raise ValueError("shingles, bands and batches cannot be empty")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing."""
        words = split_words([text.lower() for text in texts])
        return [self._shingles(hashes) for hashes in words.by_text(words.hashes())]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature: a 16-bit hash of the minimum under each permutation."""
        values = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return mix64(min_hashes.astype(np.uint64)).astype(SIGNATURE_TYPE).tobytes()

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs of ``signatures`` row indices that pass the sequential Bayesian test."""
        matches, start = np.zeros(len(pairs), np.int64), 0
        for end, min_matches in self.needed_matches.items():
            batch = signatures[:, start:end]
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            is_candidate = matches >= min_matches
            pairs = pairs[is_candidate]
            matches = matches[is_candidate]
            start = end
        return pairs

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection = len(np.intersect1d(left, right, assume_unique=True))
        union = len(left) + len(right) - intersection
        return intersection * self._ratio.denominator >= union * self._ratio.numerator

    @cached_property
    def needed_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of hashes compared.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        min_matches, t = {}, self._ratio
        for n in [*range(self.batch_size, self.hashes, self.batch_size), self.hashes]:
            terms = (comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n))
            min_matches[n] = sum(
                mass < self.miss_probability for mass in accumulate(terms)
            )
        return min_matches

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _factors(self) -> np.ndarray:
        """Odd multipliers, each of which defines a permutation of the 32-bit integers."""
        return (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )[:, None]

    def _shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        if not len(word_hashes):
            return word_hashes
        shingles = np.sort(
            window_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]
