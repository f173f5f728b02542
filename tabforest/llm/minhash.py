"""Shingling, MinHash signatures, and text comparison within a single task."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tabforest.llm.workers import (
    hash_words,
    sizes_to_offsets,
    pack,
    split_words,
    unpack,
)

SIGNATURE_VALUE = np.dtype("<u2")

_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and MinHash LSH parameters for linking texts.

    A text is represented as its set of shingles of ``shingle_words`` lower-cased words; a shorter
    text is one shingle. Two texts are linked if their Jaccard similarity is at least ``threshold``.

    Texts are candidates if their signatures match in any of ``bands`` bands of ``band_rows``
    values. With the defaults, the false negative rate is 3e-6 at the threshold and 4e-13 at 0.9.
    Candidate signatures are then compared ``step`` values at a time, and a pair is pruned once the
    posterior probability that it reaches the threshold is below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def n_hashes(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.band_rows

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches among ``n_compared`` values for a pair to stay a candidate.

        Under a uniform prior, the similarity after m matches in n values is Beta(m + 1, n - m + 1).
        Its mass above t equals the CDF of Binomial(n + 1, t) at m.
        """
        t, trials = self.threshold, n_compared + 1
        pmf = (
            math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    @cached_property
    def _stages(self) -> list[tuple[slice, int]]:
        starts = range(0, self.n_hashes, self.step)
        spans = [
            slice(start, min(start + self.step, self.n_hashes)) for start in starts
        ]
        return [(span, self.least_matches(span.stop)) for span in spans]

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return each text's shingle count, including duplicates, and its MinHash signature."""
        shingles = Shingles(texts, self.shingle_words)
        hashes = shingles.hashes().astype(np.uint32) | 1
        non_empty = np.flatnonzero(shingles.counts)
        starts = sizes_to_offsets(shingles.counts)[non_empty]
        permuted = np.empty_like(hashes)

        # Multiplying by an odd number permutes the odd numbers. 16 bits of each minimum are kept.
        multipliers = (
            _splitmix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        values = np.zeros((len(texts), self.n_hashes), SIGNATURE_VALUE)
        for i, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            values[non_empty, i] = np.minimum.reduceat(permuted, starts) >> 1
        return shingles.counts, pack(
            values.ravel(), np.arange(len(texts) + 1) * self.n_hashes
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the ``(left, right)`` index pairs that survive pruning, as a ``(2, n)`` array.

        A row is excluded from later stages once all its pairs have been pruned.
        """
        matches = np.zeros((len(left), len(right)), np.uint16)
        is_candidate = np.ones(matches.shape, bool)
        for span, min_matches in self._stages:
            values = signatures[:, span].T
            is_equal = (
                values.take(left, 1)[:, :, None] == values.take(right, 1)[:, None, :]
            )
            matches += is_equal.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(self.step)
            )
            is_candidate &= matches >= min_matches
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            if not (rows.all() and columns.all()):
                left, right = left[rows], right[columns]
                matches = matches[rows][:, columns]
                is_candidate = is_candidate[rows][:, columns]
        rows, columns = np.nonzero(is_candidate)
        return np.array([left[rows], right[columns]])

    def linked(self, texts: pa.Array, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that reach the threshold, comparing exact shingles instead of hashes."""
        text_ids, shingle_ids, _ = Shingles(texts, self.shingle_words).sets()
        set_sizes = np.bincount(text_ids, minlength=len(texts))

        # Assign bits only to shingles shared by several texts; no other can be in an intersection.
        is_shared = np.bincount(shingle_ids) > 1
        text_ids = text_ids[is_shared[shingle_ids]]
        shingle_ids = shingle_ids[is_shared[shingle_ids]]
        word_idx, bit_idx = np.divmod(sizes_to_offsets(is_shared)[shingle_ids], 64)
        bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(bitsets, (text_ids, word_idx), 1 << bit_idx.astype(np.uint64))

        batches = np.array_split(
            pairs, pairs.shape[1] * bitsets.shape[1] // _CELLS_PER_BATCH + 1, axis=1
        )
        overlaps = [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=int)
            for a, b in batches
        ]
        overlaps = np.concatenate(overlaps)
        return pairs[
            :, overlaps / (set_sizes[pairs].sum(axis=0) - overlaps) >= self.threshold
        ]

    def core(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return a digest of the majority shingle set, and the indices of the texts close to it.

        Jaccard distance is a metric, so by the triangle inequality all texts within half the
        allowed distance of the same set are linked to each other, even across separate calls.
        """
        shingles = Shingles(texts, self.shingle_words)
        text_ids, shingle_ids, word_ids = shingles.sets()
        is_majority = 2 * np.bincount(shingle_ids) > len(texts)
        overlaps = np.bincount(text_ids[is_majority[shingle_ids]], minlength=len(texts))
        similarities = overlaps / (np.bincount(text_ids) + is_majority.sum() - overlaps)

        word_columns = (shingles.words.take(ids) for ids in word_ids[is_majority].T)
        serialized = "\n".join(
            sorted(pc.binary_join_element_wise(*word_columns, " ").tolist())
        )
        member_indices = np.flatnonzero(similarities >= (1 + self.threshold) / 2)
        return hashlib.sha256(serialized.encode()).digest()[:16], member_indices


class Shingles:
    """The ``size``-word shingles of a batch of texts. ``counts`` holds the count per text."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        word_lists = split_words(pc.utf8_lower(texts))
        encoded = word_lists.values.dictionary_encode()
        n_words = np.diff(word_lists.offsets.to_numpy()).astype(np.int64)
        self.counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)

        # Pad each text with empty words so that a short text still has one full shingle.
        self.words = pa.concat_arrays([pa.array([""]), encoded.dictionary])
        offsets = sizes_to_offsets(n_words + size)
        self._word_nos = np.zeros(offsets[-1], np.int32)
        self._word_nos[_concat_ranges(offsets[:-1], n_words)] = (
            encoded.indices.to_numpy() + 1
        )
        self._starts = _concat_ranges(offsets[:-1], self.counts)
        self._size = size

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every shingle, in text order."""
        windows = sliding_window_view(
            hash_words(self.words)[self._word_nos], self._size
        )
        hashes = np.zeros(len(windows), np.uint64)
        for word_hashes in windows.T:
            hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes
        return _splitmix64(hashes[self._starts])

    def sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (text id, shingle id) pairs as two arrays, and each shingle's word ids."""
        windows = sliding_window_view(self._word_nos, self._size)[self._starts]
        encoded = pack(
            windows.ravel(), np.arange(len(windows) + 1) * self._size
        ).dictionary_encode()
        text_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        pair_keys = np.sort(text_ids << 32 | encoded.indices.to_numpy())
        word_ids = unpack(encoded.dictionary, np.int32)[0].reshape(-1, self._size)
        return (
            *np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], 2**32),
            word_ids,
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
