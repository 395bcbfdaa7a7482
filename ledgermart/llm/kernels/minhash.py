"""MinHash signatures, Bayesian pruning of candidate pairs, and exact Jaccard similarity within a batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgermart.llm.kernels.arrays import extend, mix64, concat_ranges, run_offsets
from ledgermart.llm.kernels.words import Words, split_at_whitespace

# Signatures are compared incrementally, so a candidate pair can be pruned after any step.
STEPS = 5
HASHES_PER_STEP = 32
HASHES = STEPS * HASHES_PER_STEP

_PERMUTATIONS = mix64(np.arange(HASHES, dtype=np.uint64)).astype(np.uint32) | np.uint32(
    1
)
_PAIRS_PER_BATCH = 1 << 16
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts are similar if their word shingle sets have a Jaccard index >= ``threshold``.

    ``tolerance`` bounds the false negative probability of each probabilistic filter: LSH banding for
    a pair exactly at the threshold, and each pruning step for a pair given its match count.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and a shingle needs a word"
            )
        if self._chance_of_no_band(1) > self.tolerance:
            raise ValueError(
                f"{HASHES} hashes cannot meet the tolerance at so low a threshold"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest (most selective) LSH band size whose false negative rate is within the tolerance."""
        return max(
            size
            for size in range(1, HASHES + 1)
            if self._chance_of_no_band(size) <= self.tolerance
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum match count after each step at which the posterior of similarity reaches the tolerance.

        Assumes a uniform prior over the Jaccard index. Sketches keep only one byte of each hash, so
        the likelihood accounts for random collisions.
        """
        jaccard = np.linspace(0, 1, 4001)[1:-1]
        match_prob = jaccard + (1 - jaccard) / 256
        min_matches = []
        for n_compared in range(HASHES_PER_STEP, HASHES + 1, HASHES_PER_STEP):
            matches = np.arange(n_compared + 1)[:, None]
            likelihood = match_prob**matches * (1 - match_prob) ** (
                n_compared - matches
            )
            posterior = likelihood[:, jaccard >= self.threshold].sum(
                1
            ) / likelihood.sum(1)
            min_matches.append(int(np.argmax(posterior >= self.tolerance)))
        return min_matches

    def shingles(self, texts: pa.Array) -> Words:
        return split_at_whitespace(texts).shingles(self.shingle_words)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per text and band. Similar texts share a bucket with high probability."""
        bands = HASHES // self.band_size
        values = mix64(
            signatures[:, : bands * self.band_size].astype(np.uint64)
        ).reshape(-1, bands, self.band_size)
        buckets = np.tile(mix64(np.arange(bands, dtype=np.uint64)), (len(values), 1))
        for row in range(self.band_size):
            buckets = extend(buckets, values[:, :, row])
        return buckets.view(np.int64)

    def prune(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs ``left[i], right[i]`` that pass every pruning step."""
        blocks = sketches.reshape(-1, HASHES_PER_STEP)
        matches = 0
        for step, min_matches in enumerate(self.least_matches):
            is_equal = blocks.take(left * STEPS + step, axis=0) == blocks.take(
                right * STEPS + step, axis=0
            )
            matches = matches + sum(np.bitwise_count(is_equal.view(np.uint64)).T)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def survivors(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply :meth:`prune` to the Cartesian product of ``left`` and ``right``, yielding pairs in batches.

        The first step rejects most pairs, so it runs on whole matrices without materialising pair indices.
        """
        right_sketches = np.ascontiguousarray(sketches[right, :HASHES_PER_STEP].T)[
            :, None, :
        ]
        for rows in np.array_split(
            left, min(len(left), len(left) * len(right) // _PAIRS_PER_BATCH + 1)
        ):
            is_equal = (
                np.ascontiguousarray(sketches[rows, :HASHES_PER_STEP].T)[:, :, None]
                == right_sketches
            )
            row, column = np.nonzero(
                is_equal.view(np.uint8).sum(0, dtype=np.uint8) >= self.least_matches[0]
            )
            yield self.prune(sketches, rows[row], right[column])

    def _chance_of_no_band(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** (HASHES // band_size)


def compute_signatures(shingles: Words) -> np.ndarray:
    """Return each text's MinHash signature: its minimum shingle hash under each of ``HASHES`` permutations."""
    values = (shingles.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    signatures = np.empty((HASHES, len(shingles.counts)), np.uint32)
    for multiplier, min_hashes in zip(_PERMUTATIONS, signatures):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted),
            shingles.offsets[:-1],
            out=min_hashes,
        )
    return np.ascontiguousarray(signatures.T)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    return mix64(signatures.astype(np.uint64)).astype(np.uint8)


def exact_jaccard(shingles: Words, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of Jaccard indices between the ``left`` and ``right`` texts.

    Intersection sizes are computed by multiplying incidence matrices, restricted to shingles that
    occur in more than one of the texts.
    """
    texts, inverse = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = inverse[: len(left)], inverse[len(left) :]
    counts = shingles.offsets[texts + 1] - shingles.offsets[texts]
    _, shingle_ids = np.unique(
        shingles.hashes[concat_ranges(shingles.offsets[texts], counts)],
        return_inverse=True,
    )
    cells = np.sort(shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts))
    shingle_ids, text_ids = np.divmod(cells[run_offsets(cells)[:-1]], len(texts))
    set_sizes = np.bincount(text_ids).astype(np.int32)
    doc_freqs = np.diff(run_offsets(shingle_ids))
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    shingle_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersection = np.zeros((len(left), len(right)), np.int32)
    batch_size = _CELLS_PER_BATCH // len(texts) + 1
    for batch_start in range(0, len(doc_freqs), batch_size):
        start, end = np.searchsorted(
            shingle_ids, [batch_start, batch_start + batch_size]
        )
        incidence = np.zeros(
            (len(texts), min(batch_size, len(doc_freqs) - batch_start)), np.float32
        )
        incidence[text_ids[start:end], shingle_ids[start:end] - batch_start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int32)
    return intersection / (set_sizes[left][:, None] + set_sizes[right] - intersection)
