"""SimHash fingerprints of word windows (Charikar, 2002), and exact search among them by Hamming distance."""

from collections.abc import Iterator

import numpy as np

from ledgermart.llm.kernels.arrays import (
    balanced_row_ranges,
    lengths_to_offsets,
    concat_ranges,
)

# Limited by the one-byte counter used for each of the 64 bit positions.
MAX_WINDOW = 255

_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)
_COMPARISONS_PER_BATCH = 1 << 20


class WindowFingerprints:
    """Compute the SimHash of any window of word hashes in constant time using prefix sums."""

    def __init__(self, hashes: np.ndarray):
        # Eight counters are packed into each uint64. Carries between them cancel when prefix sums are subtracted.
        self._votes_before = np.zeros((len(hashes) + 1, 8), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        np.cumsum(bits, axis=0, out=self._votes_before[1:])

    def at(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return each window's fingerprint: the bitwise majority vote of its word hashes."""
        bit_counts = self._votes_before.take(starts + window_size, axis=0)
        bit_counts -= self._votes_before.take(starts, axis=0)
        return np.packbits(bit_counts.view(np.uint8) > window_size // 2).view(np.uint64)


class HammingIndex:
    """Hamming distance index using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one of
    their four blocks. Each block's table indexes a fingerprint under every value within that distance,
    so four lookups find all matches within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // _BLOCKS]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(_BLOCK_VALUES))
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) index pairs within the radius. Pairs are not deduplicated."""
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            starts = offsets[block[hits]]
            ends = offsets[1:][block[hits]]
            for first, last in balanced_row_ranges(
                lengths_to_offsets(ends - starts), _COMPARISONS_PER_BATCH
            ):
                counts = ends[first:last] - starts[first:last]
                query = np.repeat(hits[first:last], counts)
                entry = entries[concat_ranges(starts[first:last], counts)]
                is_match = (
                    np.bitwise_count(queries[query] ^ self._fingerprints[entry])
                    <= self._radius
                )
                yield query[is_match], entry[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
