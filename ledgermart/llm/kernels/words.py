"""Tokenize a batch of texts into hashed words, shingles and n-grams."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermart.llm.kernels.arrays import (
    get_bytes_and_offsets,
    balanced_row_ranges,
    extend,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Unicode assigns no letters, marks or digits beyond its fourth plane.
_ASSIGNED = 0x40000
# Chunk size at which the text and its intermediate arrays fit in the CPU cache.
_CACHED_BYTES = 1 << 17
_END_OF_TEXT = mix64(np.array([2**64 - 1], np.uint64))[0]


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Text ``i`` corresponds to ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_end_token(self, count: int = 1) -> "Words":
        hashes = np.insert(
            self.hashes, np.repeat(self.offsets[1:], count), _END_OF_TEXT
        )
        return Words(hashes, lengths_to_offsets(self.counts + count))

    def shingles(self, size: int) -> "Words":
        """Hash every shingle of ``size`` words. A shorter text, even an empty one, produces a single shingle."""
        padded = self.with_end_token(size)
        counts = np.maximum(self.counts - size + 1, 1)
        return Words(
            rolling_hashes(padded.hashes, size)[
                concat_ranges(padded.offsets[:-1], counts)
            ],
            lengths_to_offsets(counts),
        )

    def ngrams(
        self, order: int, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1 to ``order``, yield the hashes of each token's context (n - 1 tokens) and n-gram.

        Texts must be non-empty. They are left-padded, and texts with different ``seeds`` share no
        hashes. A context has the same hash as the n-gram made of the same tokens.
        """
        contexts = np.repeat(seeds, self.counts)
        for _ in range(order):
            grams = extend(contexts, self.hashes)
            yield contexts, grams
            seeds = mix64(seeds)
            contexts = self.previous(grams, seeds)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of ``window_size`` elements."""
    window_hashes = hashes[: max(len(hashes) - window_size + 1, 0)]
    for step in range(1, window_size):
        window_hashes = extend(window_hashes, hashes[step : step + len(window_hashes)])
    return window_hashes


def split_at_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for first, last in balanced_row_ranges(
        get_bytes_and_offsets(texts)[1], _CACHED_BYTES
    ):
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts[first:last]))
        starts, ends = find_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        hashes.append(hash_spans(data, starts, ends))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    return Words(np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts)))


def find_runs(
    labels: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of equal non-zero labels, splitting runs at ``boundaries``."""
    is_boundary = np.ones(len(labels) + 1, bool)
    np.not_equal(labels[1:], labels[:-1], out=is_boundary[1:-1])
    is_boundary[boundaries] = True
    is_nonzero = labels.astype(bool, copy=False)
    return (
        np.flatnonzero(is_boundary[:-1] & is_nonzero),
        np.flatnonzero(is_boundary[1:] & is_nonzero) + 1,
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to empty strings and malformed UTF-8 to the replacement character."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


@cache
def in_categories(initials: str) -> np.ndarray:
    """Return a lookup table marking the code points whose Unicode category starts with one of ``initials``."""
    table = np.zeros(sys.maxunicode + 1, bool)
    table[:_ASSIGNED] = [
        unicodedata.category(chr(code))[0] in initials for code in range(_ASSIGNED)
    ]
    return table
