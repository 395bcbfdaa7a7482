"""Detect benchmark contamination in training documents.

The similarity of a text span to a benchmark item is its weighted containment: the fraction of the
item's shingles that appear in the span. Shingles are weighted by character count, which downweights
sequences of short function words. A span may be as long as the item, plus slack for inserted words.

An edited copy can reach the threshold through many small fragments, so a single shingle is the longest
guaranteed contiguous match. Documents are therefore scanned with a shingle-sized sliding window. A window
whose SimHash is within a Hamming radius of one of an item's anchor shingles is a candidate, and all spans
around it are verified exactly. Anchors are chosen by prefix filtering: the remaining shingles alone cannot
reach the threshold. Every span that reaches it thus contains an anchor and is found, however it was edited.

The benchmark is broadcast in blocks of bounded size. The documents are read once per block and are
never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from ledgermart.llm.kernels.arrays import hash_spans, lengths_to_offsets, concat_ranges
from ledgermart.llm.kernels.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints
from ledgermart.llm.kernels.words import (
    as_strings,
    code_points,
    in_categories,
    rolling_hashes,
    find_runs,
)
from ledgermart.llm.runtime import materialize_result, map_batches
from ledgermart.operators.joins import union_all

# Soft limit on characters per benchmark block. The item that exceeds it is the last one in the block.
BLOCK_CHARS = 1 << 21
# Extra span length allowed at each end for inserted words, as a fraction of the item's length.
SLACK = 0.5

_MATCHES_SCHEMA = (
    "doc_id BIGINT, item_id BIGINT, similarity DOUBLE, start BIGINT, end BIGINT"
)
# Thai, Lao, kana and Han are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_RANGES = ((0x0E00, 0x0EFF), (0x3040, 0x9FFF), (0x20000, 0x3FFFF))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Return one row for each matching pair of document row and benchmark item.

    The columns are ``doc_id``, ``item_id``, the best ``similarity``, and the code point range
    ``[start, end)`` covering the matching shingles. Ties go to the shortest span, then the earliest.
    All spans of up to twice the item's word count are considered, regardless of ``radius``. Words are
    case-folded runs of letters and digits, so matching ignores punctuation, spacing and case.

    Null texts never match. Items shorter than one shingle are skipped because they would match by
    chance. Benchmark rows are deduplicated; duplicate document rows are each reported. Null ids
    are preserved. Other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or radius < 0:
        raise ValueError(
            "threshold must be above 0 and at most 1, shingle_words positive and radius not negative"
        )
    block_matches = []
    for items in _iter_benchmark_blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items, threshold, shingle_words, radius)
        )
        block_matches.append(
            materialize_result(
                map_batches(
                    docs.select("doc_id", "text"),
                    partial(_match_batch, index),
                    _MATCHES_SCHEMA,
                )
            )
        )
        index.destroy()
    return union_all(block_matches)


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_benchmark_matches` to one row per ``doc_id``, including null.

    ``contaminated`` flags documents with any match, ``n_items`` is the number of distinct items matched,
    and ``similarity`` is the highest similarity, or 0 if there is no match.
    """
    default_scores = docs.select("doc_id", lit(0.0).alias("similarity"))
    item_scores = (
        matches.groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
        .drop("item_id")
    )
    is_match = col("similarity") > 0
    return (
        default_scores.unionByName(item_scores)
        .groupBy("doc_id")
        .agg(
            bool_or(is_match).alias("contaminated"),
            count_if(is_match).alias("n_items"),
            F.max("similarity").alias("similarity"),
        )
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """Yield deduplicated benchmark items in blocks. Always yields at least one block, which may be empty."""
    block, n_chars = [], 0
    for item in (
        benchmark.select("item_id", "text")
        .dropna(subset="text")
        .distinct()
        .toLocalIterator(True)
    ):
        if n_chars > BLOCK_CHARS:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += len(item.text) + 1
    yield block


class _TokenizedTexts:
    """Texts tokenized into case-folded words. Text ``i`` covers the word range ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, texts: Sequence[str], shingle_words: int):
        self._texts = texts
        self._shingle_words = shingle_words
        codes, self._first_code = code_points([text.casefold() for text in texts])
        high_pos = np.flatnonzero(codes >= _UNSPACED_SCRIPT_RANGES[0][0])
        unspaced_pos = high_pos[
            np.any(
                [
                    (codes[high_pos] >= low) & (codes[high_pos] <= high)
                    for low, high in _UNSPACED_SCRIPT_RANGES
                ],
                axis=0,
            )
        ]
        breaks = np.concatenate((self._first_code, unspaced_pos, unspaced_pos + 1))
        self.starts, self.ends = find_runs(in_categories("LMN").take(codes), breaks)
        self.offsets = np.searchsorted(self.starts, self._first_code)
        word_hashes = hash_spans(codes, self.starts, self.ends)
        self.shingles = rolling_hashes(word_hashes, shingle_words)
        self._fingerprints = WindowFingerprints(word_hashes)

    def shingle_starts(self) -> np.ndarray:
        """Return the starting word index of every shingle that does not cross a text boundary."""
        return concat_ranges(
            self.offsets[:-1],
            np.maximum(np.diff(self.offsets) - self._shingle_words + 1, 0),
        )

    def fingerprints(self, window_starts: np.ndarray) -> np.ndarray:
        return self._fingerprints.at(
            window_starts, min(self._shingle_words, MAX_WINDOW)
        )

    def owner(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def span(self, text: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Map a word range to code point offsets in the original text, correcting for case-folding expansion."""
        start = self.starts[first_word] - self._first_code[text]
        end = self.ends[last_word] - self._first_code[text]
        if (
            len(self._texts[text])
            == self._first_code[text + 1] - self._first_code[text]
        ):
            return start, end
        folded_offsets = lengths_to_offsets(
            [len(character.casefold()) for character in self._texts[text][:end]]
        )
        return np.searchsorted(
            folded_offsets, start, side="right"
        ) - 1, np.searchsorted(folded_offsets, end)


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item's distinct shingles in ascending order, with their counts and weights."""

    item_id: int | None
    n_words: int
    shingles: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def anchors(self, frequencies: np.ndarray, threshold: float) -> np.ndarray:
        """Select shingle indices by lowest frequency, then highest weight, until the rest cannot reach the threshold."""
        order = np.lexsort((-self.weights, frequencies))
        cum_weights = lengths_to_offsets((self.counts * self.weights)[order])
        return order[
            (cum_weights[-1] - cum_weights[:-1]) / cum_weights[-1] >= threshold
        ]

    def stretches(
        self, positions: np.ndarray, shingles: np.ndarray, max_distance: int
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (similarity, first position, last position) for the best span ending at each matching shingle.

        Each span starts at most ``max_distance`` positions earlier. Leading shingles that add no similarity are trimmed.
        """
        indices = np.searchsorted(self.shingles[:-1], shingles)
        is_match = self.shingles[indices] == shingles
        positions = positions[is_match].tolist()
        indices = indices[is_match].tolist()
        missing = self.counts.tolist()
        weights = self.weights.tolist()
        total_weight = int(self.counts @ self.weights)
        left = matched_weight = 0
        for position, idx in zip(positions, indices):
            if missing[idx] > 0:
                matched_weight += weights[idx]
            missing[idx] -= 1
            while (
                position - positions[left] > max_distance or missing[indices[left]] < 0
            ):
                missing[indices[left]] += 1
                if missing[indices[left]] > 0:
                    matched_weight -= weights[indices[left]]
                left += 1
            yield matched_weight / total_weight, positions[left], position


class _Match(NamedTuple):
    similarity: float
    first_word: int
    last_word: int

    def rank(self) -> tuple:
        return -self.similarity, self.last_word - self.first_word, self.first_word


class _BenchmarkIndex:
    """A block of benchmark items, with a :class:`HammingIndex` of their anchor shingles."""

    def __init__(
        self, rows: Sequence[Row], threshold: float, shingle_words: int, radius: int
    ):
        self.threshold = threshold
        self.shingle_words = shingle_words
        texts = _TokenizedTexts([row.text for row in rows], shingle_words)
        # Prefer rare anchors: a phrase shared by many items would make each of them a candidate wherever it occurs.
        _, inverse, frequencies = np.unique(
            texts.shingles, return_inverse=True, return_counts=True
        )
        self.items, anchors = {}, [np.zeros(0, np.int64)]
        for item_idx in np.flatnonzero(
            np.diff(texts.offsets) >= shingle_words
        ).tolist():
            start, end = texts.offsets[item_idx : item_idx + 2].tolist()
            char_offsets = lengths_to_offsets(
                texts.ends[start:end] - texts.starts[start:end]
            )
            weights = char_offsets[shingle_words:] - char_offsets[:-shingle_words]
            shingles, positions, counts = np.unique(
                texts.shingles[start : start + len(weights)], True, return_counts=True
            )
            item = self.items[item_idx] = _BenchmarkItem(
                rows[item_idx].item_id,
                end - start,
                shingles,
                counts,
                weights[positions],
            )
            anchors.append(
                start
                + positions[
                    item.anchors(frequencies[inverse[start + positions]], threshold)
                ]
            )

        anchor_starts = np.concatenate(anchors)
        self._index = HammingIndex(texts.fingerprints(anchor_starts), radius)
        self._owners = texts.owner(anchor_starts)

    def candidates(self, texts: _TokenizedTexts) -> list[tuple[int, int, list[int]]]:
        """Return sorted (text index, item index, window starts) for windows within the Hamming radius of an anchor."""
        window_starts = texts.shingle_starts()
        hits = defaultdict(set)
        for window_indices, anchor_indices in self._index.search(
            texts.fingerprints(window_starts)
        ):
            hit_starts = window_starts[window_indices]
            for text_idx, item_idx, start in zip(
                texts.owner(hit_starts).tolist(),
                self._owners[anchor_indices].tolist(),
                hit_starts.tolist(),
            ):
                hits[text_idx, item_idx].add(start)
        return sorted(
            (text_idx, item_idx, sorted(starts))
            for (text_idx, item_idx), starts in hits.items()
        )

    def verified(
        self, texts: _TokenizedTexts, text: int, number: int, window_starts: list[int]
    ) -> Iterator[_Match]:
        """Yield the spans around a candidate's windows that meet the similarity threshold."""
        item = self.items[number]
        hit_starts = np.array(window_starts)
        max_distance = item.n_words + 2 * int(SLACK * item.n_words) - self.shingle_words
        ends = (
            np.minimum(
                hit_starts + max_distance, texts.offsets[text + 1] - self.shingle_words
            )
            + 1
        )
        starts = np.maximum(
            hit_starts - max_distance,
            np.concatenate(([texts.offsets[text]], ends[:-1])),
        )
        positions = concat_ranges(starts, ends - starts)
        for similarity, first, last in item.stretches(
            positions, texts.shingles[positions], max_distance
        ):
            if similarity >= self.threshold:
                yield _Match(similarity, first, last + self.shingle_words - 1)


def _match_batch(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    index: _BenchmarkIndex = shared.value
    texts = _TokenizedTexts(as_strings(batch["text"]), index.shingle_words)
    best_matches = {}
    for text_idx, item_idx, window_starts in index.candidates(texts):
        if match := min(
            index.verified(texts, text_idx, item_idx, window_starts),
            key=_Match.rank,
            default=None,
        ):
            best_matches[text_idx, item_idx] = match
    spans = [
        texts.span(text_idx, match.first_word, match.last_word)
        for (text_idx, _), match in best_matches.items()
    ]
    return {
        "doc_id": batch["doc_id"].take(
            pa.array([text_idx for text_idx, _ in best_matches], pa.int64())
        ),
        "item_id": [index.items[item_idx].item_id for _, item_idx in best_matches],
        "similarity": [match.similarity for match in best_matches.values()],
        "start": [start for start, _ in spans],
        "end": [end for _, end in spans],
    }
