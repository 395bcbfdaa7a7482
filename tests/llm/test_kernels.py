"""Test the array kernels shared by all corpus jobs against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.llm.kernels.arrays import (
    balanced_row_ranges,
    group_hashes,
    lengths_to_offsets,
    label_components,
)
from ledgermart.llm.kernels.words import split_at_whitespace
from tests.llm.corpus import ascii_lower, split_words

# These fragments can form words that differ only in a trailing null byte or the order of their 8-byte chunks.
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "a",
    "A",
    "é",
    "É",
    "\x00",
    "01234567",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    max_size=12,
)


def assert_hashes_one_to_one(hashes: np.ndarray, values: list) -> None:
    assert (
        len(set(zip(hashes.tolist(), values, strict=True)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    actual = split_at_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    word_lists = [split_words(ascii_lower(text)) for text in texts]
    assert actual.counts.tolist() == [*map(len, word_lists)]
    assert_hashes_one_to_one(actual.hashes, sum(word_lists, []))
    shingles = [
        tuple(words[start : start + 3])
        for words in word_lists
        for start in range(max(len(words) - 2, 1))
    ]
    assert_hashes_one_to_one(actual.shingles(3).hashes, shingles)


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), max_size=40), st.integers(1, 80))
def test_row_ranges_cover_all_rows_and_exceed_target_size_by_less_than_one_row(
    lengths, size
):
    row_ranges = balanced_row_ranges(lengths_to_offsets(lengths), size)
    assert [row for start, end in row_ranges for row in range(start, end)] == [
        *range(len(lengths))
    ]
    assert all(sum(lengths[start : end - 1]) < size for start, end in row_ranges)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=30))
def test_connected_components_are_labeled_by_min_node_id(edges):
    components = {node: {node} for node in range(25)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert label_components(25, left, right).tolist() == [
        min(components[node]) for node in range(25)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1),
        max_size=40,
    )
)
def test_group_hashes_sorts_stably_even_when_only_low_bits_differ(values):
    order, group_offsets = group_hashes(np.array(values, np.uint64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert np.diff(group_offsets).tolist() == [
        values.count(value) for value in sorted(set(values))
    ]
