import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgermart.llm import decontamination
from ledgermart.llm.decontamination import (
    summarize_contamination,
    find_benchmark_matches,
)
from ledgermart.llm.kernels.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints
from ledgermart.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import frame, sorted_rows

EDIT_TYPES = [
    "insertion",
    "long insertion",
    "replacement",
    "deletion",
    "scattered",
    "swap",
    "overlap",
]


def benchmark(spark, texts):
    return frame(spark, "item_id BIGINT, text STRING", enumerate(texts))


def apply_edit(rng, words, edit_type):
    """Return a synthetic copy of the words, intentionally corrupted by a random edit of the given type."""
    pos = rng.randrange(1, len(words))
    length = rng.randrange(2, 9)
    if edit_type == "scattered":
        for _ in range(rng.randrange(2, 5)):
            pos = rng.randrange(len(words))
            words = (
                words[:pos]
                + generate_words(rng, rng.randrange(1, 5))
                + words[pos + rng.randrange(2) :]
            )
        return words
    return {
        "insertion": words[:pos] + generate_words(rng, length) + words[pos:],
        "long insertion": words[:pos]
        + generate_words(rng, rng.randrange(9, len(words) + 9))
        + words[pos:],
        "replacement": words[:pos]
        + generate_words(rng, length)
        + words[pos + length :],
        "deletion": words[:pos] + words[pos + length :],
        "swap": words[pos:] + words[:pos],
        "overlap": [
            word
            for start in range(0, len(words), length)
            for word in words[start : start + length + 4]
        ],
    }[edit_type]


def find_best_span_brute_force(words, item, size=5):
    """Return the similarity and the start and end character offsets of the best span, by exhaustive search."""
    item_shingles = Counter(
        tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1)
    )
    candidates = [(0, 0, 0)]
    for start in range(len(words)):
        unmatched = item_shingles.copy()
        matched_weight = 0
        for end in range(
            start + size, min(start + len(item) + len(item) // 2 * 2, len(words)) + 1
        ):
            if unmatched[shingle := tuple(words[end - size : end])]:
                unmatched[shingle] -= 1
                matched_weight += len("".join(shingle))
                candidates.append((-matched_weight, end - start, start))
    matched_weight, length, start = min(candidates)
    total_weight = sum(len("".join(shingle)) for shingle in item_shingles.elements())
    return (
        -matched_weight / total_weight,
        len(" ".join([*words[:start], ""])),
        len(" ".join(words[: start + length])),
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(0)
    stored = rng.integers(2**64, size=50, dtype=np.uint64)
    flips = np.packbits(rng.random((5_000, 64)) < rng.random((5_000, 1)) / 4).view(
        np.uint64
    )
    queries = np.tile(stored, 100) ^ flips
    actual = {
        pair
        for query, entry in HammingIndex(stored, radius).search(queries)
        for pair in zip(query, entry)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ stored) <= radius))
    )


@pytest.mark.parametrize("size", [1, 9, MAX_WINDOW])
def test_fingerprint_is_bitwise_majority_of_word_hashes(size):
    hashes = np.random.default_rng(1).integers(2**64, size=3_000, dtype=np.uint64)
    hashes[1_000:1_500] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    starts = np.arange(0, 2_700, 37)
    expected = np.packbits(
        [2 * bits[start : start + size].sum(0) > size for start in starts]
    ).view(np.uint64)
    assert np.array_equal(WindowFingerprints(hashes).at(starts, size), expected)


@pytest.mark.parametrize("block_chars", [1 << 21, 4_000])
def test_excerpt_matches_iff_similarity_meets_threshold(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(0)
    items = [
        [f"q{rng.randrange(10**9)}"[: rng.randrange(4, 11)] for _ in range(n)]
        for n in [*range(5, 60, 2), 700]
    ]
    texts, expected = [], []
    for item_id, words in enumerate(items * 6):
        start = rng.randrange(len(words) // 6 + 1)
        end = len(words) - rng.randrange(len(words) // 6 + 1)
        weights = [len("".join(words[pos : pos + 5])) for pos in range(len(words) - 4)]
        if (similarity := sum(weights[start : end - 4]) / sum(weights)) >= 0.8:
            expected.append((len(texts), item_id % len(items), similarity))
        texts.append(
            " ".join(
                generate_words(rng, rng.choice([0, 1, 33]))
                + words[start:end]
                + generate_words(rng, rng.choice([0, 50]))
            )
        )
    assert len(texts) / 2 < len(expected) < len(texts)
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, map(" ".join, items))
    )
    assert sorted_rows(matches.drop("start", "end")) == expected


def test_matching_tolerates_case_punctuation_and_word_substitution(spark):
    long_item_words = [f"term{number}" for number in range(60)]
    items = [
        "Wie groß ist die Straße, in der Élise wohnt?",
        "中国的首都是哪一座城市",
        " ".join(long_item_words),
    ]
    passages = [
        "WIE GROSS IST DIE STRASSE\n“IN” DER ÉLISE WOHNT",
        "中国的首都，是哪一座城市",
        items[2].replace("term30", "x"),
    ]
    texts = [f"Maß \U0001f600 请问 ({passage})!" for passage in passages]
    matches = collect_by_id(
        find_benchmark_matches(
            documents(spark, [*texts, " ".join(reversed(long_item_words))]),
            benchmark(spark, items),
        )
    )
    assert [
        texts[row.doc_id][row.start : row.end] for _, row in sorted(matches.items())
    ] == passages
    assert matches[0].similarity == matches[1].similarity == 1 > matches[2].similarity


def test_word_insertion_loses_only_shingles_spanning_insertion_point(spark):
    rng = random.Random(2)
    words = [f"term{number}" for number in range(10, 36)]
    passages = [
        " ".join([*words[:pos], "inserted", *words[pos:]])
        for pos in range(5, len(words) - 4)
    ]
    texts = [
        " ".join(
            [*generate_words(rng, rng.randrange(40)), passage, *generate_words(rng, 30)]
        )
        for passage in passages
    ]
    matches = collect_by_id(
        find_benchmark_matches(
            documents(spark, texts), benchmark(spark, [" ".join(words)])
        )
    )
    assert [
        texts[row.doc_id][row.start : row.end] for _, row in sorted(matches.items())
    ] == passages
    assert {row.similarity for row in matches.values()} == {18 / 22}


@pytest.mark.parametrize("length", [8, 48])
def test_phrase_insertion_loses_only_shingles_spanning_insertion_point(spark, length):
    rng = random.Random(3)
    words = [f"term{number}" for number in range(10, 58)]
    texts = [
        " ".join(
            generate_words(rng, pos)
            + words[:pos]
            + generate_words(rng, length)
            + words[pos:]
        )
        for pos in range(5, 44)
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, [" ".join(words)])
    )
    assert sorted_rows(matches.select("doc_id", "similarity")) == [
        (doc_id, 40 / 44) for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    "threshold, size, vocabulary",
    [(0.8, 5, 2_000), (0.8, 5, 4), (0.5, 4, 2_000), (1, 3, 50)],
)
def test_edited_copy_detection_matches_brute_force(spark, threshold, size, vocabulary):
    rng = random.Random(4)
    items = [
        [f"{word}{length}" for word in generate_words(rng, length, vocabulary)]
        for length in (5, 14, 25, 36, 48, 59, 90)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        for edit_type in EDIT_TYPES * 4:
            words = (
                generate_words(rng, rng.choice([0, 3, 20]))
                + apply_edit(rng, item, edit_type)
                + generate_words(rng, rng.choice([0, 20]))
            )
            if (best_span := find_best_span_brute_force(words, item, size))[
                0
            ] >= threshold:
                expected.append((len(texts), item_id, *best_span))
            texts.append(" ".join(words))
    assert 0 < len(expected) < len(texts)
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, map(" ".join, items)), threshold, size
    )
    assert sorted_rows(matches) == expected


def test_reports_first_of_two_adjacent_copies(spark):
    item = " ".join(f"term{number}" for number in range(40))
    (match,) = find_benchmark_matches(
        documents(spark, [f"see {item} {item}"]), benchmark(spark, [item])
    ).collect()
    assert (match.similarity, match.start, match.end) == (1, 4, 4 + len(item))


def test_handles_edge_case_rows(spark):
    item = "what is the airspeed of a swallow"
    long_text = " ".join(generate_words(random.Random(1), 300_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text} {item}"),
        (21, item),
        (21, item),
        (None, f"{item} {item}"),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id BIGINT, text STRING", rows), "item_id", "similarity"
    )
    items = frame(
        spark,
        "item_id BIGINT, text STRING",
        [(1, item), (1, item), (None, item), (2, None), (3, "one")],
    )
    matches = find_benchmark_matches(docs, with_conflicting_columns(items, "doc_id"))
    assert sorted_rows(matches.filter("item_id = 1").select("doc_id", "start")) == [
        (None, 0),
        (20, len(long_text) + 1),
        (21, 0),
        (21, 0),
    ]
    summary = collect_by_id(summarize_contamination(docs, matches))
    assert {doc_id: row[1:] for doc_id, row in summary.items()} == {
        doc_id: (True, 2, 1) if doc_id in (None, 20, 21) else (False, 0, 0)
        for doc_id, _ in rows
    }


@pytest.mark.parametrize(
    "texts, items", [([], ["a b c d e"]), (["a b c d e"], []), ([None], ["a b c d e"])]
)
def test_empty_tables(spark, texts, items):
    assert find_benchmark_matches(
        documents(spark, texts), benchmark(spark, items)
    ).isEmpty()


def test_query_flags_match_substring_search(spark, sample_source):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = [
        normalize(row.text)
        for row in read_table(spark, sample_source, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_table(spark, sample_source, "documents").collect()
    }
    flags = dict(
        benchmark_contamination(spark, sample_source)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(flags.values())
