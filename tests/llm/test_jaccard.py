import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm import jaccard
from ledgermart.llm.jaccard import (
    duplicate_classes,
    find_similar_pairs,
    similarity_classes,
)
from ledgermart.llm.kernels.minhash import (
    SimilarityConfig,
    compute_signatures,
    compute_sketches,
)
from ledgermart.llm.queries import near_duplicate_classes, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, sorted_rows


def find_links_brute_force(texts: dict) -> dict[tuple, float]:
    def hash_shingles(text: str | None) -> set:
        words = split_words(ascii_lower(text))
        return {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        }

    shingles = {doc_id: hash_shingles(text) for doc_id, text in sorted(texts.items())}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    similarities = {
        (a, b): size / (len(shingles[a]) + len(shingles[b]) - size)
        for (a, b), size in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def find_classes_brute_force(texts: dict) -> list[tuple]:
    links = find_links_brute_force(texts)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in links:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(group), len(group), sum(doc_id in pair for pair in links))
        for doc_id, group in sorted(components.items())
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with near-duplicates above and below the similarity threshold.

    Also includes a transitive chain of matches, shared boilerplate, exact duplicates and edge cases.
    """
    rng = random.Random(0)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"edit{rng.random()}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    base, boilerplate, long_words, chain_words = (
        generate_words(rng, length) for length in (200, 80, 60_000, 400)
    )
    unique_words = [f"w{number}" for number in range(14)]
    word_lists = [
        *(replace_random_words(base, rng.randrange(5)) for _ in range(70)),
        *(chain_words[start : start + 100] for start in range(0, 300, 8)),
        *(boilerplate + generate_words(rng, 25) for _ in range(60)),
        *(
            long_words,
            replace_random_words(long_words, 100),
            unique_words,
            unique_words[:12],
            unique_words[:11],
        ),
    ]
    corpus = [*map(" ".join, word_lists), "\n".join(base).upper(), *EDGE_CASE_TEXTS * 2]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "session, part_texts", [("spark", 2048), ("shuffling_spark", 9)]
)
def test_classes_and_link_counts_match_brute_force(
    request, monkeypatch, texts, session, part_texts
):
    monkeypatch.setattr(jaccard, "PART_TEXTS", part_texts)
    actual = similarity_classes(documents(request.getfixturevalue(session), texts))
    assert sorted_rows(actual) == find_classes_brute_force(dict(enumerate(texts)))


def test_duplicate_classes_match_brute_force_when_groups_are_split(
    spark, monkeypatch, texts
):
    monkeypatch.setattr(jaccard, "PART_TEXTS", 9)
    expected = [row[:3] for row in find_classes_brute_force(dict(enumerate(texts)))]
    assert sorted_rows(duplicate_classes(documents(spark, texts))) == expected


def test_pairs_match_brute_force_when_groups_span_arrow_batches(spark, texts):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    first_id_by_text = {
        (text or ""): doc_id for doc_id, text in reversed(list(enumerate(texts)))
    }
    links = find_links_brute_force(
        {doc_id: text for text, doc_id in first_id_by_text.items()}
    )
    assert 0.8 in links.values()
    assert sorted_rows(find_similar_pairs(documents(session, texts))) == sorted(
        (*pair, similarity) for pair, similarity in links.items()
    )


@pytest.mark.parametrize("own_words, least, most", [(10, 1, 1), (50, 0, 0.01)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    own_words, least, most
):
    config = SimilarityConfig(shingle_words=1)
    num_pairs = 2_000
    texts = [
        " ".join(
            f"{pair}-{side * (word >= 80)}-{word}" for word in range(80 + own_words)
        )
        for pair in range(num_pairs)
        for side in (1, 2)
    ]
    sketches = compute_sketches(compute_signatures(config.shingles(pa.array(texts))))
    candidates, _ = config.prune(
        sketches, np.arange(0, 2 * num_pairs, 2), np.arange(1, 2 * num_pairs, 2)
    )
    assert least <= len(candidates) / num_pairs <= most


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  b"), (3, "c"), (3, "d")]
    docs = with_conflicting_columns(
        frame(spark, "doc_id BIGINT, text STRING", rows), "node", "digest", "class_id"
    )
    assert sorted_rows(similarity_classes(docs)) == [
        (1, 1, 2, 1),
        (2, 1, 2, 1),
        (3, 3, 1, 0),
    ]
    assert sorted_rows(duplicate_classes(docs)) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]


@pytest.mark.parametrize("classes", [similarity_classes, duplicate_classes])
def test_empty_table(spark, classes):
    assert classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_source):
    texts = dict(
        read_table(spark, sample_source, "documents").select("doc_id", "text").collect()
    )
    assert sorted_rows(
        near_duplicate_classes(spark, sample_source)
    ) == find_classes_brute_force(texts)
