import math
import random
import zlib
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from ledgermart.llm import interpolation
from ledgermart.llm.interpolation import score_documents
from ledgermart.llm.queries import trigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    generate_words,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, sorted_rows

HELD_OUT_FILTER = "doc_id % 4 = 3"


def trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *split_words(ascii_lower(text)), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def log_probability(
    text, ngram_counts: Counter, context_counts: Counter, uniform_prob: float, weights
) -> float:
    total = 0.0
    for trigram in trigrams(text):
        probability = uniform_prob
        for n in range(3):
            ngram = trigram[2 - n :]
            if context_count := context_counts[ngram[:-1]]:
                weight = weights[n][context_count.bit_length()]
                probability = (
                    weight * ngram_counts[ngram] / context_count
                    + (1 - weight) * probability
                )
        total += math.log10(probability)
    return total


@pytest.fixture
def learned(monkeypatch):
    """Capture the interpolation weights fitted in each run."""
    fit, weights = interpolation._fit_weights, []
    monkeypatch.setattr(
        interpolation,
        "_fit_weights",
        lambda *args: weights.append(fit(*args)) or weights[-1],
    )
    return weights


def test_scores_match_brute_force_and_weights_improve_leave_one_out_likelihood(
    spark, learned
):
    rng = random.Random(0)
    phrases = [" ".join(generate_words(rng, 3, 200)) for _ in range(80)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(phrases, k=10)) for _ in range(50)),
    ]
    scores = collect_by_id(
        score_documents(documents(spark, texts), expr(HELD_OUT_FILTER), block_bytes=700)
    )

    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4 != 3]
    ngram_counts, context_counts = count_ngrams(training_texts)
    uniform_prob, (weights,) = (
        1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1),
        learned,
    )
    for doc_id, text in enumerate(texts):
        assert scores[doc_id].score == pytest.approx(
            log_probability(text, ngram_counts, context_counts, uniform_prob, weights)
        )

    def leave_one_out_log_likelihood(candidate_weights) -> float:
        doc_counts = ((text, *count_ngrams([text])) for text in training_texts)
        return sum(
            log_probability(
                text,
                ngram_counts - a,
                context_counts - b,
                uniform_prob,
                candidate_weights,
            )
            for text, a, b in doc_counts
        )

    baseline_weights = [np.full_like(weights, 0.5), weights * 0.8, weights**0.6]
    assert leave_one_out_log_likelihood(weights) > max(
        map(leave_one_out_log_likelihood, baseline_weights)
    )


def test_scores_are_independent_of_block_size_and_partitioning(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [" ".join(generate_words(rng, length)) for length in [200_000, *range(30)]],
    )
    expected = collect_by_id(
        score_documents(docs.coalesce(1), expr(HELD_OUT_FILTER), order=2)
    )
    actual = collect_by_id(
        score_documents(
            docs.repartition(5), expr(HELD_OUT_FILTER), order=2, block_bytes=100
        )
    )
    assert expected[0].n_tokens == 200_001
    assert all(
        tuple(actual[doc_id]) == pytest.approx(tuple(row))
        for doc_id, row in expected.items()
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = frame(
        spark,
        "doc_id BIGINT, text STRING",
        [(None, "a"), (1, "a b"), (1, "a b"), (3, "a c")],
    )
    scores = score_documents(
        with_conflicting_columns(docs, "held_out", "block", "score"),
        expr(HELD_OUT_FILTER),
    )
    assert sorted_rows(scores.drop("unigram_score", "score")) == [
        (None, False, 2, 2, 8),
        (1, False, 3, 3, 8),
        (1, False, 3, 3, 8),
        (3, True, 3, 2, 8),
    ]


@pytest.mark.parametrize("texts", [[], ["nothing to learn from"]])
def test_empty_training_set(spark, texts):
    assert sorted_rows(score_documents(documents(spark, texts), lit(True))) == [
        (0, True, 5, 0, 0, 0, 0)
    ] * len(texts)


def test_query_matches_reference_sql_and_outperforms_unigrams_on_held_out_text(
    spark, sample_source
):
    scores = collect_by_id(trigram_scores(spark, sample_source))
    folds = pa.table(
        {
            "doc_id": list(scores),
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in scores],
        }
    )
    sql = (
        resources.files("ledgermart.llm") / "sql" / "add_one_unigram_scores.sql"
    ).read_text()
    expected = run_sql(sample_source, sql, folds=folds).to_pylist()
    assert (
        len(expected)
        == spark.read.parquet(f"{sample_source}/documents.parquet").count()
    )
    for row in expected:
        assert {name: scores[row["doc_id"]][name] for name in row} == pytest.approx(
            row, rel=1e-9
        )
    held_out = [row for row in scores.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
