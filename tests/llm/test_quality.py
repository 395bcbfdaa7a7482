import math
import random
from collections import Counter, defaultdict

import pytest

from ledgermart.llm import kneser_ney
from ledgermart.llm.kneser_ney import KneserNey
from ledgermart.llm.quality import classify_by_perplexity
from ledgermart.llm.queries import perplexity_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame

COLUMNS = "doc_id BIGINT, lang STRING, text STRING"


def trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *split_words(ascii_lower(text)), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Recursive, dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(trigram for text in texts for trigram in trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in (3, 2, 1):
            count_of_counts = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(count_of_counts[count] for count in (1, 2, 3)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    count
                    - (count + 1)
                    * scale
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    for count in (1, 2, 3)
                ]
                if all(
                    0 < value < count for count, value in enumerate(estimates, start=1)
                ):
                    self.discounts[n] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count, backoff_mass = next_word_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    phrases = [" ".join(generate_words(rng, 2, 400)) for _ in range(500)]
    return {
        "big": [" ".join(rng.choices(phrases, k=25)) for _ in range(40)],
        "": ["a b", "a b c", None],
    }


@pytest.fixture(scope="module")
def model(shuffling_spark, training):
    rows = [
        (0, lang or None, text) for lang, texts in training.items() for text in texts
    ]
    return KneserNey.train(frame(shuffling_spark, COLUMNS, rows))


@pytest.mark.parametrize("table_size", [None, 1])
def test_scores_match_reference_model_with_and_without_lookup_optimizations(
    shuffling_spark, training, model, monkeypatch, table_size
):
    if table_size:
        monkeypatch.setattr(kneser_ney, "HOT_SLOTS", table_size)
        monkeypatch.setattr(kneser_ney, "FILTER_WORDS", table_size)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b c",
        training["big"][0],
        " ".join(generate_words(random.Random(1), 200, 600)),
    ]
    rows = [
        (doc_id, *pair)
        for doc_id, pair in enumerate(
            (lang, text) for lang in training for text in texts
        )
    ]
    scores = collect_by_id(model.score(frame(shuffling_spark, COLUMNS, rows)))
    reference_models = {lang: ReferenceModel(texts) for lang, texts in training.items()}
    assert reference_models["big"].discounts[2] != [0, 0.5, 1, 1.5]
    for doc_id, lang, text in rows:
        expected = sum(
            math.log10(reference_models[lang].probability(trigram))
            for trigram in trigrams(text)
        )
        assert scores[doc_id].log10_probability == pytest.approx(expected)


def test_reference_model_probabilities_sum_to_one(training):
    reference_model = ReferenceModel(training["big"])
    for *context, _ in trigrams(training["big"][0] + " unseen words")[::9]:
        vocabulary = [*reference_model.followers[()], "unknown"]
        assert sum(
            reference_model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_uses_per_language_thresholds_and_handles_edge_case_rows(spark):
    rng = random.Random(2)
    vocab_sizes = {"plain": 30, None: 3_000}
    clean_rows = [
        (n, lang, " ".join(generate_words(rng, 80, vocab_sizes[lang])))
        for n, lang in enumerate([*vocab_sizes] * 60)
    ]
    # The first two texts are intentionally corrupted.
    edge_case_rows = [
        (200, "plain", "$$$ ".join(generate_words(rng, 80, 30))),
        (201, None, "$$$ ".join(generate_words(rng, 80, 30))),
        (202, "plain", None),
        (203, "untrained", "anything at all"),
        (204, "untrained", " "),
        (None, "plain", clean_rows[0][2]),
        (205, "plain", " ".join(generate_words(rng, 200_000, 30))),
        clean_rows[0],
    ]
    docs = with_conflicting_columns(
        frame(spark, COLUMNS, clean_rows + edge_case_rows),
        "perplexity",
        "kept",
        "level",
        "gram",
        "place",
    )
    trusted_ids = frame(
        spark, "doc_id BIGINT", [(None,), (0,), *((n,) for n in range(120))]
    )
    results = collect_by_id(classify_by_perplexity(docs, trusted_ids, quantile=1.0))

    assert all(results[n].kept for n in range(120))
    assert results[0].threshold < results[1].perplexity
    assert [results[doc_id].kept for doc_id, _, _ in edge_case_rows] == [
        False,
        False,
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert results[203].perplexity is None and results[205].n_tokens == 200_001
    assert results[0].perplexity == pytest.approx(results[None].perplexity)
    assert (
        results[0].percentile == results[None].percentile
        and results[201].percentile == 1
    )


def test_empty_table(spark):
    empty_df = frame(spark, COLUMNS, [])
    assert classify_by_perplexity(empty_df, empty_df).isEmpty()


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_source
):
    labelled = perplexity_verdicts(spark, sample_source).join(
        read_table(spark, sample_source, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.2
