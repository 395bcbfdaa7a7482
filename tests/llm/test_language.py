import random
from itertools import product

import numpy as np
import pytest

from ledgermart.llm.kernels.arrays import lengths_to_offsets
from ledgermart.llm.kernels.viterbi import viterbi_decode
from ledgermart.llm.language import MAX_LANGUAGES, LanguageModel
from ledgermart.llm.queries import language_predictions, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import frame, sorted_rows

# Synthetic languages. The first two share a script and most letters.
ALPHABETS = {"north": "aeinrst", "south": "aeinolm", "east": "аеинрст"}
RNG = random.Random(0)


def generate_text(lang: str, num_words: int) -> str:
    return " ".join(generate_words(RNG, num_words, letters=ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, generate_text(lang, 300)) for lang in ALPHABETS for _ in range(10)]
    return LanguageModel.train(
        frame(
            spark, "lang STRING, text STRING", [*rows, (None, "λόγος"), ("north", None)]
        )
    )


def test_viterbi_matches_brute_force():
    rng, penalty = np.random.default_rng(0), 2.0
    offsets = lengths_to_offsets(rng.integers(7, size=80))
    scores = -rng.integers(5, size=(offsets[-1], 3)).astype(np.float32)
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    labels = viterbi_decode(scores, offsets, penalty)

    def score_path(path, start: int) -> float:
        switches = sum(a != b for a, b in zip(path, path[1:]))
        return (
            sum(scores[start + step, label] for step, label in enumerate(path))
            - penalty * switches
        )

    for start, end in zip(offsets, offsets[1:]):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


def test_segments_multilingual_text_into_language_spans(spark, model):
    segments = [
        ("north", f"{generate_text('north', 90)} rst"),
        ("south", f"Lomo {generate_text('south', 30)}"),
        ("east", generate_text("east", 1).upper()),
        ("north", generate_text("north", 10)),
    ]
    text = "\U0001f600 " + ". ".join(segment for _, segment in segments) + "!"
    row = model.identify(documents(spark, [text])).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "north" and 0.6 < row.score < 0.9


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, model):
    docs = documents(spark, ["rast tris lomol rast tris"])
    assert [span.lang for span in model.identify(docs).first().spans] == ["north"]
    assert [
        span.lang for span in model.identify(docs, switch_penalty=0.1).first().spans
    ] == ["north", "south", "north"]


def test_handles_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 \U0001f600 ² ́",
        "λόγος",
        generate_text("south", 60_000),
    ]
    predictions = collect_by_id(model.identify(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id].lang_pred in ALPHABETS
                and 0 < predictions[doc_id].score <= 1
            )
        else:
            assert predictions[doc_id][1:] == ("und", 0, [])
    assert predictions[len(texts) - 2][1:3] == ("east", pytest.approx(1 / 3))
    assert predictions[len(texts) - 1][1:3] == ("south", 1)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, model):
    docs = frame(
        spark, "doc_id BIGINT, text STRING", [(None, "lomo"), (1, "rast"), (1, "rast")]
    )
    predictions = model.identify(
        with_conflicting_columns(docs, "lang", "lang_pred", "score")
    ).select("doc_id", "lang_pred")
    assert sorted_rows(predictions) == [(None, "south"), (1, "north"), (1, "north")]


def test_empty_tables(spark, model):
    assert model.identify(documents(spark, [])).isEmpty()
    untrained = LanguageModel.train(frame(spark, "lang STRING, text STRING", []))
    assert sorted_rows(untrained.identify(documents(spark, ["words"]))) == [
        (0, "und", 0, [])
    ]


def test_train_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        LanguageModel.train(
            spark.range(MAX_LANGUAGES + 1).selectExpr(
                "string(id) AS lang", "'a' AS text"
            )
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_source):
    predictions = language_predictions(spark, sample_source).join(
        read_table(spark, sample_source, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )
