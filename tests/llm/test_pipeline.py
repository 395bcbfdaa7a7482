import random

import pytest

import corpus_pipeline
from ledgermart.llm.tokenization import decode, load_transducer
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import frame, sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
RNG = random.Random(0)
CLEAN_TEXTS = [" ".join(generate_words(RNG, 120, 300)) for _ in range(60)]
BENCHMARK_ITEM = " ".join(generate_words(RNG, 20, 300))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write a corpus of clean documents, some with a footer, plus documents for each filter stage to remove.

    The low-quality document is intentionally corrupted.
    """
    footer = "all rights reserved"
    texts = [
        f"{text}\n{footer}" if doc_id < 12 else text
        for doc_id, text in enumerate(CLEAN_TEXTS)
    ]
    texts += [
        footer,
        CLEAN_TEXTS[20],
        CLEAN_TEXTS[21] + " aa",
        f"{' '.join(generate_words(RNG, 90, 300))} {BENCHMARK_ITEM}",
    ]
    texts.append("$$ ".join(generate_words(RNG, 90)))
    source_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": frame(
            spark,
            DOCUMENTS_SCHEMA,
            [(n, text, "xx", "web", len(text)) for n, text in enumerate(texts)],
        ),
        "labels": frame(
            spark,
            "doc_id BIGINT, quality INT, toxic INT",
            [(n, 1, 0) for n in range(len(texts) - 1)],
        ),
        "benchmark": frame(spark, "item_id BIGINT, text STRING", [(0, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


def test_pipeline_encodes_only_clean_texts(spark, source):
    assert sorted_rows(
        decode(corpus_pipeline.run(spark, source), load_transducer())
    ) == list(enumerate(CLEAN_TEXTS))


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_classifier", range(len(EDGE_CASE_TEXTS))),
        ("line_dedup", [0, 1, 2]),
        ("near_duplicates", [1, 2]),
        ("decontamination", []),
        ("sentencepiece", []),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_table(
    spark, source, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(n, text, "xx", "web", len(text)) for n, text in enumerate(CLEAN_TEXTS)]
    rows += [
        (100 + n, text, "xx", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[0], (None, " ".join(generate_words(RNG, 100_000)), None, None, None)]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "class_id",
        "document",
        "docs",
        "unwanted",
        "a.b",
    )

    result = stage(spark, docs, source)
    expected_ids = [row[0] for row in rows if row[0] not in [100 + n for n in dropped]]
    assert sorted(str(row.doc_id) for row in result.collect()) == sorted(
        map(str, expected_ids)
    )
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), source).isEmpty()
