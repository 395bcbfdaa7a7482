import random
from collections import defaultdict

import pytest

from ledgermart.catalog import get_reference_sql
from ledgermart.llm.lines import remove_common_lines
from ledgermart.llm.queries import boilerplate_removal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, frame, sorted_rows


def collect_cleaned_rows(docs, **options) -> list[tuple]:
    return sorted_rows(
        remove_common_lines(docs, **options).select(
            "document.doc_id", "text", "n_lines", "n_dropped"
        )
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_line_removal_matches_brute_force(request, session):
    rng = random.Random(0)
    line_pool = [
        "Menu",
        " MENU\r",
        "menu\x0b",
        "",
        " ",
        "Éa",
        "éa",
        "ÉA",
        *(f"line {n}" for n in range(60)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randrange(1, 9))) for _ in range(40)),
    ]
    texts.append("\n".join(f"menu\nown {n}" for n in range(30_000)))

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or len(doc_ids_by_line[normalize(line)]) < 3
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert (
        collect_cleaned_rows(
            documents(request.getfixturevalue(session), texts), min_documents=3
        )
        == expected
    )


def test_duplicate_ids_count_once_and_all_rows_are_preserved(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "b\nc"), (None, "b\nd"), (None, "d\nd")]
    assert collect_cleaned_rows(
        frame(spark, "doc_id BIGINT, text STRING", rows), min_documents=2
    ) == [
        (None, "d", 2, 1),
        (None, "d\nd", 2, 0),
        (1, "a", 2, 1),
        (1, "a", 2, 1),
        (1, "c", 2, 1),
    ]


def test_keeps_lines_shorter_than_min_chars(spark):
    docs = documents(spark, ["}\nfooter"] * 2)
    assert collect_cleaned_rows(docs, min_documents=2, min_chars=2) == [
        (n, "}", 2, 1) for n in (0, 1)
    ]


def test_preserves_extra_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a"]),
        "document",
        "dropped",
        "n_lines",
        "position",
        "text_hash",
    )
    result = remove_common_lines(docs, min_documents=2)
    assert sorted_rows(result.select("document.*")) == sorted_rows(docs)
    assert sorted_rows(result.select("text", "n_dropped")) == [("", 1)] * 2


def test_empty_table(spark):
    assert collect_cleaned_rows(documents(spark, [])) == []


def test_query_matches_reference_sql(spark, sample_source):
    expected = run_sql(sample_source, get_reference_sql(boilerplate_removal))
    assert_tables_equal(boilerplate_removal(spark, sample_source).toArrow(), expected)
