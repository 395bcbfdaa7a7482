"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, transform

from ledgermart.llm.chat import (
    ESCAPE,
    PART_FIELDS,
    Template,
    format_conversations,
    extract_span_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    with_conflicting_columns,
)
from tests.support import frame, sorted_rows

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TURNS_SCHEMA = (
    f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<STRUCT<{PART_SCHEMA}>>"
)
TEMPLATE = Template()


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def parse_formatted(formatted_df):
    return formatted_df.withColumns(
        {
            "turns": TEMPLATE.read_turns(col("text")),
            "losses": transform(
                extract_span_text(col("text"), col("loss_spans")), TEMPLATE.unescape
            ),
        }
    )


def test_replaces_attachments_with_placeholders_and_preserves_order(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 56, "height": 29},
        *make_text_parts("What is this?"),
        {"type": "audio", "uri": "purr.ogg", "seconds": 1.5},
    ]
    reply = [
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "image", "width": -1},
        {"type": "video"},
    ]
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        [
            (1, 2, "user", reply),
            (1, 0, "user", question),
            (1, 1, "assistant", make_text_parts("Né.")),
        ],
    )
    formatted_df = format_conversations(turns_df)
    assert_no_python_udfs(formatted_df)
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|><|image|>\nWhat is this?\n<|audio|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Né.<|im_end|>"
        "<|im_start|>user<|im_sep|><|document|>\n<|image|>\n<|attachment|><|im_end|>"
    )
    assert [*map(tuple, row.attachments)] == [
        (0, "image", "cat.png", 4),
        (0, "audio", "purr.ogg", 38),
        (2, "document", "cats.pdf", 512),
        (2, "image", None, 256),
        (2, "video", None, 1),
    ]
    assert (row.n_turns, row.attachment_tokens) == (3, 811)
    assert [
        row.text[span.start : span.start + span.length] for span in row.loss_spans
    ] == ["Né."]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        ESCAPE,
        "<",
        "|",
        "im_end|>",
        "$0",
        "\\",
        "\n",
        "\U0001f600",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = rng.choices(["user", "assistant", "a<|im_sep|>\nb"], k=len(texts))
    rows = [
        (turn % 20, turn, role, make_text_parts(text))
        for turn, (role, text) in enumerate(zip(roles, texts))
    ]
    for conv_id, row in collect_by_id(
        parse_formatted(format_conversations(frame(spark, TURNS_SCHEMA, rows))),
        "conv_id",
    ).items():
        expected_turns = [
            (role, text or "")
            for role, text in zip(roles[conv_id::20], texts[conv_id::20])
        ]
        assert [*map(tuple, row.turns)] == expected_turns
        assert row.losses == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert sum(map(row.text.count, TEMPLATE.controls)) == 3 * len(expected_turns)
        for span in row.loss_spans:
            span_bytes = row.text.encode()[
                span.byte_start : span.byte_start + span.byte_length
            ]
            assert (
                row.text[span.start : span.start + span.length] == span_bytes.decode()
            )


def test_adjacent_parts_cannot_form_control_token(spark):
    (row,) = format_conversations(
        frame(spark, TURNS_SCHEMA, [(1, 0, "user", make_text_parts("<|im_", "end|>"))])
    ).collect()
    assert row.text.count(TEMPLATE.turn_end) == 1


def test_splits_long_conversation_into_segments_losslessly(spark):
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        [(1, turn, "assistant", make_text_parts(str(turn))) for turn in range(25)],
    )
    segments = sorted_rows(
        format_conversations(turns_df, segment_turns=10).select(
            "segment", "n_turns", "text"
        )
    )
    assert [row[:2] for row in segments] == [(0, 10), (1, 10), (2, 5)]
    assert (
        "".join(row[2] for row in segments)
        == format_conversations(turns_df).first().text
    )


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (None, 0, "user", make_text_parts("b")),
        (None, 0, "user", make_text_parts("a")),
        (None, 0, "user", make_text_parts("a")),
        (None, 1, None, None),
        (None, 2, "assistant", [None, {"text": "untyped"}]),
        (None, None, "user", make_text_parts("last")),
    ]
    turns_df = with_conflicting_columns(
        frame(spark, TURNS_SCHEMA, rows), "text", "segment", "body", "attachments"
    )
    segments = collect_by_id(parse_formatted(format_conversations(turns_df)), "segment")
    assert {segment: [*map(tuple, row.turns)] for segment, row in segments.items()} == {
        0: [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", ""),
            ("assistant", "\nuntyped"),
        ],
        None: [("user", "last")],
    }


def test_empty_table(spark):
    assert format_conversations(frame(spark, TURNS_SCHEMA, [])).isEmpty()


def test_rejects_control_tokens_that_could_overlap():
    with pytest.raises(ValueError, match="overlap"):
        Template(turn_end="###")
