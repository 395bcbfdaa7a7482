import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ledgermart.llm.kernels.piece_model import PieceType, PieceModel
from ledgermart.llm.kernels.transducer import Transducer
from ledgermart.llm.queries import piece_encoding, read_table
from ledgermart.llm.tokenization import DEFAULT_MODEL, decode, encode, load_transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import frame, sorted_rows

AWKWARD_TEXTS = st.lists(
    st.text() | st.text(" ▁ab\n=-.the") | st.text("ab cﬁ①\t́é"), max_size=8
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def encode_protobuf(*fields: tuple[int, int | float | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number: int, value) -> bytes:
        if isinstance(value, bytes):
            return (
                encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
        return encode_varint(8 * field_number) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture(scope="module")
def unigram_model():
    """Return a serialised unigram model with a hard-coded vocabulary and the standard NFKC normaliser."""
    scores = {
        "▁": -2.1,
        "a": -3.3,
        "b": -3.7,
        "ab": -4.9,
        "▁a": -3.1,
        "bab": -8.3,
        "fi": -5.3,
        "▁c": -4.3,
        "é": -6.1,
    }
    vocab = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        *((f"<0x{value:02X}>", 0.0, PieceType.BYTE) for value in range(256)),
        *((text, score, PieceType.NORMAL) for text, score in scores.items()),
    ]
    pieces = [
        (1, encode_protobuf((1, text.encode()), (2, score), (3, piece_type)))
        for text, score, piece_type in vocab
    ]
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc", **options
    ).serialized_model_proto()
    return encode_protobuf(*pieces, (2, encode_protobuf((3, 1), (35, 1)))) + normaliser


def encode_token_ids(transducer: Transducer, texts: list[str]) -> list[list[int]]:
    ids, offsets = transducer.encode(texts)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=300)
@given(AWKWARD_TEXTS)
def test_shortest_path_matches_bpe_encoding(library, texts):
    assert encode_token_ids(load_transducer(), texts) == [
        library.encode(text) for text in texts
    ]


def test_concatenated_pieces_match_bpe_encoding(library):
    rng = random.Random(0)
    pieces = list(load_transducer().model.pieces)
    texts = [
        *pieces,
        *("".join(rng.choices(pieces[:3_000], k=4)) for _ in range(20_000)),
    ]
    texts += [" " * length for length in range(70)]
    assert encode_token_ids(load_transducer(), texts) == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(AWKWARD_TEXTS)
def test_shortest_path_matches_unigram_encoding(unigram_model, texts):
    reference = SentencePieceProcessor(model_proto=unigram_model)
    assert encode_token_ids(Transducer(PieceModel.parse(unigram_model)), texts) == [
        reference.encode(text) for text in texts
    ]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.parse(encode_protobuf((1, encode_protobuf((1, b"a")))))


def test_edge_case_texts_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <0x0A>",
        " ".join(generate_words(random.Random(1), 300_000)),
    ]
    encoded_df = encode(documents(spark, texts), load_transducer())
    for doc_id, row in collect_by_id(encoded_df).items():
        ids = library.encode(texts[doc_id] or "")
        assert row[1:] == (ids, len(ids), sum(map(library.is_byte, ids)), True)
    assert sorted_rows(decode(encoded_df, load_transducer())) == [
        (key, text or "") for key, text in enumerate(texts)
    ]


def test_literal_metaspace_is_reported_as_lossy(spark):
    assert not encode(documents(spark, ["a▁b"]), load_transducer()).first().round_trips


def test_decodes_null_special_and_invalid_token_ids(spark, library):
    (word_id,), invalid_byte_id = library.encode("word"), library.piece_to_id("<0xFF>")
    rows = enumerate(
        [
            None,
            [],
            [1, word_id, 2],
            [word_id, None, -5, 10**6],
            [word_id, invalid_byte_id],
        ]
    )
    decoded_df = decode(
        frame(spark, "doc_id BIGINT, token_ids ARRAY<INT>", rows).coalesce(1),
        load_transducer(),
    )
    assert [text for _, text in sorted_rows(decoded_df)] == [
        None,
        "",
        "word",
        "word" + " ⁇ " * 3,
        "word�",
    ]


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_table(spark):
    docs_df = frame(
        spark, "doc_id BIGINT, text STRING", [(None, "a b"), (1, "a"), (1, "a")]
    )
    encoded_df = encode(
        with_conflicting_columns(docs_df, "token_ids", "n_tokens"), load_transducer()
    )
    assert sorted_rows(encoded_df.select("doc_id", "n_tokens")) == [
        (None, 2),
        (1, 1),
        (1, 1),
    ]
    assert decode(
        encode(documents(spark, []), load_transducer()), load_transducer()
    ).isEmpty()


def test_query_matches_sentencepiece(spark, sample_source, library):
    texts = dict(
        read_table(spark, sample_source, "documents").select("doc_id", "text").collect()
    )
    encoded = collect_by_id(piece_encoding(spark, sample_source))
    assert {key: row.token_ids for key, row in encoded.items()} == {
        key: library.encode(t) for key, t in texts.items()
    }
    assert all(row.round_trips for row in encoded.values())
