"""Encode documents as SentencePiece token IDs and decode them back to text.

The model file is read and compiled once on the driver, and the resulting
:class:`~ledgermart.llm.kernels.transducer.Transducer` is broadcast. Its size depends on the
vocabulary, not the corpus. Neither encoding nor decoding requires a shuffle.
"""

import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgermart.llm.kernels.arrays import to_list_array, lengths_to_offsets, row_sums
from ledgermart.llm.kernels.piece_model import PieceModel
from ledgermart.llm.kernels.transducer import Transducer
from ledgermart.llm.kernels.words import as_strings
from ledgermart.llm.runtime import map_batches

DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger batches contain more repeated words, and each distinct word is tokenized only once.
_BATCH_BYTES = 4 << 20
_ENCODED_SCHEMA = "doc_id BIGINT, token_ids ARRAY<INT>, n_tokens BIGINT, n_byte_tokens BIGINT, round_trips BOOLEAN"


def load_transducer(model_file: str | None = None) -> Transducer:
    """Load and compile a model file, defaulting to :data:`DEFAULT_MODEL` in ``TOKENIZER_DIR``."""
    return _compile(
        Path(
            model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


def encode(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """Encode each full ``text`` as ``token_ids``, returning one row per input row, including duplicates.

    ``n_byte_tokens`` counts the byte-fallback tokens among the ``n_tokens``. ``round_trips`` indicates
    whether decoding reproduces the original text, which fails only with a lossy normalizer. No
    BOS or EOS token is added, and their names are treated as plain text in the input.

    Null or empty text produces no tokens. ``doc_id`` is passed through, even if null. Other columns
    are ignored, and empty input returns no rows.
    """
    broadcast_transducer = docs.sparkSession.sparkContext.broadcast(transducer)
    return map_batches(
        docs.select("doc_id", "text"),
        partial(_encode, broadcast_transducer),
        _ENCODED_SCHEMA,
        _BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, transducer: Transducer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Control tokens produce no text. Null or out-of-vocabulary IDs decode as the unknown piece,
    and invalid byte sequences as U+FFFD. A null array produces null text.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(transducer.model)
    tokens_df = encoded_df.select("doc_id", "token_ids")
    return map_batches(
        tokens_df,
        partial(_decode, broadcast_model),
        "doc_id BIGINT, text STRING",
        sized_by="token_ids",
    )


@lru_cache(maxsize=2)
def _compile(content: bytes) -> Transducer:
    return Transducer(PieceModel.parse(content))


def _encode(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    transducer: Transducer = shared.value
    texts = as_strings(batch["text"])
    ids, offsets = transducer.encode(texts)
    return {
        "doc_id": batch["doc_id"],
        "token_ids": to_list_array(ids, offsets),
        "n_tokens": np.diff(offsets),
        "n_byte_tokens": row_sums(
            np.isin(ids, transducer.model.byte_ids, kind="table"), offsets, np.int32
        ),
        "round_trips": [
            text == decoded
            for text, decoded in zip(texts, transducer.model.decode(ids, offsets))
        ],
    }


def _decode(shared: Broadcast, batch: pa.RecordBatch) -> dict:
    token_ids = batch["token_ids"]
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    texts = shared.value.decode(token_ids.flatten().fill_null(-1).to_numpy(), offsets)
    return {
        "doc_id": batch["doc_id"],
        "text": pa.array(
            texts, mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        ),
    }
