"""Score a corpus with an n-gram model trained on that corpus and smoothed by deleted interpolation.

The model follows Jelinek and Mercer (1980). Starting from a uniform distribution, each order
interpolates its maximum-likelihood estimate with the next lower order::

    P[n](word | context) = weight * count(context word) / count(context) + (1 - weight) * P[n - 1]

Contexts of similar frequency share a weight. The weights are fitted by expectation-maximisation (EM) on
leave-one-out counts: each training document is predicted from the counts of all the others.

Counts are not pruned, and the model is never collected on one machine. The corpus is split into blocks.
Each block sends its distinct n-grams and their counts to the shards that own them, and receives the
corpus totals in the same order. This pre-aggregation avoids skew: even a very frequent word is one entry
per block. Only a fixed-resolution histogram is collected to the driver, to fit the weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from ledgermart.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    group_hashes,
    lengths_to_offsets,
    offsets_to_row_ids,
    scatter_run_values,
    row_sums,
    run_offsets,
)
from ledgermart.llm.kernels.words import Words, split_at_whitespace
from ledgermart.llm.runtime import Workspace, materialize_result, map_batches
from ledgermart.operators.joins import get_shuffle_partitions, union_all

BLOCK_BYTES = 4 << 20
TOKENS_PER_SHARD = 1 << 20

# Bits per field. A histogram cell packs two fields per order: a bucket and a quantized estimate.
_FIELD_BITS = 6
_FIELD_MAX = (1 << _FIELD_BITS) - 1
MAX_ORDER = 63 // (2 * _FIELD_BITS)

# Most n-grams are rare, so counts are shuffled as single bytes. Counts that saturate a byte go in an overflow list.
_COUNTS_SCHEMA = "small BINARY, large ARRAY<BIGINT>"
_LARGE_COUNT_THRESHOLD = 255

_SCORES_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,"
    " unigram_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class _TrainingTotals:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """Uniform probability over the vocabulary plus one entry for all out-of-vocabulary tokens."""
        return 1 / (self.vocabulary + 1)


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended.
    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, the number of in-vocabulary
    tokens (``n_known``), ``train_tokens``, and the text's log10 probability under an add-one unigram
    model (``unigram_score``) and under the interpolated model (``score``).

    A null or empty text has only the end token. Duplicate rows are each counted and scored.
    Without training data every score is 0. Other input columns are ignored, and empty input
    returns no rows. ``block_bytes`` controls memory use per task and does not affect the result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    flagged_docs = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        packed = map_batches(
            flagged_docs,
            _pack_block,
            "content BINARY, size BIGINT, documents BIGINT, tokens BIGINT",
            block_bytes,
        )
        blocks = workspace.freeze(
            packed.withColumn("block", monotonically_increasing_id())
        )
        total_tokens, train_docs, train_tokens = (
            n or 0 for n in blocks.groupBy().sum("size", "documents", "tokens").first()
        )
        blocks = blocks.select("block", "content")

        shards = max(
            get_shuffle_partitions(docs), math.ceil(total_tokens / TOKENS_PER_SHARD)
        )
        responses = [
            workspace.freeze(_corpus_counts(blocks, n, shards))
            for n in range(1, order + 1)
        ]
        totals = _TrainingTotals(
            train_docs,
            train_tokens,
            responses[0].agg(F.sum("distinct")).first()[0] or 0,
        )
        cogrouped = blocks.groupBy("block").cogroup(
            union_all(responses).drop("distinct").groupBy("block")
        )

        cells = cogrouped.applyInArrow(
            _wrap_block_function(_held_out_histogram, totals),
            "cell BIGINT, tokens BIGINT",
        )
        histogram = (
            workspace.freeze(cells.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
            .toArrow()
            .sort_by("cell")
        )
        weights = _fit_weights(
            histogram["cell"].to_numpy(),
            histogram["tokens"].to_numpy(),
            order,
            totals.uniform,
        )
        return materialize_result(
            cogrouped.applyInArrow(
                _wrap_block_function(partial(_score_block, weights), totals),
                _SCORES_SCHEMA,
            )
        )


def _pack_block(batch: pa.RecordBatch) -> dict:
    """Serialize a batch into one compressed row with its total token, training document and training token counts."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(batch)
    token_counts = split_at_whitespace(batch["text"]).counts + 1
    is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
    stats = {
        "size": [token_counts.sum()],
        "documents": [is_train.sum()],
        "tokens": [token_counts[is_train].sum()],
    }
    return {"content": [sink.getvalue().to_pybytes()], **stats}


@dataclass(frozen=True)
class _Block:
    rows: pa.RecordBatch
    tokens: Words
    trains: np.ndarray

    @classmethod
    def unpack(cls, content: pa.Scalar) -> "_Block":
        rows = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
        tokens = split_at_whitespace(rows["text"]).with_end_token()
        return cls(
            rows,
            tokens,
            np.repeat(~rows["held_out"].to_numpy(zero_copy_only=False), tokens.counts),
        )

    def keys(self, order: int) -> Iterator[np.ndarray]:
        """Yield the 63-bit hash of each token's n-gram, for n = 1 to ``order``."""
        seeds = np.ones(len(self.rows), np.uint64)
        return (
            hashes >> np.uint64(1) for _, hashes in self.tokens.ngrams(order, seeds)
        )


def _corpus_counts(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Return the corpus-wide training counts of each block's distinct n-grams, per shard and in ascending key order."""
    base_schema = f"block BIGINT, shard BIGINT, {_COUNTS_SCHEMA}"
    requests = map_batches(
        blocks,
        partial(_build_count_requests, n, shards),
        f"{base_schema}, keys BINARY",
        size=1,
        sized_by="content",
    )
    return (
        requests.groupBy("shard")
        .applyInArrow(_answer_count_requests, f"{base_schema}, distinct BIGINT")
        .withColumn("n", lit(n))
    )


def _run_totals(counts: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(counts).take(runs))


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "small": to_binary_array(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ).cast(pa.binary()),
        "large": to_list_array(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    small_counts, offsets = get_bytes_and_offsets(table["small"].combine_chunks())
    counts = small_counts.astype(np.int64)
    counts[small_counts == _LARGE_COUNT_THRESHOLD] = (
        table["large"].combine_chunks().flatten().to_numpy()
    )
    return counts, offsets


def _build_count_requests(n: int, shards: int, packed: pa.RecordBatch) -> dict:
    block = _Block.unpack(packed["content"][0])
    (keys,) = islice(block.keys(n), n - 1, None)
    flagged_keys = np.sort((keys << np.uint64(1)) | block.trains)
    keys = (flagged_keys >> np.uint64(1)).view(np.int64)
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    counts = _run_totals((flagged_keys & np.uint64(1)).view(np.int64), runs)
    shard_ids = keys // ((2**63 - 1) // shards)
    shard_offsets = run_offsets(shard_ids)
    return {
        "block": pa.repeat(packed["block"][0], len(shard_offsets) - 1),
        "shard": shard_ids[shard_offsets[:-1]],
        "keys": to_binary_array(keys, shard_offsets * keys.itemsize),
        **_pack_counts(counts, shard_offsets),
    }


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    """Return corpus totals for every request to one shard. The first row also has the shard's distinct training n-gram count."""
    counts, offsets = _unpack_counts(requests)
    sort_order, runs = group_hashes(
        get_bytes_and_offsets(requests["keys"].combine_chunks())[0].view(np.uint64)
    )
    totals = _run_totals(counts.take(sort_order), runs)
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    packed_totals = _pack_counts(scatter_run_values(totals, sort_order, runs), offsets)
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            **packed_totals,
            "distinct": n_distinct,
        }
    )


def _wrap_block_function(func, totals: _TrainingTotals):
    """Wrap ``func`` as a cogroup UDF, passing it a block and, for each order, per-token corpus counts and n-gram groups."""

    def process_block(packed: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block.unpack(packed["content"][0])
        ngram_orders = responses["n"].to_numpy()

        def iter_ngram_counts() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for n, keys in enumerate(block.keys(ngram_orders.max()), start=1):
                counts, _ = _unpack_counts(
                    responses.filter(ngram_orders == n).sort_by("shard")
                )
                sort_order, runs = group_hashes(keys)
                yield scatter_run_values(counts, sort_order, runs), sort_order, runs

        return pa.table(func(block, iter_ngram_counts(), totals))

    return process_block


def _bucket(context_counts: np.ndarray) -> np.ndarray:
    """Return the frequency bucket of each context: 0 if unseen, otherwise ``floor(log2(count)) + 1``."""
    return np.frexp(context_counts)[1]


def _held_out_histogram(block: _Block, counted, totals: _TrainingTotals) -> dict:
    """Build a histogram of training tokens by bucket and estimate, leaving each token's own document out of the counts.

    Each estimate is quantized to a power of two and encoded as 1 minus its exponent. Zero is encoded as 0.
    """
    doc_indices = offsets_to_row_ids(block.tokens.offsets).astype(np.int32)
    context_counts = totals.tokens - np.repeat(block.tokens.counts, block.tokens.counts)
    cells = np.zeros(np.count_nonzero(block.trains), np.int64)
    for counts, sort_order, runs in counted:
        # Within an n-gram's run the tokens are in text order, so tokens from the same document are contiguous.
        doc_runs = run_offsets(doc_indices.take(sort_order), breaks=runs)
        counts = counts - scatter_run_values(np.diff(doc_runs), sort_order, doc_runs)
        train_counts = counts[block.trains]
        train_context_counts = context_counts[block.trains]
        quantized = np.where(
            train_counts > 0,
            np.frexp(math.sqrt(2) * train_context_counts / np.maximum(train_counts, 1))[
                1
            ],
            0,
        )
        cells = (
            (cells << 2 * _FIELD_BITS)
            | (_bucket(train_context_counts) << _FIELD_BITS)
            | quantized
        )
        context_counts = block.tokens.previous(counts, totals.documents - 1)
    return dict(zip(("cell", "tokens"), np.unique(cells, return_counts=True)))


def _fit_weights(
    cells: np.ndarray, tokens: np.ndarray, order: int, uniform: float
) -> np.ndarray:
    """Fit the interpolation weight of the maximum-likelihood estimate for each order and bucket using EM.

    Each mixture component gets a pseudocount of 0.5, so that sparse data cannot push a weight to
    0 or 1. An unseen context has no estimate and gets weight 0.
    """
    fields = [cells >> 2 * _FIELD_BITS * slot for slot in reversed(range(order))]
    buckets = [(field >> _FIELD_BITS) & _FIELD_MAX for field in fields]
    estimates = [
        np.where(field & _FIELD_MAX, 2.0 ** (1 - (field & _FIELD_MAX)), 0)
        for field in fields
    ]
    is_seen = np.arange(_FIELD_MAX + 1) > 0
    weights = np.tile(0.5 * is_seen, (order, 1))
    for _ in range(200):
        probability, posteriors = uniform, []
        for n in range(order):
            weight = weights[n][buckets[n]]
            probability = weight * estimates[n] + (1 - weight) * probability
            posteriors.append(weight * estimates[n] / probability)
        prev_weights, remaining = weights.copy(), tokens
        for n in reversed(range(order)):
            expected_counts, total_counts = (
                np.bincount(buckets[n], x, len(is_seen))
                for x in (remaining * posteriors[n], remaining)
            )
            weights[n] = is_seen * (expected_counts + 0.5) / (total_counts + 1)
            remaining = remaining * (1 - posteriors[n])
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    return weights


def _score_block(
    weights: np.ndarray, block: _Block, counted, totals: _TrainingTotals
) -> dict:
    offsets = block.tokens.offsets
    probability = totals.uniform
    context_counts = np.int64(totals.tokens)
    for n, (counts, _, _) in enumerate(counted):
        if n == 0:
            n_known = row_sums(counts > 0, offsets, np.int64)
            unigram_score = row_sums(
                np.log10((counts + 1) / (totals.tokens + totals.vocabulary + 1)),
                offsets,
            )
        weight = weights[n][_bucket(context_counts)]
        probability = (
            weight * counts / np.maximum(context_counts, 1) + (1 - weight) * probability
        )
        context_counts = block.tokens.previous(counts, totals.documents)
    return {
        "doc_id": block.rows["doc_id"].cast(pa.int64()),
        "held_out": block.rows["held_out"],
        "n_tokens": block.tokens.counts,
        "n_known": n_known,
        "train_tokens": np.full(len(block.rows), totals.tokens, np.int64),
        "unigram_score": unigram_score,
        "score": row_sums(np.log10(probability), offsets),
    }
