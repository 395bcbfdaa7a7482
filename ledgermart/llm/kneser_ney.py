"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), one per language.

Estimation is a chain of aggregations and joins. The model is stored as one log10 weight per hashed
n-gram, chosen so that a text's log probability is the sum of the weights of all its n-grams:
an n-gram's weight is its gain over the back-off estimate, plus its back-off weight as the next
token's context. Lookups are therefore independent, and scoring is a single join with the model,
partitioned by n-gram.

Two fixed-size broadcast tables reduce the size and skew of that join without affecting scores. The
most frequent n-grams, which would be hot keys, are resolved map-side. A Bloom filter drops most
n-grams that are not in the model. N-grams that are rare in training but common in the corpus are
left to Spark's adaptive skew join handling, which splits oversized partitions.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    least,
    lit,
    log10,
    struct,
    try_divide,
    when,
)

from ledgermart.llm.columns import coalesce_empty
from ledgermart.llm.kernels.arrays import (
    get_bytes_and_offsets,
    hash_spans,
    offsets_to_row_ids,
)
from ledgermart.llm.kernels.words import split_at_whitespace
from ledgermart.llm.runtime import Workspace, materialize_result, map_batches
from ledgermart.operators.joins import lookup, union_all

# Fallback discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# The hot-key table and Bloom filter take 16 MB in total, regardless of model size.
HOT_SLOTS = 1 << 19
FILTER_WORDS = 1 << 20
# Offsets of the six-bit hash fields that select an n-gram's bits within a Bloom filter word.
_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KneserNey:
    """Per-language n-gram models. ``grams`` holds each ``gram`` hash, its ``weight`` and its training frequency
    (``uses``). ``languages`` holds each ``lang`` and its out-of-vocabulary log10 probability (``unknown``).
    """

    order: int
    grams: DataFrame
    languages: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 3) -> "KneserNey":
        """Train one model per ``lang`` on the ``text`` column. Nulls in either are treated as empty strings.

        Texts are split on ASCII whitespace with A-Z lowercased, and one end token is appended.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        with Workspace(docs.sparkSession) as workspace:
            counts = _adjusted_counts(docs, order, workspace)
            discounts = workspace.freeze(
                counts.groupBy("lang", "n").agg(_discounts().alias("discounts"))
            )
            discounted = lookup(counts, discounts, ["lang", "n"]).withColumn(
                "discount", element_at("discounts", least("count", lit(3)).cast("int"))
            )
            contexts = workspace.freeze(
                discounted.groupBy("lang", "n", "context").agg(
                    F.sum("count").alias("total"),
                    (F.sum("discount") / F.sum("count")).alias("backoff"),
                    count("*").alias("followers"),
                    F.sum("uses").alias("uses"),
                )
            )

            weights, probabilities = [
                contexts.filter("n > 1").select("context", log10("backoff"), "uses")
            ], None
            for n in range(1, order + 1):
                probabilities = workspace.freeze(
                    _probabilities(discounted, contexts, n, probabilities)
                )
                weights.append(probabilities.select("gram", "gain", "uses"))
            by_gram = union_all(
                df.toDF("gram", "weight", "uses") for df in weights
            ).groupBy("gram")
            oov_log_prob = log10(col("backoff") / (col("followers") + 1))
            return cls(
                order,
                materialize_result(
                    by_gram.agg(
                        F.sum("weight").alias("weight"), F.max("uses").alias("uses")
                    )
                ),
                materialize_result(
                    contexts.filter("n = 1").select(
                        "lang", oov_log_prob.alias("unknown")
                    )
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens`` and ``log10_probability`` per ``doc_id`` and ``lang``.

        Rows with the same key are summed and counted in ``n_texts``. The probability is null for a
        language without a model. A null ``lang`` is returned as an empty string.
        """
        shortcuts = docs.sparkSession.sparkContext.broadcast(_Shortcuts.of(self.grams))
        lookups = map_batches(
            docs.select("doc_id", coalesce_empty("lang").alias("lang"), "text"),
            partial(_build_lookup_rows, self.order, shortcuts),
            "doc_id BIGINT, lang STRING, gram BIGINT, n_tokens BIGINT, hot_weight DOUBLE",
        )
        doc_totals = (
            lookups.join(
                self.grams.select("gram", "weight").hint("shuffle_hash"), "gram", "left"
            )
            .groupBy("doc_id", "lang")
            .agg(
                count("n_tokens").alias("n_texts"),
                F.sum("n_tokens").alias("n_tokens"),
                F.sum(coalesce("hot_weight", "weight")).alias("weight"),
            )
        )
        log_prob = col("weight") + col("n_tokens") * col("unknown")
        scored = lookup(doc_totals, self.languages, "lang", profile=docs)
        return scored.select(
            "doc_id", "lang", "n_texts", "n_tokens", log_prob.alias("log10_probability")
        )


def _extract_ngrams(batch: pa.RecordBatch, order: int):
    tokens = split_at_whitespace(batch["text"]).with_end_token()
    lang_bytes, offsets = get_bytes_and_offsets(batch["lang"])
    return tokens, tokens.ngrams(
        order, seeds=hash_spans(lang_bytes, offsets[:-1], offsets[1:])
    )


def _count_ngrams(order: int, batch: pa.RecordBatch) -> dict:
    """Count each distinct n-gram in a batch, recording its context and suffix (all but the first token)."""
    tokens, ngrams = _extract_ngrams(batch, order)
    token_rows, parts, suffixes = (
        offsets_to_row_ids(tokens.offsets),
        [],
        np.zeros_like(tokens.hashes),
    )
    for n, (contexts, grams) in enumerate(ngrams, start=1):
        _, first_indices, counts = np.unique(
            grams, return_index=True, return_counts=True
        )
        hashes = (
            values[first_indices].view(np.int64)
            for values in (grams, contexts, suffixes)
        )
        parts.append(
            (token_rows[first_indices], np.full(len(first_indices), n), *hashes, counts)
        )
        suffixes = grams
    row_ids, *columns = map(np.concatenate, zip(*parts))
    return {
        "lang": batch["lang"].take(row_ids),
        **dict(zip(("n", "gram", "context", "suffix", "uses"), columns)),
    }


def _adjusted_counts(docs: DataFrame, order: int, workspace: Workspace) -> DataFrame:
    """Compute each n-gram's ``count``: raw frequency at the highest order, distinct predecessors at lower orders."""
    schema = (
        "lang STRING, n INT, gram BIGINT, context BIGINT, suffix BIGINT, uses BIGINT"
    )
    counts = map_batches(
        docs.select(coalesce_empty("lang").alias("lang"), "text"),
        partial(_count_ngrams, order),
        schema,
    )
    grams = workspace.freeze(
        counts.groupBy("lang", "n", "gram", "context", "suffix").agg(
            F.sum("uses").alias("uses")
        )
    )
    continuation_counts = (
        grams.filter("n > 1").groupBy(col("suffix").alias("gram")).count()
    )
    lower_orders = workspace.freeze(
        grams.filter(col("n") < order).join(continuation_counts, "gram")
    )
    return (
        grams.filter(col("n") == order)
        .withColumn("count", col("uses"))
        .unionByName(lower_orders)
    )


def _discounts() -> Column:
    """Estimate the three discounts of one order from its count-of-counts for counts 1 to 4."""
    count_freqs = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    scale = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    estimates = [
        k - (k + 1) * scale * try_divide(count_freqs[k + 1], count_freqs[k])
        for k in (1, 2, 3)
    ]
    d1_valid, d2_valid, d3_valid = (
        (value > 0) & (value < k) for k, value in enumerate(estimates, start=1)
    )
    return when(d1_valid & d2_valid & d3_valid, array(*estimates)).otherwise(
        lit(list(DEFAULT_DISCOUNTS))
    )


def _probabilities(
    discounted: DataFrame, contexts: DataFrame, n: int, lower_order: DataFrame | None
) -> DataFrame:
    """Compute each n-gram's interpolated ``probability`` and its log10 ``gain`` over the back-off estimate."""
    is_order_n = col("n") == n
    grams = lookup(
        discounted.filter(is_order_n),
        contexts.filter(is_order_n).drop("lang", "n", "uses"),
        "context",
    )
    if lower_order is None:
        grams = grams.withColumn("lower", 1 / (col("followers") + 1))
    else:
        suffixes = lower_order.select(
            col("gram").alias("suffix"), col("probability").alias("lower")
        )
        grams = lookup(grams, suffixes, "suffix", profile=discounted.filter(is_order_n))
    backoff_prob = col("backoff") * col("lower")
    probability = (col("count") - col("discount")) / col("total") + backoff_prob
    gain = log10(probability / backoff_prob)
    return grams.select(
        "gram", probability.alias("probability"), gain.alias("gain"), "uses"
    )


@dataclass(frozen=True)
class _Shortcuts:
    """Map-side lookups: the most frequent n-gram per hash slot with its weight, and a Bloom filter of all n-grams."""

    hot_grams: np.ndarray
    hot_weights: np.ndarray
    bloom: np.ndarray

    @classmethod
    def of(cls, grams: DataFrame) -> "_Shortcuts":
        def group_by_slot(df: DataFrame, n_slots: int):
            return df.groupBy(col("gram").bitwiseAND(n_slots - 1).alias("slot"))

        def to_dense_array(entries: pa.Table, column: str, n_slots: int) -> np.ndarray:
            values = entries[column].to_numpy()
            dense = np.zeros(n_slots, values.dtype)
            dense[entries["slot"].to_numpy()] = values
            return dense

        top_gram = F.max(struct("uses", "gram", "weight")).alias("hot")
        hot = (
            group_by_slot(grams.filter("uses > 1"), HOT_SLOTS)
            .agg(top_gram)
            .select("slot", "hot.*")
            .toArrow()
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        bloom_words = (
            group_by_slot(grams, FILTER_WORDS)
            .agg(bit_or(expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        hot_grams, hot_weights = (
            to_dense_array(hot, column, HOT_SLOTS) for column in ("gram", "weight")
        )
        return cls(
            hot_grams, hot_weights, to_dense_array(bloom_words, "bits", FILTER_WORDS)
        )

    def resolve(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hot n-gram weights (0 for others) and the indices of other n-grams that pass the Bloom filter."""
        slots = grams & (len(self.hot_grams) - 1)
        is_hot = self.hot_grams[slots] == grams
        bloom_words = self.bloom[grams & (len(self.bloom) - 1)]
        bloom_hits = 1
        for shift in _FILTER_SHIFTS:
            bloom_hits = bloom_hits & (bloom_words >> ((grams >> shift) & 63))
        return np.where(is_hot, self.hot_weights[slots], 0), np.flatnonzero(
            bloom_hits.astype(bool) & ~is_hot
        )


def _build_lookup_rows(order: int, shortcuts: Broadcast, batch: pa.RecordBatch) -> dict:
    """Build one summary row per text (token count and hot weight), then one row per n-gram that needs the join.

    Summary rows use ``doc_id`` as the join key only to distribute them evenly across partitions.
    """
    tokens, ngrams = _extract_ngrams(batch, order)
    text_rows = np.arange(len(batch))
    token_rows = offsets_to_row_ids(tokens.offsets)
    lookups = []
    for n, (contexts, grams) in enumerate(ngrams, start=1):
        lookups.append((token_rows, grams))
        if n > 1:
            lookups.append((text_rows, contexts[tokens.offsets[:-1]]))

    hot_weight = np.zeros(len(batch))
    rows = [text_rows]
    join_keys = [batch["doc_id"].fill_null(0).to_numpy()]
    for row_ids, grams in lookups:
        weights, unresolved = shortcuts.value.resolve(grams.view(np.int64))
        hot_weight += np.bincount(row_ids, weights, len(batch))
        rows.append(row_ids[unresolved])
        join_keys.append(grams.view(np.int64)[unresolved])
    rows = np.concatenate(rows)
    summary_indices = pa.array(rows, mask=np.arange(len(rows)) >= len(batch))
    return {
        "doc_id": batch["doc_id"].take(rows),
        "lang": batch["lang"].take(rows),
        "gram": np.concatenate(join_keys),
        "n_tokens": pa.array(tokens.counts).take(summary_indices),
        "hot_weight": pa.array(hot_weight).take(summary_indices),
    }
