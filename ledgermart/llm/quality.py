"""Quality classification by perplexity under a per-language model of trusted text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    row_number,
    xxhash64,
)

from ledgermart.llm.columns import coalesce_empty
from ledgermart.llm.kneser_ney import KneserNey
from ledgermart.llm.runtime import Workspace, materialize_result
from ledgermart.operators.joins import lookup

# Quantiles are computed from a histogram of all documents, with this many bins per unit of log10 perplexity.
LEVELS_PER_DECADE = 1000


def classify_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.995,
    training_documents: int = 500,
    order: int = 3,
) -> DataFrame:
    """Mark documents as kept if their perplexity is at most the ``quantile`` of trusted text in their language.

    ``trusted`` lists the ``doc_id`` of documents known to be good. Per language, up to
    ``training_documents`` of them, sampled by hash from one half, train a :class:`KneserNey` model.
    The held-out trusted documents set the threshold, so it is independent of the amount of
    low-quality text in the corpus, and almost nothing is rejected from a clean corpus.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, its ``percentile`` among all documents
    of the language, the language's ``threshold`` and the ``kept`` flag. Ties get the same result.

    Null texts and texts without words are rejected. If a language has no trusted text for training or
    for setting a threshold, its documents are kept, with nulls for the unavailable metrics. A null
    ``lang`` is treated as ``""``. Rows that share ``doc_id`` (including null) and ``lang`` are scored
    together as one row. Other input columns are ignored, and empty input returns no rows.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    docs = docs.select("doc_id", coalesce_empty("lang").alias("lang"), "text")
    with Workspace(docs.sparkSession) as workspace:
        trusted_keys_df = workspace.freeze(
            docs.drop("text")
            .distinct()
            .join(trusted.select("doc_id"), "doc_id", "left_semi")
        )
        training_df = workspace.freeze(
            _sample_training_documents(trusted_keys_df, training_documents)
        )
        model = KneserNey.train(
            lookup(docs, training_df, training_df.columns, "left_semi"), order
        )
        log_perplexity = -col("log10_probability") / col("n_tokens")
        scores_df = workspace.freeze(
            model.score(docs).withColumns(
                {
                    "perplexity": F.pow(10.0, log_perplexity),
                    "level": ceil(F.round(log_perplexity * LEVELS_PER_DECADE, 6)),
                }
            )
        )

        held_out_df = trusted_keys_df.join(
            training_df, training_df.columns, "left_anti"
        )
        upper_tail_df = _percentiles(
            scores_df.join(held_out_df, held_out_df.columns)
        ).filter(col("percentile") >= quantile)
        thresholds_df = workspace.freeze(
            upper_tail_df.groupBy("lang").agg(F.min("level").alias("limit"))
        )
        ranked_df = lookup(
            scores_df, workspace.freeze(_percentiles(scores_df)), ["lang", "level"]
        )
        is_within_threshold = coalesce(col("level") <= col("limit"), lit(True))
        return materialize_result(
            lookup(ranked_df, thresholds_df, "lang", profile=scores_df).select(
                "doc_id",
                "lang",
                "n_tokens",
                "perplexity",
                "percentile",
                F.pow(10.0, col("limit") / LEVELS_PER_DECADE).alias("threshold"),
                (is_within_threshold & (col("n_tokens") > col("n_texts"))).alias(
                    "kept"
                ),
            )
        )


def _sample_training_documents(
    trusted_keys_df: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` documents per language by lowest hash, from the lower half of the hash range.

    A count-based prefilter first leaves a few times that many candidates, so no task ranks a whole language.
    """
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    with_counts_df = lookup(
        trusted_keys_df, trusted_keys_df.groupBy("lang").count(), "lang"
    )
    candidates_df = with_counts_df.filter(
        hash_fraction < least(lit(0.5), (2 * sample_size + 100) / col("count"))
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction, "doc_id")
    )
    return (
        candidates_df.withColumn("place", rank)
        .filter(col("place") <= sample_size)
        .select(trusted_keys_df.columns)
    )


def _percentiles(scores_df: DataFrame) -> DataFrame:
    """Return the fraction of documents at or below each histogram bin (``level``), per language."""
    lang_window = Window.partitionBy("lang")
    percentile = F.sum("count").over(lang_window.orderBy("level")) / F.sum(
        "count"
    ).over(lang_window)
    histogram_df = scores_df.filter(isnotnull("level")).groupBy("lang", "level").count()
    return histogram_df.select("lang", "level", percentile.alias("percentile"))
