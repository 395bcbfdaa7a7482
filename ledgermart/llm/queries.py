"""Corpus jobs with default settings. Each takes a SparkSession and a directory of ``<table>.parquet`` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit, sha2

from ledgermart.llm import rules
from ledgermart.llm.decontamination import (
    summarize_contamination,
    find_benchmark_matches,
)
from ledgermart.llm.interpolation import score_documents
from ledgermart.llm.jaccard import similarity_classes
from ledgermart.llm.language import LanguageModel
from ledgermart.llm.lines import remove_common_lines
from ledgermart.llm.quality import classify_by_perplexity
from ledgermart.llm.tokenization import encode, load_transducer


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and non-toxic."""
    return (
        read_table(spark, source, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by CRC32 of ``doc_id``, so other tools can reproduce it. Null IDs match no fold."""
    return equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds, lit(fold)
    )


def perplexity_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    return classify_by_perplexity(
        read_table(spark, source, "documents"), trusted_documents(spark, source)
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's metrics, failed rules and results under the base and standard policies."""
    ledger_df = rules.build_ledger(read_table(spark, source, "documents"))
    results_df = rules.apply_policy(ledger_df).withColumn(
        "base_failed", ~rules.BASE_POLICY.keeps(col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(*leading_cols, *results_df.drop(*leading_cols).columns)


def trigram_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    scores_df = score_documents(
        read_table(spark, source, "documents"), held_out=in_fold(2, 7)
    )
    return scores_df.withColumnRenamed("unigram_score", "base_score")


def boilerplate_removal(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a SHA-256 of the cleaned text."""
    cleaned_df = remove_common_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("text", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of similar documents."""
    return similarity_classes(read_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = read_table(spark, source, "documents")
    return summarize_contamination(
        docs, find_benchmark_matches(docs, read_table(spark, source, "benchmark"))
    )


def piece_encoding(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs, and whether they round-trip to the original text."""
    return encode(read_table(spark, source, "documents"), load_transducer(model_file))


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's main language and language spans, training on two thirds of the corpus."""
    docs = read_table(spark, source, "documents")
    is_held_out = in_fold(1, 3)
    predictions_df = LanguageModel.train(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
