"""Convert raw documents to token ids: filter, strip boilerplate, deduplicate, decontaminate and encode.

Every stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. Rows with
the same ``doc_id`` are kept or dropped together, and empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgermart.llm.columns import has_word, exclude_documents
from ledgermart.llm.decontamination import find_benchmark_matches
from ledgermart.llm.jaccard import duplicate_classes
from ledgermart.llm.lines import remove_common_lines
from ledgermart.llm.quality import classify_by_perplexity
from ledgermart.llm.queries import read_table, trusted_documents
from ledgermart.llm.runtime import Workspace, materialize_result
from ledgermart.llm.tokenization import encode, load_transducer
from ledgermart.session import start_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or a higher perplexity than trusted text in their language."""
    classified_docs = classify_by_perplexity(docs, trusted_documents(spark, sf_dir))
    return exclude_documents(
        docs, materialize_result(classified_docs.filter("NOT kept").select("doc_id"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, update ``n_chars``, and drop documents with no words left."""
    cleaned = remove_common_lines(docs).filter(has_word(col("text")))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned.select(
        *(
            updated_cols.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates. Rows with a null id are kept."""
    return exclude_documents(
        docs,
        materialize_result(
            duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id")
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them with a round-trip decode."""
    return encode(docs, load_transducer())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each reads the previous stage's output from Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.freeze(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.release()
        previous_workspace = workspace
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
