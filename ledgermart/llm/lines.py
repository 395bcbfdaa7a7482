"""Boilerplate removal: drop lines that appear in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    crc32,
    equal_null,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from ledgermart.llm.columns import (
    WHITESPACE,
    ascii_lower,
    expand_struct,
    let,
    coalesce_empty,
)
from ledgermart.llm.runtime import Workspace, materialize_result
from ledgermart.operators.joins import lookup

# Two independent hashes, 96 bits in total, make collisions unlikely even in a web-scale corpus.
_LINE_KEY = ["line_hash", "line_checksum"]


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop every line that appears in at least ``min_documents`` distinct documents.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. Lines
    shorter than ``min_chars`` after this normalization are never dropped. Retained lines keep their
    original order and content. Only hashes and positions are aggregated, so the text is shuffled
    just once, to join it with the positions to drop.

    Returns one row per input row: ``document``, a struct of the whole input row (to avoid column name
    collisions), the cleaned ``text``, the original ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty. Rows
    that share a ``doc_id``, including null, count as one document. Empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        lines_df = workspace.freeze(_hashed_lines(docs, min_chars))
        doc_counts_df = (
            lines_df.select(*_LINE_KEY, "doc_id").distinct().groupBy(_LINE_KEY).count()
        )
        common_keys_df = workspace.freeze(
            doc_counts_df.filter(col("count") >= min_documents).select(_LINE_KEY)
        )
        boilerplate_df = lookup(lines_df, common_keys_df, _LINE_KEY, "left_semi")
        drop_positions_df = materialize_result(
            boilerplate_df.groupBy("doc_id", "text_hash").agg(
                collect_set("position").alias("dropped")
            )
        )

    join_condition = equal_null("document.doc_id", "doc_id") & (
        xxhash64("document.text") == col("text_hash")
    )
    # Avoid a broadcast: the position lists grow with the corpus and compress so well that file size understates memory use.
    joined_df = docs.select(struct("*").alias("document")).join(
        drop_positions_df.hint("shuffle_hash"), join_condition, "left"
    )
    return joined_df.select(
        "document", expand_struct(let(_split_lines("document.text"), _reassemble_text))
    )


def _split_lines(text_col: str) -> Column:
    return split(coalesce_empty(text_col), "\n")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts_df = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    lines_df = texts_df.select(
        "doc_id",
        "text_hash",
        posexplode(_split_lines("text")).alias("position", "line"),
    )
    stripped = btrim("line", lit(WHITESPACE))
    hashes = let(
        ascii_lower(stripped),
        lambda key: struct(xxhash64(key), crc32(key.cast("binary"))),
    )
    return lines_df.filter(length(stripped) >= min_chars).select(
        "doc_id", "text_hash", "position", expand_struct(hashes).alias(*_LINE_KEY)
    )


def _reassemble_text(lines: Column) -> Column:
    drop_positions = coalesce("dropped", array())
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
    return struct(
        array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        ).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(drop_positions).cast("long").alias("n_dropped"),
    )
