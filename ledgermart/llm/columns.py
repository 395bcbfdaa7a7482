"""Column expressions shared by the text processing jobs."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    equal_null,
    inline,
    length,
    lit,
    lower,
    octet_length,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITESPACE}]")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use ``lower``, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst may inline a column into the lambda of an array function, where it would be
    re-evaluated for every element. A lambda variable is never inlined.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct's fields into columns. The struct is evaluated once, regardless of later selects and filters."""
    return inline(array(struct_col))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``excluded_docs``, using a null-safe anti join."""
    excluded_ids = excluded_docs.select("doc_id").alias("unwanted")
    return docs.alias("docs").join(
        excluded_ids, equal_null("docs.doc_id", "unwanted.doc_id"), "left_anti"
    )
