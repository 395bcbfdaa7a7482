"""Small synthetic test corpora and helpers for comparing results."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame, plan_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İstanbul STRASSE Straße ǅ",
    "a\x00b \U0001f600 c d \x1c\x85",
    "same same same same same same same",
    "x" * 5_000,
    "\n\nline\r\nline\n",
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_words(
    rng: random.Random,
    num_words: int,
    vocab_size: int = 2_000,
    letters: str = "aeinrst",
) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution, as in natural language."""

    def encode_rank(rank: int) -> str:
        return (
            encode_rank(rank // len(letters)) if rank >= len(letters) else ""
        ) + letters[rank % len(letters)]

    return [
        encode_rank(len(letters) + int(vocab_size ** rng.random()))
        for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    return frame(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_sql(source: str, sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("EvalPython|InPandas|InArrow", plan_of(df))
