"""Surrogate key lookup for postings, with support for late-arriving account dimension rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermart.operators.joins import lookup
from ledgermart.plans.dimensions import ACCOUNT_VERSIONS
from ledgermart.sources.bank import LEDGER
from ledgermart.sources.tables import Table, TableSpec

KEYED_POSTINGS = TableSpec(
    "keyed_postings",
    f"account_key BIGINT, {LEDGER.columns}, retried BOOLEAN NOT NULL",
    split_by="if(account_key IS NULL, 'quarantine', 'target') AS place",
)


def _is_quarantine(part: str) -> bool:
    return part == "quarantine"


class KeyedPostings:
    """Postings with their account's current surrogate key, and a quarantine for unmatched postings.

    Target and quarantine are two partitions of one table. A retry moves rows between them
    atomically, so a failure can neither lose nor duplicate a posting.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._table = Table(spark, parent, KEYED_POSTINGS)

    def target(self) -> DataFrame:
        return self._table.read_parts(lambda part: not _is_quarantine(part))

    def quarantine(self) -> DataFrame:
        return self._table.read_parts(_is_quarantine)

    def load(self, postings: DataFrame, dimension: DataFrame, batch: int) -> None:
        """Append a numbered batch of postings. Replaying a batch is a no-op."""
        self._table.append(_with_account_key(postings, dimension, retried=False), batch)

    def retry(self, dimension: DataFrame) -> None:
        """Move quarantined postings whose account now exists to the target, without reading the target."""
        quarantined_postings = self.quarantine().drop("account_key")
        self._table.replace_parts(
            _with_account_key(quarantined_postings, dimension, retried=True),
            _is_quarantine,
        )


def _with_account_key(
    postings: DataFrame, dimension: DataFrame, retried: bool
) -> DataFrame:
    keyed_postings = lookup(
        postings, ACCOUNT_VERSIONS.current_keys(dimension), "account_id"
    )
    return keyed_postings.withColumn("retried", lit(retried))
