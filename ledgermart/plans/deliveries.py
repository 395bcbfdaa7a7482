"""Full refresh of a table from delivered extracts. Any violation rejects the entire delivery."""

from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermart.operators.constraints import REASON, add_reject_reason
from ledgermart.sources.tables import Table, TableSpec

ACCOUNTS = TableSpec(
    "delivered_accounts",
    """account_id BIGINT NOT NULL, extract_date DATE NOT NULL, account_number VARCHAR(20),
    allowed_overdraft DECIMAL(10,3)""",
    key=("account_id",),
)
VIOLATIONS = TableSpec(
    "delivery_violations",
    "extract_date DATE, account_id BIGINT, row_count BIGINT, long_numbers BIGINT",
)
OFFERS = TableSpec(
    "delivery_offers",
    """extract_date DATE, row_count BIGINT, repeated_ids BIGINT, long_numbers BIGINT, accepted BOOLEAN,
    table_date DATE, table_rows BIGINT""",
)


@dataclass(frozen=True)
class CurrentDelivery:
    """The extract date and row count of the currently loaded delivery."""

    table_date: date | None
    table_rows: int


class AccountDeliveries:
    """An account table, the violations from rejected deliveries, and an audit log of all load attempts."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.accounts = Table(spark, parent, ACCOUNTS)
        self.violations = Table(spark, parent, VIOLATIONS)
        self.offers = Table(spark, parent, OFFERS)

    def holding(self) -> CurrentDelivery:
        return CurrentDelivery(
            *self.accounts.read().agg(F.max("extract_date"), count("*")).first()
        )

    def offer(self, extracts_df: DataFrame) -> None:
        """Overwrite the table with each valid delivery, oldest extract date first.

        A delivery is rejected if it has a duplicate account ID or an account number that is too long.
        The whole backlog is validated together, before any delivery is published.
        """
        account_counts_df = (
            add_reject_reason(extracts_df, ACCOUNTS)
            .groupBy("extract_date", "account_id")
            .agg(count("*").alias("row_count"), count(REASON).alias("long_numbers"))
        )
        is_duplicate = col("row_count") > 1
        has_violation = is_duplicate | (col("long_numbers") > 0)
        self.violations.append(account_counts_df.where(has_violation))
        validation_df = account_counts_df.groupBy("extract_date").agg(
            F.sum("row_count").alias("row_count"),
            count_if(is_duplicate).alias("repeated_ids"),
            F.sum("long_numbers").alias("long_numbers"),
            (~bool_or(has_violation)).alias("accepted"),
        )

        audit_log, current_delivery = [], self.holding()
        for result in sorted(validation_df.collect()):
            if result.accepted:
                self.accounts.replace(
                    extracts_df.where(col("extract_date") == result.extract_date)
                )
                current_delivery = self.holding()
            audit_log.append(result.asDict() | asdict(current_delivery))
        self.offers.append(
            self.spark.createDataFrame(
                pa.Table.from_pylist(audit_log, to_arrow_schema(OFFERS.schema))
            )
        )
