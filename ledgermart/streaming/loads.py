"""Streaming jobs that incrementally update warehouse tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, isnull, lit, when

from ledgermart.functions.dates import CALENDAR, to_date, period_end
from ledgermart.functions.money import count_and_total
from ledgermart.operators.constraints import REASON, accepted, rejected
from ledgermart.operators.joins import lookup
from ledgermart.operators.upserts import UpsertTable
from ledgermart.plans.history import AccountHistory
from ledgermart.plans.postings import with_atm_flag
from ledgermart.plans.snapshots import BY_QUARTER, GRAIN, IncrementalSnapshot
from ledgermart.session import run_concurrently
from ledgermart.sources.bank import ACCOUNT_EXTRACT, LEDGER
from ledgermart.sources.tables import Table, TableSpec, rebalance_by_partition
from ledgermart.streaming.feed import Stream

POSTINGS = TableSpec(
    "postings", LEDGER.columns, split_by="trunc(transaction_date, 'month') AS month"
)
REJECTED_POSTINGS = TableSpec(
    "rejected_postings", f"{LEDGER.columns}, reason STRING NOT NULL"
)
ADJUSTMENTS = TableSpec("adjustments", LEDGER.columns)
MONTHLY_TOTALS = TableSpec(
    "month_figures",
    """account_id BIGINT NOT NULL, date_key DATE NOT NULL,
    on_time_count BIGINT NOT NULL, on_time_amount DECIMAL(28,2) NOT NULL,
    adjustment_count BIGINT NOT NULL, adjustment_amount DECIMAL(28,2) NOT NULL""",
    key=tuple(GRAIN),
    split_by=BY_QUARTER,
)


class LedgerIngest(Stream):
    """Stores valid postings partitioned by transaction month and quarantines invalid ones with a rejection reason."""

    @cached_property
    def postings(self) -> Table:
        return Table(self.spark, self.location, POSTINGS)

    @cached_property
    def quarantine(self) -> Table:
        return Table(self.spark, self.location, REJECTED_POSTINGS)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        known_accounts_df = self.bank.account.select(
            "account_id", lit(True).alias("known")
        )
        rejection_reason = when(isnull("known"), "unknown_account").when(
            ~CALENDAR.covers("transaction_date"), "outside_calendar"
        )
        validated_df = lookup(batch_df, known_accounts_df, "account_id").withColumn(
            REASON, rejection_reason
        )
        run_concurrently(
            self.spark,
            lambda: self.postings.append(
                rebalance_by_partition(accepted(validated_df), POSTINGS), batch
            ),
            lambda: self.quarantine.append(rejected(validated_df), batch),
        )


class DailySnapshot(Stream):
    """Incrementally updates the daily account snapshot.

    A posting can arrive years late and change every subsequent balance. No watermark could cover
    that delay, so the stored snapshot itself serves as the state.
    """

    @cached_property
    def days(self) -> IncrementalSnapshot:
        return IncrementalSnapshot(self.spark, self.location, "day")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.days.merge(with_atm_flag(self.bank, batch_df), batch)


class MonthClose(Stream):
    """Closes each account-month after a grace period and records late postings as adjustments.

    Lateness is determined by each row's posting time. As long as rows arrive in posting order, a
    closed month's on-time totals never change, regardless of micro-batch boundaries.
    """

    GRACE_DAYS = 5

    @cached_property
    def figures(self) -> UpsertTable:
        return UpsertTable(self.spark, self.location, MONTHLY_TOTALS)

    @cached_property
    def adjustments(self) -> Table:
        return Table(self.spark, self.location, ADJUSTMENTS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        in_calendar_df = stream_df.filter(CALENDAR.covers("transaction_date"))
        return in_calendar_df.withColumn(
            "date_key", period_end("transaction_date", "month")
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        late = self._is_late()
        delta_df = batch_df.groupBy(GRAIN).agg(
            *count_and_total("on_time", ~late), *count_and_total("adjustment", late)
        )
        run_concurrently(
            self.spark,
            lambda: self.figures.add_up(delta_df, batch, keys=batch_df),
            lambda: self.adjustments.append(batch_df.filter(late), batch),
        )

    def _is_late(self) -> Column:
        return to_date("posted_at") > date_add("date_key", self.GRACE_DAYS)


class AccountDimension(Stream):
    """Maintains the versioned account dimension as full or partial extracts arrive."""

    FEED = ACCOUNT_EXTRACT

    @cached_property
    def history(self) -> AccountHistory:
        return AccountHistory(self.spark, self.location)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.history.apply(batch_df, batch)
