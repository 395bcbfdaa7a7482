"""Account snapshots: a closing balance and six flow measures per account and active period.

The ledger is scanned once and aggregated to one row per account and period before any window runs.
This limits skew: an account has at most one row per calendar day, however many postings it has.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from ledgermart.functions.dates import CALENDAR, Calendar, period_end
from ledgermart.functions.money import FLOWS, TOTAL_TYPE, flow_measures
from ledgermart.operators.joins import HotKeys
from ledgermart.operators.sequences import cumulative_window
from ledgermart.operators.spreading import partition_count_override, repartition_by_key
from ledgermart.operators.upserts import BY_ACCOUNT, UpsertTable, overlay
from ledgermart.plans.star import BY_YEAR, MEASURES
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import Table, TableSpec, rebalance_by_partition

GRAIN = ["account_id", "date_key"]

_COLUMNS = f"account_id BIGINT NOT NULL, date_key DATE NOT NULL, {MEASURES}"
DAILY_SNAPSHOT = TableSpec("account_days", _COLUMNS, key=tuple(GRAIN), split_by=BY_YEAR)

BY_QUARTER = "trunc(date_key, 'quarter') AS quarter"
_ACCOUNT_STATE_COLUMNS = "account_id BIGINT NOT NULL, last_period DATE NOT NULL, last_balance DECIMAL(28,2), first_amount_in DATE"


def _period_key(unit: str, start_date: date) -> Column:
    day = col("transaction_date")
    return when(day < start_date, start_date - timedelta(days=1)).otherwise(
        period_end(day, unit)
    )


def group_by_period(
    postings: DataFrame, unit: str, start_date: date, end_date: date
) -> GroupedData:
    """Group postings dated through ``end_date`` by account and ``date_key``, the period end date.

    Postings before ``start_date`` only affect the balance, so they are grouped into one opening
    balance row per account, dated the day before.
    """
    filtered_postings = postings.filter(col("transaction_date") <= end_date)
    return filtered_postings.groupBy(
        "account_id", _period_key(unit, start_date).alias("date_key")
    )


def aggregate_period_flows(
    postings: DataFrame, unit: str, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate flow measures per account and period, as grouped by :func:`group_by_period`.

    ``postings`` must have an ``at_atm`` column. ``net`` is null if all amounts in a group are null.
    """
    return _aggregate_flows(group_by_period(postings, unit, start_date, end_date))


def aggregate_repartitioned_flows(
    postings: DataFrame, unit: str, start_date: date, end_date: date, hot_keys: HotKeys
) -> DataFrame:
    """Compute :func:`aggregate_period_flows` with task sizes that stay bounded as the input grows.

    Most account-days have one posting, so map-side aggregation saves little and holds a whole file
    split in memory. Only the accounts in ``hot_keys`` are pre-aggregated. The others are shuffled
    unaggregated, and each account-year stays in one partition, which keeps yearly totals cheap.
    """
    if not partition_count_override(postings):
        return aggregate_period_flows(postings, unit, start_date, end_date)
    is_hot = hot_keys.is_hot(["account_id"])
    non_hot_postings = postings.filter(
        ~is_hot & (col("transaction_date") <= end_date)
    ).withColumn("date_key", _period_key(unit, start_date))
    non_hot_flows = _aggregate_flows(
        repartition_by_key(
            non_hot_postings.selectExpr("*", BY_YEAR), "year", "account_id"
        ).groupBy("year", *GRAIN)
    )
    return non_hot_flows.drop("year").unionByName(
        aggregate_period_flows(postings.filter(is_hot), unit, start_date, end_date)
    )


def _aggregate_flows(grouped_postings: GroupedData) -> DataFrame:
    flows = grouped_postings.agg(count("amount").alias("amounts"), *flow_measures())
    net = when(col("amounts") > 0, col("inflow_amount") + col("outflow_amount"))
    return flows.withColumn("net", net).drop("amounts")


def with_balance(flows: DataFrame, start_date: date) -> DataFrame:
    """Add a running ``balance`` to :func:`aggregate_period_flows` output, then drop the opening balance rows."""
    balance = (
        F.sum("net").over(cumulative_window("account_id", "date_key")).cast(TOTAL_TYPE)
    )
    return (
        flows.withColumn("balance", balance)
        .filter(col("date_key") >= start_date)
        .drop("net")
    )


def build_account_snapshot(
    postings: DataFrame, unit: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per account and day or month with a posting from ``start_date`` through ``end_date``."""
    return with_balance(
        aggregate_period_flows(postings, unit, start_date, end_date), start_date
    )


def overwrite_from_date(
    table: Table, start_date: date, df: DataFrame, **metadata
) -> None:
    """Atomically overwrite all rows dated ``start_date`` or later in a table partitioned by year.

    Partitions for earlier years are neither read nor written.
    """
    retained_rows = table.read_parts(lambda year: int(year) == start_date.year).filter(
        col("date_key") < start_date
    )
    table.replace_parts(
        retained_rows.unionByName(table.spec.align(df)),
        lambda year: int(year) >= start_date.year,
        **metadata,
    )


def restate_daily_snapshot(
    table: Table, postings: DataFrame, restate_from: date, calendar: Calendar = CALENDAR
) -> None:
    """Recompute a stored daily snapshot from ``restate_from`` onward to include late-arriving postings."""
    start_date = max(restate_from, calendar.first_day)
    overwrite_from_date(
        table,
        start_date,
        rebalance_by_partition(
            build_account_snapshot(postings, "day", start_date, calendar.last_day),
            table.spec,
        ),
    )


class IncrementalSnapshot:
    """A daily or monthly snapshot table maintained from batches of postings, however late they arrive.

    It always equals a full rebuild from all postings so far, without rereading earlier batches. Each
    row records the batch that inserted it and the one that last updated it. Opening balance rows
    are stored too, but filtered out on read.

    A separate state table holds each account's latest balance. A posting for a new period therefore
    needs no existing snapshot rows, and a late one needs only the partitions from its date onward.
    """

    def __init__(
        self, spark: SparkSession, parent: str, unit: str, calendar: Calendar = CALENDAR
    ):
        columns = f"{_COLUMNS}, added_in BIGINT NOT NULL, changed_in BIGINT NOT NULL"
        snapshot_spec = TableSpec(
            f"live_account_{unit}s",
            columns,
            tuple(GRAIN),
            BY_QUARTER if unit == "day" else BY_YEAR,
        )
        self.table = UpsertTable(spark, parent, snapshot_spec)
        self._latest = UpsertTable(
            spark,
            parent,
            TableSpec(
                f"latest_{unit}s", _ACCOUNT_STATE_COLUMNS, ("account_id",), BY_ACCOUNT
            ),
        )
        self.unit = unit
        self.calendar = calendar

    def read(self) -> DataFrame:
        return self.table.read().filter(col("date_key") >= self.calendar.first_day)

    def merge(self, postings: DataFrame, batch: int) -> None:
        """Merge a numbered batch of postings with an ``at_atm`` column. Replaying a batch is a no-op."""
        if self._latest.includes(batch):
            return
        with Scratch(self.table.spark) as scratch:
            flows = scratch.freeze(
                aggregate_period_flows(
                    postings, self.unit, self.calendar.first_day, self.calendar.last_day
                )
            )
            account_deltas = flows.groupBy("account_id").agg(
                F.min("date_key").alias("since"),
                F.max("date_key").alias("through"),
                F.sum("net").alias("moved"),
                F.min(when(isnotnull("net"), col("date_key"))).alias("moved_from"),
            )
            account_state = scratch.freeze(
                account_deltas.join(
                    self._latest.read_matching(flows), "account_id", "left"
                )
            )
            if not self.table.includes(batch):
                self.table.upsert(
                    _compute_changed_rows(
                        self._reached(account_state), flows, account_state, batch
                    ),
                    batch,
                )
            # Update the state table last: a retried batch must see the balances from before the batch.
            state_updates = {
                "last_period": greatest("last_period", "through"),
                "last_balance": _null_safe_add(col("last_balance"), col("moved")),
                "first_amount_in": least("first_amount_in", "moved_from"),
            }
            self._latest.upsert(account_state.withColumns(state_updates), batch)

    def _reached(self, account_state: DataFrame) -> DataFrame:
        """Read each account's existing snapshot rows dated on or after ``since``."""
        late_accounts = account_state.filter("since <= last_period")
        quarters = sequence(
            trunc("since", "quarter"), "last_period", expr("INTERVAL 3 MONTHS")
        )
        partitions = self.table.parts_of(
            late_accounts.select(explode(quarters).alias("date_key"))
        )
        start_dates = late_accounts.select("account_id", "since")
        layers = [
            layer.join(start_dates, "account_id")
            for layer in self.table.layers(partitions.__contains__)
        ]
        return overlay(
            [layer.filter("date_key >= since").drop("since") for layer in layers], GRAIN
        )


def _null_safe_add(value: Column, delta: Column) -> Column:
    return coalesce(value + delta, value, delta)


def _compute_changed_rows(
    existing_rows: DataFrame, flows: DataFrame, account_state: DataFrame, batch: int
) -> DataFrame:
    """Return the snapshot rows to upsert for new ``flows``, including later rows whose balance changes.

    A period's pre-batch balance is the account's latest balance minus the stored flows after that period.
    """
    running_window = cumulative_window("account_id", "date_key")
    account_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    existing_net = F.sum(zeroifnull(col("inflow_amount") + col("outflow_amount")))
    pre_batch_balance = (
        col("last_balance")
        - existing_net.over(account_window)
        + existing_net.over(running_window)
    )
    had_amounts = col("first_amount_in") <= col("date_key")
    has_new_flows = col("new_inflow_count") + col("new_outflow_count") > 0
    return (
        existing_rows.join(
            flows.withColumnsRenamed({name: f"new_{name}" for name in FLOWS}),
            GRAIN,
            "full",
        )
        .join(account_state, "account_id")
        .withColumn(
            "new_balance",
            _null_safe_add(
                when(had_amounts, pre_batch_balance), F.sum("net").over(running_window)
            ),
        )
        .filter(
            isnull("added_in") | has_new_flows | ~equal_null("balance", "new_balance")
        )
        .select(
            *GRAIN,
            col("new_balance").alias("balance"),
            *(
                _null_safe_add(col(name), col(f"new_{name}")).alias(name)
                for name in FLOWS
            ),
            coalesce("added_in", lit(batch)).alias("added_in"),
            lit(batch).alias("changed_in"),
        )
    )
