"""Build account history from dated full extracts: SCD type 2 versions and a change log.

Extracts are deduplicated first. That leaves one row per account and extract date, so the date
range bounds the size of every window partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    element_at,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    split,
    struct,
    when,
)

from ledgermart.operators.constraints import (
    REASON,
    accepted,
    rejected,
    add_reject_reason,
)
from ledgermart.operators.joins import distinct_dates, date_interval_index, merge_as_of
from ledgermart.operators.numbering import highest_key, number_rows
from ledgermart.operators.scd import has_changed
from ledgermart.operators.sequences import is_run_start
from ledgermart.operators.upserts import BY_ACCOUNT, UpsertTable
from ledgermart.plans.loading import last_key
from ledgermart.sources.bank import ACCOUNT_EXTRACT
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import Table, TableSpec

VERSIONS = TableSpec(
    "dim_account_history",
    """account_key BIGINT NOT NULL, account_id BIGINT NOT NULL, version_no INT NOT NULL,
    account_number VARCHAR(20), allowed_overdraft DECIMAL(10,3), valid_from DATE NOT NULL,
    valid_to DATE, is_current BOOLEAN NOT NULL, last_seen DATE NOT NULL""",
    key=("account_key",),
    split_by=BY_ACCOUNT,
)
REJECTED_EXTRACTS = TableSpec(
    "rejected_extract_rows", f"{ACCOUNT_EXTRACT.columns}, reason STRING NOT NULL"
)
LATE_ARRIVAL_REASON = "a row of the same or a later extract was already applied"


class AccountHistory:
    """A persisted SCD type 2 account dimension that adds a version whenever the overdraft limit changes.

    Applying a backlog of extracts at once produces the same table as applying them one by one, but
    takes a single pass regardless of their number.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.versions = UpsertTable(spark, parent, VERSIONS)
        self.quarantine = Table(spark, parent, REJECTED_EXTRACTS)

    def apply(self, extracts_df: DataFrame, batch: int) -> None:
        """Upsert one numbered batch of extract rows. Replaying a batch is a no-op.

        Versions are never renumbered, so rows dated on or before their account's ``last_seen`` cannot be applied.
        They are ignored as duplicates if they match the stored history, and quarantined otherwise.
        Only the accounts in the batch are rewritten, and surrogate keys never change.
        """
        if self.versions.includes(batch):
            return
        validated_df = add_reject_reason(extracts_df, VERSIONS)
        existing_df = self.versions.read_matching(
            accepted(validated_df), ["account_id"]
        )
        # Write the versions last, so a retried batch is validated against the versions that preceded it.
        self.quarantine.append(
            rejected(validated_df).unionByName(
                _find_late_arrivals(existing_df, accepted(validated_df))
            ),
            batch,
        )

        # Rows without a surrogate key sort first, in the order that loading one extract at a time would insert them.
        order_cols = [
            isnotnull("account_key"),
            "valid_from",
            col("version_no") > 1,
            "account_id",
        ]
        with Scratch(self.versions.spark) as scratch:
            max_key = last_key(self.versions)
            numbered_df = number_rows(
                _versions(existing_df, accepted(validated_df)),
                order_cols,
                "next_key",
                scratch,
                max_key,
            )
            keyed_df = numbered_df.withColumn(
                "account_key", coalesce("account_key", "next_key")
            )
            self.versions.upsert(
                keyed_df,
                batch,
                last_key=max(max_key, highest_key(keyed_df, "account_key")),
            )


def _find_late_arrivals(existing_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Return late-arriving extract rows that conflict with their account's stored history."""
    stored_values = struct("allowed_overdraft", "account_number", "last_seen").alias(
        "known"
    )
    last_seen_df = existing_df.filter("is_current").select("account_id", "last_seen")
    late_df = (
        extracts_df.distinct()
        .join(last_seen_df, "account_id")
        .filter("extract_date <= last_seen")
        .drop("last_seen")
    )
    history_df = existing_df.select("account_id", "valid_from", stored_values)
    number_matches = expr(
        "extract_date < known.last_seen OR account_number <=> known.account_number"
    )
    matches_history = (
        isnotnull("known")
        & equal_null("allowed_overdraft", "known.allowed_overdraft")
        & number_matches
    )
    joined_df = merge_as_of(
        late_df, history_df, "account_id", "extract_date", "valid_from"
    )
    return joined_df.filter(~matches_history).select(
        *extracts_df.columns, lit(LATE_ARRIVAL_REASON).alias(REASON)
    )


def _versions(existing_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Extend the existing versions with newer extract rows. New versions have a null surrogate key."""
    incoming_df = extracts_df.distinct().withColumnRenamed("extract_date", "valid_from")
    timeline_df = existing_df.unionByName(
        incoming_df.withColumn("last_seen", col("valid_from")), allowMissingColumns=True
    )

    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_stored = isnotnull("account_key")
    return (
        timeline_df.withColumn(
            "known_through",
            F.max(when(is_stored, col("last_seen"))).over(unbounded_window),
        )
        .filter(
            is_stored
            | isnull("known_through")
            | (col("valid_from") > col("known_through"))
        )
        .withColumns(
            {
                "starts_version": is_run_start("allowed_overdraft", account_window),
                "account_number": last("account_number").over(unbounded_window),
                "last_seen": F.max("last_seen").over(unbounded_window),
            }
        )
        .filter("starts_version")
        .withColumns(
            {
                "version_no": row_number().over(account_window),
                "valid_to": lead("valid_from").over(account_window),
            }
        )
        .withColumn("is_current", isnull("valid_to"))
        .select(VERSIONS.schema.names)
    )


def limit_periods(extracts_df: DataFrame) -> DataFrame:
    """Return the validity periods of each account's overdraft limits. The latest period is open-ended."""
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    return (
        extracts_df.select(
            "account_id", col("extract_date").alias("valid_from"), "allowed_overdraft"
        )
        .distinct()
        .withColumn("starts_period", is_run_start("allowed_overdraft", account_window))
        .filter("starts_period")
        .select(
            "account_id",
            "valid_from",
            date_sub(lead("valid_from").over(account_window), 1).alias("valid_through"),
            "allowed_overdraft",
        )
    )


def build_change_log(extracts_df: DataFrame) -> DataFrame:
    """Derive the inserts, updates and deletes between consecutive full extracts.

    Inserts and updates are detected with ``lag`` and deletes with ``lead``, so one window replaces
    a full outer join per pair of extracts. ``null_change_only`` flags the updates that a ``<>``
    comparison would miss.
    """
    extract_dates = distinct_dates(extracts_df, "extract_date")
    account_window = Window.partitionBy("account_id").orderBy("era")
    tracked_cols = {"number": "account_number", "overdraft": "allowed_overdraft"}
    tracked_values = struct(
        *(col(column).alias(name) for name, column in tracked_cols.items())
    )
    timeline_df = (
        extracts_df.distinct()
        .select(
            "account_id",
            date_interval_index("extract_date", extract_dates).alias("era"),
            tracked_values.alias("now"),
        )
        .withColumns(
            {
                "before": when(
                    lag("era").over(account_window) == col("era") - 1,
                    lag("now").over(account_window),
                ),
                "leaves": lead("era", default=len(extract_dates) + 1).over(
                    account_window
                )
                > col("era") + 1,
            }
        )
    )

    def build_change_event(
        condition: Column, extract_index: Column, old: Column, new: Column
    ) -> Column:
        return when(
            condition,
            struct(extract_index.alias("era"), old.alias("old"), new.alias("new")),
        )

    upsert_event = build_change_event(
        ~equal_null("before", "now"), col("era"), col("before"), col("now")
    )
    delete_event = build_change_event(
        col("leaves"), col("era") + 1, col("now"), lit(None)
    )
    changes_df = timeline_df.select(
        "account_id", inline(array(upsert_event, delete_event))
    ).filter(isnotnull("era"))

    date_array = split(lit(" ".join(map(str, extract_dates))), " ")
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    number_changed, limit_changed = (
        has_changed(col(f"old.{name}"), col(f"new.{name}"), null_safe=False)
        for name in tracked_cols
    )
    return changes_df.select(
        "account_id",
        element_at(date_array, col("era")).cast("date").alias("extract_date"),
        change_kind.alias("change_kind"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in tracked_cols
            for side in ("old", "new")
        ),
        (
            (change_kind == "update")
            & ~coalesce(number_changed | limit_changed, lit(False))
        ).alias("null_change_only"),
    )
