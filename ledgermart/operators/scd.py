"""Slowly changing dimensions (SCD): merge source snapshots into a versioned dimension table."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from ledgermart.functions.texts import Collation, exactly
from ledgermart.operators.joins import lookup
from ledgermart.operators.numbering import highest_key, number_rows
from ledgermart.operators.sequences import block_id, number_runs, number_within_key
from ledgermart.sources.scratch import Scratch

_STEP = "_step"


def has_changed(old: Column, new: Column, null_safe: bool = True) -> Column:
    """Return whether a value changed. Without ``null_safe``, changes to or from null are not detected."""
    return ~old.eqNullSafe(new) if null_safe else old != new


@dataclass(frozen=True)
class ScdSpec:
    """SCD rules for a dimension with surrogate key ``key`` and business key ``member``.

    A change in an ``overwritten`` column updates every version (type 1). A change in a ``tracked``
    column adds a version (type 2). A member's current version is the one with the highest
    surrogate key. Members and versions are never deleted.

    ``legacy`` reproduces the legacy warehouse's behavior: changes to or from null are ignored, and
    the source is compared with every stored version instead of the current one, so each run adds a
    row per differing version. ``collation`` is used to compare the type 1 columns.
    """

    key: str
    member: str
    overwritten: tuple[str, ...]
    tracked: tuple[str, ...]
    legacy: bool = False
    collation: Collation = exactly

    def current_keys(self, dim_df: DataFrame) -> DataFrame:
        return dim_df.groupBy(self.member).agg(F.max(self.key).alias(self.key))

    def with_version_numbers(self, dim_df: DataFrame) -> DataFrame:
        """Add ``version_no``, which numbers each member's rows from 1 in surrogate key order."""
        numbered_df = number_within_key(
            dim_df, self.member, block_id(self.key), self.key, "version_no"
        )
        return numbered_df.withColumn("version_no", col("version_no").cast("int"))

    def new_members(self, dim_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        """Return snapshot rows whose business key is not in the dimension."""
        return snapshot_df.join(
            dim_df.select(self.member).distinct(), self.member, "left_anti"
        )

    def overwrite(self, dim_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        """Return all dimension rows with the snapshot's type 1 updates applied."""
        source_df = snapshot_df.select(
            self.member, struct(*self.overwritten).alias("_source")
        )
        updates = {}
        for name in self.overwritten:
            old, new = col(name), col("_source")[name]
            is_changed = isnotnull("_source") & has_changed(
                self.collation(old), self.collation(new), not self.legacy
            )
            updates[name] = when(is_changed, new).otherwise(old)
        return (
            lookup(dim_df, source_df, self.member)
            .withColumns(updates)
            .select(dim_df.columns)
        )

    def new_versions(self, dim_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
        """Return snapshot rows for existing members whose type 2 columns changed."""
        tracked_values = struct(*self.tracked)
        if self.legacy:
            joined_df = lookup(
                dim_df.select(self.member, tracked_values.alias("_stored")),
                snapshot_df,
                self.member,
                "inner",
            )
        else:
            current_df = dim_df.groupBy(self.member).agg(
                max_by(tracked_values, self.key).alias("_stored")
            )
            joined_df = current_df.join(snapshot_df, self.member)
        change_conditions = (
            has_changed(col("_stored")[name], col(name), not self.legacy)
            for name in self.tracked
        )
        return joined_df.filter(reduce(or_, change_conditions)).drop("_stored")

    def merge(
        self, dim_df: DataFrame, snapshot_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the full dimension after merging a snapshot, which must have one row per business key.

        Existing surrogate keys are preserved. New keys are assigned to new members first, then to new versions.
        """
        snapshot_df = snapshot_df.select(self.member, *self.overwritten, *self.tracked)
        new_members_df = self.new_members(dim_df, snapshot_df).withColumn(_STEP, lit(1))
        new_versions_df = self.new_versions(dim_df, snapshot_df).withColumn(
            _STEP, lit(2)
        )
        max_key = highest_key(dim_df, self.key)
        inserts_df = number_rows(
            new_members_df.unionByName(new_versions_df),
            [_STEP, self.member],
            self.key,
            scratch,
            max_key,
        )
        return self.overwrite(dim_df, snapshot_df).unionByName(inserts_df.drop(_STEP))

    def compaction(self, dim_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Group each member's consecutive versions with equal type 2 values into runs.

        Adds the run's ``version_no`` and its highest surrogate key as ``kept_key``. Keeping only those
        keys removes redundant versions while preserving every member's current key.
        """
        values_df = dim_df.withColumn("_values", struct(*self.tracked))
        numbered_df = number_runs(
            values_df,
            self.member,
            block_id(self.key),
            self.key,
            "_values",
            "version_no",
        )
        runs_df = scratch.freeze(numbered_df.drop("_values"))
        surviving_keys_df = runs_df.groupBy(self.member, "version_no").agg(
            F.max(self.key).alias("kept_key")
        )
        return lookup(runs_df, surviving_keys_df, [self.member, "version_no"], "inner")
