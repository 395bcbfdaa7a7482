"""Join operators that handle skewed keys."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ledgermart.operators.spreading import partition_count_override, estimate_partitions

log = logging.getLogger(__name__)

# Salt at most this many of the most frequent keys, since they become literals in the query plan.
MAX_HOT_KEYS = 4096
PROFILE_FRACTION = 0.01
# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLE_COUNT = 10

_SALT = "_salt"
_INTERVAL = "_era"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(df: DataFrame, growth: int = 1) -> bool:
    """Return whether the estimated size of ``df`` times ``growth`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        growth
        * int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_columns(key: str | Sequence[str]) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


class HotKeys:
    """Skew profile of the most frequent values of one or more join keys.

    All keys are sampled in a single scan, which runs on first use and is cached for later joins.
    """

    def __init__(self, df: DataFrame, *keys: str | Sequence[str]):
        self._rows = df
        self._keys = [_key_columns(key) for key in keys]

    def hash_of(self, key: Sequence[str]) -> Column:
        dtypes = dict(self._rows.dtypes)
        return xxhash64(*(col(name).try_cast(dtypes[name]) for name in key))

    def shares(self, key: Sequence[str]) -> dict[int, float]:
        """Return the estimated fraction of rows for each frequent value, keyed by :meth:`hash_of`."""
        counts = self._largest_counts
        sample_size = counts.get((len(self._keys), 0))
        index = self._keys.index(tuple(key))
        return {
            key_hash: count / sample_size
            for (position, key_hash), count in counts.items()
            if position == index
        }

    def by_salts(self, key: Sequence[str], num_partitions: int) -> dict[int, list[int]]:
        """Group hot key hashes by the number of salts they need, capped at ``num_partitions``.

        Using at least four salts per partition that a key would fill keeps salt collisions from causing skew.
        """
        hashes_by_salt_count = defaultdict(list)
        for key_hash, share in self.shares(key).items():
            if 4 * share * num_partitions > 1:
                hashes_by_salt_count[
                    min(
                        num_partitions,
                        2 ** math.ceil(math.log2(4 * share * num_partitions)),
                    )
                ].append(key_hash)
        return hashes_by_salt_count

    def is_hot(self, key: Sequence[str]) -> Column:
        """Return a non-null boolean column indicating whether the key has too many rows for one task."""
        hashes_by_salt_count = self.by_salts(
            key,
            max(get_shuffle_partitions(self._rows), estimate_partitions(self._rows)),
        )
        return self.hash_of(key).isin(
            [
                key_hash
                for hashes in hashes_by_salt_count.values()
                for key_hash in hashes
            ]
        )

    @cached_property
    def _largest_counts(self) -> dict[tuple[int, int], int]:
        """Count the most frequent sampled hashes. A constant appended after the keys gives the sample size."""
        hashes = self._rows.select(
            array(*map(self.hash_of, self._keys), lit(0)).alias("hashes")
        )
        counts = (
            hashes.sample(PROFILE_FRACTION, 0)
            .select(posexplode("hashes"))
            .groupBy("pos", "col")
            .count()
        )
        top_counts = counts.filter(col("count") >= _MIN_SAMPLE_COUNT).orderBy(
            desc("count")
        )
        return {
            (row.pos, row.col): row["count"]
            for row in top_counts.take(MAX_HOT_KEYS + 1)
        }


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    profile: DataFrame | HotKeys | None = None,
    growth: int = 1,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, handling skew.

    ``how`` is left, inner, left_semi or left_anti. If ``lookup_df`` is within the broadcast threshold,
    it is broadcast and ``df`` is not shuffled. Otherwise, hot keys (including null) are salted in
    proportion to their frequency, and only their lookup rows are replicated. The shuffle partition
    count scales with ``df`` to bound the rows sorted per task. Small inputs and streams leave the
    partition count to Spark. The join strategy does not affect the result.

    Hot keys are detected by sampling ``profile``, which defaults to ``df``. If ``df`` is streaming or
    expensive to compute, pass its source table or that table's :class:`HotKeys` instead.

    Spark's size estimate ignores the rows added by ``explode``. For an exploded lookup table, set
    ``growth`` to the maximum number of output rows per input row.
    """
    keys = list(_key_columns(on))
    if fits_broadcast(lookup_df, growth):
        return df.join(broadcast(lookup_df), keys, how)
    if growth > 1:
        # Request a sort-merge join so Spark does not broadcast an exploded table whose size it underestimates.
        lookup_df = lookup_df.hint("merge")

    hot_keys = _resolve_hot_keys(df, profile, keys)
    partition_override = None if df.isStreaming else partition_count_override(df)
    num_partitions = max(get_shuffle_partitions(df), partition_override or 0)

    def shuffle_join(
        left: DataFrame, right: DataFrame, columns: list[str]
    ) -> DataFrame:
        return (
            left.repartition(num_partitions, *columns) if partition_override else left
        ).join(right, columns, how)

    hashes_by_salt_count = hot_keys.by_salts(keys, num_partitions)
    log.info(
        "lookup on %s is too large to broadcast; salting %d keys",
        keys,
        sum(map(len, hashes_by_salt_count.values())),
    )
    if not hashes_by_salt_count:
        return shuffle_join(df, lookup_df, keys)

    salt_count = coalesce(
        *(
            when(hot_keys.hash_of(keys).isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ),
        lit(1),
    )
    # Salting by input partition ID also distributes identical rows and is deterministic across task retries.
    salted_df = df.withColumn(_SALT, spark_partition_id() % salt_count)
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), salt_count - 1))
    )
    return shuffle_join(salted_df, replicated_df, [*keys, _SALT]).drop(_SALT)


def star_join(
    df: DataFrame,
    dimensions: dict[str, DataFrame],
    how: str = "left",
    profile: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to each table in ``dimensions``, a mapping from join key to lookup table."""
    hot_keys = _resolve_hot_keys(df, profile, *dimensions)
    for key, dim_df in dimensions.items():
        df = lookup(df, dim_df, key, how, hot_keys)
    return df


def _resolve_hot_keys(
    df: DataFrame, profile: DataFrame | HotKeys | None, *keys: str | Sequence[str]
) -> HotKeys:
    return (
        profile
        if isinstance(profile, HotKeys)
        else HotKeys(df if profile is None else profile, *keys)
    )


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    as_of_col: str,
    valid_from_col: str,
    dates: Sequence[date],
) -> DataFrame:
    """Join each row to its key's latest ``history`` row with ``valid_from_col`` on or before ``as_of_col``.

    ``history`` contains snapshots, unique by ``key`` and ``valid_from_col``. ``dates`` lists the sorted
    snapshot dates (see :func:`distinct_dates`), which define date intervals. Each history row is
    replicated for every interval in which it is current. This turns the range join into a
    many-to-one :func:`lookup`, so a row is never compared with its key's other snapshots.
    """
    first_interval = date_interval_index(valid_from_col, dates)
    last_interval = lead(first_interval - 1, default=len(dates)).over(
        Window.partitionBy(key).orderBy(valid_from_col)
    )
    exploded_df = history.withColumn(
        _INTERVAL, sequence(first_interval, last_interval)
    ).withColumn(_INTERVAL, explode(_INTERVAL))
    return lookup(
        df.withColumn(_INTERVAL, date_interval_index(as_of_col, dates)),
        exploded_df,
        [key, _INTERVAL],
        growth=len(dates),
    ).drop(_INTERVAL)


def merge_as_of(
    df: DataFrame, history: DataFrame, key: str, as_of_col: str, valid_from_col: str
) -> DataFrame:
    """Perform an as-of join like :func:`lookup_as_of` for input with at most one row per key and date.

    The number of dates bounds the rows per key on both sides, so a union and a single window
    replace the join. ``history`` is deduplicated before the window is applied.
    """
    value_cols = [name for name in history.columns if name != key]
    snapshots = history.distinct().select(
        key, col(valid_from_col).alias("day"), struct(*value_cols).alias("snapshot")
    )
    probe_df = df.select(
        key, col(as_of_col).alias("day"), struct(*df.columns).alias("row")
    )
    latest_snapshot = last("snapshot", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("day")
    )
    timeline = snapshots.unionByName(probe_df, allowMissingColumns=True).withColumn(
        "snapshot", latest_snapshot
    )
    return timeline.filter(isnotnull("row")).select("row.*", "snapshot.*")


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates in sorted order. The date range bounds the result size."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def date_interval_index(column: str, dates: Sequence[date]) -> Column:
    """Count the sorted ``dates`` on or before the date in ``column`` using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(`{column}` >= DATE '{dates[mid]}', {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return expr(build_search_sql(0, len(dates)))
