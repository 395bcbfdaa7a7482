"""Tests comparing the generic operators with brute-force results, including hot keys and duplicates."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from ledgermart.operators.components import connected_components, star_edges
from ledgermart.operators.constraints import (
    ConstraintError,
    find_violated_foreign_keys,
    enforce_constraints,
    key_violations,
)
from ledgermart.operators.folds import fold_in_order
from ledgermart.operators.joins import (
    HotKeys,
    distinct_dates,
    date_interval_index,
    lookup,
    lookup_as_of,
    merge_as_of,
)
from ledgermart.operators.numbering import (
    SLICE,
    number_rows,
    sort_into_slices,
    top_rows,
)
from ledgermart.operators.sequences import block_id, number_runs, running_sums
from ledgermart.sources.scratch import Scratch
from ledgermart.sources.tables import TableSpec
from tests.support import evaluated_frames, frame, plan_of, sorted_rows
from tests.tiny_bank import money


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with 12 shuffle partitions and AQE disabled, so partition sizes expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


def largest_partition_share(df, partition_col) -> float:
    sizes = Counter(df.select(partition_col).toArrow().column(0).to_pylist())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(wide_spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    df = wide_spark.range(6000, numPartitions=6).selectExpr("id", key_expr)
    lookup_df = wide_spark.range(4000).selectExpr("int(id div 2) AS key", "id AS value")
    assert sorted_rows(lookup(df, lookup_df, "key", how)) == sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(wide_spark, hot_key):
    df = wide_spark.range(60_000, numPartitions=24).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = lookup(df, wide_spark.range(60_000).toDF("key"), "key")
    assert largest_partition_share(joined_df, spark_partition_id()) < 0.25


def test_hot_keys_profiles_multiple_columns_in_one_scan(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 7, id) AS a", "if(id % 10 = 0, NULL, id) AS b", "id AS c"
    )
    hot_keys = HotKeys(df, "a", "b", "c")
    with evaluated_frames(spark) as frames:
        shares = [[*hot_keys.shares([key]).values()] for key in "abc"]
    assert shares == [
        [pytest.approx(0.5, abs=0.03)],
        [pytest.approx(0.1, abs=0.02)],
        [],
    ]
    assert len(frames) == 1


def test_as_of_lookup_finds_the_latest_snapshot_row(shuffling_spark):
    rng = random.Random(0)
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(30)]
    history = [
        (key, day) for key in range(6) for day in days[3::4] if rng.random() < 0.5
    ]
    rows = [(key, day) for key in range(7) for day in days]
    snapshots_df = frame(shuffling_spark, "key INT, since DATE", history)
    probe_df = frame(shuffling_spark, "key INT, at DATE", rows)
    joined_df = lookup_as_of(
        probe_df,
        snapshots_df,
        "key",
        "at",
        "since",
        distinct_dates(snapshots_df, "since"),
    )
    assert sorted_rows(joined_df) == [
        (
            key,
            day,
            max(
                (
                    since
                    for history_key, since in history
                    if history_key == key and since <= day
                ),
                default=None,
            ),
        )
        for key, day in rows
    ]
    assert sorted_rows(
        merge_as_of(probe_df, snapshots_df.union(snapshots_df), "key", "at", "since")
    ) == sorted_rows(joined_df)


def test_small_history_is_not_broadcast_if_interval_expansion_could_exceed_threshold(
    spark,
):
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(100)]
    history_df = spark.range(20_000).select(
        col("id").alias("key"), lit(days[0]).alias("since")
    )
    probe_df = spark.range(1_000).select(
        col("id").alias("key"), lit(days[-1]).alias("at")
    )

    def is_broadcast(snapshot_dates) -> bool:
        return "BroadcastExchange" in plan_of(
            lookup_as_of(probe_df, history_df, "key", "at", "since", snapshot_dates)
        )

    assert is_broadcast(days[:2]) and not is_broadcast(days)


def test_date_interval_index_handles_ten_years_of_daily_snapshots(spark):
    days = [date(2015, 1, 1) + timedelta(days=offset) for offset in range(3_650)]
    df = frame(
        spark,
        "day DATE",
        [(day,) for day in [date(1900, 1, 1), *days, date(2099, 1, 1)]],
    )
    assert [
        index
        for _, index in sorted_rows(df.select("day", date_interval_index("day", days)))
    ] == [*range(3_651), 3_650]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    wide_spark, scratch, partitions
):
    values = [None] * 5 + [value % 40 for value in range(500)]
    df = frame(wide_spark, "value INT", [(value,) for value in values]).repartition(
        partitions
    )
    numbered_df = number_rows(df, ["value"], "number", scratch, after=2**40).select(
        "number", "value"
    )
    assert sorted_rows(numbered_df) == list(
        enumerate(values[:5] + sorted(values[5:]), start=2**40 + 1)
    )


def test_duplicate_rows_are_distributed_across_slices(wide_spark, scratch):
    df = wide_spark.range(24_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 7, id) AS value"
    )
    assert (
        largest_partition_share(sort_into_slices(df, ["value"], scratch), SLICE) < 0.2
    )


@pytest.mark.parametrize("length", [0, 1, 10, 11, 500])
def test_top_rows_limit_is_exact_within_and_at_bucket_boundaries(
    wide_spark, scratch, length
):
    bucket = when(col("id") < 100, floor(col("id") / 10))
    top_df = top_rows(
        wide_spark.range(200),
        ["id"],
        bucket,
        lambda count: count - 200 + length,
        "place",
        scratch,
    )
    assert sorted_rows(top_df) == [
        (value, value + 1) for value in range(min(length, 100))
    ]


def test_running_sums_carry_across_blocks(wide_spark):
    rng = random.Random(1)
    values = [None] * 9 + [rng.choice([None, -3, 4]) for _ in range(91)]
    df = frame(
        wide_spark,
        "key INT, at INT, value INT",
        [(i % 2, i, value) for i, value in enumerate(values)],
    )
    summed_df = running_sums(
        df.withColumn("block", block_id("at", 3)),
        "key",
        "block",
        "at",
        {"sum": col("value")},
    )
    expected = [
        total
        for key in (0, 1)
        for total in accumulate(value or 0 for value in values[key::2])
    ]
    assert [row[-1] for row in sorted_rows(summed_df)] == expected


@pytest.mark.parametrize("bits", [0, 2, 20])
def test_run_numbers_are_independent_of_block_size(wide_spark, bits):
    rng = random.Random(2)
    values = [
        value
        for _ in range(30)
        for value in [rng.choice([None, 1, 2])] * rng.choice([1, 2, 20])
    ]
    df = frame(
        wide_spark,
        "key INT, at INT, value INT",
        [(i % 2, i, value) for i, value in enumerate(values)],
    )
    numbered_df = number_runs(df, "key", block_id("at", bits), "at", "value", "run")
    expected = [
        number
        for key in (0, 1)
        for number, (_, run) in enumerate(groupby(values[key::2]), 1)
        for _ in run
    ]
    assert [row[-1] for row in sorted_rows(numbered_df)] == expected


def test_fold_preserves_order_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    words = ["a", "four", "ledger", "bookkeeping", "counterbalancing"]
    letters = [
        (word, position, letter)
        for word in words
        for position, letter in enumerate(word)
    ]
    letters_df = frame(session, "word STRING, place INT, letter STRING", letters[::-1])

    def concat_letters(rows) -> tuple:
        return ("".join(letter for (letter,) in rows),)

    folded_df = fold_in_order(
        letters_df, "word", "place", ["letter"], concat_letters, "text STRING"
    )
    assert sorted_rows(folded_df) == [(word, word) for word in sorted(words)]


def test_connected_components_handles_long_chain_star_and_pair(spark, scratch):
    chain = random.Random(3).sample(range(1000), 1000)
    groups = [chain[i : i + 2] for i in range(999)] + [
        range(2000, 2500),
        [3000, 3001],
        [4000],
    ]
    membership_df = frame(
        spark,
        "node BIGINT, mark INT",
        [(node, group_id) for group_id, nodes in enumerate(groups) for node in nodes],
    )
    edges_df = star_edges(membership_df, "node", ["mark"])
    assert edges_df.count() == 999 + 499 + 1
    components = connected_components(edges_df, scratch).groupBy("component")
    stats_df = components.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert sorted_rows(stats_df) == [(0, 999, 1000), (2000, 2499, 500), (3000, 3001, 2)]


def test_composite_keys_containing_nulls_are_reported_as_one_violation(spark):
    df = frame(
        spark,
        "a INT, b STRING",
        [(1, None), (None, "x"), (1, "x"), (1, "x"), (1, "X"), (2, "")],
    )
    assert sorted_rows(key_violations(df, ["a", "b"])) == [(None, 2), ("1|x", 2)]


@pytest.mark.parametrize("orphan", [-65, -64, 1, 62, 127, 2**63 - 1])
def test_foreign_key_check_detects_single_orphan_adjacent_to_valid_keys(spark, orphan):
    keys = [-(2**63), -1, 0, 63, 64, 65]
    day = date(1969, 12, 31)
    parents = {
        "day": frame(spark, "day DATE", [(day,), (None,)]),
        "key": frame(spark, "key BIGINT", [(key,) for key in keys]),
    }

    def find_violations(*rows):
        valid_rows = [(day, key) for key in keys] + [(None, None)]
        return find_violated_foreign_keys(
            frame(spark, "day DATE, key BIGINT", [*valid_rows, *rows]), parents
        )

    assert find_violations() == []
    assert find_violations((day, orphan)) == ["key"]
    assert find_violations((day + timedelta(days=1), 0)) == ["day"]


def test_enforce_constraints_reports_every_violation(spark):
    spec = TableSpec(
        "things",
        "id BIGINT, label VARCHAR(2) NOT NULL, price DECIMAL(4,2), parent INT",
        key=("id",),
    )
    parents = {"parent": frame(spark, "parent INT", [(1,)])}
    schema = "id BIGINT, label STRING, price DECIMAL(9,2), parent INT"
    valid_rows = [
        (key, "😀😀", money("99.99"), parent)
        for key, parent in [(-1, 1), (0, None), (63, 1), (64, 1), (2**62, 1)]
    ]
    enforce_constraints(frame(spark, schema, valid_rows), spec, parents)

    invalid_rows = [
        (63, "ok", None, 2),
        (None, None, None, 2),
        (7, "ab ", None, 1),
        (8, "", money(-100), 1),
    ]
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(
            frame(spark, schema, valid_rows + invalid_rows), spec, parents
        )
    assert exc_info.value.violations == {
        "id is null or repeated": 2,
        "label is missing": 1,
        "label exceeds 2 characters": 1,
        "price exceeds 2 digits": 1,
        "parent has no parent": 2,
    }
