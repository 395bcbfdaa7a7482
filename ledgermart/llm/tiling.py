"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

A group too large for one task is split into partitions. A *tile* is one partition or a pair to compare.
Its rows share a ``tile`` ID. ``side`` is 0 when a partition is compared with itself, otherwise -1 or 1.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sign,
    when,
    xxhash64,
)

from ledgermart.llm.runtime import Workspace
from ledgermart.operators.joins import lookup


@dataclass(frozen=True)
class Groups:
    """``members`` maps each ``node`` to a ``group``; ``content`` holds the data to compare, one row per ``node``.

    ``load`` is the fraction of a partition's capacity that a member uses. Sizing and tile assignment
    use only IDs; the content is joined last.
    """

    members: DataFrame
    load: Column
    content: DataFrame
    work: Workspace

    def tiles(self) -> DataFrame:
        """Build tiles that cover every pair of nodes in a group exactly once."""
        return self._meetings(self.members.withColumn("is_settled", lit(False)))

    def spanning_edges(self, connect: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return edges with the same connected components as ``connect`` over :meth:`tiles`, using far fewer tiles.

        ``connect`` links each node ``a`` to the smallest node ``b`` reachable within its tile. The first
        pass compares each partition only with itself and the pivot, the group's smallest node. Nodes connected
        to the pivot are marked settled, since edges between them would be redundant. Only unsettled nodes
        are then compared with the whole group, so a densely connected group takes linear time.
        """
        sizes_df = self.members.groupBy("group").agg(
            F.min("node").alias("pivot"),
            F.count("*").alias("size"),
            ceil(F.sum(self.load)).alias("parts"),
        )
        sizes_df = self.work.freeze(sizes_df.filter("size > 1").drop("size"))
        is_pivot = col("node") == col("pivot")
        partition_ids = when(is_pivot, _index_sequence(col("parts"))).otherwise(
            array(_hash_partition("parts"))
        )
        assignments_df = lookup(self.members, sizes_df, "group", "inner").withColumn(
            "part", explode(partition_ids)
        )
        edges_df = self.work.freeze(
            connect(self._filled(assignments_df, col("part"), col("part"))).distinct()
        )

        split_groups_df = sizes_df.filter("parts > 1")
        if split_groups_df.isEmpty():
            return edges_df
        reachable_df = edges_df.selectExpr("a AS node", "b AS pivot", "true AS reached")
        flagged_df = lookup(
            self.members, self.work.freeze(split_groups_df), "group", "inner"
        ).join(reachable_df, ["node", "pivot"], "left")
        flagged_df = self.work.freeze(
            flagged_df.withColumn("is_settled", is_pivot | isnotnull("reached"))
        )
        return edges_df.union(connect(self._meetings(flagged_df)))

    def _meetings(self, members_df: DataFrame) -> DataFrame:
        """Build tiles that cover every pair of nodes in a group exactly once, skipping pairs of settled nodes."""
        is_settled = col("is_settled")
        n_open_partitions = col("open_parts")
        sizes_df = members_df.groupBy("group").agg(
            ceil(F.sum(when(~is_settled, self.load))).alias("open_parts"),
            ceil(F.sum(when(is_settled, self.load).otherwise(0))).alias(
                "settled_parts"
            ),
        )
        with_sizes_df = lookup(
            members_df,
            self.work.freeze(sizes_df.filter(n_open_partitions > 0)),
            "group",
            "inner",
        )
        partition_id = when(
            is_settled, n_open_partitions + _hash_partition("settled_parts")
        ).otherwise(_hash_partition("open_parts"))
        other_partition_ids = _index_sequence(
            when(is_settled, n_open_partitions).otherwise(
                n_open_partitions + col("settled_parts")
            )
        )
        return self._filled(
            with_sizes_df.withColumn("other", explode(other_partition_ids)),
            partition_id,
            col("other"),
        )

    def _filled(
        self,
        assignments_df: DataFrame,
        partition_id: Column,
        other_partition_id: Column,
    ) -> DataFrame:
        tile_id = xxhash64(
            "group",
            least(partition_id, other_partition_id),
            greatest(partition_id, other_partition_id),
        )
        tiles_df = assignments_df.select(
            "node",
            tile_id.alias("tile"),
            sign(partition_id - other_partition_id).cast("byte").alias("side"),
        )
        # Both sides of the join grow with the corpus, so neither should be broadcast.
        return self.content.join(tiles_df.hint("shuffle_hash"), "node")


def _hash_partition(partition_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(partition_count_col))


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)
