from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from ledgermart.llm.runtime import Workspace
from ledgermart.llm.tiling import Groups
from ledgermart.operators.components import connected_components
from tests.support import frame


def make_single_group(spark, colours: list[int], part_size: int) -> Groups:
    nodes_df = frame(spark, "node BIGINT, colour INT", enumerate(colours))
    return Groups(
        nodes_df.select("node", lit(7).alias("group")),
        lit(1 / part_size),
        nodes_df,
        Workspace(spark),
    )


def test_tiles_cover_each_node_pair_exactly_once(spark):
    rows_by_tile = defaultdict(list)
    for row in (
        make_single_group(spark, [0] * 50, part_size=8)
        .tiles()
        .orderBy("node")
        .collect()
    ):
        rows_by_tile[row.tile].append(row)
    pairs = [
        (a.node, b.node)
        for rows in rows_by_tile.values()
        for a, b in combinations(rows, 2)
        if a.side == -b.side
    ]
    assert Counter(pairs) == Counter(combinations(range(50), 2))


def test_finds_components_of_dense_group_with_low_row_replication(spark):
    colours = [0] * 2_000 + [1, 1, 1, 2]
    groups = make_single_group(spark, colours, part_size=16)
    tiled_row_counts = []

    def build_same_colour_edges(tiles_df):
        tiled_row_counts.append(tiles_df.count())
        min_node = F.min("node").over(Window.partitionBy("tile", "colour"))
        return tiles_df.select(col("node").alias("a"), min_node.alias("b"))

    components_df = connected_components(
        groups.spanning_edges(build_same_colour_edges), groups.work
    )
    actual = sorted(
        sorted(row[1])
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    assert actual == [list(range(2_000)), [2_000, 2_001, 2_002]]
    assert sum(tiled_row_counts) < 3 * len(colours) < groups.tiles().count() / 40
