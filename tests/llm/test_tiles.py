from collections import Counter, defaultdict
from itertools import combinations, product

from pyspark.sql.functions import col, floor, lit

from lapledger.llm.tiles import assign_tiles


def meetings(tiled_df):
    """Return the occurrence count of each candidate pair and the size of the largest tile."""
    tiles = defaultdict(lambda: ([], []))
    for row in tiled_df.collect():
        tiles[row.group, row.tile][row.side].append(row.id)
    pair_counts = Counter(
        tuple(sorted(pair))
        for left, right in tiles.values()
        for pair in (product(left, right) if right else combinations(left, 2))
    )
    return pair_counts, max(len(left) + len(right) for left, right in tiles.values())


def test_tiles_are_bounded_and_cover_each_pair_in_a_group_once(spark):
    members_df = spark.range(203).withColumn("group", floor(col("id") / 200))
    pair_counts, max_tile_size = meetings(
        assign_tiles(members_df, ["group"], "id", tile_rows=20)
    )
    assert pair_counts == Counter(
        [*combinations(range(200), 2), *combinations(range(200, 203), 2)]
    )
    assert max_tile_size < 70


def test_host_rows_pair_only_with_non_hosts_without_extra_replication(spark):
    members_df = spark.range(1_003).withColumn("group", lit(0))
    tiled_df = assign_tiles(
        members_df, ["group"], "id", tile_rows=20, is_host=col("id") >= 3
    )
    expected_pairs = [pair for pair in combinations(range(1_003), 2) if pair[0] < 3]
    assert meetings(tiled_df)[0] == Counter(expected_pairs)
    assert tiled_df.count() == 1_000 + 3 * 51
