"""Teammate graph analyses.

A *squad* is the set of drivers on one team in one season. Traversals use the bipartite driver-squad
graph, so their cost is linear rather than quadratic in squad size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    xxhash64,
)

from lapledger.functions.cells import has_text
from lapledger.operators.graphs import connected_components
from lapledger.operators.joins import join_lookup, resident
from lapledger.operators.keyed import union_by_name
from lapledger.plans.archive import Archive
from lapledger.runtime import stage, stage_and_count

MAX_PAIRWISE_SQUAD_SIZE = 32
# Number of BFS levels to union before staging them as a single table.
_BFS_LEVELS_PER_STAGE = 16


def get_squad_members(drivers: DataFrame) -> DataFrame:
    """Return the distinct (`driver_name`, `squad`) pairs."""
    squad = concat_ws(" ", "season_id", "team_name").alias("squad")
    return drivers.filter(has_text("team_name")).select("driver_name", squad).distinct()


def find_teammate_groups(drivers: DataFrame) -> DataFrame:
    """Return each driver's connected component and number of direct `teammates`."""
    members = stage(get_squad_members(drivers))
    squad_roots = members.groupBy("squad").agg(F.min("driver_name").alias("anchor"))
    components = connected_components(
        join_lookup(members, squad_roots, ["squad"]).drop("squad")
    )
    driver_components = stage(
        drivers.select("driver_name")
        .distinct()
        .join(components.toDF("driver_name", "component"), "driver_name", "left")
        .withColumn("component", coalesce("component", "driver_name"))
    )
    component_sizes = driver_components.groupBy("component").agg(
        F.min("driver_name").alias("group_name"), count("*").alias("group_size")
    )
    return (
        join_lookup(driver_components, component_sizes, ["component"])
        .join(count_teammates(members), "driver_name", "left")
        .select("driver_name", "group_name", "group_size", "teammates")
        .fillna(0, "teammates")
    )


def count_teammates(
    members: DataFrame, pairwise_limit: int = MAX_PAIRWISE_SQUAD_SIZE
) -> DataFrame:
    """Count each driver's distinct teammates.

    Only squads of at most `pairwise_limit` drivers are self-joined. Drivers in the same set of
    larger squads share a fingerprint (`circle`), and those squads are expanded once per
    fingerprint rather than once per driver.
    """
    members_with_size = join_lookup(
        members, members.groupBy("squad").count(), ["squad"]
    )
    is_small = col("count") <= pairwise_limit
    teammates = members.toDF("mate", "squad")
    pairs = members_with_size.filter(is_small).join(teammates, "squad")
    counts = []

    large_squads, large_membership_count = stage_and_count(
        members_with_size.filter(~is_small)
    )
    if large_membership_count:
        hashes = [bit_xor(xxhash64(lit(seed), "squad")) for seed in (1, 2)]
        groups = stage(
            large_squads.groupBy("driver_name").agg(array(*hashes).alias("circle"))
        )
        group_squads = (
            large_squads.join(groups, "driver_name")
            .select("circle", "squad")
            .distinct()
        )
        group_teammates = (
            group_squads.join(teammates, "squad").select("circle", "mate").distinct()
        )
        counts.append(
            join_lookup(groups, group_teammates.groupBy("circle").count(), ["circle"])
        )
        pairs = pairs.join(groups, "driver_name", "left")
        pairs = pairs.join(group_teammates, ["circle", "mate"], "left_anti")

    counts.append(
        pairs.groupBy("driver_name").agg(count_distinct("mate").alias("count"))
    )
    count_excluding_self = F.sum("count") - 1
    return (
        union_by_name(counts)
        .groupBy("driver_name")
        .agg(count_excluding_self.alias("teammates"))
    )


def compute_winner_distances(archive: Archive) -> DataFrame:
    """Return each driver's nearest race winner in the teammate graph and the distance to them.

    Runs a multi-source breadth-first search from all winners. Each frontier holds the drivers first
    visited at the current distance, and the search stops when the frontier is empty.
    """
    edges = get_squad_members(archive.drivers)
    winners = archive.with_driver(archive.race_entries().filter(col("position") == 1))
    frontier, frontier_size = stage_and_count(
        winners.select(
            "driver_name", col("driver_name").alias("nearest_winner")
        ).distinct()
    )
    distance = 0
    visited = frontier.withColumn("distance", lit(distance))
    nearest_winner = F.min("nearest_winner").alias("nearest_winner")
    with resident(edges, "driver_name") as join_squads, resident(
        edges, "squad"
    ) as join_members:
        while frontier_size:
            distance += 1
            frontier_squads = join_squads(frontier).groupBy("squad").agg(nearest_winner)
            neighbors = (
                join_members(frontier_squads).groupBy("driver_name").agg(nearest_winner)
            )
            frontier, frontier_size = stage_and_count(
                neighbors.join(visited, "driver_name", "left_anti")
            )
            visited = union_by_name(
                [visited, frontier.withColumn("distance", lit(distance))]
            )
            if distance % _BFS_LEVELS_PER_STAGE == 0:
                visited = stage(visited)
    all_drivers = archive.drivers.select("driver_name").distinct()
    return all_drivers.join(visited, "driver_name", "left").select(
        "driver_name", "distance", "nearest_winner"
    )
