"""Bradley-Terry strengths fitted to teammate duels, which control for the car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapledger.operators.joins import ShuffledJoin, resident
from lapledger.runtime import IterationScope, stage

ITERATIONS = 20


def fit_strengths(duels: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit each driver's `strength` s, where i beats j with probability s(i) / (s(i) + s(j)).

    Uses the update from Hunter, "MM algorithms for generalized Bradley-Terry models" (2004). A
    prior of one win and one loss against a strength-1 opponent keeps strengths positive and finite.
    """
    directed_duels = duels.filter(col("driver1") != col("driver2")).selectExpr(
        "driver1_ahead + driver2_ahead AS met",
        "stack(2, driver1, driver2, driver1_ahead, driver2, driver1, driver2_ahead)"
        " AS (driver_name, opponent, won)",
    )
    pair_aggs = F.sum("met").alias("met"), F.sum("won").alias("won")
    pairs = stage(directed_duels.groupBy("driver_name", "opponent").agg(*pair_aggs))
    s_i, s_j = col("own"), col("other")
    new_strength = (F.sum("won") + 1) / (
        2 / (F.max(s_i) + 1) + F.sum(col("met") / (s_i + s_j))
    )
    driver_aggs = F.sum("met").alias("duels"), F.sum("won").alias("wins")

    scope = IterationScope(pairs.sparkSession)
    driver_join = ShuffledJoin(pairs, ["driver_name"])
    with resident(pairs, "opponent") as join_pairs:
        drivers = pairs.groupBy("driver_name").agg(
            *driver_aggs, lit(1.0).alias("strength")
        )
        for _ in range(iterations):
            strengths = drivers.select("driver_name", "strength")
            opponent_strengths = join_pairs(strengths.toDF("opponent", "other"))
            with scope.step():
                drivers = stage(
                    driver_join.join(
                        opponent_strengths, strengths.toDF("driver_name", "own")
                    )
                    .groupBy("driver_name")
                    .agg(*driver_aggs, new_strength.alias("strength"))
                )
    return drivers
