"""Query entry points for teammate graph analyses and driver ratings."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.archive import Archive
from lapledger.plans.ratings import teammates
from lapledger.plans.ratings.effects import fit_effects
from lapledger.plans.ratings.elo import compute_yearly_ratings
from lapledger.plans.ratings.prestige import compute_pagerank
from lapledger.plans.ratings.strengths import fit_strengths
from lapledger.plans.reports.duels import count_qualifying_duels


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers by connected component of the teammate graph."""
    return teammates.find_teammate_groups(Archive.read(spark, data_dir).drivers)


def distance_to_a_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's shortest distance to a race winner in the teammate graph."""
    return teammates.compute_winner_distances(Archive.read(spark, data_dir))


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly driver Elo ratings from pairwise race results."""
    return compute_yearly_ratings(Archive.read(spark, data_dir))


def qualifying_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bradley-Terry driver strengths to qualifying duels between teammates."""
    return fit_strengths(count_qualifying_duels(Archive.read(spark, data_dir)))


def driver_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drivers with PageRank, which gives more weight to beating strong drivers."""
    return compute_pagerank(Archive.read(spark, data_dir))


def driver_and_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate driver and team effects on race results."""
    return fit_effects(Archive.read(spark, data_dir))
