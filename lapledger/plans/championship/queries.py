"""Entry points that run the archive analyses on a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.archive import Archive
from lapledger.plans.championship import (
    careers,
    conversion,
    progression,
    rankings,
    rivalries,
)


def championship_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings after each race of every season."""
    rounds = progression.build_championship_rounds(
        Archive.read(spark, data_dir).race_results
    )
    return progression.compute_standings_by_round(rounds)


def title_deciding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round in which each season's title was mathematically decided."""
    rounds = progression.build_championship_rounds(
        Archive.read(spark, data_dir).race_results
    )
    return progression.find_title_deciding_rounds(rounds)


def season_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's final driver rankings, breaking ties on points by countback."""
    return rankings.rank_with_countback(Archive.read(spark, data_dir))


def rescored_standings(
    spark: SparkSession,
    data_dir: str,
    other_scale: Sequence[int] = rankings.TOP_SIX_SCALE,
) -> DataFrame:
    """Return each season's standings under `other_scale`, with each driver's change in rank."""
    return rankings.compare_points_scales(Archive.read(spark, data_dir), other_scale)


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, wins and podiums by year, team and driver, with subtotals and career totals."""
    return rankings.rollup(Archive.read(spark, data_dir))


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's recent form and scoring streak at every race of their career."""
    return careers.compute_recent_form(Archive.read(spark, data_dir))


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team history as stints with validity dates."""
    return careers.compute_team_stints(Archive.read(spark, data_dir))


def position_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of race positions for each qualifying position."""
    return conversion.compute_position_transitions(
        Archive.read(spark, data_dir).race_results
    )


def circuit_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well qualifying predicts the race result at each circuit."""
    return conversion.compute_circuit_predictability(
        Archive.read(spark, data_dir).race_results
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of drivers who have raced each other."""
    return rivalries.records(Archive.read(spark, data_dir))
