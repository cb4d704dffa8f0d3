"""Career analyses over races in date order, keyed by driver name across seasons and series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array_size, col, get, lit

from lapledger.functions.scoring import POINTS_SCALE
from lapledger.operators.ordered import (
    collapse_runs,
    row_number,
    ordered_scan,
    streak_length,
    trailing_values,
)
from lapledger.plans.archive import Archive
from lapledger.runtime import stage

FORM_RACES = 5

_CAREER_ORDER = ["date", "season_id", "race_id", "position"]


def compute_recent_form(archive: Archive) -> DataFrame:
    """Compute the previous finish, five-race rolling average and scoring streak for each start."""
    starts = archive.with_driver(archive.race_entries())
    starts = stage(starts.select("driver_name", *_CAREER_ORDER))
    position = col("position")
    career = ordered_scan(
        starts,
        ["driver_name"],
        _CAREER_ORDER,
        start_no=row_number(),
        recent=trailing_values(position, FORM_RACES),
        scoring_streak=streak_length(position <= len(POINTS_SCALE)),
    )
    rolling_sum = aggregate("recent", lit(0.0), lambda acc, x: acc + x)
    return career.select(
        "driver_name",
        "start_no",
        "season_id",
        "race_id",
        "position",
        get("recent", 1).alias("previous_position"),
        (rolling_sum / array_size("recent")).alias("form"),
        "scoring_streak",
    )


def compute_team_stints(archive: Archive) -> DataFrame:
    """Group a driver's consecutive races for a team into stints, each valid until the next starts."""
    starts = archive.with_names(archive.race_entries())
    starts = stage(starts.select("driver_name", "constructor_name", *_CAREER_ORDER))
    return collapse_runs(
        starts, ["driver_name"], _CAREER_ORDER, "constructor_name"
    ).select(
        "driver_name",
        col("run_no").alias("stint_no"),
        "constructor_name",
        col("length").alias("races"),
        col("first_at").alias("valid_from"),
        col("last_at").alias("last_race"),
        col("next_at").alias("valid_to"),
    )
