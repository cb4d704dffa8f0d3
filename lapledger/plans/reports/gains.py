"""Position changes between qualifying and the race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapledger.functions.scoring import places_gained
from lapledger.operators.rankings import match_quali_and_race_entries
from lapledger.plans.archive import Archive
from lapledger.runtime import fits_broadcast

DEFAULT_TRACK = "Monaco"
TOP_COUNT = 10

_PILOT_SAMPLE_FRACTION = 0.01
_NAME_COLUMNS = ("driver_name", "constructor_name")
_POSITION_COLUMNS = ("quali_position", "race_position", "positions_gained")


def _compute_position_changes(archive: Archive, meetings: DataFrame) -> DataFrame:
    entries = archive.with_names(
        match_quali_and_race_entries(archive.with_whole_lists(meetings))
    )
    return entries.withColumn("positions_gained", places_gained())


def get_position_changes_at_track(
    archive: Archive, track: str = DEFAULT_TRACK
) -> DataFrame:
    """Return qualifying and race positions at `track`, ordered by qualifying position.

    Drivers must have both positions to be included. Only that track's lists are decoded.
    """
    return (
        _compute_position_changes(archive, archive.meetings_at(track))
        .select(
            "season_id", "race_id", "track_name", *_NAME_COLUMNS, *_POSITION_COLUMNS
        )
        .orderBy("quali_position", "season_id", "race_id", "race_position")
    )


def get_largest_gains(archive: Archive, count: int = TOP_COUNT) -> DataFrame:
    """Return the `count` largest single-race position gains, breaking ties by name.

    If the drivers table is too large to broadcast, a sample of meetings provides a lower bound on
    the top `count` gains. Smaller gains cannot be in the result, so they are filtered out before
    the shuffles.
    """
    gain = col("positions_gained")

    def select_top_gains(df: DataFrame) -> DataFrame:
        names = (*_NAME_COLUMNS, "track_name")
        ranked = df.select(*names, *_POSITION_COLUMNS).orderBy(
            gain.desc(), *names, "quali_position"
        )
        return ranked.limit(count)

    changes = _compute_position_changes(archive, archive.meetings_with_track())
    if not fits_broadcast(archive.drivers):
        sample = archive.with_meetings(
            archive.race_results.sample(_PILOT_SAMPLE_FRACTION, seed=0)
        )
        sample_top = select_top_gains(
            _compute_position_changes(archive, sample.meetings_with_track())
        )
        row_count, min_gain = sample_top.agg(F.count("*"), F.min(gain)).first()
        if row_count == count:
            changes = changes.filter(gain >= lit(min_gain))
    return select_top_gains(changes)
