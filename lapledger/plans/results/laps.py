"""Analyses of the result files' timing columns, which the season load does not store.

A meeting's best lap or winning time is aggregated and joined back rather than computed over a
window, so a skewed track key never sends all its rows to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    median,
    min_by,
    row_number,
    struct,
    substring,
    when,
)

from lapledger.functions.timing import gap_ms, lap_time_ms, laps_down, race_time_ms
from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import first_row_per_key

SEGMENTS = ("q1", "q2", "q3")
RECORD_PLACES = 3

_MEETING_KEY = ["season_id", "track"]


def compute_qualifying_gaps(lines: DataFrame) -> DataFrame:
    """Return each line's segment times, best lap and gap to the meeting's fastest lap."""
    segment_times = [
        lap_time_ms(segment).alias(f"{segment}_ms") for segment in SEGMENTS
    ]
    lap_times = (
        lines.dropna(subset="track")
        .select("line_id", *_MEETING_KEY, "driver", *segment_times)
        .withColumn("best_ms", least(*[f"{segment}_ms" for segment in SEGMENTS]))
    )
    fastest_laps = lap_times.groupBy(*_MEETING_KEY).agg(
        F.min("best_ms").alias("fastest_ms")
    )
    return join_lookup(lap_times, fastest_laps, _MEETING_KEY, "left").select(
        *lap_times.columns, (col("best_ms") - col("fastest_ms")).alias("gap_ms")
    )


def parse_finish_times(lines: DataFrame) -> DataFrame:
    """Parse `time_retired` into an outcome, laps down, a gap and a total race time."""
    parsed = lines.dropna(subset="track").select(
        "line_id",
        *_MEETING_KEY,
        substring("time_retired", 1, 3).alias("mark"),
        race_time_ms("time_retired").alias("own_ms"),
        gap_ms("time_retired").alias("behind_ms"),
        laps_down("time_retired").alias("laps_down"),
    )
    race_time = col("own_ms")
    gap = col("behind_ms")
    status_code = col("mark")
    winners = (
        parsed.filter(race_time.isNotNull())
        .groupBy(*_MEETING_KEY)
        .agg(min_by(race_time, "line_id").alias("winner_ms"))
    )
    outcome = (
        when(race_time.isNotNull(), "winner")
        .when(gap.isNotNull(), "gap")
        .when(col("laps_down").isNotNull(), "lapped")
        .when(status_code.isin("DNF", "DNS", "DSQ"), status_code)
        .otherwise("unknown")
    )
    return join_lookup(parsed, winners, _MEETING_KEY, "left").select(
        "line_id",
        outcome.alias("outcome"),
        "laps_down",
        when(race_time.isNotNull(), 0).otherwise(gap).alias("gap_ms"),
        coalesce(race_time, gap + col("winner_ms")).alias("total_ms"),
    )


def compute_teammate_gaps(lines: DataFrame) -> DataFrame:
    """Compute the median qualifying gap for each pair of teammates in a season.

    Laps are compared in the last segment in which both drivers set a time, as the track is
    faster in later segments. Drivers are paired only within the same team and meeting.
    """
    lap_times = lines.dropna(subset=["track", "driver", "team"]).select(
        "line_id",
        *_MEETING_KEY,
        "driver",
        "team",
        *[lap_time_ms(q).alias(q) for q in SEGMENTS],
    )
    entries = first_row_per_key(lap_times, [*_MEETING_KEY, "driver"], "line_id")
    join_keys = [*_MEETING_KEY, "team"]
    left, right = (
        entries.select(*join_keys, struct("driver", *SEGMENTS).alias(side))
        for side in "ab"
    )
    gap = coalesce(*[col(f"a.{q}") - col(f"b.{q}") for q in reversed(SEGMENTS)])
    driver1 = col("a.driver")
    driver2 = col("b.driver")
    return (
        join_lookup(left, right, join_keys)
        .filter((driver1 < driver2) & gap.isNotNull())
        .groupBy(
            "season_id", "team", driver1.alias("driver1"), driver2.alias("driver2")
        )
        .agg(
            count("*").alias("meetings"),
            count_if(gap < 0).alias("driver1_faster"),
            median(gap).alias("median_gap_ms"),
        )
    )


def find_lap_records(lines: DataFrame, top_n: int = RECORD_PLACES) -> DataFrame:
    """Return the fastest drivers at each track, ranked by their best race lap.

    Spark limits each track to `top_n` rows per task before the window's shuffle.
    """
    laps = lines.select(
        "track",
        "driver",
        lap_time_ms("fastest_lap_time").alias("lap_ms"),
        "season_id",
        "line_id",
    ).dropna()
    personal_bests = first_row_per_key(
        laps, ["track", "driver"], struct("lap_ms", "line_id")
    )
    track_window = Window.partitionBy("track").orderBy("lap_ms", "line_id")
    return (
        personal_bests.withColumn("place", row_number().over(track_window))
        .filter(col("place") <= top_n)
        .select(
            "track",
            col("place").cast("long"),
            "driver",
            "lap_ms",
            "season_id",
            "line_id",
        )
    )
