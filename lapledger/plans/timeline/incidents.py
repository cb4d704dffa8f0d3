"""Detect anomalies in the position log and classify them as track events or feed faults.

| incident     | cause | signal                                                                    |
|--------------|-------|---------------------------------------------------------------------------|
| retirement   | track | in a race, a car drops far below its best position and ends near the back |
| stoppage     | track | a long gap in updates, after which cars resume in their prior positions   |
| outage       | feed  | a long gap in updates, after which several cars have jumped position      |
| corrupt_data | feed  | minutes in which most updates have a null driver or an invalid position   |
| late_data    | feed  | minutes in which most updates arrived after ones recorded much later      |
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    lit,
    max_by,
    median,
    rank,
    row_number,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import first_row_per_key, union_by_name
from lapledger.operators.ordered import lag_value
from lapledger.plans.timeline.updates import (
    CAR,
    is_bad_position,
    with_previous_position,
)
from lapledger.runtime import stage

_MINUTE_MICROS = 60_000_000
_TRACK_INCIDENTS = ("retirement", "stoppage")


@dataclass(frozen=True)
class IncidentThresholds:
    """Thresholds for incident detection."""

    # A feed gap must last at least this long, and at least this multiple of the session's median gap.
    silence_seconds: int = 600
    silence_factor: float = 8.0
    # Minimum number of cars that jump two or more positions for a gap to count as an outage.
    jumped_cars: int = 2
    # A retirement candidate ends at least this many positions behind its best. Several drops are
    # required, because a single jump is more likely a gap in the feed.
    places_lost: int = 3
    losing_moves: int = 2
    # A candidate has retired if it ends behind this fraction of the field and regained positions only
    # from other candidates. Each running car still behind it adds this many to the required loss.
    back_of_field: float = 0.75
    places_per_runner: int = 3
    # Minimum faulty updates to flag a minute, and minimum delay for an update to count as late.
    faulty_updates: int = 3
    late_minutes: int = 2


def find_incidents(
    updates: DataFrame,
    sessions: DataFrame,
    thresholds: IncidentThresholds = IncidentThresholds(),
) -> DataFrame:
    """Return one row per detected incident.

    `magnitude` is the positions lost, the gap duration in seconds or the number of faulty updates.
    `driver_number` is set for retirements only.
    """
    transitions = stage(
        with_previous_position(updates, last_heard=lag_value(_minute_bucket()))
    )
    corrupt_updates = (
        updates.dropna(subset="recorded_at").filter(_is_corrupt()).distinct()
    )
    timestamped_updates = union_by_name([transitions, corrupt_updates])
    minute_stats = stage(_aggregate_by_minute(timestamped_updates))
    session_names = first_row_per_key(
        sessions.select("session_key", "seq", "session_name"), ["session_key"], "seq"
    )
    incident = col("incident")
    incidents = union_by_name(
        [
            _detect_retirements(transitions, thresholds),
            _detect_feed_gaps(minute_stats, transitions, thresholds),
            _detect_fault_intervals(
                _with_late_counts(minute_stats, timestamped_updates, thresholds),
                thresholds,
            ),
        ]
    )
    return (
        incidents.join(session_names, "session_key", "left")
        .filter((incident != "retirement") | _is_race(col("session_name")))
        .select(
            "session_key",
            "session_name",
            "incident",
            when(incident.isin(*_TRACK_INCIDENTS), "track")
            .otherwise("feed")
            .alias("cause"),
            "driver_number",
            "started_at",
            "ended_at",
            col("magnitude").cast("long"),
        )
    )


def _is_race(session_name: Column) -> Column:
    return session_name.rlike("(?i)race|sprint") & ~session_name.rlike(
        "(?i)qualifying|shootout"
    )


def _is_corrupt() -> Column:
    return is_bad_position() | col("driver_number").isNull()


def _minute_bucket() -> Column:
    return floor(unix_micros("recorded_at") / _MINUTE_MICROS).alias("minute")


def _aggregate_by_minute(updates: DataFrame) -> DataFrame:
    """Aggregate by session and minute, so a session's window size is bounded by its duration."""
    return updates.groupBy("session_key", _minute_bucket()).agg(
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        F.count("*").alias("updates"),
        count_if(_is_corrupt()).alias("corrupt"),
        F.min("seq").alias("first_seq"),
    )


def _detect_retirements(
    transitions: DataFrame, thresholds: IncidentThresholds
) -> DataFrame:
    position = col("position")
    prev_position = col("held")
    update = struct("recorded_at", "seq", "position")
    car_stats = transitions.groupBy(*CAR).agg(
        max_by(update, struct(-position, update)).alias("peak"),
        F.max(update).alias("last"),
    )
    field_sizes = car_stats.groupBy("session_key").agg(F.count("*").alias("cars"))
    position_losses = (
        join_lookup(transitions.filter(position > prev_position), car_stats, CAR)
        .filter(update > col("peak"))
        .groupBy(*CAR)
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            F.max(col("last.position") - col("peak.position")).alias("magnitude"),
            F.count("*").alias("moves"),
            F.max("last.position").alias("position"),
            F.max(position).alias("worst"),
        )
    )
    position_desc_window = Window.partitionBy("session_key").orderBy(position.desc())
    running_cars_behind = col("cars") - position - col("sliders_behind")
    min_places_lost = (
        thresholds.places_lost + thresholds.places_per_runner * running_cars_behind
    )
    return (
        position_losses.filter(col("magnitude") >= thresholds.places_lost)
        .filter(col("moves") >= thresholds.losing_moves)
        .withColumn("sliders_behind", rank().over(position_desc_window) - 1)
        .filter("worst - position <= sliders_behind")
        .join(field_sizes, "session_key")
        .filter(position > thresholds.back_of_field * col("cars"))
        .filter(col("magnitude") >= min_places_lost)
        .withColumn("incident", lit("retirement"))
    )


def _detect_feed_gaps(
    minute_stats: DataFrame, transitions: DataFrame, thresholds: IncidentThresholds
) -> DataFrame:
    session_window = Window.partitionBy("session_key")
    gap_seconds = col("magnitude")
    gaps = (
        minute_stats.select(
            "session_key",
            "minute",
            lag("last_at").over(session_window.orderBy("minute")).alias("started_at"),
            col("first_at").alias("ended_at"),
        )
        .withColumn("magnitude", unix_seconds("ended_at") - unix_seconds("started_at"))
        .withColumn("usual", median(gap_seconds).over(session_window))
        .filter(gap_seconds >= thresholds.silence_seconds)
        .filter(gap_seconds >= thresholds.silence_factor * col("usual"))
    )
    # A missed position change shows up in the car's first update after the gap, however much later.
    jumps = transitions.filter(F.abs(col("position") - col("held")) > 1).select(
        *CAR, "last_heard", _minute_bucket().alias("heard_again")
    )
    jumped_car_counts = (
        join_lookup(jumps, gaps.select("session_key", "minute"), ["session_key"])
        .filter("last_heard < minute AND minute <= heard_again")
        .groupBy("session_key", "minute")
        .agg(count_distinct("driver_number").alias("jumped"))
    )
    is_outage = col("jumped") >= thresholds.jumped_cars
    return gaps.join(jumped_car_counts, ["session_key", "minute"], "left").withColumn(
        "incident", when(is_outage, "outage").otherwise("stoppage")
    )


def _with_late_counts(
    minute_stats: DataFrame, updates: DataFrame, thresholds: IncidentThresholds
) -> DataFrame:
    """Add `late`: the count of updates that arrived after one at least `late_minutes` buckets newer."""
    join_keys = ["session_key", "minute"]
    later_minutes_window = (
        Window.partitionBy("session_key")
        .orderBy(desc("minute"))
        .rangeBetween(Window.unboundedPreceding, -thresholds.late_minutes)
    )
    deadlines = minute_stats.select(
        *join_keys, F.min("first_seq").over(later_minutes_window).alias("deadline")
    )
    late_counts = (
        join_lookup(
            updates.select("session_key", _minute_bucket(), "seq"), deadlines, join_keys
        )
        .filter("seq > deadline")
        .groupBy(join_keys)
        .agg(F.count("*").alias("late"))
    )
    return minute_stats.join(late_counts, join_keys, "left")


def _detect_fault_intervals(
    minute_stats: DataFrame, thresholds: IncidentThresholds
) -> DataFrame:
    """Merge consecutive minutes with the same fault type into intervals."""
    corrupt_count = col("corrupt")
    late_count = col("late")

    def meets_fault_threshold(count: Column) -> Column:
        return (count >= thresholds.faulty_updates) & (2 * count > col("updates"))

    fault_type = when(meets_fault_threshold(corrupt_count), "corrupt_data").when(
        meets_fault_threshold(late_count), "late_data"
    )
    incident_window = Window.partitionBy("session_key", "incident").orderBy("minute")
    fault_count = when(col("incident") == "corrupt_data", corrupt_count).otherwise(
        late_count
    )
    return (
        minute_stats.withColumn("incident", fault_type)
        .dropna(subset="incident")
        .withColumn("stretch", col("minute") - row_number().over(incident_window))
        .groupBy("session_key", "incident", "stretch")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum(fault_count).alias("magnitude"),
        )
    )
