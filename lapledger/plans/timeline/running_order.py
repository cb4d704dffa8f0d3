"""Running order over time: position stints, time in the lead, snapshots and late updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from lapledger.operators.joins import ShuffledJoin
from lapledger.operators.keyed import union_by_name
from lapledger.operators.ordered import collapse_runs, running_max, ordered_scan_parts
from lapledger.plans.timeline.updates import CAR, TIME_ORDER, usable
from lapledger.runtime import run_with_metrics, stage

_QUARTERS = (1, 2, 3, 4)


def compute_position_stints(updates: DataFrame) -> DataFrame:
    """Return the intervals during which each car held each position. The last is open-ended."""
    return collapse_runs(
        usable(updates), CAR, TIME_ORDER, "position", drop_copies=True
    ).select(
        *CAR,
        col("run_no").alias("stint_no"),
        "position",
        col("first_at").alias("started_at"),
        col("next_at").alias("ended_at"),
        col("length").alias("updates"),
    )


def compute_time_in_lead(updates: DataFrame) -> DataFrame:
    """Return each leader's stint count and total lead time. The last stint runs to session end."""
    leader_updates = usable(updates).filter(col("position") == 1)
    lead_stints = collapse_runs(
        leader_updates, ["session_key"], TIME_ORDER, "driver_number", drop_copies=True
    )
    start = unix_micros("first_at")
    end = unix_micros("next_at")
    car_stats = lead_stints.groupBy(*CAR).agg(
        F.sum(end - start).alias("ended_spells"),
        F.max(when(end.isNull(), start)).alias("last_spell_start"),
        count("*").alias("spells"),
    )
    session_ends = (
        usable(updates)
        .groupBy("session_key")
        .agg(F.max("recorded_at").alias("session_end"))
    )
    last_stint_micros = unix_micros("session_end") - col("last_spell_start")
    return car_stats.join(session_ends, "session_key").select(
        *CAR,
        (zeroifnull("ended_spells") + zeroifnull(last_stint_micros)).alias(
            "lead_micros"
        ),
        "spells",
        last_stint_micros.isNotNull().alias("led_last"),
    )


def build_quarter_snapshots(updates: DataFrame) -> DataFrame:
    """Return every car's latest position at the end of each quarter of its session.

    The four as-of lookups are aggregated in a single pass, so the log is neither replicated nor
    sorted by time. The aggregation still sorts each task's rows by car, so the join repartitions
    the log to bound the rows per task.
    """
    valid_updates = usable(updates).withColumn("at", unix_micros("recorded_at"))
    session_bounds = valid_updates.groupBy("session_key").agg(
        F.min("at").alias("start"),
        F.max("at").alias("stop"),
        count("*").alias("updates"),
    )
    session_bounds, metrics = run_with_metrics(
        stage, session_bounds, updates=zeroifnull(F.sum("updates"))
    )
    cutoffs = {
        q: expr(f"start + (stop - start) * {q} div {len(_QUARTERS)}") for q in _QUARTERS
    }
    snapshots = [
        struct(
            lit(quarter).alias("quarter_no"),
            timestamp_micros(cutoff).alias("snapshot_at"),
            F.max(when(col("at") <= cutoff, struct("at", "seq", "position"))).alias(
                "latest"
            ),
        )
        for quarter, cutoff in cutoffs.items()
    ]
    return (
        ShuffledJoin(valid_updates, ["session_key"])
        .join(valid_updates, session_bounds.drop("updates"), metrics["updates"])
        .groupBy(*CAR, "start", "stop")
        .agg(array(*snapshots).alias("snapshots"))
        .select(*CAR, inline_outer("snapshots"))
        .dropna(subset="latest")
        .select(
            "session_key",
            "quarter_no",
            "driver_number",
            "snapshot_at",
            "latest.position",
        )
    )


def audit_late_updates(updates: DataFrame) -> DataFrame:
    """Count each session's out-of-order updates and the cars whose final position they change."""
    valid_updates = usable(updates).withColumn("at", unix_micros("recorded_at"))
    max_event_time = running_max(col("at"))
    parts = ordered_scan_parts(
        valid_updates, ["session_key"], ["seq"], drop_copies=True, newest=max_event_time
    )
    return union_by_name(map(_summarise_lateness, parts))


def _summarise_lateness(arrivals: DataFrame) -> DataFrame:
    lateness = col("newest") - col("at")
    last_by_arrival = max_by("position", "seq")
    last_by_event_time = max_by("position", struct("at", "seq"))
    car_stats = arrivals.groupBy(*CAR).agg(
        count("*").alias("updates"),
        count_if(lateness > 0).alias("late"),
        F.max(lateness).alias("late_by"),
        (last_by_arrival != last_by_event_time).alias("disputed"),
    )
    return car_stats.groupBy("session_key").agg(
        F.sum("updates").alias("updates"),
        F.sum("late").alias("late_updates"),
        F.max("late_by").alias("max_late_micros"),
        count_if("disputed").alias("disputed_drivers"),
    )
