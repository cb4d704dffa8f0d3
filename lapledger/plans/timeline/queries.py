"""Entry points that run the position log analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.timeline import running_order
from lapledger.plans.timeline.incidents import find_incidents
from lapledger.plans.timeline.passes import count_passes
from lapledger.sources.tables import read_input


def position_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the position log into the intervals during which each car held each position."""
    return running_order.compute_position_stints(
        read_input(spark, data_dir, "feed_positions")
    )


def time_in_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lead stints and total time in the lead for each session's leaders."""
    return running_order.compute_time_in_lead(
        read_input(spark, data_dir, "feed_positions")
    )


def running_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every car's position as of the end of each quarter of a session."""
    return running_order.build_quarter_snapshots(
        read_input(spark, data_dir, "feed_positions")
    )


def late_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order updates per session and whether they change final positions."""
    return running_order.audit_late_updates(
        read_input(spark, data_dir, "feed_positions")
    )


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each car passed and was passed in each session."""
    return count_passes(read_input(spark, data_dir, "feed_positions"))


def detect_race_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and classify retirements, stoppages and feed faults in the position log."""
    return find_incidents(
        read_input(spark, data_dir, "feed_positions"),
        read_input(spark, data_dir, "feed_sessions"),
    )
