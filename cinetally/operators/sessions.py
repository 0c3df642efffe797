"""Sessionization: split events into sessions wherever inactivity exceeds a gap.

Events in the same gap-length tumbling window (a slot) always share a session. Callers therefore
pre-aggregate events by `time_slot` and sessionize the resulting spans. The window functions then
process at most one row per key and slot, however many events the key has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when


def time_slot(seconds_col: str, gap: int) -> Column:
    """Return the index of the `gap`-second slot that contains a timestamp."""
    return floor(col(seconds_col) / gap).alias("slot")


def span_bounds(
    start_col: str = "started_at", end_col: str = "ended_at"
) -> list[Column]:
    """Return `started_at` and `ended_at` aggregates that cover a group's timestamps or spans."""
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]


def number_sessions(spans: DataFrame, key: str, gap: int) -> DataFrame:
    """Add a 1-based `session_no` per key to spans bounded by `started_at` and `ended_at`.

    A span opens a new session if it starts more than `gap` after all earlier spans have ended.
    Spans may overlap or contain each other.
    """
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(col("started_at") - prev_max_end <= gap, 0).otherwise(1)
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.sum("_opens").over(window))
        .drop("_opens")
    )
