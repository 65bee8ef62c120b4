"""As-of (point-in-time) join: match each event to the state of its key at the event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, floor, struct

from reelyard.functions.times import epoch_seconds


def state_as_of(
    events: DataFrame,
    changes: DataFrame,
    key_col: str,
    time_col: str,
    slot_seconds: int = 600,
) -> DataFrame:
    """Return ``(key_col, time_col, state)`` per distinct event: the latest state at or before it, or null.

    ``changes`` has the columns ``key_col``, ``time_col`` and ``state``; timestamp ties resolve to the
    greatest state. Rows are partitioned into time slots so that no task sorts a hot key's full history.
    An event uses the latest change so far in its own slot, falling back to the latest from earlier slots.
    """
    timestamped_changes = changes.select(
        key_col, time_col, struct(time_col, "state").alias("change")
    )
    timeline = (
        events.select(key_col, time_col)
        .unionByName(timestamped_changes, allowMissingColumns=True)
        .groupBy(key_col, time_col)
        .agg(
            F.max("change").alias("change"),
            bool_or(col("change").isNull()).alias("asked"),
        )
        .withColumn("slot", floor(epoch_seconds(col(time_col)) / slot_seconds))
    )
    preceding_slots_window = (
        Window.partitionBy(key_col)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_end_states = timeline.groupBy(key_col, "slot").agg(
        F.max("change").alias("closing")
    )
    slot_start_states = slot_end_states.select(
        key_col, "slot", F.max("closing").over(preceding_slots_window).alias("opening")
    )
    forward_filled = timeline.withColumn(
        "latest",
        F.max("change").over(Window.partitionBy(key_col, "slot").orderBy(time_col)),
    )
    event_states = forward_filled.filter("asked").join(
        slot_start_states, [key_col, "slot"]
    )
    return event_states.select(
        key_col, time_col, coalesce("latest", "opening")["state"].alias("state")
    )
