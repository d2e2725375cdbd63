"""Order-dependent calculations that never sort a whole group in one task.

A group is split into consecutive slices. Each slice is scanned independently, and one partial
aggregate per slice carries the result over to the slices after it.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextreel.functions.clock import to_micros, micros_between
from nextreel.operators.partitioning import union_by_name, task_count
from nextreel.sources.scratch import materialize


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


# Maps each aggregate name to its function and the function that combines two partial results.
_RUNNING_AGGREGATES: dict[str, tuple[Callable, Callable]] = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, _add),
}


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the ``min``, ``max`` or ``sum`` of ``value`` over the preceding rows of the group.

    The current row is excluded, and null values are skipped. ``keys`` must not be null.
    ``slice_by`` must be non-decreasing along ``order``, with few rows of a group sharing each
    value. Without it, slices come from range partitioning, whose sampling costs an extra pass.
    """
    aggregate, combine = _RUNNING_AGGREGATES[agg_name]
    if slice_by is None:
        range_partitioned = rows.repartitionByRange(
            task_count(rows.sparkSession), *keys, *order
        )
        # Sampled range bounds are nondeterministic, so materialize before two branches use them.
        sliced = materialize(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )
    else:
        sliced = rows.withColumn("_slice", slice_by)

    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices_agg = aggregate("_total").over(
        preceding_window.partitionBy(*keys).orderBy("_slice")
    )
    carry_over = (
        sliced.groupBy(*keys, "_slice")
        .agg(aggregate(value).alias("_total"))
        .select(*keys, "_slice", preceding_slices_agg.alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    within_slice_agg = aggregate(value).over(
        preceding_window.partitionBy(*keys, "_slice").orderBy(*order)
    )
    return (
        sliced.withColumn("_own", within_slice_agg)
        .join(carry_over, [*keys, "_slice"], "left")
        .select(*rows.columns, combine(F.col("_own"), F.col("_carried")).alias(name))
    )


def with_next_event(
    rows: DataFrame,
    time_col: str,
    events: DataFrame,
    event_fields: Sequence[str],
    keys: Sequence[str],
    *,
    strictly_after: bool,
) -> DataFrame:
    """Add ``next_event``, the group's first event at or after ``time_col`` (a forward as-of join).

    With ``strictly_after``, events at exactly that time are excluded. ``next_event`` is a struct
    of ``event_fields``, or null if no event follows. The first field is the event's time and the
    others break ties. Work is linear in the rows of both sides.
    """
    lookup_times = rows.select(*keys, time_col).distinct()
    event_structs = events.select(
        *keys,
        F.col(event_fields[0]).alias(time_col),
        F.struct(*event_fields).alias("_event"),
    )
    timeline = (
        union_by_name([lookup_times.withColumn("_asked", F.lit(True)), event_structs])
        .groupBy(*keys, time_col)
        .agg(F.min("_event").alias("_event"), F.max("_asked").alias("_asked"))
    )
    with_later_event = with_running_aggregate(
        timeline, "_later", "min", F.col("_event"), keys, [F.desc(time_col)]
    )
    next_event = F.col("_later") if strictly_after else F.coalesce("_event", "_later")
    matches = with_later_event.filter("_asked").select(
        *keys, time_col, next_event.alias("next_event")
    )
    return rows.join(
        matches.filter("next_event IS NOT NULL"), [*keys, time_col], "left"
    )


def with_episode_start(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize ``first_ts`` to ``last_ts`` intervals at most ``gap`` apart into episodes.

    Adds ``episode_start``, the first timestamp of the interval's episode. Pre-aggregate events to
    one interval per ``time_bucket`` of width ``gap``: the events of a bucket always share an
    episode, and a group's row count is then bounded by its time range instead of its event volume.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = micros_between(prev_max_ts, "first_ts") <= to_micros(gap)
    with_starts = intervals.withColumn(
        "episode_start", F.when(is_same_episode, None).otherwise(F.col("first_ts"))
    )
    return with_starts.withColumn("episode_start", F.max("episode_start").over(window))
