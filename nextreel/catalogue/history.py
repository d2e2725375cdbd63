"""Type 2 slowly changing dimension (SCD2) history: each title's versions and validity periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.catalogue.updates import filter_valid_updates
from nextreel.functions.clock import DAY, time_bucket
from nextreel.operators.ranking import top_k
from nextreel.operators.sequences import with_running_aggregate
from nextreel.sources.scratch import materialize


def titles_to_initial_edits(titles: DataFrame) -> DataFrame:
    """Convert titles to initial edits, whose null ``changed_at`` sorts before every update."""
    return titles.selectExpr(
        "item_id",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS update_id",
        "struct(block, tags) AS state",
    )


def updates_to_edits(updates: DataFrame) -> DataFrame:
    """Convert valid updates to edits with the resulting ``state``, which is null for deletes."""
    state = "if(action = 'upsert', struct(block, tags), NULL) AS state"
    return filter_valid_updates(updates).selectExpr(
        "item_id", "changed_at", "update_id", state
    )


def decisive(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by item and timestamp, keeping the highest ``update_id``."""
    return top_k(edits, ["item_id", "changed_at"], [F.desc("update_id")], 1).drop(
        "rank"
    )


def build_validity_periods(edits: DataFrame) -> DataFrame:
    """Build the maximal periods in which each item exists and is unchanged.

    ``edits`` must already be deduplicated with ``decisive``. ``valid_from`` is inclusive and
    ``valid_to`` is exclusive; null means unbounded.
    """
    changed_at = F.col("changed_at")
    state = F.col("state")
    day = F.coalesce(time_bucket(changed_at, DAY), F.lit(-(1 << 40)))
    asc_window = {"keys": ["item_id"], "order": [changed_at], "slice_by": day}
    desc_window = {"keys": ["item_id"], "order": [changed_at.desc()], "slice_by": -day}

    with_previous = with_running_aggregate(
        materialize(edits), "before", "max", F.struct(changed_at, state), **asc_window
    )
    changes = materialize(
        with_previous.filter("NOT state <=> before.state").drop("before")
    )
    periods = materialize(
        with_running_aggregate(changes, "valid_to", "min", changed_at, **desc_window)
    )
    versions = with_running_aggregate(
        periods.filter(state.isNotNull()), "n_earlier", "sum", F.lit(1), **asc_window
    )
    return versions.selectExpr(
        "item_id",
        "int(coalesce(n_earlier, 0) + 1) AS version",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
    )


def snapshot_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the catalogue's ``(item_id, block, tags)`` as of ``timestamp``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select("item_id", "block", "tags")
