"""Streaming jobs for log records. Records can arrive weeks late and are never dropped as late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextreel.functions.clock import WEEK, to_micros, micros_between, time_bucket
from nextreel.functions.log_format import DEFAULT_LEVEL, run_name
from nextreel.logs.records import filter_by_min_level, build_run_log_lines, with_module
from nextreel.logs.run_files import create_run_log_writer
from nextreel.operators.partitioning import union_by_name
from nextreel.operators.sequences import with_episode_start
from nextreel.sources.merging import make_merge_function, merge_by_period
from nextreel.sources.scratch import materialize, materialize_with_metrics
from nextreel.sources.store import Commit, Snapshot
from nextreel.sources.tables import LOG_RECORDS
from nextreel.streaming.runner import AVAILABLE_NOW, Pace, start_store_stream

COUNT_WINDOW = timedelta(minutes=5)
BURST_GAP = timedelta(seconds=60)
MIN_BURST_RECORDS = 5


def follow_run_logs(
    spark: SparkSession,
    records: str,
    destination: str,
    checkpoint: str,
    level: str = DEFAULT_LEVEL,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append incoming records exactly once to text files, with one directory per run.

    The stream must be the only writer to ``destination``: readers see only the files it committed.
    """
    lines = build_run_log_lines(pace.read(spark, LOG_RECORDS, records), level)
    return pace.start(create_run_log_writer(lines, destination, checkpoint))


def follow_level_counts(
    spark: SparkSession, records: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Count records per module and level in five-minute tumbling windows.

    Maintains ``counts``. The query is stateless: each batch's counts are merged into the affected
    weekly buckets, so a record is counted no matter how late it arrives.
    """
    window_start = F.timestamp_micros(
        time_bucket("ts", COUNT_WINDOW) * to_micros(COUNT_WINDOW)
    )
    windowed_records = with_module(
        filter_by_min_level(pace.read(spark, LOG_RECORDS, records))
    ).select(
        window_start.alias("window_start"), "module", "level", F.expr("1L AS n_records")
    )
    sum_counts = make_merge_function(
        ["window_start", "module", "level"], {"n_records": "sum(n_records)"}
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        merge_by_period(
            commit,
            "counts",
            sum_counts(batch),
            time_bucket("window_start", WEEK),
            sum_counts,
        )

    return start_store_stream(windowed_records, output, process_batch, pace)


def follow_error_bursts(
    spark: SparkSession, records: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Detect bursts: five or more errors in a run, each at most a minute after the previous one.

    Maintains ``bursts`` and ``groups``, which also includes error groups below the burst threshold.
    Each batch replaces only the affected groups, so a late record can merge two of them. Groups are
    bucketed by the week they end in, and weeks before a batch's earliest record are not read.
    """
    errors = filter_by_min_level(
        pace.read(spark, LOG_RECORDS, records), "ERROR"
    ).select(
        run_name("run_started").alias("run"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.expr("1L AS n_records"),
        F.expr("if(level = 'CRITICAL', 1L, 0L) AS n_critical"),
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        spans = _merge_spans(batch, time_bucket("first_ts", BURST_GAP))
        affected_groups = None
        if "groups" in commit:
            affected_groups = materialize(_find_affected_groups(spans, commit))
            spans = union_by_name([spans, affected_groups])
        merged_groups = _merge_spans(
            with_episode_start(spans, ["run"], BURST_GAP), F.col("episode_start")
        )
        changes = merged_groups = materialize(merged_groups)
        if affected_groups is not None:
            changes = union_by_name(
                [merged_groups, affected_groups.withColumn("replaced", F.lit(True))]
            )
        merge_by_period(
            commit, "groups", changes, time_bucket("last_ts", WEEK), _apply_retractions
        )
        bursts = merged_groups.filter(F.col("n_records") >= MIN_BURST_RECORDS)
        commit.upsert("bursts", bursts, ["run", "first_ts"], remove=affected_groups)

    return start_store_stream(errors, output, process_batch, pace)


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged = spans.groupBy("run", group_key.alias("together")).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_critical").alias("n_critical"),
    )
    return merged.drop("together")


def _apply_retractions(groups: DataFrame) -> DataFrame:
    """Apply retractions: each row flagged ``replaced`` cancels one identical unflagged row."""
    if "replaced" not in groups.columns:
        return groups
    is_retained = F.expr("count(*) > 2 * count(replaced) AS stays")
    return (
        groups.groupBy(groups.drop("replaced").columns)
        .agg(is_retained)
        .filter("stays")
        .drop("stays")
    )


def _find_affected_groups(spans: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return stored groups within ``BURST_GAP`` of the time range of their run's new spans."""
    run_ranges, metrics = materialize_with_metrics(
        spans.groupBy("run").agg(
            F.min("first_ts").alias("begins"), F.max("last_ts").alias("ends")
        ),
        earliest=F.unix_micros(F.min("begins")),
    )
    first_week = (metrics["earliest"] - to_micros(BURST_GAP)) // to_micros(WEEK)
    groups = snapshot.read_buckets(
        "groups", [week for week in snapshot.buckets("groups") if week >= first_week]
    )
    gap_micros = F.greatest(
        micros_between("last_ts", "begins"), micros_between("ends", "first_ts")
    )
    return (
        groups.join(run_ranges, "run")
        .filter(gap_micros <= to_micros(BURST_GAP))
        .select(*groups.columns)
    )
