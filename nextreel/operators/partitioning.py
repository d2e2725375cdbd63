"""Repartitioning and skew handling to balance work before steps that multiply rows."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextreel.session import is_local
from nextreel.sources import files
from nextreel.sources.scratch import materialize

# Up to this many large groups are matched with an IN filter instead of a join.
LISTED_GROUPS = 256
# An input with fewer bytes per core than this is too small for its scan to use every core.
SMALL_INPUT_BYTES = 8 << 20


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a wide transformation in this session."""
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        # Spark's default of 200 partitions only adds overhead on a single machine.
        return 2 * cores
    return max(int(spark.conf.get(conf_key)), cores)


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, at_least: float = 1
) -> DataFrame:
    """Hash-partition ``df`` into ``task_count`` or ``at_least`` partitions, whichever is greater.

    Adaptive execution sizes tasks by their input, so it would coalesce the small input of a
    row-multiplying step into a few partitions. An explicit partition count prevents that.
    """
    return df.repartition(max(task_count(df.sparkSession), math.ceil(at_least)), *keys)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores; return any other unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    input_files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(input_files) < cores:
        return df
    n_bytes = sum(files.get_file_size(spark, path) for path in input_files)
    return df.repartition(cores) if n_bytes < cores * SMALL_INPUT_BYTES else df


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join with a table that may be skewed on the aggregate's key.

    Adaptive execution splits a hot key only if both sides are shuffled for the join itself, which
    an aggregate that is already partitioned by that key would not be. Materializing works too.
    """
    return aggregated_df.hint("rebalance")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class LargeGroups:
    """The groups detected by ``find_large_groups``, identified by the hashes of their keys.

    ``found`` is a list to filter on if there are few groups, and a DataFrame to join with if there
    are many. ``most_rows`` is the row count of the largest group.
    """

    group: Column
    found: list[int] | DataFrame
    most_rows: int

    def keep_in(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to these groups."""
        if isinstance(self.found, list):
            return df.filter(self.group.isin(self.found))
        return df.join(self.found, self.group == F.col("_group"), "semi")

    def drop_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to these groups."""
        if isinstance(self.found, list):
            return df.filter(~self.group.isin(self.found))
        return df.join(self.found, self.group == F.col("_group"), "anti")


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> LargeGroups | None:
    """Find the groups with more than ``max_rows`` rows, so that they can be handled separately."""
    group_hash = F.xxhash64(*keys)
    large_groups_df = (
        df.groupBy(group_hash.alias("_group")).count().filter(f"count > {max_rows}")
    )
    group_sizes = dict(
        large_groups_df.orderBy(F.desc("count")).limit(LISTED_GROUPS + 1).collect()
    )
    if not group_sizes:
        return None
    large_hashes = (
        sorted(group_sizes)
        if len(group_sizes) <= LISTED_GROUPS
        else materialize(large_groups_df.select("_group"))
    )
    return LargeGroups(group_hash, large_hashes, max(group_sizes.values()))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_rows`` rows and the rest (``None`` if empty)."""
    large_groups = find_large_groups(df, keys, max_rows)
    return (
        (df, None)
        if large_groups is None
        else (large_groups.drop_from(df), large_groups.keep_in(df))
    )


def with_salt(df: DataFrame, key: str, member_col: str, bucket_size: int) -> DataFrame:
    """Add a salt, ``piece``, to split groups into buckets of about ``bucket_size`` distinct members.

    Groups up to that size get the single salt 0. Collecting by ``key`` and ``piece`` is safe
    however large a group is.
    """
    bucket_counts = df.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {bucket_size}) AS _pieces")
    )
    with_bucket_counts = df.join(
        materialize(bucket_counts.filter("_pieces > 1")), key, "left"
    )
    salt = F.pmod(F.xxhash64(member_col), F.coalesce("_pieces", F.lit(1)))
    return with_bucket_counts.withColumn("piece", salt).drop("_pieces")
