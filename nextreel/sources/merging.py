"""Incremental merges into a stored table that rewrite only the affected buckets.

The table is bucketed either by a hash of its key or by time period. A merge reads and rewrites
only the buckets that the new rows fall in (copy-on-write), so readers can scan the table without
merging anything.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.operators.partitioning import union_by_name
from nextreel.sources.scratch import materialize_with_metrics
from nextreel.sources.store import Commit

# Hash buckets are split to keep their mean row count below this.
ROWS_PER_BUCKET = 500_000

MergeFunction = Callable[[DataFrame], DataFrame]


def make_merge_function(
    keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> MergeFunction:
    """Build a merge function that groups by ``keys`` and aggregates the other columns.

    ``agg_exprs`` maps each column to an associative SQL aggregate, such as ``sum(n)``.
    """

    def merge_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )

    return merge_rows


def merge_by_key(
    commit: Commit, name: str, updates: DataFrame, key: str, merge_fn: MergeFunction
) -> DataFrame:
    """Rewrite the affected hash buckets by applying ``merge_fn`` to their rows plus ``updates``.

    Returns the rewritten buckets, which contain all rows for every ``key`` value in ``updates``.
    The table grows by linear hashing (Litwin, 1980), so a merge splits only as many buckets as the
    new rows require.
    """
    note_key = f"{name}_buckets"
    prev_n_buckets, n_rows = commit.notes.get(note_key, (1, 0))
    updates, metrics = materialize_with_metrics(
        updates, touched=F.collect_set(_bucket(key, prev_n_buckets))
    )
    n_buckets = max(
        prev_n_buckets, math.ceil((n_rows + metrics["n_rows"]) / ROWS_PER_BUCKET)
    )
    # Each new bucket is split from the bucket that has the same id with the highest bit cleared.
    split_buckets = (
        new_id - (1 << new_id.bit_length() - 1)
        for new_id in range(prev_n_buckets, n_buckets)
    )
    affected_buckets = {*metrics["touched"], *split_buckets}
    if name in commit:
        existing = commit.read_buckets(name, affected_buckets)
        updates = union_by_name([existing, updates])
        n_rows = n_rows - existing.count()
    merged = commit.replace_buckets(
        name, affected_buckets, merge_fn(updates), _bucket(key, n_buckets)
    )
    commit.notes[note_key] = n_buckets, n_rows + merged.count()
    return merged


def merge_by_period(
    commit: Commit,
    name: str,
    updates: DataFrame,
    period: Column,
    merge_fn: MergeFunction,
) -> None:
    """Merge ``updates`` into buckets by the integer ``period``, which ``merge_fn`` must preserve."""
    updates, metrics = materialize_with_metrics(updates, touched=F.collect_set(period))
    if name in commit:
        updates = union_by_name(
            [commit.read_buckets(name, metrics["touched"]), updates]
        )
    commit.replace_buckets(name, metrics["touched"], merge_fn(updates), period)


def _bucket(key: str, n_buckets: int) -> Column:
    """Return the key hash's low bits, clearing the highest if that bucket does not exist yet."""
    modulus = 1 << n_buckets.bit_length()
    bucket_id = F.pmod(F.xxhash64(key), F.lit(modulus))
    return F.when(bucket_id < n_buckets, bucket_id).otherwise(bucket_id - modulus // 2)
