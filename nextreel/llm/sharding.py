"""Shard assignment using jump consistent hashing.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). No hash
ring or lookup table is needed: the shard depends only on the key and the shard count. Growing from
n to m shards moves a fraction 1 - n/m of the rows, all of them into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from nextreel.llm.frames import with_group_index

# Multiplier for the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
# Row numbering broadcasts one count per shard, so the number of shards is capped.
MAX_SHARDS = 1 << 20


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key: its last pseudo-random jump below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shards[active_indices] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_column(df: DataFrame, n_shards: int, key: str = "doc_id") -> Column:
    """Return a column with each row's zero-based shard number, computed without a shuffle.

    Integer keys are used directly, with null treated as 0. Other types are first hashed to 64 bits.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")

    @F.arrow_udf("int")
    def jump(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    if isinstance(df.select(key).schema[0].dataType, IntegralType):
        return jump(F.coalesce(F.col(key).cast("long"), F.lit(0)))
    return jump(F.xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless zero-based row index within the shard, in key order.

    Rows with equal keys, including null, share a shard and get consecutive slots in arbitrary
    order, so duplicates are preserved. Only the key is inspected; other columns pass through,
    except that existing ``shard`` and ``slot`` columns are overwritten. Empty input gives empty
    output. A shard does not need to fit in a single task.
    """
    sharded_df = df.withColumn("shard", shard_column(df, n_shards, key))
    return with_group_index(sharded_df, "slot", F.col("shard"), [F.col(key)])


def find_moved_rows(
    df: DataFrame, n_before: int, n_after: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``old_shard`` and ``shard``."""
    shard_columns = {
        "old_shard": shard_column(df, n_before, key),
        "shard": shard_column(df, n_after, key),
    }
    return df.withColumns(shard_columns).filter("shard != old_shard")


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write ``df`` as a new Parquet dataset with one ``shard=<n>`` partition per shard."""
    sharded_df = df.withColumn("shard", shard_column(df, n_shards, key))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
