"""Top-k selection and ordered aggregation per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextreel.operators.partitioning import task_count


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, numbered from 1 in ``rank``.

    Spark keeps only ``k`` rows per group in each map task, so a skewed group is truncated before
    the shuffle. It skips this optimization for a very large ``k``, so in that case each group is
    salted and ranked per salt first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def rank_and_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("rank", row_number).filter(f"rank <= {k}")

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(task_count(spark)))
        rows = rank_and_limit(rows, *keys, salt)
    return rank_and_limit(rows, *keys)


def collect_ordered_list(
    value: Column | str, *order: Column | str, where: Column | None = None
) -> Column:
    """Aggregate ``value`` into an array in ascending ``order``, from the rows matching ``where``."""
    value = F.col(value) if isinstance(value, str) else value
    entry = F.struct(*order, value.alias("_value"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["_value"]
