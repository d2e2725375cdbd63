"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Mapping, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextreel.session import by_default
from nextreel.sources.scratch import materialize, new_scratch_location, scratch_scope

# Composite key for joining computed attributes back to their document.
KEY_COLUMNS = ("key", "version")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for steps that decode it."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key() -> list[Column]:
    """Return a document's ``KEY_COLUMNS``: never null, and equal only for equal ids and texts."""
    return [expr.alias(name) for name, expr in _key_expressions().items()]


def _key_expressions() -> dict[str, Column]:
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return dict(zip(KEY_COLUMNS, [key, F.xxhash64("doc_id", "text")]))


def store(df: DataFrame, location: str | None = None) -> DataFrame:
    """Materialise ``df`` and clean up its shuffle files, which are no longer needed."""
    with by_default(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, location)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` and delete its intermediate scratch data."""
    location = new_scratch_location(spark)
    with scratch_scope(spark):
        return store(compute(), location)


class _PickleByValue:
    """A wrapper that unpickles as ``value``, even where that value's class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code. Each worker deserialises it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_derived_columns(
    df: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from ``build_columns(value)``, evaluating ``value`` once per row."""
    tmp_col = unused_column_name(df)
    return (
        df.withColumn(tmp_col, value)
        .withColumns(dict(build_columns(F.col(tmp_col))))
        .drop(tmp_col)
    )


def fields(*names: str) -> Callable[[Column], dict[str, Column]]:
    """Return a ``build_columns`` callback that extracts the named fields from a struct."""
    return lambda struct: {name: struct[name] for name in names}


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join ``attributes`` on ``KEY_COLUMNS`` as a struct; return the result and the struct's name.

    Attributes grow with the corpus, so they are never broadcast. With a shuffle hash join, each
    task builds a hash table from its partition of them, at most one row per document, and streams
    the documents without sorting them.
    """
    struct_col = unused_column_name(docs)
    join_condition = [
        F.col(struct_col)[name] == expr for name, expr in _key_expressions().items()
    ]
    packed = attributes.select(F.struct("*").alias(struct_col)).hint("shuffle_hash")
    return docs.join(packed, join_condition, how), struct_col


def with_doc_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``attributes`` and add the columns that ``build_columns`` derives from them.

    ``build_columns`` receives the matching row as a struct, which is null for unmatched documents.
    """
    joined, struct_col = join_doc_attributes(docs, attributes, "left")
    return joined.withColumns(dict(build_columns(F.col(struct_col)))).drop(struct_col)


def with_group_index(
    df: DataFrame, name: str, group: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive zero-based index per group, sorted by ``order``; ties break arbitrarily.

    Intended for a few very large groups, which a window function would sort in one task each. This
    uses a range-partitioned sort instead and computes a running total over the row counts only: at
    most one count per partition plus one per group.
    """
    id_col = unused_column_name(df)
    # A materialised id lets identical rows fall into different ranges, consistently across retries.
    with_ids = store(df.withColumn(id_col, F.monotonically_increasing_id()))
    sorted_df = with_ids.orderBy(group, *order, id_col)
    numbered = store(sorted_df.withColumn(id_col, F.monotonically_increasing_id()))

    # The id holds the partition id in its upper bits and the row's position in the lower 33 bits.
    segment = F.struct(group.alias("group"), F.shiftright(id_col, 33).alias("task"))
    segment_stats = (
        numbered.select(segment.alias("stretch"), F.col(id_col).alias("mark"))
        .groupBy("stretch")
        .agg(F.count("*").alias("n_rows"), F.min("mark").alias("first"))
    )
    running_total = F.sum("n_rows").over(
        Window.partitionBy("stretch.group").orderBy("stretch.task")
    )
    offset = (running_total - F.col("n_rows") - F.col("first")).alias("shift")
    tmp_col = unused_column_name(numbered)
    offsets = segment_stats.select(F.struct("stretch", offset).alias(tmp_col))
    return (
        numbered.join(F.broadcast(offsets), segment == F.col(tmp_col)["stretch"])
        .withColumn(name, F.col(id_col) + F.col(tmp_col)["shift"])
        .drop(id_col, tmp_col)
    )
