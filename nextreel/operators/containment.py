"""Substring containment matching within groups of any size.

A group of bounded size is searched directly, in one task. In a large group, every text is exploded
into its substrings of the lengths searched for in that group. Containment then becomes an
equi-join, so the work is linear in the group's rows and is partitioned by substring.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.operators.partitioning import (
    prepare_for_skew_join,
    find_large_groups,
    split_by_group_size,
    repartition_by_keys,
    union_by_name,
)
from nextreel.sources.scratch import materialize

# Approximate group size above which exploding texts into substrings is cheaper than searching them.
CROWDED_ROWS = 4096


def with_substring_match(
    df: DataFrame,
    output_col: str,
    needle: Column,
    text: Column,
    keys: Sequence[str],
    separator: str,
) -> DataFrame:
    """Deduplicate ``df`` and flag rows whose ``needle`` occurs in any ``text`` of their group.

    Either expression may be null; if the needle is null, ``output_col`` is null too.
    ``separator`` is used to concatenate the texts and must be a character that no needle contains.
    """
    small_groups_df, large_groups_df = split_by_group_size(df, keys, CROWDED_ROWS)
    with_group_texts = (
        small_groups_df.repartition(*keys)
        .distinct()
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("*")).alias("_rows"),
            F.array_join(F.collect_set(text), separator).alias("_texts"),
        )
        .select(F.inline("_rows"), "_texts")
    )
    results = [
        with_group_texts.withColumn(output_col, F.col("_texts").contains(needle))
    ]
    if large_groups_df is not None:
        large_groups_df = materialize(
            large_groups_df.distinct().withColumns({"_needle": needle, "_text": text})
        )
        needles = large_groups_df.filter("_needle IS NOT NULL")
        matches = _find_substring_matches(
            needles, "_needle", large_groups_df.select(*keys, "_text"), "_text", keys
        )
        matches = materialize(matches.drop("_text").distinct()).withColumn(
            output_col, F.lit(True)
        )
        results.append(
            needles.join(matches, [*keys, "_needle"], "left").fillna(
                {output_col: False}
            )
        )
        results.append(large_groups_df.filter("_needle IS NULL"))
    return union_by_name(results).select(*df.columns, output_col)


def join_on_substring(
    needles: DataFrame,
    needle_col: str,
    texts: DataFrame,
    text_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each needle row to every text row in the same group that contains the needle.

    The rows of ``texts`` must be distinct. Apart from ``keys``, the sides share no column names.
    """
    large_groups = find_large_groups(
        union_by_name([needles.select(*keys), texts.select(*keys)]), keys, CROWDED_ROWS
    )
    if large_groups is None:
        return needles.join(texts, list(keys)).filter(F.contains(text_col, needle_col))
    small_group_pairs = large_groups.drop_from(needles).join(
        large_groups.drop_from(texts), list(keys)
    )
    large_group_needles = materialize(large_groups.keep_in(needles))
    matches = _find_substring_matches(
        large_group_needles, needle_col, large_groups.keep_in(texts), text_col, keys
    ).distinct()
    return union_by_name(
        [
            small_group_pairs.filter(F.contains(text_col, needle_col)),
            large_group_needles.join(matches, [*keys, needle_col]),
        ]
    )


def _find_substring_matches(
    needles: DataFrame,
    needle_col: str,
    texts: DataFrame,
    text_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Return ``texts`` with ``needle_col`` added, one row per occurrence of a group's needle."""
    needle_lengths = needles.groupBy(*keys).agg(
        F.collect_set(F.length(needle_col)).alias("_lengths")
    )
    texts_with_lengths = (
        texts.filter(F.isnotnull(text_col))
        .distinct()
        .join(materialize(needle_lengths), list(keys))
    )
    return (
        repartition_by_keys(texts_with_lengths, F.xxhash64(*texts.columns))
        .withColumn("_length", F.explode("_lengths"))
        .filter(f"_length <= length({text_col})")
        .withColumn(
            "_start", F.expr(f"explode(sequence(1, length({text_col}) - _length + 1))")
        )
        .selectExpr(
            *texts.columns, f"substring({text_col}, _start, _length) AS {needle_col}"
        )
        .join(
            prepare_for_skew_join(needles.select(*keys, needle_col).distinct()),
            [*keys, needle_col],
            "semi",
        )
    )
