"""Remove boilerplate lines that appear on many sites: licences, cookie notices, share buttons.

Raw line frequency is a poor signal, as one site may repeat its own tagline a million times, so
boilerplate is detected by the number of distinct sites. Each line hash gets a HyperLogLog sketch of
its sites, built per task and merged by the aggregation. Lines whose estimate is too close to the
threshold to be reliable fall back to an exact distinct count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.functions.binding import let
from nextreel.llm.frames import (
    KEY_COLUMNS,
    with_doc_attributes,
    document_key,
    store,
    text_or_empty,
)

# Estimates within this many standard errors of the threshold are replaced by exact counts.
MARGIN_STANDARD_ERRORS = 6

_PADDING_CHARS = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    precision: int = 10,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``; add ``n_lines_removed``.

    Lines are split on ``\\n``, trimmed and compared by a 64-bit hash. Blank lines are always kept.
    With ``keep_first``, a line is also kept in the document with the smallest id that contains it,
    so an article that was copied to many sites is not lost altogether. Each sketch has
    ``2 ** precision`` registers.

    Null text stays null, and text that loses all its lines becomes empty; no rows are dropped. All
    null sites count as one site. Duplicate rows do not affect site counts and get identical
    results, and ids may be null or non-unique. Texts are never truncated. Empty input returns no
    rows. Other columns are preserved, but an existing ``n_lines_removed`` is overwritten.
    """
    lines = store(_lines(docs, site))
    to_remove = lines.join(
        store(find_boilerplate_lines(lines, min_sites, precision)), "line"
    )
    if keep_first:
        to_remove = to_remove.filter("NOT doc_id <=> first_id")
    removals = store(
        to_remove.groupBy(*KEY_COLUMNS).agg(F.collect_set("place").alias("places"))
    )

    def build_columns(removal: Column) -> dict[str, Column]:
        def drop_lines(doc_lines: Column) -> Column:
            retained = F.array_except(
                F.sequence(F.lit(0), F.size(doc_lines) - 1), removal["places"]
            )
            return F.array_join(F.transform(retained, lambda pos: doc_lines[pos]), "\n")

        cleaned = let(F.split(text_or_empty(), "\n"), drop_lines)
        return {
            "text": F.when(removal.isNotNull(), cleaned).otherwise(F.col("text")),
            "n_lines_removed": F.coalesce(
                F.array_size(removal["places"]), F.lit(0)
            ).cast("long"),
        }

    return with_doc_attributes(docs, removals, build_columns)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 10
) -> DataFrame:
    """Return ``(line, n_sites, is_exact, first_id)`` for lines on at least ``min_sites`` sites.

    ``lines`` has one ``(line, site, doc_id)`` row per occurrence.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    margin = math.ceil(
        min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(1 << precision)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    candidates = store(
        lines.groupBy("line")
        .agg(estimate.alias("n_sites"), F.min("doc_id").alias("first_id"))
        .filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        lines.join(candidates.filter(~is_above_margin), "line", "semi")
        .groupBy("line")
        .agg(
            F.count_distinct("site").alias("n_sites"), F.min("doc_id").alias("first_id")
        )
        .filter(F.col("n_sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    combined = approx_counts.unionByName(
        exact_counts.withColumn("is_exact", F.lit(True))
    )
    return combined.select("line", "n_sites", "is_exact", "first_id")


def _lines(docs: DataFrame, site: str | Column) -> DataFrame:
    """Explode documents into one ``(doc_id, *KEY_COLUMNS, site, place, line)`` row per line.

    Blank lines are skipped. ``site`` and ``line`` are hashed; ``place`` is the line's position.
    """
    exploded_lines = F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "line")
    return (
        docs.select("doc_id", *document_key(), F.xxhash64(site).alias("site"), "text")
        .select("doc_id", *KEY_COLUMNS, "site", exploded_lines)
        .withColumn("line", F.btrim("line", F.lit(_PADDING_CHARS)))
        .filter("line != ''")
        .withColumn("line", F.xxhash64("line"))
    )
