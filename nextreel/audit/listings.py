"""Test coverage check for captured listings of staged paths, one raw text per commit attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.audit.changes import verdict_agg_expr, with_role, with_tested_flag
from nextreel.functions import paths
from nextreel.functions.binding import let
from nextreel.functions.paths import DEFAULT_LAYOUT, Layout
from nextreel.operators.partitioning import union_by_name
from nextreel.operators.ranking import collect_ordered_list
from nextreel.sources.scratch import materialize

# Searching within a row takes quadratic time, so listings above this many bytes use joins.
LONG_LISTING_BYTES = 1 << 18


def check_listings(listings: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Compute ``verdict``, ``exit_code`` and ``complaints`` (in line order) for every listing.

    A listing whose command failed gets the verdict ``error``, regardless of its output.
    """
    normalized = listings.selectExpr(
        "listing_id",
        "return_code != 0 AS failed",
        "if(return_code = 0, coalesce(listing, ''), '') AS listing",
    )
    is_long = F.octet_length("listing") > LONG_LISTING_BYTES
    results = _check_inline(normalized.filter(~is_long), layout)
    if not normalized.filter(is_long).isEmpty():
        results = union_by_name(
            [results, _check_exploded(normalized.filter(is_long), layout)]
        )
    exit_code = paths.exit_code(F.col("verdict")).alias("exit_code")
    return results.select("listing_id", "verdict", exit_code, "complaints")


def _check_inline(listings: DataFrame, layout: Layout) -> DataFrame:
    """Check each listing within its row using array functions, avoiding a shuffle."""
    # Stems never contain a slash, so one substring search of the joined stems covers every test.
    test_stems = F.array_join(
        F.transform(F.filter("paths", paths.is_test), paths.stem), "/"
    )
    untested_sources = let(
        test_stems,
        lambda stems: F.filter(
            "sources", lambda path: ~stems.contains(paths.stem(path))
        ),
    )
    non_empty_flags = [F.size(name) > 0 for name in ("paths", "sources", "lacking")]
    return (
        listings.withColumn("paths", paths.parse_listing_paths("listing"))
        .withColumn("sources", F.filter("paths", layout.is_source))
        .withColumn("lacking", untested_sources)
        .select(
            "listing_id",
            F.when(F.col("failed"), "error")
            .otherwise(paths.verdict(*non_empty_flags))
            .alias("verdict"),
            F.transform("lacking", paths.complaint).alias("complaints"),
        )
    )


def _check_exploded(listings: DataFrame, layout: Layout) -> DataFrame:
    """Explode listings to one row per line and check them the same way as commit changes."""
    exploded_paths = F.posexplode_outer(paths.parse_listing_paths("listing")).alias(
        "line_no", "path"
    )
    lines = materialize(listings.select("listing_id", exploded_paths))
    coverage = with_tested_flag(
        with_role(lines.filter("path IS NOT NULL"), layout), ["listing_id"]
    )
    violations = collect_ordered_list(
        paths.complaint("path"), "line_no", where=~F.col("tested")
    )
    return (
        union_by_name([coverage, lines.filter("path IS NULL")])
        .groupBy("listing_id")
        .agg(verdict_agg_expr(), violations.alias("complaints"))
    )
