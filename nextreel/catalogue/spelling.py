"""Detect inconsistent spellings of tags and studios.

The recommender uses exact matching, so a spelling variant keeps similar titles from matching.
"""

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.functions.paths import stripped
from nextreel.functions.similarity import tag_set
from nextreel.operators.partitioning import union_by_name
from nextreel.operators.ranking import top_k
from nextreel.sources.scratch import materialize


def find_spelling_variants(titles: DataFrame) -> DataFrame:
    """Find values that differ from a more common one only in case, padding or Unicode form.

    Each row has the ``field`` (``tag`` or ``block``), the ``spelling`` with its ``n_titles``, and
    ``usual``, the canonical spelling used by the most titles.
    """
    tags = titles.select(
        F.lit("tag").alias("field"), F.explode(tag_set("tags")).alias("spelling")
    )
    blocks = titles.filter("block IS NOT NULL").selectExpr(
        "'block' AS field", "block AS spelling"
    )
    values = union_by_name([tags, blocks])
    spelling_counts = values.groupBy("field", "spelling").agg(
        F.expr("count(*) AS n_titles")
    )

    @F.arrow_udf("string")
    def fold_case(spellings: pa.Array) -> pa.Array:
        """Return the Unicode canonical caseless form. Collations would also ignore real differences."""
        folded = (
            normalize("NFD", normalize("NFD", value).casefold())
            for value in spellings.to_pylist()
        )
        return pa.array(folded, pa.string())

    normalized = materialize(
        spelling_counts.withColumn("meaning", fold_case(stripped("spelling")))
    )
    canonical = top_k(
        normalized, ["field", "meaning"], [F.desc("n_titles"), "spelling"], 1
    )
    return (
        normalized.join(
            canonical.selectExpr("field", "meaning", "spelling AS usual"),
            ["field", "meaning"],
        )
        .filter("spelling != usual")
        .select("field", "spelling", "n_titles", "usual")
    )
