"""Set similarity metrics in integer millionths, so sums and ties do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000


def tag_set(tags: Column | str) -> Column:
    """Return the distinct non-null tags, or an empty array if ``tags`` is null."""
    return F.coalesce(F.array_except(tags, F.expr("array(string(NULL))")), F.array())


def _ratio_millionths(numerator: Column, denominator: Column) -> Column:
    return F.floor(numerator * float(MILLION) / denominator + 0.5)


def cosine_millionths(overlap: Column, left_size: Column, right_size: Column) -> Column:
    """Compute the cosine similarity of two non-empty sets in millionths, rounded half up."""
    return _ratio_millionths(overlap, F.sqrt(left_size.cast("double") * right_size))


def jaccard_millionths(
    overlap: Column, left_size: Column, right_size: Column
) -> Column:
    """Compute the Jaccard similarity of two non-empty sets in millionths, rounded half up."""
    return _ratio_millionths(overlap, left_size + right_size - overlap)
