"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line is
scored by its characters per tag, the ratios are smoothed with a Gaussian kernel, and two-means
clustering sets the threshold above which lines form content regions. Smoothing blurs region
boundaries, so they are then aligned with the enclosing HTML elements (see ``outline``). This keeps
an article's short lines and drops adjacent adverts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.llm.frames import valid_utf8_text
from nextreel.llm.html_lines import Line, parse_lines
from nextreel.llm.outline import Outline, mark_appendices_as_boilerplate
from nextreel.operators.partitioning import repartition_small_input

# Lines with at least this fraction of their text in links are treated as navigation.
NAVIGATION_LINK_SHARE = 0.8


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add ``text``, the article extracted from ``html``, and ``n_chars``, its code point count.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a single
    space in page order. ``sigma`` is the standard deviation of the smoothing kernel, in lines.

    Null or empty HTML, or a page with only boilerplate, gives an empty string. Pages of any length
    and nesting depth are parsed in full, and malformed HTML never raises. Ties between candidate
    articles go to the first. Rows, including duplicates, are processed independently, and the
    extraction needs no shuffle. Empty input returns no rows. Other columns are preserved, but
    existing ``text`` and ``n_chars`` columns are overwritten.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @F.arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), sigma) for page in markup], pa.string()
        )

    extracted = repartition_small_input(pages).withColumn(
        "text", extract(valid_utf8_text("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines = parse_lines(html)
    if all(line.in_furniture for line in lines):
        # Some sites wrap everything in a form, or in an element with a misleading name.
        fallback_lines = parse_lines(html, trust_names=False)
        if (
            sum(line.in_paragraph and not line.in_furniture for line in fallback_lines)
            > 2
        ):
            lines = fallback_lines
    lines = mark_appendices_as_boilerplate(lines)
    ratios = compute_tag_ratios(lines)
    if not ratios.any():
        return ""
    # Use a log scale so that one huge paragraph does not push the others into the lower cluster.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    in_region = (smoothed > two_means_threshold(smoothed)) & (ratios > 0)
    in_region[ratios.argmax()] = True
    keep_mask = Outline(lines, ratios > 0, in_region).article()
    # Within the article, keep paragraphs even if they consist entirely of link text.
    keep_mask &= (ratios > 0) | [
        line.in_paragraph and not line.in_furniture for line in lines
    ]
    return " ".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def compute_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return each line's non-link characters per tag, or 0 for boilerplate and navigation."""
    return np.array(
        [
            (
                0.0
                if line.in_furniture or line.link_share >= NAVIGATION_LINK_SHARE
                else len(line.text) * (1 - line.link_share) / max(line.n_tags, 1)
            )
            for line in lines
        ]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian moving average, renormalising the kernel at the array boundaries."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the lower cluster's maximum for the two-way split with least within-cluster variance.

    A zero is appended to the values so that a page with only content still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    n_low = np.arange(1, len(sorted_values))
    deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        (deviation**2 / (n_low * (len(sorted_values) - n_low))).argmax()
    ]
