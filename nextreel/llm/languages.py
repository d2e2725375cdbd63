"""Language identification: predict the language whose model compresses a text best.

Based on Teahan, "Text Classification and Segmentation Using Minimum Cross-Entropy" (2000). Spark
counts the byte n-grams of all training texts, and each language's counts are built into a static
context tree (see ``ppm``).
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextreel.llm.batches import iter_text_chunks
from nextreel.llm.frames import (
    with_derived_columns,
    fields,
    valid_utf8_text,
    broadcast_model,
    store,
)
from nextreel.llm.ppm import MAX_ORDER, ContextTree, extract_ngrams
from nextreel.operators.partitioning import repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Text chunk size in bytes; limits how many n-grams are held in memory at once.
EXCERPT_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each full text (rows) per language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in iter_text_chunks(texts, EXCERPT_BYTES, self.order):
            ngrams, offsets = extract_ngrams(chunk, self.order)
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy()
            sort_indices = np.argsort(unique_ngrams)
            inverse = inverse.astype(np.intp)
            costs = np.empty(len(unique_ngrams))
            for lang_index, tree in enumerate(self.trees.values()):
                costs[sort_indices] = tree.code_lengths(unique_ngrams[sort_indices])
                np.add.at(
                    bits[:, lang_index],
                    chunk.rows,
                    np.add.reduceat(costs[inverse], offsets[:-1]),
                )
        return bits

    def best_languages(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``lang_pred`` and ``score`` of each text."""
        lang_indices = np.full(len(texts), len(self.trees))
        scores = np.zeros(len(texts))
        if self.trees:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            bits = self.code_lengths(texts)[has_letter]
            lang_indices[has_letter] = bits.argmin(axis=1)
            scores[has_letter] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
        predictions = pa.array([*self.trees, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train on the full text of every row that has both ``text`` and ``lang``.

    Contexts are up to ``order`` bytes long. The trees are broadcast to all tasks, so they are
    capped at ``max_grams`` n-grams in total, of up to 48 bytes each. A language that exceeds its
    equal share has its rarest n-grams pruned and backs off to shorter contexts for them.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled_df = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    length_markers = ", ".join(
        f"{1 << 8 * n_bytes}L" for n_bytes in range(1, order + 2)
    )
    counts_df = store(
        repartition_small_input(labelled_df)
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang STRING, gram BIGINT, n BIGINT"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .selectExpr("*", f"explode(array({length_markers})) AS marker")
        .filter("gram >= marker")
        .groupBy("lang", F.expr("gram & (marker - 1) | marker AS gram"))
        .agg(F.sum("n").alias("n"))
    )
    pruned_counts = _prune_ngrams(counts_df, max_grams).toArrow()
    trees = {
        lang: ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
        for lang in sorted(pruned_counts["lang"].unique().to_pylist())
        for lang_counts in [pruned_counts.filter(pc.field("lang") == lang)]
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability under a uniform prior.

    Only ``text`` is read, without truncation. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the model is empty. Ties are broken alphabetically. Rows are
    processed independently, including duplicates, with no shuffle. Empty input returns no rows.
    Other columns are preserved, except that existing ``lang_pred`` and ``score`` are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.best_languages(texts)

    return with_derived_columns(
        repartition_small_input(docs),
        predict_language(valid_utf8_text()),
        fields("lang_pred", "score"),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams in each batch, per language."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunks = iter_text_chunks(texts, EXCERPT_BYTES, order)
            chunk_counts = [
                np.unique(extract_ngrams(chunk, order)[0], return_counts=True)
                for chunk in chunks
            ]
            if chunk_counts:
                ngrams, counts = map(np.concatenate, zip(*chunk_counts))
                ngrams, inverse = np.unique(ngrams, return_inverse=True)
                counts = np.bincount(inverse, counts).astype(np.int64)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _prune_ngrams(counts_df: DataFrame, max_grams: int) -> DataFrame:
    """Prune each language at the lowest power-of-two count that fits its share of ``max_grams``.

    An n-gram's suffixes are at least as frequent as the n-gram, so they are retained with it.
    """
    bit_length = F.length(F.bin("n"))
    histogram = (
        counts_df.groupBy("lang", bit_length)
        .count()
        .limit(64 * MAX_LANGUAGES + 1)
        .collect()
    )
    n_languages = len({row[0] for row in histogram})
    if n_languages > MAX_LANGUAGES or max_grams < 256 * n_languages:
        raise ValueError(
            f"{n_languages} languages are too many for a model of {max_grams} grams"
        )
    cumulative_sizes = Counter()
    thresholds = defaultdict(int)
    for lang, n_bits, n_grams in sorted(histogram, reverse=True):
        cumulative_sizes[lang] += n_grams
        if cumulative_sizes[lang] <= max_grams // n_languages:
            thresholds[lang] = n_bits
    threshold_map = F.create_map(
        *(F.lit(item) for entry in thresholds.items() for item in entry)
    )
    return counts_df.filter(
        bit_length >= threshold_map.cast("map<string, int>")[F.col("lang")]
    )
