"""Detect training documents that leak benchmark test items.

Items are stored in a BM25 inverted index (Robertson and Zaragoza, "The Probabilistic Relevance
Framework", 2009). Each document passage is run as a query, and block-max WAND (see ``wand``)
retrieves all items that score above a threshold. Scores are normalised by the item's score against
itself, so one threshold suits both short and long items. BM25 ignores word order, so each hit is
then verified by the n-gram overlap of the passages with the question and the answer.

Text is lowercased and tokenised into runs of letters, marks and digits, so matching ignores
punctuation, case and line breaks.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextreel.llm.batches import expand_counts, iter_text_batches, run_start_mask
from nextreel.llm.frames import (
    valid_utf8_text,
    broadcast_model,
    store,
    with_group_index,
)
from nextreel.llm.wand import InvertedIndex
from nextreel.operators.partitioning import (
    prepare_for_skew_join,
    union_by_name,
    repartition_small_input,
)

# BM25 term frequency saturation and length normalisation parameters.
K1, B = 1.2, 0.75
# Items are indexed in parts of at most this many words. Passages overlap by the same amount, so a
# quoted part is always fully contained in at least one passage.
PART_WORDS = 64
PASSAGE_WORDS = 192
# Overlap counts the words covered by shared n-grams of this length.
RUN_WORDS = 4
# Matches with fewer shared words are indistinguishable from chance.
MIN_SHARED_WORDS = 6
# Bytes of text searched per batch.
PORTION_BYTES = 2 << 20


class LeakThresholds(NamedTuple):
    """Minimum retrieval ``score`` and overlaps; meeting either overlap confirms a leak."""

    score: float = 0.5
    overlap: float = 0.5
    question_overlap: float = 0.8


class Leak(NamedTuple):
    """A test item found in a document. ``answer_overlap`` is null if the item has no answer."""

    item_id: int | None
    score: float
    question_overlap: float
    answer_overlap: float | None


_LEAKS_SCHEMA = "ARRAY<STRUCT<item_id BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE>>"
_LEAK_ARROW_TYPE = pa.struct(
    zip(Leak._fields, [pa.int64(), pa.float64(), pa.float64(), pa.float64()])
)


@dataclass(frozen=True)
class Benchmark:
    """Indexed test items, split into shards small enough to broadcast."""

    items: DataFrame
    postings: DataFrame
    n_shards: int

    @classmethod
    def index(cls, items: DataFrame, shard_words: int = 1_000_000) -> "Benchmark":
        """Index items that have an ``item_id`` and either ``question`` and ``answer``, or ``text``.

        For ``text``, the answer is whatever follows the last question mark, falling back to the
        last quarter of the words. Items with fewer than ``MIN_SHARED_WORDS`` words, including null
        ones, are skipped, and rows are deduplicated. Term statistics are computed across all
        shards. A shard holds at most ``shard_words`` words plus one item, and each shard costs one
        pass over the documents.
        """
        word_count = F.size("question") + F.size("answer")
        tokenised = (
            _split_question_and_answer(items)
            .filter(word_count >= MIN_SHARED_WORDS)
            .distinct()
        )
        numbered = store(
            with_group_index(
                tokenised, "item", F.lit(True), [word_count, *tokenised.columns]
            )
        )
        n_items, n_words = numbered.agg(F.count("*"), F.sum(word_count)).first()
        n_shards = min(-(-(n_words or 0) // shard_words), n_items)
        return cls(numbered, _build_postings(numbered), n_shards)

    def leaks(
        self, docs: DataFrame, limits: LeakThresholds = LeakThresholds()
    ) -> DataFrame:
        """Return one row per document and leaked item, with ``doc_id`` and the ``Leak`` fields.

        Null or empty text has no leaks. Texts are never truncated, and there is no limit on matches
        per passage. Rows are processed independently, so duplicate rows are each reported and null
        ids stay null. Other columns are ignored, empty input returns no rows, and the search needs
        no shuffle.
        """
        docs = repartition_small_input(docs)
        leak_cols = list(self._finders(limits)) or [F.lit(None).cast(_LEAKS_SCHEMA)]
        return union_by_name(
            docs.select("doc_id", F.inline(leak_col)) for leak_col in leak_cols
        )

    def remove_from(
        self, docs: DataFrame, limits: LeakThresholds = LeakThresholds()
    ) -> DataFrame:
        """Return the rows of ``docs`` that have no ``leaks``, unchanged."""
        for shard, leak_col in enumerate(self._finders(limits)):
            # Materialise between shards so that a task never holds several shards at once.
            docs = repartition_small_input(store(docs) if shard else docs).filter(
                F.size(leak_col) == 0
            )
        return docs

    def _finders(self, limits: LeakThresholds) -> Iterator[Column]:
        """Yield one column expression per shard that computes a document's array of leaks."""
        if min(limits) <= 0:
            raise ValueError("limits must be positive")
        for shard in range(self.n_shards):
            in_shard = F.col("item") % self.n_shards == shard
            items, postings = (
                df.filter(in_shard).toArrow() for df in (self.items, self.postings)
            )
            yield _find_leaks_column(
                broadcast_model(
                    self.items.sparkSession, _IndexShard(items, postings, limits)
                )
            )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenise non-null texts into lowercase words. A text with no words gives ``[""]``."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))


def _split_question_and_answer(items: DataFrame) -> DataFrame:
    """Return ``(item_id, question, answer)``, with the question and answer as arrays of words."""

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return split_words(texts)

    def tokenise(text: Column) -> Column:
        return F.array_remove(split(text), "")

    item_id = F.col("item_id").cast("long")
    if {"question", "answer"} <= set(items.columns):
        qa_cols = (
            tokenise(valid_utf8_text(name)).alias(name)
            for name in ("question", "answer")
        )
        return items.select(item_id, *qa_cols)
    trailing_words = tokenise(F.substring_index(valid_utf8_text(), "?", -1))
    question_len = "size(words) - if(n_last BETWEEN 1 AND size(words) - 1, n_last, int(size(words) / 4))"
    return (
        items.select(
            item_id,
            tokenise(valid_utf8_text()).alias("words"),
            F.size(trailing_words).alias("n_last"),
        )
        .withColumn("n_asked", F.expr(question_len))
        .selectExpr(
            "item_id",
            "slice(words, 1, n_asked) AS question",
            "slice(words, n_asked + 1, size(words)) AS answer",
        )
    )


def _build_postings(items: DataFrame) -> DataFrame:
    """Build ``(item, part, term, weight)`` BM25 postings, treating each part as a document."""
    # Also index a question separately if it is shorter than its answer, so it can match alone.
    texts = "array(concat(question, answer), if(size(question) < size(answer), question, array()))"
    n_parts = f"int(ceil(size(words) / {PART_WORDS}))"
    width = f"int(ceil(size(words) / {n_parts}))"
    parts = f"transform(sequence(0, {n_parts} - 1), i -> slice(words, i * {width} + 1, {width}))"
    all_parts = f"flatten(transform(filter({texts}, words -> size(words) > 0), words -> {parts}))"
    parts_df = items.selectExpr("item", f"posexplode({all_parts}) AS (part, words)")
    total_parts, mean_length = parts_df.agg(
        F.count("*"), F.avg(F.size("words"))
    ).first()

    term_counts = (
        parts_df.selectExpr(
            "item", "part", "size(words) AS length", "explode(words) AS term"
        )
        .groupBy("item", "part", "length", "term")
        .agg(F.count("*").alias("n"))
    )
    doc_freq = F.count("*")
    idf = F.log1p((total_parts - doc_freq + 0.5) / (doc_freq + 0.5))
    term_idfs = term_counts.groupBy("term").agg(idf.alias("rarity"))
    length_norm = K1 * (1 - B + B * F.col("length") / (mean_length or 1))
    weight = F.col("rarity") * F.col("n") * (K1 + 1) / (F.col("n") + length_norm)
    joined = term_counts.join(prepare_for_skew_join(term_idfs), "term")
    return store(joined.select("item", "part", "term", weight.alias("weight")))


def _find_leaks_column(shard: Broadcast) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def find_leaks(texts: pa.Array) -> pa.Array:
        results = map(shard.value.leaks, iter_text_batches(texts, PORTION_BYTES))
        return pa.array(
            [leaks for batch in results for leaks in batch], pa.list_(_LEAK_ARROW_TYPE)
        )

    # Nondeterministic so the optimiser neither repeats the UDF nor pushes it below the repartition.
    return find_leaks.asNondeterministic()(valid_utf8_text())


class _IndexShard:
    """A shard of items and its inverted index, which has one entry per item part."""

    def __init__(self, items: pa.Table, postings: pa.Table, limits: LeakThresholds):
        self._items = items.sort_by("item").combine_chunks()
        self._limits = limits
        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "part", "term")]
        )
        item, part, weights = (
            postings[name].to_numpy() for name in ("item", "part", "weight")
        )
        is_entry_start = run_start_mask(item) | run_start_mask(part)
        entries = np.cumsum(is_entry_start) - 1
        terms = postings["term"].combine_chunks().dictionary_encode()
        self._vocabulary = terms.dictionary
        self._item_rows = np.searchsorted(
            self._items["item"].to_numpy(), item[is_entry_start]
        )
        impacts = weights / np.bincount(entries, weights)[entries]
        self._index = InvertedIndex(
            entries, terms.indices.to_numpy(), impacts, limits.score
        )

    def leaks(self, texts: pa.Array) -> list[list[Leak]]:
        """Return the verified leaks for each text."""
        tokenised = split_words(texts)
        words = tokenised.values
        offsets = tokenised.offsets.to_numpy().astype(np.int64)
        stride = PASSAGE_WORDS - PART_WORDS
        text_ids, ordinals = expand_counts(
            np.maximum(-((PART_WORDS - np.diff(offsets)) // stride), 1)
        )
        starts = offsets[text_ids] + ordinals * stride
        lengths = np.minimum(offsets[text_ids + 1] - starts, PASSAGE_WORDS)

        candidates = defaultdict(list)
        queries, terms = self._queries(words, starts, lengths)
        for passage, entry, score in self._index.search(queries, terms):
            candidates[text_ids[passage], self._item_rows[entry]].append(
                (score, passage)
            )
        leaks_by_text = [[] for _ in range(len(texts))]
        for (text_id, row), hits in sorted(candidates.items()):
            item = self._items.slice(row, 1).to_pylist()[0]
            # Extend the span, as the answer may come just after the passage with the question.
            span_len = PASSAGE_WORDS + min(len(item["answer"]), PART_WORDS)
            spans = (
                (starts[i], min(starts[i] + span_len, offsets[text_id + 1]))
                for _, i in hits
            )
            passages = (words[start:end].to_pylist() for start, end in spans)
            leaks_by_text[text_id] += _verify_leak(
                item, passages, max(hits)[0], self._limits
            )
        return leaks_by_text

    def _queries(
        self, words: pa.Array, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage, term) pairs for terms in the index vocabulary."""
        terms = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(terms >= 0)
        term_starts = np.searchsorted(in_vocab, starts)
        passages, offsets = expand_counts(
            np.searchsorted(in_vocab, starts + lengths) - term_starts
        )
        pairs = np.sort(
            passages << 32 | terms[in_vocab][term_starts[passages] + offsets]
        )
        pairs = pairs[run_start_mask(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _verify_leak(
    item: dict, passages: Iterator[list[str]], score: float, limits: LeakThresholds
) -> list[Leak]:
    """Return a single ``Leak`` if the passages overlap the item enough, or else an empty list."""
    question = item["question"]
    answer = item["answer"]
    question_hits, answer_hits = set(), set()
    for passage in passages:
        question_hits |= _overlapping_positions(question, passage)
        answer_hits |= _overlapping_positions(answer, passage)
    n_shared = len(question_hits) + len(answer_hits)
    question_overlap = len(question_hits) / max(len(question), 1)
    meets_overlap = n_shared >= limits.overlap * (len(question) + len(answer))
    if n_shared < MIN_SHARED_WORDS or not (
        meets_overlap or question_overlap >= limits.question_overlap
    ):
        return []
    answer_overlap = len(answer_hits) / len(answer) if answer else None
    return [
        Leak(
            item["item_id"], min(round(score, 9), 1.0), question_overlap, answer_overlap
        )
    ]


def _overlapping_positions(words: list[str], passage: list[str]) -> set[int]:
    """Return the positions in ``words`` covered by an n-gram that also occurs in ``passage``.

    The n-gram length is ``RUN_WORDS``, or ``len(words)`` if that is smaller.
    """
    n = min(RUN_WORDS, len(words))
    passage_ngrams = set(zip(*(passage[i:] for i in range(n))))
    ngrams = enumerate(zip(*(words[i:] for i in range(n))))
    return {
        start + i
        for start, ngram in ngrams
        if ngram in passage_ngrams
        for i in range(n)
    }
