"""Tests for benchmark decontamination. All questions and answers are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from nextreel.llm import queries, wand
from nextreel.llm.decontamination import Benchmark, LeakThresholds
from nextreel.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm import corpus
from tests.support import assert_rows_equal, rows

BENCHMARK_ITEMS = [corpus.generate_text(seed, 32) for seed in range(100, 130)]
FILLER = corpus.generate_text(1, 500)


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def build_benchmark(spark, texts: list[str | None], **options) -> Benchmark:
    return Benchmark.index(
        spark.createDataFrame(enumerate(texts), BENCHMARK.schema), **options
    )


@pytest.fixture(scope="module")
def benchmark(spark) -> Benchmark:
    return build_benchmark(spark, BENCHMARK_ITEMS)


@pytest.mark.parametrize("threshold", [0.01, 1.5, 3, 99])
def test_block_max_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "CURSORS_AT_ONCE", 200)
    monkeypatch.setattr(wand, "MAXIMA_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    term_probabilities = 1 / np.arange(1, 81) ** 0.7
    impacts = rng.random((150, 80)) * (rng.random((150, 80)) < term_probabilities)
    query_terms = (rng.random((60, 80)) < term_probabilities) & (
        rng.random((60, 1)) < 0.9
    )
    index = wand.InvertedIndex(*np.nonzero(impacts), impacts[impacts > 0], threshold)
    scores = query_terms @ impacts.T
    expected = [
        (*pair, pytest.approx(scores[pair]))
        for pair in zip(*np.nonzero(scores >= threshold))
    ]
    assert sorted(index.search(*np.nonzero(query_terms))) == expected
    assert index.search(*np.nonzero(query_terms[:0])) == []


def test_term_in_every_item_needs_no_lookups_but_contributes_to_score():
    n_items = 4000
    entries = np.tile(np.arange(n_items), 2)
    terms = np.append(np.zeros(n_items, int), 1 + np.arange(n_items))
    index = wand.InvertedIndex(entries, terms, np.where(terms, 0.45, 0.1), 0.5)
    assert index.bounds.n_listed[0] == 0
    matches = index.search(np.array([0, 1, 2, 2]), np.array([0, 78, 0, 78]))
    assert matches == [(2, 77, pytest.approx(0.55))]


def test_detects_quote_regardless_of_position_and_formatting(spark, benchmark):
    filler_words = FILLER.split()
    texts = [
        " ".join([*filler_words[:offset], BENCHMARK_ITEMS[3], *filler_words[offset:]])
        for offset in range(0, 501, 5)
    ]
    texts += [
        BENCHMARK_ITEMS[3].upper().replace(" ", " —\n"),
        f"{FILLER * 300} {BENCHMARK_ITEMS[3]}",
    ]
    leaks = benchmark.leaks(corpus.make_numbered_documents(spark, texts))
    assert_rows_equal(
        leaks, [(doc_id, 3, 1.0, 1.0, 1.0) for doc_id in range(len(texts))]
    )


def test_verification_accepts_minor_edits_but_not_shuffled_words(spark, benchmark):
    item_words = words(BENCHMARK_ITEMS[5])
    edited = " ".join(
        "xxx" if i in (9, 19) else word for i, word in enumerate(item_words)
    )
    texts = [
        edited,
        " ".join(item_words[:24]),
        " ".join(sorted(item_words)),
        " ".join(item_words[:9]),
        FILLER,
    ]
    leaks = benchmark.leaks(corpus.make_numbered_documents(spark, texts))
    assert_rows_equal(leaks.drop("score"), [(0, 5, 22 / 24, 1.0), (1, 5, 1.0, 0.0)])


def test_score_is_normalized_bm25(spark, benchmark):
    term_counts = [Counter(words(item)) for item in BENCHMARK_ITEMS]

    def bm25_weight(term: str) -> float:
        doc_freq = sum(term in counts for counts in term_counts)
        term_freq = term_counts[5][term]
        return (
            math.log(1 + (30 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + 1.2)
        )

    quoted_words = words(BENCHMARK_ITEMS[5])[:20]
    docs = corpus.make_numbered_documents(spark, [" ".join(quoted_words)])
    expected_score = sum(map(bm25_weight, set(quoted_words))) / sum(
        map(bm25_weight, term_counts[5])
    )
    assert benchmark.leaks(docs).first().score == pytest.approx(expected_score)
    assert benchmark.leaks(docs, LeakThresholds(score=expected_score + 0.001)).isEmpty()


def test_verifies_questions_and_answers_separately(spark):
    question = corpus.generate_text(7, 12)
    answer = corpus.generate_text(8, 150)
    items = spark.createDataFrame(
        [
            (1, question, answer),
            (2, BENCHMARK_ITEMS[0], "Paris"),
            (3, BENCHMARK_ITEMS[1], None),
            (4, None, None),
        ],
        "item_id INT, question STRING, answer STRING",
    )
    texts = [
        f"{FILLER} Q: {question} A: {answer}",
        question,
        f"{BENCHMARK_ITEMS[0]} Answer: paris",
        BENCHMARK_ITEMS[1],
    ]
    leaks = (
        Benchmark.index(items)
        .leaks(corpus.make_numbered_documents(spark, [*texts, "Paris"]))
        .drop("score")
    )
    assert_rows_equal(
        leaks, [(0, 1, 1.0, 1.0), (1, 1, 1.0, 0.0), (2, 2, 1.0, 1.0), (3, 3, 1.0, None)]
    )


def test_sharded_index_finds_all_leaks_in_edge_case_rows(spark):
    long_item = corpus.generate_text(7, 90)
    item_with_answer = f"{BENCHMARK_ITEMS[2]}? Forty two"
    sharded_benchmark = build_benchmark(
        spark,
        [
            long_item,
            None,
            "",
            "One",
            BENCHMARK_ITEMS[0],
            BENCHMARK_ITEMS[0],
            item_with_answer,
        ],
        shard_words=70,
    )
    records = [
        *corpus.make_edge_case_documents(),
        (None, f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[2]}"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, records))
    assert sharded_benchmark.n_shards == 3
    expected = [
        (7, 0, 1.0),
        (7, 0, 1.0),
        (None, 4, 1.0),
        (None, 5, 1.0),
        (None, 6, 0.0),
    ]
    assert_rows_equal(
        sharded_benchmark.leaks(docs).select("doc_id", "item_id", "answer_overlap"),
        expected,
    )
    clean_docs = sharded_benchmark.remove_from(docs)
    assert_rows_equal(
        clean_docs.select("doc_id", "text"),
        [record[:2] for record in records[:-1] if record[0] != 7],
    )
    corpus.assert_columns_preserved(clean_docs)


def test_empty_benchmark_finds_no_leaks(spark):
    empty_benchmark = build_benchmark(spark, [])
    docs = corpus.make_numbered_documents(spark, [FILLER, None])
    assert (
        empty_benchmark.leaks(docs).isEmpty()
        and empty_benchmark.remove_from(docs).count() == 2
    )


def test_sample_corpus_leaks_match_quoted_items(spark, sample_dir):
    items, docs = (
        [
            (row[0], " ".join(words(row[1])))
            for row in rows(table.load(spark, sample_dir))
        ]
        for table in (BENCHMARK, DOCUMENTS)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert len(expected) > 10
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )
