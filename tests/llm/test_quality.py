import pytest
from pyspark.sql import functions as F

from nextreel.llm import quality, queries, statements
from nextreel.llm.quality import Cascade, RuleEstimate, QualityRule
from tests.llm import corpus
from tests.support import assert_matches_statement, assert_rows_equal, rows

CLEAN_TEXT = corpus.generate_text(1, 120)
LOW_QUALITY_TEXTS = {
    "too_short": corpus.generate_text(2, 49),
    "repetitive": corpus.generate_text(3, 20) + f" {corpus.generate_text(4, 20)}" * 2,
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\nShare\nLike\n".join(
        corpus.generate_text(seed, 30) for seed in range(9)
    ),
    "few_letters": CLEAN_TEXT + "".join(f" {n}" for n in range(1000, 1040)),
    "shouting": CLEAN_TEXT.upper(),
}


def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_numbered_documents(
            spark,
            [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, corpus.generate_text(2, 50)],
        )
    )
    cascade = Cascade.plan(docs)
    assert_rows_equal(
        cascade.judge(docs).select("doc_id", "rejected_by"),
        list(enumerate([*LOW_QUALITY_TEXTS, None, None])),
    )
    assert_rows_equal(
        cascade.keep(docs), rows(docs.where(f"doc_id >= {len(LOW_QUALITY_TEXTS)}"))
    )
    corpus.assert_columns_preserved(cascade.judge(docs), "kept")


def test_quality_metrics_match_expected_counts(spark, tmp_path):
    texts = [
        "a b c x a b c",
        "a a a a",
        "é <b>\x0b😀\n \n \nq\nq\nq ",
        "a b",
        "a b " * 200_000,
    ]
    result = queries.quality_verdicts(
        spark, corpus.write_documents_table(tmp_path, list(enumerate(texts)))
    )
    expected = [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 5, 9, 2, 1, 0),
        (3, 2, 2, 0, 0, 0),
    ]
    expected.append((4, 400_000, 400_000, 0, 0, 400_000))
    assert_rows_equal(result, [(*metrics, True, False) for metrics in expected])


def test_rule_ordering_ignores_rows_rejected_by_earlier_rules():
    outcome_counts = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert quality.order_by_rejection_per_cost(outcome_counts, [2, 1, 5]) == [1, 2, 0]
    assert quality.order_by_rejection_per_cost(outcome_counts, [90, 80, 5]) == [2, 1, 0]
    assert quality.order_by_rejection_per_cost({}, [1, 1, 1]) == [0, 1, 2]


def test_cheaper_rule_runs_first_when_selectivity_is_equal(spark):
    docs = corpus.make_numbered_documents(
        spark, [corpus.generate_text(seed, 3000) for seed in range(60)]
    )
    slow_rule = QualityRule("slow", lambda metric: metric("n_repeat_words") >= 0)
    fast_rule = QualityRule("quick", lambda metric: metric("n_words") >= 0)
    first, second = Cascade.plan(docs, [slow_rule, fast_rule]).steps
    assert (first.rule, first.rejected, second.rejected) == (fast_rule, 1, 1)
    assert first.nanoseconds < second.nanoseconds


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = QualityRule(
        "trap",
        lambda metric: F.raise_error(F.concat(F.lit("reached "), "text")).isNull(),
    )
    cascade = Cascade(
        (RuleEstimate(quality.TOO_SHORT, 1, 1), RuleEstimate(raising_rule, 1, 1))
    )
    assert (
        cascade.keep(corpus.make_numbered_documents(spark, ["short", None])).count()
        == 0
    )
    with pytest.raises(Exception, match="reached"):
        cascade.keep(corpus.make_numbered_documents(spark, [CLEAN_TEXT])).count()


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    records = [
        (n, *record[1:]) for n, record in enumerate(corpus.make_edge_case_documents())
    ]
    data_dir = corpus.write_documents_table(
        tmp_path, records + list(enumerate(LOW_QUALITY_TEXTS.values(), 100))
    )
    assert_matches_statement(
        queries.quality_verdicts(spark, data_dir),
        statements.QUALITY_VERDICTS_SQL,
        data_dir,
    )


def test_null_ids_and_duplicate_rows_are_filtered_normally(spark):
    docs = corpus.documents(spark, corpus.make_edge_case_documents())
    assert_rows_equal(
        Cascade.plan(docs).keep(docs).select("doc_id"),
        list(zip([5, 7, 7, 8, 8, None, None])),
    )


def test_sample_corpus_matches_reference_sql_without_python_udfs_or_hash_shuffle(
    spark, sample_dir, capsys
):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert_matches_statement(verdicts, statements.QUALITY_VERDICTS_SQL, sample_dir)
    verdicts.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )
