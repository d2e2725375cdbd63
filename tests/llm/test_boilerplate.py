from pyspark.sql import functions as F

from nextreel.llm import boilerplate, queries, statements
from tests.llm import corpus
from tests.support import assert_matches_statement, assert_rows_equal, rows

RECORDS = [
    (1, "Cookies!\nown\n\nmotto\nCookies!", None, "a"),
    (2, "motto\n  Cookies!\r\n", None, "a"),
    (3, "Cookies!", None, "b"),
    (4, "\nmotto\nCookies!\n ", None, None),
    (5, "cookies!\n\n ", None, "c"),
    (6, None, None, "d"),
]


def test_removes_lines_by_distinct_site_count_not_occurrences(spark):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, RECORDS))
    result = boilerplate.remove_boilerplate(docs, min_sites=3)
    expected = [("own\n\nmotto", 2), ("motto\n", 1), ("", 1), ("\nmotto\n ", 1)]
    expected += [("cookies!\n\n ", 0), (None, 0)]
    assert rows(result.orderBy("doc_id").select("text", "n_lines_removed")) == expected
    corpus.assert_columns_preserved(result)


def test_keep_first_preserves_line_in_first_document(spark):
    docs = corpus.documents(spark, [*RECORDS, (None, "Cookies!", None, "e")])
    result = boilerplate.remove_boilerplate(
        docs, F.upper("source"), min_sites=3, keep_first=True
    )
    expected = [(1, 0), (2, 1), (3, 1), (4, 1), (5, 0), (6, 0), (None, 1)]
    assert_rows_equal(result.select("doc_id", "n_lines_removed"), expected)


def test_removes_only_cross_site_lines_from_edge_case_rows(spark):
    records = corpus.make_edge_case_documents()
    shared_text = corpus.generate_text(8, 70, "de")
    result = boilerplate.remove_boilerplate(
        corpus.documents(spark, records), min_sites=2
    )
    expected = [
        (record[0], "" if record[1] == shared_text else record[1]) for record in records
    ]
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    site_counts = [1, 20, *range(280, 320), 2000]
    lines = spark.createDataFrame(zip(site_counts), "line BIGINT").selectExpr(
        "line", "0L AS doc_id", "explode(sequence(1, 2 * line)) AS n"
    )
    lines = lines.withColumn("site", F.expr("xxhash64(line, n % line)"))
    actual = {
        row[0]: row[1:3]
        for row in rows(boilerplate.find_boilerplate_lines(lines, 300, precision=6))
    }
    assert not actual.pop(2000)[1]
    assert actual == {n_sites: (n_sites, True) for n_sites in range(300, 320)}


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result = queries.texts_without_boilerplate(spark, sample_dir)
    assert_matches_statement(
        result, statements.TEXTS_WITHOUT_BOILERPLATE_SQL, sample_dir
    )
    assert result.filter("n_lines_removed > 0").count() > 100
