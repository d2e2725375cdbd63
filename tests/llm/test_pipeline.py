from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from nextreel.llm import queries
from nextreel.llm.__main__ import main
from nextreel.llm.tables import BENCHMARK, PAGES
from nextreel.sources.store import Store
from tests.llm import corpus
from tests.support import assert_rows_equal, rows, write_rows

# Synthetic benchmark item. The documents contaminated with it are synthetic too.
BENCHMARK_ITEM = corpus.generate_text(500, 30)


def write_inputs(tmp_path, records: list[tuple]) -> str:
    write_rows(tmp_path / "benchmark.parquet", BENCHMARK, [(1, BENCHMARK_ITEM)])
    write_rows(tmp_path / "pages.parquet", PAGES, [])
    return corpus.write_documents_table(tmp_path, records)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    article = corpus.generate_text(50, 900)
    duplicate_text = corpus.generate_text(51, 80)
    records = [
        (n, f"{corpus.generate_text(n, 60)}\nAll rights reserved.", "en", f"s{n}", 0)
        for n in range(12)
    ]
    records += [(20, "too short"), (21, None), (22, article), (23, article.lower())]
    records += [(24, f"{corpus.generate_text(24, 70)} {BENCHMARK_ITEM}")]
    records += [(n, duplicate_text, "en", f"s{n}", 0) for n in range(30, 42)]
    data_dir, docs, dropped_ids = (
        write_inputs(tmp_path, records),
        corpus.documents(spark, records),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row[0] for row in rows(input_docs)} - {row[0] for row in rows(docs)}
        )
    assert dropped_ids == [{20, 21}, set(range(31, 42)), {23}, {24}]
    assert_rows_equal(
        docs.filter("doc_id = 5"),
        [
            (
                5,
                corpus.generate_text(5, 60),
                "en",
                "s5",
                len(corpus.generate_text(5, 60)),
            )
        ],
    )
    packed = corpus_pipeline.run(spark, data_dir)
    assert {row[0] for row in rows(packed)} == {*range(12), 22, 30}
    assert_rows_equal(packed, rows(queries.build_packing_layout(docs)))


@pytest.mark.parametrize(("place", "n_rows"), [(0, 7), (1, 14), (2, 9), (3, 14)])
def test_filter_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, place, n_rows
):
    _, stage = corpus_pipeline.STAGES[place]
    docs = corpus.documents(spark, corpus.make_edge_case_documents())
    result = stage(
        spark, corpus.with_conflicting_columns(docs), write_inputs(tmp_path, [])
    )
    assert result.dtypes == docs.dtypes and len(rows(result)) == n_rows


def test_packing_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_documents())
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert pieces.filter("piece = 0").count() == 14


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_inputs(tmp_path, [])
    all_queries = [corpus_pipeline.run, *queries.QUERIES]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda query: rows(query(spark, data_dir)), all_queries)
        assert dict(zip(all_queries, results)) == dict.fromkeys(all_queries, [])


def test_cli_publishes_query_result(spark, tmp_path):
    data_dir = write_inputs(tmp_path, [(7, "abc")])
    store = Store(spark, tmp_path / "out")
    main(["document_shards", "--data-dir", data_dir, "--output", store.root])
    assert_rows_equal(
        store.read("result").select("doc_id", "size", "slot"), [(7, 4, 0)]
    )
