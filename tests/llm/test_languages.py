import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nextreel.llm import languages, queries
from nextreel.llm.languages import identify_languages, train_language_model
from nextreel.llm.tables import DOCUMENTS
from tests.llm import corpus
from tests.support import assert_rows_equal, rows


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for encoded in (sample.encode() for sample in training_texts):
        for pos, byte in enumerate(encoded):
            for length in range(min(order, pos) + 1):
                context_counts[encoded[pos - length : pos]][byte] += 1
    encoded, bits = text.encode(), 0.0
    for pos, byte in enumerate(encoded):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = {
                symbol: n
                for symbol, n in context_counts[encoded[pos - length : pos]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_labelled_documents(spark, n_texts: int = 12):
    records = [
        (0, corpus.generate_text(n, 80, lang), lang)
        for lang in corpus.SYLLABLES
        for n in range(n_texts)
    ]
    return corpus.documents(spark, records)


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(languages, "EXCERPT_BYTES", 50)
    training_texts = [
        corpus.generate_text(1, 200, "de"),
        "a",
        "",
        "\x00\x00\x00",
        corpus.generate_text(2, 30),
    ]
    texts = [
        corpus.generate_text(3, 40, "de"),
        "",
        "a",
        "\x00\x00日本語",
        training_texts[0][:51],
    ]
    model = train_language_model(
        corpus.documents(spark, [(0, text, "x") for text in training_texts]), order
    )
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(spark):
    model = train_language_model(make_labelled_documents(spark), max_grams=900)
    for tree in model.trees.values():
        assert 30 < len(tree) <= 300
        for context in (b"", b"t", b"sch ", b"zzzz", "ст".encode()):
            ngrams = int.from_bytes(b"\1" + context) << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identify_languages_handles_edge_case_rows(spark):
    unusable_docs = corpus.documents(
        spark, [(1, "zzz", None), (2, None, "xx"), (3, "", "yy")]
    )
    model = train_language_model(make_labelled_documents(spark).union(unusable_docs))
    mostly_russian = corpus.generate_text(1, 2000) + corpus.generate_text(
        2, 100_000, "ru"
    )
    cases = [(None, "und"), ("", "und"), ("12 !? 😀", "und"), (mostly_russian, "ru")]
    cases += [(corpus.generate_text(99, 5, "de"), "de")] * 2
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text, "en") for text, _ in cases])
    )
    result = identify_languages(docs, model)
    expected = [(lang, float(lang != "und")) for _, lang in cases]
    assert list(model.trees) == ["de", "en", "ru"]
    assert_rows_equal(result.select("lang_pred", "score"), expected)
    corpus.assert_columns_preserved(result, "score")


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_docs = corpus.documents(spark, [(1, "same", "b"), (2, "same", "a")])
    for training_docs, expected in [
        (tied_docs, ("a", 0.5)),
        (tied_docs.limit(0), ("und", 0.0)),
    ]:
        result = identify_languages(tied_docs, train_language_model(training_docs))
        assert_rows_equal(result.select("lang_pred", "score"), [expected] * 2)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = ["secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "open" for n in range(20)]
    records = [(n, f"some {lang} words", lang) for n, lang in enumerate(langs)]
    result = queries.document_languages(
        spark, corpus.write_documents_table(tmp_path, records)
    )
    assert_rows_equal(
        result, [(n, lang == "secret", "open", 1.0) for n, lang in enumerate(langs)]
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir).filter("held_out")
    pairs = rows(
        result.join(DOCUMENTS.load(spark, sample_dir), "doc_id").select(
            "lang", "lang_pred"
        )
    )
    assert (
        len(pairs) > 200
        and np.mean([label == predicted for label, predicted in pairs]) > 0.98
    )
