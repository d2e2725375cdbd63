"""Tests for PII detection. All names, addresses, numbers and secrets here are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextreel.llm import pii, queries
from nextreel.llm.crf import Graph, RandomField
from nextreel.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from nextreel.llm.pii_training import inject_synthetic_pii, generate_training_examples
from nextreel.llm.tables import DOCUMENTS
from tests.llm import corpus
from tests.support import assert_rows_equal, rows

FILLER = corpus.generate_text(1, 300)
FRAGMENTS = [
    *"a@.-+ ()é1",
    "255",
    "256",
    "0001",
    ".1.2.3",
    "@b.c",
    "4111111111111111",
    "+49 30 1234",
]


def reference_spans(text: str) -> list[tuple]:
    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(value: str) -> bool:
        doubled = [digit * 2 - 9 * (digit > 4) for digit in digits(value)[-2::-2]]
        return (sum(digits(value)[::-2]) + sum(doubled)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(s),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_pii(tagger: pii.Tagger, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in tagger.spans_of([text])[0]]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir) -> pii.Tagger:
    return pii.train_tagger(
        generate_training_examples(DOCUMENTS.load(spark, sample_dir))
    )


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[1, 4]], 1e-5), ([[1, 4], [0, 3]], 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(skips, tolerance):
    rng = np.random.default_rng(0)
    crf = RandomField(
        *(rng.normal(0, 0.6, shape).astype(np.float32) for shape in [(5, 3), (2, 3, 3)])
    )
    graph = Graph(
        np.arange(5)[:, None], [np.array([[0, 1], [1, 2], [2, 3]]), np.array(skips)]
    )
    exact = np.zeros((5, 3))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_scores = [
            coupling[tuple(labels[pairs].T)].sum()
            for coupling, pairs in zip(crf.couplings, graph.edges)
        ]
        exact[range(5), labels] += np.exp(
            crf.weights[range(5), labels].sum() + sum(edge_scores)
        )
    assert crf.marginals(graph) == pytest.approx(exact / exact[0].sum(), abs=tolerance)


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    text = f"then Okafor left. {FILLER} Dear Ms Adaeze Okafor, hello. {FILLER} as Okafor said"
    expected = [("name", "Okafor"), ("name", "Adaeze Okafor"), ("name", "Okafor")]
    assert find_pii(tagger, text) == expected
    assert find_pii(tagger, text.replace("Dear Ms Adaeze ", "")) == []
    chain_couplings = (
        tagger.field.couplings * np.array([1, 0, 0, 0], np.float32)[:, None, None]
    )
    chain_tagger = replace(
        tagger, field=replace(tagger.field, couplings=chain_couplings)
    )
    assert find_pii(chain_tagger, text) == [("name", "Adaeze Okafor")]


@pytest.mark.parametrize("n_repeats", [4, 20, 200])
def test_repeated_token_is_tagged_as_name_only_with_context_cue(tagger, n_repeats):
    text = f"today Okafor. {corpus.generate_text(2, 30)} " * n_repeats
    assert find_pii(tagger, text) == []
    assert find_pii(tagger, f"{text} Dear Ms Okafor,") == [("name", "Okafor")] * (
        n_repeats + 1
    )


def test_detects_name_from_matching_email_address(tagger):
    text = f"as Tamsin Quill wrote. {FILLER} tamsin.quill@example.org"
    assert find_pii(tagger, text) == [
        ("email", "tamsin.quill@example.org"),
        ("name", "Tamsin Quill"),
    ]


@pytest.mark.parametrize(
    ("phrase", "kind", "value"),
    [
        ("call me on {} today", "local_phone", "202-555-0173"),
        ("she lives at {} now", "address", "12 Marlow Road"),
        ("paid with {} then", "account", "4111111111111112"),
        ('api_key = "{}" here', "secret", "f3ef4d6b2755a36d7d9c25bd72c4d5f6"),
    ],
)
def test_crf_detects_pii_missed_by_patterns(tagger, phrase, kind, value):
    text = f"{FILLER} {phrase.format(value)} {FILLER}"
    assert find_pii(tagger, text) == [(kind, value)]
    assert find_pii(tagger, f"{text} " * 4) == [(kind, value)] * 4


def test_secret_label_propagates_to_mentions_without_context_cue(tagger):
    value = "9c1185a5c5e9fc54612808977ee8f548b2258d31"
    text = f'set token = "{value}" first. {FILLER} then paste {value} there'
    assert find_pii(tagger, text) == [("secret", value)] * 2
    assert (
        find_pii(tagger, f"see commit {value} first. {FILLER} then undo {value} there")
        == []
    )


def test_existing_secrets_are_not_used_as_negative_examples():
    existing_secret = "9c1185a5c5e9fc54612808977ee8f548"
    text, _ = inject_synthetic_pii(
        f'token = "{existing_secret}" in 2019 from abcdefghijkl7@example.org', Random(0)
    )
    assert (
        existing_secret not in text
        and "2019" in text
        and "abcdefghijkl7@example.org" in text
    )


def test_spans_are_independent_of_mention_batch_size(tagger, monkeypatch):
    texts = [
        f"then Okafor left. {FILLER} Dear Ms Okafor, call 202-555-0173",
        "",
        "Mr Quill",
    ]
    expected = tagger.spans_of(texts)
    monkeypatch.setattr(pii, "MENTIONS_AT_ONCE", 7)
    assert tagger.spans_of(texts) == expected and expected[0]


def test_no_false_positives_on_clean_text(tagger):
    notice = "Released in 2019 under the GNU General Public License, version 3.1, in New York."
    texts = [
        f"{corpus.generate_text(n, 400, lang)} {notice}"
        for lang in corpus.SYLLABLES
        for n in range(30)
    ]
    assert not any(tagger.spans_of([*texts, "Cheap, " * 300, "Buy Now " * 300]))
    assert find_pii(tagger, "The cat saw the dog. The end: the7@b.co") == [
        ("email", "the7@b.co")
    ]


def test_precision_and_recall_on_held_out_examples(spark, sample_dir, tagger):
    examples = rows(
        generate_training_examples(DOCUMENTS.load(spark, sample_dir), 300, seed=1)
    )
    expected = {
        (n, *span.values()) for n, (_, spans) in enumerate(examples) for span in spans
    }
    tagged = enumerate(tagger.spans_of([text for text, _ in examples]))
    predicted = {
        (n, *span)
        for n, spans in tagged
        for span in spans
        if span.kind not in PATTERN_KINDS
    }
    assert len(predicted & expected) > 0.9 * len(predicted) and len(
        predicted & expected
    ) > 0.85 * len(expected)


def test_edge_case_rows_are_tagged_and_redacted(spark, tagger):
    adversarial_text = "a" * 300_000 + "@ " + "7" * 300_000 + " x " + "1." * 50_000
    cases = [
        (None, None),
        ("", ""),
        *[("😀 a@b.co, +1 202 555 0173", "😀 <email>, <phone>")] * 2,
    ]
    cases += [(f"{FILLER * 50} 10.0.0.1@b.co.", f"{FILLER * 50} <email>.")]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [(None, text) for text, _ in cases])
    )
    assert_rows_equal(
        pii.redact(docs, tagger).select("text"), [(text,) for _, text in cases]
    )
    tagged = pii.detect_pii(docs, tagger)
    assert sorted(len(spans) for (spans,) in rows(tagged.select("spans"))) == [
        0,
        0,
        2,
        2,
        2,
    ]
    corpus.assert_columns_preserved(tagged, "spans")
    assert [span.kind for span in tagger.spans_of([adversarial_text])[0]].count(
        "ip"
    ) == 12_500


def test_training_enforces_max_chars_and_accepts_empty_input(spark):
    examples = generate_training_examples(
        corpus.make_numbered_documents(spark, [None, FILLER]), 10
    )
    with pytest.raises(ValueError, match="characters"):
        pii.train_tagger(examples, max_chars=100)
    assert find_pii(pii.train_tagger(examples.limit(0)), "Mr Quill a@b.co") == [
        ("email", "a@b.co")
    ]


def test_sample_corpus_matches_reference_with_few_false_positives(spark, sample_dir):
    texts = dict(rows(DOCUMENTS.load(spark, sample_dir).select("doc_id", "text")))
    result = rows(queries.personal_data(spark, sample_dir))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        matches = reference_spans(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in matches)
        assert counts == [
            sum(span[0] == kind for span in matches) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
    prose_spans = [
        row[-1] for row in result if not re.search(r"[0-9]{2}|@", texts[row[0]])
    ]
    assert np.mean([bool(spans) for spans in prose_spans]) < 0.005
