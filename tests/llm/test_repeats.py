import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextreel.llm import bwt, queries, repeats, segments
from nextreel.llm.batches import iter_text_chunks
from nextreel.llm.tables import DOCUMENTS
from tests.llm import corpus
from tests.support import assert_rows_equal, rows

BYTE_STRINGS = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=25).map(bytes)


def brute_force_deduplicate(records: list[tuple], window: int) -> list[tuple]:
    """Return each record's ID, removed spans and remaining bytes by counting every window."""
    encoded_texts = [(record[1] or "").encode() for record in records]
    window_counts = Counter(
        data[pos : pos + window]
        for data in encoded_texts
        for pos in range(len(data) - window + 1)
    )
    results = []
    for record, data in zip(records, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if window_counts[data[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            (
                record[0],
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def expected_digests(records: list[tuple]) -> list[tuple]:
    return [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for record, (doc_id, spans, kept_bytes) in zip(
            records, brute_force_deduplicate(records, 200)
        )
        for n_bytes in [len((record[1] or "").encode())]
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 30),
)
def test_bwt_merge_returns_sorted_suffixes_and_lcp_array(strings_by_shard, depth):
    symbols = [bwt.encode_symbols(strings) for strings in strings_by_shard]
    shards = list(map(bwt.transform, symbols))
    prefixes = []
    for sequence, shard in zip((array.tolist() for array in symbols), shards):
        assert shard.suffixes.tolist() == sorted(
            range(len(sequence)), key=lambda pos: sequence[pos:]
        )
        prefixes += [
            sequence[pos : sequence.index(bwt.END_SYMBOL, pos)][:depth]
            for pos in shard.suffixes
        ]
    merged = bwt.merge_transforms([shard.transform for shard in shards], depth)
    ordered = [prefixes[index] for index in merged.interleave]
    assert sorted(merged.interleave) == list(
        range(len(prefixes))
    ) and ordered == sorted(prefixes)
    assert merged.common.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *ordered], ordered)
    ]


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        corpus.generate_text(1, 400),
        "ab" * 900,
        corpus.generate_text(1, 400)[77:],
        "x" * 40,
    ]
    anchors, covered = {}, []
    for chunk in iter_text_chunks(pa.array(texts), 1500, 39):
        for segment in pa.record_batch(segments.cut(chunk, 40, 13)).to_pylist():
            for pos in range(
                segment["start"], segment["start"] + segment["length"] - 39
            ):
                covered.append((segment["row"], pos))
                window = texts[segment["row"]][pos : pos + 40]
                assert (
                    anchors.setdefault(window, segment["anchor"]) == segment["anchor"]
                )
    assert covered == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 39)
    ]


def test_duplicates_must_reach_min_length_without_crossing_documents(spark, tmp_path):
    short, full, split = (
        corpus.generate_text(seed, 60)[:size]
        for seed, size in enumerate([199, 200, 200])
    )
    texts = [
        f"1{short}1",
        f"2{short}2",
        f"3{full}3",
        f"4{full}4",
        split[:100],
        split[100:],
        split,
    ]
    texts += [
        "<" + "a" * 200 + ">",
        "<" + "b" * 201 + ">",
        "é" + full.upper(),
        "ĩ" + full.upper(),
    ]
    records = list(enumerate(texts))
    result = queries.repeated_passages(
        spark, corpus.write_documents_table(tmp_path, records)
    )
    assert [row[2] for row in sorted(rows(result))] == [
        0,
        0,
        200,
        200,
        0,
        0,
        0,
        0,
        201,
        201,
        201,
    ]
    assert_rows_equal(result, expected_digests(records))


def test_splitting_skewed_anchors_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_SEGMENTS", 3)
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 300)
    rng = Random(3)
    boilerplate = corpus.generate_text(3, 40)
    excerpts = [
        boilerplate[rng.randrange(40) :][: rng.randrange(20, 90)] for _ in range(150)
    ]
    texts = [
        corpus.generate_text(i, 6) + excerpt + corpus.generate_text(-i, 6)
        for i, excerpt in enumerate(excerpts, 100)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)] + [
        "abc" * 700
    ]
    result = repeats.remove_repeated_substrings(
        corpus.make_numbered_documents(spark, texts), 50
    )
    assert_rows_equal(
        result.select("doc_id", "removed", "kept"),
        brute_force_deduplicate(list(enumerate(texts)), 50),
    )


def test_edge_case_rows_match_brute_force_and_preserve_columns(spark):
    records = corpus.make_edge_case_documents()
    result = repeats.remove_repeated_substrings(
        corpus.with_conflicting_columns(corpus.documents(spark, records))
    )
    assert_rows_equal(
        result.select("doc_id", "removed", "kept"),
        brute_force_deduplicate(records, 200),
    )
    corpus.assert_columns_preserved(result, "removed", "kept")


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert_rows_equal(result, expected_digests(rows(DOCUMENTS.load(spark, sample_dir))))


def test_rejects_invalid_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.remove_repeated_substrings(corpus.make_numbered_documents(spark, []), 0)
