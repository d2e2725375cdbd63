import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from nextreel.llm import bit_slices, queries, simhash
from nextreel.llm.tables import DOCUMENTS
from tests.llm import corpus
from tests.support import assert_rows_equal, rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def brute_force_edges(values, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(records: list[tuple]) -> list[tuple]:
    fingerprints = [(record[0], reference_fingerprint(record[1])) for record in records]
    values = {value for _, value in fingerprints}
    components = reference_components(values, brute_force_edges(values, 2))
    return [
        (doc_id, f"{value:016x}", min(members, default=None))
        for doc_id, value in fingerprints
        for members in [
            [
                other_id
                for other_id, other in fingerprints
                if other in components[value] and other_id is not None
            ]
        ]
    ]


def generate_similar_fingerprints(seed: int, n_values: int, n_bits: int) -> list[int]:
    """Generate fingerprints by flipping up to 5 of ``n_bits`` candidate bits in an earlier one."""
    rng = Random(seed)
    candidate_bits = rng.sample(range(64), n_bits)
    values = [rng.getrandbits(64)]
    while len(values) < n_values:
        flipped_bits = rng.sample(candidate_bits, rng.randint(0, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return values


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force_within_buckets(radius, monkeypatch):
    monkeypatch.setattr(bit_slices, "COMPARISONS_AT_ONCE", 100)
    values = generate_similar_fingerprints(radius, 330, 64)
    bucket_ends = np.repeat([1, 64, 129, 330], [1, 63, 65, 201])
    pair_batches = bit_slices.find_near_pairs(
        np.array(values, np.uint64), bucket_ends, radius
    )
    assert [pair for batch in pair_batches for pair in zip(*batch)] == [
        (i, j)
        for i, j in combinations(range(330), 2)
        if j < bucket_ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_chunked_fingerprint_matches_reference(monkeypatch):
    monkeypatch.setattr(simhash, "PORTION_BYTES", 3)
    for text in ["", "  ", "One", "A      É", "a b c", corpus.generate_text(1, 300)]:
        assert simhash.fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_splitting_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    values = (
        np.unique(np.array(generate_similar_fingerprints(1, 700, 14), np.uint64))
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = session.createDataFrame(zip(values), "fingerprint BIGINT")
    edges = rows(simhash.build_fingerprint_edges(fingerprints_df, 2))
    assert reference_components(values, edges) == reference_components(
        values, brute_force_edges(values, 2)
    )


def test_edge_case_rows_match_brute_force(spark, tmp_path):
    records = corpus.make_edge_case_documents()
    result = queries.near_duplicates(
        spark, corpus.write_documents_table(tmp_path, records)
    )
    assert_rows_equal(result, expected_groups(records))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_documents())
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected_ids = [1, 4, 5, -(2**63), 2**63 - 1, 7, 8, 8, None]
    assert_rows_equal(deduplicated_df.select("doc_id"), list(zip(expected_ids)))
    corpus.assert_columns_preserved(deduplicated_df)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    records = rows(DOCUMENTS.load(spark, sample_dir))
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir), expected_groups(records)
    )
