"""Tests comparing the generic operators with brute-force results on skewed data."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextreel.operators import graphs, jaccard
from nextreel.operators.jaccard import jaccard_neighbors
from nextreel.operators.partitioning import split_by_group_size, with_salt
from nextreel.operators.ranking import top_k
from nextreel.operators.sequences import with_next_event, with_running_aggregate
from nextreel.operators.tallies import top_k_indices
from tests.support import assert_rows_equal, at, reference_page_rank, rows


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_handles_skewed_group(spark, k):
    df = spark.range(20_000).withColumn("hot", F.col("id") > 0)
    expected = [(0, False, 1)] + [
        (20_000 - rank, True, rank) for rank in range(1, k + 1)
    ]
    assert_rows_equal(top_k(df, ["hot"], [F.desc("id")], k), expected)


@pytest.mark.parametrize("listed_groups", [1, 256])
def test_split_by_group_size_preserves_all_rows(spark, monkeypatch, listed_groups):
    monkeypatch.setattr("nextreel.operators.partitioning.LISTED_GROUPS", listed_groups)
    small_rows = [("a",), ("b",), ("b",)]
    large_rows = [("c",)] * 3 + [(None,)] * 4
    small_df, large_df = split_by_group_size(
        spark.createDataFrame(small_rows + large_rows, "k STRING"), ["k"], 2
    )
    assert_rows_equal(small_df, small_rows)
    assert_rows_equal(large_df, large_rows)


def test_with_salt_splits_skewed_group_evenly(spark):
    salted_df = with_salt(
        spark.range(3000).withColumn("hot", F.col("id") >= 50), "hot", "id", 100
    )
    sizes = [size for *_, size in rows(salted_df.groupBy("hot", "piece").count())]
    assert (len(sizes), sum(sizes)) == (31, 3000) and max(sizes) < 150


@pytest.mark.parametrize("fold", [min, max, sum])
def test_running_aggregate_carries_across_partitions(spark, fold):
    rng = random.Random(5)
    records = [
        (rng.choice("aaaabc"), n, rng.choice([None, rng.randrange(99)]))
        for n in range(300)
    ]
    prior_values, expected = defaultdict(list), []
    for key, position, value in records:
        expected.append(
            (
                key,
                position,
                value,
                fold(prior_values[key]) if prior_values[key] else None,
            )
        )
        prior_values[key] += [] if value is None else [value]
    df = spark.createDataFrame(records, "key STRING, place INT, value BIGINT")
    result_df = with_running_aggregate(
        df, "so_far", fold.__name__, F.col("value"), ["key"], ["place"]
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("strictly_after", [False, True])
def test_with_next_event(spark, strictly_after):
    def at_minute(n):
        return at("2025-01-01") + timedelta(minutes=n)

    queries_df = spark.createDataFrame(
        [(1, at_minute(n), n) for n in (0, 5, 5, 9, 10)], ["key", "at", "n"]
    )
    events = [
        (1, at_minute(5), "b"),
        (1, at_minute(5), "a"),
        (1, at_minute(9), "c"),
        (2, at_minute(20), "d"),
    ]
    events = spark.createDataFrame(events, ["key", "ts", "name"])
    result_df = with_next_event(
        queries_df, "at", events, ["ts", "name"], ["key"], strictly_after=strictly_after
    )
    expected_names = (
        ["a", "c", "c", None, None] if strictly_after else ["a", "a", "a", "c", None]
    )
    assert_rows_equal(
        result_df.select("n", "next_event.name"),
        list(zip((0, 5, 5, 9, 10), expected_names)),
    )


def test_top_k_indices_distinguishes_scores_tied_in_float32():
    groups = np.array([2, 0, 2, 2, 2])
    ids = np.array([1, 9, 4, 3, 2])
    scores = np.array([1.0, 0.0, 1 + 1e-12, 1.0, 0.5])
    assert list(ids[top_k_indices(groups, scores, ids, 2)]) == [9, 4, 1]


@pytest.mark.parametrize(
    ("rare_holders", "combined_tags", "min_sim"),
    [(256, 12, 1), (10, 12, 1), (10, 3, 1), (0, 4, 500_000), (20, 12, 500_000)],
)
def test_jaccard_neighbors_match_brute_force(
    spark, monkeypatch, rare_holders, combined_tags, min_sim
):
    monkeypatch.setattr("nextreel.operators.jaccard.RARE_TAG_HOLDERS", rare_holders)
    monkeypatch.setattr("nextreel.operators.jaccard.COMBINED_TAGS", combined_tags)
    rng, tag_sets = random.Random(7), {}
    for item in rng.sample(range(1000), 200):
        sampled_tags = {
            str(int(rng.paretovariate(0.5))) for _ in range(rng.randrange(9))
        }
        tag_sets[item] = rng.choice("aaab"), (
            {"1", "2", "3"} if rng.random() < 0.33 else sampled_tags
        )
    expected = []
    for item, (block, tags) in tag_sets.items():
        scored_pairs = [
            (
                item,
                other,
                int(1e6 * len(tags & other_tags) / len(tags | other_tags) + 0.5),
            )
            for other, (other_block, other_tags) in tag_sets.items()
            if other != item and other_block == block and tags & other_tags
        ]
        similar_pairs = [pair for pair in scored_pairs if pair[2] >= min_sim]
        expected += sorted(similar_pairs, key=lambda pair: (-pair[2], pair[1]))[:4]
    tag_sets_df = spark.createDataFrame(
        [(item, block, sorted(tags)) for item, (block, tags) in tag_sets.items()],
        "item_id BIGINT, block STRING, tags ARRAY<STRING>",
    )
    assert_rows_equal(jaccard_neighbors(tag_sets_df, 4, min_sim), expected)


def test_prefix_candidates_for_large_sets_scale_roughly_linearly(spark):
    def count_candidates(n_sets: int) -> int:
        theme_tags_expr = "transform(sequence(0, 19), n -> string(id div 20 + n))"
        common_tags_expr = f"concat(if(id % 20 = 0, {theme_tags_expr}, array()), array('comedy', 'drama'))"
        tag_sets_df = spark.range(n_sets).selectExpr(
            "'' AS block", "id AS item_id", f"{common_tags_expr} AS common"
        )
        tag_sets_df = tag_sets_df.selectExpr("*", "size(common) AS size")
        return jaccard._generate_prefix_candidates(
            tag_sets_df.filter("size > 12"), tag_sets_df, 500_000
        ).count()

    assert count_candidates(20_000) < 11 * count_candidates(2000)


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = [(n, n - 1) for n in range(300)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1003)]
    nodes_df = spark.createDataFrame(
        [*chain, *cycles, (2000, None)], "id BIGINT, parent BIGINT"
    )
    assert_rows_equal(
        graphs.find_roots(nodes_df), [(n, 0, n) for n in range(300)] + [(2000, 2000, 0)]
    )


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *[(999, n) for n in range(500, 700)],
        (2000, 2000),
        (500, 999),
    ]
    assert_rows_equal(
        graphs.connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")),
        [(n, 0) for n in range(1, 400)] + [(n, 500) for n in (*range(501, 700), 999)],
    )


def test_page_rank_handles_dangling_and_unreachable_nodes(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 5), (4, 1, 2), (2, 5, 5)]
    edges_df = spark.createDataFrame(
        edges, "source BIGINT, target BIGINT, weight BIGINT"
    )
    assert_rows_equal(
        graphs.page_rank(edges_df, steps=3), reference_page_rank(edges, steps=3)
    )
