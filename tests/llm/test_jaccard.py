"""Test the similarity join, its R-tree and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_labelled_documents,
    with_conflicting_columns,
)
from tests.llm.plainly import connected_components, jaccard_edges, prose, shingles
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.blocks import split_into_tiles
from tickloom.llm.components import smallest_reachable
from tickloom.llm.count_tree import CountTree, TokenSets
from tickloom.llm.jaccard import count_neighbours, similarity_join


def assert_matches_reference(result, texts, width=5, threshold_pct=75):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    roots = connected_components(sets, jaccard_edges(sets, threshold_pct))
    assert sorted(map(tuple, result.groups.collect())) == [
        (doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)
    ]
    edges = result.links.collect()
    assert all(
        jaccard
        == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        >= threshold_pct / 100
        for a, b, jaccard in edges
    )
    assert connected_components(sets, [edge[:2] for edge in edges]) == roots
    return roots


def make_near_duplicates(seed, families, generations):
    """Generate variants that each edit up to two words of an earlier text, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(families):
        variants = [prose((seed, cluster_id), rng.choice([8, 45, 70])).split()]
        for variant_id in range(generations):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words))
                words[position : position + 1] = [f"w{variant_id}"] * rng.randint(1, 2)
            variants.append(words)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def find_tree_edges(sets, monkeypatch):
    """Return the edges that a `CountTree` finds among the sets and the number of exact comparisons performed."""
    comparisons = []
    original_overlaps = TokenSets.overlaps
    monkeypatch.setattr(
        TokenSets,
        "overlaps",
        lambda self, probe, candidates: comparisons.extend(candidates)
        or original_overlaps(self, probe, candidates),
    )
    sizes = np.array(list(map(len, sets)))
    indices = np.arange(len(sets))
    tree = CountTree(
        TokenSets(
            np.concatenate([sorted(s) for s in sets]), lengths_to_offsets(sizes), sizes
        ),
        indices,
        75,
    )
    return list(tree.spanning_links(indices, indices)), len(comparisons)


def test_count_vectors_prune_dissimilar_sets(monkeypatch):
    rng = random.Random(0)
    sets = [set(rng.sample(range(10**9), 200)) for _ in range(150)]
    edges, n_comparisons = find_tree_edges([*sets, sets[7] | {1, 2}], monkeypatch)
    assert [set(edge[:2]) for edge in edges] == [{7, 150}] and n_comparisons < 20


def test_near_duplicate_group_needs_one_comparison_per_set(monkeypatch):
    edges, n_comparisons = find_tree_edges(
        [{*range(100), 1000 + n} for n in range(500)], monkeypatch
    )
    assert len(edges) == n_comparisons == 499


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"),
    [(5, 75, 2**18), (5, 75, 900), (2, 90, 1_500)],
)
def test_groups_match_reference_across_tile_sizes(spark, width, percent, tile_shingles):
    texts = make_near_duplicates(width, families=6, generations=35)
    result = similarity_join(
        make_documents(spark, texts),
        width,
        percent,
        block_bytes=8_000,
        tile_shingles=tile_shingles,
    )
    assert (
        6
        < len(set(assert_matches_reference(result, texts, width, percent).values()))
        < len(texts) / 2
    )


@pytest.mark.parametrize("tile_shingles", [2**18, 900])
def test_counts_each_edge_once_across_tile_sizes(spark, tile_shingles):
    triangle = [
        f"{prose('triangle', 60)} {suffix}" for suffix in ("one", "two", "three")
    ]
    below_threshold = [f"a b c d e f g h i {suffix}" for suffix in ("one", "two")]
    texts = make_near_duplicates(5, families=4, generations=30) | dict(
        enumerate([*triangle, *below_threshold, None, "", ""])
    )
    sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    expected_counts = {
        left_id: sum(
            left_id != right_id and 100 * len(a & b) >= 75 * len(a | b) > 0
            for right_id, b in sets.items()
        )
        for left_id, a in sets.items()
    }
    assert [expected_counts[n] for n in range(8)] == [2, 2, 2, 0, 0, 0, 0, 0]
    corpus = make_documents(spark, texts).union(
        make_documents(spark, {0: texts[0], None: texts[0]})
    )
    result = count_neighbours(
        with_conflicting_columns(corpus), block_bytes=8_000, tile_shingles=tile_shingles
    ).orderBy("doc_id")
    assert list(map(tuple, result.collect())) == [
        (None, 0),
        *sorted([*expected_counts.items(), (0, 2)]),
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = dict(
        enumerate(
            [
                "a b c d e f g h",
                "A B c d e f g",
                "p q r s t u v",
                "p q r s t u",
                "É x",
                "é x",
                "é\tX\n",
            ]
        )
    )
    assert list(
        assert_matches_reference(
            similarity_join(make_documents(spark, texts)), texts
        ).values()
    ) == [0, 0, 2, 3, 4, 5, 5]


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, LONG_TEXT[5_000:], "x x x x x", "x x x x x x", "x x x x"]
        )
    )
    assert_matches_reference(
        similarity_join(with_conflicting_columns(make_documents(spark, texts))), texts
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    result = similarity_join(
        make_labelled_documents(
            spark, [(doc_id, "same text", None, None) for doc_id in (2, 2, 1, None)]
        )
    )
    assert list(map(tuple, result.groups.orderBy("doc_id").collect())) == [
        (None, 1, None),
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert similarity_join(make_documents(spark, [])).groups.collect() == []


def test_components_of_long_chain_and_star_graph_with_salted_joins(spark, at_scale):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    roots = connected_components({node for edge in edges for node in edge}, edges)
    actual = smallest_reachable(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, actual.collect())) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    input_df = spark.range(300).select(
        "id", F.lit(1).alias("key"), (F.col("id") < 200).alias("is_probe")
    )
    tiles = (
        split_into_tiles(input_df, "key", "id", F.lit(1), 25)
        .groupBy("tile")
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    )
    candidate_pairs = [
        (a, b) for tile in tiles for a in tile.ids for b in tile.ids if a < 200 <= b
    ]
    assert sorted(candidate_pairs) == list(
        itertools.product(range(200), range(200, 300))
    )
    assert max(len(tile.ids) for tile in tiles) < 80
