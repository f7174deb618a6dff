import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import near_dedup, queries
from barloom.llm.components import connected_components
from barloom.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from barloom.llm.probminhash import (
    SimilarityBounds,
    compute_signatures,
    similarity,
    build_weighted_shingles,
)
from tests.compare import assert_same_rows
from tests.llm import corpora


def count_shingles(text, size=5):
    words = [word.decode().lower() for word in (text or "").encode().split()]
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    )


def probability_jaccard(x, y):
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pair_counts.items()
        )
        for (xi, yi), count_i in weight_pair_counts.items()
        if xi and yi
    )


def groups_of(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def brute_force_clusters(rows):
    shingle_counts = [count_shingles(text) for _, text in rows]
    hash_sets = [set(map(hash, shingles)) for shingles in shingle_counts]
    candidate_pairs = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if not hash_sets[i].isdisjoint(hash_sets[j])
    )
    clusters = groups_of(
        len(rows),
        (
            (i, j)
            for i, j in candidate_pairs
            if probability_jaccard(shingle_counts[i], shingle_counts[j]) >= 0.8 - 1e-9
        ),
    )
    return [
        (
            doc_id,
            min({rows[idx][0] for idx in cluster} - {None}, default=None),
            len(cluster),
        )
        for (doc_id, _), cluster in zip(rows, clusters)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = f"edit{seed}"
    return " ".join(words)


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        corpora.read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), (row[:2] for row in expected)
    )


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_documents_match_brute_force(spark, rows):
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    assert_same_rows(
        find_near_duplicate_clusters(docs).drop("is_first"), brute_force_clusters(rows)
    )


@pytest.mark.parametrize("rare_holders", [32, 100])
def test_large_buckets_of_borderline_texts_match_brute_force(spark, rare_holders):
    """Each chain of edits diverges from one template. Single-slot bands put its texts in buckets with dissimilar leaders."""
    template = corpora.prose("template", 120)
    texts = []
    for chain in range(40):
        texts.append(apply_random_edits(template, chain, 1 + chain % 4))
        for step in range(chain % 5):
            texts.append(apply_random_edits(texts[-1], 1000 + 10 * chain + step, 2))
    random.Random(0).shuffle(texts)
    small_block_settings = NearDuplicateSettings(
        bands=12,
        band_slots=1,
        block_shingles=4000,
        screen_shingles=2000,
        rare_holders=rare_holders,
    )
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert 5 < len({cluster_id for _, cluster_id, _ in expected}) < 40
    assert_same_rows(
        find_near_duplicate_clusters(
            corpora.create_documents_df(spark, rows), small_block_settings
        ).drop("is_first"),
        expected,
    )


@pytest.fixture
def seats(monkeypatch):
    """Capture the DataFrames of texts assigned to tiles for blockwise comparison."""
    original_tiles = near_dedup._outsider_tiles
    captured = []
    monkeypatch.setattr(
        near_dedup,
        "_outsider_tiles",
        lambda *args: captured.append(original_tiles(*args)) or captured[0],
    )
    return captured


def test_texts_that_share_only_a_passage_are_never_paired(spark, seats):
    rows = [
        (doc_id, f"{corpora.prose('passage', 70)} {corpora.prose(doc_id, 30)}")
        for doc_id in range(500)
    ]
    clusters = find_near_duplicate_clusters(
        corpora.create_documents_df(spark, rows),
        NearDuplicateSettings(screen_shingles=0),
    )
    assert clusters.filter("class_id = doc_id").count() == 500
    assert seats[0].isEmpty()


def test_syndicated_pages_are_compared_only_with_pages_of_the_same_article(
    spark, seats
):
    """Two sites add boilerplate to the same articles, so every shingle is in another cluster. Every tenth page has a near-duplicate."""
    boilerplates = [corpora.prose(site, 70) for site in "ab"]
    texts = [
        f"{boilerplate} {corpora.prose(article, 30)}"
        for article in range(150)
        for boilerplate in boilerplates
    ]
    rows = list(enumerate([*texts, *(f"{text} updated" for text in texts[::10])]))
    few_band_settings = NearDuplicateSettings(bands=3, band_slots=1, screen_shingles=0)
    clusters = find_near_duplicate_clusters(
        corpora.create_documents_df(spark, rows), few_band_settings
    )
    assert_same_rows(clusters.drop("is_first"), brute_force_clusters(rows))
    assert 2 <= seats[0].groupBy("tile").count().groupBy().max("count").first()[0] <= 3


def test_merges_buckets_sharing_a_large_cluster_subject_to_block_weight(spark):
    rows = [(bucket, node, 0, 10) for bucket in range(5) for node in range(20)]
    rows += [(bucket, 100 + bucket, 100 + bucket, 10) for bucket in range(5)]
    members = corpora.create_documents_df(
        spark, rows, "bucket bigint, node bigint, root bigint, weight bigint"
    )
    for block_weight, expected_sizes in ((50, [25]), (10, [21] * 5)):
        bucket_sizes = Counter(
            row.bucket
            for row in near_dedup._merge_buckets(members, block_weight).collect()
        )
        assert list(bucket_sizes.values()) == expected_sizes


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [(1, make_text("a", 100))] * 2 + [
        (2, make_text("A", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    rows += [(None, "three short words"), (None, "other words"), (5, None), (6, " ")]
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[0], *rows[3:8]])
    corpora.assert_conflicting_columns_preserved(deduped_df)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abcde"), max_size=25).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(texts):
    shingles = build_weighted_shingles(pa.array(texts), 2)
    exact = similarity(shingles, 0, 1)
    assert exact == pytest.approx(
        probability_jaccard(*(count_shingles(text, 2) for text in texts))
    )
    assert SimilarityBounds(shingles, np.array([False, True]))(0)[1] >= exact - 1e-12


@pytest.mark.parametrize(
    "texts",
    [("a a a a a a b c", "a b b b b c d"), ("a b c d", "a b c e"), ("a b", "a a b b")],
)
def test_signature_collision_rate_approximates_probability_jaccard(texts):
    first, second = compute_signatures(
        build_weighted_shingles(pa.array(texts), 1), 8000
    )
    assert (first == second).mean() == pytest.approx(
        probability_jaccard(*(count_shingles(text, 1) for text in texts)), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    texts = ["one", corpora.prose(1, 300), corpora.prose(2, 80_000)]
    unbatched = [
        compute_signatures(build_weighted_shingles(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_weighted_shingles(pa.array(texts), 5), 125), unbatched
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, node) for node in range(200, 400))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(130)]
    expected = [
        (node, min(component))
        for node, component in enumerate(groups_of(600, edges))
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            corpora.create_documents_df(spark, edges, "one bigint, other bigint")
        ),
        expected,
    )
