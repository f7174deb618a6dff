import math
from collections import defaultdict

import numpy as np
import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.search import (
    HIGHEST,
    LOWEST,
    IndexSettings,
    build_index,
    quantize,
    score_upper_bounds,
    search_shard,
    top_k,
)
from tests.compare import assert_same_rows
from tests.llm import corpora

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"
EDGE_CASE_EMBEDDINGS = [
    (0, [1.0, -0.25]),
    (0, [1.0, -0.25]),
    (0, [0.5, 2.0]),
    (1, None),
    (2, [None, 1.0]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
    (5, []),
    (6, [0.0, 0.0]),
    (7, [-0.001]),
    (8, [1.0, 1.0, 1.0]),
    (9, [2.0**45, 1.0]),
    (10, [-(2.0**45), 1.0]),
    (-20, [1.0, -0.25]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(rows, k, query_stride):
    valid_rows = [
        (vec_id, x)
        for vec_id, x in rows
        if None not in (vec_id, x) and None not in x and all(map(math.isfinite, x))
    ]
    vectors = {
        (
            vec_id,
            tuple(math.floor(64 * float(np.float32(component))) for component in x),
        )
        for vec_id, x in valid_rows
    }
    scores = defaultdict(list)
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        for vec_id, vector in (row for row in vectors if row[0] != query_id):
            scores[query_id].append(
                (
                    -max(LOWEST, min(HIGHEST, sum(map(int.__mul__, query, vector)))),
                    vec_id,
                )
            )
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, candidates in scores.items()
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
    ]


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.normal(size=(12, 8))[rng.integers(12, size=count)] + rng.normal(
        scale=0.05, size=(count, 8)
    )


def test_sample_embeddings_match_sql(spark, sample_dir):
    result = queries.nearest_embeddings(spark, sample_dir)
    corpora.assert_matches_sql(
        result, queries_sql.TOP_INNER_PRODUCTS_SQL, sample_dir, "embeddings"
    )


@pytest.mark.parametrize(
    ("rows", "k"),
    [
        (EDGE_CASE_EMBEDDINGS, 20),
        (EDGE_CASE_EMBEDDINGS, 2),
        (EDGE_CASE_EMBEDDINGS[:1], 2),
        ([], 2),
    ],
)
def test_edge_case_embeddings_match_brute_force(spark, rows, k):
    vectors = quantize(
        corpora.with_conflicting_columns(
            corpora.create_documents_df(spark, rows, EMBEDDING_SCHEMA)
        )
    )
    assert_same_rows(
        top_k(build_index(vectors, IndexSettings(lane_rows=4)), vectors, k),
        brute_force_top_k(rows, k, 1),
    )


def test_duplicates_are_spread_across_shards_and_most_pivots_are_pruned(spark):
    points = make_clustered_vectors(1500)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = quantize(corpora.create_documents_df(spark, rows, EMBEDDING_SCHEMA))
    index = build_index(vectors, IndexSettings(lane_rows=60, sample_rows=400))
    expected = brute_force_top_k(rows, 20, 20)
    assert_same_rows(top_k(index, vectors.filter("vec_id % 20 = 0")), expected)
    assert tuple(
        index.lanes.selectExpr("sum(size(ids))", "max(size(ids)) < 100").first()
    ) == (1500, True)

    pivots, annuli, _ = index.directory.value
    query_ids, kth_scores = np.array(
        [(query_id, score) for query_id, rank, _, score in expected if rank == 20]
    ).T
    assert (
        score_upper_bounds(np.floor(64 * points[query_ids]), pivots, annuli)
        >= kth_scores[:, None]
    ).mean() < 0.3


def test_search_prunes_annuli_bounded_below_the_kth_score():
    positions = np.arange(800)
    shard = {
        "ids": positions,
        "vectors": np.column_stack([positions, 0 * positions]),
        "distances": 1.0 * positions,
        "pivot": np.zeros(2),
    }
    matches, num_scored = search_shard(
        np.array([[2, 0]]), np.array([799]), np.array([LOWEST]), shard, k=2
    )
    assert (matches.tolist(), num_scored) == ([[799, 798, 1596], [799, 797, 1594]], 100)
