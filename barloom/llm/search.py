"""Exact top-k search by inner product over a pivot-distance index (after Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance to that pivot. By the triangle inequality, the distance from
a query to an annulus around a pivot is at least the difference of their radii, which bounds every score in the annulus.
A query scans annuli in descending order of this bound and stops at the first whose bound is below its k-th score.

Each pivot's vectors are hash-partitioned into shards (``lane``) of bounded size, so a large group of duplicates is
spread over many tasks. A query first searches one shard of its nearest pivot to get a lower bound (``floor``) on its
k-th score, and is then routed only to the pivots whose upper bound meets that threshold.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.sql import literal
from barloom.llm.batches import prepare_workers
from barloom.llm.frames import materialize

LOWEST, HIGHEST = -(2**63), 2**63 - 1
QUERIES_PER_BLOCK = 1024
ANNULI_PER_SHARD = 8
KMEANS_ITERATIONS = 8
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning options, none of which affect search results.

    Pivots are fitted on at most ``sample_rows`` vectors, but all vectors are indexed.
    """

    lane_rows: int = 2048
    max_pivots: int = 1024
    sample_rows: int = 16_384


class Annuli(NamedTuple):
    """Per-annulus statistics: minimum and maximum distance to the pivot, and maximum vector norm."""

    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """A table of shards, each sorted by pivot distance, and a broadcast of the pivots, annuli and shard counts."""

    lanes: DataFrame
    directory: Broadcast


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, with each component quantized as floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    columns = {
        "vec_id": "bigint(vec_id)",
        "vector": f"transform(embedding, x -> floor({scale} * double(x)))",
    }
    return project(embeddings.filter(is_valid), [], columns)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PivotIndex:
    """Index the distinct rows of ``vec_id`` and integer ``vector``, as returned by :func:`quantize`."""
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors = materialize(vectors.select("vec_id", "vector").distinct(), "vectors")
    num_vectors, dims = vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    sample_df = vectors.filter(
        f"pmod(xxhash64(vec_id, vector), {num_vectors // settings.sample_rows + 1}) = 0"
    )
    points = _to_matrix(
        sample_df.limit(settings.sample_rows).toArrow()["vector"].combine_chunks(), dims
    ).astype(float)
    pivots = _fit_pivots(
        points, min(settings.max_pivots, num_vectors // settings.lane_rows + 1)
    )
    broadcast_pivots = spark.sparkContext.broadcast(pivots)

    @arrow_udf("struct<pivot: bigint, distance: double, length: double>")
    def compute_pivot_key(column: pa.Array) -> pa.Array:
        matrix = _to_matrix(column, dims).astype(float)
        nearest = _find_nearest_pivots(matrix, broadcast_pivots.value)
        distances = np.linalg.norm(matrix - broadcast_pivots.value[nearest], axis=1)
        norms = np.linalg.norm(matrix, axis=1)
        return pa.StructArray.from_arrays(
            [nearest, distances, norms], ["pivot", "distance", "length"]
        )

    keyed_df = materialize(
        vectors.withColumn("key", compute_pivot_key("vector")).select(
            "vec_id", "vector", "key.*"
        ),
        "keyed",
    )
    pivot_stats = np.zeros((len(pivots), 4))
    aggregations = {
        "inner": "min(distance)",
        "outer": "max(distance)",
        "longest": "max(length)",
        "rows": "count(*)",
    }
    for pivot, *values in aggregate(keyed_df, ["pivot"], aggregations).collect():
        pivot_stats[pivot] = values
    shard_counts = np.ceil(pivot_stats[:, 3] / settings.lane_rows).astype(np.int64)

    sharded_df = extend(
        keyed_df,
        {
            "lane": f"pmod(xxhash64(vec_id, vector), {literal(shard_counts.tolist())}[`pivot`])"
        },
    )
    grouped_df = aggregate(
        sharded_df,
        ["pivot", "lane"],
        {"by_key": "sort_array(collect_list(struct(distance, vec_id, vector)))"},
    )
    columns = {
        "distances": "by_key.distance",
        "ids": "by_key.vec_id",
        "vectors": "by_key.vector",
    }
    index_metadata = spark.sparkContext.broadcast(
        (pivots, Annuli(*pivot_stats.T[:3]), shard_counts)
    )
    return PivotIndex(
        materialize(project(grouped_df, ["pivot", "lane"], columns), "lanes"),
        index_metadata,
    )


def top_k(index: PivotIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the indexed rows and never match their own id. Ties are broken by the smaller id.
    Queries are deduplicated, and different queries with the same id share a ranking. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range. Other columns are ignored; with no queries or no indexed vectors, the
    result is empty.
    """
    distinct_queries = materialize(
        queries.selectExpr("vec_id AS query_id", "vector").distinct(), "queries"
    )
    num_blocks = max(1, math.ceil(distinct_queries.count() / QUERIES_PER_BLOCK))
    initial_matches = _search(
        index,
        extend(distinct_queries, {"floor": "bigint(NULL)"}).repartition(num_blocks),
        k,
        home_only=True,
    )
    thresholds_df = initial_matches.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS floor"
    )
    return _search(
        index,
        distinct_queries.join(thresholds_df, "query_id", "left").repartition(
            num_blocks
        ),
        k,
        home_only=False,
    )


def score_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, annuli: Annuli
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given one pivot per annulus or one shared pivot."""
    query_sq_norms = (queries**2).sum(axis=1)[:, None]
    dot_products = queries @ pivots.T
    pivot_sq_norms = (pivots**2).sum(axis=1)
    radius = np.sqrt(np.maximum(query_sq_norms + pivot_sq_norms - 2 * dot_products, 0))
    min_distance = np.maximum(
        0, np.maximum(radius - annuli.outer, annuli.inner - radius)
    )
    bound = np.minimum(
        (query_sq_norms + annuli.longest**2 - min_distance**2) / 2,
        dot_products + np.sqrt(query_sq_norms) * annuli.outer,
    )
    return np.maximum(
        bound
        + ROUNDING_TOLERANCE * (query_sq_norms + pivot_sq_norms + annuli.longest**2),
        LOWEST,
    )


def search_shard(
    queries: np.ndarray,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    shard: dict[str, np.ndarray],
    k: int,
) -> tuple[np.ndarray, int]:
    """Find each query's top ``k`` matches in one shard that meet its score threshold.

    Returns rows of (query id, vector id, score) and the number of scores computed.
    """
    ids = shard["ids"]
    vectors = shard["vectors"]
    distances = shard["distances"]
    annulus_size = math.ceil(len(ids) / ANNULI_PER_SHARD)
    starts = np.arange(0, len(ids), annulus_size)
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    annuli = Annuli(
        distances[starts],
        np.maximum.reduceat(distances, starts),
        np.maximum.reduceat(norms, starts),
    )
    bounds = score_upper_bounds(queries.astype(float), shard["pivot"][None], annuli)

    thresholds = thresholds.copy()
    top_scores = np.full((len(queries), k), LOWEST)
    candidates = [np.zeros((0, 3), np.int64)]
    num_scored = 0
    for next_annulus in np.argsort(-bounds, axis=1).T:
        is_active = bounds[np.arange(len(queries)), next_annulus] >= thresholds
        if not is_active.any():
            break
        for annulus in np.unique(next_annulus[is_active]):
            query_rows = np.flatnonzero(is_active & (next_annulus == annulus))
            annulus_slice = slice(annulus * annulus_size, (annulus + 1) * annulus_size)
            scores = _inner_products(queries[query_rows], vectors[annulus_slice])
            is_not_self = query_ids[query_rows, None] != ids[annulus_slice]
            top_scores[query_rows] = np.partition(
                np.hstack(
                    [top_scores[query_rows], np.where(is_not_self, scores, LOWEST)]
                ),
                -k,
                axis=1,
            )[:, -k:]
            thresholds[query_rows] = np.maximum(
                thresholds[query_rows], top_scores[query_rows, 0]
            )
            row, column = np.nonzero(
                is_not_self & (scores >= thresholds[query_rows, None])
            )
            candidates.append(
                np.column_stack(
                    [query_rows[row], ids[annulus_slice][column], scores[row, column]]
                )
            )
            num_scored += scores.size

    matches = np.concatenate(candidates)
    matches = matches[matches[:, 2] >= thresholds[matches[:, 0]]]
    matches = matches[np.lexsort((matches[:, 1], ~matches[:, 2], matches[:, 0]))]
    matches = matches[
        np.arange(len(matches)) - np.searchsorted(matches[:, 0], matches[:, 0]) < k
    ]
    matches[:, 0] = query_ids[matches[:, 0]]
    return matches, num_scored


def _search(
    index: PivotIndex, queries: DataFrame, k: int, home_only: bool
) -> DataFrame:
    index_metadata = index.directory

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, annuli, shard_counts = index_metadata.value
        for block in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(QUERIES_PER_BLOCK)
        ):
            vectors = _to_matrix(block["vector"], pivots.shape[1])
            thresholds = block["floor"].fill_null(LOWEST).to_numpy()
            if home_only:
                probe_mask = _find_nearest_pivots(vectors.astype(float), pivots)[
                    :, None
                ] == np.arange(len(pivots))
            else:
                probe_mask = (
                    score_upper_bounds(vectors.astype(float), pivots, annuli)
                    >= thresholds[:, None]
                )
            packed_queries = np.column_stack(
                [block["query_id"].to_numpy(), thresholds, vectors]
            )
            for pivot in np.flatnonzero(probe_mask.any(axis=0) & (shard_counts > 0)):
                shard_ids = (
                    [packed_queries[0, 0] % shard_counts[pivot]]
                    if home_only
                    else np.arange(shard_counts[pivot])
                )
                yield pa.record_batch(
                    {
                        "pivot": [pivot],
                        "lane": [shard_ids],
                        "block": [packed_queries[probe_mask[:, pivot]].tobytes()],
                    }
                )

    def probe_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = index_metadata.value[0]
        for probe in (row for batch in batches for row in batch.to_struct_array()):
            block = np.frombuffer(probe["block"].as_py(), np.int64).reshape(
                -1, pivots.shape[1] + 2
            )
            shard = {
                name: probe[name].values.to_numpy() for name in ("ids", "distances")
            }
            shard["pivot"] = pivots[probe["pivot"].as_py()]
            shard["vectors"] = _to_matrix(probe["vectors"].values, pivots.shape[1])
            matches, _ = search_shard(block[:, 2:], block[:, 0], block[:, 1], shard, k)
            yield pa.record_batch(list(matches.T), ["query_id", "vec_id", "score"])

    routed_df = queries.mapInArrow(
        route_queries, "`pivot` bigint, lane array<bigint>, block binary"
    )
    probes_df = routed_df.withColumn("lane", explode("lane")).join(
        index.lanes.hint("merge"), ["pivot", "lane"]
    )
    matches_df = probes_df.mapInArrow(
        probe_shards, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked_df = extend(
        matches_df,
        {
            "rank": "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        },
    )
    return ranked_df.filter(f"rank <= {k}").select(
        "query_id", "rank", "vec_id", "score"
    )


def _to_matrix(list_array: pa.Array, dims: int) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded integer matrix with ``dims`` columns.

    Longer lists are truncated, since their extra components would only be multiplied by zero padding.
    """
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(dims, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dims]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 if every partial sum fits in 53 bits and Python ints otherwise."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).max() * np.abs(right).max() * queries.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, LOWEST, HIGHEST
    ).astype(np.int64)


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots**2).sum(axis=1) - 2 * points @ pivots.T, axis=1)


def _fit_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Return the sample's centroids after a fixed number of k-means iterations."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    pivots = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_pivots
    ]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _find_nearest_pivots(points, pivots)
        pivots = np.array(
            [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots
