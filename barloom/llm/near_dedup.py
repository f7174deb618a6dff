"""Cluster near-duplicate documents using ProbMinHash, LSH banding, exact verification and connected components.

Any two texts that share a band and meet the similarity threshold end up in the same cluster, regardless of bucket size.
The candidate pairs of a bucket are never materialized:

1. Texts with identical shingles are deduplicated to one representative.
2. Each bucket member is compared with the bucket's leader. This merges most near duplicates in linear time.
3. Large buckets are pruned, also in linear time, of texts that cannot reach the threshold on frequent shingles alone,
   such as pages that share a site's boilerplate. Any match for such a text must also contain one of its rarest shingles
   (prefix filtering; Chaudhuri et al., 2006), so the text moves to small buckets of the texts containing them.
4. Members still outside their bucket's largest cluster are compared with all other members, one pair of blocks (a tile)
   at a time. Buckets with the same largest cluster are merged first, and each task returns only edges between clusters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from barloom.functions.frames import aggregate, extend, project
from barloom.llm.batches import mix64, prepare_workers, release_memory
from barloom.llm.components import connected_components
from barloom.llm.frames import (
    DOC_KEY,
    MAX_DOC_ID,
    VARIANT_KEY,
    select_keyed_texts,
    materialize,
    unique_column_name,
    with_group_aggregates,
)
from barloom.llm.probminhash import (
    SimilarityBounds,
    compute_band_keys,
    compute_signatures,
    similarity,
    build_weighted_shingles,
)
from barloom.operators.groups import salted_join

ROUNDING_TOLERANCE = 1e-9
LARGE_TILE_BYTES = 1 << 20
SHINGLES_PER_FILE = 4_000_000
# Fixed weight added to each text's shingle count, so that blocks of very short texts are also bounded in size.
TEXT_OVERHEAD = 100
CLUSTER_RANGE_AGGS = {"lowest": ("min(root)", "min"), "highest": ("max(root)", "max")}
HAS_MULTIPLE_CLUSTERS = "lowest < highest"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    With 25 bands of 5 slots, the LSH false negative rate is 1 in 20,000 at similarity 0.8 and 1 in two million at 0.85.

    The last three settings affect performance but not recall: ``block_shingles`` is the block size, ``screen_shingles``
    is the bucket size above which prefix filtering applies, and ``rare_holders`` is the maximum document frequency of a
    rare shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_slots: int = 5
    block_shingles: int = 400_000
    screen_shingles: int = 100_000
    rare_holders: int = 32


def find_near_duplicate_clusters(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns only ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` (its row count) and ``is_first``.

    Shingles are weighted by frequency and ignore case and spacing. A text shorter than one shingle matches only texts
    with the same words; null, empty and blank texts form one cluster. Clustering depends only on the text, so duplicate
    rows get the same result. Null ids sort last, and a cluster containing only null ids has a null ``class_id``.
    """
    id_exprs = {
        "doc_id": f"nullif(doc, {MAX_DOC_ID})",
        "class_id": f"nullif(head.doc, {MAX_DOC_ID})",
    }
    return project(
        _assign_clusters(docs, settings),
        [],
        id_exprs | {"class_size": "class_size", "is_first": "is_first"},
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the one with the smallest id, with ties broken by text hash."""
    key_cols = {
        unique_column_name(docs, "doc"): expr(DOC_KEY),
        unique_column_name(docs, "variant"): expr(VARIANT_KEY),
    }
    first_keys_df = (
        _assign_clusters(docs, settings)
        .filter("is_first")
        .select("doc", "variant")
        .toDF(*key_cols)
    )
    return (
        docs.withColumns(key_cols)
        .dropDuplicates(list(key_cols))
        .join(first_keys_df, list(key_cols), "semi")
        .drop(*key_cols)
    )


def _assign_clusters(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    prepare_workers(docs.sparkSession)
    sketches_df = _compute_sketches(select_keyed_texts(docs), settings)
    num_files = sketches_df.selectExpr(
        f"ceil(sum(weight) / {SHINGLES_PER_FILE})"
    ).first()[0]
    with_original_df = with_group_aggregates(
        sketches_df, ["high", "low"], "node", {"original": ("min(node)", "min")}
    )
    nodes_df = materialize(with_original_df.drop("high", "low"), "originals", num_files)
    members = materialize(
        _assign_lsh_buckets(nodes_df.filter("node = original")), "buckets", num_files
    )
    candidate_keys_df = nodes_df.join(members, "node", "semi").select(
        "doc", "variant", "node"
    )
    candidates_df = (
        select_keyed_texts(docs)
        .join(candidate_keys_df, ["doc", "variant"])
        .dropDuplicates(["doc", "variant"])
    )
    texts = materialize(candidates_df.select("node", "text"), "candidates", num_files)

    roots_df = connected_components(
        _verify_candidates(
            _build_leader_tiles(members, settings.block_shingles), texts, settings
        ),
        num_files,
    )
    non_leaders_df = members.filter("node != leader")
    clustered_df = non_leaders_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    merged_buckets_df = materialize(
        _merge_buckets(
            _find_unresolved_members(clustered_df, texts, settings, num_files),
            settings.block_shingles,
        ),
        "buckets",
        num_files,
    )
    new_edges_df = materialize(
        _verify_candidates(
            _outsider_tiles(merged_buckets_df, settings.block_shingles), texts, settings
        ),
        "links",
        num_files,
    )
    if not new_edges_df.isEmpty():
        roots_df = connected_components(new_edges_df.union(roots_df), num_files)

    with_root_df = salted_join(
        nodes_df.drop("bands"),
        roots_df.withColumnRenamed("node", "original"),
        ["original"],
        "node",
    )
    aggs = {
        "head": ("min(struct(doc, variant))", "min"),
        "class_size": ("count(*)", "sum"),
    }
    with_stats_df = with_group_aggregates(
        with_root_df.withColumn("root", coalesce("root", "original")),
        ["root"],
        "node",
        aggs,
    )
    return extend(
        with_stats_df, {"is_first": "doc = head.doc AND variant = head.variant"}
    )


def _compute_sketches(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute a unique ``node`` id, LSH band keys and a shingle fingerprint (``high``, ``low``) for each row."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = build_weighted_shingles(batch["text"], settings.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(shingles, settings.bands * settings.band_slots),
                settings.bands,
            )
            counts = shingles.weights.astype(np.int64)
            offsets = shingles.bounds[:-1]
            columns = {
                "high": np.add.reduceat(
                    shingles.hashes.view(np.int64) * counts, offsets
                ),
                "low": np.add.reduceat(
                    mix64(shingles.hashes).view(np.int64) * counts, offsets
                ),
                "weight": np.add.reduceat(counts, offsets) + TEXT_OVERHEAD,
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(band_keys) + 1) * settings.bands, band_keys.ravel()
                ),
            }
            yield pa.record_batch(
                {"doc": batch["doc"], "variant": batch["variant"], **columns}
            )
        release_memory()

    schema = "doc bigint, variant bigint, high bigint, low bigint, weight bigint, bands array<bigint>"
    return materialize(
        texts.mapInArrow(sketch_batches, schema).withColumn(
            "node", monotonically_increasing_id()
        ),
        "sketches",
    )


def _assign_lsh_buckets(representatives_df: DataFrame) -> DataFrame:
    exploded_df = representatives_df.selectExpr(
        "node", "weight", "explode(bands) AS bucket"
    )
    aggs = {
        "members": ("count(*)", "sum"),
        "leader": ("min(node)", "min"),
        "load": ("sum(weight)", "sum"),
    }
    return with_group_aggregates(exploded_df, ["bucket"], "node", aggs, "members > 1")


def _build_leader_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each leader with a block of the other members of the buckets it leads."""
    pairs_df = aggregate(
        members.filter("node != leader"), ["leader", "node"], {"weight": "max(weight)"}
    )
    with_load_df = with_group_aggregates(
        pairs_df, ["leader"], "node", {"load": ("sum(weight)", "sum")}
    )
    tile_expr = f"xxhash64(leader, pmod(xxhash64(node), ceil(load / {block_weight})))"
    tiles_df = with_load_df.selectExpr(
        f"{tile_expr} AS tile", "posexplode(array(leader, node)) AS (side, node)"
    ).distinct()
    return project(
        tiles_df,
        ["tile", "node"],
        {"root": "node", "is_probe": "side = 0", "is_target": "side = 1"},
    )


def _find_unresolved_members(
    members: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    num_files: int | None,
) -> DataFrame:
    """Return the members that could still connect two clusters, bucketed so that each such pair shares a bucket."""
    multi_cluster_df = materialize(
        with_group_aggregates(
            members, ["bucket"], "node", CLUSTER_RANGE_AGGS, HAS_MULTIPLE_CLUSTERS
        ),
        "buckets",
        num_files,
    )
    large_buckets_df = multi_cluster_df.filter(f"load > {settings.screen_shingles}")
    if large_buckets_df.isEmpty():
        return multi_cluster_df

    nodes_df = large_buckets_df.select("node", "root", "weight").distinct()
    candidate_groups_df = materialize(
        _find_candidate_groups(texts.join(nodes_df, "node"), settings, num_files),
        "leads",
        num_files,
    )
    member_dfs = (
        multi_cluster_df.filter(f"load <= {settings.screen_shingles}"),
        large_buckets_df.join(
            candidate_groups_df.filter("circle IS NULL"), "node", "semi"
        ),
        nodes_df.join(
            candidate_groups_df.filter("circle IS NOT NULL").withColumnRenamed(
                "circle", "bucket"
            ),
            "node",
        ),
    )
    unresolved_df = reduce(
        DataFrame.union,
        (df.select("bucket", "node", "root", "weight") for df in member_dfs),
    )
    return materialize(unresolved_df, "buckets", num_files)


def _find_candidate_groups(
    nodes_df: DataFrame, settings: NearDuplicateSettings, num_files: int | None
) -> DataFrame:
    """Use prefix filtering to find the groups in which each ``node`` could match a text from another cluster.

    ``circle`` identifies the small group of texts containing a rare shingle; null means the match could be anywhere.
    Similarity is bounded by the fraction of one text contained in the other. So for two similar texts, their rarest
    shared shingle and all more frequent ones must together reach the threshold in both.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = build_weighted_shingles(batch["text"], settings.shingle_words)
            row_indices = shingles.owners()
            rows = (
                batch.select(["node", "root"])
                .take(row_indices)
                .append_column("shingle", shingles.hashes.view(np.int64))
            )
            yield rows.append_column(
                "share",
                shingles.weights
                / np.bincount(row_indices, shingles.weights)[row_indices],
            )
        release_memory()

    shingles_df = materialize(
        nodes_df.mapInArrow(
            explode_shingles, "node bigint, root bigint, shingle bigint, share double"
        ),
        "shingles",
        num_files,
    )
    aggs = {
        **CLUSTER_RANGE_AGGS,
        "holders": ("count(*)", "sum"),
        "holder_set": ("bit_xor(xxhash64(node))", "bit_xor"),
    }
    shared_shingles_df = with_group_aggregates(
        shingles_df, ["shingle"], "node", aggs, HAS_MULTIPLE_CLUSTERS
    )
    group_exprs = {
        "size": f"least(holders, {settings.rare_holders + 1})",
        "circle": f"IF(holders <= {settings.rare_holders}, holder_set, NULL)",
    }
    group_shares_df = aggregate(
        extend(shared_shingles_df, group_exprs),
        ["node", *group_exprs],
        {"share": "sum(share)"},
    )
    cumulative_df = extend(
        group_shares_df,
        {"reach": "sum(share) OVER (PARTITION BY node ORDER BY size DESC, circle)"},
    )
    return cumulative_df.filter(
        col("reach") >= settings.threshold - ROUNDING_TOLERANCE
    ).select("node", "circle")


def _find_largest_clusters(members: DataFrame) -> DataFrame:
    """Return each multi-cluster bucket's largest cluster (``main_root``) and the weight ``inside`` and ``outside`` it."""
    cluster_weights_df = aggregate(
        members, ["bucket", "root"], {"weight": "sum(weight)"}
    )
    bucket_weights_df = aggregate(
        cluster_weights_df,
        ["bucket"],
        {"main": "max(struct(weight, root))", "total": "sum(weight)"},
    )
    output_exprs = {
        "main_root": "main.root",
        "inside": "main.weight",
        "outside": "total - main.weight",
    }
    return project(bucket_weights_df, ["bucket"], output_exprs).filter("outside > 0")


def _merge_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Merge buckets with the same largest cluster until the members outside that cluster fill a block.

    This avoids shuffling the largest cluster once per band.
    """
    with_load_df = with_group_aggregates(
        _find_largest_clusters(members),
        ["main_root"],
        "bucket",
        {"load": ("sum(outside)", "sum")},
    )
    bucket_mapping_df = project(
        with_load_df,
        ["bucket"],
        {"pool": f"xxhash64(main_root, pmod(bucket, ceil(load / {block_weight})))"},
    )
    joined_df = salted_join(members, bucket_mapping_df, ["bucket"], "node", "inner")
    return project(joined_df, ["node", "root", "weight"], {"bucket": "pool"}).distinct()


def _outsider_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each block outside a bucket's largest cluster with itself and every later block."""
    block_count_exprs = {
        side: f"ceil({side} / {block_weight})" for side in ("inside", "outside")
    }
    block_counts_df = project(
        _find_largest_clusters(members), ["bucket", "main_root"], block_count_exprs
    )
    block_expr = "IF(root = main_root, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    with_block_df = extend(
        salted_join(members, block_counts_df, ["bucket"], "node", "inner"),
        {"block": block_expr},
    )
    block_pairs_df = extend(
        with_block_df,
        {
            "partner": "explode(sequence(0L, IF(block < outside, outside + inside, outside) - 1))"
        },
    )
    tile_exprs = {
        "tile": "xxhash64(bucket, least(block, partner), greatest(block, partner))",
        "is_probe": "block <= partner",
        "is_target": "block >= partner",
    }
    return project(block_pairs_df, ["node", "root"], tile_exprs)


def _verify_candidates(
    tiles_df: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = _find_tile_edges(tile, settings)
        return release_memory(edges) if tile.nbytes > LARGE_TILE_BYTES else edges

    return (
        tiles_df.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "one bigint, other bigint")
    )


def _find_tile_edges(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """Return edges connecting the clusters of all similar probe-target pairs. There are fewer edges than input rows."""
    shingles = build_weighted_shingles(
        tile["text"].combine_chunks(), settings.shingle_words
    )
    upper_bounds = SimilarityBounds(shingles, tile["is_target"].to_numpy())
    threshold = settings.threshold - ROUNDING_TOLERANCE
    roots = tile["root"].to_numpy()
    labels = roots.copy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        if (labels == labels[probe]).all():
            break
        for target in np.flatnonzero(
            (upper_bounds(probe) >= threshold) & (labels != labels[probe])
        ):
            if (
                labels[target] != labels[probe]
                and similarity(shingles, probe, target) >= threshold
            ):
                min_label, max_label = sorted(labels[[probe, target]])
                labels[labels == max_label] = min_label
    return pa.table({"one": roots[labels != roots], "other": labels[labels != roots]})
