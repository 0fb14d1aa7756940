"""Near-duplicate document clustering using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets collapse into one node, and nodes that match on a band share a bucket. To
avoid materializing all pairs in a bucket, its members are first compared with its most central member, which links
nearly all of a duplicate cluster. Only members still in different components are then compared pairwise, in
tiles of bounded size, so that no edge between two components is missed. Each tile emits only the few pairs
that neither the signatures nor the intersection upper bound can rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.llm.batches import derive_columns, map_batches, map_slices
from corkboard.llm.columns import unique_column_name, version, sanitize_text
from corkboard.llm.components import find_connected_components
from corkboard.llm.minhash import (
    SIGNATURE_DTYPE,
    SimilarityConfig,
    intersection_upper_bound,
    to_parity_matrix,
    to_signature_matrix,
)
from corkboard.operators.joins import (
    ROWS_PER_TASK,
    HotKeys,
    split_by_key,
    detect_hot_keys,
)
from corkboard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)


@stored_result
def _get_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``size``, ``band`` and ``bucket`` for the members of LSH buckets with multiple nodes.

    Also adds ``centrality``, the total size of a node's buckets, which peaks at the centre of a duplicate cluster.
    """
    band_bytes = similarity.band_rows * SIGNATURE_DTYPE.itemsize
    node_bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    node_buckets = node_bands.select("node", "size", "band", bucket.alias("bucket"))
    shared_buckets, hot_buckets = detect_hot_keys(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1), ["bucket"]
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return (
        hot_buckets.join(node_buckets, shared_buckets)
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each member (``src``) with the most central member (``dst``) of each of its buckets."""
    centre = F.max(F.struct("centrality", "node"))["node"].alias("dst")
    centres, hot_buckets = detect_hot_keys(
        members.groupBy("bucket").agg(centre, F.count("*").alias("count")), ["bucket"]
    )
    pairs = hot_buckets.join(
        members.select("bucket", F.col("node").alias("src")), centres
    ).select("src", "dst")
    return pairs.filter(F.col("src") != F.col("dst")).distinct()


def _join_endpoint_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a (node, value) table to both endpoints of each pair, adding ``of_src`` and ``of_dst``."""
    pairs, metrics = materialize_with_metrics(pairs, pairs=F.count("*"))
    for endpoint in ("src", "dst"):
        hot_keys = (
            HotKeys.of(pairs, [endpoint])
            if metrics["pairs"] > ROWS_PER_TASK
            else HotKeys([endpoint])
        )
        pairs = hot_keys.join(pairs, node_values.toDF(endpoint, f"of_{endpoint}"))
    return pairs.select("src", "dst", "of_src", "of_dst")


def _prune_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop pairs whose signatures show they are very unlikely to reach the similarity threshold."""

    def prune(src: pa.Array, dst: pa.Array, *signatures: pa.Array) -> list[pa.Array]:
        src_rows = np.arange(len(src))
        remaining = similarity.survivors(
            to_signature_matrix(pa.concat_arrays(signatures)),
            src_rows,
            src_rows + len(src),
        )
        return [src.take(remaining), dst.take(remaining)]

    return map_slices(
        _join_endpoint_values(pairs, candidates.select("node", "signature")),
        prune,
        "src bigint, dst bigint",
    )


@stored_result
def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity reaches the threshold."""

    def verify(
        src: pa.Array, dst: pa.Array, src_texts: pa.Array, dst_texts: pa.Array
    ) -> list[pa.Array]:
        is_match = pa.array(
            map(similarity.are_linked, src_texts.to_pylist(), dst_texts.to_pylist()),
            pa.bool_(),
        )
        return [src.filter(is_match), dst.filter(is_match)]

    return map_slices(
        _join_endpoint_values(pairs, candidates.select("node", "text")),
        verify,
        "src bigint, dst bigint",
    )


@stored_result
def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds ``is_stray`` (whether the member is an outlier, i.e. outside the bucket's largest component), ``strays``
    (the number of outliers in the bucket) and ``count`` (the bucket size).
    """
    largest_component = F.max(F.struct("count", "component"))
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            largest_component["component"].alias("main"),
            (F.sum("count") - largest_component["count"]).alias("strays"),
            F.sum("count").alias("count"),
        )
    )
    unresolved_buckets, hot_buckets = detect_hot_keys(
        bucket_stats.filter(F.col("strays") > 0), ["bucket"]
    )
    return (
        hot_buckets.join(members, unresolved_buckets)
        .withColumn("is_stray", F.col("component") != F.col("main"))
        .drop("main")
    )


def _build_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Cross each bucket's outlier blocks with its member blocks. Each tile is one array, with the outliers first."""
    block_counts = [
        F.ceil(F.col(count_col) / tile_rows) for count_col in ("strays", "count")
    ]
    assigned_blocks = [
        F.pmod(F.xxhash64("node"), num_blocks) for num_blocks in block_counts
    ]
    all_blocks = [
        F.explode(F.sequence(F.lit(0), num_blocks - 1)) for num_blocks in block_counts
    ]
    fields = ("node", "component", "is_stray", "size", "signature", "parities")

    def replicate_to_tiles(df: DataFrame, side: int, tile_coords: list) -> DataFrame:
        member = F.struct(F.lit(side).alias("side"), *fields).alias("member")
        return df.select(
            "bucket",
            "band",
            tile_coords[0].alias("row"),
            tile_coords[1].alias("column"),
            member,
        )

    both_sides = replicate_to_tiles(
        members.filter("is_stray"), 0, [assigned_blocks[0], all_blocks[1]]
    ).union(replicate_to_tiles(members, 1, [all_blocks[0], assigned_blocks[1]]))
    tiles = both_sides.groupBy("bucket", "band", "row", "column")
    return tiles.agg(F.sort_array(F.collect_list("member")).alias("members")).select(
        "band", "members"
    )


def _find_candidates_in_tiles(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield cross-component node pairs that pass pruning, emitting each only for its first matching band."""
    members = tiles["members"].flatten()
    side, node, component, is_outlier, size = (
        field.to_numpy(zero_copy_only=False) for field in members.flatten()[:5]
    )
    signatures = to_signature_matrix(members.field("signature"))
    parities = to_parity_matrix(members.field("parities"))
    for band, (start, end) in zip(
        tiles["band"].to_pylist(), pairwise(tiles["members"].offsets.to_pylist())
    ):
        right_start = end - side[start:end].sum()
        left = np.arange(start, right_start)[:, None]
        right = np.arange(right_start, end)
        is_eligible = (component[left] != component[right]) & (
            ~is_outlier[right] | (node[left] < node[right])
        )
        max_intersection = intersection_upper_bound(
            parities[left], parities[right], size[left] + size[right]
        )
        pairs = np.argwhere(
            is_eligible & similarity.reaches(max_intersection, size[left], size[right])
        ) + (start, right_start)
        pairs = pairs[similarity.survivors(signatures, *pairs.T)]
        earlier_bands = signatures[pairs, : band * similarity.band_rows].reshape(
            len(pairs), 2, band, similarity.band_rows
        )
        yield node[
            pairs[~(earlier_bands[:, 0] == earlier_bands[:, 1]).all(axis=2).any(axis=1)]
        ]


def _find_cross_component_pairs(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in filter(len, batches):
            yield list(
                np.concatenate(list(_find_candidates_in_tiles(batch, similarity))).T
            )

    tiles = _build_tiles(
        _find_unresolved_members(members).join(candidates.drop("text"), "node"),
        tile_rows,
    )
    return map_batches(tiles, compare_tiles, "src bigint, dst bigint")


@stored_result
def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has at least one near duplicate."""
    members = _get_bucket_members(nodes, similarity)
    candidate_nodes = materialize(
        split_by_key(nodes, "node", members)[0].join(members, "node", "semi")
    )
    texts = split_by_key(texts, "doc_id", candidate_nodes.select("example.doc_id"))[0]
    is_representative = F.col("doc_id").eqNullSafe(F.col("example.doc_id")) & (
        F.col("version") == F.col("example.version")
    )
    representatives = texts.join(candidate_nodes, is_representative).select(
        "node", "signature", F.col("text").cast("binary")
    )
    representatives = representatives.dropDuplicates(["node"])
    with_parities = derive_columns(
        representatives,
        representatives.columns,
        [F.col("text")],
        similarity.parities,
        "parities binary",
    )
    candidates = materialize(with_parities)

    edges = _verify_pairs(
        _prune_pairs(_pair_with_bucket_centres(members), candidates, similarity),
        candidates,
        similarity,
    )
    labelled_members = members.join(find_connected_components(edges), "node", "left")
    labelled_members = labelled_members.withColumn(
        "component", F.coalesce("component", "node")
    )
    cross_component_pairs = _find_cross_component_pairs(
        labelled_members, candidates, similarity, tile_rows
    )
    return find_connected_components(
        edges.union(_verify_pairs(cross_component_pairs, candidates, similarity))
    )


@stored_result
def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 256,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``version``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    A cluster is a connected component of the similarity graph. ``component_id`` is its smallest id, and that
    document is marked ``kept``. Texts without words have no shingles and never match. Rows that share an id are
    clustered by their own text and distinguished by ``version``. Null ids sort last.
    """
    texts = documents.select(
        "doc_id", version().alias("version"), sanitize_text().alias("text")
    )
    sketch_schema = "size bigint, digest binary, signature binary"
    sketches = materialize(
        derive_columns(
            texts,
            ["doc_id", "version"],
            [F.col("text")],
            similarity.sketch,
            sketch_schema,
        )
    )
    non_empty_sketches = sketches.filter(F.col("size") > 0)
    doc_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "version")
    distinct_sets = non_empty_sketches.groupBy("digest", "size").agg(
        F.min(doc_key).alias("example"),
        F.first("signature").alias("signature"),
        F.count("*").alias("count"),
    )
    nodes, hot_digests = detect_hot_keys(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), ["digest"]
    )

    linked_nodes = _find_duplicate_components(nodes, texts, similarity, tile_rows).join(
        nodes.select("node", "digest", "example"), "node"
    )
    canonical_docs = linked_nodes.groupBy("component").agg(
        F.min("example").alias("first"), F.count("*").alias("count")
    )
    canonical_docs, hot_components = detect_hot_keys(canonical_docs, ["component"])
    linked_digests = hot_components.join(linked_nodes, canonical_docs).select(
        "digest", "first"
    )
    canonical_by_digest = nodes.join(linked_digests, "digest", "left").select(
        "digest", F.coalesce("first", "example").alias("first")
    )
    clustered_docs = hot_digests.join(
        non_empty_sketches.drop("signature"), canonical_by_digest
    )
    empty_docs = (
        sketches.filter(F.col("size") == 0)
        .drop("signature")
        .withColumn("first", doc_key)
    )
    return clustered_docs.unionByName(empty_docs).select(
        "doc_id",
        "version",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == doc_key).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate cluster. Rows with the same id and text are also deduplicated."""
    row_counts = (
        near_duplicate_classes(documents, similarity)
        .groupBy("doc_id", "version", "kept")
        .count()
    )
    duplicates = materialize(
        row_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    affected_docs, unaffected_docs = split_by_key(documents, "doc_id", duplicates)
    join_key = unique_column_name(documents, "identity")
    distinct_docs = affected_docs.withColumn(
        join_key, F.struct("doc_id", version().alias("version"))
    ).dropDuplicates([join_key])
    keys_to_drop = duplicates.filter(~F.col("kept")).select(
        F.struct("doc_id", "version").alias(join_key)
    )
    return unaffected_docs.union(
        distinct_docs.join(keys_to_drop, join_key, "anti").drop(join_key)
    )
