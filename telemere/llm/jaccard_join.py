"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the near-duplicates.

Identical texts are deduplicated into one *node*. Nodes that share their minimum-length prefix in a tree of the LSH
forest fall into the same *bucket*. Candidate pairs are not enumerated per bucket. Instead, each node is indexed in one
partition, its *cell*, and queries the cells of the higher-ranked nodes in its buckets. A task processes a *tile*: the
indexed nodes of a cell (`is_host`) and a bounded share of its query nodes. It searches the cell's forest for each
query, verifies the candidates exactly and emits one row per matched node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.llm import arrays
from telemere.llm.components import connected_components, local_connected_components
from telemere.llm.frames import (
    MAX_DOC_ID,
    columns_except,
    compute_num_groups,
    salted_lookup,
    apply_in_batches,
    doc_id_sort_key,
    text_or_empty,
)
from telemere.llm.lsh_forest import Forest, Shingles
from telemere.llm.texts import Texts
from telemere.operators.lookups import LookupTable
from telemere.reuse import truncate_lineage

# Minimum load per text, in shingles. This bounds the number of texts in a tile.
_MIN_LOAD = 500

# Shingles shared by more than 1 / _DENSE_SHARE of a tile's pairs are counted by dense matrix multiplication.
_DENSE_SHARE = 512
_SHINGLES_PER_STEP = 1024

_NODE_KEY = ["first_id", "tag"]
_EDGES_SCHEMA = "node struct<first_id: long, tag: long>, root struct<first_id: long, tag: long>, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Texts match if their `shingle_words`-word shingle sets have Jaccard >= `threshold`.

    A pair at the threshold is found with probability `recall`, and more similar pairs with higher probability. There
    are no false positives. `tile_shingles` controls the task size and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 1 - 1e-8
    tile_shingles: int = 400_000

    @property
    def forest(self) -> Forest:
        return Forest(self.threshold, self.recall)


def link_similar(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Replace `text` with `class_id`, the minimum id in the row's cluster, and `n_links`, the number of similar rows.

    Clusters are the connected components of the similarity graph. A text shorter than one shingle matches only texts
    with the same words; null, empty and blank texts all match each other, as do duplicate rows. `class_id` is null if
    no row in the cluster has an id. Empty input returns no rows. Other columns are passed through unless their name
    collides with an output column.
    """
    texts = _add_node_keys(docs, replaced=["text", "class_id", "n_links"])
    joined = _build_cluster_lookup(texts, config).join_to(
        texts.select("row", "id", "digest"), "left", spread_by=["id"]
    )
    class_id = F.nullif(F.coalesce("root.first_id", "id"), F.lit(MAX_DOC_ID)).alias(
        "class_id"
    )
    return joined.select(
        "row.*", class_id, F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_similar(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one row with the minimum id from each `link_similar` cluster."""
    texts = _add_node_keys(docs, replaced=[])
    members = _build_cluster_lookup(texts, config).join_to(
        truncate_lineage(texts.select("node", "digest"))
    )
    duplicates = members.filter(F.col("node") != F.col("root")).select("node")
    return (
        texts.select("node", "row")
        .dropDuplicates(["node"])
        .join(duplicates, "node", "left_anti")
        .select("row.*")
    )


def _add_node_keys(docs: DataFrame, replaced: list[str]) -> DataFrame:
    """Return each input `row` as a struct, with its `id`, `text`, content hash `digest` and `node` key."""
    row = F.struct(*columns_except(docs, replaced)).alias("row")
    texts = docs.select(
        row, doc_id_sort_key().alias("id"), text_or_empty().alias("text")
    )
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn(
        "node", _node_key(F.col("id"))
    )


def _build_cluster_lookup(texts: DataFrame, config: SimilarityConfig) -> LookupTable:
    """Map the `digest` of each matched text to `n_links` and `root`, the minimum node key in its cluster."""
    nodes = _nodes(texts, config)
    assignments = _assign_tiles(nodes, config).join(
        nodes.drop("digest", "load"), "node"
    )
    node_texts = texts.select("node.*", "text").dropDuplicates(_NODE_KEY)
    tiles = (
        assignments.select("*", "node.*")
        .drop("node")
        .join(node_texts, _NODE_KEY)
        .groupBy("cell", "part")
    )
    edges = truncate_lineage(
        tiles.applyInArrow(lambda tile: _verify_candidates(tile, config), _EDGES_SCHEMA)
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = nodes.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    linked = clusters.select(
        "digest", F.coalesce("root", "node").alias("root"), n_links
    ).filter("n_links > 0")
    return salted_lookup(linked, "digest")


def _node_key(first_id: Column) -> Column:
    """Build a key that sorts by id and distinguishes different texts with the same id."""
    return F.struct(first_id.alias("first_id"), F.xxhash64("digest").alias("tag"))


def _nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its MinHash labels, computed map-side to avoid shuffling the text."""

    def compute_signatures(batch: pa.Array) -> pa.Array:
        shingles = Shingles.of(Texts.of(batch), config.shingle_words)
        labels = config.forest.labels(shingles)
        offsets = np.arange(len(labels) + 1) * labels.shape[1]
        load = np.maximum(np.diff(shingles.offsets), _MIN_LOAD)
        return arrays.to_struct_array(
            labels=arrays.to_list_array(offsets, labels.ravel()), load=load
        )

    signature = apply_in_batches(
        compute_signatures, F.col("text"), "labels array<long>, load long"
    )
    signatures = texts.select("digest", "id", F.inline(F.array(signature)))
    deduplicated = signatures.groupBy("digest", "labels", "load").agg(
        F.count("*").alias("copies"), F.min("id").alias("id")
    )
    return truncate_lineage(
        deduplicated.withColumn("node", _node_key(F.col("id"))).drop("id")
    )


def _assign_tiles(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's `rank` and the tiles (`cell`, `part`) in which it is indexed (`is_host`) or is a query."""
    memberships = _bucket_memberships(nodes, config.forest)
    indexed_nodes = truncate_lineage(_assign_cells(memberships, config.tile_shingles))

    bucket_cells = truncate_lineage(
        memberships.select("node", "bucket").join(indexed_nodes, "node")
    )
    max_ranks = bucket_cells.groupBy("bucket", F.col("cell").alias("visited")).agg(
        F.max(_rank_sort_key()).alias("highest")
    )
    probes = (
        salted_lookup(max_ranks, "bucket")
        .join_to(bucket_cells)
        .filter(_rank_sort_key() < F.col("highest"))
    )
    query_nodes = truncate_lineage(
        probes.select("node", "rank", "load", F.col("visited").alias("cell")).distinct()
    )

    num_parts = F.ceil(F.sum("load") / config.tile_shingles).alias("parts")
    parts_per_cell = LookupTable.of(
        query_nodes.groupBy("cell").agg(num_parts), ["cell"]
    )
    all_nodes = indexed_nodes.withColumn("is_host", F.lit(True)).unionByName(
        query_nodes.withColumn("is_host", F.lit(False))
    )
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    hashed_part = F.array(F.pmod(F.xxhash64("node"), "parts"))
    part = F.explode(F.when(F.col("is_host"), all_parts).otherwise(hashed_part)).alias(
        "part"
    )
    return parts_per_cell.join_to(all_nodes).select(
        "node", "rank", "is_host", "cell", part
    )


def _rank_sort_key() -> Column:
    return F.struct("rank", "node")


def _bucket_memberships(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per node and LSH bucket with the bucket's `size`, excluding singleton buckets."""
    unused_bits = forest.bits_below(forest.shortest_prefix)
    labels = nodes.select("node", "load", F.posexplode("labels").alias("tree", "label"))
    members = labels.select(
        "node",
        "load",
        F.xxhash64("tree", F.shiftright("label", unused_bits)).alias("bucket"),
    )
    shared_buckets = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return truncate_lineage(salted_lookup(shared_buckets, "bucket").join_to(members))


def _assign_cells(memberships: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each node a `cell` and a `rank`.

    Nodes are partitioned by their primary bucket (`home`), the largest one they belong to. Large buckets are salted
    across cells, and small ones share a cell. Larger buckets rank higher, so that the smaller side queries the larger.
    """
    primary_buckets = truncate_lineage(
        memberships.groupBy("node", "load").agg(
            F.max(F.struct("size", "bucket")).alias("home")
        )
    )
    bucket_loads = salted_lookup(
        primary_buckets.groupBy("home").agg(F.sum("load").alias("home_load")), "home"
    )
    num_cells = compute_num_groups(
        memberships.sparkSession,
        bucket_loads.rows.agg(F.sum("home_load")).first()[0] or 0,
        tile_shingles,
    )
    salted_hash = F.xxhash64(
        "home", F.pmod(F.hash("node"), F.ceil(F.col("home_load") / tile_shingles))
    )
    rank = F.shiftleft(F.col("home.size"), 20) + F.pmod(salted_hash, F.lit(1 << 20))
    return bucket_loads.join_to(primary_buckets).select(
        "node",
        "load",
        F.pmod(salted_hash, F.lit(num_cells)).alias("cell"),
        rank.alias("rank"),
    )


def _verify_candidates(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify a tile's candidate pairs and return each matched node's link count and component root within the tile."""
    keys = np.column_stack([tile[name].to_numpy() for name in ("rank", *_NODE_KEY)])
    keys, first_rows, dense_ranks = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    is_indexed = tile["is_host"].to_numpy()
    rows = np.unique(dense_ranks + is_indexed * len(tile), return_index=True)[1]
    num_queries = np.count_nonzero(~is_indexed[rows])
    query_rows = rows[:num_queries]
    indexed_rows = rows[num_queries:]

    labels = arrays.flatten_list_array(tile["labels"])[1].reshape(len(tile), -1)
    candidates = config.forest.candidates(labels[indexed_rows], labels[query_rows])
    query_pos, indexed_pos = np.nonzero(
        candidates & (dense_ranks[query_rows, None] < dense_ranks[indexed_rows])
    )
    sizes, overlaps = _count_shingle_overlaps(
        Shingles.of(Texts.of(tile["text"].take(rows)), config.shingle_words),
        num_queries,
    )
    overlaps = overlaps[query_pos, indexed_pos]
    is_similar = (
        overlaps / (sizes[query_pos] + sizes[num_queries + indexed_pos] - overlaps)
        >= config.threshold
    )
    left = dense_ranks[query_rows][query_pos[is_similar]]
    right = dense_ranks[indexed_rows][indexed_pos[is_similar]]

    node_keys = arrays.to_struct_array(first_id=keys[:, 1], tag=keys[:, 2])
    copies = tile["copies"].to_numpy()[first_rows]
    link_counts = np.bincount(left, copies[right], len(node_keys)) + np.bincount(
        right, copies[left], len(node_keys)
    )
    roots = local_connected_components(len(node_keys), left, right)
    return pa.table(
        {
            "node": node_keys,
            "root": node_keys.take(roots),
            "links": link_counts.astype(np.int64),
        }
    ).filter(link_counts > 0)


def _count_shingle_overlaps(
    shingles: Shingles, num_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct shingle counts per text and the overlap matrix of the first `num_queries` texts with the rest."""
    num_texts = len(shingles.offsets) - 1
    shingle_ids = (
        pa.array(shingles.hashes)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    postings = np.sort(
        shingle_ids << 32 | arrays.lengths_to_segment_ids(np.diff(shingles.offsets))
    )
    postings = postings[arrays.run_offsets(postings)[:-1]]
    text_ids = postings & 0xFFFFFFFF
    posting_offsets = arrays.run_offsets(postings >> 32)
    starts = posting_offsets[:-1]
    lengths = np.diff(posting_offsets)
    query_counts = arrays.segment_sums(text_ids < num_queries, posting_offsets)
    indexed_counts = lengths - query_counts

    overlaps = np.zeros((num_queries, num_texts - num_queries), np.int32)
    shared_shingles = np.flatnonzero(query_counts * indexed_counts)
    for batch_start in range(0, len(shared_shingles), _SHINGLES_PER_STEP):
        batch = shared_shingles[batch_start : batch_start + _SHINGLES_PER_STEP]
        is_dense = (
            query_counts[batch] * indexed_counts[batch] * _DENSE_SHARE > overlaps.size
        )
        dense, sparse = batch[is_dense], batch[~is_dense]
        if len(dense):
            matrix = np.zeros((num_texts, len(dense)), np.float32)
            matrix[
                text_ids[arrays.concat_ranges(starts[dense], lengths[dense])],
                arrays.lengths_to_segment_ids(lengths[dense]),
            ] = 1
            overlaps += (matrix[:num_queries] @ matrix[num_queries:].T).astype(np.int32)
        query_shingles = np.repeat(sparse, query_counts[sparse])
        left = np.repeat(
            text_ids[arrays.concat_ranges(starts[sparse], query_counts[sparse])],
            indexed_counts[query_shingles],
        )
        right = (
            text_ids[
                arrays.concat_ranges(
                    starts[query_shingles] + query_counts[query_shingles],
                    indexed_counts[query_shingles],
                )
            ]
            - num_queries
        )
        np.add.at(
            overlaps.reshape(-1), left * (num_texts - num_queries) + right, np.int32(1)
        )
    return np.bincount(text_ids, minlength=num_texts), overlaps
