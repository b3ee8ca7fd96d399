"""Link documents by the Jaccard similarity of their word shingles and cluster the near-duplicates.

1. Exact duplicates are collapsed into one *node* per distinct text.
2. Nodes that share a band of their MinHash sketches go into the same LSH *bucket*.
3. In a large group of similar nodes, those close to the group's consensus form a *clique*. The
   triangle inequality guarantees they are all linked, so pairwise comparison is skipped. When only
   clusters are needed, the clique also includes nodes connected to the group's most central node.
4. The remaining pairs of sketches in each bucket are compared incrementally and pruned once they
   are very unlikely to reach the threshold.
5. The remaining candidates are verified by exact comparison of their full texts.

Pairs are never materialized as rows. Large buckets are split into parts, and a task filters one
*tile*, or pair of parts. Similar nodes are assigned to the same *block*, so filtering only reports
which blocks a node must be compared with, and each text is sent once to each such tile of two
blocks. A tile emits each node's link count and one node it is connected to, which is enough to
build the clusters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    ragged_indices,
    run_offsets,
    slices_by_weight,
)
from newsgauge.llm.corpus import (
    conform_to_schema,
    select_text,
    sanitize_text,
    exclude_keys,
)
from newsgauge.llm.minhash import (
    N_HASHES,
    MinHash,
    jaccard_matrix,
    similarity_to_consensus,
)
from newsgauge.llm.tasks import (
    TEXT_CHUNK_BYTES,
    Batches,
    map_batches,
    map_texts,
    iter_group_batches,
)
from newsgauge.llm.words import shingles, split_words
from newsgauge.operators.graph import connected_components
from newsgauge.operators.joins import lookup_join
from newsgauge.operators.ranking import top_per_group
from newsgauge.sources.scratch import materialize, materialize_with_metrics

PAIR_BATCH_SIZE = 200_000
# Texts sampled per group. The consensus is the set of shingles found in a majority of them.
CONSENSUS_TEXTS = 5
# Groups larger than this fraction of a block are checked for cliques, in batches of that size.
CLUSTER_FRACTION = 1 / 8


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    See ``MinHash`` for ``tolerance``. The limits on nodes per bucket part, and on nodes and
    shingles per block, bound task memory without dropping any data.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-8
    part_nodes: int = 1024
    block_nodes: int = 512
    block_shingles: int = 500_000

    def blocks_filled(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of nodes would fill."""
        blocks_by_shingles = F.sum("n_shingles") / self.block_shingles
        return F.greatest(F.count("*") / self.block_nodes, blocks_by_shingles)


def _text_digest() -> Column:
    return F.unhex(F.md5(sanitize_text()))


def _sketch_documents(
    texts: DataFrame, minhash: MinHash, shingle_words: int
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        hashes, offsets = shingles(split_words(batch), shingle_words)
        sketch_offsets = N_HASHES * np.arange(len(offsets))
        sketches = to_binary_array(
            minhash.sketch(hashes, offsets).ravel(), sketch_offsets
        )
        return {"n_shingles": np.diff(offsets), "sketch": sketches}

    return map_texts(texts, sketch_batch, "n_shingles long, sketch binary")


def _find_candidates(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their ``text``, ``buckets`` and ``home``.

    ``home`` is the smallest node id across a node's shared buckets. Similar nodes usually have the
    same value, so it serves as a grouping key.
    """
    band_bytes = minhash.band_size * minhash.value_type.itemsize
    bands = f"explode(sequence(0, {N_HASHES // minhash.band_size - 1})) AS band"
    members = nodes.selectExpr("node", "sketch", bands).selectExpr(
        "node",
        f"xxhash64(band, substring(sketch, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("node").alias("first"))
        .filter("size > 1")
    )
    node_buckets = materialize(
        lookup_join(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.expr("min(first) AS home"),
            F.expr("collect_list(struct(bucket, size)) AS buckets"),
        )
    )
    join_key = F.expr("struct(first_id AS doc_id, digest)")
    candidates = lookup_join(nodes, node_buckets, "node").withColumn(
        "original", join_key
    )
    node_keys = materialize(candidates.select("original", "node"))
    keyed_texts = texts.selectExpr("struct(doc_id, digest) AS original", "text")
    node_texts = (
        lookup_join(keyed_texts, node_keys, "original")
        .drop("original")
        .dropDuplicates(["node"])
    )
    return materialize(node_texts.join(candidates.drop("original"), "node"))


def _score_in_batches(
    members: DataFrame,
    references: DataFrame,
    score_fn: Callable[..., np.ndarray],
    shingle_words: int,
) -> DataFrame:
    """Score group ``members`` in batches, replicating the group's ``references`` to every batch.

    ``score_fn`` receives a batch's shingle hashes, their offsets and a mask of the reference rows.
    """

    def score_partition(batches: Batches) -> Batches:
        for rows, offsets in iter_group_batches(batches, ["home", "lot"]):
            for batch in (
                rows[start:stop] for start, stop in zip(offsets, offsets[1:])
            ):
                is_reference = batch["is_guest"].to_numpy(zero_copy_only=False)
                scores = pa.array(
                    score_fn(
                        *shingles(split_words(batch["text"]), shingle_words),
                        is_reference,
                    )
                )
                scored = batch.select(["node", "home", "copies"]).append_column(
                    "score", scores
                )
                yield scored.filter(~is_reference)

    columns = ["node", "home", "copies", "text"]
    partitioned = (
        members.selectExpr(
            *columns, "false AS is_guest", "pmod(xxhash64(node), n_lots) AS lot"
        )
        .union(
            references.selectExpr(*columns, "true", "explode(sequence(0, n_lots - 1))")
        )
        .repartition("home", "lot")
        .sortWithinPartitions("home", "lot")
    )
    return materialize(
        map_batches(
            partitioned,
            score_partition,
            "node long, home long, copies long, score double",
        )
    )


def _count_batches(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the number of scoring batches (``n_lots``) needed for each ``home`` group."""
    n_batches = F.ceil(settings.blocks_filled() / CLUSTER_FRACTION).alias("n_lots")
    return members.groupBy("home").agg(n_batches)


def _find_hub_connected_nodes(
    candidates: DataFrame,
    core_nodes: DataFrame,
    hubs: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return the nodes outside ``core_nodes`` that connect to a group's hub within one batch.

    A peripheral node may share no bucket with its group's smallest node, so it is checked against
    both its own ``home`` and that node's ``home``.
    """

    def score_connectivity(
        hashes: np.ndarray, offsets: np.ndarray, is_hub: np.ndarray
    ) -> np.ndarray:
        labels = _connected_components(
            jaccard_matrix(hashes, offsets) >= settings.threshold
        )
        return np.isin(labels, labels[is_hub]).astype(float)

    parent_groups = materialize(
        candidates.selectExpr("node AS home", "home AS next_home")
    )
    peripheral = lookup_join(candidates, core_nodes.select("node"), "node", "left_anti")
    group_ids = F.expr("explode(array_distinct(array(home, next_home)))")
    assignments = lookup_join(peripheral, parent_groups, "home").withColumn(
        "home", group_ids
    )
    target_hubs = materialize(hubs.join(_count_batches(assignments, settings), "home"))
    members = lookup_join(assignments, target_hubs.drop("node"), "home")
    references = lookup_join(candidates.drop("home"), target_hubs, "node")
    connected = _score_in_batches(
        members, references, score_connectivity, settings.shingle_words
    ).filter("score > 0")
    return materialize(
        connected.groupBy("node", "copies").agg(F.min("home").alias("home"))
    )


def _find_cliques(
    candidates: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return each member ``node``, its ``clique`` (smallest node id) and its ``n_links`` within it.

    Jaccard distance is a metric, so two sets are linked if both lie within half the maximum allowed
    distance of any third set.

    If ``count_links`` is false, a clique only needs to fall within one cluster. It then also
    includes nodes connected to the *hub*: the node closest to the consensus, which always belongs
    to a non-empty clique.
    """
    large_groups = materialize(
        _count_batches(candidates, settings).filter("n_lots > 1")
    )
    group_nodes = lookup_join(candidates, large_groups, "home")
    samples = top_per_group(
        group_nodes, ["home"], [F.xxhash64("node")], CONSENSUS_TEXTS
    )
    scored = _score_in_batches(
        group_nodes, samples, similarity_to_consensus, settings.shingle_words
    )
    members = scored.filter(2 * F.col("score") > 1 + settings.threshold).drop("score")
    if not count_links:
        hubs = scored.groupBy("home").agg(
            F.expr("max(struct(score, node)).node AS node")
        )
        members = members.unionByName(
            _find_hub_connected_nodes(candidates, members, hubs, settings)
        )
    aggs = [F.min("node").alias("clique"), F.sum("copies").alias("size")]
    with_sizes = lookup_join(
        members, materialize(members.groupBy("home").agg(*aggs)), "home"
    )
    return materialize(
        with_sizes.selectExpr("node", "clique", "size - copies AS n_links")
    )


def _assign_blocks(
    candidates: DataFrame, cliques: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Add each node's ``clique``, if any, and its ``block``. Cliques get dedicated blocks."""
    with_cliques = lookup_join(
        candidates, cliques.select("node", "clique"), "node", "left"
    )
    grouped = with_cliques.withColumn(
        "family", F.expr("struct(home, clique IS NULL AS outside)")
    )
    n_blocks = F.ceil(settings.blocks_filled()).alias("n_blocks")
    large_groups = materialize(
        grouped.groupBy("family").agg(n_blocks).filter("n_blocks > 1")
    )
    block = F.expr("xxhash64(family, pmod(xxhash64(node), coalesce(n_blocks, 1)))")
    return lookup_join(grouped, large_groups, "family", "left").withColumn(
        "block", block
    )


def _assign_tiles(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replicate each node to every tile ``(bucket, low, high)`` that includes its ``part``.

    A bucket's largest clique occupies the last (``closed``) parts, which are paired only with the
    preceding open parts. Parts consist of whole blocks, so a tile emits only a few blocks per node.
    """
    members = nodes.selectExpr("node", "clique", "block", "sketch", "inline(buckets)")
    largest_cliques = materialize(
        members.filter("clique IS NOT NULL")
        .groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "clique")).alias("largest"))
    )
    block_hash = "xxhash64(bucket, block)"
    return (
        lookup_join(members, largest_cliques, "bucket", "left")
        .selectExpr(
            "*",
            "coalesce(clique = largest.clique, false) AS closed",
            f"ceil(coalesce(largest.count, 0) / {settings.part_nodes}) AS n_closed",
            f"ceil((size - coalesce(largest.count, 0)) / {settings.part_nodes}) AS n_open",
        )
        .filter("n_open > 0")
        .selectExpr(
            "*",
            f"if(closed, n_open + pmod({block_hash}, n_closed), pmod({block_hash}, n_open)) AS part",
            "explode(sequence(0, n_open + if(closed, 0, n_closed) - 1)) AS other",
        )
        .selectExpr(
            "bucket",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
            "part",
            "node",
            "coalesce(clique, node) AS clique",
            "block",
            "sketch",
        )
    )


def _filter_candidate_tiles(tiled: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the block tiles ``(low, high)`` in which each ``node`` still has a pair to verify."""
    tile_keys = ["bucket", "low", "high"]

    def filter_partition(batches: Batches) -> Batches:
        for rows, tile_offsets in iter_group_batches(batches, tile_keys):
            columns = ("node", "clique", "block", "part", "low", "high")
            node, clique, block, part, low, high = (
                rows[name].to_numpy() for name in columns
            )
            sketches = (
                to_byte_buffers(rows["sketch"])[0]
                .view(minhash.value_type)
                .reshape(-1, N_HASHES)
            )
            tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
            part_offsets = run_offsets(tile_ends, part)
            part_ends = np.repeat(part_offsets[1:], np.diff(part_offsets))
            # Pair each row with later rows in its tile; in a two-part tile, only across parts.
            right_starts = np.where(low == high, np.arange(len(rows)) + 1, part_ends)
            n_pairs = tile_ends - right_starts
            blocks, block_idx = np.unique(block, return_inverse=True)
            row_block_keys = np.zeros(0, np.int64)
            for chunk in slices_by_weight(n_pairs, PAIR_BATCH_SIZE):
                row, position = ragged_indices(n_pairs[chunk])
                left = row + chunk.start
                right = right_starts[chunk][row] + position
                pair_idx = minhash.survivors(sketches, left, right)
                pair_idx = pair_idx[clique[left[pair_idx]] != clique[right[pair_idx]]]
                pairs = np.stack([left[pair_idx], right[pair_idx]])
                row_block_keys = np.union1d(
                    row_block_keys, pairs * len(blocks) + block_idx[pairs[::-1]]
                )
            row, other = np.divmod(row_block_keys, len(blocks))
            yield pa.record_batch(
                {"node": node[row], "block": block[row], "other": blocks[other]}
            )

    partitioned = tiled.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "part")
    return (
        map_batches(partitioned, filter_partition, "node long, block long, other long")
        .distinct()
        .selectExpr(
            "node",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _verify_tiles(
    rows: pa.RecordBatch, tile_offsets: np.ndarray, settings: JoinSettings
) -> pa.RecordBatch:
    """Compare each tile's texts exactly. Two-block tiles count only cross-block links."""
    node, block, copies = (
        rows[name].to_numpy() for name in ("node", "block", "copies")
    )
    is_cross_block = rows["low"].to_numpy() != rows["high"].to_numpy()
    hashes, offsets = shingles(split_words(rows["text"]), settings.shingle_words)
    root, n_links = node.copy(), np.zeros_like(node)
    for start, stop in zip(tile_offsets, tile_offsets[1:]):
        tile = slice(start, stop)
        bounds = offsets[start : stop + 1]
        similarity = jaccard_matrix(hashes[bounds[0] : bounds[-1]], bounds - bounds[0])
        if is_cross_block[start]:
            similarity *= block[tile, None] != block[tile]
        adjacency = similarity >= settings.threshold
        root[tile] = node[tile][_connected_components(adjacency)]
        n_links[tile] = adjacency @ copies[tile]
    return pa.record_batch({"node": node, "root": root, "n_links": n_links}).filter(
        n_links > 0
    )


def _verify(requests: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the verified ``n_links`` and component ``root`` of each ``node`` in each tile."""

    def verify_partition(batches: Batches) -> Batches:
        for rows, tile_offsets in iter_group_batches(batches, ["low", "high"]):
            sizes = np.add.reduceat(
                pc.binary_length(rows["text"]).to_numpy(), tile_offsets[:-1]
            )
            for chunk in slices_by_weight(sizes, TEXT_CHUNK_BYTES):
                bounds = tile_offsets[chunk.start : chunk.stop + 1]
                yield _verify_tiles(
                    rows[bounds[0] : bounds[-1]], bounds - bounds[0], settings
                )

    partitioned = requests.repartition("low", "high").sortWithinPartitions(
        "low", "high", "node"
    )
    return map_batches(
        partitioned, verify_partition, "node long, root long, n_links long"
    )


def _build_duplicate_clusters(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the link count and cluster for each ``digest`` with an exact or near-duplicate."""
    aggs = [F.min("root").alias("anchor"), F.sum("n_links").alias("n_near")]
    node_anchors = materialize(links.groupBy("node").agg(*aggs))
    # Most clusters fit in one tile or clique. Only nodes that appear in several merge their roots.
    root_edges = links.join(node_anchors, "node").selectExpr("root AS a", "anchor AS b")
    components = connected_components(root_edges).withColumnRenamed("node", "anchor")
    node_components = lookup_join(
        node_anchors, materialize(components), "anchor", "left"
    )
    duplicates = materialize(
        nodes.join(node_components, "node", "left")
        .filter("copies > 1 OR n_near > 0")
        .selectExpr(
            "digest",
            "copies",
            "struct(first_id IS NULL AS unnamed, first_id, digest) AS rank",
            "coalesce(component, anchor, node) AS component",
            "coalesce(n_near, 0) + copies - 1 AS n_links",
        )
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(
            F.min("rank").alias("leader"), F.sum("copies").alias("class_size")
        )
    )
    return lookup_join(duplicates, representatives, "component").selectExpr(
        "digest",
        "leader.first_id AS class_id",
        "class_size",
        "n_links",
        "leader.digest = digest AS leading_text",
    )


def _similarity_join(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return the ``find_near_duplicates`` columns plus each text's ``digest``.

    ``n_links`` is included only if ``count_links`` is true.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    minhash = MinHash(settings.threshold, settings.tolerance)
    texts = select_text(docs, "doc_id").withColumn("digest", _text_digest())
    sketches = materialize(_sketch_documents(texts, minhash, settings.shingle_words))
    nodes = materialize(
        sketches.groupBy("digest", "n_shingles", "sketch")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = _find_candidates(nodes, texts, minhash)
    cliques = _find_cliques(candidates, settings, count_links)
    tiled = _assign_tiles(_assign_blocks(candidates, cliques, settings), settings)
    requests = materialize(_filter_candidate_tiles(tiled, minhash))
    with_texts = lookup_join(
        candidates.select("node", "copies", "text"), requests, "node"
    )
    links = materialize(_verify(with_texts, settings).union(cliques))
    clusters = materialize(_build_duplicate_clusters(links, nodes))
    return lookup_join(
        sketches.select("doc_id", "digest"), clusters, "digest", "left"
    ).selectExpr(
        "doc_id",
        "digest",
        "if(class_size IS NULL, doc_id, class_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        "class_size IS NULL OR (leading_text AND doc_id <=> class_id) AS is_representative",
    )


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the near-duplicate cluster and link count for each ``(doc_id, text)`` row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    Text is split on whitespace and lowercased. The output columns are ``doc_id``, ``class_id`` (the
    smallest id in the connected component), ``class_size``, ``n_links`` (including exact
    duplicates) and ``is_representative``.

    A text shorter than the shingle size forms a single shingle, so null, empty and blank texts are
    duplicates of each other. Long texts are not truncated. Null ids sort last; a cluster with only
    null ids has a null ``class_id``. Identical rows count as duplicates and are all returned.
    Different texts with the same id remain separate documents. Empty input produces empty output.
    Other columns are ignored.
    """
    return _similarity_join(docs, settings, count_links=True).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the ``DOCUMENTS`` columns of exactly one row per ``find_near_duplicates`` cluster.

    The representative is kept, with ties on id and text broken by the other columns. Links are not
    counted, so even a text's less similar near-duplicates need not all be compared pairwise.
    """
    docs = conform_to_schema(docs)
    key = F.struct("doc_id", _text_digest().alias("digest"))
    duplicates, metrics = materialize_with_metrics(
        _similarity_join(docs, settings, count_links=False)
        .filter("class_size > 1")
        .groupBy(F.struct("doc_id", "digest").alias("row_key"), "is_representative")
        .count()
        .filter("count > 1 OR NOT is_representative"),
        n_repeated=F.count_if("is_representative"),
    )
    unique_docs = exclude_keys(docs, key, duplicates.select("row_key"))
    if not metrics["n_repeated"]:
        return unique_docs
    tied_keys = duplicates.filter("is_representative").select("row_key")
    tied_rows = lookup_join(docs.withColumn("row_key", key), tied_keys, "row_key")
    first_rows = tied_rows.groupBy("row_key").agg(
        F.min(F.struct(*docs.columns)).alias("first")
    )
    return unique_docs.unionByName(first_rows.select("first.*"))
