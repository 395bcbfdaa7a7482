"""Similarity self-join of a corpus, using the Jaccard similarity of word shingles.

Candidates come from MinHash LSH bands and are pruned as in BayesLSH-Lite (Satuluri and Parthasarathy,
2012): signatures are compared incrementally, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance. The rest are verified exactly.

Candidate pairs are generated within tasks and are never shuffled:

1. Identical texts are deduplicated into one node, so exact duplicates cost no more than one document.
2. Within each LSH bucket, one-byte sketches are compared. Each task emits only a spanning tree of the
   unpruned pairs, and the connected components of these trees form the candidate groups. Documents
   that share only boilerplate are filtered out here, before their texts are shuffled.
3. Each candidate group is joined to its texts, its pairs are pruned again, and the rest are verified.

A bucket or candidate group too large for one task is split into tiles (see :mod:`.tiling`) and is never
truncated. For a group of near-duplicates, counting links takes time linear in the number of links,
while finding the class is only linear in the group size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    unhex,
    zeroifnull,
)

from ledgermart.llm.columns import coalesce_empty
from ledgermart.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    row_sums,
    run_offsets,
    label_components,
)
from ledgermart.llm.kernels.minhash import (
    HASHES,
    SimilarityConfig,
    exact_jaccard,
    compute_signatures,
    compute_sketches,
)
from ledgermart.llm.runtime import (
    Workspace,
    materialize_result,
    map_batches,
    map_groups,
)
from ledgermart.llm.tiling import Groups
from ledgermart.operators.components import connected_components
from ledgermart.operators.joins import lookup

# Size limits for one part of a tiled group. A task holds two parts in memory at a time.
PART_TEXTS = 2048
PART_SHINGLES = 1 << 20


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents and return one row per ``doc_id`` with its class and link count.

    ``n_links`` is the number of other documents similar to this one. A class is a connected component
    of the similarity graph. It has ``class_size`` documents, and its ``class_id`` is its smallest ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle, so all blank and null texts form one class. The threshold is inclusive.
    Rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``, keeping the text
    with the smallest digest. Other columns are ignored, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_digests, nodes, candidate_groups = _build_candidate_groups(
            docs, similarity, workspace
        )
        edges = workspace.freeze(_build_edges(similarity, candidate_groups.tiles()))
        link_counts = edges.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        labelled = _assign_classes(
            doc_digests, nodes.join(link_counts, "node", "left"), edges, workspace
        )
        n_links = zeroifnull("links") + col("copies") - 1
        return materialize_result(
            labelled.select(
                "doc_id", "class_id", "class_size", n_links.alias("n_links")
            )
        )


def duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute :func:`similarity_classes` without ``n_links``, which deduplication does not need.

    The classes and edge-case handling are the same. In large groups, texts already known to share a
    class are not compared again, so this scales even if a third of the corpus is near-duplicates of one page.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_digests, nodes, candidate_groups = _build_candidate_groups(
            docs, similarity, workspace
        )
        edges = candidate_groups.spanning_edges(
            lambda tiles: _build_edges(similarity, tiles).drop("links")
        )
        return materialize_result(
            _assign_classes(doc_digests, nodes, edges, workspace).select(
                "doc_id", "class_id", "class_size"
            )
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs of distinct texts as ``doc_id``, the larger ``other_id`` and their ``jaccard`` similarity.

    Identical texts appear only under their smallest id. Edge cases are handled as in :func:`similarity_classes`,
    which is the better choice for a corpus with large groups of near-duplicates.
    """
    with Workspace(docs.sparkSession) as workspace:
        *_, candidate_groups = _build_candidate_groups(docs, similarity, workspace)
        schema = "doc_id BIGINT, other_id BIGINT, jaccard DOUBLE"
        return materialize_result(
            map_groups(
                candidate_groups.tiles(),
                "tile",
                partial(_list_links, similarity),
                schema,
                "text",
            )
        )


def _build_candidate_groups(
    docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame, Groups]:
    """Return each document's ``digest``, each distinct text's ``node``, and the candidate groups to verify."""
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", unhex(md5(coalesce_empty("text"))).alias("digest"), "text"
    )
    schema = "doc_id BIGINT, digest BINARY, shingles BIGINT, buckets ARRAY<BIGINT>, sketch BINARY"
    signatures = workspace.freeze(
        map_batches(texts, partial(_compute_signatures, similarity), schema)
    )
    doc_digests = workspace.freeze(
        signatures.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    )
    canonical_docs = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    nodes = workspace.freeze(
        signatures.join(canonical_docs, ["doc_id", "digest"])
        .distinct()
        .withColumnRenamed("doc_id", "node")
    )

    bucket_entries = nodes.select("node", explode("buckets").alias("group"))
    candidate_edges = Groups(
        bucket_entries, lit(1 / PART_TEXTS), nodes.select("node", "sketch"), workspace
    ).spanning_edges(
        lambda tiles: map_groups(
            tiles,
            "tile",
            partial(_spanning_edges, similarity),
            "a BIGINT, b BIGINT",
            "sketch",
        )
    )

    nodes = nodes.drop("buckets", "sketch")
    candidates = workspace.freeze(
        connected_components(candidate_edges, workspace)
        .toDF("node", "group")
        .join(nodes, "node")
    )
    # The candidate set grows with the corpus, so use a shuffle hash join instead of broadcasting it.
    with_text = texts.withColumnRenamed("doc_id", "node").join(
        candidates.hint("shuffle_hash"), ["node", "digest"]
    )
    candidate_texts = workspace.freeze(
        with_text.distinct().select("node", "copies", "text")
    )
    load = greatest(lit(1 / PART_TEXTS), least(col("shingles") / PART_SHINGLES, lit(1)))
    return doc_digests, nodes, Groups(candidates, load, candidate_texts, workspace)


def _build_edges(similarity: SimilarityConfig, tiles: DataFrame) -> DataFrame:
    return map_groups(
        tiles,
        "tile",
        partial(_count_links, similarity),
        "a BIGINT, b BIGINT, links BIGINT",
        "text",
    )


def _assign_classes(
    doc_digests: DataFrame, nodes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Join each document to its node's columns and to the ``class_id`` and ``class_size`` of its connected component."""
    labelled_nodes = nodes.join(connected_components(edges, workspace), "node", "left")
    labelled_nodes = workspace.freeze(
        labelled_nodes.withColumn("component", coalesce("component", "node"))
    )
    classes = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return lookup(doc_digests, lookup(labelled_nodes, classes, "component"), "digest")


def _compute_signatures(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    shingles = similarity.shingles(batch["text"])
    signatures = compute_signatures(shingles)
    buckets = similarity.buckets(signatures)
    row_offsets = np.arange(len(batch) + 1)
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "shingles": shingles.counts,
        "buckets": to_list_array(buckets.ravel(), row_offsets * buckets.shape[1]),
        "sketch": to_binary_array(compute_sketches(signatures), row_offsets * HASHES),
    }


def _spanning_edges(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    """Return a spanning forest with the same connected components as each tile's unpruned pairs.

    Nodes that match the pivot (the tile's first node) are already connected, so they are not compared with each other.
    """
    batch = batch.sort_by([("tile", "ascending"), ("node", "ascending")])
    sketches = get_bytes_and_offsets(batch["sketch"])[0].reshape(-1, HASHES)
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    roots = np.arange(len(batch))
    pivots = np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
    matched_pivots, matched_rows = similarity.prune(sketches, pivots, roots)
    roots[matched_rows] = matched_pivots
    is_unmatched = roots != pivots
    for tile in np.flatnonzero(
        row_sums(is_unmatched, tile_offsets) & (np.diff(tile_offsets) > 2)
    ):
        start = tile_offsets[tile]
        rows = np.arange(tile_offsets[tile], tile_offsets[tile + 1])
        for left, right in similarity.survivors(
            sketches, rows[is_unmatched[rows]], rows
        ):
            merged_roots = label_components(
                len(rows), roots[left] - start, roots[right] - start
            )
            roots[rows] = start + merged_roots[roots[rows] - start]
    nodes = batch["node"].to_numpy()
    child_rows = np.flatnonzero(roots != np.arange(len(batch)))
    return {"a": nodes[child_rows], "b": nodes[roots[child_rows]]}


def _verify_candidates(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left rows, right rows, Jaccard matrix) for each tile with unpruned pairs. Unlinked pairs are set to 0."""
    shingles = similarity.shingles(batch["text"])
    sketches = compute_sketches(compute_signatures(shingles))
    side = batch["side"].to_numpy()
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    local_idx = np.zeros(len(batch), np.int64)
    for rows in map(np.arange, tile_offsets[:-1], tile_offsets[1:]):
        left = rows[side[rows] <= 0]
        right = rows[side[rows] >= 0]
        if not (len(left) and len(right)):
            continue
        local_idx[left], local_idx[right] = np.arange(len(left)), np.arange(len(right))
        is_candidate = np.zeros((len(left), len(right)), bool)
        for a, b in similarity.survivors(sketches, left, right):
            is_candidate[local_idx[a], local_idx[b]] = (side[a] < side[b]) | (a < b)
        left_mask = is_candidate.any(1)
        right_mask = is_candidate.any(0)
        if left_mask.any():
            jaccard = exact_jaccard(shingles, left[left_mask], right[right_mask])
            jaccard *= is_candidate[left_mask][:, right_mask] & (
                jaccard >= similarity.threshold
            )
            yield left[left_mask], right[right_mask], jaccard


def _count_links(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    """Return, per tile, each linked node ``a``, its similar document count ``links``, and its component's smallest node ``b``."""
    batch = batch.sort_by([("tile", "ascending"), ("node", "ascending")])
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    roots = np.arange(len(batch))
    link_counts = np.zeros(len(batch), np.int64)
    for left, right, jaccard in _verify_candidates(similarity, batch):
        is_link = jaccard > 0
        link_counts[left] += np.einsum("ij,j->i", is_link, copies[right])
        link_counts[right] += np.einsum("ij,i->j", is_link, copies[left])
        for chunk in np.array_split(np.arange(len(left)), len(left) // 256 + 1):
            row, column = np.nonzero(is_link[chunk])
            roots = label_components(
                len(batch), roots[left[chunk[row]]], roots[right[column]]
            )[roots]
    return {
        "a": nodes[link_counts > 0],
        "b": nodes[roots[link_counts > 0]],
        "links": link_counts[link_counts > 0],
    }


def _list_links(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    nodes = batch["node"].to_numpy()
    pairs = [(nodes[:0], nodes[:0], np.zeros(0))]
    for left, right, jaccard in _verify_candidates(similarity, batch):
        row, column = np.nonzero(jaccard)
        pairs.append((nodes[left[row]], nodes[right[column]], jaccard[row, column]))
    a, b, jaccard = map(np.concatenate, zip(*pairs))
    return {
        "doc_id": np.minimum(a, b),
        "other_id": np.maximum(a, b),
        "jaccard": jaccard,
    }
