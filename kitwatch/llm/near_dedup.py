"""Near-duplicate detection on word shingles, using SetSketch LSH banding and exact verification.

Documents with identical shingle sets are first deduplicated into one *node*. Nodes that match in a
band of registers share a *bucket*. Buckets are never truncated or expanded into all their pairs:

1. Each node is compared with one *anchor*, the highest-degree node in most of its buckets. This
   resolves a cluster of near duplicates of any size with one comparison per node.
2. Buckets whose nodes don't all share an anchor are split into *tiles* of bounded size. Each tile
   filters its unresolved pairs by likelihood, verifies the remaining candidates on the full sets,
   and emits only edges between nodes that it hasn't already connected.
3. Nodes with too many unique shingles to match each other, such as pages generated from one
   template, are *isolated*. They share tiles only with non-isolated nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, mode, struct

from kitwatch.llm import arrays, set_sketch
from kitwatch.llm.documents import (
    DOC_KEY,
    doc_id_from_key,
    key_columns,
    to_keyed_rows,
    shuffle_hash_join,
    select_texts,
)
from kitwatch.llm.scans import with_rank
from kitwatch.operators.frames import join_with_hash_key
from kitwatch.operators.graphs import connected_components
from kitwatch.runtime import StagingScope, stage

_SKETCH_SCHEMA = "doc_id long, doc long, digest long, n_shingles long, content binary, registers binary"
_EDGE_SCHEMA = "node long, other long"
_POSTING_SCHEMA = "shingle long, node long, n_shingles long"
_TILE_KEY = ("bucket", "low", "high")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection."""

    # Words per shingle, and the minimum Jaccard similarity (in percent) for two documents to match.
    shingle_words: int = 5
    percent: int = 75
    # A pair with similarity s shares no band with probability (1 - s ** band_registers) ** bands.
    # With these defaults that is 1 in 4 million at 0.75, and 1 in a billion at 0.8.
    bands: int = 40
    band_registers: int = 4
    # Skip verification only if the sketches make a match this many nats less likely than a non-match.
    doubt: float = 14.0
    # Average number of nodes on each side of a tile.
    tile_nodes: int = 256


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each document is represented by its set of distinct shingles after ASCII lowercasing; a text
    shorter than one shingle yields a single shingle. Every match is verified on the full sets of
    64-bit shingle hashes. ``component_id`` is the smallest id in the connected component of matches,
    and that document is kept.

    Null texts and texts without words have empty sets and match nothing. Texts are never truncated.
    Each row is evaluated on its own text, even if its id is duplicated. A row with a null id is
    kept only if all ids in its component are null. Other columns are ignored, and empty input
    returns no rows.
    """
    return (
        _assign_representatives(docs, similarity)
        .select(
            "doc_id",
            "n_shingles",
            doc_id_from_key("survivor.doc").alias("component_id"),
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    Ties on id are broken by a hash of the text. Rows with the same id and text are deduplicated.
    """
    representatives = (
        _assign_representatives(docs, similarity)
        .filter("doc = survivor.doc AND digest = survivor.digest")
        .groupBy(*DOC_KEY)
        .agg(expr("count(*) > 1 AS repeated"))
    )
    representatives = stage(representatives)
    rows = to_keyed_rows(docs)
    unique_rows = shuffle_hash_join(
        rows, representatives.filter("NOT repeated"), DOC_KEY, "left_semi"
    )
    deduped_rows = rows.join(
        stage(representatives.filter("repeated")), DOC_KEY, "left_semi"
    ).dropDuplicates(DOC_KEY)
    return unique_rows.unionByName(deduped_rows).select("row.*")


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's id, key, set size and component representative's key (``survivor``)."""
    keyed_docs = select_texts(docs).select("*", *key_columns())
    with StagingScope(docs.sparkSession) as staging:
        sketches = staging.stage(
            keyed_docs.mapInArrow(
                partial(_compute_sketches, similarity), _SKETCH_SCHEMA
            )
        )
        distinct_sets = (
            sketches.filter("n_shingles > 0")
            .groupBy("content", "n_shingles")
            .agg(
                F.min(struct(*DOC_KEY)).alias("first"),
                F.first("registers").alias("registers"),
            )
        )
        # Node ids follow document order, so a component's smallest node is its representative.
        nodes = staging.stage(
            with_rank(distinct_sets, "first.doc", "first.digest").withColumnRenamed(
                "rank", "node"
            )
        )
        components = connected_components(
            _find_verified_edges(nodes, keyed_docs, similarity, staging)
        )
        root_keys = nodes.selectExpr("node AS component", "first AS head")
        representatives = nodes.join(
            components.join(root_keys, "component"), "node", "left"
        ).selectExpr("content", "coalesce(head, first) AS survivor")
        return stage(
            sketches.drop("registers")
            .join(representatives, "content", "left")
            .withColumn("survivor", coalesce("survivor", struct(*DOC_KEY)))
            .drop("content")
        )


def _find_verified_edges(
    nodes: DataFrame,
    keyed_docs: DataFrame,
    similarity: SimilarityConfig,
    staging: StagingScope,
) -> DataFrame:
    """Return verified edges that give the same components as checking all pairs in each bucket."""
    members = staging.stage(_get_bucket_members(nodes, similarity, staging))
    candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.*"
    )
    node_texts = staging.stage(
        shuffle_hash_join(keyed_docs, candidate_keys, DOC_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    anchor_edges = staging.stage(
        _select_anchors(members)
        .join(node_texts, "node")
        .join(node_texts.toDF("other", "other_text"), "other")
        .mapInArrow(partial(_verify_pairs, similarity), _EDGE_SCHEMA)
    )
    large_bucket_nodes = (
        members.filter(col("size") > similarity.tile_nodes).select("node").distinct()
    )
    unresolved = large_bucket_nodes.join(anchor_edges, "node", "left_anti")
    isolated = _find_isolated_nodes(
        shuffle_hash_join(node_texts, unresolved, ["node"], "left_semi"), similarity
    )
    # Nodes in the same group (``camp``) need no comparison: they share an anchor or are all isolated.
    node_groups = anchor_edges.selectExpr("*", "other AS camp").union(
        isolated.selectExpr("node", "node", "-1L")
    )
    labelled_members = staging.stage(
        members.join(staging.stage(node_groups), "node", "left").selectExpr(
            "bucket",
            "band",
            "node",
            "coalesce(other, node) label",
            "coalesce(camp, node) camp",
        )
    )
    sketches = nodes.select("node", "n_shingles", "registers")
    tiles = _tiles(labelled_members, similarity.tile_nodes).join(sketches, "node")
    candidates = _partition_by_tile(tiles).mapInArrow(
        partial(_filter_tile_candidates, similarity), tiles.schema
    )
    tile_edges = _partition_by_tile(candidates.join(node_texts, "node")).mapInArrow(
        partial(_verify_tiles, similarity), _EDGE_SCHEMA
    )
    return anchor_edges.unionByName(tile_edges)


def _get_bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, staging: StagingScope
) -> DataFrame:
    """Return ``node, band, bucket, size`` for LSH buckets that contain more than one node."""
    band_bytes = similarity.band_registers * set_sketch.REGISTER_DTYPE.itemsize
    node_buckets = nodes.selectExpr(
        "node", "registers", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) bucket",
    )
    shared_buckets = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return node_buckets.join(staging.stage(shared_buckets), "bucket")


def _select_anchors(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the most frequent hub of its buckets (``other``), dropping self-pairs.

    A bucket's hub is its node with the highest degree, summed over all buckets. Among edited copies
    this is the original, since the copies are more similar to it than to each other.
    """
    degree = F.sum(col("size") - 1).over(Window.partitionBy("node"))
    bucket_hubs = (
        members.withColumn("mates", degree)
        .groupBy("bucket")
        .agg(expr("max_by(node, struct(mates, -node)) AS other"))
    )
    return (
        join_with_hash_key(members, bucket_hubs, ["bucket"])
        .groupBy("node")
        .agg(mode("other", deterministic=True).alias("other"))
        .filter("node != other")
    )


def _find_isolated_nodes(
    node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that share too few shingles with the rest of the input to match each other.

    At a threshold of ``p`` percent, the smaller of two matching sets shares at least
    ``2p / (100 + p)`` of its shingles with the other.
    """
    percent = similarity.percent
    return (
        node_texts.mapInArrow(partial(_holders, similarity), _POSTING_SCHEMA)
        .groupBy("shingle")
        .agg(expr("min(node) node"), expr("max(n_shingles) n"), expr("count(*) times"))
        .filter("times = 1 AND node >= 0")
        .groupBy("node", "n")
        .agg(expr("count(*) AS own"))
        .filter(f"(n - own) * {100 + percent} < n * {2 * percent}")
        .select("node")
    )


def _tiles(members: DataFrame, tile_nodes: int) -> DataFrame:
    """Assign members of buckets with multiple groups (``camp``) to tiles ``(bucket, low, high)``.

    A bucket's largest group is hashed into its own blocks, which are never paired with each other.
    The cost for a large resolved group with a few outliers is therefore linear.
    """
    block_counts = (
        members.groupBy("bucket", "camp")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(camp, struct(count, camp)) AS common"),
            expr(f"ceil(max(count) / {tile_nodes}) AS settled"),
            expr(f"ceil((sum(count) - max(count)) / {tile_nodes}) AS stray"),
        )
        .filter("stray > 0")
    )
    block_expr = "if(camp = common, stray + pmod(xxhash64(node), settled), pmod(xxhash64(node), stray))"
    paired_blocks_expr = "sequence(0, if(camp = common, stray, stray + settled) - 1)"
    return (
        join_with_hash_key(members, block_counts, ["bucket"])
        .selectExpr(
            *members.columns,
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) low",
            "greatest(block, partner) high",
        )
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "node")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds."""
    words = arrays.split_words(*arrays.flatten_bytes(pc.ascii_lower(texts)))
    # Pad non-empty texts that are shorter than one shingle.
    word_counts = np.diff(words.bounds)
    padded_bounds = arrays.lengths_to_bounds(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_words), 0)
    )
    padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes
    words = words._replace(hashes=padded_hashes, bounds=padded_bounds)
    hashes, _, bounds = arrays.window_hashes(words, shingle_words)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], arrays.lengths_to_bounds(is_first)[bounds]


def _compute_sketches(
    similarity: SimilarityConfig, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    num_registers = similarity.bands * similarity.band_registers
    for batch in arrays.rebatch_by_text_size(batches):
        shingles, bounds = shingle_sets(batch["text"], similarity.shingle_words)
        set_digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, bounds[1:-1])
        ]
        registers = set_sketch.build_sketches(shingles, bounds, num_registers)
        register_bounds = num_registers * np.arange(len(bounds))
        yield (
            batch.drop_columns(["text"])
            .append_column("n_shingles", pa.array(np.diff(bounds)))
            .append_column("content", pa.array(set_digests, pa.binary()))
            .append_column(
                "registers", arrays.segments_to_binary(registers, register_bounds)
            )
        )


def _holders(
    similarity: SimilarityConfig, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles with their node, or -1 if several nodes share one."""
    for batch in arrays.rebatch_by_text_size(batches):
        shingles, bounds = shingle_sets(batch["text"], similarity.shingle_words)
        distinct_shingles, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        row_indices = arrays.bounds_to_segment_ids(bounds)[first_indices]
        yield pa.record_batch(
            {
                "shingle": distinct_shingles.view(np.int64),
                "node": np.where(
                    counts == 1, batch["node"].to_numpy()[row_indices], -1
                ),
                "n_shingles": np.diff(bounds)[row_indices],
            }
        )


def _to_shingle_arrays(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[np.ndarray]:
    shingle_arrays = []
    for batch in arrays.rebatch_by_text_size([pa.record_batch({"text": texts})]):
        shingles, bounds = shingle_sets(batch["text"], similarity.shingle_words)
        shingle_arrays += np.split(shingles, bounds[1:-1])
    return shingle_arrays


def _meets_jaccard_threshold(
    first: np.ndarray, second: np.ndarray, percent: int
) -> bool:
    intersection_size = len(np.intersect1d(first, second, assume_unique=True))
    return 100 * intersection_size >= percent * (
        len(first) + len(second) - intersection_size
    )


def _verify_pairs(
    similarity: SimilarityConfig, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        pairs = zip(
            _to_shingle_arrays(batch["text"], similarity),
            _to_shingle_arrays(batch["other_text"], similarity),
        )
        is_match = [
            _meets_jaccard_threshold(first, second, similarity.percent)
            for first, second in pairs
        ]
        yield batch.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))


def _find_candidate_pairs(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of this tile's candidate pairs, by descending estimated similarity.

    A pair that collides in several bands is verified only in the tile of the first such band.
    """
    blocks, labels, sizes = (
        tile[name].to_numpy() for name in ("block", "label", "n_shingles")
    )
    registers = arrays.flatten_bytes(tile["registers"])[0].view(
        set_sketch.REGISTER_DTYPE
    )
    registers = registers.reshape(len(tile), -1)
    side = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else blocks
    min_sizes = np.minimum.outer(sizes, sizes)
    max_sizes = np.maximum.outer(sizes, sizes)
    passes_size_filter = 100 * min_sizes >= similarity.percent * max_sizes
    left, right = np.nonzero(
        np.less.outer(side, side)
        & np.not_equal.outer(labels, labels)
        & passes_size_filter
    )
    bands = registers.view(f"V{similarity.band_registers * registers.itemsize}")
    earlier_bands = bands[:, : tile["band"][0].as_py()]
    is_first_collision = ~(earlier_bands[left] == earlier_bands[right]).any(axis=1)
    left = left[is_first_collision]
    right = right[is_first_collision]
    if not len(left):
        return left, right
    estimator = set_sketch.JointEstimator(
        registers[left], registers[right], sizes[left], sizes[right]
    )
    order = np.argsort(-estimator.similarity(), kind="stable")
    order = order[
        estimator.may_reach(similarity.percent / 100, similarity.doubt)[order]
    ]
    return left[order], right[order]


def _filter_tile_candidates(
    similarity: SimilarityConfig, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Keep tile members that are part of a candidate pair, so that only their texts are joined."""
    for tile in arrays.groups(batches, _TILE_KEY):
        left, right = _find_candidate_pairs(tile, similarity)
        if len(left):
            yield tile.take(np.union1d(left, right))


def _verify_tiles(
    similarity: SimilarityConfig, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for tile in arrays.groups(batches, _TILE_KEY):
        shingles = _to_shingle_arrays(tile["text"], similarity)
        labels = tile["label"].to_numpy().copy()
        edges = []
        for i, j in zip(*_find_candidate_pairs(tile, similarity)):
            if labels[i] != labels[j] and _meets_jaccard_threshold(
                shingles[i], shingles[j], similarity.percent
            ):
                labels[labels == labels[j]] = labels[i]
                edges.append((i, j))
        if edges:
            yield pa.record_batch(
                list(tile["node"].to_numpy()[edges].T.copy()), ["node", "other"]
            )
