"""Build a prefix trie of conversations and measure the savings from sharing common prefixes.

1. Hash each turn to a 128-bit id and encode each conversation as a path of ids. No text is shuffled.
2. Range-partition the paths into shards. Identical paths are split by ``conv_id``, which prevents
   skew no matter how common a first turn or a whole conversation is.
3. Compute each shard's nodes locally from a padded matrix of turn ids.
4. Merge the boundary nodes. Only nodes on a shard's first or last path can span multiple shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    length,
    lit,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from kitwatch.llm import arrays
from kitwatch.llm.turn_matrices import Shard, in_order, iter_shard_nodes
from kitwatch.runtime import StagingScope, stage

NODE_KEY = ["conv_id", "depth"]
SHARD_TURNS = 1 << 19

_ID_BYTES = 16
_AGGREGATE_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_LONG_COLUMNS = ["shard", *NODE_KEY, "parent_conv_id", *_AGGREGATE_COLUMNS, "size"]
# ``edge`` is the prefix hash that identifies a boundary node (one on a shard's first or last path).
_PARTIAL_NODE_SCHEMA = f"{' long, '.join(_LONG_COLUMNS)} long, ends array<long>, edge binary, parent_edge binary"
_BATCH_ROWS = 1 << 14


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of ``depth`` turns.

    A node's ``conv_id`` is the smallest id among the conversations that share its prefix.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs`` and
            ``n_children``. Two columns aggregate over the subtree, including the node itself:
            ``n_leaves`` counts leaf nodes, and ``saved_tokens`` sums the size of each node's last
            turn multiplied by ``n_convs - 1``.
        endings: The ids of the conversations that end at each node, sorted ascending in ``ends``.
            A node with many ids may span several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` can supply additional ids; those without turns end at the root. ``size``
    defaults to the text length in code points, but can be a column such as a token count. Each task
    holds about ``shard_turns`` turns, at 20 bytes per turn regardless of text length.

    Turns are compared by role and text, with null treated as an empty string in both. They are
    ordered by ``turn`` (nulls first), then by role and the SHA-256 of the text. Duplicate rows count
    as separate turns. Rows with a null ``conv_id`` are dropped and other columns are ignored. Input
    with no conversations produces no nodes, not even a root.
    """
    spark = turns.sparkSession
    with StagingScope(spark) as staging:
        paths = staging.stage(_build_paths(turns, conversations, size))
        total_turns = paths.select(F.sum(F.size("sizes"))).first()[0] or 0
        num_shards = max(
            spark.sparkContext.defaultParallelism, total_turns // shard_turns + 1
        )
        partial_nodes = stage(
            paths.repartitionByRange(num_shards, "path", "conv_id")
            .withColumn("shard", spark_partition_id())
            .mapInArrow(_build_shard_nodes, _PARTIAL_NODE_SCHEMA)
        )
    boundary_nodes = stage(
        _merge_boundary_nodes(partial_nodes.filter("edge IS NOT NULL").drop("ends"))
    )
    # Include the shard in the join key so that the root's many children don't skew a single task.
    id_lookup = boundary_nodes.select("shard", "edge", col("conv_id").alias("name"))

    def remap_boundary_ids(df: DataFrame, edge_col: str, id_col: str) -> DataFrame:
        boundary_df = df.join(
            id_lookup.withColumnRenamed("edge", edge_col), ["shard", edge_col]
        )
        interior_df = df.filter(col(edge_col).isNull())
        return interior_df.unionByName(
            boundary_df.withColumn(id_col, col("name")).drop("name")
        )

    nodes = partial_nodes.filter("edge IS NULL").drop("ends")
    nodes = nodes.unionByName(
        boundary_nodes.filter("NOT continued").select(nodes.columns)
    )
    endings = partial_nodes.filter("size(ends) > 0")
    return PrefixTrie(
        remap_boundary_ids(nodes, "parent_edge", "parent_conv_id").select(
            *NODE_KEY, "parent_conv_id", *_AGGREGATE_COLUMNS
        ),
        remap_boundary_ids(endings, "edge", "conv_id").select(*NODE_KEY, "ends"),
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the comma-separated ids ending at each.

    The hash is order-dependent, so each node's rows are sorted and streamed through it sequentially.
    """
    ids_csv = array_join(col("ends").cast("array<string>"), ",").cast("binary")
    digests = (
        trie.endings.select(
            *NODE_KEY, col("ends")[0].alias("first"), ids_csv.alias("listed")
        )
        .repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "first")
        .mapInArrow(
            _compute_terminal_digests, "conv_id long, depth long, ends_sha256 string"
        )
    )
    return trie.nodes.join(digests.hint("merge"), NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, size: Column | None
) -> DataFrame:
    """Return each conversation's ``path`` of turn ids and their ``sizes``, starting at the root."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    size = coalesce(length(text) if size is None else size.cast("int"), lit(0))
    conv_id = col("conv_id").cast("long")
    step = struct(
        "turn", role.alias("role"), sha2(text, 256).alias("text"), size.alias("size")
    )
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    turn_ids_expr = f"transform(steps, s -> left(sha2(concat(s.text, s.role), 256), {2 * _ID_BYTES}))"
    return (
        steps.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            "conv_id",
            f"unhex(concat(repeat('00', {_ID_BYTES}), array_join({turn_ids_expr}, ''))) AS path",
            "array_prepend(steps.size, 0) AS sizes",
        )
    )


def _build_shard_nodes(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    if not (batches := list(filter(len, batches))):
        return
    rows = pa.concat_batches(batches)
    data, bounds = arrays.flatten_bytes(rows["path"])
    turn_hashes = data.reshape(-1, _ID_BYTES)
    bounds = bounds // _ID_BYTES
    # Dense-rank the 128-bit ids so that the matrix sort order matches the range partitioning.
    turn_ids = np.unique(data.view(f"S{_ID_BYTES}"), return_inverse=True)[1] + 1
    conv_ids = rows["conv_id"].to_numpy()
    sizes = rows["sizes"].flatten().to_numpy()
    shard = in_order(Shard(conv_ids, bounds[:-1], np.diff(bounds), turn_ids, sizes))
    first_path, last_path = (
        turn_hashes[shard.starts[row] :][: shard.lengths[row]] for row in (0, -1)
    )
    boundaries = [
        (_compute_prefix_hashes(path), np.zeros(len(path), np.int64))
        for path in (first_path, last_path)
    ]

    for nodes in iter_shard_nodes(shard):
        first_row = nodes["first_row"]
        depth = nodes["depth"]
        edge, parent_edge = np.full((2, len(depth)), None)
        boundary_masks = first_row == 0, first_row + nodes["n_convs"] == len(rows)
        for (hashes, node_ids), on_boundary in zip(boundaries, boundary_masks):
            edge[on_boundary], node_ids[depth[on_boundary]] = (
                hashes[depth[on_boundary]],
                nodes["conv_id"][on_boundary],
            )
            has_boundary_parent = (0 < depth) & (depth <= len(node_ids))
            has_boundary_parent[has_boundary_parent] = (
                node_ids[depth[has_boundary_parent] - 1]
                == nodes["parent_conv_id"][has_boundary_parent]
            )
            parent_edge[has_boundary_parent] = hashes[depth[has_boundary_parent] - 1]
        terminal_ids = shard.conv_ids[arrays.concat_ranges(first_row, nodes["n_ends"])]
        nodes["shard"] = np.full(len(depth), rows["shard"][0].as_py())
        nodes["parent_conv_id"] = pa.array(nodes["parent_conv_id"], mask=depth == 0)
        columns = {name: nodes[name] for name in _LONG_COLUMNS} | {
            "ends": pa.ListArray.from_arrays(
                arrays.lengths_to_bounds(nodes["n_ends"]), terminal_ids
            ),
            "edge": pa.array(edge, pa.binary()),
            "parent_edge": pa.array(parent_edge, pa.binary()),
        }
        yield from pa.table(columns).to_batches(_BATCH_ROWS)


def _compute_prefix_hashes(path: np.ndarray) -> np.ndarray:
    hashes = accumulate(
        map(bytes, path),
        lambda prefix_hash, turn: hashlib.sha256(prefix_hash + turn).digest(),
    )
    return np.array(list(hashes), object)


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Replace the partial aggregates on each boundary node row with the totals across shards.

    A row is ``continued`` if the node also appears in an earlier shard. In that case its first
    conversation also counts towards the savings for that turn. To avoid double counting, its first
    child is excluded if that child is also continued, and its first leaf is excluded if the previous
    shard ended at that leaf. A node has at most one row per shard, which bounds every window.
    """
    node_window = Window.partitionBy("edge")
    bottom_up_window = Window.partitionBy("shard", "continued").orderBy(desc("depth"))
    prev_n_children = lag("n_children").over(node_window.orderBy("shard"))

    def sum_continued(value: Column) -> Column:
        return F.sum(when(col("continued"), value.cast("long")).otherwise(0)).over(
            bottom_up_window
        )

    adjusted_columns = {
        "n_children": col("n_children") - (sum_continued(lit(1)) > 1).cast("long"),
        "n_leaves": col("n_leaves") - sum_continued(col("was_leaf")),
        "saved_tokens": col("saved_tokens") + sum_continued(col("size")),
    }
    node_totals = {name: F.sum(name).over(node_window) for name in _AGGREGATE_COLUMNS}
    return (
        boundary_nodes.withColumns(
            {"continued": prev_n_children.isNotNull(), "was_leaf": prev_n_children == 0}
        )
        .withColumns(adjusted_columns)
        .withColumns({**node_totals, "conv_id": F.min("conv_id").over(node_window)})
    )


def _compute_terminal_digests(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    def compute_digest(
        node_key: tuple[int, int], rows: Iterator[tuple]
    ) -> tuple[int, int, str]:
        digest = hashlib.sha256(next(rows)[-1])
        for *_, ids_csv in rows:
            digest.update(b"," + ids_csv)
        return *node_key, digest.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    node_digests = (
        compute_digest(*group) for group in groupby(rows, key=lambda row: row[:2])
    )
    while chunk := list(islice(node_digests, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), [*NODE_KEY, "ends_sha256"])
