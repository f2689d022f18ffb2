"""Merkle manifest for a dataset, with a single root hash and an inclusion proof per document.

Each source has a tree over its documents, and a top tree combines the source roots (*subroots*).
Each level is built with a pivot: conditional aggregates put a parent's children into one slot
column each. The parent hash is the hash of the concatenated slots, and a child's siblings are all
slots except its own.

All hashes are lowercase hex SHA-256 digests, and parents hash that hex text. Group sizes are
bounded by the fanout, so any number of sources and any skew between them is supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
)

from kitwatch.llm.documents import shuffle_hash_join
from kitwatch.llm.scans import get_rank_partition, with_rank
from kitwatch.runtime import StagingScope, ensure_scan_parallelism, stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

# ``index`` is a node's position within its ``tree`` and ``level``; ``width`` is that level's size.
_NODE_COLUMNS = ["tree", "level", "index", "width", "hash"]
_POSITION_KEY = ["tree", "index"]
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_TABLES = ("leaves", "branches", "subroots", "top_branches")


@dataclass(frozen=True)
class Manifest:
    """The leaf and internal nodes of the per-source trees and of the top tree."""

    leaves: DataFrame
    branches: DataFrame
    subroots: DataFrame
    top_branches: DataFrame

    @property
    def fields(self) -> list[str]:
        """The columns included in each leaf hash."""
        return self.leaves.schema["hash"].metadata["fields"]

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if the dataset is empty."""
        root_node = _get_root_nodes(self.subroots, self.top_branches).first()
        return root_node and root_node["hash"]

    def write(self, path: str) -> None:
        """Write the manifest as Parquet tables under ``path``, failing if they already exist."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in _TABLES))


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding nulls as ``-`` and other values as ``BYTES:VALUE``."""
    values = (col(name).cast("string") for name in fields)
    encoded = (concat(octet_length(value), lit(":"), value) for value in values)
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root by hashing a leaf with its left and right siblings at each level."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = FANOUT
) -> Manifest:
    """Build the manifest for a table with ``doc_id``, ``source`` and the ``fields`` to hash.

    Each source's leaves are sorted by id. Until one node remains, consecutive nodes are grouped
    ``fanout`` at a time under a parent; a final partial group also gets a parent, even if it has
    only one node. A source with a single leaf uses it as its subroot. Subroots are sorted by source
    in byte order, null first, and combined in the same way.

    Every row becomes a leaf, including duplicates. Null ids sort first, and ties are broken by leaf
    hash. Null and empty values hash differently. Long texts are hashed in full, read once and never
    shuffled. Other columns are ignored, and an empty table has no root.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    source = col("source").cast("string")
    hashed = ensure_scan_parallelism(
        docs.select(*{"doc_id", "source", *fields})
    ).select(
        coalesce(concat(lit("+"), source), lit("")).cast("binary").alias("tree"),
        col("doc_id").cast("long"),
        leaf_hash(fields).alias("hash", metadata={"fields": list(fields)}),
    )
    leaves = _index_leaves(hashed, "doc_id", "hash")
    branches = _build_branches(leaves, fanout)
    source_roots = _get_root_nodes(leaves, branches).selectExpr(
        "X'' AS tree", "tree AS source_tree", "level AS height", "hash"
    )
    subroots = _index_leaves(source_roots, "source_tree")
    return Manifest(leaves, branches, subroots, _build_branches(subroots, fanout))


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and the inclusion ``proof`` for each leaf.

    A proof has one step per level, holding the ``left`` and ``right`` siblings on the path to the
    root. Pass it to :func:`compute_root_from_proof` to verify a document against the root alone.
    """
    return _with_proofs(
        manifest.leaves.withColumnRenamed("hash", "leaf"), manifest
    ).select("doc_id", "leaf", "subroot", "root", "proof")


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row of ``docs`` against the manifest.

    Returns the columns of :func:`build_inclusion_proofs`, plus ``folded_root`` and ``verified``.

    Each row is rehashed and checked with the proof of the leaf with the same hash, falling back to
    the first leaf with the same id. It is verified if the recomputed root matches. Unmatched rows
    have no proof and are not verified. Duplicate rows each get a result; other edge cases are
    handled as in :func:`build_manifest`.
    """
    first_leaf = F.min(struct(*_POSITION_KEY, col("hash").alias("leaf")))
    fallback_key = coalesce(col("doc_id").cast("string"), "hash").alias("claim")
    by_hash = manifest.leaves.groupBy("hash").agg(first_leaf.alias("same"))
    by_id = manifest.leaves.groupBy(fallback_key).agg(first_leaf.alias("claimed"))
    matched = shuffle_hash_join(
        _compute_leaf_hashes(docs, manifest).select("*", fallback_key),
        by_hash,
        ["hash"],
        "left",
    )
    entries = (
        shuffle_hash_join(matched, by_id, ["claim"], "left")
        .select("doc_id", "hash", coalesce("same", "claimed").alias("entry"))
        .select("doc_id", "hash", "entry.*")
        # Salt the null join key of unmatched rows, which would otherwise all land in one task.
        .withColumn("index", coalesce("index", xxhash64("hash")))
    )
    return (
        _with_proofs(entries, manifest)
        .withColumn("folded_root", compute_root_from_proof(col("hash"), col("proof")))
        .withColumn("verified", expr("(folded_root = root) IS TRUE"))
        .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified")
    )


def find_changed_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ from the manifest; empty if nothing changed.

    Inclusion proofs cannot detect missing or duplicated rows, so this compares counts per id:
    ``n_recorded`` leaves in the manifest, ``n_found`` rows in ``docs``, and ``n_intact`` in both.
    ``change`` is ``added`` if the id only gained rows, ``removed`` if it only lost rows, and
    ``altered`` otherwise. Null ids are grouped together; other edge cases are handled as in
    :func:`build_manifest`.
    """
    expected = manifest.leaves.selectExpr("doc_id", "hash", "true AS is_leaf")
    actual = _compute_leaf_hashes(docs, manifest).selectExpr(
        "doc_id", "hash", "false AS is_leaf"
    )
    change_type = (
        when(col("n_intact") == col("n_recorded"), "added")
        .when(col("n_intact") == col("n_found"), "removed")
        .otherwise("altered")
    )
    return (
        expected.union(actual)
        .groupBy("doc_id", "hash")
        .agg(
            expr("count_if(is_leaf) AS recorded"),
            expr("count_if(NOT is_leaf) AS found"),
        )
        .groupBy("doc_id")
        .agg(
            expr("sum(recorded) AS n_recorded"),
            expr("sum(found) AS n_found"),
            expr("sum(least(recorded, found)) AS n_intact"),
        )
        .filter("n_intact < greatest(n_recorded, n_found)")
        .withColumn("change", change_type)
    )


def _compute_leaf_hashes(docs: DataFrame, manifest: Manifest) -> DataFrame:
    return ensure_scan_parallelism(docs.select(*{"doc_id", *manifest.fields})).select(
        col("doc_id").cast("long"), leaf_hash(manifest.fields).alias("hash")
    )


def _index_leaves(df: DataFrame, *order_by: str) -> DataFrame:
    """Index the rows as leaf nodes. The per-tree window only sums partition sizes, not rows."""
    tree_window = Window.partitionBy("tree")
    with StagingScope(df.sparkSession) as staging:
        ranked = staging.stage(with_rank(staging.stage(df), "tree", *order_by))
        ranked = ranked.withColumn("block", get_rank_partition("rank"))
        partition_stats = ranked.groupBy("tree", "block").agg(
            F.max("rank").alias("last"), count("*").alias("size")
        )
        partition_stats = partition_stats.select(
            "tree",
            "block",
            (F.sum("size").over(tree_window.orderBy("block")) - 1 - col("last")).alias(
                "shift"
            ),
            F.sum("size").over(tree_window).alias("width"),
        )
        nodes = ranked.join(partition_stats, ["tree", "block"]).selectExpr(
            *df.columns, "0 AS level", "rank + shift AS index", "width"
        )
        return stage(nodes)


def _build_branches(leaves: DataFrame, fanout: int) -> DataFrame:
    """Build all internal nodes. Each level is staged and is ``fanout`` times smaller than the last."""
    max_width = leaves.select(F.max("width")).first()[0] or 0
    levels = [stage(_build_parent_level(leaves, fanout))]
    while fanout ** len(levels) < max_width:
        levels.append(stage(_build_parent_level(levels[-1], fanout)))
    return reduce(DataFrame.unionByName, levels)


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    slot_cols = [f"slot_{slot}" for slot in range(fanout)]
    child_slot = col("index") % fanout
    return (
        nodes.filter("width > 1")
        .groupBy(
            "tree",
            expr("level + 1 AS level"),
            expr(f"index div {fanout} AS index"),
            expr(f"(width - 1) div {fanout} + 1 AS width"),
        )
        .agg(
            *(
                F.max(when(child_slot == i, col("hash"))).alias(name)
                for i, name in enumerate(slot_cols)
            )
        )
        .withColumn("hash", sha2(concat_ws("", *slot_cols), 256))
    )


def _get_root_nodes(leaves: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the root node of each tree."""
    return (
        leaves.select(_NODE_COLUMNS)
        .union(branches.select(_NODE_COLUMNS))
        .filter("width = 1")
    )


def _with_proofs(entries: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows keyed by leaf position."""
    root = _get_root_nodes(manifest.subroots, manifest.top_branches).selectExpr(
        "tree", "level", "hash AS root", f"CAST(array() AS {_PROOF_SCHEMA}) AS proof"
    )
    subroots = _propagate_proofs(
        root, manifest.top_branches, manifest.subroots
    ).selectExpr(
        "source_tree AS tree", "height AS level", "hash AS subroot", "root", "proof"
    )
    return _propagate_proofs(stage(subroots), manifest.branches, entries)


def _propagate_proofs(
    roots: DataFrame, branches: DataFrame, entries: DataFrame
) -> DataFrame:
    """Propagate the columns of ``roots`` to the leaf ``entries``, extending ``proof`` per level.

    Each parent joins to exactly one proof, so the join keys are not skewed. Leaf proofs can be as
    large as the document text, so they are only built after the last shuffle.
    """
    slot_cols = [name for name in branches.columns if name.startswith("slot_")]
    fanout = len(slot_cols)
    payload_cols = [name for name in roots.columns if name not in _NODE_COLUMNS]
    siblings = expr(
        "struct(array_join(slice(slots, 1, slot), '') AS left,"
        f" array_join(slice(slots, slot + 2, {fanout}), '') AS right)"
    )
    extended_proof = array_prepend("proof", siblings)

    def get_roots_at(level: int) -> DataFrame:
        return roots.filter(col("level") == level).selectExpr(
            "tree", "0L AS index", *payload_cols
        )

    def with_slots(nodes: DataFrame, level: int) -> DataFrame:
        parents = branches.filter(col("level") == level)
        return shuffle_hash_join(
            nodes,
            parents.select(*_POSITION_KEY, array(*slot_cols).alias("slots")),
            _POSITION_KEY,
        )

    height = branches.select(F.max("level")).first()[0] or 1
    nodes = get_roots_at(height)
    for level in range(height, 1, -1):
        nodes = (
            with_slots(nodes, level)
            .withColumn(
                "slot", expr("explode(sequence(0, size(array_compact(slots)) - 1))")
            )
            .withColumns(
                {"index": expr(f"index * {fanout} + slot"), "proof": extended_proof}
            )
            .select(*_POSITION_KEY, *payload_cols)
            .union(get_roots_at(level - 1))
        )
    parents = with_slots(nodes, 1).unionByName(
        get_roots_at(0), allowMissingColumns=True
    )
    children = entries.withColumns(
        {
            "slot": expr(f"int(pmod(index, {fanout}))"),
            "index": expr(f"index div {fanout}"),
        }
    )
    return shuffle_hash_join(children, parents, _POSITION_KEY, "left").withColumn(
        "proof", when(col("slots").isNull(), col("proof")).otherwise(extended_proof)
    )
