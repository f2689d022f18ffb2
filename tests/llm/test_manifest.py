"""Tests for Merkle manifests, checked against pure-Python reference trees. All documents are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from kitwatch.llm import queries
from kitwatch.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    find_changed_documents,
    build_inclusion_proofs,
    verify_documents,
)
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import rows

DOCUMENT_FIELDS = ("doc_id", "text", "source")


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc: dict, fields=FIELDS) -> str:
    values = (doc[name] for name in fields)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and, for each node, the left and right siblings on its path to the root."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree(
        [sha256_hex(*group) for group in groups], fanout
    )
    return root, [
        [("".join(group[:slot]), "".join(group[slot + 1 :])), *proof]
        for group, proof in zip(groups, parent_proofs)
        for slot in range(len(group))
    ]


def reference_proofs(docs: list[dict], fields=FIELDS, fanout=16) -> list[tuple]:
    by_source = {}
    for doc in sorted(
        docs, key=lambda d: (d["source"] is not None, (d["source"] or "").encode())
    ):
        entry = doc["doc_id"] is not None, doc["doc_id"], compute_leaf_hash(doc, fields)
        by_source.setdefault(doc["source"], []).append(entry)
    sources = [sorted(entries) for entries in by_source.values()]
    trees = [
        build_merkle_tree([leaf for *_, leaf in entries], fanout) for entries in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, leaf, subroot, root, (*proof, *subroot_proof))
        for entries, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(entries, proofs)
    ]


def collect_proofs(proofs_df) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


def create_manifest_input(spark, records):
    conflicting_columns = dict.fromkeys(
        "tree hash index level width leaf proof slot_0".split(), lit(1)
    )
    return create_documents_df(spark, records).withColumns(conflicting_columns)


@pytest.mark.parametrize(
    ("fanout", "sizes", "odd"),
    [
        (16, [300, 17, 16, 1], EDGE_CASE_ROWS),
        (3, [28, 9, 4, *[1] * 8], []),
        (2, [1], []),
        (16, [2], []),
    ],
)
def test_inclusion_proofs_match_reference_tree(spark, uncoalesced, fanout, sizes, odd):
    # U+FF5E sorts before the emoji in UTF-8 byte order, but after it in UTF-16.
    source_names = ["😀", "", "～", "a", "B", *"cdefgh"]
    sources = [name for name, size in zip(source_names, sizes) for _ in range(size)]
    records = [
        (n * 37 % 1009 - 50, f"text {n}", source) for n, source in enumerate(sources)
    ] + odd
    manifest = build_manifest(
        create_manifest_input(spark, records), DOCUMENT_FIELDS, fanout
    )

    expected = reference_proofs(
        [dict(zip(DOCUMENT_FIELDS, row)) for row in records], DOCUMENT_FIELDS, fanout
    )
    assert collect_proofs(build_inclusion_proofs(manifest)) == Counter(expected)
    assert manifest.root() == expected[0][3]


def test_persisted_manifest_distinguishes_valid_changed_and_unknown_rows(
    spark, tmp_path
):
    records = [(n, f"text {n}", f"s{n % 2}") for n in range(40)] + EDGE_CASE_ROWS
    path = str(tmp_path / "manifest")
    build_manifest(
        create_manifest_input(spark, records), DOCUMENT_FIELDS, fanout=12
    ).write(path)
    manifest = Manifest.read(spark, path)
    changed = [
        (1, "Text 1", "s1"),
        (2, "text 2", "s1"),
        (9001, "", "odd"),
        (9009, "third", "odd"),
    ]
    unknown = [(77, "text 77", "s1"), (None, "no id", "odd")]

    result = verify_documents(
        create_manifest_input(spark, records + changed + unknown), manifest
    ).collect()
    assert Counter(
        (row.doc_id, row.verified, row.proof is not None) for row in result
    ) == Counter(
        [(row[0], True, True) for row in records]
        + [(row[0], False, True) for row in changed]
        + [(row[0], False, False) for row in unknown]
    )
    assert {row.folded_root for row in result if row.verified} == {manifest.root()}


def test_detects_missing_altered_and_duplicated_rows(spark):
    records = [(n, f"text {n}", "s") for n in range(5)] + EDGE_CASE_ROWS
    manifest = build_manifest(create_manifest_input(spark, records), DOCUMENT_FIELDS)
    assert (
        find_changed_documents(
            create_manifest_input(spark, records[::-1]), manifest
        ).collect()
        == []
    )

    modified_records = [(1, "Text 1", "s"), records[2], *records[2:], (77, None, None)]
    assert rows(
        find_changed_documents(create_manifest_input(spark, modified_records), manifest)
    ) == [
        (0, 1, 0, 0, "removed"),
        (1, 1, 1, 0, "altered"),
        (2, 1, 2, 1, "added"),
        (77, 0, 1, 0, "added"),
    ]
    removed_df = find_changed_documents(create_manifest_input(spark, []), manifest)
    assert dict(rows(removed_df, "doc_id", "n_recorded")) == Counter(
        row[0] for row in records
    )


def test_empty_manifest_has_no_root_and_verifies_no_documents(spark):
    manifest = build_manifest(create_documents_df(spark, []), DOCUMENT_FIELDS)
    assert manifest.root() is None
    assert build_inclusion_proofs(manifest).collect() == []
    unknown_df = create_documents_df(spark, [(1, "a", "s")])
    assert rows(verify_documents(unknown_df, manifest), "verified") == [(False,)]
    assert rows(find_changed_documents(unknown_df, manifest), "doc_id", "change") == [
        (1, "added")
    ]


def test_document_proofs_query_matches_reference(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    proofs_df = queries.document_proofs(spark, str(data_dir / "sf0.01"))
    assert collect_proofs(proofs_df) == Counter(reference_proofs(docs))
