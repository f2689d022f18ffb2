"""Tests that mix targets match hand-computed water-filling and that the sample meets those targets."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from kitwatch.llm import queries
from kitwatch.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
    generate_text,
    split_words,
)

# Each document has ten words. In code-point order, the source weights are 3, 1, 2, 3 and 1.
SOURCES = {"Z": 10, "a": 200, "b": 60, "é": 0, None: 130}
_DOC_SOURCES = [source for source, count in SOURCES.items() for _ in range(count)]
RECORDS = [
    *((n, generate_text(n, 10), source) for n, source in enumerate(_DOC_SOURCES)),
    (999, None, "é"),
]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, uncoalesced):
    # With a 5,004-word budget, Z and é are capped first, b only after redistribution, and the other two split the rest.
    plan = plan_mix(
        create_documents_df(spark, RECORDS), MixConfig((3, 1, 2), budget=1.251)
    ).collect()
    targets = {"Z": 200, "a": 1802, "b": 1200, "é": 0, None: 1802}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)

    copies = Counter((row.source, row.copies) for row in plan)
    assert copies == {
        ("Z", 2): 10,
        ("a", 0): 20,
        ("a", 1): 180,
        ("b", 2): 60,
        ("é", 0): 1,
        (None, 1): 80,
        (None, 2): 50,
    }


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    spark, without_python
):
    records = RECORDS + EDGE_CASE_ROWS
    config = MixConfig({"a": 1, None: 1.5, "odd": 150}, budget=1.4)
    plan = plan_mix(create_documents_df(spark, records), config).collect()
    sizes = Counter((record[0], len(split_words(record[1]))) for record in records)
    assert Counter((row.doc_id, row["size"]) for row in plan) == sizes
    assert {row.copies for row in plan if row.source in ("Z", "b", "Odd")} == {0}

    result_df = mix_documents(
        create_documents_df(spark, records[::-1], partitions=7), config
    )
    mixed_rows = result_df.collect()
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies
    assert_columns_untouched(result_df, mixed_rows)


def test_source_mix_query_meets_reference_water_filling_targets(spark, data_dir):
    sizes = Counter()
    for doc in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = dict(zip(sorted(sizes), cycle([3, 1, 2])))
    targets = {}
    while weights:
        level = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        for source in [s for s in weights if weights[s] * level > 2 * sizes[s]] or list(
            weights
        ):
            targets[source] = min(weights.pop(source) * level, 2 * sizes[source])

    plan = queries.source_mix(spark, str(data_dir / "sf0.01")).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows, epochs = [
            row for row in plan if row.source == source
        ], target // sizes[source]
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_budget_above_caps_repeats_every_document_for_max_epochs(spark):
    plan_df = plan_mix(
        create_documents_df(spark, RECORDS[:20]),
        MixConfig((1,), budget=9, max_epochs=3),
    )
    assert {row.copies for row in plan_df.collect()} == {3}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(create_documents_df(spark, []), MixConfig((1,))).collect() == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
