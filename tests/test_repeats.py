"""Deduplication tests, checked against a plain Python minimum of `spelling` per key."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kitwatch.operators.repeats import build_deletion_vector, with_row_ids, deduplicate
from kitwatch.runtime import TASK_BYTES, stage, allocate_write_tasks
from kitwatch.schemas import LONG, TEXT, build_schema
from tests.support import create_df, rows

RECORDS = build_schema(digest=LONG, kind=TEXT, spelling=TEXT)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_deduplicate_keeps_min_spelling_for_any_join_strategy(spark, limit):
    session = spark.newSession()
    rng = random.Random(limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    digests = [0 if i % 3 == 0 else rng.randrange(700) for i in range(3000)]
    records = [
        (digest, rng.choice(["a", None]), rng.choice("xyz")) for digest in digests
    ]
    staged_df = stage(with_row_ids(create_df(session, RECORDS, records).repartition(5)))

    min_by_key = {}
    for digest, kind, spelling in records:
        min_by_key[digest, kind] = min(
            spelling, min_by_key.get((digest, kind), spelling)
        )
    actual = rows(deduplicate(staged_df, "kind"), *RECORDS.names)
    assert Counter(actual) == Counter(
        (*key, spelling) for key, spelling in min_by_key.items()
    )


def test_deletion_vector_contains_only_words_with_deleted_rows(spark):
    digest_expr = "if(id IN (63, 640, 642), 0, id) AS digest"
    records_df = spark.range(1000).selectExpr(
        "id AS row_id", digest_expr, "'' AS spelling"
    )
    assert rows(build_deletion_vector(records_df)) == [(0, -(2**63)), (10, 0b101)]


def test_deduplicate_avoids_shuffling_on_skewed_digest(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS digest", "'' AS spelling"
    )
    deduplicated_df = deduplicate(stage(with_row_ids(skewed_df)))
    deduplicated_df.explain()

    plan = capsys.readouterr().out
    assert (
        "hashpartitioning(shiftright(row_id" in plan
        and "hashpartitioning(digest" not in plan
    )
    assert deduplicated_df.count() == 20_001


def test_write_tasks_are_allocated_by_table_size(spark):
    cores = spark.sparkContext.defaultParallelism
    task_counts = allocate_write_tasks(
        spark, {"most": 1_000_000, "little": 10, "empty": 0}
    )
    assert task_counts == {"most": cores, "little": 1, "empty": 1}
    assert allocate_write_tasks(spark, {"huge": 5000 * TASK_BYTES - 1}) == {
        "huge": 5000
    }
