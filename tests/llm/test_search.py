"""Test top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType

from kitwatch.llm import queries
from kitwatch.llm.search import quantize_embeddings, top_k
from kitwatch.schemas import LONG, build_schema
from tests.support import normalize_rows, create_df, rows

SPARSE = build_schema(vec_id=LONG, terms=ArrayType(LONG), weights=ArrayType(LONG))
DENSE = build_schema(vec_id=LONG, embedding=ArrayType(FloatType()))


def test_sparse_vectors_with_many_ties_across_shards_and_blocks(spark):
    rng = random.Random(2)
    vectors = {
        n: {term: rng.randint(-2, 2) for term in rng.sample(range(9), rng.randrange(5))}
        for n in range(80)
    }
    vectors[80] = dict.fromkeys(range(5000), 1)
    records = [
        (n, list(vector), list(vector.values())) for n, vector in vectors.items()
    ]
    invalid_records = [
        (None, [1], [9]),
        (90, None, None),
        (91, [1], [None]),
        (92, [1, 2], [9]),
    ]
    vectors_df = create_df(spark, SPARSE, records + records[:9] + invalid_records)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["score", "rank", "shard", "fingerprint"], lit("x"))
    )

    expected = []
    for query_id in range(0, 81, 4):
        query_terms = vectors[query_id].items()
        scores = {
            n: sum(w * v.get(t, 0) for t, w in query_terms) for n, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:3]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    result_df = top_k(
        vectors_df.filter("vec_id % 4 = 0"),
        vectors_df,
        3,
        shard_rows=12,
        block_queries=8,
    )
    assert rows(result_df) == expected


def test_handles_invalid_short_and_overflowing_dense_vectors(spark):
    invalid_records = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
    ]
    valid_records = [(1, [0.5, -0.001]), (2, [1.0]), (3, []), (4, [1e30, 0.0])]
    vectors_df = quantize_embeddings(
        create_df(spark, DENSE, valid_records + invalid_records)
    )
    assert rows(vectors_df.filter("vec_id != 4"), "weights") == [
        ([],),
        ([128, -1],),
        ([256],),
    ]
    assert rows(top_k(vectors_df.filter("vec_id = 1"), vectors_df, 5)) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 128 * 256),
        (1, 3, 3, 0),
    ]


def test_empty_candidates_or_queries_return_no_rows(spark):
    single_row_df = create_df(spark, SPARSE, [(1, [1], [1])])
    empty_df = create_df(spark, SPARSE, [])
    assert (
        top_k(single_row_df, empty_df, 5).collect()
        == top_k(empty_df, single_row_df, 5).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(f"{dataset_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    actual = queries.nearest_vectors(spark, str(dataset_dir)).toArrow()
    assert actual.schema.types == expected.schema.types
    assert normalize_rows(actual) == normalize_rows(expected)
