"""End-to-end pipeline tests on a corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from kitwatch import runtime
from kitwatch.llm.tokens import TOKEN_DTYPE, get_default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def _read_packed_texts(spark, input_dir, records) -> Counter:
    docs_df = create_documents_df(spark, records).withColumn("n_chars", length("text"))
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    ids_by_doc = defaultdict(list)
    for chunk in sorted(
        corpus_pipeline.run(spark, str(input_dir)).collect(), key=lambda row: row.start
    ):
        ids_by_doc[chunk.doc_id, chunk.doc_offset] += np.frombuffer(
            chunk.ids, TOKEN_DTYPE
        ).tolist()
    decode = Tokenizer.from_file(get_default_tokenizer_path()).decode
    return Counter(
        (doc_id, decode(token_ids[:-1]))
        for (doc_id, _), token_ids in ids_by_doc.items()
    )


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    bodies = {n: generate_text(n, 100) for n in range(20)}
    cases = [
        *((n, f"Accept our cookies\n{bodies[n]}", bodies[n]) for n in range(8)),
        (8, "too short", None),
        (9, f"{bodies[9]}\n{bodies[10]}", ...),
        (10, f"{bodies[9]}\n{bodies[10]}\n{bodies[11]}", bodies[11]),
        (11, f"{bodies[9]}\n{bodies[10]}", None),
        (12, replace_random_words(bodies[0], 1, 1), None),
        (13, replace_random_words(bodies[11], 1, 1), None),
        (14, f"{bodies[1]}\n{bodies[14]}", bodies[14]),
        (15, f"{bodies[2]}\n{generate_text(15, 19)}", None),
        (16, f"{bodies[3]}\n{generate_text(16, 20)}", generate_text(16, 20)),
    ]
    # Exclude the very long text, which would dominate the data mix. The next test covers it.
    edge_cases = [row[:2] for row in EDGE_CASE_ROWS if len(split_words(row[1])) < 1000]
    cases += [
        (n, text, ... if len(split_words(text)) >= 20 else None)
        for n, text in edge_cases
    ]
    packed = _read_packed_texts(
        spark, tmp_path, [(n, text, "only") for n, text, _ in cases]
    )

    assert packed.keys() == {
        (n, text if remaining is ... else remaining)
        for n, text, remaining in cases
        if remaining
    }
    assert set(packed.values()) == {1, 2}
    corpus_words = sum(len(split_words(text)) for _, text in packed)
    sampled_words = sum(len(split_words(text)) for _, text in packed.elements())
    assert abs(sampled_words - 1.5 * corpus_words) <= 100


def test_preserves_very_long_text_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    staging_dir = tmp_path / "scratch"
    original_shared_folder = runtime.shared_folder
    monkeypatch.setattr(
        runtime,
        "shared_folder",
        lambda s: str(staging_dir) if s is session else original_shared_folder(s),
    )
    long_text = max((row[1] or "" for row in EDGE_CASE_ROWS), key=len)
    near_duplicate = " ".join(replace_random_words(long_text, 1, 20).split())
    packed = _read_packed_texts(
        session,
        tmp_path,
        [(1, long_text, "a"), (2, long_text, "a"), (3, near_duplicate, "a")],
    )
    assert packed.keys() == {(1, long_text)}
    assert len(list((staging_dir / "kitwatch").iterdir())) == 1


def test_stages_that_shorten_text_recompute_n_chars(spark):
    shared = generate_text("shared", 30)
    records = [
        (n, f"Accept cookies\n{shared * (n < 2)}\n{generate_text(n, 40)}", "a")
        for n in range(8)
    ]
    docs_df = create_documents_df(spark, records).withColumn("n_chars", length("text"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        output_rows = stage(spark, docs_df, "").collect()
        assert (
            all(row.n_chars == len(row.text) for row in output_rows)
            and len(output_rows) == 8
        )
        assert any(row.text != records[row.doc_id][1] for row in output_rows)


def test_empty_input_returns_no_chunks(spark, tmp_path):
    assert not _read_packed_texts(spark, tmp_path, [])
