"""Predefined queries that each run one operator on a full table with production settings.

Each query takes ``(spark, data_dir)``, where the directory contains ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet``, ``pages.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kitwatch.llm.documents import read_table
from kitwatch.llm.extraction import extract_main_text
from kitwatch.llm.language import fit_language_model, identify_languages
from kitwatch.llm.line_dedup import remove_repeated_runs
from kitwatch.llm.manifest import build_manifest, build_inclusion_proofs
from kitwatch.llm.mixing import MixConfig, plan_mix
from kitwatch.llm.near_dedup import find_near_duplicate_groups
from kitwatch.llm.packing import pack_documents
from kitwatch.llm.passages import remove_repeated_passages
from kitwatch.llm.pii import BASE_KINDS, find_personal_data
from kitwatch.llm.prefix_trie import build_prefix_trie, with_terminal_digests
from kitwatch.llm.quality import assess_documents
from kitwatch.llm.search import quantize_embeddings, top_k
from kitwatch.llm.toxicity import fit_toxicity, score_toxicity

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.7

# Brute-force DuckDB SQL equivalent of nearest_vectors, used as a reference in tests.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0) AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, CAST(score AS BIGINT) AS score
FROM scores
QUALIFY rank <= 5
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product for each embedding with an id divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appear earlier in the corpus from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs, count_as="removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and toxic passages, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold(3) == 1
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate word count and ``kept`` flag."""
    return assess_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold(4) == 2
    model = fit_language_model(docs.filter(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from each document and list their source ids."""
    deduplicated_docs = remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_docs.withColumn(
        "source_ids", array_distinct("passages.source_id")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, without markup or boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf in the corpus Merkle tree and its inclusion proof."""
    return build_inclusion_proofs(
        build_manifest(read_table(spark, data_dir, "documents"))
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its frequency and the savings from sharing it."""
    return with_terminal_digests(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
