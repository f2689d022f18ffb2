"""Five-stage pipeline from raw documents to packed training sequences, staged as Parquet.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema and keep ``n_chars`` up to date. See the operator docstrings
for the handling of null, empty, long and duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kitwatch.llm.documents import read_table
from kitwatch.llm.line_dedup import remove_repeated_runs
from kitwatch.llm.mixing import mix_documents
from kitwatch.llm.near_dedup import drop_near_duplicates
from kitwatch.llm.packing import pack_documents
from kitwatch.llm.quality import QualityRules, filter_documents
from kitwatch.llm.queries import TRAINING_MIX
from kitwatch.runtime import StagingScope, release_staged_on_exit


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or mostly boilerplate documents."""
    return _recompute_n_chars(filter_documents(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that become too short."""
    return _recompute_n_chars(
        remove_repeated_runs(docs, min_words=QualityRules().min_words)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle the documents."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixed documents and split them into segments of fixed-length sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``, and return the packed pieces.

    Each stage's table lies in the cluster's shared folder until the next one has been written, and
    its operator's own tables go as soon as it has been. Only the result is left.
    """
    docs = read_table(spark, sf_dir, "documents")
    with StagingScope(spark) as staging:
        for stage_idx, (_, stage_fn) in enumerate(STAGES):
            with release_staged_on_exit(spark):
                previous_df, docs = docs, staging.stage(stage_fn(spark, docs, sf_dir))
            if stage_idx:
                staging.release(previous_df)
        return staging.keep(docs)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
