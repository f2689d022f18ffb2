"""Shared helpers for reading documents, keying them, and joining operator results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kitwatch.operators.frames import with_columns_evaluated_once
from kitwatch.runtime import ensure_scan_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents even when ids are null or duplicated: rows with
# the same id and text are one document, and null ids sort last.
DOC_KEY = ["doc", "digest"]
_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes converted to the Unicode replacement character."""
    return make_valid_utf8(col("text").cast("string"))


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, with enough partitions to use all cores."""
    return ensure_scan_parallelism(
        docs_df.select(
            col("doc_id").cast("long"), valid_utf8_text().alias("text"), *extra_cols
        )
    )


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, derived from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(valid_utf8_text()).alias("digest"),
    ]


def doc_id_from_key(key_col: str) -> Column:
    """Recover ``doc_id`` from a key's first column, mapping the sentinel back to null."""
    return nullif(col(key_col), lit(_NULL_ID_SENTINEL))


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and nest all input columns in a ``row`` struct to avoid name conflicts."""
    return docs_df.select(*key_columns(), struct("*").alias("row"))


def shuffle_hash_join(
    df: DataFrame, results_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` with a narrow ``results_df`` that has one row per join key.

    The results grow with the corpus, so they are never broadcast. They are the build side of a
    shuffle hash join, which lets the texts be streamed without a sort.
    """
    return df.join(results_df.hint("shuffle_hash"), join_keys, how)


def delete_lines(
    df: DataFrame, line_numbers_col: str, separator: str = "\n"
) -> DataFrame:
    """Remove from ``row.text`` any lines listed in the zero-based array ``line_numbers_col``.

    ``separator`` is a regex that matches the line feeds that end a line.
    """
    is_unchanged = col(line_numbers_col).isNull()
    lines = when(~is_unchanged, split(col("row.text").cast("string"), separator))
    retained_indices = array_except(
        sequence(lit(0), size("all_lines") - 1), line_numbers_col
    )
    filtered_text = array_join(
        transform(retained_indices, lambda index: col("all_lines")[index]), "\n"
    )
    text = when(is_unchanged, col("row.text")).otherwise(filtered_text)
    return (
        with_columns_evaluated_once(df, all_lines=lines)
        .withColumn("row", col("row").withField("text", text))
        .drop("all_lines")
    )
