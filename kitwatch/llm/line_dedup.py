"""Line deduplication: find and remove repeated runs of lines using a suffix array."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    length,
    lit,
    posexplode,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from kitwatch.llm.documents import (
    DOC_KEY,
    delete_lines,
    doc_id_from_key,
    key_columns,
    to_keyed_rows,
    shuffle_hash_join,
    valid_utf8_text,
)
from kitwatch.llm.scans import with_exclusive_scan
from kitwatch.llm.suffix_arrays import POSITION_KEY, document_window, build_suffix_array
from kitwatch.runtime import StagingScope, stage

MIN_LINES = 1
MIN_CHARS = 50

# Blank lines attach to the preceding line, so they neither count towards a run nor break one.
_LINE_END = r"\n(?=[^\S\n]*+\S)"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return one row for each occurrence of a maximal repeated run of lines after its first.

    The ``n_lines`` lines from ``position`` in ``doc_id`` duplicate those from ``source_position``
    in ``source_id``. Positions are zero-based and skip blank lines. Leading and trailing whitespace
    on a line is ignored.

    A run starts wherever at least ``min_lines`` lines totalling at least ``min_chars`` characters,
    including newlines, also occur earlier in the corpus: in a document with a smaller id, or
    earlier in the same document. Its source is the first such occurrence, and it extends for as
    long as the two match. Runs contained in another run are omitted.

    Null and empty texts have no runs. Long texts are not truncated. Documents with a null id sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text are
    treated as one document. Other columns are ignored, and empty input returns no rows.
    """
    return _find_maximal_runs(docs, min_lines, min_chars).select(
        doc_id_from_key("doc").alias("doc_id"),
        "position",
        "n_lines",
        doc_id_from_key("first.doc").alias("source_id"),
        col("first.position").alias("source_position"),
    )


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_words: int = 0,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_runs` from ``docs``, keeping all columns.

    Texts without repeated runs are unchanged, including null and short ones. A text with every line
    removed becomes empty. A row is dropped if any lines were removed and fewer than ``min_words``
    words remain. ``count_as`` names a column to add or replace with the number of lines removed.
    """
    deletions_df = (
        _find_maximal_runs(docs, min_lines, min_chars)
        .groupBy(*DOC_KEY)
        .agg(
            expr(
                "flatten(collect_list(sequence(fresh, position + n_lines - 1))) AS deleted"
            )
        )
    )
    deduped_df = delete_lines(
        shuffle_hash_join(to_keyed_rows(docs), deletions_df, DOC_KEY, "left"),
        "deleted",
        _LINE_END,
    )
    if min_words > 0:
        has_min_words = col("row.text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}+")
        deduped_df = deduped_df.filter(col("deleted").isNull() | has_min_words)
    if count_as:
        n_removed = coalesce(array_size("deleted"), lit(0)).cast("long")
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField(count_as, n_removed)
        )
    return deduped_df.select("row.*")


def _find_maximal_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the maximal runs, with ``fresh`` as each one's first position not in an earlier run."""
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    with StagingScope(docs.sparkSession) as staging:
        lines_df = _find_candidate_lines(docs, min_lines, min_chars, staging)
        duplicates_df = _find_duplicate_suffixes(
            build_suffix_array(lines_df, staging), staging
        )
        run_end = col("position") + col("n_lines")
        prev_max_end = F.max(run_end).over(
            document_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        return stage(
            duplicates_df.withColumn("fresh", greatest("position", prev_max_end))
            .filter(col("fresh") < run_end)
            .select(*POSITION_KEY, "n_lines", "first", "fresh")
        )


def _find_candidate_lines(
    docs: DataFrame, min_lines: int, min_chars: int, staging: StagingScope
) -> DataFrame:
    """Return hashed lines that may be in a run, with ``need`` as the minimum run length from each.

    A unique line ends every match, so it acts as a sequence terminator. Only sufficiently long
    segments of consecutive repeated lines therefore need to be suffix-sorted.
    """
    trimmed_line = btrim("line", lit(_WHITE_SPACE))
    lines_df = staging.stage(
        docs.select(*key_columns(), valid_utf8_text().alias("text"))
        .select(
            *DOC_KEY, posexplode(split("text", _LINE_END)).alias("position", "line")
        )
        .select(
            *POSITION_KEY,
            xxhash64(trimmed_line).alias("symbol"),
            (length(trimmed_line) + 1).alias("chars"),
        )
    ).filter("chars > 1")
    repeated_hashes_df = (
        lines_df.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    segment_window = Window.partitionBy(*DOC_KEY, "stretch")
    suffix_window = segment_window.orderBy(desc("position"))
    min_chars_window = segment_window.orderBy("chars_left").rangeBetween(
        1 - min_chars, 0
    )
    return (
        shuffle_hash_join(
            lines_df, staging.stage(repeated_hashes_df), ["symbol"], "left_semi"
        )
        .groupBy(*DOC_KEY)
        .agg(expr("sort_array(collect_set(struct(position, symbol, chars))) AS lines"))
        .select(*DOC_KEY, posexplode("lines").alias("number", "line"))
        .selectExpr(*DOC_KEY, "line.*", "line.position - number AS stretch")
        .withColumn("remaining", row_number().over(suffix_window))
        .withColumn("chars_left", F.sum("chars").over(suffix_window))
        .withColumn(
            "fits", (col("remaining") >= min_lines) & (col("chars_left") >= min_chars)
        )
        .withColumn("useful", bool_or("fits").over(segment_window))
        .filter("useful")
        .withColumn("need", greatest(lit(min_lines), count("*").over(min_chars_window)))
        .selectExpr(
            *POSITION_KEY, "symbol", "remaining", "if(fits, need, NULL) AS need"
        )
    )


def _find_duplicate_suffixes(
    suffixes_df: DataFrame, staging: StagingScope
) -> DataFrame:
    """Return all but the ``first`` suffix of each LCP interval, and the ``n_lines`` shared with it.

    An LCP interval is a range of the suffix array whose suffixes share a prefix of at least
    ``need`` lines. The common prefix length of two suffixes is the minimum ``lcp`` between them.
    """
    suffixes_df = staging.stage(
        suffixes_df.filter("need IS NOT NULL").selectExpr(
            *POSITION_KEY, "rank", "lcp", "if(lcp < need, rank, NULL) AS opening"
        )
    )
    members_df = staging.stage(
        with_exclusive_scan(suffixes_df, "opened", F.max, col("opening")).selectExpr(
            *POSITION_KEY, "rank", "lcp", "coalesce(opening, opened) AS lcp_interval"
        )
    )
    first_occurrences_df = (
        members_df.groupBy("lcp_interval")
        .agg(
            F.min(struct(*POSITION_KEY, "rank")).alias("first"),
            count("*").alias("size"),
        )
        .filter("size > 1")
    )
    scan_input_df = staging.stage(
        members_df.join(staging.stage(first_occurrences_df), "lcp_interval")
        .withColumn("after", expr("rank > first.rank"))
        .withColumn("outward", expr("if(after, rank, -rank)"))
    )
    return (
        with_exclusive_scan(
            scan_input_df,
            "between",
            F.min,
            col("lcp"),
            "outward",
            ["lcp_interval", "after"],
        )
        .filter("rank != first.rank")
        .withColumn("n_lines", least("between", when(col("after"), col("lcp"))))
    )
