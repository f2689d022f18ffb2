"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kitwatch.llm.documents import WORD_PATTERN
from kitwatch.schemas import LONG, TEXT, build_schema
from tests.support import create_df

DOCUMENTS = build_schema(doc_id=LONG, text=TEXT, source=TEXT, lang=TEXT)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc digest row host kept line lines all_lines removed_lines deleted position rank node "
    "content repeated size draw copies copy place target ids part score spans toxic seed count a.b"
).split()


def generate_text(
    seed: object, num_words: int, syllables="ka lo mi ne su ra té vi do pa ber gün"
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


# Edge-case (doc_id, text, source) rows that every operator must handle.
EDGE_CASE_ROWS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b\x0c\n", None),
    (9004, "x", None),
    (9005, "naïve café 日本語 😀 İ \x00 end\r\n\nnaïve", "Odd"),
    (9006, "\n".join(generate_text(("long", line), 400) for line in range(250)), "odd"),
    (9007, "y" * 70_000, "odd"),
    (None, generate_text("no id", 40), "odd"),
    (None, None, None),
    (9008, generate_text("twice", 30) + "\n" + generate_text("twice too", 30), "odd"),
    (9008, generate_text("twice", 30) + "\n" + generate_text("twice too", 30), "odd"),
    (9009, generate_text("one id", 40), "odd"),
    (9009, generate_text("two texts", 40), "odd"),
]


def create_documents_df(
    spark: SparkSession, records: Iterable[tuple], partitions: int = 4
) -> DataFrame:
    """Create a repartitioned DataFrame of the records, with a column for each conflicting name."""
    df = create_df(spark, DOCUMENTS, records).repartition(partitions)
    return df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_untouched(result_df: DataFrame, rows: list) -> None:
    assert result_df.columns == [*DOCUMENTS.names, *CONFLICTING_COLUMNS]
    assert {tuple(row)[len(DOCUMENTS) :] for row in rows} == {
        ("own",) * len(CONFLICTING_COLUMNS)
    }
