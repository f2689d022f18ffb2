"""Tests for excerpt alignment against full sources, and excerpt size when a long text has many matches."""

from __future__ import annotations

import random
from collections import Counter

from kitwatch.llm import passages
from kitwatch.llm.chaining import Match, align, find_required_excerpts
from kitwatch.llm.excerpts import with_excerpts
from kitwatch.runtime import stage
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def test_excerpt_alignment_matches_full_source_with_max_skips():
    rng = random.Random(7)
    for _ in range(300):
        text = list(range(rng.randrange(8, 80, 4)))
        source = [-1] * rng.randrange(300)
        skips = rng.choice([[4], [0, 1, 4], [3, 4, 5]])
        for pos in range(0, len(text), 4):
            source += text[pos : pos + 4] + [-1] * rng.choice(skips)
        source += [-1] * rng.randrange(300)
        start = rng.randrange(0, len(text), 4)
        chain = [Match(start, source.index(start), 4)]

        [(low, high, [shifted_chain])] = find_required_excerpts(
            [chain], len(text), len(source)
        )
        aligned = align(shifted_chain, text, source[low:high], 0.0)
        rebased = [
            p._replace(source=p.source + low, source_end=p.source_end + low)
            for p in aligned
        ]
        assert rebased == align(chain, text, source, 0.0)
        assert high - low <= 2 * len(text)


def test_only_nearby_chains_share_an_excerpt():
    chains = [[Match(0, 9000, 30)], [Match(60, 530, 40)], [Match(30, 500, 30)]]
    assert find_required_excerpts(chains, 100, 9100) == [
        (410, 610, [[Match(60, 120, 40)], [Match(30, 90, 30)]]),
        (9000, 9100, [[Match(0, 0, 30)]]),
    ]


def test_long_text_is_not_replicated_per_matching_document(spark, monkeypatch):
    common = generate_text("common", 60)
    parts = [generate_text(("part", n), 55) for n in range(200)]
    source = f"😀 {generate_text('before', 20_000)} {common} {generate_text('after', 20_000)}"
    quotes = [f"quote{n} {common} end{n}" for n in range(1500)]
    compilation = " ".join(
        f"{part} {replace_random_words(generate_text(n, 70), n, 70)}"
        for n, part in enumerate(parts)
    )
    texts = [source, *quotes, *parts, compilation]
    captured_dfs = []

    def capture_excerpts(*args):
        captured_dfs.append(stage(with_excerpts(*args)))
        return captured_dfs[0]

    monkeypatch.setattr(passages, "with_excerpts", capture_excerpts)
    docs_df = create_documents_df(spark, enumerate(texts))
    passage_rows = passages.find_repeated_passages(
        docs_df, passages.RepeatConfig(pack_words=4000)
    ).collect()

    copies = [texts[row.doc_id][row.start : row.end] for row in passage_rows]
    assert copies == [
        texts[row.source_id][row.source_start : row.source_end] for row in passage_rows
    ]
    assert Counter(copies) == Counter([common] * len(quotes) + parts)
    packs = (
        captured_dfs[0].selectExpr("concat_ws(' ', text, requests.excerpt)").collect()
    )
    assert sum(len(split_words(pack)) for (pack,) in packs) < 4 * len(
        split_words(" ".join(texts))
    )
    assert captured_dfs[0].filter(f"doc = {len(texts) - 1}").count() == 3
