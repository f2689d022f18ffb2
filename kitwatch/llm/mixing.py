"""Data mixing: allocate a word budget across sources by weight, with a per-source epoch cap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from kitwatch.llm.documents import WORD_PATTERN, valid_utf8_text
from kitwatch.llm.scans import with_exclusive_scan, with_rank
from kitwatch.operators.frames import join_null_safe
from kitwatch.runtime import StagingScope, stage

# Sampling hashes are split into 4,096 equal buckets, so only one bucket per source needs sorting.
_RANGE_SHIFT = 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix."""

    # Either a mapping of source name to weight, where unlisted sources get weight 0, or a sequence
    # of weights cycled over the sources in code-point order, with null last.
    weights: Mapping[str | None, float] | Sequence[float]
    # Target word count, as a multiple of the total input word count.
    budget: float = 1.0
    # Maximum number of passes over any one source.
    max_epochs: float = 2.0
    seed: int = 0
    # Name of the column that identifies a document's source.
    source: str = "source"

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, budget or cap may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row with the number of ``copies`` to include in the mix.

    ``size`` and ``source_size`` are word counts, ``target`` is the source's share of the budget,
    and ``taken`` is ``copies * size``. Sources whose weighted share would exceed ``max_epochs`` are
    capped, and the excess is redistributed by weight until no source exceeds its cap. If all
    sources are capped, the mix falls short of its budget.

    Every document is included once per full epoch of its source. For the fractional epoch,
    documents are sampled in a seeded order until the target is met, to within half the size of the
    last document. The result is independent of row order and partitioning.

    A null source is treated like any other. Null and empty texts have size 0, and long texts are
    never truncated. Null ids are passed through. Rows with the same id and text are all counted and
    are sampled together. Other columns are ignored, and empty input produces empty output.
    """
    doc_sizes = stage(_compute_doc_sizes(docs, config))
    return (
        _with_copies(doc_sizes, _compute_quotas(doc_sizes, config))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
        .withColumn("taken", col("copies") * col("size"))
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs``, replicated as in :func:`plan_mix`, in a seeded random order.

    All input columns are preserved, regardless of their names. Null, empty, long and duplicate rows
    are sampled as in the plan, and empty input produces empty output.
    """
    with StagingScope(docs.sparkSession) as staging:
        quotas = _compute_quotas(
            staging.stage(_compute_doc_sizes(docs, config)), config
        )
    packed_docs = docs.select(
        struct("*").alias("row"), _source(config), _sampling_hash(config)
    )
    return (
        _with_copies(packed_docs, quotas)
        .filter("copies > 0")
        .select("row", "draw", expr("explode(sequence(1, copies)) AS copy"))
        .select("row", xxhash64("draw", "copy").alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def _source(config: MixConfig) -> Column:
    return col(config.source).cast("string").alias("source")


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(
        lit(config.seed), col("doc_id").cast("long"), valid_utf8_text()
    ).alias("draw")


def _compute_doc_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(
        coalesce(valid_utf8_text(), lit("")), lit(WORD_PATTERN)
    ).cast("long")
    return docs.select(
        col("doc_id").cast("long"),
        _source(config),
        word_count.alias("size"),
        _sampling_hash(config),
    )


def _with_copies(df: DataFrame, quotas: DataFrame) -> DataFrame:
    copies = expr("epochs + if(draw <= last_draw, 1, 0)")
    return join_null_safe(df, quotas, ["source"], "inner").withColumn("copies", copies)


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and ``last_draw`` sampling threshold.

    Documents whose sampling hash is at most ``last_draw`` get one extra copy.
    """
    with StagingScope(doc_sizes.sparkSession) as staging:
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = staging.stage(_with_weight(source_sizes, config.weights, staging))
        targets = (
            _allocate_targets(sources, config)
            .withColumn(
                "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
            )
            .withColumn("remainder", expr("target - epochs * source_size"))
        )
        return stage(
            join_null_safe(
                targets,
                _compute_sampling_thresholds(doc_sizes, targets, staging),
                ["source"],
                "left",
            )
        )


def _with_weight(
    sources: DataFrame, weights: Mapping | Sequence, staging: StagingScope
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_names = lit(list(weights)).cast("array<string>")
        weight_pairs = arrays_zip(
            source_names, lit([float(weight) for weight in weights.values()])
        )
        weight_lookup = (
            sources.sparkSession.range(1)
            .select(inline(weight_pairs))
            .toDF("source", "weight")
        )
        return join_null_safe(sources, weight_lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    ranked = staging.stage(with_rank(sources, asc_nulls_last("source")))
    weight_array = lit([float(weight) for weight in weights])
    weight_index = (coalesce("earlier", lit(0)) % len(weights)).cast("int")
    return with_exclusive_scan(ranked, "earlier", F.sum, lit(1)).select(
        "source", "source_size", weight_array[weight_index].alias("weight")
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no new source is capped."""
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap < weight * words_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(config.budget)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_budget / uncapped_weight


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, staging: StagingScope
) -> DataFrame:
    """Find each source's hash threshold whose cumulative word count is closest to ``remainder``."""

    def sum_preceding_words(order_by: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_by)
        ) - col("words")

    bucketed_docs = doc_sizes.withColumn("range", shiftright("draw", _RANGE_SHIFT))
    bucket_totals = (
        bucketed_docs.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", sum_preceding_words("range"))
    )
    boundary_buckets = staging.stage(
        join_null_safe(bucket_totals, targets, ["source"], "inner")
        .filter("before < remainder AND remainder <= before + words")
        .selectExpr("source", "range", "remainder - before AS wanted")
    )
    prev_bucket_end = try_subtract(shiftleft(F.max("range"), _RANGE_SHIFT), lit(1))
    max_sampled_hash = expr("max(draw) FILTER (WHERE before + words / 2 <= wanted)")
    return (
        join_null_safe(bucketed_docs, boundary_buckets, ["source", "range"], "inner")
        .groupBy("source", "range", "wanted", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", sum_preceding_words("draw"))
        .groupBy("source")
        .agg(coalesce(max_sampled_hash, prev_bucket_end).alias("last_draw"))
    )
