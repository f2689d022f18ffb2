"""Separate device reliability from holder adherence, using devices that move between participants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kitwatch.operators.frames import join_with_hash_key
from kitwatch.runtime import materialize, stage
from kitwatch.schemas import DEVICE_KEY

_HOLDER_KEY = "participant_id"


def fit_device_and_holder_effects(
    outcomes: DataFrame, shrinkage: float = 3.0, tolerance: float = 1e-8
) -> DataFrame:
    """Estimate each device's and each participant's share of present days, adjusted for the other.

    Fits a ridge regression to the output of ``summarise_loan_outcomes``: share = mean + device +
    holder, with ``shrinkage`` as the L2 penalty. Device effects have a closed form given the holder
    effects, so only the latter are solved iteratively, by conjugate gradients. All vectors remain
    DataFrames. Every effect converges to within ``tolerance`` of the exact solution.
    """
    if shrinkage <= 0 or tolerance <= 0:
        raise ValueError("shrinkage and tolerance must be positive")
    pairs = materialize(
        outcomes.groupBy(*DEVICE_KEY, _HOLDER_KEY).agg(
            expr("count(*) AS loans"),
            expr("sum(present_days / (present_days + missing_days)) AS shares"),
        )
    )
    mean = lit(pairs.selectExpr("coalesce(sum(shares) / sum(loans), 0)").first()[0])
    weight_aggs = (
        F.sum("loans").alias("total_loans"),
        (F.sum("loans") + shrinkage).alias("weight"),
    )
    excess = F.sum(col("shares") - col("loans") * mean).alias("excess")
    edges = stage(
        _join_vector(
            pairs, pairs.groupBy(*DEVICE_KEY).agg(*weight_aggs, excess), *DEVICE_KEY
        )
    )
    residual = col("shares") - col("loans") * (mean + expr("excess / weight"))
    holders = edges.groupBy(_HOLDER_KEY).agg(
        *weight_aggs, F.sum(residual).alias("residual")
    )
    # The matrix is diagonally dominant by a margin of the shrinkage, which bounds the error.
    holders = _solve_conjugate_gradient(
        holders, edges, max_residual=tolerance * shrinkage
    )
    devices = (
        _join_vector(edges, holders.select(_HOLDER_KEY, "effect"), _HOLDER_KEY)
        .groupBy(*DEVICE_KEY, "total_loans", "weight", "excess")
        .agg(expr("(excess - sum(loans * effect)) / weight AS effect"))
    )
    return (
        devices.selectExpr(
            "family AS kind", "imei AS id", "total_loans AS loans", "effect"
        )
        .union(
            holders.selectExpr("'participant'", _HOLDER_KEY, "total_loans", "effect")
        )
        .select("kind", "id", "loans", (mean + col("effect")).alias("adjusted_share"))
    )


def _join_vector(edges: DataFrame, vector: DataFrame, *keys: str) -> DataFrame:
    """Join device-holder edges to their entries in ``vector`` with a shuffle hash join.

    Vectors grow with the study, and a broadcast would collect them to the driver on every iteration.
    """
    return join_with_hash_key(edges, vector.hint("shuffle_hash"), keys)


def _solve_conjugate_gradient(
    holders: DataFrame, edges: DataFrame, max_residual: float
) -> DataFrame:
    """Solve for holder effects by conjugate gradients, with ``weight`` as the diagonal preconditioner."""
    state = holders.selectExpr("*", "0D AS effect", "residual / weight AS direction")
    while True:
        state = stage(_with_matrix_vector_product(state, edges))
        stats = state.selectExpr(
            "coalesce(max(abs(residual)), 0) AS worst",
            "sum(residual * residual / weight) AS rr",
            "sum(residual * response / weight) AS rq",
            "sum(response * response / weight) AS qq",
            "sum(direction * response) AS dq",
        ).first()
        if stats.worst <= max_residual:
            return state
        alpha = stats.rr / stats.dq
        beta = (stats.rr - 2 * alpha * stats.rq + alpha**2 * stats.qq) / stats.rr
        residual = col("residual") - alpha * col("response")
        state = state.withColumns(
            {
                "effect": col("effect") + alpha * col("direction"),
                "residual": residual,
                "direction": residual / col("weight") + beta * col("direction"),
            }
        ).drop("response")


def _with_matrix_vector_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``response``: the Schur complement (device effects eliminated) times ``direction``."""
    device_shifts = (
        _join_vector(edges, state.select(_HOLDER_KEY, "direction"), _HOLDER_KEY)
        .groupBy(*DEVICE_KEY)
        .agg(expr("sum(loans * direction / weight) AS shift"))
    )
    corrections = (
        _join_vector(edges, device_shifts, *DEVICE_KEY)
        .groupBy(_HOLDER_KEY)
        .agg(expr("sum(loans * shift) AS absorbed"))
    )
    return state.join(corrections.hint("shuffle_hash"), _HOLDER_KEY).selectExpr(
        *state.columns, "weight * direction - absorbed AS response"
    )
