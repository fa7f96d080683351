"""Separate the effects of sellers and product categories on failure rates.

An item's failure probability is modelled as the base rate times a seller effect times a category
effect. Each effect is the ratio of observed to expected failures, with a pseudo-count added to
both to shrink low-volume sellers towards 1. The two sets of effects depend on each other and are
solved by fixed-point iteration.

Seller data grows with sales volume and stays distributed. The category effects, one per row of the
translation table, are the model's coefficients and are updated between passes over the sellers.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.grouping import sum_by
from orderlens.plans import facts
from orderlens.schema import CATEGORY
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import open_store

COUNTS = ("item_rows", "is_failed")
PRIOR_FAILURES = 5
TOLERANCE = 1e-9
MAX_ITERATIONS = 500
ANDERSON_HISTORY_SIZE = 20


def seller_category_failure_effects(spark: SparkSession, store: str) -> DataFrame:
    """Estimate the relative failure risk of each seller and each category, adjusted for the other.

    Uses only items of delivered or failed orders. An ``effect`` of 2 means twice the baseline risk.
    """
    tables = open_store(spark, store)
    finished_orders = facts.order_outcomes(tables.orders).filter(
        "is_failed + is_delivered > 0"
    )
    product_outcomes = facts.aggregate_by_product(
        finished_orders, tables.items, ["seller_id"]
    )
    seller_category_counts = materialize(
        facts.aggregate_by_category(product_outcomes, tables, ["seller_id"]).withColumn(
            "item_rows", F.expr("is_failed + is_delivered")
        )
    )
    categories = (
        sum_by(seller_category_counts, [CATEGORY], COUNTS).toArrow().sort_by(CATEGORY)
    )
    failures = categories["is_failed"].to_numpy()
    base_rate = float(failures.sum() / max(categories["item_rows"].to_numpy().sum(), 1))
    category_names = F.lit(categories[CATEGORY].to_pylist()).cast("array<string>")
    sellers = materialize(
        seller_category_counts.withColumn(
            "category",
            F.array_position(category_names, F.col(CATEGORY)).cast("int") - 1,
        )
        .groupBy("seller_id")
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in COUNTS),
            F.expr("collect_list(struct(category, item_rows AS units)) AS range"),
        )
    )

    def update_log_effects(log_effects: np.ndarray) -> np.ndarray:
        return np.log(
            _update_category_effects(sellers, np.exp(log_effects), failures, base_rate)
        )

    effects = np.ones(len(failures))
    if base_rate:
        effects = np.exp(
            _solve_fixed_point(
                update_log_effects, weights=np.sqrt(PRIOR_FAILURES + failures)
            )
        )
    seller_rows = sellers.withColumn("effect", _seller_effect(effects, base_rate))
    category_rows = spark.createDataFrame(
        categories.append_column("effect", pa.array(effects))
    )
    return seller_rows.selectExpr(
        "'seller' AS kind", "seller_id AS name", *COUNTS, "effect"
    ).union(category_rows.selectExpr("'category'", CATEGORY, *COUNTS, "effect"))


def _seller_effect(category_effects: np.ndarray, base_rate: float) -> Column:
    effect_literals = ", ".join(f"{effect!r}D" for effect in category_effects.tolist())
    weighted_sum = f"sum + sold.units * cast(array({effect_literals}) AS array<double>)[sold.category]"
    expected_failures = (
        f"{base_rate!r}D * aggregate(range, 0D, (sum, sold) -> {weighted_sum})"
    )
    return F.expr(
        f"({PRIOR_FAILURES} + is_failed) / ({PRIOR_FAILURES} + {expected_failures})"
    )


def _update_category_effects(
    sellers: DataFrame,
    current_effects: np.ndarray,
    failures: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Run one iteration: fit seller effects to ``current_effects``, then refit category effects."""
    category_totals = (
        sellers.select(
            _seller_effect(current_effects, base_rate).alias("effect"), "range"
        )
        .selectExpr("effect", "posexplode(range) AS (place, sold)")
        .groupBy("sold.category")
        .agg(
            F.expr("sum(sold.units * effect)"),
            F.expr("sum(if(place = 0, effect, 0))"),
            F.expr("count_if(place = 0)"),
        )
        .collect()
    )
    _, exposure, seller_effects, seller_counts = np.array(sorted(category_totals)).T
    effects = (PRIOR_FAILURES + failures) / (PRIOR_FAILURES + base_rate * exposure)
    # Scaling sellers up and categories down leaves expected failures unchanged, so plain iteration
    # converges slowly in that direction. Solve a quadratic for the optimal scale instead.
    count_diff = seller_counts.sum() - len(effects)
    seller_total = seller_effects.sum()
    sqrt_discriminant = math.sqrt(count_diff**2 + 4 * seller_total * effects.sum())
    return effects * 2 * seller_total / (count_diff + sqrt_discriminant)


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Iterate from zero with Anderson acceleration, falling back to a plain step on divergence."""
    current = np.zeros(len(weights))
    history, residuals = [], []
    for _ in range(MAX_ITERATIONS):
        updated = update_fn(current)
        if np.abs(updated - current).max() < TOLERANCE:
            return updated
        residual = weights * (updated - current)
        if len(history) > 1 and np.linalg.norm(residual) > 2 * np.linalg.norm(
            residuals[-1]
        ):
            current, history, residuals = history[-1], [], []
            continue
        history = [*history[-ANDERSON_HISTORY_SIZE:], updated]
        residuals = [*residuals[-ANDERSON_HISTORY_SIZE:], residual]
        mixing_coeffs = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residual, rcond=None
        )[0]
        current = updated - np.clip(np.diff(history, axis=0).T @ mixing_coeffs, -1, 1)
    raise RuntimeError(
        f"The failure effects did not converge in {MAX_ITERATIONS} passes"
    )
