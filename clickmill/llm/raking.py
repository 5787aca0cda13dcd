"""Iterative proportional fitting (raking) of sampling probabilities (Deming and Stephan 1940).

A cell is a combination of dimension values, such as a source, a language and a topic. Its weight is the product of
one factor per dimension, and its sampling probability is that weight capped at 1. Each dimension's factors are
rescaled in turn so that expected token counts match its target marginals, until all dimensions converge.
"""

import warnings
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from clickmill.operators.joins import join_aggregate
from clickmill.sources.scratch import materialise, materialise_with_metrics

# Either a relative weight per value, or an exponent applied to each value's token count to derive its weight.
Target = Mapping[Any, float] | float

# Without a cap, conflicting targets would drive some weights (already far above probability 1) to infinity.
_MAX_WEIGHT = 1e9


def rake_probabilities(
    cells: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
    local_cells: int = 200_000,
) -> DataFrame:
    """Compute a sampling `probability` per non-empty cell that retains `keep_share` of `tokens` in the target mix.

    `targets` is keyed by dimension. A value with fewer tokens than its allocation is kept in full, and the shortfall
    is redistributed to the other values. Iteration stops when every dimension's absolute error, as a fraction of
    the token budget, is within `tolerance`. If targets conflict, the last dimension takes precedence and a warning
    is issued.

    Up to `local_cells` cells are raked on the driver; larger inputs run the same algorithm as Spark jobs.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    cells = cells.filter(col("tokens") > 0).select(
        struct(*targets).alias("cell"), "tokens"
    )
    cells, metrics = materialise_with_metrics(
        cells, count=count("*"), tokens=F.sum("tokens")
    )
    if not metrics["count"]:
        return cells.select("cell.*", lit(0.0).alias("probability"))
    budget = keep_share * metrics["tokens"]
    table = cells.withColumn("weight", lit(float(keep_share)))
    for axis, (dimension, target) in enumerate(targets.items()):
        # Encode as JSON to make the join key null-safe.
        join_key = to_json(array(col("cell")[dimension])).alias(f"value_{axis}")
        marginals = cells.groupBy(join_key, col("cell")[dimension].alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        marginals = materialise(marginals.withColumn("weight", _weight(target)))
        target_marginals = marginals.select(
            f"value_{axis}", _allocate_budget(marginals, budget).alias(f"goal_{axis}")
        )
        table = table.select("*", join_key).join(target_marginals, f"value_{axis}")
    sweep = _sweep_in_memory if metrics["count"] <= local_cells else _sweep_distributed
    raked, max_error = sweep(table, len(targets), tolerance * budget, max_sweeps)
    if max_error > tolerance * budget:
        warnings.warn(
            f"the targets are not all met: {max_error / budget:.2%} of the budget is misplaced",
            stacklevel=2,
        )
    return raked.select(
        "cell.*", F.round(least("weight", lit(1.0)), 12).alias("probability")
    )


def _weight(target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("tokens", float(target))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("target weights must not be negative")
    cases = when(lit(False), 0.0)
    for value, weight in target.items():
        cases = cases.when(col("value").eqNullSafe(value), float(weight))
    return cases.otherwise(0.0)


def _allocate_budget(marginals: DataFrame, budget: float) -> Column:
    """Allocate the budget in proportion to each value's weight, capped at its token count (water-filling)."""
    weight = col("weight")
    tokens = col("tokens")
    scale = 0.0
    while True:
        is_capped = weight * scale >= tokens
        capped_tokens, uncapped_weight = marginals.agg(
            F.sum(when(is_capped, tokens)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (
            next_scale := (budget - (capped_tokens or 0)) / uncapped_weight
        ) <= scale * (1 + 1e-12):
            return least(weight * scale, tokens)
        scale = next_scale


def _sweep_in_memory(
    table: DataFrame, axes: int, allowed: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    cells = table.toArrow()
    tokens = cells["tokens"].to_numpy()
    weight = cells["weight"].to_numpy()
    codes = [
        cells[f"value_{axis}"].combine_chunks().dictionary_encode().indices.to_numpy()
        for axis in range(axes)
    ]
    for _ in range(max_sweeps):
        max_error = 0.0
        for axis, code in enumerate(codes):
            target = cells[f"goal_{axis}"].to_numpy()
            expected = np.bincount(code, tokens * weight.clip(max=1))[code]
            max_error = max(
                max_error, (abs(target - expected) / np.bincount(code)[code]).sum()
            )
            weight = (
                weight
                * np.divide(target, expected, np.zeros(len(target)), where=expected > 0)
            ).clip(max=_MAX_WEIGHT)
        if max_error <= allowed:
            break
    return (
        table.sparkSession.createDataFrame(
            pa.table({"cell": cells["cell"], "weight": weight})
        ),
        max_error,
    )


def _sweep_distributed(
    table: DataFrame, axes: int, allowed: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    expected = F.sum(col("tokens") * least("weight", lit(1.0))).alias("expected")
    for _ in range(max_sweeps):
        max_error = 0.0
        for axis in range(axes):
            join_key = f"value_{axis}"
            target = col(f"goal_{axis}")
            factor = coalesce(try_divide(target, "expected"), lit(0.0))
            scaled = join_aggregate(
                table,
                table.groupBy(join_key).agg(expected, count("*").alias("cells")),
                join_key,
            )
            scaled = scaled.withColumn(
                "weight", least(col("weight") * factor, lit(_MAX_WEIGHT))
            )
            scaled, metrics = materialise_with_metrics(
                scaled, gap=F.sum(F.abs(target - col("expected")) / col("cells"))
            )
            table = scaled.drop("expected", "cells")
            max_error = max(max_error, metrics["gap"])
        if max_error <= allowed:
            break
    return table, max_error
