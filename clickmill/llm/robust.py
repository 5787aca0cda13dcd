"""Per-group minimum covariance determinant (MCD) estimation using built-in Spark functions.

The estimate is the mean and covariance of the most concentrated subset of a group's points, which prevents outliers
from being masked by an inflated covariance (Rousseeuw and Van Driessen 1999). It is initialised from coordinate-wise
medians and refined by concentration steps (C-steps) over all points until the determinants converge. As in Boudt
et al. (2020), diagonal regularisation keeps the covariance invertible when a coordinate is mostly constant.

Each step is one join and one pre-aggregated shuffle, so neither skew nor high group cardinality overloads a task.
Matrices are stored as arrays in row-major order.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    transform,
    when,
)

from clickmill.operators.joins import aggregate_after_join
from clickmill.sources.scratch import materialise, materialise_with_metrics

# Points are binned by squared distance into log-scale shells about 2% wide. The cutoff shell gets a fractional weight.
_SHELLS_PER_E_FOLD = 48
_REWEIGHTING_LEVEL = 0.975


def fit_mcd(
    points: DataFrame,
    min_stds: Sequence[float],
    support: float = 0.6,
    max_steps: int = 12,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return the `size`, robust `centre` and `precision` matrix of each `group` in `points` (`group`, `vector`).

    `support` is the fraction of each group used for the raw estimate; the rest may be outliers. `min_stds` holds the
    minimum standard deviation of each coordinate. Iteration stops when every log-determinant changes by less than
    `tolerance`. The result is reweighted using all inliers of the raw estimate.
    """
    n_dims = len(min_stds)
    distance = squared_distance(n_dims)
    moments = _moment_expressions(n_dims)
    sums = [F.sum(expr(term)).alias(name) for name, term in moments.items()]
    shell = floor(log1p(distance) * _SHELLS_PER_E_FOLD).alias("shell")
    shell_window = Window.partitionBy("group").orderBy("shell")
    remaining_support = support * col("size") - (
        F.sum("n").over(shell_window) - col("n")
    )
    weight = greatest(lit(0.0), least(lit(1.0), remaining_support / col("n")))
    weighted_sums = [expr(f"sum(weight * {name})").alias(name) for name in moments]
    group_columns = ["group", "size", "log_det"]

    estimates = materialise(_estimate_from_medians(points, min_stds))
    for _ in range(max_steps):
        shells = aggregate_after_join(
            points.join(estimates, "group").select("*", shell),
            [*group_columns, "shell"],
            *sums,
        )
        support_sums = (
            shells.withColumn("weight", weight)
            .groupBy(*group_columns)
            .agg(*weighted_sums)
        )
        estimates, metrics = materialise_with_metrics(
            _estimate_from_moments(support_sums, min_stds, support),
            change=F.max("change"),
        )
        if (metrics["change"] or 0) < tolerance:
            break
    is_inlier = distance <= chi_square_quantile(_REWEIGHTING_LEVEL, n_dims)
    inlier_sums = aggregate_after_join(
        points.join(estimates, "group").filter(is_inlier), group_columns, *sums
    )
    return materialise(
        _estimate_from_moments(inlier_sums, min_stds, _REWEIGHTING_LEVEL).drop("change")
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from `centre` under `precision`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}] * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return expr(f"abs({' + '.join(terms)})")


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 300.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _moment_expressions(n_dims: int) -> dict[str, str]:
    """Return the SQL expressions whose sums are sufficient statistics for the mean and covariance."""
    first_moments = {f"sum_{i}": f"vector[{i}]" for i in range(n_dims)}
    pairs = combinations_with_replacement(range(n_dims), 2)
    return {
        "n": "1",
        **first_moments,
        **{f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs},
    }


def _estimate_from_medians(points: DataFrame, min_stds: Sequence[float]) -> DataFrame:
    """Initialise estimates from medians, quantising values to keep the aggregation state small for any group size."""
    medians = (
        f"median(round(vector[{i}] / {min_std / 8}D)) * {min_std / 8}D"
        for i, min_std in enumerate(min_stds)
    )
    precision = [
        min_std**-2 * (i == j)
        for i, min_std in enumerate(min_stds)
        for j in range(len(min_stds))
    ]
    centres = points.groupBy("group").agg(
        count("*").alias("size"), _array(medians).alias("centre")
    )
    return centres.withColumns({"precision": lit(precision), "log_det": lit(math.inf)})


def _estimate_from_moments(
    sums: DataFrame, min_stds: Sequence[float], fraction: float
) -> DataFrame:
    """Compute estimates from the moments of each group's central `fraction`, corrected for Gaussian consistency."""
    n_dims = len(min_stds)
    scale = fraction / chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2)
    covariance = _array(
        f"{scale}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {min_stds[i] ** 2 * (i == j)}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    centre = _array(f"sum_{i} / n" for i in range(n_dims))
    estimates = sums.select(
        "group",
        "size",
        "log_det",
        centre.alias("centre"),
        _invert_matrix(covariance, n_dims).alias("new"),
    )
    return estimates.selectExpr(
        "group",
        "size",
        "centre",
        "new.matrix AS precision",
        "new.log_det",
        "abs(new.log_det - log_det) AS change",
    )


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Compute the inverse `matrix` and the `log_det` of a positive definite matrix by Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        elements = state["matrix"]
        pivot = elements[k * n_dims + k]

        def update_element(element: Column, index: Column) -> Column:
            row = floor(index / n_dims)
            column = index % n_dims
            pivot_row_value = when(column == k, 1.0).otherwise(element) / pivot
            other_row_value = when(column == k, -element / pivot).otherwise(
                element
                - elements[row * n_dims + k] * elements[k * n_dims + column] / pivot
            )
            return when(row == k, pivot_row_value).otherwise(other_row_value)

        return struct(
            transform(elements, update_element).alias("matrix"),
            (state.log_det + log(pivot)).alias("log_det"),
        )

    initial_state = struct(matrix.alias("matrix"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(n_dims - 1)), initial_state, eliminate)


def _array(expressions) -> Column:
    return expr(f"array({', '.join(expressions)})")
