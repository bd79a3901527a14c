"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame functions.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest
covariance determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999): fit,
select the nearest points, refit. Each step takes one aggregation, because moments are summed in narrow
distance bins and the nearest bins are then combined. A group's points are never collected in a single task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.llm.dataflow import lookup
from scenelake.scaling import stage_as_parquet

# Bins per factor of e in squared distance. The bin at the cutoff gets a fractional weight.
BINS_PER_LOG = 32
REWEIGHTING_QUANTILE = 0.975
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class ConcentrationConfig:
    """Support fraction, log-determinant convergence tolerance and iteration limit for concentration steps."""

    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 20


def estimate_robust_covariance(
    points: DataFrame,
    min_stddevs: Sequence[float],
    config: ConcentrationConfig = ConcentrationConfig(),
) -> DataFrame:
    """Estimate the reweighted ``center`` and ``precision`` of the vectors ``x`` for each ``scope`` in ``points``.

    The precision is the inverse covariance matrix in row-major order. ``min_stddevs`` sets a minimum
    standard deviation per feature, so constant features cannot make the covariance singular. The search
    is initialized from both the sample moments and the quartiles, and the better final fit is used. Features
    should be coarsely quantized, since exact quartiles need memory for each distinct value.
    """
    size = len(min_stddevs)
    initial_fits = stage_as_parquet(_starts(points, min_stddevs))
    n_fits = initial_fits.count()

    def compute_distances(fits: DataFrame) -> DataFrame:
        joined = lookup(points, fits, "scope", "x", n_fits)
        return joined.withColumn("distance", squared_mahalanobis_distance(size))

    active_fits, finished_fits = initial_fits, []
    for step in range(1, config.max_steps + 1):
        fits = stage_as_parquet(
            _run_concentration_step(
                compute_distances(active_fits), min_stddevs, config.support
            )
        )
        is_improving = (
            F.col("earlier") - F.col("log_determinant") > config.tolerance
        ) & F.lit(step < config.max_steps)
        finished_fits.append(fits.where(~is_improving))
        active_fits = fits.where(is_improving).drop("earlier")
        if active_fits.isEmpty():
            break

    best_fits = (
        reduce(DataFrame.union, finished_fits)
        .groupBy("scope")
        .agg(
            F.min(F.struct("log_determinant", "start", "center", "precision")).alias(
                "fit"
            )
        )
        .select("scope", "fit.*")
    )
    inliers = compute_distances(best_fits).where(
        F.col("distance") <= chi_square_quantile(REWEIGHTING_QUANTILE, size)
    )
    moments = inliers.groupBy("scope").agg(_moment_sums(size).alias("moments"))
    return _fit_from_moments(
        moments, min_stddevs, _consistency_factor(REWEIGHTING_QUANTILE, size)
    ).select("scope", "center", "precision")


def squared_mahalanobis_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` given ``center`` and ``precision``."""
    deviations = [f"(x[{i}] - center[{i}])" for i in range(size)]
    rows = (
        " + ".join(f"precision[{i * size + j}] * {deviations[j]}" for j in range(size))
        for i in range(size)
    )
    return F.expr(
        " + ".join(f"{deviation} * ({row})" for deviation, row in zip(deviations, rows))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(500)
    )


def _consistency_factor(fraction: float, size: int) -> float:
    """Return the factor that corrects the underestimated covariance of a Gaussian's central ``fraction``."""
    return fraction / _chi_square_cdf(chi_square_quantile(fraction, size), size + 2)


def _starts(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    size = len(min_stddevs)
    quartiles = F.array(
        *(F.percentile(F.col("x")[i], [0.25, 0.5, 0.75]) for i in range(size))
    )
    summary = stage_as_parquet(
        points.groupBy("scope").agg(
            _moment_sums(size).alias("moments"), quartiles.alias("q")
        )
    )

    def inverse_variance_expr(i: int, j: int) -> str:
        return (
            f"1 / (pow((q[{i}][2] - q[{i}][0]) / {_NORMAL_IQR}, 2) + {min_stddevs[i] ** 2})"
            if i == j
            else "0D"
        )

    moment_fits = _fit_from_moments(summary, min_stddevs, 1.0).selectExpr(
        "scope", "0 AS start", "center", "precision"
    )
    medians = F.expr("transform(q, three -> three[1])")
    quartile_fits = summary.select(
        "scope", F.lit(1), medians, _build_matrix(size, inverse_variance_expr)
    )
    return moment_fits.union(quartile_fits).withColumn(
        "log_determinant", F.lit(math.inf)
    )


def _run_concentration_step(
    distances: DataFrame, min_stddevs: Sequence[float], support: float
) -> DataFrame:
    """Refit on each fit's nearest ``support`` fraction of points; ``earlier`` holds the previous log determinant."""
    size = len(min_stddevs)
    bins = distances.groupBy(
        "scope",
        "start",
        F.col("log_determinant").alias("earlier"),
        F.floor(F.log1p("distance") * BINS_PER_LOG).alias("bin"),
    ).agg(_moment_sums(size).alias("moments"))
    fit_window = Window.partitionBy("scope", "start")
    bin_size = F.col("moments")[0]
    remaining_support = F.sum(bin_size).over(fit_window) * support - (
        F.sum(bin_size).over(fit_window.orderBy("bin")) - bin_size
    )
    weighted_sums = [
        F.sum(F.col("moments")[i] * F.col("part"))
        for i in range(len(_moment_terms(size)))
    ]
    moments = (
        bins.withColumn("part", F.least(remaining_support / bin_size, F.lit(1.0)))
        .where("part > 0")
        .groupBy("scope", "start", "earlier")
        .agg(F.array(*weighted_sums).alias("moments"))
    )
    return _fit_from_moments(moments, min_stddevs, _consistency_factor(support, size))


def _moment_terms(size: int) -> list[str]:
    products = [f"x[{i}] * x[{j}]" for i in range(size) for j in range(i + 1)]
    return ["1D", *(f"x[{i}]" for i in range(size)), *products]


def _moment_sums(size: int) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in _moment_terms(size))})")


def _build_matrix(size: int, cell_expr: Callable[[int, int], str]) -> Column:
    return F.expr(
        f"array({', '.join(cell_expr(i, j) for i in range(size) for j in range(size))})"
    )


def _fit_from_moments(
    df: DataFrame, min_stddevs: Sequence[float], scale: float
) -> DataFrame:
    """Replace ``moments`` with ``center``, ``precision`` and ``log_determinant`` using Gauss-Jordan elimination."""
    size = len(min_stddevs)
    terms = _moment_terms(len(min_stddevs))

    def covariance_expr(i: int, j: int) -> str:
        product_idx = terms.index(f"x[{max(i, j)}] * x[{min(i, j)}]")
        min_variance = min_stddevs[i] ** 2 if i == j else 0
        return f"(moments[{product_idx}] / moments[0] - center[{i}] * center[{j}]) * {scale}D + {min_variance}D"

    row = f"int(at DIV {size})"
    column = f"at % {size}"
    pivot = f"m.cells[k * {size + 1}]"
    pivot_row_cell = f"m.cells[k * {size} + {column}]"
    pivot_col_cell = f"m.cells[{row} * {size} + k]"
    inverse_expr = f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', covariance, 'log_determinant', 0D),
            (m, k) -> named_struct(
                'cells', transform(m.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - {pivot_col_cell} * {pivot_row_cell} / {pivot}
                END),
                'log_determinant', m.log_determinant + ln({pivot})))"""
    return (
        df.withColumn(
            "center",
            F.expr(
                f"transform(slice(moments, 2, {size}), total -> total / moments[0])"
            ),
        )
        .withColumn("covariance", _build_matrix(size, covariance_expr))
        .selectExpr(
            "*", f"inline(array({inverse_expr})) AS (precision, log_determinant)"
        )
        .drop("moments", "covariance")
    )
