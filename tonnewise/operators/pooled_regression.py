"""Least-absolute-deviations regression for any number of points with few distinct x values.

Each pass bins the points by x and by the logarithm of their residual from the current line. The bins give that
line's exact loss, because no bin mixes positive and negative residuals. Replacing each bin with one weighted point
at its mean can only lower the loss of any line, so the best fit to the bins gives both a lower bound and the next
line to try. Iteration stops when the loss and the lower bound converge. Based on Park and Klabjan,
"An aggregate and iterative disaggregate algorithm with proven optimality" (2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, signum

from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.tasks import register_pickle_by_value
from tonnewise.sources.folders import checkpointed

register_pickle_by_value(__name__)

# Residuals within a bin differ by about 1 percent, so the range of doubles bounds the number of bins.
BINS_PER_LOG_UNIT = 100
NEGLIGIBLE_LOSS = 1e-10
LINE_SCHEMA = "points bigint, intercept double, slope double, loss double, bound double, next array<double>"


def fit_pooled_median_lines(
    points: DataFrame, key: str, tolerance: float = 5e-5, max_passes: int = 1000
) -> DataFrame:
    """Fit a line per ``key`` with at least two distinct ``x``, returning ``points, intercept, slope`` and ``loss``.

    ``loss`` is the line's mean absolute residual in ``y``, within a relative ``tolerance`` of the optimum.
    Fits usually converge in a few passes; ``RuntimeError`` is raised if any has not after ``max_passes``.
    """
    points = checkpointed(points.select(key, "x", "y"))
    unconverged_sql = f"loss > bound * {1 + tolerance}D + {NEGLIGIBLE_LOSS}D"
    lines_df = broadcast_if_small(
        _refine_lines(
            points.selectExpr("*", "0D AS intercept", "0D AS slope", "0D AS bound"), key
        )
    )
    for _ in range(max_passes):
        candidates_df = lines_df.where(unconverged_sql).selectExpr(
            key, "next[0] AS intercept", "next[1] AS slope", "bound"
        )
        if candidates_df.isEmpty():
            return lines_df.drop("bound", "next")
        refined_df = _refine_lines(
            join_skewed_lookup(points, candidates_df, [key], "inner"), key
        )
        lines_df = broadcast_if_small(
            refined_df.unionByName(lines_df.where(f"NOT ({unconverged_sql})"))
        )
    raise RuntimeError(f"the pooled fit did not converge in {max_passes} passes")


def _refine_lines(points_with_line: DataFrame, key: str) -> DataFrame:
    def fit_bins(bins: pa.Table) -> pa.Table:
        x, residuals, weights = (
            bins[name].to_numpy().astype(float) for name in ("x", "residual", "weight")
        )
        line = bins.slice(0, 1).to_pylist()[0]
        intercept_delta, slope_delta, lower_bound = fit_weighted_median_line(
            x, residuals, weights
        )
        result = {
            key: bins[key].slice(0, 1),
            "points": [int(weights.sum())],
            "intercept": [line["intercept"]],
            "slope": [line["slope"]],
            "loss": [np.average(np.abs(residuals), weights=weights)],
            "bound": [max(lower_bound, line["bound"])],
            "next": [
                [line["intercept"] + intercept_delta, line["slope"] + slope_delta]
            ],
        }
        return pa.table(result).slice(0, int(x.min() < x.max()))

    residuals_df = points_with_line.selectExpr(
        "*", "y - (intercept + slope * x) AS residual"
    )
    sign = signum("residual")
    magnitude_bin = expr(f"floor({BINS_PER_LOG_UNIT} * ln(abs(residual)))")
    bins_df = residuals_df.groupBy(
        key,
        "intercept",
        "slope",
        "bound",
        "x",
        sign.alias("sign"),
        magnitude_bin.alias("size"),
    ).agg(expr("count(*) AS weight"), expr("avg(residual) AS residual"))
    return bins_df.groupBy(key).applyInArrow(
        fit_bins, f"{key} {bins_df.schema[key].dataType.simpleString()}, {LINE_SCHEMA}"
    )


def fit_weighted_median_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a small set of weighted points and return the intercept, slope and mean absolute residual.

    For a given slope, the optimal intercept is a weighted median. The resulting loss is convex in the slope,
    so the slope is found by bisection on the sign of the derivative.
    """

    def compute_intercept_and_gradient(slope: float) -> tuple[float, float]:
        order = np.argsort(y - slope * x)
        excess_weight = np.cumsum(weights[order]) - weights.sum() / 2
        weight_above = np.clip(excess_weight, 0, weights[order])
        median_idx = order[np.searchsorted(excess_weight, 0)]
        return (
            y[median_idx] - slope * x[median_idx],
            (x[order] * (weights[order] - 2 * weight_above)).sum(),
        )

    x_gaps = np.diff(np.unique(x))
    high = np.ptp(y) / x_gaps.min() if len(x_gaps) else 0.0
    low, slope = -high, 0.0
    while low < slope < high and high - low > NEGLIGIBLE_LOSS**2:
        low, high = (
            (low, slope)
            if compute_intercept_and_gradient(slope)[1] > 0
            else (slope, high)
        )
        slope = (low + high) / 2
    intercept = compute_intercept_and_gradient(slope)[0]
    return (
        float(intercept),
        float(slope),
        float(np.average(np.abs(y - intercept - slope * x), weights=weights)),
    )
