"""Regression-based nowcast of next year's emissions for every municipal sector series.

Each of the last three values is extrapolated to next year along the series' long-term slope. The median of these
extrapolations is the initial estimate, which makes it robust to a single outlier. One regression pooled over all
series then predicts a correction from the extrapolations' deviations, the slope and the sector. It is trained on the
same task shifted back one year, so the evaluation year does not leak into training.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, struct

from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.learning import (
    clip_sql,
    build_feature_vector,
    with_linear_prediction,
)
from tonnewise.operators.ordered import compute_exact_medians
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    IS_SECTOR,
    PLACE_KEYS,
    InventoryYears,
    current_rows,
    read_inventory,
)
from tonnewise.plans.models.scores import report_scores
from tonnewise.settings import HORIZON, MUNICIPAL, Horizon
from tonnewise.sources.folders import checkpointed

LAGS = (1, 2, 3)
FEATURE_COLUMNS = (*[f"disagreement_{lag}" for lag in LAGS], "relative_slope")
# Clipping bounds, as fractions of a series' magnitude, that limit the influence of outliers on the regression.
MAX_DISAGREEMENT = 0.15
MAX_CORRECTION = 0.3
MAX_SLOPE = 0.5


def _median_sql(exprs: Sequence[str]) -> str:
    return f"sort_array(array({', '.join(exprs)}))[{len(exprs) // 2}]"


def _with_features(
    series: DataFrame, years: InventoryYears, year: int, base_year: int
) -> DataFrame:
    """Add the initial estimate ``start`` for ``year``, ``size`` and ``FEATURE_COLUMNS``, using only earlier years."""
    lag_columns = {lag: years.tonnes(year - lag) for lag in LAGS}
    slopes = [
        f"({tonnes} - {years.tonnes(base_year)}) / {year - lag - base_year}"
        for lag, tonnes in lag_columns.items()
    ]
    estimates = [f"({tonnes} + {lag} * slope)" for lag, tonnes in lag_columns.items()]
    feature_exprs = [
        *[
            clip_sql(f"try_divide({estimate} - start, size)", MAX_DISAGREEMENT)
            for estimate in estimates
        ],
        clip_sql("try_divide(slope, size)", MAX_SLOPE),
    ]
    magnitudes = [f"abs({tonnes})" for tonnes in lag_columns.values()]
    return (
        series.selectExpr(
            "*", f"{_median_sql(slopes)} AS slope", f"{_median_sql(magnitudes)} AS size"
        )
        .selectExpr("*", f"{_median_sql(estimates)} AS start")
        .selectExpr(
            "*",
            *[
                f"coalesce({expr}, 0D) AS {name}"
                for name, expr in zip(FEATURE_COLUMNS, feature_exprs)
            ],
        )
    )


def _with_correction(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Regress the residual ``miss`` on ``FEATURE_COLUMNS`` in ``train_df`` and add the prediction as ``correction``.

    Centering features and label on their sector means gives per-sector intercepts without one-hot encoding.
    """
    means = struct(
        *[avg(name).alias(name) for name in (*FEATURE_COLUMNS, "miss")]
    ).alias("usual")
    sector_means = broadcast_if_small(train_df.groupBy("sector").agg(means))

    def center_features(series: DataFrame) -> DataFrame:
        features = build_feature_vector(
            [f"{name} - usual.{name}" for name in FEATURE_COLUMNS]
        )
        return join_skewed_lookup(series, sector_means, ["sector"]).withColumn(
            "features", features
        )

    labeled_df = center_features(train_df).selectExpr(
        "features", "miss - usual.miss AS label"
    )
    return with_linear_prediction(center_features(df), labeled_df, "excess").selectExpr(
        "*", "usual.miss + excess AS correction"
    )


def _scores(nowcasts: DataFrame, years: InventoryYears) -> DataFrame:
    """Compute the total absolute error of the model and of a baseline that applies each sector's median growth rate."""
    lag1_col = years.tonnes(years.last - 1)
    lag2_col = years.tonnes(years.last - 2)
    growth = nowcasts.selectExpr(
        "sector", f"try_divide({lag1_col}, {lag2_col}) AS growth"
    )
    rates = broadcast_if_small(
        compute_exact_medians(growth, ["sector"], "growth", "rate")
    )
    return join_skewed_lookup(nowcasts, rates, ["sector"]).selectExpr(
        "count(actual) AS judged_series",
        "sum(abs(predicted - actual)) AS absolute_error",
        f"sum(abs(greatest({lag1_col} * coalesce(rate, 1D), 0D) - actual)) AS baseline_absolute_error",
    )


def next_year_emission_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: Horizon = HORIZON,
) -> DataFrame:
    """Predict the last observed year from the preceding years and write the error metrics to ``output``."""
    sectors = read_inventory(spark, data_dir).where(
        f"{IS_SECTOR} AND {LEVEL_FILTERS[MUNICIPAL]}"
    )
    years = InventoryYears.of(sectors, horizon)
    base_year = horizon.base_year
    history_columns = list(years.between(base_year, years.last - 1).values())
    complete_series = current_rows(sectors, ("sector", *PLACE_KEYS)).dropna(
        subset=history_columns
    )
    series = checkpointed(
        complete_series.selectExpr(
            *PLACE_KEYS, "sector", *history_columns, f"{years.tonnes()} AS actual"
        )
    )

    residual_sql = clip_sql(
        f"try_divide({years.tonnes(years.last - 1)} - start, size)", MAX_CORRECTION
    )
    train_df = _with_features(series, years, years.last - 1, base_year).selectExpr(
        "*", f"{residual_sql} AS miss"
    )
    corrected = _with_correction(
        _with_features(series, years, years.last, base_year),
        train_df.dropna(subset="miss"),
    )
    nowcasts = corrected.selectExpr(
        "*", "greatest(start + size * coalesce(correction, 0D), 0D) AS predicted"
    )
    report_scores(_scores(nowcasts, years), "next_year_emission_model", output)
    return nowcasts.selectExpr(*PLACE_KEYS, "sector", "actual", "predicted")
