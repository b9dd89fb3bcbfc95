"""Trends of individual inventory series, including sectors and subsectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tonnewise.functions.projection import TrendLine
from tonnewise.operators.trends import (
    least_squares_slope,
    project_trend,
    with_anchor,
    with_median_slope,
)
from tonnewise.plans.inventory.cube import (
    HAS_LEVEL,
    IS_SECTOR,
    IS_SUBTOTAL,
    LEVEL_SQL,
    PLACE_KEYS,
    SERIES_KEYS,
    InventoryYears,
    current_rows,
    read_inventory,
)
from tonnewise.plans.outlook.territories import (
    VERDICT_COLUMNS,
    with_growth_rate,
    with_outlook,
)
from tonnewise.settings import HORIZON, Horizon


def _get_complete_series(
    inventory: DataFrame, horizon: Horizon
) -> tuple[DataFrame, InventoryYears]:
    years = InventoryYears.of(inventory, horizon)
    return current_rows(inventory).dropna(subset=list(years.fitted.values())), years


def _median_sql(sorted_values: str, count: int) -> str:
    return f"({sorted_values}[{(count - 1) // 2}] + {sorted_values}[{count // 2}]) / 2"


def trend_fit(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Fit a robust slope to each series' available recent years and return it with the range of tied slopes."""
    series = current_rows(read_inventory(spark, data_dir))
    years = InventoryYears.of(series, horizon).fitted
    fitted = with_median_slope(series, years, allow_gaps=True)
    return with_anchor(fitted, years).selectExpr(
        *SERIES_KEYS,
        " + ".join(f"nvl2({tonnes}, 1, 0)" for tonnes in years.values()) + " AS points",
        "slope_lo",
        "slope_hi",
        "slope",
        "anchor_year",
        "anchor_value AS anchor_tonnes",
    )


def series_cagr(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Compute the compound annual growth rate of every series from the base year to the last year."""
    series = current_rows(read_inventory(spark, data_dir))
    years = InventoryYears.of(series, horizon)
    return with_growth_rate(series, horizon).selectExpr(
        *SERIES_KEYS,
        f"{years.tonnes(horizon.base_year)} AS start_tonnes",
        f"{years.tonnes()} AS end_tonnes",
        "cagr_percent",
    )


def emission_projection(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Project every complete total and sector series by year: ``approximated`` to the current year, then ``trend``."""
    series, years = _get_complete_series(
        read_inventory(spark, data_dir).where(IS_SUBTOTAL), horizon
    )
    fitted = with_median_slope(series, years.fitted)
    year_ranges = {
        "approximated": (years.last, horizon.current_year),
        "trend": (horizon.current_year, horizon.end_year),
    }
    return project_trend(fitted, years.line, year_ranges).selectExpr(
        "sector", *PLACE_KEYS, "kind", "year", "tonnes"
    )


def sector_outlook(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return whether each sector of each territory meets its own budget, and its net-zero date."""
    sectors = read_inventory(spark, data_dir).where(f"{IS_SECTOR} AND {HAS_LEVEL}")
    outlooks = with_outlook(current_rows(sectors, ("sector", *PLACE_KEYS)), horizon)
    return outlooks.selectExpr(
        LEVEL_SQL, *PLACE_KEYS, "sector", *VERDICT_COLUMNS, "net_zero_date"
    )


def trend_outliers(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    tolerance_tonnes: float = 1.0,
    tolerance_share: float = 0.25,
) -> DataFrame:
    """Find outliers from each series' robust trend. An outlier in the last year (``is_anchor``) shifts the forecast.

    The residual threshold is ``tolerance_tonnes`` plus ``tolerance_share`` of the series' median absolute value.
    """
    series, inventory_years = _get_complete_series(
        read_inventory(spark, data_dir), horizon
    )
    years = inventory_years.fitted
    last_year = inventory_years.last
    fitted = with_median_slope(series, years)
    intercepts = ", ".join(
        f"{tonnes} - slope * {year - last_year}" for year, tonnes in years.items()
    )
    magnitudes = ", ".join(f"abs({tonnes})" for tonnes in years.values())
    stack_args = ", ".join(f"{year}, {tonnes}" for year, tonnes in years.items())
    return (
        fitted.selectExpr(
            "*",
            f"sort_array(array({intercepts})) AS levels",
            f"sort_array(array({magnitudes})) AS sizes",
        )
        .selectExpr(
            "*",
            f"{_median_sql('levels', len(years))} AS intercept",
            f"{tolerance_tonnes}D + {tolerance_share}D * {_median_sql('sizes', len(years))} AS tolerance",
        )
        .selectExpr("*", f"stack({len(years)}, {stack_args}) AS (year, tonnes)")
        .selectExpr("*", f"intercept + slope * (year - {last_year}) AS fitted")
        .where("abs(tonnes - fitted) > tolerance")
        .selectExpr(
            *SERIES_KEYS,
            "year",
            "tonnes",
            "fitted",
            "tonnes - fitted AS residual",
            f"year = {last_year} AS is_anchor",
        )
    )


def trend_backtest(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Backtest the robust, least-squares and flat trends by predicting the last year from the preceding years."""
    series, years = _get_complete_series(
        read_inventory(spark, data_dir).where(f"{IS_SUBTOTAL} AND {HAS_LEVEL}"), horizon
    )
    train_years = years.between(years.first, years.last - 1)
    actual_col = years.tonnes()
    fitted = with_median_slope(series, train_years).withColumn(
        "least_squares", least_squares_slope(train_years)
    )
    slopes_by_method = fitted.selectExpr(
        "*",
        LEVEL_SQL,
        "stack(3, 'lad', slope, 'ols', least_squares, 'flat', 0D) AS (method, method_slope)",
    )
    prediction = TrendLine(
        max(train_years), train_years[max(train_years)], "method_slope"
    ).at(years.last)
    return (
        slopes_by_method.withColumn("error", prediction - col(actual_col))
        .groupBy("level", "sector", "method")
        .agg(
            expr("count(*) AS series_count"),
            expr("avg(error) AS mean_error"),
            expr("avg(abs(error)) AS mean_abs_error"),
            expr(
                f"try_divide(100 * sum(abs(error)), sum(abs({actual_col}))) AS weighted_error_percent"
            ),
        )
    )
