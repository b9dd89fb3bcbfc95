"""Yearly carbon budgets and the emission reductions required to meet them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr, lit, try_divide

from tonnewise.functions.projection import (
    budget_allowance,
    budget_total,
    floor_at_zero,
    solve_geometric_factor,
    within_budget,
    years_between,
)
from tonnewise.operators.frames import build_parameter_grid
from tonnewise.operators.trends import with_median_slope
from tonnewise.plans.inventory.cube import InventoryYears, read_inventory
from tonnewise.plans.outlook.territories import (
    municipal_outlook,
    get_latest_municipal_totals,
    compute_territory_outlooks,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import HORIZON, NAMING, Horizon, Naming


def budget_path(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Return each territory's yearly allowance and forecast, both with running totals."""
    fitted = compute_territory_outlooks(spark, data_dir, horizon, naming).where(
        "baseline IS NOT NULL"
    )
    line = InventoryYears.of(fitted, horizon).line
    rate = horizon.reduction_rate
    start_year = horizon.current_year
    return fitted.withColumn(
        "year", explode(years_between(start_year, horizon.end_year))
    ).select(
        "level",
        "name",
        "year",
        budget_allowance("baseline", rate, start_year, "year").alias("budget_tonnes"),
        line.at("year").alias("trend_tonnes"),
        budget_total("baseline", rate, start_year, "year").alias("budget_cumulative"),
        line.total(start_year, "year").alias("trend_cumulative"),
    )


def budget_exhaustion_year(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
    milestone: int = 2030,
) -> DataFrame:
    """Return the year each territory exhausts its budget, its overshoot and the percentage spent by ``milestone``."""
    fitted = compute_territory_outlooks(spark, data_dir, horizon, naming).where(
        "baseline IS NOT NULL"
    )
    line = InventoryYears.of(fitted, horizon).line
    start_year = horizon.current_year
    return fitted.select(
        "level",
        "name",
        "budget_total",
        "trend_total",
        line.first_year_above("budget_total", start_year, horizon.end_year).alias(
            "exhausted_year"
        ),
        floor_at_zero("trend_total - budget_total").alias("overshoot_tonnes"),
        try_divide(100 * line.total(start_year, milestone), "budget_total").alias(
            f"spent_by_{milestone}_percent"
        ),
    )


def implied_reduction_rate(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Solve for the constant yearly reduction matching each territory's trend total, to compare with the required rate."""
    outlooks = compute_territory_outlooks(spark, data_dir, horizon, naming)
    multiples = outlooks.selectExpr(
        "level",
        "name",
        "baseline",
        "trend_total",
        "try_divide(trend_total, baseline) AS multiple",
    )
    factor = solve_geometric_factor(
        "multiple", horizon.end_year - horizon.current_year + 1
    )
    solved = multiples.withColumn("yearly_factor", factor).drop("multiple")
    return solved.selectExpr("*", "100 * (1 - yearly_factor) AS implied_rate_percent")


def budget_scenarios(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
    cutoff_years: Sequence[int] = (2015, 2020),
    end_years: Sequence[int] = (2045, 2050),
    rates_bp: Sequence[int] = (500, 700, 1000, 1172, 1500),
) -> DataFrame:
    """Count municipalities within budget for each combination of first fitted year, end year and rate (basis points).

    All scenarios use the municipalities that have an outlook under ``horizon`` and are computed in a single scan.
    """
    totals = get_latest_municipal_totals(
        read_inventory(spark, data_dir), Registry.read(spark, data_dir, naming)
    )
    years = InventoryYears.of(totals, horizon)
    fitted = totals.dropna(subset=list(years.fitted.values()))
    for cutoff in cutoff_years:
        fitted = with_median_slope(fitted, years.between(cutoff, years.last))
        fitted = fitted.drop("slope_lo", "slope_hi").withColumnRenamed(
            "slope", f"slope_from_{cutoff}"
        )
    stack_args = ", ".join(f"{cutoff}, slope_from_{cutoff}" for cutoff in cutoff_years)

    line = years.line
    start_year = horizon.current_year
    scenario_rows = (
        fitted.selectExpr(
            "*", f"stack({len(cutoff_years)}, {stack_args}) AS (cutoff_year, slope)"
        )
        .withColumn("end_year", explode(lit(list(end_years))))
        .withColumns(
            {
                "baseline": line.at(start_year),
                "trend_total": line.total(start_year, "end_year"),
            }
        )
        .withColumn("rate_bp", explode(lit(list(rates_bp))))
        .withColumn(
            "budget_total",
            budget_total("baseline", "rate_bp / 10000D", start_year, "end_year"),
        )
    )
    scenarios = build_parameter_grid(
        spark, cutoff_year=cutoff_years, end_year=end_years, rate_bp=rates_bp
    )
    aggregates = scenario_rows.groupBy(*scenarios.columns).agg(
        count("*").alias("municipalities"),
        count_if(within_budget("trend_total", "budget_total")).alias("within_budget"),
        F.sum("trend_total").alias("trend_sum"),
        F.sum("budget_total").alias("budget_sum"),
        F.sum(floor_at_zero("trend_total - budget_total")).alias("overshoot_sum"),
    )
    return scenarios.join(aggregates, scenarios.columns, "left").fillna(0)


def net_zero_timeline(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Count municipalities by the decade they reach net zero, with separate ``never`` and ``unknown`` buckets."""
    bucket_sql = """CASE WHEN slope IS NULL THEN 'unknown'
                     WHEN net_zero_date IS NULL THEN 'never'
                     ELSE lpad(string(year(net_zero_date) DIV 10 * 10), 4, '0') END AS bucket"""
    buckets = (
        municipal_outlook(spark, data_dir, horizon, naming)
        .selectExpr(bucket_sql, "slope", "baseline")
        .groupBy("bucket")
        .agg(
            expr("count(*) AS municipalities"),
            expr("count(slope) AS fitted"),
            expr("sum(baseline) AS tonnes"),
        )
    )
    # An unpartitioned window is safe because there are at most 1,000 decades. Digits sort before letters.
    running_totals = buckets.selectExpr(
        "*",
        "IF(bucket IN ('never', 'unknown'), NULL, sum(municipalities) OVER (ORDER BY bucket)) AS reached",
        "sum(fitted) OVER () AS all_fitted",
    )
    return running_totals.selectExpr(
        "bucket",
        "municipalities",
        "tonnes AS baseline_tonnes",
        "reached",
        "try_divide(100D * reached, all_fitted) AS reached_percent",
    )
