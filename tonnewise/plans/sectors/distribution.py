"""Per-sector statistics across all municipalities. Groups are few and very large, so each is split across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from tonnewise.operators.ordered import SlicedGroups
from tonnewise.operators.pooled_regression import fit_pooled_median_lines
from tonnewise.operators.series import unpivot_years
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    IS_SUBTOTAL,
    InventoryYears,
    current_rows,
    read_inventory,
    unpivot_tonnes,
)
from tonnewise.settings import HORIZON, MUNICIPAL, Horizon

# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# 50% threshold, with a tolerance for floating-point error in the cumulative sum.
HALF = 0.5 - 1e-14


def _read_municipal_series(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return current_rows(
        read_inventory(spark, data_dir).where(
            f"{LEVEL_FILTERS[MUNICIPAL]} AND {condition}"
        )
    )


def emission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Gini coefficient, top-decile share and fewest emitters to reach 50%, per sector and year."""
    series_df = _read_municipal_series(spark, data_dir, IS_SUBTOTAL)
    # The hash only spreads tied values across slices; tie order does not affect the result.
    emitters_df = unpivot_tonnes(
        series_df, "sector", "xxhash64(region, municipality) AS place"
    ).where("tonnes > 0")
    sorted_groups = SlicedGroups.of(
        emitters_df, ["year", "sector"], ["tonnes", "place"]
    )
    ranked_df = sorted_groups.with_running_sums(
        places="1", emitted="tonnes"
    ).rows.selectExpr(
        "*",
        "all_places - places AS larger",
        "all_emitted - emitted AS emitted_by_larger",
    )
    return ranked_df.groupBy("sector", "year").agg(
        expr("count(*) AS emitters"),
        expr("sum(tonnes) AS total_tonnes"),
        expr("sum((places - 1 - larger) * tonnes) / (count(*) * sum(tonnes)) AS gini"),
        expr(
            "100 * sum(tonnes) FILTER (WHERE 10 * larger < all_places) / sum(tonnes) AS top_tenth_percent"
        ),
        expr(
            f"count_if(emitted_by_larger < {HALF}D * all_emitted) AS emitters_for_half"
        ),
    )


def sector_emission_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Approximate the percentiles of municipal emissions per sector, subsector and year, using mergeable sketches."""
    series_df = _read_municipal_series(spark, data_dir)
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    # Keeping the years in wide format leaves few enough groups for Spark to use hash aggregation throughout.
    year_aggs = ", ".join(
        f"""struct({year} AS year, count({tonnes_col}) AS value_count,
                   percentile_approx({tonnes_col}, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles)"""
        for year, tonnes_col in InventoryYears.of(series_df).columns.items()
    )
    aggregated_df = series_df.groupBy("sector", "subsector").agg(
        expr(f"array({year_aggs}) AS years")
    )
    quantiles_df = aggregated_df.selectExpr("*", "inline(years)").selectExpr(
        "*", "posexplode(quantiles) AS (position, tonnes)"
    )
    percentile = get(lit(list(percentiles)), "position").alias("percentile")
    return quantiles_df.select(
        "sector", "subsector", "year", percentile, "value_count", "tonnes"
    )


def pooled_median_trend(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Fit a pooled median regression per sector over all municipal series, each indexed to 100 in the base year."""
    series_df = _read_municipal_series(spark, data_dir, IS_SUBTOTAL)
    years = InventoryYears.of(series_df, horizon)
    base_col = years.tonnes(horizon.base_year)
    last_year = years.last
    later_year_cols = years.between(horizon.base_year + 1, last_year)
    index_exprs = [
        f"100 * {tonnes_col} / {base_col} AS index_{year}"
        for year, tonnes_col in later_year_cols.items()
    ]
    indexed_df = series_df.where(f"{base_col} > 0").selectExpr("sector", *index_exprs)
    points_df = unpivot_years(indexed_df, "index_", "y").where("y IS NOT NULL")
    fits_df = fit_pooled_median_lines(
        points_df.selectExpr("sector", f"year - {last_year} AS x", "y"), "sector"
    )
    return fits_df.selectExpr(
        "sector",
        "points",
        f"intercept AS index_{last_year}",
        "slope",
        "loss AS mean_abs_residual",
    )
