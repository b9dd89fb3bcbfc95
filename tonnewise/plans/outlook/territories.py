"""Project each territory's emissions trend to determine carbon budget compliance and its net-zero date.

The trend line uses the robust slope of the recent years, is anchored at the last observation and is clamped at zero.
The budget starts at the trend's value for the current year and decreases at a fixed annual rate. A
territory meets its budget if its cumulative trend emissions through the end year do not exceed it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tonnewise.functions.projection import growth_rate_percent, within_budget
from tonnewise.operators.trends import (
    with_anchor,
    with_budget_verdict,
    with_median_slope,
)
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    IS_TOTAL,
    LEVEL_SQL,
    TERRITORY_NAME_SQL,
    VERSION_COLUMNS,
    InventoryYears,
    get_tonnes_columns,
    current_rows,
    read_inventory,
    collect_region_members,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import (
    ALL,
    HORIZON,
    MUNICIPAL,
    NAMING,
    REGIONAL,
    Horizon,
    Naming,
)

VERDICT_COLUMNS = ("slope", "baseline", "trend_total", "budget_total", "meets_budget")


def with_growth_rate(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Add ``cagr_percent``, the compound annual growth rate from the base year to the last observation."""
    years = InventoryYears.of(df, horizon)
    base_tonnes = years.columns.get(horizon.base_year, "double(NULL)")
    return df.withColumn(
        "cagr_percent",
        growth_rate_percent(
            base_tonnes, years.tonnes(), years.last - horizon.base_year
        ),
    )


def with_outlook(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Add ``VERDICT_COLUMNS``, ``net_zero_date`` and ``cagr_percent`` to inventory rows without a shuffle.

    A missing value in any fitted year makes the slope null, and therefore also the forecast and verdict.
    """
    years = InventoryYears.of(df, horizon)
    fitted = with_median_slope(df, years.fitted)
    verdicts = with_budget_verdict(
        fitted, years.line, horizon, years.columns.get(horizon.current_year)
    )
    return with_growth_rate(verdicts, horizon)


def select_municipal_totals(inventory: DataFrame) -> DataFrame:
    """Select all municipal totals. The region is omitted because the registry is its source of truth."""
    totals = inventory.where(f"{IS_TOTAL} AND {LEVEL_FILTERS[MUNICIPAL]}")
    return totals.selectExpr(
        "municipality", "edition", *VERSION_COLUMNS, *get_tonnes_columns(totals)
    )


def get_latest_municipal_totals(inventory: DataFrame, registry: Registry) -> DataFrame:
    """Left join each registered municipality to its latest total by name; unmatched ones get nulls."""
    latest_totals = current_rows(select_municipal_totals(inventory), ["municipality"])
    return registry.municipalities.join(latest_totals, "municipality", "left")


def get_latest_regional_totals(inventory: DataFrame) -> DataFrame:
    """Return the latest stored total for each region."""
    totals = current_rows(
        inventory.where(f"{IS_TOTAL} AND {LEVEL_FILTERS[REGIONAL]}"), ["region"]
    )
    return totals.selectExpr("region", *get_tonnes_columns(totals))


def territory_totals(inventory: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the latest totals for all regions and the given ``municipalities`` (keeping their columns) in one scan."""
    totals = inventory.where(f"{IS_TOTAL} AND region != '{ALL}'").selectExpr(
        LEVEL_SQL, TERRITORY_NAME_SQL, *VERSION_COLUMNS, *get_tonnes_columns(inventory)
    )
    registered = municipalities.selectExpr(
        "*", f"'{MUNICIPAL}' AS level", "true AS registered"
    )
    joined = current_rows(totals, ["level", "name"]).join(
        registered, ["name", "level"], "full"
    )
    return joined.where(f"registered OR level = '{REGIONAL}'")


def compute_territory_outlooks(
    spark: SparkSession, data_dir: str, horizon: Horizon, naming: Naming
) -> DataFrame:
    """Compute municipal and regional outlooks, keyed by ``level`` and ``name``, keeping the observed tonnes."""
    names = Registry.read(spark, data_dir, naming).municipality_names
    return with_outlook(
        territory_totals(read_inventory(spark, data_dir), names), horizon
    )


def municipal_outlook(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Compute the trend, budget verdict, net-zero date and historical change for each registered municipality."""
    totals = get_latest_municipal_totals(
        read_inventory(spark, data_dir), Registry.read(spark, data_dir, naming)
    )
    return with_outlook(totals, horizon).selectExpr(
        "municipality",
        "code",
        "region",
        *VERDICT_COLUMNS,
        "net_zero_date",
        "cagr_percent",
    )


def regional_outlook(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Compute each region's trend and budget verdict from its stored totals, and list its municipalities."""
    inventory = read_inventory(spark, data_dir)
    regions = get_latest_regional_totals(inventory).join(
        collect_region_members(inventory), "region", "left"
    )
    return with_outlook(regions, horizon).selectExpr(
        "region",
        *VERDICT_COLUMNS,
        "cagr_percent",
        "array_join(municipalities, '|') AS municipalities",
        "bigint(coalesce(array_size(municipalities), 0)) AS municipality_count",
    )


def total_gaps(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """List exactly the municipalities and regions that have no outlook, with the years missing from the source.

    ``has_total`` is false for a registered municipality with no total row in the inventory.
    """
    names = Registry.read(spark, data_dir, naming).municipality_names
    totals = territory_totals(read_inventory(spark, data_dir), names)
    years = InventoryYears.of(totals, horizon)
    required_years = years.fitted | {years.last: years.tonnes()}
    missing_years_sql = ", ".join(
        f"nvl2({tonnes}, NULL, '{year}')" for year, tonnes in required_years.items()
    )
    gaps = with_anchor(totals, required_years).selectExpr(
        "level",
        "name",
        "row_id IS NOT NULL AS has_total",
        f"concat_ws(',', {missing_years_sql}) AS missing_years",
        "anchor_year AS last_observed_year",
    )
    return gaps.where(f"missing_years != '' OR {len(required_years) < 2}")


def region_bottom_up_outlook(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Compare each region's own budget verdict with the verdict from summing its municipalities' outlooks."""
    municipalities = Registry.read(
        spark, data_dir, naming
    ).municipalities.withColumnRenamed("municipality", "name")
    outlooks = with_outlook(
        territory_totals(read_inventory(spark, data_dir), municipalities), horizon
    ).selectExpr(
        *VERDICT_COLUMNS,
        f"level = '{REGIONAL}' AS own",
        f"IF(level = '{REGIONAL}', name, region) AS region",
    )
    regions = outlooks.groupBy("region").agg(
        expr("bool_or(own) AS has_total"),
        expr("max(trend_total) FILTER (WHERE own) AS trend_total"),
        expr("max(budget_total) FILTER (WHERE own) AS budget_total"),
        expr("max(meets_budget) FILTER (WHERE own) AS meets_budget"),
        expr("count_if(NOT own) AS members"),
        expr("count(slope) FILTER (WHERE NOT own) AS fitted_members"),
        expr("count_if(meets_budget AND NOT own) AS members_within_budget"),
        expr("sum(trend_total) FILTER (WHERE NOT own) AS member_trend_total"),
        expr("sum(budget_total) FILTER (WHERE NOT own) AS member_budget_total"),
    )
    members_meet_budget = within_budget("member_trend_total", "member_budget_total")
    return (
        regions.where("has_total")
        .drop("has_total")
        .withColumn("members_meet_budget", members_meet_budget)
    )
