"""Municipal and regional indicator reports, with one JSON document per territory.

Every source is deduplicated by name before the shuffle, so duplicate names in a source cannot fan out the joins or
cause data skew.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, transform_values

from tonnewise.functions.numbers import round_scaled
from tonnewise.functions.projection import is_strictly_within_budget
from tonnewise.functions.text import recode
from tonnewise.operators.joins import left_join_all
from tonnewise.operators.series import explode_year_maps
from tonnewise.plans.emblems.stored import read_stored_emblems
from tonnewise.plans.indicators.chargers import compute_charger_ratios
from tonnewise.plans.indicators.municipal import municipal_facts
from tonnewise.plans.indicators.per_capita import read_consumption
from tonnewise.plans.inventory.cube import (
    InventoryYears,
    get_tonnes_columns,
    read_inventory,
    collect_region_members,
)
from tonnewise.plans.outlook.territories import (
    get_latest_regional_totals,
    compute_territory_outlooks,
    with_outlook,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import (
    HORIZON,
    MUNICIPAL,
    NAMING,
    REGIONAL,
    TRANSPORT,
    Horizon,
    Naming,
    Transport,
)
from tonnewise.sources.datasets import write_documents
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.tables import read_table

DECIMALS = {MUNICIPAL: 3, REGIONAL: 2}
YEAR_MAP_COLUMNS = ("emissions", "approximatedHistoricalEmission", "trend")

# Output field -> source column, in document order.
OUTLOOK_FIELDS = {
    "emissions": "emissions",
    "totalTrend": "trend_total",
    "totalCarbonLaw": "budget_total",
    "approximatedHistoricalEmission": "approximatedHistoricalEmission",
    "trend": "trend",
    "emissionsSlope": "slope",
    "historicalEmissionChangePercent": "cagr_percent",
}
MUNICIPAL_FIELDS = {
    "name": "name",
    "logoUrl": "url",
    "region": "region",
    **OUTLOOK_FIELDS,
    "hitNetZero": "net_zero_date",
    "electricCarChangePercent": "change_rate",
    "climatePlanLink": "plan_link",
    "climatePlanYear": "adopted_year",
    "climatePlanComment": "plan_comment",
    "bicycleMetrePerCapita": "metres_per_capita",
    "totalConsumptionEmission": "tonnes_per_capita",
    "electricVehiclePerChargePoints": "vehicles_per_point",
    "procurementScore": "score",
    "procurementLink": "link",
    "politicalRule": "parties",
    "politicalKSO": "chair_party",
}
REGIONAL_FIELDS = {
    "region": "name",
    "logoUrl": "url",
    **OUTLOOK_FIELDS,
    "meetsParis": "strict_verdict",
    "municipalities": "municipalities",
    "electricVehiclePerChargePoints": "vehicles_per_point",
    "totalConsumptionEmission": "tonnes_per_capita",
}
# All published double columns except the growth rate of rechargeable cars.
ROUNDED_COLUMNS = (
    "trend_total",
    "budget_total",
    "slope",
    "cagr_percent",
    "metres_per_capita",
    "tonnes_per_capita",
    "vehicles_per_point",
)


def with_year_maps(
    outlooks_df: DataFrame, horizon: Horizon, decimals: int | Column
) -> DataFrame:
    """Add the rounded observed, nowcast and forecast series as the map columns in ``YEAR_MAP_COLUMNS``."""
    years = InventoryYears.of(outlooks_df, horizon)
    observed_entries = ", ".join(
        f"'{year}', {tonnes_col}" for year, tonnes_col in years.columns.items()
    )
    year_maps = (
        expr(f"map({observed_entries})"),
        years.line.by_year(years.last, horizon.current_year),
        years.line.by_year(horizon.current_year, horizon.end_year),
    )
    rounded_maps = [
        transform_values(series, lambda _, tonnes: round_scaled(tonnes, decimals))
        for series in year_maps
    ]
    return outlooks_df.withColumns(dict(zip(YEAR_MAP_COLUMNS, rounded_maps)))


def round_columns(df: DataFrame, columns: Iterable[str], decimals: int) -> DataFrame:
    """Round the given columns, skipping any that are missing from ``df``."""
    return df.withColumns(
        {
            name: round_scaled(expr(name), decimals)
            for name in columns
            if name in df.columns
        }
    )


def _with_published_outlook(
    territories_df: DataFrame, horizon: Horizon, decimals: int
) -> DataFrame:
    # Checkpoint the joins because a sort reads its input twice, first to sample the sort key. Fit the trend after
    # sorting to keep the year maps out of the shuffle.
    outlooks_df = with_outlook(checkpointed(territories_df).orderBy("name"), horizon)
    return round_columns(
        with_year_maps(outlooks_df, horizon, decimals), ROUNDED_COLUMNS, decimals
    )


def municipal_documents(
    spark: SparkSession,
    data_dir: str,
    inventory: DataFrame,
    registry: Registry,
    horizon: Horizon,
    transport: Transport,
    decimals: int = DECIMALS[MUNICIPAL],
) -> DataFrame:
    """Build one document per municipality in the consumption sheet, sorted by name."""
    facts_df = municipal_facts(spark, data_dir, inventory, registry, transport).where(
        "has_consumption"
    )
    output_cols = [
        column for column in facts_df.columns if column in MUNICIPAL_FIELDS.values()
    ]
    outlooks_df = _with_published_outlook(
        facts_df.select(*output_cols, *get_tonnes_columns(facts_df)), horizon, decimals
    )
    return outlooks_df.selectExpr(
        *[f"{column} AS {field}" for field, column in MUNICIPAL_FIELDS.items()]
    )


def regional_documents(
    spark: SparkSession,
    data_dir: str,
    inventory: DataFrame,
    registry: Registry,
    horizon: Horizon,
    transport: Transport,
    decimals: int = DECIMALS[REGIONAL],
) -> DataFrame:
    """Build the regional report documents, sorted by region. ``meetsParis`` is computed from the rounded totals."""
    regions_df = get_latest_regional_totals(inventory).join(
        collect_region_members(inventory), "region", "left"
    )
    chargers_df = compute_charger_ratios(
        read_table(spark, data_dir, "charger_files"),
        [REGIONAL],
        transport.charger_snapshot,
    )
    indicator_dfs = [
        chargers_df.select("name", "vehicles_per_point"),
        read_consumption(spark, data_dir, registry, REGIONAL, first_only=True),
        read_stored_emblems(spark, data_dir, REGIONAL),
    ]
    joined_df = left_join_all(
        regions_df.withColumnRenamed("region", "name"), "name", indicator_dfs
    )
    return (
        _with_published_outlook(joined_df, horizon, decimals)
        .withColumn(
            "strict_verdict", is_strictly_within_budget("trend_total", "budget_total")
        )
        .selectExpr(
            *[f"{column} AS {field}" for field, column in REGIONAL_FIELDS.items()]
        )
    )


def flatten_municipal_documents(documents_df: DataFrame) -> DataFrame:
    """Drop the year maps and join the governing parties into a comma-separated string."""
    return documents_df.drop(*YEAR_MAP_COLUMNS).withColumn(
        "politicalRule", array_join("politicalRule", ",")
    )


def municipal_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
    decimals: int = DECIMALS[MUNICIPAL],
    transport: Transport = TRANSPORT,
) -> DataFrame:
    """Publish the municipal report and return the written documents as flat rows, without their year maps."""
    inventory = read_inventory(spark, data_dir)
    registry = Registry.read(spark, data_dir, naming)
    documents_df = municipal_documents(
        spark, data_dir, inventory, registry, horizon, transport, decimals
    )
    return flatten_municipal_documents(
        write_documents(
            documents_df, resolve_output_folder(spark, output, "municipal_report")
        )
    )


def regional_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
    decimals: int = DECIMALS[REGIONAL],
    transport: Transport = TRANSPORT,
) -> DataFrame:
    """Publish the regional report and return the written documents as flat rows, without their year maps."""
    inventory = read_inventory(spark, data_dir)
    registry = Registry.read(spark, data_dir, naming)
    documents_df = regional_documents(
        spark, data_dir, inventory, registry, horizon, transport, decimals
    )
    written_df = write_documents(
        documents_df, resolve_output_folder(spark, output, "regional_report")
    )
    return written_df.drop(*YEAR_MAP_COLUMNS).withColumn(
        "municipalities", array_join("municipalities", "|")
    )


def series_maps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Publish the three year maps of every municipality and region, and return them exploded to one row per entry."""
    outlooks_df = compute_territory_outlooks(spark, data_dir, horizon, naming)
    year_maps_df = with_year_maps(
        outlooks_df, horizon, recode("level", DECIMALS)
    ).select("level", "name", *YEAR_MAP_COLUMNS)
    written_df = write_documents(
        year_maps_df, resolve_output_folder(spark, output, "series_maps")
    )
    return explode_year_maps(written_df, ["level", "name"], YEAR_MAP_COLUMNS)
