"""Data quality checks for name joins, where an unmatched join key would otherwise only show up as a null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tonnewise.operators.frames import build_parameter_grid, union_all
from tonnewise.operators.spelling import find_closest_names
from tonnewise.plans.indicators.chargers import compute_charger_ratios
from tonnewise.plans.indicators.per_capita import normalise_lanes, normalise_population
from tonnewise.plans.indicators.vehicles import normalise_registrations
from tonnewise.plans.inventory.cube import LEVEL_FILTERS, IS_TOTAL, VERSION_SQL
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import MUNICIPAL, NAMING, Naming
from tonnewise.sources.folders import checkpointed
from tonnewise.sources.tables import read_territory_list, read_table


def _read_named_sources(
    spark: SparkSession, data_dir: str, registry: Registry
) -> dict[str, DataFrame]:
    """Read each indicator source with its join key in the ``name`` column."""

    def load_table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def load_sheet(name: str) -> DataFrame:
        return read_territory_list(spark, data_dir, name)

    return {
        "ev_shares": load_table("ev_shares").withColumnRenamed("place", "name"),
        "consumption_municipal": load_sheet("consumption_municipal").withColumnRenamed(
            "place", "name"
        ),
        "procurement_evidence": load_sheet("procurement_evidence").withColumnRenamed(
            "place", "name"
        ),
        "car_registrations": normalise_registrations(load_table("car_registrations")),
        "climate_plans": registry.with_clean_name(load_table("climate_plans")),
        "procurement_survey": registry.with_clean_name(
            load_sheet("procurement_survey")
        ),
        "council_rule": registry.with_genitive_name(load_table("council_rule")),
        "bicycle_lanes": normalise_lanes(load_table("bicycle_lanes"), registry.naming),
        "population": normalise_population(load_sheet("population"), registry.naming),
        "charger_files": compute_charger_ratios(
            load_table("charger_files"), [MUNICIPAL]
        ),
    }


def _count_names(sources: dict[str, DataFrame]) -> DataFrame:
    names = union_all(
        df.selectExpr(f"'{source_name}' AS source_name", "name")
        for source_name, df in sources.items()
    )
    return names.groupBy("source_name", "name").agg(count("*").alias("row_count"))


def source_join_coverage(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Report join coverage per indicator source: unmatched rows, and duplicated or missing municipalities."""
    registry = Registry.read(spark, data_dir, naming)
    sources = _read_named_sources(spark, data_dir, registry)
    names = _count_names(sources).join(
        registry.municipality_names.selectExpr("name", "true AS known"), "name", "left"
    )
    counts = names.groupBy("source_name").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(row_count) FILTER (WHERE name IS NULL) AS null_names"),
        expr("sum(row_count) FILTER (WHERE known) AS matched_rows"),
        expr(
            "sum(row_count) FILTER (WHERE name IS NOT NULL AND known IS NULL) AS unmatched_rows"
        ),
        expr("count_if(known AND row_count > 1) AS doubled_municipalities"),
        expr("count(known) AS covered"),
    )
    registered_count = registry.municipality_names.select(count("*")).scalar()
    coverage = (
        build_parameter_grid(spark, source_name=list(sources))
        .join(counts, "source_name", "left")
        .fillna(0)
    )
    return coverage.withColumn(
        "missing_municipalities", registered_count - col("covered")
    ).drop("covered")


def unmatched_name_suggestions(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """List unmatched source names, suggesting the closest registry name within edit distance 2, if any."""
    registry = Registry.read(spark, data_dir, naming)
    names = _count_names(_read_named_sources(spark, data_dir, registry)).where(
        "name IS NOT NULL"
    )
    unmatched = checkpointed(
        names.join(registry.municipality_names, "name", "left_anti")
    )
    suggestions = find_closest_names(
        unmatched.select("name").distinct(), registry.municipality_names
    )
    return unmatched.join(suggestions, "name", "left").select(
        "source_name", "name", "row_count", "suggestion", "distance"
    )


def registry_inventory_mismatch(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Reconcile the registry with the inventory, listing missing or ambiguous municipalities and region mismatches."""
    hierarchy = Registry.read(spark, data_dir, naming).hierarchy.where(
        "municipality IS NOT NULL"
    )
    registry_summary = hierarchy.groupBy("municipality").agg(
        expr("count(DISTINCT code) AS registry_codes"),
        expr("min_by(region, row_id) AS registry_region"),
    )
    totals = read_table(spark, data_dir, "emission_cube").where(
        f"{IS_TOTAL} AND {LEVEL_FILTERS[MUNICIPAL]}"
    )
    inventory_summary = totals.groupBy("municipality").agg(
        expr("count(DISTINCT region) AS inventory_regions"),
        expr(f"max_by(region, {VERSION_SQL}) AS inventory_region"),
    )
    comparison = registry_summary.join(
        inventory_summary, "municipality", "full"
    ).selectExpr(
        "municipality",
        """CASE WHEN inventory_regions IS NULL THEN 'not_in_inventory'
                WHEN registry_codes IS NULL THEN 'not_in_registry'
                WHEN registry_codes > 1 OR inventory_regions > 1 THEN 'ambiguous'
                WHEN registry_region IS NULL THEN 'no_region'
                WHEN registry_region != inventory_region THEN 'region_differs' END AS problem""",
        "coalesce(registry_codes, 0) AS registry_codes",
        "coalesce(inventory_regions, 0) AS inventory_regions",
        "registry_region",
        "inventory_region",
    )
    return comparison.where("problem IS NOT NULL")
