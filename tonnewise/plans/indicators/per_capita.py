"""Bicycle lanes and emissions per capita."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tonnewise.functions.names import strip_code_prefix
from tonnewise.functions.numbers import number
from tonnewise.functions.text import replace_values
from tonnewise.operators.frames import union_all
from tonnewise.operators.joins import left_join_all, join_by_name, join_skewed_lookup
from tonnewise.operators.picking import deduplicate_by_name
from tonnewise.plans.inventory.cube import InventoryYears, read_inventory
from tonnewise.plans.outlook.territories import get_latest_municipal_totals
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import MUNICIPAL, NAMING, REGIONAL, Naming
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.tables import (
    LANE_LENGTH_COLUMNS,
    read_territory_list,
    read_table,
)

# First data row of the sheet; the rows above it contain units and totals.
FIRST_LANE_ROW = 4
MAX_LANE_METRES = 1e15
KILOGRAMS_PER_TONNE = 1000


def normalise_population(population: DataFrame, naming: Naming) -> DataFrame:
    """Convert the population sheet to ``row_id, name, inhabitants``, stripping the municipality code prefix."""
    name = strip_code_prefix("place", naming.municipality_code_width)
    return population.select(
        "row_id", name.alias("name"), number("cell").alias("inhabitants")
    )


def read_inhabitants(spark: SparkSession, data_dir: str, naming: Naming) -> DataFrame:
    """Read the number of ``inhabitants``, deduplicated by ``name``."""
    return deduplicate_by_name(
        normalise_population(read_territory_list(spark, data_dir, "population"), naming)
    )


def normalise_lanes(lanes: DataFrame, naming: Naming) -> DataFrame:
    """Filter the bicycle lane sheet to its data rows and add the ``name`` join key."""
    return lanes.where(f"sheet_row >= {FIRST_LANE_ROW}").withColumn(
        "name", replace_values("place", naming.old_spellings)
    )


def compute_lane_lengths(lanes: DataFrame, naming: Naming) -> DataFrame:
    """Return the data rows of the bicycle lane sheet with their ``name`` and total ``metres``.

    Each owner's length is truncated to whole metres before summing. A dash counts as 0; any other
    non-numeric or out-of-range value makes the total null.
    """
    parsed_lengths = {
        f"_{column}": number(column, dash_is_zero=True)
        for column in LANE_LENGTH_COLUMNS
    }
    total_expr = " + ".join(
        f"IF(abs({length}) <= {MAX_LANE_METRES}D, bigint({length}), NULL)"
        for length in parsed_lengths
    )
    return (
        normalise_lanes(lanes, naming)
        .withColumns(parsed_lengths)
        .selectExpr(*lanes.columns, "name", f"{total_expr} AS metres")
    )


def read_lanes_per_capita(
    spark: SparkSession, data_dir: str, naming: Naming, first_only: bool = False
) -> DataFrame:
    """Read lane rows with ``metres``, ``inhabitants`` and ``metres_per_capita``, optionally only the first per name."""
    lanes = compute_lane_lengths(
        read_table(spark, data_dir, "bicycle_lanes"), naming
    ).select("row_id", "name", "metres")
    joined = join_by_name(lanes, read_inhabitants(spark, data_dir, naming), first_only)
    return joined.selectExpr(
        "*", "try_divide(metres, inhabitants) AS metres_per_capita"
    )


def bike_lane_per_capita(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    naming: Naming = NAMING,
) -> DataFrame:
    """Compute metres of bicycle lane per capita. Sheet rows with an invalid length are also written to ``output``."""
    lanes = compute_lane_lengths(read_table(spark, data_dir, "bicycle_lanes"), naming)
    write_table(
        lanes.where("metres IS NULL").drop("metres"),
        resolve_output_folder(spark, output, "unreadable_lanes"),
    )
    return read_lanes_per_capita(spark, data_dir, naming).select(
        "row_id", "name", "metres", "inhabitants", "metres_per_capita"
    )


def read_consumption(
    spark: SparkSession,
    data_dir: str,
    registry: Registry,
    level: str,
    first_only: bool = False,
) -> DataFrame:
    """Read consumption ``tonnes_per_capita`` for one level's registered names, optionally only the first row per name."""
    tonnes = (number("cell") / KILOGRAMS_PER_TONNE).alias("tonnes_per_capita")
    consumption = read_territory_list(spark, data_dir, f"consumption_{level}").select(
        "row_id", expr("place AS name"), tonnes
    )
    registered_names = (
        registry.municipality_names if level == MUNICIPAL else registry.region_names
    )
    return join_by_name(consumption, registered_names, first_only, "left_semi")


def consumption_per_capita(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Return consumption emissions in tonnes per capita for the municipalities and regions in the registry."""
    registry = Registry.read(spark, data_dir, naming)
    return union_all(
        read_consumption(spark, data_dir, registry, level).selectExpr(
            "row_id", f"'{level}' AS level", "name", "tonnes_per_capita"
        )
        for level in (MUNICIPAL, REGIONAL)
    )


def emissions_per_capita(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Compare each municipality's territorial emissions per capita with its consumption emissions and regional average."""
    inventory = read_inventory(spark, data_dir)
    registry = Registry.read(spark, data_dir, naming)
    years = InventoryYears.of(inventory)
    totals = get_latest_municipal_totals(inventory, registry).selectExpr(
        "municipality AS name", "region", f"{years.tonnes()} AS tonnes"
    )
    consumption = read_consumption(
        spark, data_dir, registry, MUNICIPAL, first_only=True
    )
    joined = left_join_all(
        totals, "name", [read_inhabitants(spark, data_dir, naming), consumption]
    )
    municipalities = checkpointed(
        joined.selectExpr(
            "*", "IF(inhabitants > 0, try_divide(tonnes, inhabitants), NULL) AS own"
        )
    )
    region_averages = (
        municipalities.where("own IS NOT NULL")
        .groupBy("region")
        .agg(expr("sum(tonnes) / sum(inhabitants) AS region_per_capita"))
    )
    return join_skewed_lookup(municipalities, region_averages, ["region"]).selectExpr(
        "name AS municipality",
        "region",
        f"tonnes AS tonnes_{years.last}",
        "inhabitants",
        "own AS territorial_per_capita",
        "tonnes_per_capita AS consumption_tonnes",
        "tonnes_per_capita - own AS consumption_gap",
        "region_per_capita",
    )
