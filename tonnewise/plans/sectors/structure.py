"""Sector breakdowns within each territory.

Windows are partitioned by territory and cover only current rows, so their size is bounded by the number of sectors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, struct

from tonnewise.functions.text import string_array_literal
from tonnewise.operators.balancing import balance_tables
from tonnewise.operators.frames import collect_distinct_values
from tonnewise.operators.tasks import ROWS_PER_TASK
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    HAS_LEVEL,
    IS_SECTOR,
    IS_SUBTOTAL,
    LEVEL_SQL,
    PLACE_KEYS,
    InventoryYears,
    collect_latest_by_sector,
    current_rows,
    collect_main_sectors,
    read_inventory,
)
from tonnewise.session import create_isolated_session
from tonnewise.settings import ALL, HORIZON, MUNICIPAL, REGIONAL, Horizon
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import checkpointed, resolve_output_folder

TERRITORY_WINDOW = "PARTITION BY municipality, region"


def _read_latest_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(
        read_inventory(spark, data_dir).where(f"{IS_SECTOR} AND {HAS_LEVEL}"),
        ("sector", *PLACE_KEYS),
    )


def dominant_sectors(
    spark: SparkSession, data_dir: str, year: int | None = None, count: int = 3
) -> DataFrame:
    """Return the top ``count`` sectors per territory, with their shares of its positive sector emissions."""
    rank_window = f"{TERRITORY_WINDOW} ORDER BY tonnes DESC, sector"
    sectors_df = _read_latest_sectors(spark, data_dir)
    emitting_df = sectors_df.withColumnRenamed(
        InventoryYears.of(sectors_df).tonnes(year), "tonnes"
    ).where("tonnes > 0")
    ranked_df = emitting_df.selectExpr(
        LEVEL_SQL,
        *PLACE_KEYS,
        f"row_number() OVER ({rank_window}) AS sector_rank",
        "sector",
        "tonnes",
        f"100 * tonnes / sum(tonnes) OVER ({TERRITORY_WINDOW}) AS share_percent",
        f"100 * sum(tonnes) OVER ({rank_window}) / sum(tonnes) OVER ({TERRITORY_WINDOW}) AS cumulative_percent",
    )
    return ranked_df.where(f"sector_rank <= {count}")


def sector_change_contribution(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Compute each sector's contribution, in percentage points, to its territory's change since the base year."""
    sectors_df = _read_latest_sectors(spark, data_dir)
    years = InventoryYears.of(sectors_df, horizon)
    start_col = years.tonnes(horizon.base_year)
    end_col = years.tonnes()
    changes_df = sectors_df.dropna(subset=[start_col, end_col]).selectExpr(
        "*",
        f"{end_col} - {start_col} AS change_tonnes",
        f"sum({end_col} - {start_col}) OVER ({TERRITORY_WINDOW}) AS territory_change",
        f"sum({start_col}) OVER ({TERRITORY_WINDOW}) AS base",
    )
    return changes_df.selectExpr(
        LEVEL_SQL,
        *PLACE_KEYS,
        "sector",
        "change_tonnes",
        "IF(base > 0, 100 * change_tonnes / base, NULL) AS contribution_points",
        "IF(base > 0, 100 * territory_change / base, NULL) AS territory_change_percent",
    )


def pivot_sectors(inventory: DataFrame) -> DataFrame:
    """Pivot the inventory to one row per territory, with a ``<year>_<sector>`` column for every year and sector."""
    (sectors,), year_cols = (
        collect_main_sectors(inventory).first(),
        InventoryYears.of(inventory).columns,
    )
    sectors_df = inventory.where(f"{IS_SECTOR} AND {HAS_LEVEL}")
    pivot_exprs = {
        f"{year}_{sector}": f"by_sector[{position}].{tonnes_col}"
        for position, sector in enumerate(sectors)
        for year, tonnes_col in year_cols.items()
    }
    territories_df = collect_latest_by_sector(
        sectors_df,
        PLACE_KEYS,
        string_array_literal(sectors),
        struct(*year_cols.values()),
    )
    # Sector names may contain any character, so set them with toDF instead of interpolating them into SQL.
    return territories_df.selectExpr(
        LEVEL_SQL, *PLACE_KEYS, *pivot_exprs.values()
    ).toDF("level", *PLACE_KEYS, *pivot_exprs)


def sector_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the wide year-by-sector table and return it unpivoted, since its schema depends on the data."""
    # Use a case-sensitive session: sector names, and therefore column names, may differ only in case.
    matrix_df = pivot_sectors(
        read_inventory(
            create_isolated_session(spark, {"spark.sql.caseSensitive": "true"}),
            data_dir,
        )
    )
    written_df = write_table(
        matrix_df, resolve_output_folder(spark, output, "sector_matrix")
    )
    key_cols = ["level", *PLACE_KEYS]
    value_cols = written_df.columns[len(key_cols) :]
    aliases = [f"figure_{position}" for position in range(len(value_cols))]
    unpivoted_df = written_df.toDF(*key_cols, *aliases).selectExpr(
        *key_cols,
        f"posexplode(CAST(array({', '.join(aliases)}) AS ARRAY<DOUBLE>)) AS (position, tonnes)",
    )
    return unpivoted_df.select(
        *key_cols,
        get(string_array_literal(value_cols), "position").alias("column_name"),
        "tonnes",
    )


def sector_balancing(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    sweeps: int = 20,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit municipal sector emissions to municipal totals and regional sector totals by iterative proportional fitting.

    If the two conflict, the sector totals take precedence because they are applied last.
    """
    subtotals_df = read_inventory(spark, data_dir).where(
        f"{IS_SUBTOTAL} AND region != '{ALL}'"
    )
    sectors = checkpointed(collect_distinct_values(subtotals_df, "sector")).scalar()
    territories_df = collect_latest_by_sector(
        subtotals_df,
        PLACE_KEYS,
        sectors,
        col(InventoryYears.of(subtotals_df).tonnes(year)),
    ).selectExpr(
        *PLACE_KEYS,
        f"zip_with(sectors, by_sector, (sector, tonnes) -> IF(sector = '{ALL}', 0D, greatest(tonnes, 0D))) AS cells",
        f"get(by_sector, int(array_position(sectors, '{ALL}')) - 1) AS row_target",
    )
    territories_df = checkpointed(territories_df)
    targets_df = territories_df.where(LEVEL_FILTERS[REGIONAL]).selectExpr(
        "region", "cells AS column_targets"
    )
    balanced_df = balance_tables(
        territories_df.where(LEVEL_FILTERS[MUNICIPAL]),
        targets_df,
        "region",
        sweeps,
        rows_per_task,
    )
    explode_expr = "inline(arrays_zip(sectors, cells, balanced)) AS (sector, tonnes, balanced_tonnes)"
    return (
        balanced_df.withColumn("sectors", sectors)
        .selectExpr(*PLACE_KEYS, explode_expr)
        .where("tonnes > 0")
    )
