"""Nearest-neighbour search and clustering of municipalities by sector mix, normalized for size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonnewise.operators.clustering import assign_clusters
from tonnewise.operators.neighbours import TARGET_RECALL, find_nearest_neighbours
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    IS_SECTOR,
    PLACE_KEYS,
    InventoryYears,
    collect_latest_by_sector,
    collect_main_sectors,
    read_inventory,
)
from tonnewise.settings import MUNICIPAL


def build_sector_profiles(inventory: DataFrame, year: int | None = None) -> DataFrame:
    """Build a ``vector`` of sector shares for each municipality with emissions in ``year`` (default: the latest)."""
    sectors_df = inventory.where(f"{IS_SECTOR} AND {LEVEL_FILTERS[MUNICIPAL]}")
    return (
        collect_latest_by_sector(
            sectors_df,
            PLACE_KEYS,
            collect_main_sectors(sectors_df).scalar(),
            col(InventoryYears.of(sectors_df).tonnes(year)),
        )
        .where("array_max(by_sector) > 0")
        .selectExpr(
            "*",
            "aggregate(by_sector, 0D, (total, tonnes) -> total + greatest(tonnes, 0D)) AS total",
        )
        .selectExpr(
            *PLACE_KEYS,
            "transform(by_sector, tonnes -> IF(tonnes > 0, tonnes / total, 0D)) AS vector",
        )
    )


def peer_municipalities(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    count: int = 5,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find each municipality's approximate nearest neighbours by sector mix, with a measured ``recall``."""
    profiles_df = build_sector_profiles(read_inventory(spark, data_dir), year)
    points_df = profiles_df.selectExpr("struct(region, municipality) AS id", "vector")
    return find_nearest_neighbours(points_df, count, recall).selectExpr(
        "id.region",
        "id.municipality",
        "rank AS peer_rank",
        "neighbour.region AS peer_region",
        "neighbour.municipality AS peer_municipality",
        "distance",
    )


def sector_profile_clusters(
    spark: SparkSession, data_dir: str, year: int | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster municipalities by sector mix using k-means."""
    return assign_clusters(
        build_sector_profiles(read_inventory(spark, data_dir), year), clusters
    ).drop("vector")
