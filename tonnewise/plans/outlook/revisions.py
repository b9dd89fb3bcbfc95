"""Incremental outlook updates and revision history across inventory editions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonnewise.functions.projection import TrendLine, budget_total, within_budget
from tonnewise.operators.trends import with_anchor, with_median_slope
from tonnewise.plans.inventory.cube import (
    VERSION_SQL,
    VERSION_COLUMNS,
    InventoryYears,
    current_rows,
    read_inventory,
)
from tonnewise.plans.outlook.territories import (
    VERDICT_COLUMNS,
    select_municipal_totals,
    get_latest_municipal_totals,
    with_outlook,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import EDITION_LAG, HORIZON, NAMING, Horizon, Naming
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.keyed_table import KeyedTable

FIRST_LOAD_LABEL = "first"
FIRST_LOAD_CUTOFF = datetime(2026, 7, 1, tzinfo=UTC)


def build_versioned_outlooks(totals: DataFrame, horizon: Horizon) -> DataFrame:
    """Build municipal outlooks for storage, including the version of the total that each was fitted on."""
    return with_outlook(totals, horizon).selectExpr(
        "municipality",
        "code",
        "region",
        "edition",
        *VERSION_COLUMNS,
        *VERDICT_COLUMNS,
        "net_zero_date",
        "cagr_percent",
    )


def refresh_outlooks(
    updates: DataFrame, store: KeyedTable, horizon: Horizon = HORIZON
) -> None:
    """Refit and upsert only the stored municipalities that have a newer total in ``updates``."""
    incoming_totals = checkpointed(
        current_rows(select_municipal_totals(updates), ["municipality"])
    )
    stored_versions = store.read(
        matching=incoming_totals.select("municipality")
    ).selectExpr("municipality", "code", "region", f"{VERSION_SQL} AS stored_version")
    # A municipality without a total has an all-null version, which sorts before any other version.
    newer_totals = incoming_totals.join(stored_versions, "municipality").where(
        f"{VERSION_SQL} > stored_version"
    )
    store.upsert(build_versioned_outlooks(newer_totals, horizon))


def outlook_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_before: datetime = FIRST_LOAD_CUTOFF,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Store outlooks from rows received before the cutoff, apply later rows incrementally and compare the results."""
    inventory = read_inventory(spark, data_dir)
    is_first_load = col("received_at") < first_load_before
    store = KeyedTable(
        spark,
        resolve_output_folder(spark, output, "municipal_outlook"),
        ["municipality"],
    )
    initial_totals = get_latest_municipal_totals(
        inventory.where(is_first_load), Registry.read(spark, data_dir, naming)
    )
    store.upsert(build_versioned_outlooks(initial_totals, horizon), FIRST_LOAD_LABEL)
    refresh_outlooks(inventory.where(~is_first_load), store, horizon)

    old_values_sql = "struct(row_id, trend_total, meets_budget) AS old"
    initial_outlooks = store.read(only=[FIRST_LOAD_LABEL]).selectExpr(
        "municipality", old_values_sql
    )
    return initial_outlooks.join(store.read(), "municipality").selectExpr(
        "municipality",
        "row_id IS DISTINCT FROM old.row_id AS refreshed",
        "old.trend_total AS old_trend_total",
        "old.meets_budget AS old_meets_budget",
        "slope",
        "trend_total",
        "budget_total",
        "meets_budget",
    )


def outlook_by_edition(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return each municipality's outlook as of each edition year, flagging year-over-year changes in ``meets_budget``."""
    totals = current_rows(
        select_municipal_totals(read_inventory(spark, data_dir)),
        ["edition", "municipality"],
    )
    years = InventoryYears.of(totals, horizon).fitted
    is_expected = {year: f"edition >= {year + EDITION_LAG}" for year in years}
    is_complete = " AND ".join(
        f"NOT ({is_expected[year]} AND {tonnes} IS NULL)"
        for year, tonnes in years.items()
    )
    # Mask the years not yet available in each edition, so a single gap-tolerant fit covers all editions.
    masked = totals.selectExpr("*", f"{is_complete} AS complete").selectExpr(
        "municipality",
        "edition",
        *[
            f"IF(complete AND {is_expected[year]}, {tonnes}, NULL) AS {tonnes}"
            for year, tonnes in years.items()
        ],
    )
    fitted = with_anchor(with_median_slope(masked, years, allow_gaps=True), years)
    line = TrendLine()
    outlooks = fitted.withColumn("baseline", line.at("edition")).select(
        "municipality",
        "edition",
        "slope",
        line.total("edition", horizon.end_year).alias("trend_total"),
        budget_total(
            "baseline", horizon.reduction_rate, "edition", horizon.end_year
        ).alias("budget_total"),
    )
    prior_year_window = "PARTITION BY municipality ORDER BY bigint(edition) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return outlooks.withColumn(
        "meets_budget", within_budget("trend_total", "budget_total")
    ).selectExpr(
        "*",
        f"meets_budget != max(meets_budget) OVER ({prior_year_window}) AS verdict_changed",
    )
