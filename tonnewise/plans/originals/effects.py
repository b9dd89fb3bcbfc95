"""Attribution of the change in each municipality's carbon budget overshoot during the yearly refresh.

A refresh changes three inputs at once. They are applied sequentially to isolate the effect of each: the new edition's
restated values for existing years, then its additional years, then the later start year of the forecast and budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tonnewise.operators.joins import merge_by_key, filter_by_keys
from tonnewise.operators.trends import with_budget_verdict, with_median_slope
from tonnewise.plans.inventory.cube import (
    VERSION_COLUMNS,
    InventoryYears,
    get_tonnes_columns,
    read_inventory,
)
from tonnewise.plans.originals.layouts import LAYOUTS, Layout, sources_of
from tonnewise.plans.originals.refresh import REFRESH_HORIZON
from tonnewise.plans.originals.store import SourceStore
from tonnewise.plans.outlook.territories import select_municipal_totals
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import HORIZON, NAMING, Horizon, Naming
from tonnewise.sources.folders import resolve_output_folder
from tonnewise.sources.tables import read_table


def decompose_gap_change(
    old_inventory: DataFrame,
    new_inventory: DataFrame,
    registry: Registry,
    old_horizon: Horizon,
    new_horizon: Horizon,
) -> DataFrame:
    """Decompose the change in each registered municipality's *gap* (trend total minus budget) between inventories.

    ``restated_effect``, ``new_year_effect`` and ``calendar_effect`` sum to ``new_gap - old_gap``. An effect is null if
    the outlook before or after that step has a missing value. The inventories are merged in a single shuffle.
    """

    def select_totals(inventory: DataFrame, alias: str) -> DataFrame:
        versioned_totals = struct(
            *VERSION_COLUMNS, *get_tonnes_columns(inventory)
        ).alias(alias)
        return select_municipal_totals(inventory).select(
            F.expr("municipality AS name"), versioned_totals
        )

    registered = registry.municipality_names.selectExpr("name", "true AS registered")
    df = merge_by_key(
        [
            registered,
            select_totals(old_inventory, "old"),
            select_totals(new_inventory, "new"),
        ],
        "name",
    ).where("registered")
    new_tonnes = {
        tonnes: f"new.{tonnes}" for tonnes in get_tonnes_columns(new_inventory)
    }
    restated_tonnes = {
        tonnes: new_tonnes.get(tonnes, "double(NULL)")
        for tonnes in get_tonnes_columns(old_inventory)
    }
    extended_horizon = replace(new_horizon, current_year=old_horizon.current_year)
    df = _with_verdicts(
        df,
        {tonnes: f"old.{tonnes}" for tonnes in get_tonnes_columns(old_inventory)},
        before=old_horizon,
    )
    df = _with_verdicts(df, restated_tonnes, restated=old_horizon)
    return _with_verdicts(
        df, new_tonnes, extended=extended_horizon, after=new_horizon
    ).selectExpr(
        "name AS municipality",
        "before.gap AS old_gap",
        "restated.gap - before.gap AS restated_effect",
        "extended.gap - restated.gap AS new_year_effect",
        "after.gap - extended.gap AS calendar_effect",
        "after.gap AS new_gap",
        "before.meets_budget AS old_meets_budget",
        "after.meets_budget AS new_meets_budget",
    )


def _with_verdicts(
    df: DataFrame, tonnes_exprs: Mapping[str, str], **horizons: Horizon
) -> DataFrame:
    """Fit a trend to ``tonnes_exprs`` and add a struct of ``gap`` and ``meets_budget`` for each horizon.

    The trend is fitted only once, so all horizons must use the same fitted years.
    """
    series = df.withColumns(
        {column: F.expr(expr) for column, expr in tonnes_exprs.items()}
    )
    years = InventoryYears.of(series, next(iter(horizons.values())))
    fitted = with_median_slope(series, years.fitted)
    for name, horizon in horizons.items():
        evaluated = with_budget_verdict(
            fitted, years.line, horizon, years.columns.get(horizon.current_year)
        )
        fitted = evaluated.withColumn(
            name, F.expr("struct(trend_total - budget_total AS gap, meets_budget)")
        )
    return fitted.select(*df.columns, *horizons)


def outlook_change_drivers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    old_horizon: Horizon = HORIZON,
    new_horizon: Horizon = REFRESH_HORIZON,
    naming: Naming = NAMING,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Import the downloaded inventory to ``output`` and compare it to the stored one with ``decompose_gap_change``.

    Only files at an inventory source path are opened.
    """
    files = read_table(spark, data_dir, "original_files")
    inventory_paths = files.where(
        col("source_name").isin(sources_of(layouts, "emission_cube"))
    ).select("file_path")
    store = SourceStore(
        spark, resolve_output_folder(spark, output, "new_inventory"), layouts
    )
    store.apply(filter_by_keys(files, inventory_paths), ["emission_cube"])
    old_inventory = read_inventory(spark, data_dir)
    new_inventory = read_inventory(spark, store.data_dir)
    return decompose_gap_change(
        old_inventory,
        new_inventory,
        Registry.read(spark, data_dir, naming),
        old_horizon,
        new_horizon,
    )
