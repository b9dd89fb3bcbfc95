"""Streaming jobs for the emission inventory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnewise.functions.instants import MICROS_PER_DAY, utc_day
from tonnewise.plans.inventory.cube import (
    IS_TOTAL,
    SERIES_KEYS,
    VERSION_COLUMNS,
    get_tonnes_columns,
    current_rows,
    with_tonnes,
)
from tonnewise.plans.outlook.revisions import build_versioned_outlooks
from tonnewise.plans.outlook.territories import select_municipal_totals
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import HORIZON, NAMING, Horizon, Naming
from tonnewise.sources.folders import resolve_output_folder
from tonnewise.sources.keyed_table import KeyedTable
from tonnewise.sources.tables import stream_table, year_cells
from tonnewise.streaming.runner import (
    FILES_PER_BATCH,
    filter_new_or_newer_rows,
    deduplicate_stream,
    run_available_batches,
    create_rocksdb_session,
)

INGESTION_COUNT_COLUMNS = ("row_count", "late_rows", "junk_cells", "nonpositive_totals")


def _read_inventory_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return with_tonnes(stream_table(spark, data_dir, "emission_cube", files_per_batch))


def stream_inventory_current(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest row of each series, with its parsed emission values, into ``<output>/table``."""
    folder = resolve_output_folder(spark, output, "current_inventory")
    table = KeyedTable(spark, f"{folder}/table", SERIES_KEYS[::-1])

    def upsert_newer_rows(updates_df: DataFrame, label: str) -> None:
        table.upsert(
            filter_new_or_newer_rows(updates_df, table, VERSION_COLUMNS), label
        )

    inventory_df = _read_inventory_stream(spark, data_dir, files_per_batch)
    inventory_df = inventory_df.select(
        *SERIES_KEYS,
        "row_id",
        "edition",
        "published_at",
        *get_tonnes_columns(inventory_df),
    )
    run_available_batches(inventory_df, folder, upsert_newer_rows, current_rows)
    return table.read()


def stream_municipal_outlook(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Maintain the outlook of each registered municipality that has a total, refitting when a newer total arrives."""
    folder = resolve_output_folder(spark, output, "current_outlook")
    table = KeyedTable(spark, f"{folder}/table", ["municipality"])
    municipalities_df = Registry.read(spark, data_dir, naming).municipalities

    def refit_outlooks(totals_df: DataFrame, label: str) -> None:
        newer_df = filter_new_or_newer_rows(totals_df, table, VERSION_COLUMNS)
        table.upsert(
            build_versioned_outlooks(
                newer_df.join(municipalities_df, "municipality"), horizon
            ),
            label,
        )

    totals_df = select_municipal_totals(
        _read_inventory_stream(spark, data_dir, files_per_batch)
    )
    run_available_batches(
        totals_df, folder, refit_outlooks, partial(current_rows, keys=table.keys)
    )
    return table.read().selectExpr(
        "municipality",
        "region",
        "row_id",
        "edition",
        "slope",
        "trend_total",
        "budget_total",
        "meets_budget",
        "net_zero_date",
    )


def stream_arrival_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    late_after_days: int = 30,
) -> DataFrame:
    """Count received rows, late rows, unparseable cells and non-positive totals per UTC day and edition."""
    spark = create_rocksdb_session(spark)
    folder = resolve_output_folder(spark, output, "arrival_quality")
    table = KeyedTable(spark, f"{folder}/table", ["received_day", "edition"])

    def update_counts(batch_df: DataFrame, label: str) -> None:
        counts_df = batch_df.drop("row_id")
        if table.exists():
            counts_df = counts_df.unionByName(
                table.read(matching=counts_df.select(*table.keys))
            )
        sums_df = counts_df.groupBy(*table.keys).agg(
            *[F.sum(column).alias(column) for column in INGESTION_COUNT_COLUMNS]
        )
        table.upsert(sums_df, label)

    inventory_df = _read_inventory_stream(spark, data_dir, files_per_batch).withColumn(
        "received_day", utc_day("received_at")
    )
    raw_to_parsed = dict(
        zip(year_cells(inventory_df).values(), get_tonnes_columns(inventory_df))
    )
    invalid_count_sql = " + ".join(
        f"int({raw_col} IS NOT NULL AND {parsed_col} IS NULL)"
        for raw_col, parsed_col in raw_to_parsed.items()
    )
    metrics_df = inventory_df.selectExpr(
        "row_id",
        *table.keys,
        "1 AS row_count",
        f"int(unix_micros(received_at) - unix_micros(published_at) > {late_after_days * MICROS_PER_DAY}) AS late_rows",
        f"{invalid_count_sql} AS junk_cells",
        f"IF({IS_TOTAL} AND least({', '.join(raw_to_parsed.values())}) <= 0, 1, 0) AS nonpositive_totals",
    )
    run_available_batches(
        deduplicate_stream(metrics_df, "row_id"), folder, update_counts
    )
    return table.read()
