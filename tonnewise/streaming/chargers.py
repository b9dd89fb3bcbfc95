"""Streaming job for charging statistics files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct

from tonnewise.operators.picking import last_per_key, top_n_per_key
from tonnewise.plans.indicators.chargers import (
    PRECEDENCE_COLUMNS,
    charger_lines,
    find_malformed_records,
    parse_named_records,
)
from tonnewise.sources.folders import resolve_output_folder
from tonnewise.sources.keyed_table import KeyedTable
from tonnewise.sources.tables import stream_table
from tonnewise.streaming.runner import FILES_PER_BATCH, run_available_batches


def stream_charger_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track vehicles per charge point for each territory's latest and previous snapshots.

    Only those two snapshots are stored, since older ones can never affect the result again. Malformed lines are
    written to ``<output>/quarantine``.
    """
    folder = resolve_output_folder(spark, output, "charger_snapshots")
    table = KeyedTable(spark, f"{folder}/table", ["name", "level"])
    quarantine_table = KeyedTable(spark, f"{folder}/quarantine", ["file_id", "line_no"])

    def upsert_snapshots(lines_df: DataFrame, label: str) -> None:
        quarantine_table.upsert(find_malformed_records(lines_df), label)
        records_df = parse_named_records(lines_df)
        if table.exists():
            stored_df = table.read(matching=records_df.select(*table.keys))
            records_df = records_df.unionByName(
                stored_df.selectExpr(*table.keys, "inline(snapshots)")
            )
        deduplicated_df = last_per_key(
            records_df, [*table.keys, "snapshot_date"], *PRECEDENCE_COLUMNS
        )
        latest_two_df = top_n_per_key(
            deduplicated_df, table.keys, ["snapshot_date DESC"], 2, "age"
        )
        snapshots = sort_array(
            collect_list(struct("snapshot_date", *PRECEDENCE_COLUMNS)), asc=False
        )
        table.upsert(
            latest_two_df.groupBy(*table.keys).agg(snapshots.alias("snapshots")), label
        )

    run_available_batches(
        stream_table(spark, data_dir, "charger_files", files_per_batch),
        folder,
        upsert_snapshots,
        charger_lines,
    )
    snapshot_pairs_df = table.read().selectExpr(
        "level", "name", "snapshots[0] AS latest", "get(snapshots, 1) AS previous"
    )
    return snapshot_pairs_df.selectExpr(
        "level",
        "name",
        "latest.snapshot_date",
        "try_divide(latest.vehicles, latest.charge_points) AS vehicles_per_point",
        "previous.snapshot_date AS previous_date",
        "try_divide(previous.vehicles, previous.charge_points) AS previous_per_point",
        "latest.charge_points - previous.charge_points AS added_points",
    )
