"""Charging statistics, delivered as CSV files per tier and snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonnewise.functions.names import normalize_upper_case_name
from tonnewise.functions.numbers import number
from tonnewise.functions.text import blank_to_null
from tonnewise.operators.frames import with_pushdown_barrier
from tonnewise.operators.picking import last_per_key
from tonnewise.settings import MUNICIPAL, REGIONAL, TRANSPORT
from tonnewise.sources.csv_files import parse_csv_records
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.tables import read_table

# The twelve fields of a record, mapped by position because headers differ between tiers and the first is blank.
FIELDS = (
    "place",
    "field_2",
    "field_3",
    "vehicles",
    "field_5",
    "charge_points",
    *[f"field_{position}" for position in range(7, 13)],
)
TIERS = (MUNICIPAL, REGIONAL)
REPORTED_SNAPSHOT = TRANSPORT.charger_snapshot

# Sort order for deduplicating records by name and snapshot. The last is kept, so a resent file takes precedence.
PRECEDENCE_COLUMNS = ("file_id", "charge_points", "vehicles")


def charger_lines(files: DataFrame) -> DataFrame:
    """Parse and validate the CSV lines, keeping the fields in use, plus the raw ``line`` if it is not ``well_formed``."""
    return parse_csv_records(files, "file_id", "csv_text", FIELDS).selectExpr(
        "* EXCEPT (line, record)",
        "IF(well_formed, NULL, line) AS line",
        "record.place",
        "record.vehicles",
        "record.charge_points",
    )


def parse_charger_records(lines: DataFrame) -> DataFrame:
    """Convert well-formed lines to typed records. Unparseable numeric values become null."""
    valid_lines = lines.where("well_formed").select(
        "file_id", "tier", "snapshot_date", "place", "vehicles", "charge_points"
    )
    return valid_lines.withColumns(
        {
            "place": blank_to_null("place"),
            "vehicles": number("vehicles"),
            "charge_points": number("charge_points"),
        }
    )


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Return ``file_id, line_no, line`` for the malformed lines that ``parse_charger_records`` drops."""
    return lines.where("NOT well_formed").select("file_id", "line_no", "line")


def parse_named_records(
    lines: DataFrame, levels: Sequence[str] = TIERS, *keep: str
) -> DataFrame:
    """Parse records with their ``level`` and a ``name`` normalized to the registry's capitalization."""
    records = parse_charger_records(lines.where(col("tier").isin(*levels))).where(
        "place IS NOT NULL"
    )
    normalized = with_pushdown_barrier(
        records, "name", normalize_upper_case_name("place", col("tier") == REGIONAL)
    )
    return normalized.selectExpr(
        "tier AS level", "name", "snapshot_date", *PRECEDENCE_COLUMNS, *keep
    )


def parse_snapshot_records(
    files: DataFrame, levels: Sequence[str], snapshot: date, *keep: str
) -> DataFrame:
    """Return one snapshot's records with normalized names. Files from other snapshots are not parsed."""
    return parse_named_records(
        charger_lines(files.where(col("snapshot_date") == snapshot)), levels, *keep
    )


def compute_charger_ratios(
    files: DataFrame, levels: Sequence[str] = TIERS, snapshot: date = REPORTED_SNAPSHOT
) -> DataFrame:
    """Compute ``vehicles_per_point`` per level and name for one snapshot; null if there are no charge points."""
    records = parse_snapshot_records(files, levels, snapshot)
    # With a single level, name alone is a sufficient key, so a downstream join on name can reuse the partitioning.
    dedup_keys = ["name", "level"] if len(levels) > 1 else ["name"]
    return last_per_key(records, dedup_keys, *PRECEDENCE_COLUMNS).selectExpr(
        "level",
        "name",
        "vehicles",
        "charge_points",
        "try_divide(vehicles, charge_points) AS vehicles_per_point",
    )


def charger_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all charging statistics files into typed records, quarantining malformed lines in ``output``."""
    lines = checkpointed(charger_lines(read_table(spark, data_dir, "charger_files")))
    write_table(
        find_malformed_records(lines),
        resolve_output_folder(spark, output, "charger_quarantine"),
    )
    return parse_charger_records(lines)


def vehicles_per_charger(
    spark: SparkSession, data_dir: str, snapshot: date = REPORTED_SNAPSHOT
) -> DataFrame:
    """Compute rechargeable vehicles per charge point for every municipality and region."""
    return compute_charger_ratios(
        read_table(spark, data_dir, "charger_files"), snapshot=snapshot
    )
