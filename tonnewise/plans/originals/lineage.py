"""Row-level lineage for fact checking: the source file and row of every input to a published municipal document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonnewise.operators.frames import union_all
from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.picking import first_per_key
from tonnewise.plans.indicators.chargers import (
    PRECEDENCE_COLUMNS,
    parse_snapshot_records,
)
from tonnewise.plans.indicators.municipal import get_source_row_ids
from tonnewise.plans.inventory.cube import IS_TOTAL, read_inventory
from tonnewise.plans.originals.layouts import LAYOUTS, Layout
from tonnewise.plans.originals.refresh import REFRESH_TRANSPORT
from tonnewise.plans.originals.store import SourceStore
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import MUNICIPAL, NAMING, Naming, Transport
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.tables import read_table

SHEET_TABLES = (
    "territory_codes",
    "ev_shares",
    "car_registrations",
    "bicycle_lanes",
    "climate_plans",
    "council_rule",
)
CHARGER_TABLE = "charger_files"


def build_document_lineage(
    store: SourceStore, naming: Naming, transport: Transport
) -> DataFrame:
    """Return one row per municipal document (``name``) and upstream source table or list (``target``).

    ``file_id``, ``row_no``, ``file_path``, ``fetched_at`` and the raw ``source_place`` identify the row the document
    uses, even if its values are blank. All are null if no row is used. Rows are selected by the same code as in the
    report, which keeps the lineage consistent with it.
    """
    spark, data_dir = store.spark, store.data_dir
    registry = Registry.read(spark, data_dir, naming)
    source_row_ids = checkpointed(
        get_source_row_ids(
            spark, data_dir, read_inventory(spark, data_dir), registry, transport
        )
    )
    by_target = source_row_ids.unpivot("name", None, "target", "row_id")
    matched = join_skewed_lookup(
        by_target, _get_row_locations(store), ["row_id", "target"], "inner"
    ).drop("row_id")

    records = parse_snapshot_records(
        store.table(CHARGER_TABLE), [MUNICIPAL], transport.charger_snapshot, "place"
    )
    deduplicated = first_per_key(
        records, ["name"], *[f"{column} DESC" for column in PRECEDENCE_COLUMNS], "place"
    )
    chargers = source_row_ids.selectExpr("name", f"'{CHARGER_TABLE}' AS target").join(
        deduplicated.selectExpr("name", "file_id", "1 AS row_no", "place"),
        "name",
        "left",
    )
    files = broadcast_if_small(
        store.files().select("file_id", "file_path", "fetched_at")
    )
    lineage = join_skewed_lookup(matched.unionByName(chargers), files, ["file_id"])
    return lineage.unionByName(
        by_target.where("row_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "name",
        "target",
        "file_id",
        "row_no",
        "file_path",
        "fetched_at",
        "place AS source_place",
    )


def _get_row_locations(store: SourceStore) -> DataFrame:
    """Return the source file, row number and place name of every row that a document might use."""
    lineage_columns = ["row_id", "file_id", "row_no"]
    totals = store.table("emission_cube").where(IS_TOTAL)
    return union_all(
        [
            totals.selectExpr(
                "'emission_cube' AS target", *lineage_columns, "municipality AS place"
            ),
            store.table("territory_lists").selectExpr(
                "list_name AS target", *lineage_columns, "place"
            ),
            *[
                store.table(table).selectExpr(
                    f"'{table}' AS target", *lineage_columns, "place"
                )
                for table in SHEET_TABLES
            ],
        ]
    )


def report_lineage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport = REFRESH_TRANSPORT,
    naming: Naming = NAMING,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Import the providers' files to ``<output>/tables`` and write the document lineage to ``<output>/lineage``."""
    output_dir = resolve_output_folder(spark, output, "report_lineage")
    store = SourceStore(spark, f"{output_dir}/tables", layouts)
    store.apply(read_table(spark, data_dir, "original_files"))
    return write_table(
        build_document_lineage(store, naming, transport), f"{output_dir}/lineage"
    )
