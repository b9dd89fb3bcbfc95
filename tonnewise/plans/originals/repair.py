"""Reprocessing of quarantined files after their layout has been added or fixed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tonnewise.operators.joins import left_join_all
from tonnewise.plans.originals.layouts import LAYOUTS, Layout, moved_down
from tonnewise.plans.originals.store import SourceStore, field_rows, file_statuses
from tonnewise.sources.folders import resolve_output_folder
from tonnewise.sources.tables import read_table

# Workbook sources whose rows are interpreted by position, so they must never be read with a row offset.
FIXED_ROW_SOURCES = ("territory_codes", "bicycle_lanes", "national")

LAYOUTS_WITHOUT_COUNCILS = tuple(
    layout for layout in LAYOUTS if layout.source != "council_rule"
)
TOLERANT_LAYOUTS = (
    *LAYOUTS,
    *[
        moved_down(layout)
        for layout in LAYOUTS
        if not layout.is_csv and layout.source not in FIXED_ROW_SOURCES
    ],
)


def layout_repair_import(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_layouts: Sequence[Layout] = LAYOUTS_WITHOUT_COUNCILS,
    updated_layouts: Sequence[Layout] = TOLERANT_LAYOUTS,
) -> DataFrame:
    """Import the providers' files to ``output`` with ``initial_layouts``, then reprocess with ``updated_layouts``.

    By default the updated layouts add the council source and accept workbooks with one extra preamble row. Returns each
    file's status before and after, with the ``records``, ``cells`` and ``first_row`` stored for it in the tables.
    """
    output_dir = resolve_output_folder(spark, output, "source_tables")
    files = read_table(spark, data_dir, "original_files")
    initial_store, updated_store = (
        SourceStore(spark, output_dir, layouts)
        for layouts in (initial_layouts, updated_layouts)
    )
    initial_store.apply(files)
    old_statuses = file_statuses(initial_store.files()).selectExpr(
        "file_id", "source_name", "status AS old_status"
    )
    records = (
        field_rows(updated_store.apply(files))
        .groupBy("file_id", "target", "row_no")
        .count()
    )
    file_stats = records.groupBy("file_id").agg(
        expr("count(*) AS records"),
        expr("sum(count) AS cells"),
        expr("min(row_no) AS first_row"),
    )
    new_statuses = file_statuses(updated_store.files()).selectExpr(
        "file_id", "status AS new_status"
    )
    return left_join_all(old_statuses, "file_id", [new_statuses, file_stats]).fillna(
        0, ["records", "cells"]
    )
