"""Regenerate all six published datasets, or a subset, in one run.

Every dataset is written and validated by reading it back, then all are committed atomically. During a run, or after
a failed one, readers see the complete previous publication.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tonnewise.operators.frames import union_all
from tonnewise.operators.tasks import run_concurrently
from tonnewise.plans.inventory.cube import (
    HAS_LEVEL,
    IS_SUBTOTAL,
    IS_TOTAL,
    LEVEL_SQL,
    SERIES_KEYS,
    VERSION_COLUMNS,
    get_tonnes_columns,
    collect_main_sectors,
    read_inventory,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.plans.reports import national, sectors, territories
from tonnewise.settings import (
    HORIZON,
    LEVELS,
    MUNICIPAL,
    NAMING,
    NATIONAL,
    NATIONAL_YEARS,
    REGIONAL,
    TRANSPORT,
    Horizon,
    Naming,
    NationalYears,
    Transport,
)
from tonnewise.sources.datasets import (
    json_writer,
    read_documents_at,
    publishing,
    write_table,
)
from tonnewise.sources.folders import (
    checkpointed,
    resolve_output_folder,
    scratch_folder,
)
from tonnewise.sources.tables import read_table

log = logging.getLogger(__name__)

# The field that holds the territory name in each level's indicator report.
NAME_FIELDS = {MUNICIPAL: "name", REGIONAL: "region", NATIONAL: "country"}


@dataclass(frozen=True)
class Dataset:
    """A dataset to publish. ``documents`` builds it and optionally takes the number of decimal places."""

    name: str
    level: str
    folder: str
    name_field: str
    documents: Callable[..., DataFrame]


def publish_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    levels: Sequence[str] = LEVELS,
    decimals: int | None = None,
    output_path: str | None = None,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
    transport: Transport = TRANSPORT,
    inventory: DataFrame | None = None,
    responses: DataFrame | None = None,
    national_years: NationalYears = NATIONAL_YEARS,
) -> DataFrame:
    """Publish the indicator and sector reports for each level, and return a summary of what was written.

    Args:
        spark: the Spark session.
        data_dir: the folder containing the source tables.
        output: the output root, with one subfolder per dataset.
        levels: the levels to publish.
        decimals: decimal places for all datasets; by default each uses its own.
        output_path: overrides the indicator report's output folder; only valid with a single level.
        horizon: years and reduction rate for the outlooks.
        naming: the code and name conventions used by the sources.
        transport: the charger snapshot, and the years and unit of the car shares.
        inventory: overrides the inventory in ``data_dir``, e.g. with a merged one; must include the tonnes columns.
        responses: overrides the knowledge base responses in ``data_dir``.
        national_years: the years covered by the national report.
    """
    levels = validate_levels(levels, output_path)
    root = resolve_output_folder(spark, output, "datasets")
    registry = Registry.read(spark, data_dir, naming)
    inventory = read_inventory(spark, data_dir) if inventory is None else inventory

    def build_national_documents(folder: str, *rounding_args: int) -> DataFrame:
        entity_responses = (
            read_table(spark, data_dir, "entity_responses")
            if responses is None
            else responses
        )
        cells = read_table(spark, data_dir, "sheet_cells")
        return national.national_documents(
            cells, entity_responses, folder, *rounding_args, years=national_years
        )

    def build_dataset(level: str, totals: DataFrame) -> Dataset:
        name = f"{level}_report"
        folder = output_path or f"{root}/{name}"
        builders = {
            MUNICIPAL: partial(
                territories.municipal_documents,
                spark,
                data_dir,
                totals,
                registry,
                horizon,
                transport,
            ),
            REGIONAL: partial(
                territories.regional_documents,
                spark,
                data_dir,
                totals,
                registry,
                horizon,
                transport,
            ),
            NATIONAL: partial(build_national_documents, folder),
        }
        return Dataset(name, level, folder, NAME_FIELDS[level], builders[level])

    with _stage_inventory_rows(inventory, levels) as staged:
        indicator_datasets = [
            build_dataset(level, staged.where("is_total")) for level in levels
        ]
        return _publish(
            spark,
            root,
            indicator_datasets
            + _build_sector_datasets(inventory, staged, levels, root),
            decimals,
        )


def publish_sector_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    levels: Sequence[str] = LEVELS,
    decimals: int | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Publish only the sector reports, which depend solely on the inventory.

    ``output_path`` overrides the output folder when a single level is published.
    """
    levels = validate_levels(levels, output_path)
    root = resolve_output_folder(spark, output, "datasets")
    inventory = read_inventory(spark, data_dir)
    with _stage_inventory_rows(inventory, levels) as staged:
        return _publish(
            spark,
            root,
            _build_sector_datasets(inventory, staged, levels, root, output_path),
            decimals,
        )


def validate_levels(levels: Sequence[str], output_path: str | None) -> list[str]:
    """Return the requested levels in canonical order, raising ``ValueError`` if the selection is invalid."""
    if not levels or not set(levels) <= set(LEVELS):
        raise ValueError(f"levels must be one or more of {LEVELS}, not {levels!r}")
    if output_path and len(set(levels)) > 1:
        raise ValueError("an output path can only be given with a single level")
    return [level for level in LEVELS if level in levels]


@contextmanager
def _stage_inventory_rows(
    inventory: DataFrame, levels: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the inventory's totals and sector subtotals with ``level`` and ``is_total`` columns added.

    With multiple levels, the large table is parsed once and staged so that each dataset reads only its own partition.
    """
    subtotals = inventory.where(f"{IS_SUBTOTAL} AND {HAS_LEVEL}").selectExpr(
        *SERIES_KEYS,
        "edition",
        *VERSION_COLUMNS,
        *get_tonnes_columns(inventory),
        LEVEL_SQL,
        f"{IS_TOTAL} AS is_total",
    )
    with scratch_folder(inventory.sparkSession) as staging_dir:
        yield (
            write_table(subtotals, staging_dir, partition_by=["level", "is_total"])
            if len(levels) > 1
            else subtotals
        )


def _build_sector_datasets(
    inventory: DataFrame,
    staged: DataFrame,
    levels: Sequence[str],
    root: str,
    output_path: str | None = None,
) -> list[Dataset]:
    all_sectors = checkpointed(collect_main_sectors(inventory)).scalar()

    def build_dataset(level: str) -> Dataset:
        name = f"{level}_sector_report"
        builder = partial(
            sectors.sector_documents,
            staged.where(f"level = '{level}' AND NOT is_total"),
            level,
            all_sectors,
        )
        return Dataset(name, level, output_path or f"{root}/{name}", "name", builder)

    return [build_dataset(level) for level in levels]


def _publish(
    spark: SparkSession, root: str, datasets: Sequence[Dataset], decimals: int | None
) -> DataFrame:
    with publishing(spark, root, [dataset.folder for dataset in datasets]) as save:
        return union_all(
            run_concurrently(
                spark,
                lambda dataset: _write_and_validate(dataset, decimals, save),
                datasets,
            )
        )


def _write_and_validate(
    dataset: Dataset, decimals: int | None, save: Callable[[DataFrameWriter, str], str]
) -> DataFrame:
    documents = dataset.documents() if decimals is None else dataset.documents(decimals)
    written = read_documents_at(
        documents.sparkSession,
        save(json_writer(documents), dataset.folder),
        documents.schema,
    )
    # Reading the output back validates it: a missing folder or any malformed JSON line fails the read.
    summary = checkpointed(
        written.selectExpr(
            f"'{dataset.name}' AS dataset",
            f"'{dataset.level}' AS level",
            "count(*) AS documents",
            f"min({dataset.name_field}) AS first_name",
            f"max({dataset.name_field}) AS last_name",
        )
    )
    if not summary.first().documents:
        log.warning("%s has no documents (%s)", dataset.name, dataset.folder)
    return summary
