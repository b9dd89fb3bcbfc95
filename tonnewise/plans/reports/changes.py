"""Value-level diff between two publications, for review before the new one goes live."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    from_json,
    get_json_object,
    inline,
    lit,
    map_values,
    map_zip_with,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType

from tonnewise.operators.frames import with_pushdown_barrier, union_all
from tonnewise.operators.tasks import run_concurrently
from tonnewise.plans.inventory.cube import read_inventory
from tonnewise.plans.reports.formats import FORMATS
from tonnewise.plans.reports.publish import publish_all_datasets
from tonnewise.sources.datasets import get_current_paths, write_table
from tonnewise.sources.folders import resolve_output_folder

PREVIOUS_PUBLICATION = datetime(2026, 7, 1, tzinfo=UTC)
# Absolute tolerance (inclusive) for treating two numbers as equal.
TOLERANCE = 1e-9


def compare_publications(
    spark: SparkSession, old_root: str, new_root: str
) -> DataFrame:
    """Diff the datasets in two output folders. A dataset missing from one side is treated as empty.

    A document on only one side yields an ``added`` or ``removed`` row with an empty ``path``. Otherwise there is one
    row per ``filled``, ``cleared`` or ``changed`` value, with missing map entries treated as null. The path is the
    field name and its map keys, joined by "/". Numeric values go in ``old_number`` and ``new_number``, and all others
    in ``old_text`` and ``new_text``, with arrays joined by "|".
    """
    old_paths, new_paths = (
        get_current_paths(spark, root, FORMATS) for root in (old_root, new_root)
    )
    if not (old_paths and new_paths):
        raise FileNotFoundError(
            f"no published dataset in {new_root if old_paths else old_root}"
        )
    return union_all(
        _diff_dataset(spark, dataset, old_paths.get(dataset), new_paths.get(dataset))
        for dataset in FORMATS
    )


def publication_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = PREVIOUS_PUBLICATION,
) -> DataFrame:
    """Publish from the inventory rows received before ``cutoff`` and from the full inventory, then diff the results.

    The publications are written under ``output`` as ``old`` and ``new``, and the diff as the ``changes`` table.
    """
    folder = resolve_output_folder(spark, output, "publication_changes")
    inventory = read_inventory(spark, data_dir)
    snapshots = {
        f"{folder}/old": inventory.where(col("received_at") < cutoff),
        f"{folder}/new": inventory,
    }
    run_concurrently(
        spark,
        lambda root: publish_all_datasets(
            spark, data_dir, root, inventory=snapshots[root]
        ),
        snapshots,
    )
    return write_table(compare_publications(spark, *snapshots), f"{folder}/changes")


def _diff_dataset(
    spark: SparkSession, dataset: str, old_path: str | None, new_path: str | None
) -> DataFrame:
    """Diff one dataset, joining documents by key as raw JSON lines and parsing only those whose text differs."""
    key, schema = FORMATS[dataset]

    def read_lines(path: str | None, side: str) -> DataFrame:
        return (
            spark.read.text(path or [])
            .select(get_json_object("value", f"$.{key}"), "value")
            .toDF("name", side)
        )

    pairs = (
        read_lines(old_path, "old")
        .join(read_lines(new_path, "new"), "name", "full")
        .where("old IS DISTINCT FROM new")
    )
    for side in ("old", "new"):
        pairs = with_pushdown_barrier(
            pairs, side, from_json(side, schema, {"mode": "FAILFAST"})
        )
    old, new = col("old"), col("new")
    fields = [(field.name, field.dataType) for field in StructType.fromDDL(schema)]
    value_changes = concat(
        *[
            _diff_values(lit(name), old[name], new[name], data_type)
            for name, data_type in fields
        ]
    )
    document_change = _change(lit(""), when(old.isNull(), "added").otherwise("removed"))
    changes = when(old.isNull() | new.isNull(), array(document_change)).otherwise(
        array_compact(value_changes)
    )
    return pairs.select(lit(dataset).alias("dataset"), "name", inline(changes))


def _diff_values(path: Column, old: Column, new: Column, data_type: DataType) -> Column:
    """Recursively diff ``old`` and ``new`` into an array with one change struct per leaf value, null if unchanged."""
    if isinstance(data_type, MapType):

        def diff_entry(key: Column, old_value: Column, new_value: Column) -> Column:
            return _diff_values(
                concat_ws("/", path, key), old_value, new_value, data_type.valueType
            )

        old_map, new_map = (
            coalesce(side, create_map().cast(data_type)) for side in (old, new)
        )
        return flatten(map_values(map_zip_with(old_map, new_map, diff_entry)))

    change_type = (
        when(old.isNull(), "filled").when(new.isNull(), "cleared").otherwise("changed")
    )
    if isinstance(data_type, NumericType):
        is_changed = ~old.eqNullSafe(new) & coalesce(
            F.abs(old - new) > TOLERANCE, lit(True)
        )
        return array(
            when(is_changed, _change(path, change_type, old_number=old, new_number=new))
        )
    if isinstance(data_type, ArrayType):
        old, new = array_join(old, "|"), array_join(new, "|")
    return array(
        when(
            ~old.eqNullSafe(new), _change(path, change_type, old_text=old, new_text=new)
        )
    )


def _change(path: Column, change_type: Column, **values: Column) -> Column:
    column_types = {
        "old_number": "double",
        "new_number": "double",
        "old_text": "string",
        "new_text": "string",
    }
    columns = [
        lit(values.get(name)).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return struct(path.alias("path"), change_type.alias("change"), *columns)
