"""Versioned datasets with atomic overwrite.

Each write goes to a new numbered subfolder (``v000001``, ``v000002``, ...), and the current version is the latest
one with a ``_SUCCESS`` marker. Readers therefore see either the old or the new version, never a partial write,
and an interrupted job is safe to rerun. For readers that do not use this library, the ``_CURRENT`` pointer file
next to the versions names the current subfolder. Nothing is ever deleted.

Related datasets are *published* together: a manifest in their parent folder records the current version of each,
so replacing the manifest commits all of them atomically. A publication can be rolled back.
"""

import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tonnewise.sources.folders import (
    read_json,
    list_subfolders,
    write_json,
    write_line_atomically,
)

VERSION_PATTERN = re.compile(r"v(\d{6,})(?:-.*)?")
POINTER_FILE = "_CURRENT"
MANIFEST_FILE = "_PUBLICATION.json"


def _parse_version_number(version: str) -> int:
    return int(VERSION_PATTERN.fullmatch(version).group(1))


def label_of(version: str) -> str:
    """Return the label of a version, or an empty string if it has none."""
    return version.partition("-")[2]


def list_complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the versions in ``folder`` that have a ``_SUCCESS`` marker, oldest first."""
    return sorted(
        filter(
            VERSION_PATTERN.fullmatch,
            list_subfolders(spark, folder, holding="_SUCCESS"),
        ),
        key=_parse_version_number,
    )


def _split_path(path: str) -> tuple[str, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return parent or ".", name


def _read_published_versions(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Read each dataset's published versions from the manifest in ``root``, oldest first."""
    return (read_json(spark, f"{root}/{MANIFEST_FILE}") or {}).get("versions", {})


def _read_publication_history(spark: SparkSession, root: str) -> list[list[str]]:
    """Read the names of the datasets replaced by each publication in ``root``, oldest first."""
    return (read_json(spark, f"{root}/{MANIFEST_FILE}") or {}).get("steps", [])


def _write_manifest(
    spark: SparkSession,
    root: str,
    published: dict[str, list[str]],
    history: list[list[str]],
) -> None:
    current_paths = {
        name: f"{name}/{versions[-1]}"
        for name, versions in published.items()
        if versions
    }
    write_json(
        spark,
        f"{root}/{MANIFEST_FILE}",
        {"current": current_paths, "versions": published, "steps": history},
    )


def _get_visible_versions(
    spark: SparkSession, root: str, names: Collection[str]
) -> dict[str, list[str]]:
    published = _read_published_versions(spark, root)
    unpublished = {
        name: list_complete_versions(spark, f"{root}/{name}")
        for name in names
        if name not in published
    }
    return {name: (published | unpublished)[name] for name in names}


def get_current_paths(
    spark: SparkSession, root: str, names: Collection[str]
) -> dict[str, str]:
    """Return the current path of each named dataset found in ``root``. Published ones form a consistent snapshot."""
    visible_versions = _get_visible_versions(spark, root, names)
    return {
        name: f"{root}/{name}/{versions[-1]}"
        for name, versions in visible_versions.items()
        if versions
    }


def get_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version of the dataset in ``folder``."""
    root, name = _split_path(folder)
    paths = get_current_paths(spark, root, [name])
    if not paths:
        raise FileNotFoundError(f"no finished output in {folder}")
    return paths[name]


def get_current_label(spark: SparkSession, folder: str) -> str | None:
    """Return the label of a dataset's current version, or ``None`` if it has no version yet."""
    root, name = _split_path(folder)
    versions = _get_visible_versions(spark, root, [name])[name]
    return label_of(versions[-1]) if versions else None


def save_version(
    spark: SparkSession, writer: DataFrameWriter, folder: str, label: str | None = None
) -> str:
    """Save a new version, numbered after all existing ones (including incomplete writes), and return its path."""
    version_numbers = map(
        _parse_version_number,
        filter(VERSION_PATTERN.fullmatch, list_subfolders(spark, folder)),
    )
    path = f"{folder}/v{max(version_numbers, default=0) + 1:06d}" + (
        f"-{label}" if label else ""
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(path)
    return path


def _commit_versions(spark: SparkSession, paths: Collection[str]) -> None:
    """Commit saved versions through the manifest if it lists their dataset, otherwise through the pointer file."""
    versions_by_root = defaultdict(dict)
    for folder, version in map(_split_path, paths):
        root, name = _split_path(folder)
        versions_by_root[root][name] = version
    for root, new_versions in versions_by_root.items():
        published = _read_published_versions(spark, root)
        if manifest_updates := {
            name: [*published[name], new_versions[name]]
            for name in new_versions
            if name in published
        }:
            _write_manifest(
                spark,
                root,
                published | manifest_updates,
                [*_read_publication_history(spark, root), sorted(manifest_updates)],
            )
        for name, version in new_versions.items():
            # Also update any pointer file that predates the dataset's first publication, so it does not go stale.
            if name not in manifest_updates or POINTER_FILE in list_subfolders(
                spark, f"{root}/{name}"
            ):
                write_line_atomically(spark, f"{root}/{name}/{POINTER_FILE}", version)


def replace_dataset(
    spark: SparkSession, writer: DataFrameWriter, folder: str, label: str | None = None
) -> str:
    """Save and commit a new version, and return its path."""
    path = save_version(spark, writer, folder, label)
    _commit_versions(spark, [path])
    return path


@contextmanager
def publishing(
    spark: SparkSession, root: str, folders: Collection[str], label: str | None = None
) -> Iterator[Callable[[DataFrameWriter, str], str]]:
    """Yield a function that stages a new version of one of the ``folders`` and returns its path.

    Staged versions are invisible to readers until the block exits without an error, when they are committed
    atomically. Other datasets in the manifest of ``root`` are unaffected. A folder outside ``root`` is treated as a
    standalone dataset. Concurrent publishers are not supported.
    """
    names = [
        name for parent, name in map(_split_path, folders) if parent == root.rstrip("/")
    ]
    published = _read_published_versions(spark, root)
    if not published.keys() >= set(names):
        _write_manifest(
            spark,
            root,
            published | _get_visible_versions(spark, root, names),
            _read_publication_history(spark, root),
        )
    staged_paths = {}

    def stage_version(writer: DataFrameWriter, folder: str) -> str:
        staged_paths[folder] = save_version(spark, writer, folder, label)
        return staged_paths[folder]

    yield stage_version
    _commit_versions(spark, staged_paths.values())


def roll_back(spark: SparkSession, root: str) -> dict[str, str]:
    """Atomically roll back the last publication in ``root`` and return the restored path of each of its datasets.

    Fails without making changes if any of them no longer has its previous version. Rolled-back versions stay on
    disk and expire after the next publication.
    """
    published = _read_published_versions(spark, root)
    history = _read_publication_history(spark, root)
    if not history:
        raise FileNotFoundError(f"no publication to roll back in {root}")
    previous_versions = {name: published[name][:-1] for name in history[-1]}
    for name, versions in previous_versions.items():
        if not versions or versions[-1] not in list_complete_versions(
            spark, f"{root}/{name}"
        ):
            raise FileNotFoundError(
                f"{root}/{name} has no earlier version to go back to"
            )
    _write_manifest(spark, root, published | previous_versions, history[:-1])
    for name, versions in previous_versions.items():
        if POINTER_FILE in list_subfolders(spark, f"{root}/{name}"):
            write_line_atomically(spark, f"{root}/{name}/{POINTER_FILE}", versions[-1])
    return get_current_paths(spark, root, previous_versions)


def expired_paths(spark: SparkSession, folder: str, keep: int = 2) -> list[str]:
    """List the paths of versions older than the current one, excluding the last ``keep`` visible versions.

    These are safe to delete, whereas newer versions may still be in progress. A folder with no pointer file or
    manifest entry holds incremental changes, which never expire.
    """
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    root, name = _split_path(folder)
    entries = list_subfolders(spark, folder)
    retained = _get_visible_versions(spark, root, [name])[name][-keep:]
    if not retained or not (
        POINTER_FILE in entries or name in _read_published_versions(spark, root)
    ):
        return []
    candidates = [
        entry
        for entry in entries
        if VERSION_PATTERN.fullmatch(entry) and entry not in retained
    ]
    return [
        f"{folder}/{version}"
        for version in candidates
        if _parse_version_number(version) < _parse_version_number(retained[-1])
    ]


def write_table(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Write a new version of a Parquet table and read it back."""
    spark = df.sparkSession
    path = replace_dataset(
        spark, df.write.format("parquet").partitionBy(*partition_by), folder, label
    )
    return spark.read.schema(df.schema).parquet(path)


def read_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the Parquet table that ``write_table`` wrote to ``folder``."""
    return spark.read.parquet(get_current_path(spark, folder))


def json_writer(df: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 JSON Lines writer that keeps null fields and writes ISO dates."""
    return df.write.format("json").option("ignoreNullFields", False)


def write_documents(df: DataFrame, folder: str) -> DataFrame:
    """Write a new version of a JSON dataset and read it back."""
    spark = df.sparkSession
    return read_documents_at(
        spark, replace_dataset(spark, json_writer(df), folder), df.schema
    )


def read_documents(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the current version of the JSON dataset in ``folder``."""
    return read_documents_at(spark, get_current_path(spark, folder), schema)


def read_documents_at(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a specific version of a JSON dataset, failing on malformed records."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that includes a header row and writes nulls as empty fields."""
    return df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv(df: DataFrame, folder: str) -> str:
    """Write a new version of a CSV dataset and return its path."""
    return replace_dataset(df.sparkSession, csv_writer(df), folder)
