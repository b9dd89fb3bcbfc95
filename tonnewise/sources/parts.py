"""A manifest-based Parquet table that appends each change as a new part without rewriting existing data."""

from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.sources.datasets import list_complete_versions, save_version
from tonnewise.sources.folders import is_file, read_json, list_subfolders, write_json

MANIFEST_FILE = "_PARTS.json"
PARTS, WITHDRAWN = "parts", "withdrawn"

# Once a table has this many parts, it should be rewritten rather than appended to.
MAX_PARTS = 64


@dataclass(frozen=True)
class ManifestTable:
    """A snapshot of a table, as described by its manifest when it was opened.

    The manifest is replaced atomically, and a single writer is assumed. Without a manifest, the table falls back
    to its latest complete version or, if there are no ``parts`` at all, to the data at its path.

    Attributes:
        parts: subfolders that contain the data files.
        withdrawn: subfolder with the keys of soft-deleted rows (tombstones), if any.
        notes: table metadata recorded by the last commit.
        retired: subfolders made obsolete by each commit.
    """

    spark: SparkSession
    folder: str
    parts: list[str]
    withdrawn: str | None = None
    notes: dict = field(default_factory=dict)
    retired: list[list[str]] = field(default_factory=list)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the current snapshot of the table in ``folder``. Uncommitted and later writes do not affect it."""
        manifest = read_json(spark, f"{folder}/{MANIFEST_FILE}")
        return (
            cls(spark, folder, **manifest)
            if manifest
            else cls(spark, folder, list_complete_versions(spark, folder)[-1:])
        )

    @property
    def path(self) -> str:
        """The glob pattern that matches all parts."""
        return (
            f"{self.folder}/{{{','.join(self.parts)}}}" if self.parts else self.folder
        )

    def read(
        self, schema: str, reader: DataFrameReader | DataStreamReader | None = None
    ) -> DataFrame:
        """Read the table, excluding soft-deleted rows. Columns missing from a part are read as null."""
        reader = reader or self.spark.read
        if not self.withdrawn:
            return reader.schema(schema).parquet(self.path)
        tombstones_df = self.spark.read.parquet(f"{self.folder}/{self.withdrawn}")
        output_schema = StructType.fromDDL(schema)
        read_schema = StructType(
            [
                *output_schema,
                *[
                    key
                    for key in tombstones_df.schema
                    if key.name not in output_schema.names
                ],
            ]
        )
        return join_skewed_lookup(
            reader.schema(read_schema).parquet(self.path),
            tombstones_df,
            tombstones_df.columns,
            "left_anti",
        ).select(*output_schema.names)

    def extend(
        self, df: DataFrame, tombstones_df: DataFrame | None = None, **notes
    ) -> None:
        """Append ``df`` as a new part and replace the set of soft-deleted keys with ``tombstones_df``."""
        self._commit(self.parts, df, tombstones_df, notes)

    def rewrite(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df`` as its only part."""
        self._commit([], df, None, notes)

    def expired_paths(self, keep: int = 2) -> list[str]:
        """Return the subfolders that are not referenced by any of the last ``keep`` snapshots."""
        expired_by_commit = self.retired[: max(len(self.retired) - keep + 1, 0)]
        return [
            f"{self.folder}/{name}"
            for subfolders in expired_by_commit
            for name in subfolders
        ]

    def _commit(
        self,
        retained_parts: list[str],
        df: DataFrame,
        tombstones_df: DataFrame | None,
        notes: dict,
    ) -> None:
        entries = list_subfolders(self.spark, self.folder)
        if is_file(self.spark, self.folder) or any(
            name.endswith(".parquet") or "=" in name for name in entries
        ):
            raise FileExistsError(
                f"{self.folder} was written by another tool, and a list of parts would hide its rows"
            )
        parts = [*retained_parts, self._save(df, PARTS)]
        tombstones_path = (
            None if tombstones_df is None else self._save(tombstones_df, WITHDRAWN)
        )
        retired = [
            *self.retired,
            [
                name
                for name in (*self.parts, self.withdrawn)
                if name and name not in parts
            ],
        ]
        manifest = {
            "parts": parts,
            "withdrawn": tombstones_path,
            "notes": notes,
            "retired": retired,
        }
        write_json(self.spark, f"{self.folder}/{MANIFEST_FILE}", manifest)

    def _save(self, df: DataFrame, subfolder: str) -> str:
        path = save_version(
            self.spark, df.write.format("parquet"), f"{self.folder}/{subfolder}"
        )
        return path.removeprefix(f"{self.folder}/")
