"""A Parquet table with one row per key that supports upserts and deletes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tonnewise.operators.frames import labels
from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.picking import last_per_key
from tonnewise.sources.datasets import list_complete_versions, label_of, save_version

COMPACTED = "compacted"

# Rows are sorted by the hash bucket of the first key column and stored in small pages to enable data skipping.
NUM_BUCKETS = 4096
PAGE_ROW_LIMIT = 256


class KeyedTable:
    """A merge-on-read table that writes each change as a labelled version containing only the changed rows.

    Reads keep the latest row per key, so write cost scales with the size of the change rather than the size
    of the table. Commits are atomic, and labels make them idempotent: a restarted job skips changes that
    were already applied. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.compact_after = compact_after
        self._versions = list_complete_versions(spark, folder)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return bool(self._versions)

    def applied(self) -> list[str]:
        """Return the labels of all applied changes, oldest first."""
        return [label for label in map(label_of, self._versions) if label != COMPACTED]

    def read(
        self, matching: DataFrame | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        Args:
            matching: key values to filter on; must include the first key column. Parquet statistics let the scan
                skip buckets with no matches, and if there are few values, non-matching rows are never shuffled.
            only: labels of the changes to read. Defaults to all changes.
        """
        versions = (
            self._live_versions()
            if only is None
            else [v for v in self._versions if label_of(v) in only]
        )
        if not versions:
            raise FileNotFoundError(f"no finished output in {self.folder}")
        reader = (
            self.spark.read.schema(self._schema)
            if self._schema
            else self.spark.read.option("mergeSchema", True)
        )
        df = reader.parquet(*[f"{self.folder}/{version}" for version in versions])
        if matching is not None:
            lookup_df = broadcast_if_small(
                matching.to(df.select(*matching.columns).schema).distinct()
            )
            buckets = labels(lookup_df.select(self._bucket()), "_bucket", NUM_BUCKETS)
            df = df.where(f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
            df = join_skewed_lookup(
                df, lookup_df, matching.columns, "left_semi"
            ).select(*df.columns)
        if len(versions) > 1:
            df = last_per_key(df, self.keys, "_change")
        return df.where("NOT _deleted").drop("_bucket", "_change", "_deleted")

    def upsert(
        self, df: DataFrame, label: str | None = None, deleted: str | None = None
    ) -> None:
        """Insert, update or delete rows by key.

        Args:
            df: the changed rows, at most one per key.
            label: idempotency key for the change; the call is a no-op if it has already been applied.
            deleted: name of a boolean column in ``df`` that flags the keys to delete.
        """
        if label in self.applied():
            return
        self._write(df, label, deleted)
        if len(self._live_versions()) > self.compact_after:
            self._write(self.read(), COMPACTED)

    def _bucket(self) -> Column:
        return pmod(F.hash(self.keys[0]), lit(NUM_BUCKETS)).alias("_bucket")

    def _write(
        self, df: DataFrame, label: str | None, deleted: str | None = None
    ) -> None:
        flagged_df = (
            df.withColumnRenamed(deleted, "_deleted")
            if deleted
            else df.selectExpr("*", "false AS _deleted")
        )
        change_df = flagged_df.select(
            "*", lit(len(self._versions)).alias("_change"), self._bucket()
        )
        sorted_df = change_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket"
        )
        writer = sorted_df.write.format("parquet").option(
            "parquet.page.row.count.limit", PAGE_ROW_LIMIT
        )
        self._versions.append(
            save_version(self.spark, writer, self.folder, label).rpartition("/")[2]
        )
        self._schema = change_df.schema

    def _live_versions(self) -> list[str]:
        compaction_indices = [
            i
            for i, version in enumerate(self._versions)
            if label_of(version) == COMPACTED
        ]
        return self._versions[max(compaction_indices, default=0) :]
