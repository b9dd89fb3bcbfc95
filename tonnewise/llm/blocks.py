"""Partitioning of rows into similarly sized blocks, each processed by a task as one Arrow table."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from math import ceil
from typing import Self

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tonnewise.llm.corpus import text_or_empty
from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.tasks import get_shuffle_partitions
from tonnewise.sources.folders import checkpointed

# Target bytes of text per block. A task needs roughly 30 times this much memory.
BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that empty texts also count towards the block size.
ROW_BYTES = 16


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its upstream shuffle files, which are no longer needed for recovery.

    Spark otherwise keeps these files until the next JVM garbage collection, so disk usage would accumulate across
    the phases of a long job. Cleanup is best effort: if it fails, e.g. because an executor is lost, the job continues.
    """
    checkpointed_df = checkpointed(df)
    with suppress(Py4JError):
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


@dataclass(frozen=True)
class Blocks:
    """Rows partitioned by their ``block`` id. All passes over them within one query reuse the same shuffle."""

    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: Column, min_blocks: float) -> Self:
        """Partition rows by a hash ``key`` into at least ``min_blocks`` blocks, spread evenly across partitions."""
        return cls.exactly(df, key, round_up_block_count(df, min_blocks))

    @classmethod
    def of_documents(
        cls, df: DataFrame, key: Column, block_bytes: int
    ) -> tuple[Self, int]:
        """Partition rows by a hash ``key`` into blocks of about ``block_bytes`` of ``text``; also return total bytes.

        To avoid skew, rows of a hot key (one with enough duplicates to fill a block) are distributed individually.
        """
        keyed_df = df.withColumn("key", key)
        row_bytes = octet_length(text_or_empty()) + ROW_BYTES
        key_stats_df = keyed_df.groupBy("key").agg(
            F.sum(row_bytes).alias("bytes"), count("*").alias("copies")
        )
        is_hot_key = f"copies > 1 AND bytes > {block_bytes}"
        total_bytes, num_hot_keys = key_stats_df.selectExpr(
            "coalesce(sum(bytes), 0)", f"count_if({is_hot_key})"
        ).first()
        if num_hot_keys:
            hot_keys_df = broadcast_if_small(
                key_stats_df.where(is_hot_key).select("key")
            )
            # Duplicates differ only by position, so checkpoint their new keys: retries must partition them identically.
            hot_rows_df = join_skewed_lookup(
                keyed_df, hot_keys_df, ["key"], "left_semi"
            )
            hot_rows_df = checkpointed(
                hot_rows_df.withColumn("key", xxhash64(monotonically_increasing_id()))
            )
            keyed_df = join_skewed_lookup(
                keyed_df, hot_keys_df, ["key"], "left_anti"
            ).unionByName(hot_rows_df)
        return (
            cls(
                cls.of(keyed_df, col("key"), total_bytes / block_bytes).rows.drop("key")
            ),
            total_bytes,
        )

    @classmethod
    def exactly(cls, df: DataFrame, key: Column, num_blocks: int) -> Self:
        """Partition rows by a hash ``key`` into ``num_blocks`` blocks, regardless of the partition count."""
        return cls.addressed(
            df.withColumn("block", pmod(key, lit(num_blocks)).cast("int"))
        )

    @classmethod
    def addressed(cls, df: DataFrame) -> Self:
        """Repartition rows by their existing ``block`` column."""
        return cls(df.repartitionById(get_shuffle_partitions(df), "block"))

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the rows of each block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda table: func(table), schema
        )

    def each_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup the rows with ``other_df`` on ``block`` and apply ``func`` to each pair of groups."""
        cogrouped = self.rows.groupBy("block").cogroup(
            self.addressed(other_df).rows.groupBy("block")
        )
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def round_up_block_count(df: DataFrame, min_blocks: float) -> int:
    """Round ``min_blocks`` up to a positive multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(df)
    return num_partitions * max(ceil(min_blocks / num_partitions), 1)
