"""Helpers for running streaming queries with exactly-once semantics.

Offsets and state are stored in ``<folder>/checkpoint``. On restart, Spark replays the uncommitted micro-batch with
the same rows and label, and ``KeyedTable`` skips labels it has already applied. Each micro-batch is always evaluated
exactly once, even if the tables skip it, because evaluating it is what commits the stream's state.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from tonnewise.session import create_isolated_session
from tonnewise.sources.folders import scratch_folder
from tonnewise.sources.keyed_table import KeyedTable

FILES_PER_BATCH = 1000

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Create a session with the RocksDB state store, for streams whose per-row state would not fit on the heap."""
    return create_isolated_session(
        spark,
        {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER},
    )


def deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key`` within each Arrow batch, without a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however late duplicates arrive. Rows with the same key are assumed identical.

    Spark's streaming deduplication shuffles every duplicate to the task that holds the state for its key. Map-side
    deduplication runs first to limit skew when a faulty producer repeats a row millions of times.
    """
    return deduplicate_within_arrow_batches(stream_df, key).dropDuplicates([key])


def run_available_batches(
    stream_df: DataFrame,
    folder: str,
    apply_batch: Callable[[DataFrame, str], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call ``apply_batch(prepare(batch_df), label)`` for each micro-batch until all available data is processed.

    The prepared batch is staged as Parquet and read back in the main session, so it can be reused and its joins
    benefit from adaptive query execution.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as staging_dir:
            prepared_df = prepare(batch_df)
            prepared_df.write.parquet(f"{staging_dir}/batch")
            apply_batch(
                spark.read.schema(prepared_df.schema).parquet(f"{staging_dir}/batch"),
                f"batch{batch_id}",
            )

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(process_batch)
    writer.trigger(availableNow=True).start().awaitTermination()


def filter_new_or_newer_rows(
    updates_df: DataFrame, table: KeyedTable, order_cols: Sequence[str]
) -> DataFrame:
    """Return the updates whose key is not in ``table`` or that are newer than the stored row by ``order_cols``.

    ``updates_df`` must have at most one row per key.
    """
    if not table.exists():
        return updates_df
    stored_df = table.read(matching=updates_df.select(*table.keys)).select(
        *table.keys, struct(*order_cols).alias("_held")
    )
    is_newer = isnull("_held") | (struct(*order_cols) > col("_held"))
    return (
        updates_df.join(stored_df, table.keys, "left")
        .where(is_newer)
        .select(*updates_df.columns)
    )
