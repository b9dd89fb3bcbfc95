"""Store token ids in ORC files sorted by document id.

ORC stores the ids with integer run-length encoding. Each stripe can be read by a separate task. Stripe
statistics, a row index and a Bloom filter on ``doc_id`` let a reader skip the row groups it does not need.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tonnewise.llm.blocks import round_up_block_count, count_text_bytes
from tonnewise.llm.tokenizing import PieceCache, load_tokenizer, build_word_fast_path
from tonnewise.operators.ordered import SlicedGroups
from tonnewise.sources.datasets import get_current_path, replace_dataset
from tonnewise.sources.folders import checkpointed

TOKEN_STORE_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
    task_bytes: int = 512 << 20,
) -> str:
    """Tokenize each text, append ``end_id`` and write a ``doc_id, n_tokens, ids`` row. Return the output path.

    Rows are sorted by ascending ``doc_id`` within and across files, nulls first. Rows with duplicate ids are all
    kept, ordered by a hash of their text. A null text is stored as just ``end_id``, and no text is truncated.
    Other columns are ignored, and empty input produces an empty store. The store in ``store_dir`` is replaced only
    after all files are written. Each task sorts and encodes up to roughly ``task_bytes`` of text and writes one file.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    cache = PieceCache(
        docs.sparkSession, _encode, tokenizer, *build_word_fast_path(tokenizer)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, piece_tokens, row_bounds in cache.portions(batches):
            token_bounds = piece_tokens.offsets.to_numpy()[row_bounds]
            ids = np.insert(piece_tokens.values.to_numpy(), token_bounds[1:], end_id)
            offsets = token_bounds + np.arange(len(token_bounds))
            id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": id_lists,
                }
            )

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    num_partitions = round_up_block_count(
        texts_df, count_text_bytes(texts_df) / task_bytes
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    writer = (
        sorted_df.mapInArrow(tokenize, TOKEN_STORE_SCHEMA)
        .write.format("orc")
        .options(**orc_options)
    )
    return replace_dataset(docs.sparkSession, writer, store_dir)


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the store, optionally for just a few ``doc_ids``. Filters on ``doc_id`` are pushed down to the indexes."""
    df = spark.read.schema(TOKEN_STORE_SCHEMA).orc(get_current_path(spark, store_dir))
    return df if doc_ids is None else df.where(col("doc_id").isin(list(doc_ids)))


def build_token_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Scan the store and return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids_crc32`` per row.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """
    # A task reads its split in file order, so these three fields order the rows even when doc ids are duplicated.
    row_position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    df = read_token_store(spark, store_dir).select(
        lit(0).alias("store"),
        "doc_id",
        row_position.alias("place"),
        size("ids").cast("long").alias("n_tokens"),
        _crc32(col("ids")).alias("ids_crc32"),
    )
    # SlicedGroups samples its input first, so checkpoint to avoid scanning all the token ids twice.
    offsets_df = (
        SlicedGroups.of(checkpointed(df), ["store"], ["doc_id", "place"])
        .with_running_sums(end="n_tokens")
        .rows
    )
    return offsets_df.selectExpr(
        "doc_id", "end - n_tokens AS start", "n_tokens", "ids_crc32"
    )


def _encode(
    strings: list[str],
    tokenizer: Tokenizer,
    plain: re.Pattern,
    spellings: dict[int, str],
) -> list[list[int]]:
    tokenize_word = tokenizer.model.tokenize
    return [
        (
            [token.id for token in tokenize_word(string.translate(spellings))]
            if plain.fullmatch(string)
            else tokenizer.encode(string, add_special_tokens=False).ids
        )
        for string in strings
    ]


def _crc32(ids: Column) -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_numpy())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, "long")(ids)
