"""Corpus table readers and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    get,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tonnewise.operators.tasks import ROWS_PER_TASK, repartition_by_keys

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MEMBER_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id, text, lang, source, n_chars`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quality labels for a subset of documents: ``doc_id`` and ``quality`` (1 means good)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def member_key() -> Column:
    """Build a ``MEMBER_KEY_TYPE`` key that distinguishes rows with duplicate or null ids. Sorts by id, nulls last."""
    return struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(MEMBER_KEY_TYPE)


def uniform(*seeds: Column) -> Column:
    """Return a pseudo-random number in (0, 1) that depends only on ``seeds``, so that retries are deterministic."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2.0**52


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return size(split_words(text)).cast("long")


def word_window_at(words: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` words from the 0-based index ``start``, padded with nulls past the end."""
    return [get(words, start + offset) for offset in range(width)]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def explode_copies(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Replicate each row ``copies`` times with a 0-based ``copy`` index. Large counts are split across tasks."""
    chunks_df = df.withColumn(
        "copy", explode(expr(f"sequence(0, copies - 1, {rows_per_task})"))
    )
    copy_indices = expr(f"sequence(copy, least(copy + {rows_per_task}, copies) - 1)")
    return repartition_by_keys(chunks_df, *chunks_df.columns).withColumn(
        "copy", explode(copy_indices)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array lambda call."""
    return transform(array(value), lambda x: func(x))[0]
