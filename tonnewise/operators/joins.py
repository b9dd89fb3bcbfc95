"""Joins that tolerate skewed keys. A side is broadcast only after its size is known."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from tonnewise.operators.picking import deduplicate_by_name
from tonnewise.sources.folders import checkpointed

MAX_BROADCAST_ROWS = 50_000


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a materialized table of narrow rows is small enough to broadcast."""
    return stored.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and count a table of narrow rows, and add a broadcast hint only if it is small.

    Spark overestimates the size of an aggregate over a large table, and would shuffle the other side of the join
    before learning the actual size. A larger table is returned without the hint and uses a shuffle join.
    """
    checkpointed_df = checkpointed(df)
    return (
        broadcast(checkpointed_df)
        if is_broadcastable(checkpointed_df)
        else checkpointed_df
    )


def join_skewed_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle.
    A table that was just grouped by ``keys`` does not, as Spark would reuse its partitioning. Adding a hash to
    the join keys forces a new shuffle on both sides and provides a cheap leading sort key.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def filter_by_keys(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``known`` on all columns of ``known``. Rows are never duplicated.

    The distinct keys are counted first: if there are few, they are broadcast and ``rows`` is not shuffled.
    """
    return join_skewed_lookup(
        rows, broadcast_if_small(known.distinct()), known.columns, "left_semi"
    )


def join_by_name(
    df: DataFrame, lookup_df: DataFrame, first_only: bool, how: str = "left"
) -> DataFrame:
    """Join a ``lookup_df`` with one row per ``name`` to every row of ``df``, or only to the first row per name.

    Deduplicating removes key skew and partitions the rows by name, so that join needs no further shuffle.
    """
    return (
        deduplicate_by_name(df).join(lookup_df, "name", how)
        if first_only
        else join_skewed_lookup(df, lookup_df, ["name"], how)
    )


def left_join_all(
    df: DataFrame, key: str | list[str], tables: Iterable[DataFrame]
) -> DataFrame:
    """Left-join tables that all have one row per ``key``. The joins share a single partitioning."""
    for table in tables:
        df = df.join(table, key, "left")
    return df


def merge_by_key(sources: Iterable[DataFrame], key: str) -> DataFrame:
    """Return one row per ``key`` with the maximum of every other column across the sources, or null if it has no value.

    With one struct column per source whose leading field is the precedence, this deduplicates and joins all sources
    in a single shuffle. Map-side partial aggregation makes it safe for skewed keys in any source.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    return unioned.groupBy(key).agg(
        *[F.max(column).alias(column) for column in unioned.columns if column != key]
    )
