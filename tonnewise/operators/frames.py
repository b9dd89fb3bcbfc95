"""Small helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, explode, lit, sort_array

MAX_LABELS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and joins reuse its value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the expressions it needs, but never below a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def build_parameter_grid(spark: SparkSession, **axes: Sequence[str | int]) -> DataFrame:
    """Return the Cartesian product of a few fixed parameter values, with one column per keyword."""
    grid = spark.range(0, 1, 1, 1).drop("id")
    for name, values in axes.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid


def collect_distinct_values(rows: DataFrame, column: str) -> DataFrame:
    """Return one row with the sorted distinct values of a categorical column, for outputs that list them all."""
    return rows.agg(sort_array(collect_set(column)))


def labels(rows: DataFrame, column: str, limit: int = MAX_LABELS) -> list:
    """Collect the sorted distinct values of a categorical column that determines a job's schema or steps, e.g. years.

    Raises:
        ValueError: if there are more than ``limit`` values; the result is never silently truncated.
    """
    distinct_rows = (
        rows.select(column).distinct().orderBy(column).limit(limit + 1).collect()
    )
    if len(distinct_rows) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return [row[0] for row in distinct_rows]


def content_label(rows: DataFrame) -> str:
    """Return a short, order-independent fingerprint of a set of distinct rows, for change detection."""
    return rows.selectExpr(
        "count(*) || '-' || hex(coalesce(bit_xor(xxhash64(*)), 0))"
    ).first()[0]
