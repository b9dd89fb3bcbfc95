"""Iterative proportional fitting of many tables at once (Deming and Stephan, 1940).

Row factors are derived from the table's column factors, so only the latter are carried between iterations. Rows are
salted into buckets of bounded size by a shuffle that several iterations reuse, so table size needs no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, pmod, xxhash64

from tonnewise.operators.frames import with_pushdown_barrier
from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.tasks import ROWS_PER_TASK
from tonnewise.sources.folders import checkpointed

# Spark replans a query after each of its shuffles, so the factors are checkpointed after this many iterations.
SWEEPS_PER_QUERY = 4


def balance_tables(
    df: DataFrame,
    targets: DataFrame,
    key: str,
    iterations: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Scale the rows and then the columns of each table toward their targets, ``iterations`` times.

    Args:
        df: rows with the table's ``key``, a ``cells`` array of non-negative values and a ``row_target``.
        targets: the ``column_targets`` array for each ``key``. Null or non-positive targets are skipped.
        key: the column that identifies a table.
        iterations: the number of times both scaling steps are applied; at least 1.
        rows_per_task: the approximate number of rows of one table per salt bucket.

    Returns:
        ``df`` with an added ``balanced`` array column.
    """
    if iterations < 1:
        raise ValueError(f"sweeps must be positive, not {iterations}")
    join_keys, columns = [key, "_part"], df.columns
    tables = (
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_task).alias("_parts"))
        .join(targets, key, "left")
    )
    salted = join_skewed_lookup(df, tables, [key]).withColumn(
        "_part", pmod(xxhash64(*columns), "_parts")
    )
    df = checkpointed(salted)

    scaled = _scale_rows(df, "cells")
    weighted_cells_sql = "zip_with(cells, _factors, (cell, factor) -> cell * factor)"
    for iteration in range(1, iterations):
        factors = _compute_column_factors(scaled, key)
        if iteration % SWEEPS_PER_QUERY == 0:
            factors = checkpointed(factors)
        scaled = _scale_rows(df.join(factors, join_keys), weighted_cells_sql)
    # Checkpoint because the final iteration's row factors are read twice.
    scaled = checkpointed(scaled.drop("_factors"))
    return scaled.join(_compute_column_factors(scaled, key), join_keys).selectExpr(
        *columns,
        "zip_with(cells, _factors, (cell, factor) -> cell * _row_factor * factor) AS balanced",
    )


def _scale_rows(df: DataFrame, cells_sql: str) -> DataFrame:
    factor_sql = f"try_divide(row_target, aggregate({cells_sql}, 0D, (total, cell) -> total + cell))"
    return with_pushdown_barrier(
        df, "_row_factor", expr(f"IF(row_target > 0, coalesce({factor_sql}, 1D), 1D)")
    )


def _compute_column_factors(scaled: DataFrame, key: str) -> DataFrame:
    """Compute the ``_factors`` that scale each table's columns to their targets, replicated per salt bucket."""
    cells = scaled.selectExpr("*", "posexplode(cells) AS (_position, _cell)")
    column_factors = cells.groupBy(key, "_parts", "_position").agg(
        expr(
            "try_divide(max(get(column_targets, _position)), sum(_cell * _row_factor)) AS factor"
        )
    )
    sorted_factors_sql = "sort_array(collect_list(struct(_position, IF(factor > 0, factor, 1D) AS factor)))"
    replicated = column_factors.selectExpr(
        "*", "explode(sequence(0, _parts - 1)) AS _part"
    )
    return replicated.groupBy(key, "_part").agg(
        expr(f"{sorted_factors_sql}.factor AS _factors")
    )
