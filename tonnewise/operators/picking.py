"""Top-N selection and deduplication by key.

These functions are safe for heavily skewed keys: Spark rewrites a filter on ``row_number`` as a window group
limit and applies it in every task before the shuffle, so each task sends at most ``n`` rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, struct

from tonnewise.functions.text import quoted


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by the SQL sort expressions ``order_by``, numbered from 1 in ``rank_col``."""
    window_sql = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(order_by)}"
    )
    return df.selectExpr("*", f"row_number() OVER ({window_sql}) AS {rank_col}").where(
        f"{rank_col} <= {n}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. Nulls sort lowest."""
    return first_per_key(df, keys, *[f"{expression} DESC" for expression in order_by])


def deduplicate_by_name(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Keep the source sheet row with the lowest ``row_id`` for each non-null name, then drop ``row_id``."""
    return first_per_key(
        df.where(f"{name_col} IS NOT NULL"), [name_col], "row_id"
    ).drop("row_id")


def first_row_struct(*columns: str) -> Column:
    """Pack source sheet columns into a struct whose maximum is the row with the lowest ``row_id``."""
    return struct(bitwise_not("row_id").alias("precedence"), *columns)


def get_struct_row_id(row_struct: Column) -> Column:
    """Return the original ``row_id`` of a struct built by ``first_row_struct``."""
    return bitwise_not(row_struct["precedence"])
