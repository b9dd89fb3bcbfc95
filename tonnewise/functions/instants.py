"""UTC date and time bucketing for timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    quarter,
    year,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def time_slot(timestamp_col: str, slot_micros: int) -> Column:
    """Return the index of the fixed-length time slot containing the timestamp, counted from the Unix epoch."""
    micros_sql = f"unix_micros({timestamp_col})"
    return expr(f"({micros_sql} - pmod({micros_sql}, {slot_micros})) DIV {slot_micros}")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(time_slot(timestamp_col, MICROS_PER_DAY).cast("int"))


def utc_quarter(timestamp_col: str) -> Column:
    """Return the UTC quarter of a timestamp column as a string that sorts chronologically, such as ``2026Q3``."""
    day = utc_day(timestamp_col)
    return concat(
        lpad(year(day).cast("string"), 4, "0"), lit("Q"), quarter(day).cast("string")
    )
