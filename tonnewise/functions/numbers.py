"""Parse numbers from spreadsheet text and round them for publication."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expr, rint, signum, when

from tonnewise.functions.text import quoted

InvalidValuePolicy = Literal["null", "zero", "fail"]

PADDED_NUMBER_PATTERN = (
    r"\A\p{IsWhite_Space}*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)"
    r"\p{IsWhite_Space}*+\z"
)

# Used to split a double into high and low parts that can be multiplied without rounding error (Dekker, 1971).
VELTKAMP_SPLIT_FACTOR = 2.0**27 + 1
MAX_EXACT_POWER_OF_TEN = 22


def _finite_or_null_sql(value_sql: str) -> str:
    # Zero times infinity is NaN. Spark's subexpression elimination evaluates the repeated expression once, in a
    # separate method, which keeps the generated code small enough to JIT-compile when a stage parses many columns.
    return f"nanvl({value_sql} + 0D * {value_sql}, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return expr(_finite_or_null_sql(quoted(column)))


def number(
    column: str,
    *,
    ignore_spaces: bool = False,
    dash_is_zero: bool = False,
    on_junk: InvalidValuePolicy = "null",
) -> Column:
    """Parse a string column as doubles.

    A value is valid if it is a finite decimal number, optionally padded with whitespace. A plain cast
    is too permissive: it would also accept ``NaN``, ``inf``, ``12f`` and hexadecimal notation.

    Args:
        column: name of the string column.
        ignore_spaces: remove ASCII spaces before parsing, as in ``41 250 000``.
        dash_is_zero: parse a value that is exactly ``-`` as 0.
        on_junk: how to handle invalid values. ``"zero"`` also applies to nulls; ``"fail"`` leaves them null.
    """
    # This is applied to a dozen columns at a time; a SQL string needs one JVM call rather than one per operator.
    return expr(number_sql(column, ignore_spaces, dash_is_zero, on_junk))


def number_sql(
    name: str,
    ignore_spaces: bool = False,
    dash_is_zero: bool = False,
    on_junk: InvalidValuePolicy = "null",
) -> str:
    """Build the SQL expression for ``number``. ``name`` may be a column or a lambda variable."""
    column_sql = quoted(name)
    text_sql = f"replace({column_sql}, ' ', '')" if ignore_spaces else column_sql
    # Fast path: if a value starts with 1-9 and ends with a digit, the cast accepts only decimals, so most skip the regex.
    value_sql = _finite_or_null_sql(f"""try_cast(
            IF({text_sql} >= '1' AND {text_sql} < ':' AND contains('0123456789', substring({text_sql}, -1)),
               {text_sql},
               get(regexp_extract_all({text_sql}, r'{PADDED_NUMBER_PATTERN}', 1), 0))
            AS DOUBLE)""")
    if dash_is_zero:
        value_sql = f"IF({column_sql} = '-', 0D, {value_sql})"
    sql_by_policy = {
        "null": value_sql,
        "zero": f"coalesce({value_sql}, 0D)",
        "fail": f"IF({column_sql} IS NULL, NULL, coalesce({value_sql}, raise_error('Not a number: ' || {column_sql})))",
    }
    return sql_by_policy[on_junk]


def round_scaled(value: Column, decimals: int | Column) -> Column:
    """Scale, round half to even and scale back. Used by the indicator reports.

    2.675 rounds to 2.68 and 2.665 rounds to 2.66.
    """
    if isinstance(decimals, int) and decimals < 0:
        return rint(value / 10.0**-decimals) * 10.0**-decimals
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_exactly(value: Column, decimals: int) -> Column:
    """Round to the decimal nearest to the double's exact binary value. Used by the sector reports.

    2.675 and 2.665 both round to 2.67. This differs from ``round_scaled`` only when the scaled value is exactly
    halfway between two integers. The tie is then broken by the exact floating-point error of the scaling.
    """
    if decimals <= 0:
        return bround(value, decimals)
    if decimals > MAX_EXACT_POWER_OF_TEN:
        raise ValueError(
            f"at most {MAX_EXACT_POWER_OF_TEN} decimals are supported, not {decimals}"
        )
    scale = 10.0**decimals
    scaled = value * scale
    (high, low), (scale_high, scale_low) = _split_double(value), _split_double(scale)
    error = (
        high * scale_high
        - scaled
        + low * scale_high
        + high * scale_low
        + low * scale_low
    )
    nearest = rint(scaled)
    rounded = when(
        F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) / 2)
    ).otherwise(nearest)
    return when(F.abs(scaled) < 2.0**53, rounded / scale).otherwise(value)


def _split_double[Double: (Column, float)](value: Double) -> tuple[Double, Double]:
    scaled = value * VELTKAMP_SPLIT_FACTOR
    high = scaled - (scaled - value)
    return high, value - high
