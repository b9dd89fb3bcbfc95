"""Test helpers for building small source tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tonnewise.settings import ALL, INVENTORY_YEARS
from tonnewise.sources.tables import SCHEMAS
from tonnewise.statements import build_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def at(iso_string: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, padding short tuples with nulls."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(
    data_dir: Path, base: Path | None = None, **tables: Iterable[Sequence]
) -> str:
    """Write every source table, appending the given rows to those in ``base``. Tables with no rows are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        if base:
            table = pa.concat_tables(
                [pq.read_table(base / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_cube_row(
    row_id: int,
    municipality: str,
    values: Sequence,
    region: str = "Provs län",
    sector: str = ALL,
    subsector: str = ALL,
    edition: int = 2026,
    published: str = "2026-06-15",
    received: str | None = None,
) -> tuple:
    """Build an inventory row with ``values`` in the most recent year columns and nulls in the earlier ones."""
    cells = [None] * (len(INVENTORY_YEARS) - len(values)) + [
        None if value is None else str(value) for value in values
    ]
    return (
        row_id,
        sector,
        subsector,
        region,
        municipality,
        *cells,
        edition,
        at(published),
        at(received or published),
    )


def run_reference_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(build_statement(name)).to_arrow_table()


def run_reference_sql_as_pandas(data_dir: str | Path, name: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, name).to_pandas()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to sorted tuples, comparing floats last so floating-point noise does not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    rows = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]
    return sorted(
        rows,
        key=lambda row: (
            ["" if isinstance(value, float) else repr(value) for value in row],
            [value for value in row if isinstance(value, float)],
        ),
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order. Doubles may differ by a relative or absolute ``tolerance``."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_float = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_float
                else a == b
            )
            assert is_equal, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by file scans during the last ``collect`` of ``df``."""

    def count_in_subtree(node) -> int:
        match node.getClass().getSimpleName():
            case "FileSourceScanExec":
                return node.metrics().apply("numOutputRows").value()
            case "AdaptiveSparkPlanExec":
                return count_in_subtree(node.executedPlan())
            case class_name if class_name.endswith("QueryStageExec"):
                return count_in_subtree(node.plan())
        return sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written during the last ``collect`` of ``df``."""

    def count_in_subtree(node) -> int:
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if class_name == "ShuffleExchangeExec"
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())
