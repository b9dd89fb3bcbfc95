"""Convert spreadsheet cells (``row_no, col_no, cell``) to records with named columns.

``sheet_keys`` are the columns that identify a sheet. Headers are resolved per sheet, so the same header may
appear at different column positions in different sheets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from tonnewise.functions.text import quoted
from tonnewise.operators.joins import join_skewed_lookup

IS_YEAR = r"cell RLIKE r'\A[0-9]{4}\z'"

IDS_PER_SHEET = 50_000_000


def sheet_row_id_sql(is_second_sheet: str = "false") -> str:
    """Build SQL for a deterministic id that sorts by ``file_id``, sheet and ``row_no``, for up to two sheets per file."""
    return f"(2 * file_id + int({is_second_sheet})) * {IDS_PER_SHEET} + row_no"


def group_cells_by_row(cells: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Collect each row into the map ``cells`` from column number to text. A workbook has at most 16,384 columns."""
    cell_map_sql = "map_from_entries(collect_list(struct(col_no, cell))) AS cells"
    return cells.groupBy(*sheet_keys, "row_no").agg(expr(cell_map_sql))


def merge_header_rows(left_row: int, right_row: int, first_right_column: int) -> Column:
    """Return each column's header row number, for a sheet whose left and right headers are in different rows."""
    return expr(f"IF(col_no < {first_right_column}, {left_row}, {right_row})")


def find_header_columns(
    header_cells: DataFrame, sheet_keys: Sequence[str]
) -> DataFrame:
    """Return the ``col_no`` of each ``header`` per sheet, using the leftmost column for duplicate headers."""
    return header_cells.groupBy(*sheet_keys, col("cell").alias("header")).agg(
        F.min("col_no").alias("col_no")
    )


def find_year_headers(header_cells: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Return the ``col_no`` of each ``year`` per sheet, from the headers that are exactly four digits."""
    year_headers_df = find_header_columns(header_cells.where(IS_YEAR), sheet_keys)
    return year_headers_df.selectExpr(
        *sheet_keys, "try_cast(header AS INT) AS year", "col_no"
    )


def extract_sheet_records(
    cells: DataFrame,
    sheet_keys: Sequence[str],
    header_row: Column | int,
    by_header: Mapping[str, str],
    by_position: Mapping[int, str] | None = None,
    first_row: Column | int | None = None,
    last_row: Column | int | None = None,
) -> DataFrame:
    """Return one record per data row with at least one cell. Text is unchanged; a missing header or cell gives null.

    Args:
        cells: the cells of one or more sheets.
        sheet_keys: the columns that identify a sheet.
        header_row: the row with the column names. As an expression it may depend on the sheet or the column.
        by_header: mapping from header text to output column name.
        by_position: mapping from column number to output column name, regardless of the header.
        first_row: first data row; defaults to the row below the header.
        last_row: last data row, used to exclude a footer.
    """
    by_position = by_position or {}
    row_no = col("row_no")
    header_row = lit(header_row)
    output_names = [*by_position.values(), *by_header.values()]
    index_by_position = expr(
        f"nullif(array_position(array({', '.join(map(str, by_position))}), col_no), 0)"
    )
    index_by_header = array_position(lit(list(by_header)), col("header")) + len(
        by_position
    )

    header_cells = cells.where(
        (row_no == header_row)
        & col("cell").isin(*by_header)
        & index_by_position.isNull()
    )
    index_lookup_df = find_header_columns(header_cells, sheet_keys).select(
        *sheet_keys, "col_no", index_by_header.alias("_slot")
    )
    data_cells = cells.where(
        row_no > header_row if first_row is None else row_no >= first_row
    )
    if last_row is not None:
        data_cells = data_cells.where(row_no <= last_row)
    indexed_df = join_skewed_lookup(
        data_cells, index_lookup_df, [*sheet_keys, "col_no"]
    ).withColumn("_slot", coalesce(index_by_position, "_slot"))
    # Collect only the requested cells, so record size depends on the output columns rather than the sheet width.
    records_df = indexed_df.groupBy(*sheet_keys, "row_no").agg(
        expr(
            "map_from_entries(collect_set(struct(_slot, cell)) FILTER (WHERE _slot IS NOT NULL)) AS _cells"
        )
    )
    output_columns = [
        f"_cells[{index}] AS {quoted(name)}"
        for index, name in enumerate(output_names, start=1)
    ]
    return records_df.selectExpr(*sheet_keys, "row_no", *output_columns)
