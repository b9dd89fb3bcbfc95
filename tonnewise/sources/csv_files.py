"""Readers for UTF-8 CSV with a header row, from files or from a column of file contents."""

import csv
import io
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, posexplode, split

from tonnewise.functions.text import quoted
from tonnewise.operators.frames import with_pushdown_barrier
from tonnewise.operators.tasks import repartition_by_keys
from tonnewise.sources.cells import Cell, open_files

# Matches a quoted field (inner quotes escaped by doubling) or an unquoted field with balanced quotes.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,"]*+(?:"[^,"]*+"[^,"]*+)*+)'


def _text_schema(fields: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in fields)


def read_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read CSV columns by position as strings, which preserves leading zeros in codes and allows blank headers."""
    return spark.read.csv(
        path, schema=_text_schema(fields), header=True, escape='"', multiLine=True
    )


def open_csv_files(
    files_df: DataFrame,
    content_col: str,
    header_only: bool = False,
    by_row: bool = False,
) -> DataFrame:
    """Extract the non-empty fields of CSV files with an unknown schema, in the ``open_files`` output format.

    Each file is treated as a single sheet with one row per record. Files that are not valid UTF-8 fail to open.
    """

    def read_cells(data: bytes) -> Iterator[Cell]:
        lines = io.StringIO(data.decode("utf-8-sig"), newline="")
        csv.field_size_limit(max(csv.field_size_limit(), len(data)))
        for row_no, record in enumerate(
            csv.reader([lines.readline()] if header_only else lines), start=1
        ):
            yield from (
                (1, None, row_no, col_no, text)
                for col_no, text in enumerate(record, start=1)
                if text
            )

    return open_files(files_df, content_col, read_cells, by_row)


def parse_csv_records(
    files_df: DataFrame, file_id_col: str, text_col: str, fields: Sequence[str]
) -> DataFrame:
    """Parse the file contents in ``text_col`` into one record per non-empty line after the header.

    Other columns are preserved. ``line_no`` and ``line`` identify the source line, ``well_formed`` is true if it
    has exactly the declared number of fields and no unclosed quote, and the ``record`` struct holds the fields as
    strings. Any byte-order mark is dropped with the header line. Lines are repartitioned before parsing, so one
    very large file does not cause a straggler task.
    """
    lines_df = files_df.select(
        "*", posexplode(split(text_col, r"\r?\n")).alias("line_no", "line")
    ).drop(text_col)
    flagged_df = repartition_by_keys(
        lines_df.where("line_no > 0 AND line != ''"), file_id_col, "line_no"
    ).withColumns(
        {
            "line_no": expr("line_no + 1"),
            "well_formed": col("line").rlike(
                rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(fields) - 1}}}\z"
            ),
        }
    )
    return with_pushdown_barrier(
        flagged_df, "record", from_csv("line", _text_schema(fields), {"escape": '"'})
    )
