"""Schemas for reading the published documents."""

from typing import NamedTuple

from tonnewise.plans.reports.national import SERIES_NAMES
from tonnewise.plans.reports.territories import (
    MUNICIPAL_FIELDS,
    REGIONAL_FIELDS,
    ROUNDED_COLUMNS,
    YEAR_MAP_COLUMNS,
)
from tonnewise.settings import LEVELS

YEAR_MAP_TYPE = "map<string, double>"

# Data types of the non-string columns in the indicator reports.
COLUMN_TYPES = {
    **dict.fromkeys(YEAR_MAP_COLUMNS, YEAR_MAP_TYPE),
    **dict.fromkeys([*ROUNDED_COLUMNS, "change_rate"], "double"),
    **dict.fromkeys(["parties", "municipalities"], "array<string>"),
    "net_zero_date": "date",
    "score": "int",
    "strict_verdict": "boolean",
}


class DocumentFormat(NamedTuple):
    """The unique key field and DDL schema of a dataset's documents."""

    key: str
    schema: str


def _schema(fields: dict[str, str]) -> str:
    return ", ".join(
        f"{field} {COLUMN_TYPES.get(column, 'string')}"
        for field, column in fields.items()
    )


_CATEGORY_FIELDS = ", ".join(
    f"{series} {YEAR_MAP_TYPE}" for series in SERIES_NAMES.values()
)

FORMATS = {
    "municipal_report": DocumentFormat("name", _schema(MUNICIPAL_FIELDS)),
    "regional_report": DocumentFormat("region", _schema(REGIONAL_FIELDS)),
    "national_report": DocumentFormat(
        "book_id", f"book_id bigint, country string, logoUrl string, {_CATEGORY_FIELDS}"
    ),
    **{
        f"{level}_sector_report": DocumentFormat(
            "name", f"name string, sectors map<string, {YEAR_MAP_TYPE}>"
        )
        for level in LEVELS
    },
}
