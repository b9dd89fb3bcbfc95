"""Helpers for building minimal .xlsx files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from each sheet's row XML. Parts are deliberately numbered in reverse sheet order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    rels_xml += f'<Relationship Id="strings" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings}</sst>',
        )
        for name, rows_xml in sheets.items():
            worksheet_xml = f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{sheet_ids[name]}.xml", worksheet_xml)
    return buffer.getvalue()


def build_text_rows_xml(rows: dict[int, list]) -> str:
    """Build sheet XML from rows of text cells keyed by row number. ``None`` produces an empty cell."""

    def build_cell_xml(value: object) -> str:
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
        )

    return "".join(
        f'<row r="{row_no}">{"".join(map(build_cell_xml, cells))}</row>'
        for row_no, cells in rows.items()
    )
