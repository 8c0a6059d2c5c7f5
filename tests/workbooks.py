"""Helpers for building minimal XLSX workbooks in tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is a built-in date format, 2 a custom one, and 3 a number format that only looks like a date.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def workbook(
    rows: Sequence[Sequence], shared_strings: bool = False, from_1904: bool = False
) -> bytes:
    """Build a workbook with rows of strings, numbers and datetimes on its first sheet. None cells are omitted."""
    shared_string_items: list[str] = []
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_cell(cell_ref: str, value: object) -> str:
        if isinstance(value, datetime):
            return f'<c r="{cell_ref}" s="2"><v>{(value - epoch) / timedelta(days=1)!r}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = (
            f'<t xml:space="preserve">{escape(value).replace(chr(13), "_x000D_")}</t>'
        )
        if not shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_string_items.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_string_items) - 1}</v></c>'

    row_elements = []
    for row_number, row in enumerate(rows, start=1):
        cells = (
            render_cell(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
            if value is not None
        )
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return build_workbook_from_xml(
        "".join(row_elements), "".join(shared_string_items), from_1904
    )


def build_workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", from_1904: bool = False
) -> bytes:
    """Build a workbook from row XML. The first sheet is sheet2.xml; sheet1.xml is a dummy that must not be read."""

    def render_part(root_tag: str, body: str) -> str:
        return f'<{root_tag} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{body}</{root_tag}>'

    def render_relationships(*relationships: tuple[str, str]) -> str:
        body = "".join(
            f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(relationships, start=1)
        )
        return f"<Relationships>{body}</Relationships>"

    sheets_xml = '<sheets><sheet name="Data" r:id="r2"/><sheet name="Totals" r:id="r1"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": render_part(
            "workbook", f'<workbookPr date1904="{int(from_1904)}"/>{sheets_xml}'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_part(
            "worksheet", "<sheetData><row><c><v>404</v></c></row></sheetData>"
        ),
        "xl/worksheets/sheet2.xml": render_part(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        ),
        "xl/styles.xml": render_part("styleSheet", _STYLES_XML),
        "xl/sharedStrings.xml": render_part("sst", shared_strings_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(part_name, part_xml)
    return buffer.getvalue()
