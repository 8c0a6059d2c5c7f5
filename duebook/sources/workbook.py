"""Read the first sheet of an XLSX workbook as strings. Spark has no built-in reader for the format."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_MAX_COLUMNS = 16_384
_STREAMING_THRESHOLD_BYTES = 2**20


def iter_sheet_records(content: bytes) -> Iterator[list[str | None]]:
    """Yield the rows of the first sheet (by tab order), starting at row 1."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if corrupt_part := archive.testzip():
            raise ValueError(f"damaged part {corrupt_part}")
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        reader = _CellReader(archive, workbook, parts)
        sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_part = parts[
            next(value for name, value in sheet.items() if name.endswith("}id"))
        ]
        for index, row in enumerate(_iter_elements(archive, sheet_part, reader.row)):
            if index == 0 and row.get("r", "1") != "1":
                yield []
            yield reader.record(row)


class _CellReader:
    """Converts cells to strings using a workbook's shared strings, styles and date system."""

    def __init__(
        self, archive: zipfile.ZipFile, workbook: Element, parts: dict[str, str]
    ):
        namespace = workbook.tag.removesuffix("workbook")
        self.row = namespace + "row"
        self.cell = namespace + "c"
        self.value = namespace + "v"
        self.inline = namespace + "is"
        self.run = namespace + "r"
        self.run_text = namespace + "t"
        self.strings = [
            self.joined(item)
            for item in _iter_elements(
                archive, parts.get("sharedStrings"), namespace + "si"
            )
        ]
        self.date_styles = (
            _date_styles(archive.read(parts["styles"])) if "styles" in parts else set()
        )
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )

    def record(self, row: Element) -> list[str | None]:
        values, column = {}, 0
        for cell in row.iter(self.cell):
            column = _column_number(cell.get("r", "")) or column + 1
            values[column] = self.text(cell)
        return [
            values.get(position) for position in range(1, max(values, default=0) + 1)
        ]

    def text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self.joined, cell.findall(self.inline)))
        raw_value = cell.findtext(self.value)
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return _format_timestamp(
                datetime.fromisoformat(raw_value).replace(tzinfo=None)
                + timedelta(seconds=0.5)
            )
        if cell_type == "str":
            return _unescape(raw_value)
        if not math.isfinite(float(raw_value)):
            return None
        if cell.get("s", "0") in self.date_styles:
            return _format_serial_date(Decimal(raw_value), self.from_1904)
        return _format_number(raw_value)

    def joined(self, item: Element) -> str:
        """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
        return _unescape(
            "".join(
                node.findtext(self.run_text, "")
                for node in (item, *item.findall(self.run))
            )
        )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, relationship.get("Target"))
        ).lstrip("/")
        parts[relationship.get("Id")] = parts[
            posixpath.basename(relationship.get("Type"))
        ] = target
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Yield a part's elements with the given tag. Large parts are streamed, which is slower but uses less memory."""
    if part is None:
        return
    if archive.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
        yield from ElementTree.fromstring(archive.read(part)).iter(tag)
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _date_styles(styles_xml: bytes) -> set[str]:
    """Return the indexes of the cell styles that use a date or time format."""
    styles = ElementTree.fromstring(styles_xml)
    is_date = dict.fromkeys(map(str, _BUILT_IN_DATE_FORMATS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date[custom_format.get("numFmtId")] = any(
            letter in format_code for letter in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ascii_uppercase.index(letter) + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"impossible cell address {address}")
    return number


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_number(raw_value: str) -> str:
    if raw_value.isdigit() and raw_value[0] != "0":
        return raw_value
    digits = format(Decimal(raw_value), "f") if float(raw_value) else "0"
    return digits.rstrip("0").rstrip(".") if "." in digits else digits


def _format_serial_date(days: Decimal, from_1904: bool) -> str | None:
    # Excel's 1900 date system incorrectly treats 1900 as a leap year, so the epoch shifts after day 59.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return _format_timestamp(
            epoch
            + timedelta(seconds=int((days * 86400).to_integral_value(ROUND_HALF_UP)))
        )
    except OverflowError:
        return None


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(" ", "seconds")
