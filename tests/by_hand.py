"""Pure-Python reference implementations of id cleaning, value and CSV parsing, and header matching."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from duebook.sources.csv_text import NULL_MARKERS
from duebook.sources.layouts import (
    ALLOCATION_ID_HEADERS,
    ALLOCATION_ID_HEADERS_ANY_CASE,
    CALL_HEADERS,
    PAYMENT_HEADERS,
)
from duebook.sources.workbook import iter_sheet_records


def clean_id(text: str | None) -> str | None:
    stripped = (text or "").strip()
    integer_part, point, fraction = stripped.partition(".")
    if (
        integer_part.isascii()
        and integer_part.isdigit()
        and (not point or set(fraction) == {"0"})
    ):
        return str(int(integer_part))
    return stripped or None


def parse_time(text: str | None) -> datetime | None:
    time_pattern = r"(?:[ T](?P<hour>\d\d?):(?P<minute>\d\d)(?::(?P<second>\d\d))?)?"
    for date_pattern in (
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    ):
        if match := re.fullmatch(
            date_pattern + time_pattern, (text or "").strip(" "), re.ASCII
        ):
            try:
                return datetime(
                    **{
                        name: int(digits or 0)
                        for name, digits in match.groupdict().items()
                    }
                )
            except ValueError:
                return None
    return None


def parse_amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(r" *[-+]?\d{1,15}(\.\d+)? *", text or "", re.ASCII):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_integer(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"-?\d{1,9}", text or "", re.ASCII) else None


def parse_csv(content: bytes) -> list[list[str]]:
    """Parse a CSV file character by character, raising ValueError if it is malformed."""
    text = content.decode("utf-8-sig")
    records, state = [[""]], "start"
    for prev_char, char in zip(" " + text, text):
        if state == "quoted":
            state = "closed" if char == '"' else state
            records[-1][-1] += char.replace('"', "")
        elif char == '"' and state != "plain":
            records[-1][-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char in ",\r\n":
            if char == ",":
                records[-1].append("")
            elif prev_char + char != "\r\n":
                records.append([""])
            state = "start"
        else:
            records[-1][-1] += char
            state = "plain"
    if not text or state == "quoted" or max(map(len, records)) > len(records[0]):
        raise ValueError("malformed CSV")
    return records


@dataclass
class ParsedFile:
    path: str
    status: str
    header: list[str | None] = field(default_factory=list)
    rows: list[list[str | None]] = field(default_factory=list)

    def cell(self, row: list[str | None], header: str | None) -> str | None:
        position = self.header.index(header) if header else len(row)
        return row[position] if position < len(row) else None


def read_file(path: str, content: bytes) -> ParsedFile:
    name = path.partition("/")[2]
    if "/" in name or name.startswith("."):
        return ParsedFile(path, "ignored")
    if not name.lower().endswith((".csv", ".xlsx", ".xls")):
        return ParsedFile(path, "unsupported")
    try:
        header, *records = (
            parse_csv(content)
            if name.lower().endswith(".csv")
            else iter_sheet_records(content)
        )
    except Exception:
        return ParsedFile(path, "unreadable")
    rows = [
        [None if cell in NULL_MARKERS else cell for cell in record]
        for record in records
    ]
    return ParsedFile(
        path,
        "readable",
        [text or None for text in header],
        [row for row in rows if any(row)],
    )


def allocation_claims(header: list[str | None]) -> dict[str, str]:
    matches = [candidate for candidate in ALLOCATION_ID_HEADERS if candidate in header]
    matches += filter(
        None,
        (
            _find_rightmost_header(header, candidate)
            for candidate in ALLOCATION_ID_HEADERS_ANY_CASE
        ),
    )
    return {"customer_id": matches[0]} if matches else {}


def call_claims(header: list[str | None]) -> dict[str, str]:
    mapping = {
        name: (
            expected if expected in header else _find_rightmost_header(header, expected)
        )
        for name, expected in CALL_HEADERS.items()
    }
    return {name: text for name, text in mapping.items() if text}


def payment_claims(header: list[str | None]) -> dict[str, str]:
    mapping = {
        name: text
        for name, expected, _ in PAYMENT_HEADERS
        if (text := _find_rightmost_header(header, expected))
    }
    for name, _, substring in PAYMENT_HEADERS:
        for text in filter(None, header):
            if text not in mapping.values() and substring in text.lower().replace(
                " ", ""
            ):
                mapping.setdefault(name, text)
    return mapping


def _find_rightmost_header(header: list[str | None], wanted: str) -> str | None:
    matches = [
        text
        for text in dict.fromkeys(header)
        if text and text.lower() == wanted.lower()
    ]
    return matches[-1] if matches else None
