"""Tests for CSV and workbook decoding, without Spark. All input files, including the corrupt ones, are synthetic."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.sources import csv_text
from duebook.sources.csv_text import Records
from duebook.sources.decoding import read_table
from duebook.sources.workbook import iter_sheet_records
from tests import by_hand
from tests.workbooks import workbook, build_workbook_from_xml

TEXTS = st.text('ab ,"\n\r\\é<&😀', min_size=1, max_size=6)


def read_csv_records(content, chunk_bytes=csv_text.STRETCH_BYTES):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_text, "STRETCH_BYTES", chunk_bytes)
        header, chunks = read_table("csv", content)
        return [
            header,
            *(row for records in chunks for row in records.rows().to_pylist()),
        ]


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.lists(TEXTS, min_size=3, max_size=3), min_size=1),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_csv_round_trip(records, line_terminator, with_bom):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    assert (
        list(
            read_csv_records(
                buffer.getvalue().encode("utf-8-sig" if with_bom else "utf-8")
            )
        )
        == records
    )


@settings(max_examples=1_500, deadline=None, derandomize=True)
@given(
    st.sampled_from(["", "a,b,c\n"]),
    st.text('aé,"\n\r', max_size=14),
    st.integers(1, 30),
)
def test_csv_parser_matches_reference_on_arbitrary_text(header, body, chunk_bytes):
    text = header + body
    expected = by_hand.read_file("drops/x.csv", text.encode())
    if expected.status == "unreadable":
        with pytest.raises(ValueError):
            read_csv_records(text.encode(), chunk_bytes)
    else:
        assert read_csv_records(text.encode(), chunk_bytes) == [
            expected.header,
            *expected.rows,
        ]


@pytest.mark.parametrize(
    "content",
    [b"", b"\xef\xbb\xbf", b"a,b\n1,\xff\n", b'a,b\n1,"open\n2,3\n', b"a,b\n1,2,\n"],
)
def test_rejects_malformed_csv(content):
    with pytest.raises(ValueError):
        list(read_csv_records(content))


def test_long_cell_is_not_truncated():
    remark = "line\n" * 100_000
    assert list(read_csv_records(f'remarks\n"{remark}"'.encode()))[1] == [remark]


def test_null_markers_match_exactly_and_blank_rows_are_dropped():
    records = [["NA", " NA", "na"], ["", "null"], [], [None, "0"]]
    assert Records.of(records).with_data().rows().to_pylist() == [
        [None, " NA", "na"],
        [None, "0"],
    ]


TIMES = st.datetimes(datetime(1905, 1, 1), datetime(2200, 1, 1)).map(
    lambda ts: ts.replace(microsecond=0)
)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.lists(TEXTS | st.integers(-(10**14), 10**14) | TIMES, max_size=5)),
    st.booleans(),
    st.booleans(),
)
def test_workbook_round_trip(rows, shared_strings, use_1904_epoch):
    assert list(iter_sheet_records(workbook(rows, shared_strings, use_1904_epoch))) == [
        list(map(str, row)) for row in rows
    ]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>2.5E7</v></c>", "25000000"),
        ("<c><v>1200.500</v></c>", "1200.5"),
        ("<c><v>1E-7</v></c>", "0.0000001"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><f>A1*2</f><v>42.0</v></c>", "42"),
        ('<c t="str"><f>A1</f><v>007</v></c>', "007"),
        ("<c><f>A1*2</f></c>", None),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="d"><v>2025-09-18T10:30:00.6Z</v></c>', "2025-09-18 10:30:01"),
        ('<c s="1"><v>45918</v></c>', "2025-09-18 00:00:00"),
        ('<c s="2"><v>45918.999999</v></c>', "2025-09-19 00:00:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c s="1"><v>1E12</v></c>', None),
        ('<c s="3"><v>45918</v></c>', "45918"),
        (
            '<c t="inlineStr"><is><r><t>PX</t></r><r><t>-1</t></r><rPh><t>hint</t></rPh></is></c>',
            "PX-1",
        ),
    ],
)
def test_decodes_each_cell_type(cell, text):
    assert list(iter_sheet_records(build_workbook_from_xml(f"<row>{cell}</row>"))) == [
        [text]
    ]


def test_large_sheet_is_not_truncated():
    rows = [[f"customer {number}", number] for number in range(30_000)]
    assert list(iter_sheet_records(workbook(rows, shared_strings=True))) == [
        [name, str(number)] for name, number in rows
    ]


def test_missing_cells_do_not_shift_columns():
    row_xml = (
        '<row r="1"><c r="B1"><v>1</v></c><c r="AA1"><v>2</v></c><c><v>3</v></c></row>'
    )
    (record,) = iter_sheet_records(build_workbook_from_xml(row_xml))
    assert {
        position: text for position, text in enumerate(record, start=1) if text
    } == {2: "1", 27: "2", 28: "3"}


def test_rejects_workbook_with_any_corrupt_part():
    with pytest.raises(ValueError, match="damaged"):
        list(
            iter_sheet_records(
                workbook([["customer_id"]]).replace(b"<v>404</v>", b"<v>405</v>")
            )
        )
