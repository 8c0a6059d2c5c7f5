"""Tests for drop folder ingestion: header mapping, on-disk folders, large files and parity with a Python reference."""

import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duebook.errors import MissingColumnError, MissingInputError, MissingKeyError
from duebook.features.roster import allocation_roster
from duebook.plain_sql import load_statement
from duebook.plans import daily, file_loads, incremental
from duebook.sources.batch_tables import read_batch_table
from duebook.sources.feeds import CALL_COUNTERS, CALL_TIMES, PAYMENT_DATES
from duebook.sources.files import DecodedFolder
from duebook.sources.folders import read_drop_folder
from duebook.sources.layouts import ALLOCATION, CALLS, PAYMENT_HEADERS, PAYMENTS
from duebook.sources.tables import Tables
from duebook.streaming.drop_folder import stream_drop_folder
from tests import by_hand
from tests.tables import (
    assert_equals_sql,
    at,
    to_multiset,
    by_key,
    select,
    read_stored_rows,
    write_tables,
)
from tests.workbooks import workbook

# Synthetic delivery containing both valid and deliberately corrupt files.
MESSY_FILES = {
    "allocation/a.xlsx": workbook(
        [
            ["No", "Customer Id", "CUSTOMER_ID"],
            ["x", 1, 91],
            ["y", " 02 ", 92],
            ["z", "NA"],
        ]
    ),
    "allocation/b.XLS": workbook(
        [["CUSTOMERID", "customerid"], [93, "1.0"], [94, "PX-3"]], shared_strings=True
    ),
    "allocation/no_ids.xlsx": workbook([["Account"], [95]]),
    "allocation/list.csv": b"customer_id\n96\n",
    "drops/pay.csv": (
        b'customer_id,amt_payment,DATE(op.create_date),remarks\r\n1,10,9/2/2025,"a,""b""\r\nc\\"\r\n,,\r\n2\r\n'
    ),
    "drops/pay, swapped [1].CSV": (
        b"\xef\xbb\xbfSUM(amt_payment),op.Create_Date,CUSTOMER_ID,CUSTOMER_ID\n5.555,2025-09-03,01,9\n"
    ),
    "drops/pay 100%+.xlsx": workbook(
        [["customer_id", None, "received_date"], [2, "loose", at("09-04"), "beyond"]]
    ),
    "drops/calls.csv": (
        b"customerid,CustomerID,answerDate,DISPOSITION,attemptNum\n9,1,2025-09-05 7:00,answered,x\n9,2,,BUSY,2\n"
    ),
    "drops/calls.xlsx": workbook(
        [["CustomerID", "startDate"], ["PX-3", at("09-06 10:00")]], from_1904=True
    ),
    "drops/both.csv": b"customer_id,CustomerID,endDate,create_date\n1,2,2025-09-07,2025-09-08\n",
    "drops/_pay.csv": b"customer_id,amt_payment,create_date\n2,10,2025-09-02\n",
    "drops/cut_calls.csv": b'CustomerID,startDate\n1,"2025',
    "drops/header_only.csv": b"customer_id,NA,",
    "drops/keyless.csv": b"Customer Id,payment_mode\n1,cash\n",
    "drops/empty.csv": b"",
    "drops/open_quote.csv": b'customer_id\n1\n"2\n',
    "drops/too_wide.csv": b"customer_id\n1\n2,3\n",
    "drops/latin.csv": b"customer_id\n\xe9\n",
    "drops/cut.xlsx": workbook([["customer_id"], [1]])[:300],
    "drops/notes.txt": b"customer_id\n1\n",
    "drops/csv": b"customer_id\n1\n",
    "drops/.hidden.csv": b"customer_id\n1\n",
    "drops/old/pay.csv": b"customer_id\n1\n",
    "dropsy/pay.csv": b"customer_id\n1\n",
}
OTHER_TABLES = (
    "allocation_rows",
    "device_login_logs",
    "collection_view",
    "ts_tickets",
    "collection_comment_data",
    "st_comment",
    "collection_labels",
)


def to_archive_rows(files):
    return [{"file_path": path, "content": content} for path, content in files.items()]


def write_files(files, folder: Path):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


class ReferenceFolder:
    """A folder of tables whose archived drop files are parsed by the pure-Python reference implementation."""

    def __init__(self, folder):
        self.folder = folder
        archive_rows = read_stored_rows(folder, "drop_files")
        self.modified = {row["file_path"]: row["modified_at"] for row in archive_rows}
        self._files = [
            by_hand.read_file(row["file_path"], row["content"]) for row in archive_rows
        ]

    def files(self, *folders):
        return [file for file in self._files if file.path.partition("/")[0] in folders]

    def lines(self, folder, map_header, columns):
        for file in self.files(folder):
            column_mapping = map_header(file.header)
            for row_no, row in enumerate(
                file.rows if "customer_id" in column_mapping else [], start=1
            ):
                cells = {
                    name: file.cell(row, column_mapping.get(name)) for name in columns
                }
                yield {"file_path": file.path, "row_no": row_no, **cells}

    def allocations(self):
        records = self.lines(
            "allocation", by_hand.allocation_claims, ALLOCATION.columns
        )
        return [
            record
            for record in records
            if not record["file_path"].lower().endswith(".csv")
        ]

    def payments(self):
        return list(self.lines("drops", by_hand.payment_claims, PAYMENTS.columns))

    def calls(self):
        return [
            record
            | {name: by_hand.parse_time(record[name]) for name in CALL_TIMES}
            | {name: by_hand.parse_integer(record[name]) for name in CALL_COUNTERS}
            for record in self.lines("drops", by_hand.call_claims, CALLS.columns)
        ]

    def as_tables(self, folder, **overrides):
        """Write the parsed payment and call records as tables, along with the remaining source tables."""
        other_tables = {
            name: read_stored_rows(self.folder, name) for name in OTHER_TABLES
        }
        return write_tables(
            folder,
            payment_rows=self.payments(),
            ivr_calls=self.calls(),
            **(other_tables | overrides),
        )


@pytest.fixture(scope="module", params=["sample", "messy"])
def delivered(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return ReferenceFolder(sample_dir)
    roster = [{"customer_id": customer_id} for customer_id in ("1", "2", "4")]
    return ReferenceFolder(
        write_tables(
            tmp_path_factory.mktemp("messy"),
            drop_files=to_archive_rows(MESSY_FILES),
            allocation_rows=roster,
        )
    )


def test_manifest(spark, delivered, tmp_path):
    def get_load_status(file, map_header):
        if file.status != "readable":
            return file.status
        return "loaded" if "customer_id" in map_header(file.header) else "no_key"

    expected = [
        (
            file.path,
            get_load_status(file, by_hand.payment_claims),
            get_load_status(file, by_hand.call_claims),
            len(file.rows) if file.status == "readable" else None,
        )
        for file in delivered.files("drops")
    ]
    assert to_multiset(
        file_loads.drop_folder_manifest(spark, delivered.folder, output_dir=tmp_path)
    ) == to_multiset(expected)
    skip_reasons = {
        row["file_path"]: row["reason"]
        for row in read_stored_rows(tmp_path, "skipped_drops_files")
    }
    assert set(skip_reasons) == {row[0] for row in expected if "loaded" not in row}
    assert all(skip_reasons.values())


def test_payment_load(spark, delivered):
    def parse_payment(record):
        timestamps = {name: by_hand.parse_time(record[name]) for name in PAYMENT_DATES}
        return record | {
            "customer_id": by_hand.clean_id(record["customer_id"]),
            "amt_payment": by_hand.parse_amount(record["amt_payment"]),
            **{
                name: timestamp and timestamp.date()
                for name, timestamp in timestamps.items()
            },
        }

    expected = [
        tuple(parse_payment(record).values()) for record in delivered.payments()
    ]
    assert expected and to_multiset(
        file_loads.load_payment_files(spark, delivered.folder)
    ) == to_multiset(expected)


def test_call_load(spark, delivered):
    cleaned_calls = (
        record | {"customer_id": by_hand.clean_id(record["customer_id"])}
        for record in delivered.calls()
    )
    expected = [tuple(record.values()) for record in cleaned_calls]
    assert expected and to_multiset(
        file_loads.load_call_files(spark, delivered.folder)
    ) == to_multiset(expected)


def test_workbook_cells(spark, delivered):
    expected = [
        (file.path, row_no, index + 1, dict(enumerate(file.header)).get(index), text)
        for file in delivered.files("allocation", "drops")
        if not file.path.lower().endswith(".csv")
        for row_no, row in enumerate(file.rows, start=1)
        for index, text in enumerate(row)
        if text is not None
    ]
    assert to_multiset(
        file_loads.read_workbook_cells(spark, delivered.folder)
    ) == to_multiset(expected)


def test_header_mapping(spark, delivered):
    standard_headers = {name: header.lower() for name, header, _ in PAYMENT_HEADERS}
    expected = [
        (
            file.path,
            name,
            header,
            "exact" if header.lower() == standard_headers[name] else "substring",
        )
        for file in delivered.files("drops")
        for name, header in by_hand.payment_claims(file.header).items()
    ]
    assert to_multiset(
        file_loads.payment_header_mapping(spark, delivered.folder)
    ) == to_multiset(expected)


def test_header_drift(spark, delivered):
    files_by_header = defaultdict(list)
    for file in delivered.files("allocation", "drops"):
        for header in set(filter(None, file.header)):
            files_by_header[file.path.partition("/")[0], header].append(file)
    expected = []
    for (folder, header), files in files_by_header.items():
        mtimes = [delivered.modified[file.path] for file in files]
        cells = [file.cell(row, header) for file in files for row in file.rows]
        expected.append(
            (
                folder,
                header,
                len(files),
                min(mtimes),
                max(mtimes),
                len(cells),
                len(cells) - cells.count(None),
            )
        )
    assert to_multiset(
        file_loads.header_drift_report(spark, delivered.folder)
    ) == to_multiset(expected)


def test_resent_rows(spark, delivered):
    expected = []
    for feed, load_feed in [
        ("payments", file_loads.load_payment_files),
        ("calls", file_loads.load_call_files),
    ]:
        rows_by_file, seen = defaultdict(list), set()
        for row in load_feed(spark, delivered.folder).collect():
            rows_by_file[row.file_path].append(row)
        for path in sorted(
            rows_by_file, key=lambda path: (delivered.modified[path], path)
        ):
            duplicate_amounts = [
                row.asDict().get("amt_payment") or 0
                for row in rows_by_file[path]
                if row[2:] in seen
            ]
            expected.append(
                (
                    feed,
                    path,
                    len(rows_by_file[path]),
                    len(duplicate_amounts),
                    sum(duplicate_amounts),
                )
            )
            seen.update(row[2:] for row in rows_by_file[path])
    assert to_multiset(
        file_loads.resent_rows_by_file(spark, delivered.folder)
    ) == to_multiset(expected)


def test_loads_and_merges_roster_from_workbooks(spark, delivered, tmp_path):
    source_ids = {
        by_hand.clean_id(record["customer_id"]) for record in delivered.allocations()
    } - {None}
    existing_ids = {
        by_hand.clean_id(row["customer_id"])
        for row in read_stored_rows(delivered.folder, "allocation_rows")
    } - {None}
    assert (
        set(by_key(daily.allocation_roster_from_workbooks(spark, delivered.folder)))
        == source_ids
    )

    expected = dict.fromkeys(existing_ids, ("removed",)) | dict.fromkeys(
        source_ids, ("added",)
    )
    expected |= dict.fromkeys(existing_ids & source_ids, ("kept",))
    assert (
        by_key(incremental.roster_merge(spark, delivered.folder, output_dir=tmp_path))
        == expected
    )
    assert {
        row["customer_id"]
        for row in read_stored_rows(tmp_path, "allocation_customer_ids")
    } == source_ids
    rerun_df = incremental.roster_merge(spark, delivered.folder, output_dir=tmp_path)
    assert by_key(rerun_df) == dict.fromkeys(source_ids, ("kept",))


def test_features_from_files_match_features_from_tables(spark, delivered, tmp_path):
    reference_dir = delivered.as_tables(tmp_path)
    payment_features_df = daily.payment_features_from_folder(spark, delivered.folder)
    assert_equals_sql(
        payment_features_df, reference_dir, load_statement("payment_features")
    )
    assert_equals_sql(
        daily.ivr_features_from_folder(spark, delivered.folder),
        reference_dir,
        load_statement("ivr_features"),
    )


def test_daily_run_from_files_matches_customer_master_from_tables(
    spark, delivered, tmp_path
):
    reference_dir = delivered.as_tables(
        tmp_path, allocation_rows=delivered.allocations()
    )
    assert_equals_sql(
        daily.daily_run(spark, delivered.folder),
        reference_dir,
        load_statement("customer_master"),
    )


def test_streaming_totals(spark, delivered, tmp_path):
    totals_sql = """
        FROM (SELECT 'payments', customer_id, day, count(*), sum(amount), NULL FROM payments GROUP BY 2, 3
              UNION ALL
              SELECT 'calls', customer_id, day, count(*), NULL, count(*) FILTER (answered) FROM calls GROUP BY 2, 3)
        WHERE customer_id IS NOT NULL AND day IS NOT NULL
    """
    expected = select(delivered.as_tables(tmp_path), "payments, calls", totals_sql)
    assert to_multiset(stream_drop_folder(spark, delivered.folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("layout", "rule"),
    [
        (ALLOCATION, by_hand.allocation_claims),
        (PAYMENTS, by_hand.payment_claims),
        (CALLS, by_hand.call_claims),
    ],
)
def test_header_mapping_matches_reference_on_random_headers(spark, layout, rule):
    rng = random.Random(2)
    header_variants = [
        None,
        "customer_id",
        "CUSTOMER_ID",
        "Customer Id",
        "Customer Id ",
        "customer id",
        "CustomerID",
        "customerID",
        "CUSTOMERID",
        " op.Customer_ID ",
        "mode",
        "Mode",
        "payment_mode",
        "remarks_mode",
        "Create_ Date",
        "DATE(op.create_date)",
        "YEAR(create_date)",
        "year (create_date )",
        "startDate",
        "STARTDATE",
        "startdate",
    ]
    headers = [rng.choices(header_variants, k=rng.randrange(8)) for _ in range(600)]
    headers_df = spark.createDataFrame(
        [(header,) for header in headers], "header array<string>"
    )
    actual = [
        row[0] for row in headers_df.select(layout.claims(F.col("header"))).collect()
    ]
    assert actual == [
        [rule(header).get(name) for name in layout.columns] for header in headers
    ]


def test_header_mapping_also_applies_to_dataframes(spark):
    def make_df(*columns):
        return spark.createDataFrame(
            [tuple(map(str, range(len(columns))))], list(columns)
        )

    payments_df = PAYMENTS.conform(
        make_df("note", "CUSTOMER_ID", "payment_mode", "op.create_date")
    )
    assert payments_df.columns == ["note", "customer_id", "mode", "create_date"]
    calls_df = CALLS.conform(make_df("CustomerID", "STARTDATE", "customerid"))
    assert calls_df.first().asDict() == {
        "customer_id": "0",
        "start_date": "1",
        "customerid": "2",
    }
    assert to_multiset(
        allocation_roster(make_df("Name", "Customer Id "))
    ) == to_multiset([("1",)])
    with pytest.raises(MissingKeyError):
        allocation_roster(make_df("Account"))


@pytest.mark.parametrize("piece_bytes", [10**6, 4])
def test_on_disk_folder_matches_archive(spark, tables_dir, tmp_path, piece_bytes):
    files = {
        path: content
        for path, content in MESSY_FILES.items()
        if path.startswith("drops/")
    }
    write_files(files, tmp_path / "Sept [final] é")
    archived = DecodedFolder(
        Tables(spark, tables_dir(drop_files=to_archive_rows(files)))["drop_files"]
    )
    files_df = read_drop_folder(spark, tmp_path / "Sept [final] é/drops")
    with DecodedFolder(files_df, piece_bytes=piece_bytes) as on_disk:
        assert to_multiset(on_disk.files().drop("modified_at")) == to_multiset(
            archived.files().drop("modified_at")
        )
        assert to_multiset(on_disk.cells()) == to_multiset(archived.cells())


def test_read_drop_folder_accepts_single_workbook_path(spark, tmp_path):
    write_files(MESSY_FILES, tmp_path)
    workbooks = DecodedFolder(
        read_drop_folder(spark, tmp_path / "allocation/b.XLS", "allocation")
    )
    assert to_multiset(workbooks.rows(ALLOCATION)) == to_multiset(
        [("allocation/b.XLS", 1, "1.0"), ("allocation/b.XLS", 2, "PX-3")]
    )


def test_drop_folder_matches_archive_in_batch_and_streaming(
    spark, tables_dir, tmp_path
):
    write_files(MESSY_FILES, tmp_path)
    archive_dir = tables_dir(drop_files=to_archive_rows(MESSY_FILES))
    drop_dir = tmp_path / "drops"
    assert to_multiset(
        file_loads.load_payment_files(spark, Tables(spark), drop_dir=drop_dir)
    ) == to_multiset(file_loads.load_payment_files(spark, archive_dir))
    streamed_df = stream_drop_folder(
        spark, Tables(spark), drop_dir=drop_dir, output_dir=tmp_path / "watched"
    )
    assert to_multiset(streamed_df) == to_multiset(
        stream_drop_folder(spark, archive_dir, output_dir=tmp_path / "archived")
    )
    skipped = [
        to_multiset(read_batch_table(spark, tmp_path / name / "live_skipped_files"))
        for name in ("watched", "archived")
    ]
    assert (
        skipped[0] == skipped[1]
        and ("drops/empty.csv", "unreadable", "the file is empty") in skipped[0]
    )


def test_decoder_prunes_columns_but_fully_validates_every_file(spark, tmp_path):
    write_files(MESSY_FILES, tmp_path)
    with DecodedFolder(
        read_drop_folder(spark, tmp_path / "drops"), needs={PAYMENTS: ["amt_payment"]}
    ) as decoded:
        cells = {
            cell
            for (rows,) in decoded._chunks.select("rows").collect()
            for row in rows
            for cell in row
        }
        assert cells == {"10", "5.555"}
        assert by_key(decoded.skipped(PAYMENTS))["drops/cut_calls.csv"] == (
            "unreadable",
            "a quote is never closed",
        )


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    assert DecodedFolder(read_drop_folder(spark, tmp_path)).rows(CALLS).count() == 0
    with pytest.raises(MissingInputError):
        read_drop_folder(spark, tmp_path / "nowhere")


def test_split_reads_match_whole_file_reads(spark, tables_dir, tmp_path):
    rng = random.Random(4)
    multiline_cell = '"' + "long\n" * 9 + '"'
    cells = [
        "1",
        "NA",
        "",
        "é",
        '5" disk',
        '"a,b"',
        '"x\ny\r\n\nz"',
        '"""\n"""',
        '"\n"',
        '"q"r"s',
        multiline_cell,
    ]
    corruptions = [b"", b"", b"", b'"', b"a,b,c,d\n", b"\xff"]
    files = {}
    for index in range(150):
        records = (",".join(rng.choices(cells, k=rng.randint(1, 3))) for _ in range(20))
        lines = [record + rng.choice(["\n", "\r\n"]) for record in records]
        header = rng.choice(["a,b,c\n", '\ufeff"a\n1",b,"c"\r\n'])
        parts = [text.encode() for text in (header, *lines[: rng.randrange(20)])]
        parts.insert(rng.randint(1, len(parts)), rng.choice(corruptions))
        files[f"drops/{index}.csv"] = b"".join(parts).removesuffix(
            rng.choice([b"", b"\n"])
        )
    write_files(files, tmp_path)
    archive_df = Tables(spark, tables_dir(drop_files=to_archive_rows(files)))[
        "drop_files"
    ]

    def collect_contents(decoded):
        return to_multiset(decoded.files().drop("modified_at", "reason")), to_multiset(
            decoded.cells()
        )

    expected = collect_contents(DecodedFolder(archive_df))
    assert 30 < sum(status == "readable" for _, status, *_ in expected[0]) < 140
    files_df = read_drop_folder(spark, tmp_path / "drops")
    for split_bytes in (16, 70, 10_000):
        assert (
            collect_contents(DecodedFolder(files_df, piece_bytes=split_bytes))
            == expected
        )


def test_row_numbers_are_consecutive_across_chunks(spark, tables_dir):
    content = "customer_id\n" + "".join(f"{row_no}\n\n" for row_no in range(1, 5001))
    folder = tables_dir(
        drop_files=to_archive_rows({"drops/long.csv": content.encode()})
    )
    payments_df = file_loads.load_payment_files(spark, folder).select(
        "row_no", "customer_id"
    )
    assert by_key(payments_df) == {row_no: (str(row_no),) for row_no in range(1, 5001)}
    assert file_loads.header_drift_report(spark, folder).select(
        "file_count", "data_rows"
    ).collect() == [(1, 5000)]


def test_large_workbook_rows_are_distributed_across_partitions(spark, tables_dir):
    files = {
        "drops/big.xlsx": workbook(
            [["customer_id"], *([customer_id] for customer_id in range(40_000))]
        )
    }
    payments_df = DecodedFolder(
        Tables(spark, tables_dir(drop_files=to_archive_rows(files)))["drop_files"]
    ).rows(PAYMENTS)
    rows_per_partition = dict(
        payments_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == 40_000
    assert len(rows_per_partition) >= min(2, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize(
    ("job", "files", "error"),
    [
        (
            daily.allocation_roster_from_workbooks,
            {"allocation/a.xlsx": workbook([["Account"], [1]])},
            MissingKeyError,
        ),
        (
            daily.payment_features_from_folder,
            {"drops/a.csv": b"customer_id,create_date\n"},
            MissingColumnError,
        ),
        (
            daily.ivr_features_from_folder,
            {"drops/a.csv": b"CustomerID,disposition\n1,BUSY\n"},
            MissingColumnError,
        ),
    ],
)
def test_missing_required_column_raises(spark, tables_dir, job, files, error):
    with pytest.raises(error):
        job(spark, tables_dir(drop_files=to_archive_rows(files)))


def test_folder_without_exports_is_treated_as_empty_feed(spark, silent_dir):
    assert by_key(
        daily.payment_features_from_folder(spark, silent_dir)
    ) == dict.fromkeys("12", (None, None, None))
    null_daily_counts = [None] * 30
    ivr_features_df = daily.ivr_features_from_folder(spark, silent_dir)
    assert by_key(ivr_features_df) == dict.fromkeys(
        "12", (null_daily_counts, null_daily_counts, None, None)
    )
    assert stream_drop_folder(spark, silent_dir).count() == 0


def test_call_files_without_answer_times_or_dispositions(spark, tables_dir):
    files = {
        "drops/a.csv": b"CustomerID,startDate\n1,2025-09-02\n",
        "drops/b.csv": b"CustomerID,endDate\n1,2025-09-03\n",
    }
    folder = tables_dir(
        drop_files=to_archive_rows(files), allocation_rows=[{"customer_id": "1"}]
    )
    attempts, connects, *totals = by_key(daily.ivr_features_from_folder(spark, folder))[
        "1"
    ]
    assert (attempts[:3], connects[:3], totals) == (
        [None, 1, None],
        [None, 0, None],
        [1, 0],
    )
