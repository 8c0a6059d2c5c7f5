"""Test that shared intermediate results are computed once without changing how edge cases are handled."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from duebook.errors import MissingColumnError
from duebook.operators.joins import MAX_BROADCAST_ROWS
from duebook.operators.skew import HOT_KEY_MIN_ROWS
from duebook.plans import daily
from duebook.plans.file_loads import date_format_report
from duebook.sources.batch_tables import AppendTable, read_batch_table
from duebook.sources.files import DecodedFolder
from duebook.sources.layouts import ALLOCATION
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Tables
from duebook.streaming.drop_folder import stream_drop_folder
from tests.rows import comment, day, roster
from tests.tables import LABEL_IDS, at, to_multiset, by_key, read_stored_rows
from tests.workbooks import workbook

# Synthetic input files with missing IDs and dates, duplicate rows and a deliberately truncated file.
FILES = {
    "allocation/roster.xlsx": workbook([["Customer Id"], [1], [2], [2]]),
    "drops/pay.csv": b"customer_id,amt_payment,create_date\n1,5,9/2/2025\n1,5,9/2/2025\n,7,9/2/2025\n2,9,\n",
    "drops/calls.csv": b"CustomerID,answerDate,disposition\n02,2025-09-03,ANSWERED\n ,2025-09-03,BUSY\n1,soon,BUSY\n",
    "drops/cut.csv": b'customer_id\n"1',
    "drops/empty.csv": b"",
}


def build_archive_rows(files):
    return [{"file_path": path, "content": content} for path, content in files.items()]


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def load_tables_with_large_notes(spark, input_dir):
    """Load the tables, padding st_comment with unreferenced notes so that it exceeds the broadcast limit."""
    tables = Tables(spark, input_dir)
    padding_df = spark.range(1000, 1001 + MAX_BROADCAST_ROWS).selectExpr(
        "id", "0 AS status_id"
    )
    return tables.replacing(st_comment=tables["st_comment"].union(padding_df))


@pytest.fixture
def found_decoded(spark, monkeypatch):
    """Spy on a DecodedFolder method, recording whether all decoded files were cached at each non-allocation call."""

    def spy_on(method_name):
        original_method = getattr(DecodedFolder, method_name)
        cache_states = []

        def spy(decoded_folder, layout):
            if layout is not ALLOCATION:
                cached = (
                    spark._jsparkSession.sharedState()
                    .cacheManager()
                    .lookupCachedData(decoded_folder._chunks._jdf)
                )
                cache_states.append(
                    cached.get()
                    .cachedRepresentation()
                    .cacheBuilder()
                    .isCachedColumnBuffersLoaded()
                )
            return original_method(decoded_folder, layout)

        monkeypatch.setattr(DecodedFolder, method_name, spy)
        return cache_states

    return spy_on


@pytest.fixture
def scans_per_write(monkeypatch):
    """Record the number of decoded-file scans per table write. Every scan in the first write decodes the files."""
    original_write = DataFrameWriter.parquet
    scan_counts = []

    def spy(writer, *args, **kwargs):
        scan_counts.append(
            len(
                re.findall(
                    r"^\(\d+\) InMemoryTableScan",
                    get_query_plan(writer._df),
                    re.MULTILINE,
                )
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return scan_counts


def test_daily_run_decodes_drop_folder_once(spark, tables_dir, found_decoded):
    cache_states = found_decoded("columns_delivered")
    master_df = daily.daily_run(spark, tables_dir(drop_files=build_archive_rows(FILES)))
    assert by_key(master_df.select("customer_id", "sum_paid_this_month", "MTD_AI")) == {
        "1": (10, None),
        "2": (None, 1),
    }
    assert cache_states == [False, True]


def test_daily_run_writes_calls_when_payments_job_fails(spark, tables_dir, tmp_path):
    files_without_amounts = FILES | {"drops/pay.csv": b"customer_id,create_date\n"}
    with pytest.raises(MissingColumnError):
        daily.daily_run(
            spark,
            tables_dir(drop_files=build_archive_rows(files_without_amounts)),
            output_dir=tmp_path,
        )
    assert {
        row["customer_id"]: row["MTD_AI"]
        for row in read_stored_rows(tmp_path, "ivr_data")
    } == {"1": None, "2": 1}


def test_large_notes_join_does_not_rescan_comments(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(OutputFolder, "_stored", lambda _, name, table, rows: rows)
    features_df = daily.comment_features(
        spark, load_tables_with_large_notes(spark, awkward_dir)
    )
    assert get_query_plan(features_df).count("collection_comment_data.parquet") == 1
    assert to_multiset(features_df) == to_multiset(
        daily.comment_features(spark, awkward_dir)
    )


def test_large_notes_join_handles_hot_duplicate_and_missing_keys(spark, tables_dir):
    notes = [
        {"id": note_id, "status_id": LABEL_IDS[label]}
        for note_id, label in [(5, "PTP"), (6, "RTP"), (6, "Paid")]
    ]
    customer_note_pairs = [(1, 5)] * 2 * HOT_KEY_MIN_ROWS + [
        (2, 6),
        (3, 7),
        (3, None),
        (None, 5),
    ]
    comments = [
        comment(customer, "09-02", comment_id=note_id)
        for customer, note_id in customer_note_pairs
    ]
    input_dir = tables_dir(
        allocation_rows=roster(1, 2, 3, 4),
        collection_comment_data=comments,
        st_comment=notes,
    )
    features_df = daily.comment_features(
        spark, load_tables_with_large_notes(spark, input_dir)
    )
    actual = by_key(
        features_df.select(
            "customer_id", "mtd_most_positive_comment", "mtd_comment_count"
        )
    )
    assert actual == {
        "1": ("PTP", 2 * HOT_KEY_MIN_ROWS),
        "2": ("Paid", 2),
        "3": (None, 2),
        "4": (None, None),
    }


def test_large_notes_join_handles_empty_comments_table(spark, silent_dir):
    assert by_key(
        daily.comment_features(spark, load_tables_with_large_notes(spark, silent_dir))
    ) == dict.fromkeys("12", (None,) * 6)


def test_date_format_report_decodes_files_in_one_scan(
    spark, tables_dir, tmp_path, scans_per_write
):
    report_df = date_format_report(
        spark, tables_dir(drop_files=build_archive_rows(FILES)), output_dir=tmp_path
    )
    assert sorted(report_df.collect()) == [
        ("drops/calls.csv", "answer_date", "default", 2, at("09-03"), at("09-03")),
        ("drops/calls.csv", "answer_date", "unparsed", 1, None, None),
        ("drops/pay.csv", "create_date", "default", 3, at("09-02"), at("09-02")),
    ]
    skipped_paths = sorted(
        row["file_path"] for row in read_stored_rows(tmp_path, "skipped_drops_files")
    )
    assert skipped_paths == ["drops/cut.csv", "drops/empty.csv"]
    assert scans_per_write == [1, 2]


def test_micro_batch_decodes_files_in_one_scan(
    spark, tables_dir, tmp_path, scans_per_write
):
    totals_df = stream_drop_folder(
        spark, tables_dir(drop_files=build_archive_rows(FILES)), output_dir=tmp_path
    )
    assert by_key(totals_df) == {
        "payments": ("1", day("09-02"), 2, 10, None),
        "calls": ("2", day("09-03"), 1, None, 1),
    }
    assert set(by_key(read_batch_table(spark, tmp_path / "live_skipped_files"))) == {
        "drops/cut.csv",
        "drops/empty.csv",
    }
    assert scans_per_write == [1, 2]


@pytest.mark.parametrize("behind", ["live_drop_totals", "live_skipped_files"])
def test_restart_completes_partially_committed_batch(
    spark, tmp_path, monkeypatch, behind
):
    def run_stream():
        return stream_drop_folder(
            spark, Tables(spark), drop_dir=tmp_path / "drops", output_dir=tmp_path
        )

    def apply_unless_lagging(table, batch, rows):
        return not table.location.path.endswith(behind) and original_apply(
            table, batch, rows
        )

    (tmp_path / "drops").mkdir()
    for path in ("drops/pay.csv", "drops/cut.csv"):
        (tmp_path / path).write_bytes(FILES[path])
    original_apply = AppendTable.apply
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "apply", apply_unless_lagging)
        run_stream()
    assert run_stream().select("row_count", "amount").collect() == [(2, 10)]
    assert set(by_key(read_batch_table(spark, tmp_path / "live_skipped_files"))) == {
        "drops/cut.csv"
    }
