"""Streaming jobs produce correct results regardless of batching, restarts and replays."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from duebook.catalog import discover_jobs
from duebook.errors import ConfigurationError
from duebook.plain_sql import has_statement, load_statement
from duebook.sources import feeds, files
from duebook.sources.batch_tables import AppendTable, read_batch_table
from duebook.sources.filesystem import Location
from duebook.sources.tables import Tables
from duebook.streaming import drop_folder
from duebook.streaming.drop_folder import stream_drop_folder
from duebook.streaming.payments import stream_payment_dedup
from duebook.streaming.sinks import deduplicate_stream, start_table_sink
from tests.awkward import generate_edge_case_tables
from tests.tables import assert_equals_sql, to_multiset, append_tables

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name.startswith("stream_") and has_statement(name)
}


def remove_last_checkpoint_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.rglob("_checkpoint/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_sql_after_out_of_order_batches_restarts_and_replay(
    spark, tables_dir, tmp_path, name
):
    rows_by_table = generate_edge_case_tables(seed=2)
    feed_rows = {table: rows_by_table.pop(table) for table in feeds.TABLES.values()}
    input_dir = tables_dir(**rows_by_table)
    for batch_index in range(3):
        append_tables(
            input_dir,
            **{table: rows[batch_index::3] for table, rows in feed_rows.items()},
        )
        result_df = STREAMING_JOBS[name](spark, input_dir, output_dir=tmp_path)
        if batch_index == 1:
            remove_last_checkpoint_commit(tmp_path)
    assert_equals_sql(result_df, input_dir, load_statement(name))


def test_running_stream_deduplicates_across_micro_batches(spark, tables_dir, tmp_path):
    input_dir = tables_dir(collection_view=[{"customer_id": 1}, {"customer_id": None}])
    table = AppendTable(Location(spark, tmp_path))
    query = start_table_sink(
        deduplicate_stream(Tables(spark, input_dir).stream("collection_view")),
        table,
        every="50 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_tables(
            input_dir,
            collection_view=[{"customer_id": customer} for customer in (1, 2, 2, None)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(table.read()) == to_multiset([(1,), (2,), (None,)])


def test_payments_without_transaction_id_are_written_to_side_table_once(
    spark, tables_dir, tmp_path
):
    input_dir = tables_dir(
        payment_rows=[
            {"transaction_id": txn_id, "remarks": "kept"} for txn_id in (None, "", "T1")
        ]
    )
    for _ in range(2):
        assert stream_payment_dedup(spark, input_dir, output_dir=tmp_path).count() == 1
    unidentified_df = read_batch_table(spark, tmp_path / "live_unidentified_payments")
    assert to_multiset(
        unidentified_df.select("transaction_id", "remarks")
    ) == to_multiset([(None, "kept"), ("", "kept")])


def test_drop_folder_ingests_each_file_exactly_once(spark, tmp_path):
    def ingest_and_get_totals():
        totals_df = stream_drop_folder(
            spark, Tables(spark), drop_dir=drop_dir, output_dir=output_dir
        )
        return totals_df.select("feed", "row_count", "amount", "connects")

    drop_dir = tmp_path / "incoming"
    output_dir = tmp_path / "output"
    drop_dir.mkdir()
    payments_csv = "customer_id,amt_payment,create_date\n1,10,2025-09-02\n1,5,never\n"
    (drop_dir / "pay.csv").write_text(payments_csv)
    assert ingest_and_get_totals().collect() == [("payments", 1, 10, None)]

    remove_last_checkpoint_commit(output_dir)
    (drop_dir / "pay (1).csv").write_text(payments_csv)
    os.utime(drop_dir / "pay (1).csv", (10**9, 10**9))
    (drop_dir / "calls.csv").write_text("CustomerID,endDate\n1,9/2/2025\n")
    # This file is intentionally truncated.
    (drop_dir / "cut.csv").write_text('customer_id\n"1')
    assert to_multiset(ingest_and_get_totals()) == to_multiset(
        [("payments", 2, 20, None), ("calls", 1, None, 0)]
    )
    skipped_df = read_batch_table(spark, output_dir / "live_skipped_files")
    assert skipped_df.select("file_path", "status").collect() == [
        ("drops/cut.csv", "unreadable")
    ]


def test_drop_folder_splits_large_files_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def ingest_and_get_totals():
        totals_df = stream_drop_folder(
            spark, Tables(spark), drop_dir=drop_dir, output_dir=tmp_path / "output"
        )
        return totals_df.select("row_count", "amount").collect()

    drop_dir = tmp_path / "incoming"
    drop_dir.mkdir()
    (drop_dir / "pay.csv").write_text(
        "customer_id,amt_payment,create_date\n" + "1,10,2025-09-02\n" * 100
    )
    (drop_dir / "backup.zip").write_bytes(bytes(2000))
    monkeypatch.setattr(files, "PIECE_BYTES", 300)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(drop_folder, "unused_files", None)
        ingest_and_get_totals()
    (drop_dir / "more.csv").write_text(
        "customer_id,amt_payment,create_date\n1,5,2025-09-02\n"
    )
    assert ingest_and_get_totals() == [(101, 1005)]


def test_streaming_static_table_raises_configuration_error(spark, silent_dir):
    with pytest.raises(ConfigurationError, match="payment_rows"):
        Tables(spark, silent_dir, payment_rows=spark.range(1)).stream("payment_rows")
