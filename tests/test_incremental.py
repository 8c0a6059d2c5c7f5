"""Tests for tables with exactly-once batch writes and the incremental jobs built on them."""

from datetime import date
from decimal import Decimal
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duebook.errors import ConfigurationError, JobError
from duebook.plans import incremental
from duebook.session import run_concurrently
from duebook.sources import batch_tables
from duebook.sources.batch_tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    KeyedCombiner,
    read_batch_table,
)
from duebook.sources.filesystem import Location
from duebook.sources.scratch import checkpoint_root, stage
from tests.tables import at, to_multiset, by_key, append_tables

SUM_BY_KEY = KeyedCombiner("sum", ["key"])


@pytest.fixture
def home(spark, tmp_path):
    return Location(spark, tmp_path / "table")


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, n long")


@pytest.mark.parametrize("merge_every", [1, 2, 10])
def test_apply_is_idempotent_after_reopening_table(home, counts, merge_every):
    for batch_id in ("a", "b/1", "a", "c", "b/1"):
        KeyedTable(home, SUM_BY_KEY, merge_every).apply(
            batch_id, counts(("x", 1), ("x", 1), (batch_id, 5))
        )
    table = KeyedTable(home, SUM_BY_KEY, merge_every)
    assert table.applied_batches == ["a", "b/1", "c"]
    assert by_key(table.read()) == {"x": (6,), "a": (5,), "b/1": (5,), "c": (5,)}
    assert by_key(read_batch_table(home.spark, home.path)) == by_key(table.read())


def test_failed_write_or_commit_preserves_previous_version(home, counts, monkeypatch):
    def open_table():
        return KeyedTable(home, SUM_BY_KEY)

    def interrupt(*_):
        raise KeyboardInterrupt

    open_table().apply("first", counts(("x", 1)))
    with pytest.raises(PySparkException):
        open_table().apply(
            "second",
            counts(("x", 2)).withColumn("n", F.raise_error("stopped").cast("long")),
        )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "create_text", interrupt)
        open_table().apply("second", counts(("x", 2)))
    assert by_key(open_table().read()) == {"x": (1,)}
    assert open_table().apply("second", counts(("x", 2)))
    assert by_key(open_table().read()) == {"x": (3,)}


def test_cleanup_removes_only_superseded_versions_from_current_run(
    home, counts, monkeypatch
):
    monkeypatch.setattr(batch_tables, "READER_GRACE_SECONDS", 0)
    monkeypatch.setattr(Location, "size", lambda _: 1)
    KeyedTable(home, SUM_BY_KEY).apply("earlier run", counts(("x", 1)))
    table = KeyedTable(home, SUM_BY_KEY, merge_every=1)
    for batch_id in "abcd":
        table.apply(batch_id, counts(("x", 1)))
    assert [int(name.partition("-")[0]) for name in home.names("0*")] == [0, 3, 4]
    assert [folder.path for folder in table.superseded_folders()] == [
        f"{home}/{name}" for name in home.names("0*")[:2]
    ]
    assert by_key(table.read()) == {"x": (5,)}


def test_compacts_small_batches_without_rewriting_large_batch(spark, home, counts):
    table = KeyedTable(home, SUM_BY_KEY, merge_every=3)
    table.apply(
        "large",
        spark.range(50_000).select(
            F.md5(F.col("id").cast("string")).alias("key"), F.expr("id AS n")
        ),
    )
    base_files = set(table.read().inputFiles())
    for batch_id in "abcdef":
        table.apply(batch_id, counts(("x", 1)).coalesce(1))
    files = set(table.read().inputFiles())
    assert (
        base_files <= files
        and len(files - base_files) <= 3
        and table.read().filter("key = 'x'").first().n == 6
    )


def test_upsert_keeps_entire_latest_row_when_batches_are_out_of_order(spark, home):
    table = KeyedTable(home, KeyedCombiner("latest", ["key"], ["version"]))
    for version, value in [(2, None), (1, "old")]:
        batch_df = spark.createDataFrame(
            [(value, "x", version)], "value string, key string, version int"
        )
        table.apply(str(version), batch_df)
    assert table.read().collect() == [(None, "x", 2)]


def test_rewrites_only_affected_date_partitions(spark, home):
    table = DailyTable(home, KeyedCombiner("sum", ["day"]), "day")
    day1, day2, day3 = (date(2025, 9, day) for day in (1, 2, 3))
    table.apply(
        "on time", spark.createDataFrame([(day1, 1), (day2, 1)], "day date, n long")
    )
    before_df = table.read()
    table.apply(
        "late", spark.createDataFrame([(day2, 4), (day3, 1)], "day date, n long")
    )
    assert by_key(table.read()) == {day1: (1,), day2: (5,), day3: (1,)}
    assert by_key(before_df) == {day1: (1,), day2: (1,)}
    (unchanged_file,) = set(before_df.inputFiles()) & set(table.read().inputFiles())
    assert str(day1) in unchanged_file


def payment(loaded_at, paid_on, amount, **fields):
    return {
        "customer_id": "1",
        "loaded_at": at(loaded_at),
        "create_date": f"2025-{paid_on}",
        "amt_payment": amount,
        **fields,
    }


def test_payment_summary_supports_advancing_as_of_dates(spark, tables_dir, tmp_path):
    def compute_features(month, day):
        as_of = date(2025, month, day)
        return by_key(
            incremental.incremental_payment_features(
                spark, folder, as_of=as_of, output_dir=tmp_path
            )
        )["1"]

    last_payment_date = date(2025, 10, 2)
    folder = tables_dir(
        payment_rows=[
            payment("08-05", "08-04", "1"),
            payment("09-18 08:00", "10-02", "20"),
        ]
    )
    assert (
        compute_features(9, 18)
        == compute_features(9, 18)
        == (last_payment_date, None, None)
    )
    append_tables(
        folder,
        payment_rows=[
            payment("09-18 21:00", "09-03", "300"),
            payment("09-19 21:00", "09-19", "4000"),
        ],
    )
    assert compute_features(9, 18) == (last_payment_date, Decimal(300), 1)
    assert compute_features(9, 19) == (last_payment_date, Decimal(4300), 2)
    assert compute_features(10, 2) == (last_payment_date, Decimal(20), 1)
    with pytest.raises(ConfigurationError, match="September 2025"):
        compute_features(9, 30)


def test_ledger_upsert_processes_only_new_records(spark, tables_dir, tmp_path):
    pending = payment(
        "09-02", "09-01", "5", transaction_id="T1", presentation_status="PENDING"
    )
    folder = tables_dir(
        payment_rows=[pending, payment("09-02", "09-01", "7", transaction_id="")]
    )
    incremental.payment_ledger_upsert(spark, folder, output_dir=tmp_path)
    append_tables(
        folder,
        payment_rows=[
            pending | {"loaded_at": at("09-25"), "presentation_status": "BOUNCED"}
        ],
    )
    ledger_df = incremental.payment_ledger_upsert(spark, folder, output_dir=tmp_path)
    assert by_key(ledger_df.select("transaction_id", "presentation_status")) == {
        "T1": ("BOUNCED",)
    }
    missing_id_df = read_batch_table(
        spark, tmp_path / "payments_without_transaction_id"
    )
    assert to_multiset(missing_id_df.select("amt_payment")) == to_multiset([("7",)])


def test_late_call_restatement_is_idempotent(spark, tables_dir, tmp_path):
    call = {"customer_id": "1", "start_date": at("09-10")}
    folder = tables_dir(
        ivr_calls=[call, call | {"loaded_at": at("09-20"), "disposition": "ANSWERED"}]
    )
    restated_df = incremental.late_call_restatement(spark, folder, output_dir=tmp_path)
    assert restated_df.collect() == [("1", date(2025, 9, 10), 1, 0, 2, 1)]
    assert (
        incremental.late_call_restatement(spark, folder, output_dir=tmp_path).collect()
        == restated_df.collect()
    )
    daily_counts_df = read_batch_table(spark, tmp_path / "daily_call_counts")
    assert daily_counts_df.collect() == [("1", date(2025, 9, 10), 2, 1)]

    append_tables(folder, ivr_calls=[call | {"loaded_at": at("09-21")}])
    restated_df = incremental.late_call_restatement(
        spark, folder, as_of=date(2025, 9, 22), output_dir=tmp_path
    )
    assert restated_df.collect() == [("1", date(2025, 9, 10), 2, 1, 3, 1)]
    assert sorted(
        row.attempts
        for row in read_batch_table(spark, tmp_path / "restated_calls").collect()
    ) == [2, 3]


def test_recovers_restatements_after_post_commit_interrupt(
    spark, tables_dir, tmp_path, monkeypatch
):
    def commit_and_interrupt(table, batch_id, df):
        AppendTable.apply(table, batch_id, df)
        raise KeyboardInterrupt

    folder = tables_dir(
        ivr_calls=[
            {"customer_id": "1", "start_date": at("09-10"), "loaded_at": at("09-20")}
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyTable, "apply", commit_and_interrupt)
        incremental.late_call_restatement(spark, folder, output_dir=tmp_path)
    restated_df = incremental.late_call_restatement(spark, folder, output_dir=tmp_path)
    assert restated_df.collect() == [("1", date(2025, 9, 10), 0, 0, 1, 0)]


def test_incremental_results_match_full_refresh_for_any_arrival_order(
    spark, tables_dir, tmp_path
):
    # The last two deliveries are halves of one export, so they share a file name and load timestamp.
    deliveries = [("08-20", "5"), ("09-20", "7"), ("09-20", "9")]
    folders = {order: tables_dir() for order in permutations(range(3))}
    jobs = [incremental.payment_ledger_upsert, incremental.incremental_payment_features]
    jobs.append(incremental.late_call_restatement)

    def ingest_deliveries(order):
        folder = folders[order]
        output_dir = tmp_path / "".join(map(str, order))
        for index in order:
            loaded_at, amount = deliveries[index]
            call = {
                "customer_id": "1",
                "start_date": at("08-10"),
                "loaded_at": at(loaded_at),
            }
            append_tables(
                folder,
                payment_rows=[
                    payment(loaded_at, "09-02", amount, transaction_id=amount)
                ],
                ivr_calls=[call],
            )
            ledger_df, features_df, _ = (
                job(spark, folder, output_dir=output_dir) for job in jobs
            )
        daily_counts_df = read_batch_table(spark, output_dir / "daily_call_counts")
        return (
            set(by_key(ledger_df)),
            features_df.first()[2:],
            daily_counts_df.first().attempts,
        )

    assert (
        run_concurrently(spark, ingest_deliveries, folders)
        == [({"5", "7", "9"}, (21, 3), 3)] * 6
    )


def test_allows_feed_rewrite_but_rejects_rows_added_to_processed_delivery(
    spark, tables_dir, tmp_path
):
    def compute_payment_totals(row_count):
        folder = tables_dir(payment_rows=[payment("09-02", "09-01", "5")] * row_count)
        return incremental.incremental_payment_features(
            spark, folder, output_dir=tmp_path
        ).first()[2:]

    assert compute_payment_totals(2) == compute_payment_totals(2) == (10, 2)
    with pytest.raises(JobError, match="rewritten with more rows"):
        compute_payment_totals(3)


def test_stage_writes_to_shared_checkpoint_dir(spark):
    (staged_file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
    assert Location(spark, checkpoint_root(spark)).absolute_path in staged_file


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        checkpoint_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        checkpoint_root(make_fake_session({}))
