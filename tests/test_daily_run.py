"""End-to-end tests for the daily run: outputs, reruns, restarts, warnings and exit codes."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from duebook.catalog import discover_jobs
from duebook.cli import main
from duebook.errors import MissingInputError, RowCountError
from duebook.period import DEFAULT_AS_OF
from duebook.plans import daily, snapshots
from duebook.plans.daily_run import JOB_TABLES, MASTER, ROSTER, DailyRun, compile_master
from duebook.sources.filesystem import Location
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Tables
from tests.tables import to_multiset, by_key, append_tables, read_stored_rows
from tests.workbooks import workbook


def data_files(data_dir: Path) -> dict[str, set[Path]]:
    """Return each table's part files. Spark generates new file names on every write."""
    return {
        path.name.removesuffix(".parquet"): set(path.rglob("part-*"))
        for path in data_dir.glob("[!_]*")
    }


def rewritten(before: dict, after: dict) -> set[str]:
    return {name for name in after if after[name] != before.get(name)}


def read_job_tables(data_dir: Path) -> dict:
    return {
        name: to_multiset(
            tuple(row.items()) for row in read_stored_rows(data_dir, name)
        )
        for name in JOB_TABLES.values()
    }


def store(data_dir: Path, name: str, **columns: list) -> None:
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    return DailyRun(
        Tables(spark, sample_dir), OutputFolder(spark, tmp_path), DEFAULT_AS_OF
    )


def test_daily_run_is_idempotent(run, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "duebook"):
        master_df = run.run()["master"]
    first_outputs = read_job_tables(tmp_path)
    run.run()
    assert read_job_tables(tmp_path) == first_outputs

    day_columns = [name for name in master_df.columns if name.startswith("2025-09-")]
    assert day_columns and day_columns == sorted(
        day_columns, key=lambda name: (name[-2:], name)
    )
    assert (
        f"with app_login the master has {len(first_outputs[ROSTER])} rows and 3 columns"
        in caplog.text
    )


def test_resume_runs_only_unfinished_jobs(spark, run, tmp_path, tmp_path_factory):
    def raise_connection_error():
        raise ConnectionError("the ticket database is down")

    replace(run, as_of=date(2025, 8, 20)).run()
    with pytest.raises(ConnectionError):
        replace(
            run, tables=run.tables.replacing(ts_tickets=raise_connection_error)
        ).run(resume=True)
    files_after_failure = data_files(tmp_path)
    run.run(resume=True)
    assert rewritten(files_after_failure, data_files(tmp_path)) == {
        "tickets_data",
        MASTER,
    }

    baseline_dir = tmp_path_factory.mktemp("unbroken")
    replace(run, outputs=OutputFolder(spark, baseline_dir)).run()
    assert read_job_tables(tmp_path) == read_job_tables(baseline_dir)


def test_partial_refresh_and_month_end_snapshot_do_not_rewrite_other_tables(
    spark, run, sample_dir, tmp_path
):
    run.run()
    before = data_files(tmp_path)
    daily.month_end_master(spark, sample_dir, output_dir=tmp_path)
    assert rewritten(before, data_files(tmp_path)) == {"snapshots"}
    assert (tmp_path / "snapshots/2025-08-31" / f"{MASTER}.parquet").is_dir()
    daily.master_partial_refresh(spark, sample_dir, output_dir=tmp_path)
    assert rewritten(before, data_files(tmp_path)) == {
        "snapshots",
        "payments_data",
        MASTER,
    }


def test_standalone_job_without_roster_keeps_source_customers(
    spark, tables_dir, tmp_path, caplog
):
    tables = Tables(
        spark,
        tables_dir(
            payment_rows=[{"customer_id": "9"}], allocation_rows=[{"customer_id": "1"}]
        ),
    )
    results = DailyRun(tables, OutputFolder(spark, tmp_path), DEFAULT_AS_OF).run(
        ["payments", "tickets"]
    )
    assert set(by_key(results["payments"])) == {"9"}
    assert "no roster was found" in caplog.text
    assert (
        "ts_tickets is empty" in caplog.text
        and "payment_rows is empty" not in caplog.text
    )


def test_master_logs_and_skips_invalid_tables(spark, tmp_path, caplog):
    store(tmp_path, ROSTER, customer_id=["1", "2"])
    store(tmp_path, "app_login", customer_id=[2, 3], app_login=["Yes", "Yes"])
    store(tmp_path, "payments_data", account=["1"], paid=[5])
    store(
        tmp_path,
        "comments_report",
        customer_id=pa.array([], pa.string()),
        notes=pa.array([], pa.string()),
    )
    (tmp_path / "ivr_data.parquet").mkdir()
    store(tmp_path / "ivr_data.parquet", "part-0", customer_id=["1"], MTD_AI=[4])

    assert by_key(compile_master(OutputFolder(spark, tmp_path))) == {
        "1": (None,),
        "2": ("Yes",),
    }
    skip_reasons = {
        "tickets_data": "missing",
        "payments_data": "keyless",
        "comments_report": "empty",
        "ivr_data": "half-written",
    }
    assert all(
        f"skipping the table {name}: it is {reason}" in caplog.text
        for name, reason in skip_reasons.items()
    )


def test_duplicate_join_keys_do_not_fan_out_master_rows(spark, tmp_path, caplog):
    store(tmp_path, ROSTER, customer_id=["1", "2", "02"])
    store(tmp_path, "app_login", customer_id=["1", "01"], a=[1, 1])
    store(tmp_path, "tickets_data", customer_id=["1", "1"], b=[1, 2])
    assert by_key(compile_master(OutputFolder(spark, tmp_path))) == {
        "1": (1,),
        "2": (None,),
    }
    assert (
        "skipping the table tickets_data: it has different rows for the id 1"
        in caplog.text
    )


def test_previous_table_is_preserved_until_write_completes(
    spark, tmp_path, monkeypatch
):
    def interrupt_final_move(source, target):
        if target.path == outputs.location("t").path:
            raise KeyboardInterrupt
        original_move_to(source, target)

    outputs = OutputFolder(spark, tmp_path)
    original_move_to = Location.move_to
    outputs.write_table("t", spark.range(1))
    with pytest.raises(PySparkException):
        outputs.write_table(
            "t",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"),
        )
    with pytest.raises(RowCountError):
        outputs.write_table("t", spark.range(2), expected_rows=3)
    assert len(read_stored_rows(tmp_path, "t")) == 1

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_final_move)
        outputs.write_table("t", spark.range(3))
    outputs.write_table("t", spark.range(4))
    assert [
        len(read_stored_rows(data_dir, "t"))
        for data_dir in (tmp_path, tmp_path / "_standby")
    ] == [4, 3]


def test_master_requires_non_empty_roster(spark, tmp_path):
    with pytest.raises(MissingInputError):
        compile_master(OutputFolder(spark, tmp_path))
    store(tmp_path, ROSTER, customer_id=pa.array([], pa.string()))
    with pytest.raises(MissingInputError):
        compile_master(OutputFolder(spark, tmp_path))


def test_snapshot_rerun_overwrites_only_its_partition(spark, tables_dir, tmp_path):
    data_dir = tables_dir(allocation_rows=[{"customer_id": "1"}])
    snapshots.daily_snapshot_backfill(
        spark, data_dir, as_of=date(2025, 9, 3), output_dir=tmp_path
    )
    append_tables(
        data_dir, payment_rows=[{"customer_id": "1", "create_date": "2025-09-01"}]
    )
    rerun_date = date(2025, 9, 2)
    snapshots.daily_snapshot_backfill(
        spark, data_dir, as_of=rerun_date, first_day=rerun_date, output_dir=tmp_path
    )
    counts = {
        row["snapshot_day"]: row["payment_count_this_month"]
        for row in read_stored_rows(tmp_path, "daily_snapshots")
    }
    assert counts == {"2025-09-01": None, "2025-09-02": 1, "2025-09-03": None}


def test_month_to_date_metrics_reset_at_month_start(spark, tables_dir, tmp_path):
    payments = [{"customer_id": "1", "create_date": "2025-08-31", "amt_payment": "5"}]
    data_dir = tables_dir(allocation_rows=[{"customer_id": "1"}], payment_rows=payments)
    changes_df = snapshots.master_change_feed(
        spark, data_dir, as_of=date(2025, 9, 1), output_dir=tmp_path
    )
    expected = {
        "sum_paid_this_month": ("5.00", None),
        "payment_count_this_month": ("1", None),
    }
    assert by_key(changes_df.drop("customer_id")) == expected
    assert (tmp_path / "master_changes.parquet/reporting_day=2025-09-01").is_dir()


@pytest.fixture
def command(spark, silent_dir, tmp_path):
    """Provide a function that runs the CLI against a real workbook and drop folder and returns the exit code."""
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops/pay.csv").write_text(
        "customer_id,amt_payment,create_date\n7,12.5,2025-09-02\n"
    )
    (tmp_path / "roster.xlsx").write_bytes(workbook([["Customer Id"], [7], [8]]))
    path_options = {
        "tables": silent_dir,
        "allocation": tmp_path / "roster.xlsx",
        "drops": tmp_path / "drops",
        "output": tmp_path,
    }
    return lambda *args: main(
        [
            args[0],
            *(f"--{name}={path}" for name, path in path_options.items()),
            *args[1:],
        ]
    )


def test_cli_builds_master_from_real_files(command, tmp_path):
    assert command("daily", "--as-of=2025-09-18") == 0
    payment_totals = {
        row["customer_id"]: row["sum_paid_this_month"]
        for row in read_stored_rows(tmp_path, MASTER)
    }
    assert payment_totals == {"7": 12.5, "8": None}


def test_cli_supports_text_ids_and_extra_date_formats(command, tmp_path):
    def run_and_read_totals(data_dir, table, *args):
        assert command(*args, "--as-of=2025-09-18") == 0
        return {
            row["customer_id"]: row["sum_paid_this_month"]
            for row in read_stored_rows(data_dir, table)
        }

    (tmp_path / "roster.xlsx").write_bytes(workbook([["Customer Id"], ["7"], [" 007"]]))
    (tmp_path / "drops/more.csv").write_text(
        "customer_id,amt_payment,create_date\n007 ,1,9/3/2025\n7,20,3-sep-2025\n"
    )
    assert run_and_read_totals(tmp_path, MASTER, "daily") == {"7": 13.5}
    assert run_and_read_totals(
        tmp_path, MASTER, "daily", "--text-ids", "--date-formats", "month_name"
    ) == {"7": 32.5, "007": 1}
    assert run_and_read_totals(
        tmp_path / "results",
        "daily_run",
        "run",
        "daily_run",
        "--date-formats",
        "d-MMM-yyyy",
    ) == {"7": 33.5}


def test_exit_code_identifies_failure_type(command, tmp_path, monkeypatch):
    monkeypatch.delenv("REDSHIFT_HOST", raising=False)
    daily_args = ("daily", "--as-of=2025-09-18")
    assert command(*daily_args, f"--drops={tmp_path / 'nowhere'}") == 1
    assert (
        command(*daily_args, f"--tables={tmp_path / 'nowhere'}", "--jobs", "tickets")
        == 1
    )
    assert command(*daily_args, "--warehouse") == 3
    assert command("daily", "--as-of=soon") == 3
    (tmp_path / "drops/calls.csv").write_text("CustomerID\n7\n")
    assert command(*daily_args, "--jobs", "ivr") == 3
    (tmp_path / "roster.xlsx").write_bytes(workbook([["Account"], [7]]))
    assert command(*daily_args) == 2


def test_cli_lists_and_runs_jobs_by_name(command, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )
    for name in ("load_payment_files", "stream_drop_folder"):
        assert command("run", name) == 0
        assert [
            row["customer_id"] for row in read_stored_rows(tmp_path / "results", name)
        ] == ["7"]
    assert command("run", "neglected_customers") == 3
    assert command("run", "no_such_job") == 3


def test_cli_sets_job_specific_options(command, tmp_path):
    backfill_args = ("run", "daily_snapshot_backfill", "--as-of=2025-09-18")
    assert command(*backfill_args, "--set", "first_day=2025-09-17") == 0
    days = {
        row["snapshot_day"]
        for row in read_stored_rows(tmp_path / "results", "daily_snapshot_backfill")
    }
    assert days == {date(2025, 9, 17), date(2025, 9, 18)}
    assert (
        command(*backfill_args, "--set", "first_day=soon")
        == command(*backfill_args, "--set", "colour=red")
        == 3
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
