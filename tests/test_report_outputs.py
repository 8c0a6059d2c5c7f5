"""Test the output tables that reports write in addition to the DataFrame they return."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from duebook.errors import MissingColumnError
from duebook.reports.portfolio import agent_worklist
from duebook.reports.quality import feed_quality_report, quarantine_payment_rows
from duebook.sources.tables import Tables
from tests.tables import read_stored_rows


def test_every_payment_row_is_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    quarantine_payment_rows(spark, awkward_dir, output_dir=tmp_path)
    source_rows = {
        row["row_id"]: row for row in read_stored_rows(awkward_dir, "payment_rows")
    }
    accepted = read_stored_rows(tmp_path, "accepted_payments")
    quarantined = read_stored_rows(tmp_path, "quarantined_payments")
    assert sorted(row["row_id"] for row in accepted + quarantined) == sorted(
        source_rows
    )
    assert all(
        row.pop("problems") and row == source_rows[row["row_id"]] for row in quarantined
    )
    assert all(
        row["customer_id"] and row["amt_payment"] is not None for row in accepted
    )


def test_worklist_writes_one_partition_per_sheet_regardless_of_name(
    spark, awkward_dir, tmp_path
):
    worklist_rows = agent_worklist(
        spark, awkward_dir, length=2, output_dir=tmp_path
    ).collect()
    partition_dirs = (tmp_path / "agent_worklist.parquet").glob("sheet=*")
    partition_counts = [
        Counter(pq.read_table(path)["source_file"].to_pylist())
        for path in partition_dirs
    ]
    assert len(partition_counts) > 1 and all(
        len(counts) == 1 and counts.total() <= 2 for counts in partition_counts
    )
    assert sum(partition_counts, Counter()) == Counter(
        row.source_file for row in worklist_rows
    )


def test_quality_report_raises_on_missing_required_column(spark, silent_dir):
    tables = Tables(spark, silent_dir)
    with pytest.raises(MissingColumnError, match="ts_tickets.*source"):
        feed_quality_report(
            spark, tables.replacing(ts_tickets=tables["ts_tickets"].drop("source"))
        )
