"""Helpers for writing small input tables and reading results back as plain Python values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from duebook.features.outcomes import DEFAULT_OUTCOME_RANKING
from duebook.plain_sql import prepend_ctes
from duebook.sources.layouts import CALLS, PAYMENTS

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
_LANDING_FIELDS = {"source_file": TEXT, "loaded_at": TIME}
SCHEMAS = {
    "allocation_rows": {"customer_id": TEXT, "source_file": TEXT},
    "payment_rows": {
        "row_id": LONG,
        **dict.fromkeys(PAYMENTS.columns, TEXT),
        **_LANDING_FIELDS,
    },
    "ivr_calls": {
        **dict.fromkeys(CALLS.columns, TEXT),
        **dict.fromkeys(("start_date", "answer_date", "end_date"), TIME),
        **dict.fromkeys(
            ("attempt_num", "call_duration", "bill_seconds", "credits_used"), pa.int32()
        ),
        **_LANDING_FIELDS,
    },
    "drop_files": {"file_path": TEXT, "modified_at": TIME, "content": pa.binary()},
    "device_login_logs": {
        "customer_id": LONG,
        "create_date": TIME,
        "source": TEXT,
        "app_type": TEXT,
    },
    "ts_tickets": {"user_id": LONG, "source": TEXT, "create_date": TIME},
    "collection_comment_data": {
        **dict.fromkeys(
            ("customer_id", "comment_id", "dis_head", "dis_body", "dis_sub"), LONG
        ),
        **dict.fromkeys(("callback_date", "ptp_date", "create_date"), TIME),
    },
    "st_comment": {"id": LONG, "status_id": LONG},
    "st_customer_detail": {"id": LONG},
    "collection_view": {"customer_id": LONG},
    "collection_labels": {"id": LONG, "kind": TEXT, "label": TEXT},
    "outcome_ladder": {
        "label": TEXT,
        "priority": pa.int32(),
        "contactable": pa.bool_(),
    },
}

# All label kinds share the same IDs.
LABEL_IDS = {
    label: label_id
    for label_id, label in enumerate(
        [*DEFAULT_OUTCOME_RANKING.priorities, "Abe", "Zed", "ptp", "", None]
    )
}
_LOOKUPS = {
    "collection_labels": [
        {"id": label_id, "kind": kind, "label": label}
        for kind in ("status", "header", "disposition", "sub_disposition")
        for label, label_id in LABEL_IDS.items()
    ],
    "outcome_ladder": [
        {
            "label": label,
            "priority": priority,
            "contactable": label in DEFAULT_OUTCOME_RANKING.contactable,
        }
        for label, priority in DEFAULT_OUTCOME_RANKING.priorities.items()
    ],
}
_NON_NULL_DEFAULTS = {
    "source_file": "export",
    "loaded_at": datetime(2025, 9, 10),
    "modified_at": datetime(2025, 9, 10),
}
_serial_counter = count(1)


def at(text: str) -> datetime:
    """Parse ``MM-DD`` with an optional time of day into a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def append_tables(data_dir: Path | str, **tables: Sequence[dict]) -> None:
    """Append one Parquet file to each named table. Omitted columns are null unless they have a default."""
    for name, rows in tables.items():
        table_path = Path(data_dir) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        records = [
            {"row_id": next(_serial_counter), **_NON_NULL_DEFAULTS, **row}
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            table_path / f"part-{next(_serial_counter)}.parquet",
        )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables. Tables that are not provided are empty, except for the default lookup tables."""
    append_tables(data_dir, **(dict.fromkeys(SCHEMAS, ()) | _LOOKUPS | tables))
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a complete DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def select(data_dir: str, cte_names: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the named library CTEs prepended and return its rows."""
    return run_sql(data_dir, prepend_ctes(f"-- uses: {cte_names}\n{sql}"))[1]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def by_key(df: DataFrame) -> dict:
    """Map each row's first column, which must be unique, to a tuple of its remaining values."""
    rows = df.collect()
    values_by_key = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"the columns are {df.columns}, not {columns}"
    actual = to_multiset(df)
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"unexpected rows {list(actual - expected)[:3]}, missing rows {list(expected - actual)[:3]}"
