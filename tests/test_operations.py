"""Test the lead list, release checks, retention purge, and ID and date audits against hand-computed results."""

import csv
from datetime import datetime
from decimal import Decimal

import pytest

from duebook.errors import ConfigurationError, MissingInputError
from duebook.plans.file_loads import date_format_report, load_call_files
from duebook.plans.release import CHECKS_TABLE, RELEASED_TABLE, release_master
from duebook.plans.retention import retention_purge
from duebook.reports.leads import dialer_lead_list
from duebook.reports.quality import text_id_match_gap
from duebook.sources.tables import Tables
from tests.rows import call, comment, payment, roster
from tests.tables import at, to_multiset, by_key, append_tables, read_stored_rows


def test_leads_are_dialled_or_suppressed_by_first_matching_rule(
    spark, tables_dir, tmp_path
):
    recent_days = [f"09-{day}" for day in range(13, 19)]
    input_dir = tables_dir(
        allocation_rows=roster(*range(1, 9)),
        collection_comment_data=[
            comment(1, "07-01", "Stop Calling"),
            comment(3, "08-20", ptp_date=at("09-18")),
            comment(6, "09-19", "Stop Calling"),
            comment(7, "08-20", ptp_date=at("09-30")),
            comment(8, "09-10", ptp_date=at("09-17")),
        ],
        payment_rows=[
            payment("1", "09-02"),
            payment("2", "09-01"),
            payment("3", "08-19"),
            payment("3", "09-05", status="bounced"),
            payment("6", "09-19"),
            payment("7", "08-20"),
        ],
        ivr_calls=[
            call(4, "09-10", mobile_number="n/a"),
            call(4, "09-19", mobile_number="44"),
            *(call(5, start_time) for start_time in recent_days),
            call(5, "09-18 23:59", mobile_number="55"),
            *(
                call(6, start_time, mobile_number="66")
                for start_time in [*recent_days, *recent_days, "09-12 23:59"]
            ),
            call(7, "09-01", "answered", mobile_number="+7 1"),
            call(7, "09-02", mobile_number="72"),
            call(8, "09-02", mobile_number="9"),
            call(8, "09-02", mobile_number="82"),
        ],
    )
    for _ in range(2):
        leads = by_key(dialer_lead_list(spark, input_dir, output_dir=tmp_path))
    suppressed = {
        "1": (None, "stop"),
        "2": (None, "paid"),
        "3": (None, "promised"),
        "4": (None, "no_phone"),
    }
    assert leads == suppressed | {
        "5": ("55", "rest"),
        "6": ("66", "dial"),
        "7": ("71", "dial"),
        "8": ("82", "dial"),
    }
    csv_parts = [
        part.read_text().splitlines()
        for part in (tmp_path / "dialer_upload.csv").glob("*.csv")
    ]
    assert sorted(
        row["phone"] for lines in csv_parts for row in csv.DictReader(lines)
    ) == ["66", "71", "82"]
    assert sorted(
        row["customer_id"] for row in read_stored_rows(tmp_path, "held_back_leads")
    ) == list("12345")


def test_master_is_released_only_if_it_reconciles_with_feeds(
    spark, tables_dir, tmp_path
):
    def attempt_release(candidate):
        checks = release_master(
            spark, input_dir, output_dir=tmp_path, candidate=candidate
        ).collect()
        return {row.released for row in checks}, {
            row[1:4] for row in checks if not row.passed
        }

    input_dir = tables_dir(
        allocation_rows=roster(1, 2), payment_rows=[payment("1", "09-02")]
    )
    assert attempt_release("fresh") == ({True}, set())
    released_files = set((tmp_path / f"{RELEASED_TABLE}.parquet").iterdir())
    append_tables(
        input_dir,
        payment_rows=[
            payment("2", "09-03", "0.01"),
            payment("off the roster", "09-03"),
        ],
    )
    mismatches = {
        ("sum_paid_this_month", 5, Decimal("5.01")),
        ("payment_count_this_month", 1, 2),
    }
    assert attempt_release("stale") == ({False}, mismatches)
    assert set((tmp_path / f"{RELEASED_TABLE}.parquet").iterdir()) == released_files
    assert len(read_stored_rows(tmp_path, CHECKS_TABLE)) == 18


def test_purge_deletes_exactly_the_rows_of_expired_customers(
    spark, tables_dir, tmp_path
):
    retained_rows = [
        payment("1", "01-01"),
        payment("2", "01-01"),
        payment("3", "01-01"),
        *[payment(None, "01-01")] * 2,
    ]
    input_dir = tables_dir(
        allocation_rows=roster(1),
        collection_view=[{"customer_id": 2}, {"customer_id": None}],
        ts_tickets=[
            {"user_id": 3, "create_date": at("08-19")},
            {"user_id": 4, "create_date": at("08-18 23:59")},
        ],
        payment_rows=[
            *retained_rows,
            payment(" 04.0", "01-01"),
            payment("4", "undated"),
            payment("PX-5", "08-18"),
        ],
    )
    empty_feed_counts = dict.fromkeys(["logins", "comments", "calls"], (0, 0, 0))
    counts = by_key(retention_purge(spark, input_dir, output_dir=tmp_path))
    assert counts == empty_feed_counts | {"tickets": (1, 1, 1), "payments": (3, 5, 2)}
    remaining_rows = sorted(
        read_stored_rows(tmp_path, "payment_rows"), key=lambda row: row["row_id"]
    )
    assert remaining_rows == read_stored_rows(input_dir, "payment_rows")[:5]

    source_tables = Tables(spark, input_dir)
    purged_tables = Tables(
        spark,
        tmp_path,
        **{
            name: source_tables[name] for name in ("allocation_rows", "collection_view")
        },
    )
    assert {
        row.rows_erased for row in retention_purge(spark, purged_tables).collect()
    } == {0}


def test_unsafe_purge_raises_without_writing_output(
    spark, tables_dir, silent_dir, tmp_path
):
    tables_without_view = Tables(
        spark, allocation_rows=Tables(spark, silent_dir)["allocation_rows"]
    )
    for source in (tables_dir(), tables_without_view):
        with pytest.raises(MissingInputError):
            retention_purge(spark, source, output_dir=tmp_path)
    with pytest.raises(ConfigurationError):
        retention_purge(spark, silent_dir, output_dir=f"{silent_dir}/")
    assert not list(tmp_path.iterdir())


def test_match_gap_compares_text_ids_with_normalized_ids(spark, tables_dir):
    input_dir = tables_dir(
        allocation_rows=roster("0123", "\t0123\xa0", "123", "px-1", " "),
        payment_rows=[
            payment("0123 ", "09-01"),
            payment("123.0", "09-01", "2"),
            payment("123", "09-01", "1,0"),
        ],
        ivr_calls=[call("123", "09-01"), call("PX-1", "09-01")],
    )
    assert by_key(text_id_match_gap(spark, input_dir)) == {
        "0123": ("123", 2, 1, 0, 5, 3, 1, 7),
        "123": ("123", 2, 1, 1, 0, 3, 1, 7),
        "px-1": ("px-1", 1, 0, 0, 0, 0, 0, 0),
    }


def test_dates_are_parsed_with_first_matching_format(spark, tables_dir):
    accepted = [
        "3/4/2025",
        " 13/4/2025",
        "9/1/2025T7:05:09.5 ",
        "2025-09-01 07:05:09.000001",
        "8-sEp-2025",
        "NA",
    ]
    unparseable = [
        "31-Sep-2025",
        "8-Sept-2025",
        "8-Abc-2025",
        "30/2/2025",
        "13/4/2025 7:00",
        "2025-09-01 7:05.5",
        " ",
    ]
    unparseable += ["2025-09-01 07:05:09.1234567", "2025-09-01 24:00:00.5"]
    content = "CustomerID,startDate\n" + "".join(
        f"1,{cell}\n" for cell in accepted + unparseable
    )
    input_dir = tables_dir(
        drop_files=[{"file_path": "drops/calls.csv", "content": content.encode()}]
    )
    assert by_key(
        date_format_report(spark, input_dir).drop("file_path", "column_name")
    ) == {
        "default": (1, at("03-04"), at("03-04")),
        "day_first": (1, at("04-13"), at("04-13")),
        "fraction": (2, at("09-01 07:05:09.000001"), at("09-01 07:05:09.5")),
        "month_name": (1, at("09-08"), at("09-08")),
        "unparsed": (9, None, None),
    }
    loaded_df = (
        load_call_files(spark, input_dir, date_formats=["day_first"])
        .select("start_date")
        .dropna()
    )
    assert to_multiset(loaded_df) == to_multiset(
        [(datetime(2025, 3, 4),), (datetime(2025, 4, 13),)]
    )
