"""Test the physical plan properties that determine job performance at scale."""

import re
from itertools import product

import pytest

from duebook.catalog import discover_jobs, get_job_options
from duebook.features import calls
from duebook.features.master import build_feed_summary, build_master_view
from duebook.features.roster import build_roster
from duebook.period import DEFAULT_AS_OF
from duebook.plans.extracts import decoded_comments
from duebook.reports.portfolio import agent_worklist
from duebook.sources.feeds import CALL_TIMES
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Tables

LAZY_REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if ".reports." in job.__module__ and "output_dir" not in get_job_options(job)
}


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_global_windows(
    spark, awkward_dir, name
):
    plan = get_query_plan(LAZY_REPORTS[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\w+#\w+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize(
    ("feed", "pushed", "read"),
    [
        (
            "logins",
            "GreaterThanOrEqual(create_date,2025-09-02",
            "customer_id:bigint,create_date:timestamp_ntz",
        ),
        (
            "tickets",
            "GreaterThanOrEqual(create_date,2024-01-02",
            "user_id:bigint,source:string,create_date",
        ),
        (
            "comments",
            "LessThan(create_date,2025-10-01",
            "customer_id:bigint,comment_id:bigint,dis_head",
        ),
        (
            "calls",
            "LessThan(answer_date,2025-10-01",
            "customer_id:string,answer_date:timestamp_ntz,disposition",
        ),
    ],
)
def test_feed_scans_use_predicate_pushdown_and_column_pruning(
    tables, feed, pushed, read
):
    plan = get_query_plan(build_feed_summary(tables, feed, DEFAULT_AS_OF))
    assert pushed in plan and f"ReadSchema: struct<{read}" in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_feed_overlap",
        "call_date_mode_gap",
        "collection_funnel",
        "daily_call_counts",
        "ivr_features_all_attempts",
        "month_activity_calendar",
        "off_roster_activity",
    ],
)
def test_monthly_reports_push_date_filters_down_to_every_call_scan(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(calls, "stage", lambda df: df)
    monkeypatch.setattr(OutputFolder, "_stored", lambda _, name, table, rows: rows)
    plan = get_query_plan(discover_jobs()[name](spark, sample_dir))
    scans = [node for node in plan.split("\n\n") if "ivr_calls.parquet" in node]
    assert scans
    for scan, time_col in product(scans, CALL_TIMES):
        assert re.search(
            rf"PushedFilters: .*GreaterThanOrEqual\({time_col},2025-09-01.*LessThan\({time_col},2025-10-01",
            scan,
        )


def test_feeds_are_aggregated_before_one_shuffle_and_joins_add_no_shuffle(
    spark, tables
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feeds = ["logins", "tickets", "payments", "calls"]
        plan = get_query_plan(
            build_master_view(tables, DEFAULT_AS_OF, build_roster(tables), feeds)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes.count("Scan") == nodes.count("Exchange") == 6
    assert all(
        previous.endswith("Aggregate")
        for previous, node in zip(nodes, nodes[1:])
        if node == "Exchange"
    )


def test_logins_are_aggregated_before_joining_collection_view(tables):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(build_feed_summary(tables, "logins", DEFAULT_AS_OF)),
        re.MULTILINE,
    )
    join_index = next(
        index for index, node in enumerate(nodes) if node.endswith("Join")
    )
    assert not any(node.endswith("Aggregate") for node in nodes[join_index:])


def test_worklist_applies_partial_limit_before_shuffling_by_sheet(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(
        OutputFolder, "write_table", lambda _, name, rows, partition_by: rows
    )
    assert re.search(
        r"row_number\(\), 100, Partial", get_query_plan(agent_worklist(spark, tables))
    )


def test_decoded_comments_are_sorted_by_date_descending(spark, awkward_dir):
    timestamps = [
        row.comment_date for row in decoded_comments(spark, awkward_dir).collect()
    ]
    assert timestamps and timestamps == sorted(timestamps, reverse=True)
