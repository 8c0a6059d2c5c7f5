"""Test that jobs with a reference SQL query match its result exactly."""

import pytest

from duebook.catalog import discover_jobs
from duebook.plain_sql import has_statement, load_statement
from tests.tables import assert_equals_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_statement(name)}


@pytest.fixture
def unhelpful_settings(spark):
    """Disable automatic broadcast joins and AQE, and use a time zone with a DST transition on 9 March 2025."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "America/New_York",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.usefixtures("unhelpful_settings")
@pytest.mark.parametrize(
    "name",
    [
        "customer_master",
        "customer_timeline",
        "dialer_peak_load",
        "late_call_restatement",
        "login_sessions",
        "outcome_transitions",
        "payment_attribution",
        "stream_campaign_hourly",
        "tickets_after_calls",
        "warehouse_login_extract",
    ],
)
def test_result_does_not_depend_on_session_settings(spark, awkward_dir, name):
    assert_equals_sql(JOBS[name](spark, awkward_dir), awkward_dir, load_statement(name))
