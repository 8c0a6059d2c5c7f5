"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from duebook.reports import estimates
from duebook.sources import feeds
from duebook.sources.tables import Tables
from tests.tables import by_key, select, read_stored_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "silent_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact, scale=None):
    return pytest.approx(exact, abs=max(2, 0.03 * (exact if scale is None else scale)))


def build_large_tables(spark, base_dir, name, count, **columns):
    """Return tables in which one feed has too many rows for any sketch to represent exactly."""
    tables = Tables(spark, base_dir)
    df = spark.range(count, numPartitions=12).select(
        *(F.expr(sql).alias(column) for column, sql in columns.items())
    )
    return tables.replacing(
        **{name: tables[name].unionByName(df, allowMissingColumns=True)}
    )


def test_approx_customers_reached(spark, folder):
    exact_sql = """
        SELECT coalesce(campaign, '(all)'), coalesce(region, '(all)'), count(*), count(DISTINCT customer_id)
        FROM (SELECT *, coalesce(campaign_name, '(none)') AS campaign, coalesce(circle, '(none)') AS region FROM calls)
        WHERE answered AND customer_id IS NOT NULL GROUP BY CUBE (campaign, region) HAVING count(*) > 0
    """
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_customers_reached(spark, folder).collect()
    }
    assert actual == {
        row[:2]: (row[2], approx_estimate(row[3]))
        for row in select(folder, "calls", exact_sql)
    }


def test_approx_active_app_users(spark, folder, tmp_path):
    exact_sql = """
        SELECT day, count(*), list(DISTINCT customer_id) FROM logins
        WHERE day IS NOT NULL AND customer_id IN (SELECT customer_id::VARCHAR FROM collection_view) GROUP BY day
    """
    daily_logins = select(folder, "logins", exact_sql)

    def count_active_users(end_date, days):
        return len(
            {
                user
                for day, _, users in daily_logins
                if end_date - timedelta(days) < day <= end_date
                for user in users
            }
        )

    expected = {
        day: (
            login_count,
            *(approx_estimate(count_active_users(day, days)) for days in (1, 7, 30)),
        )
        for day, login_count, _ in daily_logins
    }
    assert (
        by_key(estimates.approx_active_app_users(spark, folder, output_dir=tmp_path))
        == expected
    )
    assert len(read_stored_rows(tmp_path, "daily_login_sketches")) == len(daily_logins)


def test_approx_payment_quantiles(spark, folder):
    exact_sql = """
        SELECT date_trunc('month', day)::DATE, coalesce(payment_channel, '(none)'), list(amount ORDER BY amount)
        FROM payments WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in select(folder, "payments", exact_sql)}
    actual = estimates.approx_payment_quantiles(spark, folder).collect()
    assert {row[:2]: row.payment_count for row in actual} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in actual:
        amounts = groups[row[:2]]
        for name, rank in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name])
                <= rank * len(amounts)
                <= bisect_right(amounts, row[name]) + 1
            )


def test_large_group_quantiles_are_within_rank_error(spark, silent_dir):
    column_exprs = {"amt_payment": "string(id + 1)", "create_date": "'2025-09-01'"}
    tables = build_large_tables(
        spark, silent_dir, "payment_rows", 300_000, **column_exprs
    )
    (row,) = estimates.approx_payment_quantiles(spark, tables).collect()
    assert all(
        abs(float(row[name]) / 300_000 - rank) < 0.002
        for name, rank in estimates.QUANTILES.items()
    )


def assert_heavy_hitters(actual, exact_counts):
    total_calls = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count >= 0.0005 * total_calls
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert (
            exact_counts[key] >= 0.00025 * total_calls
            and abs(estimate - exact_counts[key]) <= 0.00025 * total_calls
            and total == total_calls
        )


def test_approx_most_dialled(spark, folder):
    counts = select(
        folder,
        "calls",
        "SELECT customer_id, count(*) FROM calls WHERE customer_id IS NOT NULL GROUP BY 1",
    )
    assert_heavy_hitters(
        by_key(estimates.approx_most_dialled(spark, folder)), dict(counts)
    )


def test_approx_most_dialled_when_cardinality_exceeds_sketch_capacity(
    spark, silent_dir
):
    id_expr = "CASE WHEN id % 3 = 0 THEN 'house' WHEN id % 3 = 1 THEN 'c' || floor(sqrt(id)) ELSE 'r' || id END"
    tables = build_large_tables(
        spark, silent_dir, "ivr_calls", 600_000, customer_id=id_expr
    )
    counts = dict(tables["ivr_calls"].groupBy("customer_id").count().collect())
    assert_heavy_hitters(by_key(estimates.approx_most_dialled(spark, tables)), counts)


def test_approx_feed_overlap(spark, folder):
    query = "SELECT DISTINCT customer_id FROM {} WHERE customer_id IS NOT NULL AND strftime(day, '%Y-%m') = '2025-09'"
    customers = {
        feed: set(select(folder, feed, query.format(feed)))
        for feed in feeds.FEED_READERS
    }
    expected = {}
    for left, right in combinations(sorted(customers), 2):
        union_size = len(customers[left] | customers[right])
        expected[left, right] = (
            approx_estimate(union_size),
            approx_estimate(len(customers[left] & customers[right]), union_size),
        )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_feed_overlap(spark, folder).collect()
    }
    assert actual == expected
    assert all(
        0 <= intersection_size <= union_size
        for union_size, intersection_size in actual.values()
    )
