"""Test models for holdout accuracy, data leakage and recovery of synthetic effects."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.models.anomalies import payment_anomaly_scores
from duebook.models.call_answers import call_answer_model
from duebook.models.forecast import month_end_forecast
from duebook.models.payment_odds import (
    contact_uplift,
    payment_propensity,
    promise_keep_model,
)
from duebook.models.scoring import LogisticScorer
from duebook.models.segments import customer_segments
from duebook.sources import feeds
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Tables
from tests.tables import at, to_multiset, by_key, select, read_stored_rows

PAYMENT_LABELS_SQL = """
    SELECT customer_id,
           EXISTS (FROM payments p WHERE p.customer_id = r.customer_id AND strftime(day, '%Y-%m') = '2025-09')
    FROM allocation_roster r
"""
PROMISE_KEPT_LABELS_SQL = """
    SELECT *, EXISTS (FROM valid_payments v WHERE v.customer_id = p.customer_id AND day BETWEEN promise_day AND due_day)
    FROM promises p WHERE promise_day >= '2025-09-01' AND due_day <= '2025-09-30'
"""
ANSWERED = """
    SELECT customer_id, start_date, bool_or(answered) FROM calls
    WHERE customer_id IS NOT NULL AND start_date >= '2025-09-01' GROUP BY ALL
"""
# Maps each classifier to its output name, SQL for its expected rows and labels, and its minimum ROC AUC.
CLASSIFIERS = {
    payment_propensity: ("payment_propensity", PAYMENT_LABELS_SQL, 0.72),
    promise_keep_model: ("promise_keeping", PROMISE_KEPT_LABELS_SQL, 0.66),
    call_answer_model: ("call_answers", ANSWERED, 0.66),
}


def roc_area(rows):
    positives, negatives = (
        np.array([row.score for row in rows if row[-1] == label])
        for label in (True, False)
    )
    return np.mean(
        [
            (score > negatives).mean() + (score == negatives).mean() / 2
            for score in positives
        ]
    )


def load_tables_before_day(spark, input_dir, day, *feed_names):
    tables = Tables(spark, input_dir)
    cutoff_filter = F.col("day").isNull() | (F.col("day") < F.lit(day))
    return tables.replacing(
        **{
            feeds.TABLES[name]: feeds.FEED_READERS[name](tables).where(cutoff_filter)
            for name in feed_names
        }
    )


def scores(df):
    return {row[:-2]: row.score for row in df.collect()}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "silent_dir"])
@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_returns_probability_and_label_for_every_row(
    spark, request, tmp_path, job, data
):
    input_dir = request.getfixturevalue(data)
    model_name, labels_sql, min_auc = CLASSIFIERS[job]
    rows = job(spark, input_dir, output_dir=tmp_path).collect()
    sql_blocks = "allocation_roster, payments, valid_payments, promises, calls"
    assert to_multiset((*row[:-2], row[-1]) for row in rows) == to_multiset(
        select(input_dir, sql_blocks, labels_sql)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    if data == "sample_dir":
        (metrics,) = read_stored_rows(tmp_path, f"{model_name}_quality")
        assert metrics["roc_area"] == pytest.approx(roc_area(rows), abs=1e-3)
        assert metrics["roc_area"] >= min_auc
        assert metrics["mean_score"] == pytest.approx(metrics["share_of_yes"], abs=0.1)


def test_propensity_scores_do_not_leak_current_month_data(spark, sample_dir):
    truncated_tables = load_tables_before_day(
        spark, sample_dir, date(2025, 9, 1), *feeds.FEED_READERS
    )
    assert scores(payment_propensity(spark, truncated_tables)) == scores(
        payment_propensity(spark, sample_dir)
    )


def test_promise_scores_do_not_leak_future_payments(spark, sample_dir):
    truncated_tables = load_tables_before_day(
        spark, sample_dir, date(2025, 9, 10), "payments"
    )
    cutoff_filter = "promise_day <= '2025-09-10'"
    expected = scores(promise_keep_model(spark, sample_dir).where(cutoff_filter))
    assert (
        scores(promise_keep_model(spark, truncated_tables).where(cutoff_filter))
        == expected
    )


def test_call_scores_do_not_leak_holdout_dispositions(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    disposition = F.when(
        F.col("start_date") >= F.lit(date(2025, 9, 1)), "ANSWERED"
    ).otherwise(F.col("disposition"))
    modified_tables = tables.replacing(
        ivr_calls=tables["ivr_calls"].withColumn("disposition", disposition)
    )
    assert scores(call_answer_model(spark, modified_tables)) == scores(
        call_answer_model(spark, tables)
    )


def test_scorer_save_and_load_round_trip(spark, tmp_path):
    train_df = spark.range(200).select(
        F.col("id").alias("x"), (F.col("id") % 7 + F.col("id") > 100).alias("y")
    )
    scorer = LogisticScorer.fit(train_df, ["x"], "y")
    outputs = OutputFolder(spark, tmp_path)
    scorer.save(outputs, "example")
    assert LogisticScorer.load(outputs, "example") == scorer
    assert roc_area(scorer.score(train_df).select("score", "y").collect()) > 0.99


@pytest.mark.parametrize("delay", [1, 2, 8])
def test_uplift_separates_responders_from_regular_payers(spark, tables_dir, delay):
    # Synthetic data: customers with IDs below 400 pay every week regardless of contact, the rest pay only
    # after an agent call, and the dialer has no effect.
    rng = random.Random(6)
    payments = []
    comments = []
    calls = []
    for customer in range(1, 800):
        for week in range(11):
            week_start = at("07-04") + timedelta(weeks=week)
            has_agent_call = rng.random() < 0.1
            comments += [
                {"customer_id": customer, "create_date": week_start}
            ] * has_agent_call
            calls += [{"customer_id": str(customer), "start_date": week_start}] * (
                rng.random() < 0.5
            )
            if customer < 400 or has_agent_call:
                payment = {
                    "amt_payment": "10",
                    "create_date": f"{week_start + timedelta(days=delay):%Y-%m-%d}",
                }
                payments.append({"customer_id": str(customer), **payment})
    roster = [{"customer_id": str(customer)} for customer in range(1, 800)]
    activity = {
        "payment_rows": payments,
        "collection_comment_data": comments,
        "ivr_calls": calls,
    }
    input_dir = tables_dir(allocation_rows=roster, **activity)
    pdf = contact_uplift(spark, input_dir).toPandas()
    regular_payers = pdf[pdf.customer_id.astype(int) < 400]
    responders = pdf[pdf.customer_id.astype(int) >= 400]
    # Customers with a payment pending from an earlier call will pay within two weeks without further contact.
    pending_ids = {
        row["customer_id"] for row in payments if row["create_date"] > "2025-09-18"
    }
    has_pending_payment = responders.customer_id.isin(pending_ids)
    assert (
        responders.agent_uplift.mean() > 0.5
        and (responders[~has_pending_payment].best_action == "agent").all()
    )
    assert (
        regular_payers.agent_uplift.mean() < 0.03
        and regular_payers.chance_if_left.mean() > 0.95
    )
    assert (regular_payers.best_action == "leave").mean() > 0.5
    assert abs(pdf.dialer_uplift.mean()) < 0.03


@pytest.mark.parametrize("data", ["awkward_dir", "silent_dir"])
def test_uplift_scores_every_roster_customer_regardless_of_history(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    uplift = by_key(contact_uplift(spark, input_dir))
    assert set(uplift) == {
        customer
        for (customer,) in select(
            input_dir, "allocation_roster", "FROM allocation_roster"
        )
    }
    assert all(None not in values for values in uplift.values())


def k_means_cost(points, rng):
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 6:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=distances / distances.sum())]
        )
    for _ in range(60):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[assignments == segment].mean(axis=0) for segment in range(6)]
        )
    return ((points - centroids[assignments]) ** 2).sum()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segment_cost_is_close_to_best_of_ten_k_means_runs(
    spark, request, tmp_path, data
):
    input_dir = request.getfixturevalue(data)
    columns = "customer_id, (app_login = 'Yes')::INTEGER, payment_count_this_month, mtd_comment_count, MTD_AI, MTD_CI"
    master = sorted(
        select(input_dir, "master_totals", f"SELECT {columns} FROM master_totals")
    )
    assignments = by_key(customer_segments(spark, input_dir, output_dir=tmp_path))
    assert set(assignments) == {row[0] for row in master}

    points = np.log1p([[value or 0 for value in row[1:]] for row in master])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([assignments[row[0]][0] for row in master])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    best_cost = min(
        k_means_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 1.1 * best_cost
    sizes = {
        row["segment"]: row["customers"]
        for row in read_stored_rows(tmp_path, "segment_profiles")
    }
    assert sizes == dict(enumerate(np.bincount(segments)))


@pytest.mark.parametrize("kinds", [0, 1, 3, 6, 7])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tables_dir, kinds):
    roster = [{"customer_id": str(customer)} for customer in range(kinds * 3)]
    calls = [
        row | {"answer_date": at("09-02")}
        for row in roster
        for _ in range(int(row["customer_id"]) // 3 * 9)
    ]
    assignments = by_key(
        customer_segments(spark, tables_dir(allocation_rows=roster, ivr_calls=calls))
    )
    assert {segment for (segment,) in assignments.values()} == set(range(min(kinds, 6)))
    assert (
        len(
            {(int(customer) // 3, segment) for customer, segment in assignments.items()}
        )
        == kinds
    )


def test_forecast_is_accurate_and_does_not_leak_future_data(spark, sample_dir):
    by_day = by_key(month_end_forecast(spark, sample_dir))
    actuals_sql = "SELECT day, count(*) FROM payments WHERE day BETWEEN '2025-09-19' AND '2025-09-30' GROUP BY day"
    assert {day: count for day, (_, count) in by_day.items()} == dict(
        select(sample_dir, "payments", actuals_sql)
    )
    forecast_total, actual_total = map(sum, zip(*by_day.values()))
    assert forecast_total == pytest.approx(actual_total, rel=0.2)
    truncated_tables = load_tables_before_day(
        spark, sample_dir, date(2025, 9, 19), "payments"
    )
    assert by_key(month_end_forecast(spark, truncated_tables)) == {
        day: (forecast, 0) for day, (forecast, _) in by_day.items()
    }


@pytest.mark.parametrize("days_of_history", [0, 10, 40, 200])
def test_constant_history_produces_constant_forecast(
    spark, tables_dir, days_of_history
):
    payments = [
        {"create_date": str(date(2025, 9, 18) - timedelta(days=lag))}
        for lag in range(days_of_history)
    ] * 20
    forecasts = [
        row.forecast_payments
        for row in month_end_forecast(
            spark, tables_dir(payment_rows=payments)
        ).collect()
    ]
    assert forecasts == [pytest.approx(20 if payments else 0, abs=0.5)] * 12


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tables_dir):
    # Synthetic data: each customer pays roughly their own fixed amount by card on the 5th of every month.
    rng = random.Random(8)
    payments = {
        (customer, month): {
            "customer_id": str(customer),
            "create_date": f"2025-{month:02}-05",
            "amt_payment": f"{100 * customer * rng.uniform(0.9, 1.1):.2f}",
            "mode": "card",
        }
        for customer in range(1, 60)
        for month in range(1, 10)
    }
    payments[2, 9]["amt_payment"] = "5000"
    payments[3, 9]["mode"] = "cash"
    payments[4, 10] = payments[4, 9] | {"create_date": "2025-09-06"}
    scored_df = payment_anomaly_scores(
        spark, tables_dir(payment_rows=list(payments.values()))
    )
    ranked = scored_df.orderBy("review_rank").collect()
    assert {row.customer_id: row.main_reason for row in ranked[:3]} == {
        "2": "size",
        "3": "mode",
        "4": "rhythm",
    }
    assert all(
        row.usual_amount == pytest.approx(100 * int(row.customer_id), rel=0.1)
        for row in ranked
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "silent_dir"])
def test_every_current_month_payment_is_scored_and_ranked(spark, request, data):
    input_dir = request.getfixturevalue(data)
    pdf = payment_anomaly_scores(spark, input_dir).toPandas()
    month_sql = "SELECT row_id FROM payments WHERE customer_id IS NOT NULL AND strftime(day, '%Y-%m') = '2025-09'"
    assert sorted(pdf.row_id) == sorted(
        row_id for (row_id,) in select(input_dir, "payments", month_sql)
    )
    assert np.isfinite(pdf.anomaly_score).all() and (pdf.anomaly_score >= 0).all()
    assert (
        pdf.review_rank == pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()
