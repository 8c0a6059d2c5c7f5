"""End-to-end job tests on small datasets covering boundaries, ties and nulls, with hand-computed expected results."""

from decimal import Decimal

import pytest

from duebook.plans import daily, extracts
from duebook.reports import (
    activity,
    conduct,
    dialer,
    outcomes,
    payments,
    portfolio,
    quality,
)
from duebook.streaming.calls import stream_campaign_hourly, stream_daily_call_counts
from duebook.streaming.customers import (
    stream_comment_features,
    stream_customer_activity,
    stream_login_features,
)
from duebook.streaming.payments import stream_kept_promises
from tests.rows import call, comment, day, login, payment, roster, ticket
from tests.tables import LABEL_IDS, at, to_multiset

SEPTEMBER_DATES = [day(f"09-{day_of_month:02}") for day_of_month in range(1, 31)]


@pytest.fixture
def expect(spark, tables_dir):
    def assert_job_output(job, expected, **tables):
        assert to_multiset(job(spark, tables_dir(**tables))) == to_multiset(expected)

    return assert_job_output


def test_customer_master_preserves_customers_and_columns_when_feeds_are_empty(expect):
    null_features = (*[None] * 6, [None] * 30, [None] * 30, None, None)
    expect(
        daily.customer_master,
        [
            ("1", "No", None, "mail", "1-3 months", day("09-02"), 5, 1, *null_features),
            ("2", "No", *[None] * 6, *null_features),
        ],
        allocation_rows=roster(1, 2),
        ts_tickets=[ticket(1, "07-31", source="mail")],
        payment_rows=[payment(1, "09-02")],
    )


def test_ivr_attempts_are_dated_by_first_non_null_timestamp(expect):
    remaining_days = [None] * 28
    expect(
        daily.ivr_features_all_attempts,
        [
            ("1", [1, 1, *remaining_days], [1, None, *remaining_days], 2, 1),
            ("2", [0, 1, *remaining_days], [None] * 30, 1, 0),
        ],
        allocation_rows=roster(1, 2),
        ivr_calls=[
            call(1, "08-31 23:59", "ANSWERED", answer_date=at("09-01")),
            call(1, "09-02"),
            call(2, None, end_date=at("09-02")),
            call(2, "09-30 23:59", "ANSWERED", answer_date=at("10-01")),
        ],
    )


def test_login_flag_is_null_instead_of_no_without_roster(expect):
    expect(
        daily.features_without_roster,
        [("1", "Yes", at("09-02"), *[None] * 13), ("2", *[None] * 15)],
        collection_view=[{"customer_id": 1}, {"customer_id": 3}],
        device_login_logs=[
            login(1, "09-02"),
            login(2, "09-02"),
            login(3, "09-01 23:59"),
        ],
        payment_rows=[payment(2, "undated")],
    )


def test_stage_counts(expect):
    expect(
        daily.stage_counts,
        [
            ("allocation", 3, 2, 1, 1),
            ("app_login", 3, 2, 1, 3),
            ("tickets", 0, 0, 1, 3),
            ("payments", 2, 1, 1, 4),
            ("comments", 1, 0, 1, 7),
            ("ivr", 2, 1, 1, 4),
            ("master", 1, 1, 1, 17),
        ],
        allocation_rows=roster(1, "01", " "),
        collection_view=[{"customer_id": 2}] * 2,
        device_login_logs=[login(2, "09-02"), login(2, "09-02"), login(1, "09-02")],
        payment_rows=[payment(9, "undated"), payment(None, "09-02")],
        collection_comment_data=[comment(1, "10-01")],
        ivr_calls=[call(1, "09-02"), call(1, "09-02", answer_date=at("09-02"))],
    )


def test_decoded_comments_fall_back_to_status_only_when_header_is_null(expect):
    expect(
        extracts.decoded_comments,
        [
            (1, "", "PTP", "Zed", None, None, at("09-01")),
            *[(None, "Abe", None, None, None, None, at("09-30"))] * 2,
        ],
        st_comment=[{"id": 7, "status_id": LABEL_IDS["Abe"]}],
        collection_comment_data=[
            comment(
                1,
                "09-01",
                "PTP",
                comment_id=7,
                dis_head=LABEL_IDS[""],
                dis_sub=LABEL_IDS["Zed"],
            ),
            *[
                comment(
                    None, "09-30", comment_id=7, dis_head=LABEL_IDS[None], dis_sub=999
                )
            ]
            * 2,
            comment(1, "10-01"),
        ],
    )


def test_timeline_breaks_timestamp_ties_by_feed_and_detail(expect):
    midnight = at("09-02")
    expect(
        activity.customer_timeline,
        [
            ("1", 1, midnight, "call", "BUSY", None),
            ("1", 2, midnight, "login", None, None),
            ("1", 3, midnight, "login", None, None),
            ("1", 4, midnight, "payment", None, 5),
            ("1", 5, at("09-03"), "comment", "PTP", None),
        ],
        allocation_rows=roster(1),
        device_login_logs=[
            login(1, "09-02"),
            login(1, "09-02"),
            login(1, None),
            login(2, "09-02"),
        ],
        payment_rows=[payment(1, "09-02 18:00")],
        collection_comment_data=[comment(1, "09-03", "PTP")],
        ivr_calls=[call(1, "09-02")],
    )


def test_activity_calendar_zero_fills_inactive_days(expect):
    counts_by_date = {
        day("09-01"): (1, 0, 1, 0, 0, 0),
        day("09-30"): (0, 1, 0, 0, 2, 1),
    }
    expect(
        activity.month_activity_calendar,
        [("1", date, *counts_by_date.get(date, [0] * 6)) for date in SEPTEMBER_DATES],
        allocation_rows=roster(1),
        device_login_logs=[login(1, "09-01"), login(1, "08-31 23:59")],
        ts_tickets=[ticket(1, "09-30 23:59")],
        payment_rows=[payment(1, "09-01", status="BOUNCED")],
        ivr_calls=[
            call(1, "09-30", "answered"),
            call(1, "09-30", "ANSWERED "),
            call(1, "10-01"),
        ],
    )


def test_gap_of_exactly_30_minutes_continues_session(expect):
    next_session_start = at("09-03 00:50:01")
    expect(
        activity.login_sessions,
        [
            ("1", at("09-02 23:50"), at("09-03 00:20"), 3, False),
            ("1", next_session_start, next_session_start, 1, True),
        ],
        device_login_logs=[
            login(1, ts)
            for ts in ("09-02 23:50", "09-02 23:50", "09-03 00:20", "09-03 00:50:01")
        ],
        payment_rows=[payment(1, "09-03")],
    )


def test_eighth_distinct_call_in_seven_days_is_a_breach(expect):
    start_times = [f"09-01 0{hour}:00" for hour in range(7)]
    calls = [call(customer, ts) for customer in (1, 2) for ts in start_times * 2]
    expect(
        conduct.call_frequency_breaches,
        [("1", day("09-07"), 1, 8)],
        ivr_calls=[*calls, call(1, "09-07 23:59"), call(2, "09-08")],
    )


def test_only_calls_strictly_after_first_stop_request_are_breaches(expect):
    stop_requests = [
        comment(1, "08-01", "Stop Calling"),
        comment(1, "08-03", "Stop Calling"),
    ]
    expect(
        conduct.stop_calling_breaches,
        [("1", at("08-01"), 2, at("08-02"), at("09-02"))],
        collection_comment_data=[
            *stop_requests,
            comment(1, "08-05", "PTP"),
            comment(2, None, "Stop Calling"),
        ],
        ivr_calls=[
            *(call(1, ts) for ts in ("08-01", "08-02", "08-02", "09-02", None)),
            call(2, "09-02"),
        ],
    )


def test_callback_is_fulfilled_by_any_subsequent_comment_on_due_date(expect):
    expect(
        conduct.missed_callbacks,
        [
            ("2", at("09-02 09:00"), at("09-02 15:00"), at("09-18 23:00")),
            ("3", at("09-01"), at("09-17"), None),
        ],
        collection_comment_data=[
            comment(1, "09-01", callback_date=at("09-02 15:00")),
            comment(1, "09-02 08:00"),
            *[comment(2, "09-02 09:00", callback_date=at("09-02 15:00"))] * 2,
            comment(2, "09-18 23:00"),
            comment(3, "09-01", callback_date=at("09-17")),
            comment(3, "09-19"),
            comment(4, "09-01", callback_date=at("09-18")),
        ],
    )


def test_two_day_call_lookback_includes_start_and_excludes_ticket_time(expect):
    expect(
        conduct.tickets_after_calls,
        [("1", at("09-03"), 3, 1, at("09-02"))],
        ts_tickets=[ticket(1, "09-03"), ticket(1, "09-03"), ticket(1, "09-06")],
        ivr_calls=[
            call(1, "09-01", "ANSWERED"),
            *(call(1, ts) for ts in ("08-31 23:59", "09-02", "09-02", "09-03")),
        ],
    )


def test_customer_counts_as_lost_only_if_all_answer_times_that_day_are_null(expect):
    expect(
        dialer.call_date_mode_gap,
        [
            (date, *((4, 1, 3, 1) if date.day == 2 else [0] * 4))
            for date in SEPTEMBER_DATES
        ],
        ivr_calls=[
            call(1, "09-01", answer_date=at("09-02")),
            *(call(customer, "09-02") for customer in (1, 2, 2, None)),
        ],
    )


def test_campaign_performance(expect):
    expect(
        dialer.campaign_performance,
        [
            (day("09-01"), "(none)", 4, 2, 1, 2, 1, 3, 0, 0.5, 1.5),
            (day("08-01"), "A", 1, 0, 0, 1, 0, 0, 9, 0.0, None),
        ],
        ivr_calls=[
            call(1, "09-01", "ANSWERED", digits_pressed="1", credits_used=3),
            call("01", "09-02", digits_pressed=""),
            call(2, "09-02"),
            call(None, "09-02", "ANSWERED"),
            call(1, "08-31", campaign_name="A", bill_seconds=9),
            call(1, None),
        ],
    )


def test_best_time_to_call_breaks_ties_by_fewest_calls_then_earliest_hour(expect):
    answered_calls = [call(1, f"09-01 {hour}:00", "ANSWERED") for hour in (10, 11, 12)]
    expect(
        dialer.best_time_to_call,
        [("1", 11, 1, 1), ("2", None, None, None), ("3", None, None, None)],
        allocation_rows=roster(1, 2, 3),
        ivr_calls=[*answered_calls, call(1, "09-02 10:59"), call(2, "09-02")],
    )


def test_retry_yield_merges_simultaneous_calls_and_caps_attempt_number(expect):
    expect(
        dialer.retry_yield,
        [
            (1, "FIRST", 2, 1, 0.5),
            (2, "ANSWERED", 1, 0, 0.0),
            (3, "UNKNOWN", 1, 0, 0.0),
            *((attempt_number, "BUSY", 1, 0, 0.0) for attempt_number in range(4, 10)),
            (10, "BUSY", 3, 0, 0.0),
        ],
        ivr_calls=[
            call(1, "09-01", "answered"),
            call(1, "09-01", "FAILED"),
            call(1, "09-01 01:00", None),
            *(call(1, f"09-01 {hour}:00", "busy") for hour in range(10, 20)),
            call(1, "09-02"),
        ],
    )


def test_any_answer_among_simultaneous_calls_resets_unanswered_streak(expect):
    calls = [
        call(1, f"09-0{day_of_month}", mobile_number="+9 1")
        for day_of_month in range(1, 5)
    ]
    expect(
        dialer.unanswered_streaks,
        [("1", "91", 4, 2, 1, at("09-03")), ("1", "7", 1, 0, 0, at("09-01"))],
        ivr_calls=[
            *calls,
            call(1, "09-03", "ANSWERED", mobile_number="91"),
            call(1, "09-01", "ANSWERED", mobile_number="7"),
            call(1, "09-01", mobile_number="none"),
        ],
    )


def test_peak_load_counts_calls_across_midnight_with_exclusive_end_time(expect):
    intervals = [
        ("09-01 23:00", "09-02 01:00"),
        *[("09-02 00:30", "09-02 02:00")] * 2,
        ("09-02 01:00", "09-02 02:00"),
    ]
    expect(
        dialer.dialer_peak_load,
        [
            ("n", day("09-01"), 1, 1, at("09-01 23:00")),
            ("n", day("09-02"), 3, 3, at("09-02 00:30")),
        ],
        ivr_calls=[
            call(None, start, end_date=at(end), slave_id="n")
            for start, end in [*intervals, ("09-03", "09-03")]
        ],
    )


def test_connect_rate_at_exactly_half_of_two_week_baseline_is_not_flagged(expect):
    attempts = [
        ("09-01", "ANSWERED"),
        ("09-15", "ANSWERED"),
        ("09-15", "BUSY"),
        ("09-16", "BUSY"),
    ]
    expect(
        dialer.connect_rate_drops,
        [
            ("x", day("09-01"), 1, 1.0, None, False),
            ("x", day("09-15"), 2, 0.5, 1.0, False),
            ("x", day("09-16"), 1, 0.0, 0.5, True),
        ],
        ivr_calls=[
            *(call(None, *attempt, operator="x") for attempt in attempts),
            call(1, "09-16"),
        ],
    )


def test_unrecognised_outcomes_rank_last(expect):
    month = day("09-01")
    expect(
        outcomes.outcome_distribution,
        [
            (month, "PTP", 3, 2, 1, 0.5),
            (month, "ptp", 20, 1, 1, 0.25),
            (month, "(none)", 20, 1, 0, 0.25),
        ],
        collection_comment_data=[
            *(comment(1, "09-01", outcome) for outcome in ("PTP", "PTP", "ptp")),
            comment(None, "09-30"),
            comment(1, None, "PTP"),
        ],
    )


def test_outcome_history_closes_period_when_outcome_changes(expect):
    outcome_events = [
        ("09-01", "PTP"),
        ("09-02", None),
        ("09-03", "Abe"),
        ("09-03", "PTP"),
        ("09-04", "ptp"),
    ]
    expect(
        outcomes.outcome_history,
        [
            ("1", at("09-01"), "PTP", at("09-04"), False),
            ("1", at("09-04"), "ptp", None, True),
        ],
        collection_comment_data=[comment(1, *event) for event in outcome_events],
    )


def test_later_transaction_record_supersedes_regardless_of_date_or_customer(expect):
    expect(
        payments.net_collections,
        [("1", Decimal("30.50"), 1, 2, 4, Decimal("23.50")), ("2", 0, 0, 0, 0, 0)],
        payment_rows=[
            payment(1, "09-01", "1", "BOUNCED", transaction_id="T"),
            payment(None, "10-01", "1", transaction_id="T"),
            payment(1, "09-18", "2", "bounced", transaction_id=""),
            payment(
                1, "08-31", "4", "Pending", transaction_id="", received_date="9/1/2025"
            ),
            payment(1, "09-02", "24", "BOUNCED "),
            payment(1, "09-02", "-0.5"),
            payment(1, "09-19", "100"),
            payment(2, "09-02", None),
        ],
    )


def test_running_total_is_null_only_until_first_non_null_amount(expect):
    expect(
        payments.monthly_payment_history,
        [
            ("1", day("01-01"), 1, None, None, None),
            ("1", day("03-01"), 2, 3, 3, 2),
            ("1", day("04-01"), 1, None, 3, 1),
        ],
        payment_rows=[
            payment(1, *args)
            for args in [
                ("01-31", None),
                ("03-01", "5"),
                ("03-31", "-2"),
                ("04-01", "1,0"),
            ]
        ],
    )


def test_top_bounce_reason_breaks_ties_lexicographically(expect):
    bounces = [
        payment(None, "09-01", "2", "bounced", mode="UPI", bounce_reason=reason)
        for reason in ("a", "B", None, None)
    ]
    expect(
        payments.bounce_rates,
        [
            (day("09-01"), "upi", 5, 4, 0.8, 8, "B"),
            (day("09-01"), "unknown", 1, 0, 0.0, 0, None),
        ],
        payment_rows=[
            *bounces,
            payment(1, "09-30", mode="upi", bounce_reason="a"),
            payment(1, "09-02"),
        ],
    )


def test_recovery_curve_counts_new_payer_once_even_with_null_amount(expect):
    first_row = (SEPTEMBER_DATES[0], 0, 1, 0, 1, 0.5)
    last_row = (SEPTEMBER_DATES[-1], 5, 0, 5, 1, 0.5)
    expect(
        payments.recovery_curve,
        [
            first_row,
            *((date, 0, 0, 0, 1, 0.5) for date in SEPTEMBER_DATES[1:-1]),
            last_row,
        ],
        allocation_rows=roster(1, 2),
        payment_rows=[
            payment(1, "09-01", None),
            payment(1, "09-30"),
            payment(2, "08-31"),
            payment(3, "09-05"),
        ],
    )


def test_promise_due_date_is_inclusive_for_kept_and_open_statuses(expect):
    promises = [
        (1, "09-01", "09-05"),
        (1, "09-01", "09-04"),
        (2, "09-01", "09-18"),
        (2, "09-01", "09-17"),
    ]
    promises += [
        (2, "09-19", "09-20"),
        (2, "09-02", "09-01"),
        (1, "09-01 12:00", "09-05"),
    ]
    expect(
        payments.promise_outcomes,
        [
            ("1", day("09-01"), day("09-05"), day("09-05"), "kept"),
            ("1", day("09-01"), day("09-04"), day("09-05"), "broken"),
            ("2", day("09-01"), day("09-18"), None, "open"),
            ("2", day("09-01"), day("09-17"), None, "broken"),
        ],
        collection_comment_data=[
            comment(customer, ts, ptp_date=at(due_date))
            for customer, ts, due_date in promises
        ],
        payment_rows=[
            payment(1, "09-05"),
            payment(2, "08-31"),
            payment(2, "09-02", "0"),
            payment(2, "09-02", status="Bounced"),
            payment(2, "09-19"),
        ],
    )


def test_claims_from_end_of_previous_month_are_evaluated_in_current_month(expect):
    claims = [
        (1, "08-28"),
        (1, "08-30"),
        (2, "09-15"),
        (2, "09-16"),
        (3, "09-10"),
        (3, "09-09"),
    ]
    expect(
        payments.unconfirmed_payment_claims,
        [
            ("1", day("08-30"), 1, day("08-26")),
            ("2", day("09-15"), 1, None),
            ("3", day("09-09"), 1, None),
        ],
        collection_comment_data=[comment(*claim, "Paid") for claim in claims],
        payment_rows=[payment(1, "08-26"), payment(3, "09-13")],
    )


def test_customers_roll_to_next_ageing_bucket_unless_they_pay(expect):
    expect(
        payments.payment_roll_rates,
        [
            ("<=1 month", "1-3 months", 1, 0.5),
            ("<=1 month", "<=1 month", 1, 0.5),
            ("never", "never", 1, 1.0),
        ],
        allocation_rows=roster(1, 2, 3),
        payment_rows=[
            payment(1, "07-31"),
            payment(2, "07-01"),
            payment(2, "09-18"),
            payment(3, "09-19"),
        ],
    )


def test_payment_is_attributed_to_last_touch_within_eight_calendar_days(expect):
    payment_date = day("09-08")
    expect(
        payments.payment_attribution,
        [
            (1, "1", payment_date, 5, "comment", at("09-01")),
            (2, "2", payment_date, 5, "call", at("09-08 23:00")),
            (3, "3", payment_date, 5, "none", None),
        ],
        payment_rows=[
            payment(customer, "09-08", row_id=customer) for customer in (1, 2, 3)
        ],
        collection_comment_data=[comment(1, "09-01"), comment(3, "08-31 23:59")],
        device_login_logs=[
            login(1, "09-01"),
            login(2, "09-08 23:00"),
            login(3, "09-09"),
        ],
        ivr_calls=[
            call(2, None, "ANSWERED", answer_date=at("09-08 23:00")),
            call(3, None, answer_date=at("09-08")),
        ],
    )


def test_off_roster_activity_zero_fills_missing_metrics(expect):
    expect(
        portfolio.off_roster_activity,
        [("2", 2, 4, 0, 0, 0), ("3", 0, 0, 1, 1, 0)],
        allocation_rows=roster("01"),
        ivr_calls=[
            call(1, "09-02"),
            call(2, "09-30", credits_used=4),
            call("2.0", "09-01"),
            call(4, "10-01"),
        ],
        collection_comment_data=[comment(3, "09-02"), comment(None, "09-02")],
        payment_rows=[payment(3, "09-02", None)],
    )


def test_each_funnel_stage_requires_previous_stage(expect):
    expect(
        portfolio.collection_funnel,
        [("sheet", 3, 2, 1, 1, 1, 2), ("other", 1, 1, 0, 0, 0, 1)],
        allocation_rows=roster(1, 2, 3, 3) + roster(2, sheet="other"),
        collection_comment_data=[
            comment(customer, "09-18 23:59", ptp_date=at("09-20"))
            for customer in (1, 2)
        ],
        ivr_calls=[call(1, "09-01", "ANSWERED"), call(3, "09-19", "ANSWERED")],
        payment_rows=[payment(1, "09-01"), payment(2, "09-01", status="BOUNCED")],
    )


def test_cube_distinguishes_null_dimension_from_subtotal(expect):
    metrics_by_segment = {
        "none": (1, 1, 0, 0, 0, 1.0),
        "NC": (1, 0, 0, 1, 0, 0.0),
        "all": (2, 1, 0, 1, 0, 0.5),
    }
    expect(
        portfolio.portfolio_cube,
        [
            (app, age, segment, *metrics)
            for app in ("No", "all")
            for age in ("none", "all")
            for segment, metrics in metrics_by_segment.items()
        ],
        allocation_rows=roster(1, 2),
        payment_rows=[payment(1, "09-01", None)],
        collection_comment_data=[comment(2, "09-01")],
        ivr_calls=[call(2, None, answer_date=at("09-01"))],
    )


def test_only_customer_ids_changed_by_normalisation_are_reported(expect):
    expect(
        quality.customer_id_spellings,
        [
            ("allocation_rows", "01", "1", 2, True),
            ("payment_rows", "\xa0", None, 1, False),
            ("ivr_calls", "2.0 ", "2", 1, False),
        ],
        allocation_rows=roster("01", "01", "px-1"),
        payment_rows=[payment(raw_id, "09-01") for raw_id in ("\xa0", "1", None)],
        ivr_calls=[call("2.0 ", None)],
    )


def test_negative_arrival_lag_is_clamped_to_zero(expect):
    expect(
        quality.feed_arrival_lag,
        [("payments", 0, 3, 0.75), ("payments", 2, 1, 1.0), ("calls", 1, 1, 1.0)],
        payment_rows=[
            payment(1, date, loaded_at=at("09-10"))
            for date in ("09-10", "09-10", "09-20", "09-08", "x")
        ],
        ivr_calls=[call(None, "09-09 23:59", loaded_at=at("09-10"))],
    )


def test_call_record_audit_counts_inconsistent_records(expect):
    expect(
        quality.call_record_audit,
        [("(none)", 3, 1, 1, 1, 1, 2)],
        ivr_calls=[
            call(
                1,
                "09-01",
                answer_date=at("09-01"),
                end_date=at("09-01 01:00"),
                credits_used=2,
            ),
            call(1, "09-01", "ANSWERED", end_date=at("09-01 01:00:01"), credits_used=5),
            call(1, "09-02", end_date=at("09-01")),
        ],
    )


def test_foreign_key_to_null_label_counts_as_matched(expect):
    expect(
        quality.comment_reference_audit,
        [
            ("customer_id", 0, 1, 2, 1),
            ("comment_id", 0, 1, 2, 1),
            ("dis_head", 3, 0, 0, 0),
            ("dis_body", 0, 3, 0, 0),
            ("dis_sub", 2, 0, 1, 1),
            ("status_id", 2, 0, 1, 1),
        ],
        st_customer_detail=[{"id": 1}],
        st_comment=[{"id": 7, "status_id": 999}],
        collection_comment_data=[
            comment(1, None, comment_id=7, dis_sub=999),
            *[comment(2, None, comment_id=8)] * 2,
        ],
    )


def test_stream_daily_call_counts_deduplicates_redelivered_calls(expect):
    expect(
        stream_daily_call_counts,
        [("1", day("09-01"), 2, 0)],
        ivr_calls=[
            call(1, "09-01"),
            call(1, "09-01", source_file="again"),
            call("01", "09-01"),
            call(1, None),
        ],
    )


def test_stream_campaign_hourly_window_start_is_inclusive(expect):
    expect(
        stream_campaign_hourly,
        [
            (at("09-01 10:00"), "(none)", 2, 1, 0),
            (at("09-01 11:00"), "(none)", 1, 0, 3),
        ],
        ivr_calls=[
            call(1, "09-01 10:00"),
            call(None, "09-01 10:59", "answered"),
            call(1, "09-01 11", credits_used=3),
        ],
    )


def test_stream_login_features_starts_on_second_of_month_with_no_upper_bound(expect):
    expect(
        stream_login_features,
        [("1", "Yes", at("12-01"))],
        collection_view=[{"customer_id": customer} for customer in (1, 1, 2, None)],
        device_login_logs=[
            login(1, "09-02"),
            login(1, "12-01"),
            login(2, "09-01 23:59"),
            login(None, "09-05"),
        ],
    )


def test_stream_comment_features_takes_promise_dates_from_latest_comment_even_if_null(
    expect,
):
    promise = comment(
        1, "09-17 23:59", "PTP", dis_head=LABEL_IDS["Abe"], ptp_date=at("09-20")
    )
    expect(
        stream_comment_features,
        [("1", "Abe", "PTP", "Contactable", 3, None, None)],
        collection_comment_data=[
            promise,
            promise,
            comment(1, "09-30", "Call Drop"),
            comment(1, "10-01", "Paid"),
        ],
    )


def test_stream_customer_activity_includes_every_allocated_customer(expect):
    expect(
        stream_customer_activity,
        [
            ("1", at("12-01"), None, day("09-05"), None, at("09-03"), at("09-02")),
            ("2", *[None] * 6),
        ],
        allocation_rows=roster(1, 2),
        device_login_logs=[login(1, "12-01"), login(3, "09-02")],
        payment_rows=[payment(1, "09-01", received_date="9/5/2025")],
        ivr_calls=[call(1, "09-02", "ANSWERED"), call(1, "09-03")],
    )


def test_stream_kept_promises_emits_once_and_does_not_retract_on_later_bounce(expect):
    expect(
        stream_kept_promises,
        [("1", day("09-01"), day("09-05"))],
        collection_comment_data=[
            comment(customer, "09-01", ptp_date=at("09-05")) for customer in (1, 1, 2)
        ],
        payment_rows=[
            *(
                payment(1, "09-05", status=status, transaction_id="T")
                for status in (None, None, "BOUNCED")
            ),
            payment(2, "08-31"),
            payment(2, "09-06"),
        ],
    )
