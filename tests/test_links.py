"""Test shared-phone graphs and outcome Markov chains against brute-force implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from duebook.reports.outcomes import FINAL_OUTCOMES, outcome_recovery_odds
from duebook.reports.phones import shared_phone_groups, tracing_leads
from tests.tables import LABEL_IDS, at, by_key, select


def build_call_chain(customer_ids):
    """Build calls in which each pair of consecutive customers shares a distinct phone number."""
    return [
        {
            "customer_id": customer_id,
            "mobile_number": f"+{index + offset}",
            "start_date": at("09-05"),
        }
        for index, customer_id in enumerate(customer_ids)
        for offset in (0, 1)
    ]


def test_long_chain_forms_one_connected_component(spark, tables_dir):
    customer_ids = [
        f"C{number}" for number in random.Random(1).sample(range(1000, 9000), 600)
    ]
    unlinked_calls = [
        {"customer_id": "5", "mobile_number": "none"},
        {"customer_id": "6", "mobile_number": "none"},
    ]
    groups = by_key(
        shared_phone_groups(
            spark, tables_dir(ivr_calls=build_call_chain(customer_ids) + unlinked_calls)
        )
    )
    assert groups == dict.fromkeys(customer_ids, (min(customer_ids), 600)) | {
        "5": ("5", 1),
        "6": ("6", 1),
    }


def test_tracing_leads_break_distance_ties_by_lowest_id(spark, tables_dir):
    customer_ids = ["Z", *map(str, range(1, 12)), "A"]
    answered_calls = [
        {
            "customer_id": customer,
            "start_date": at("09-18 23:59"),
            "disposition": "ANSWERED",
        }
        for customer in "AZ"
    ]
    roster = [
        {"customer_id": customer} for customer in ("5", "6", "7", "A", "never called")
    ]
    leads = by_key(
        tracing_leads(
            spark,
            tables_dir(
                ivr_calls=build_call_chain(customer_ids) + answered_calls,
                allocation_rows=roster,
            ),
        )
    )
    assert leads == {
        "5": (5, "Z"),
        "6": (6, "A"),
        "7": (5, "A"),
        "never called": (None, None),
    }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "silent_dir"])
def test_tracing_leads_match_breadth_first_search(spark, request, data):
    input_dir = request.getfixturevalue(data)
    neighbours = defaultdict(set)
    for src, dst in select(input_dir, "phone_neighbours", "FROM phone_neighbours"):
        neighbours[src].add(dst)
    answered_sql = "SELECT customer_id FROM calls WHERE answered AND day BETWEEN '2025-09-01' AND '2025-09-18'"
    reached = {customer for (customer,) in select(input_dir, "calls", answered_sql)}

    def find_nearest_reached(customer):
        visited, frontier, hops = {customer}, {customer}, 0
        while frontier and not frontier & reached:
            frontier = {dst for src in frontier for dst in neighbours[src]} - visited
            visited, hops = visited | frontier, hops + 1
        return (hops, min(frontier & reached)) if frontier else (None, None)

    roster = {
        customer
        for (customer,) in select(
            input_dir, "allocation_roster", "FROM allocation_roster"
        )
    }
    assert by_key(tracing_leads(spark, input_dir)) == {
        customer: find_nearest_reached(customer) for customer in roster - reached
    }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "silent_dir"])
def test_recovery_odds_match_fixed_point_iteration(spark, request, data):
    input_dir = request.getfixturevalue(data)
    transitions_sql = (
        "SELECT from_outcome, to_outcome, probability FROM outcome_transitions"
    )
    transitions = select(input_dir, "outcome_transitions", transitions_sql)
    recovery_probs = {"Paid": 1.0}
    for _ in range(2000):
        previous_probs, recovery_probs = recovery_probs, defaultdict(float, Paid=1.0)
        for from_outcome, to_outcome, probability in transitions:
            if from_outcome not in FINAL_OUTCOMES:
                recovery_probs[from_outcome] += probability * previous_probs.get(
                    to_outcome, 0
                )
    latest_sql = "SELECT customer_id, arg_max(outcome, create_date) FROM outcome_steps GROUP BY customer_id"
    latest_outcomes = select(input_dir, "outcome_steps", latest_sql)
    expected = {
        customer: (outcome, pytest.approx(recovery_probs[outcome], abs=1e-9))
        for customer, outcome in latest_outcomes
    }
    assert by_key(outcome_recovery_odds(spark, input_dir)) == expected


def test_closed_cycles_and_unpaid_final_outcomes_have_zero_recovery_odds(
    spark, tables_dir
):
    histories = {
        1: ["PTP", "Paid"],
        2: ["PTP", "Abe", "Zed", "Abe"],
        3: ["RTP", "Paid", "RTP"],
        4: ["PTP"],
    }
    comments = [
        {
            "customer_id": customer,
            "dis_body": LABEL_IDS[outcome],
            "create_date": at("09-01") + timedelta(days=step),
        }
        for customer, outcomes in histories.items()
        for step, outcome in enumerate(outcomes)
    ]
    odds = by_key(
        outcome_recovery_odds(spark, tables_dir(collection_comment_data=comments))
    )
    assert odds == {
        "1": ("Paid", 1.0),
        "2": ("Abe", 0.0),
        "3": ("RTP", 0.0),
        "4": ("PTP", 0.5),
    }
