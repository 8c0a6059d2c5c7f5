"""Source row factories for hand-computed test cases. Timestamps are in 2025, written as ``MM-DD`` and a time of day."""

from __future__ import annotations

from datetime import date

from tests.tables import LABEL_IDS, at


def day(text: str) -> date:
    return at(text).date()


def roster(*customers: object, sheet: str = "sheet") -> list[dict]:
    return [
        {"customer_id": str(customer), "source_file": sheet} for customer in customers
    ]


def call(
    customer: object,
    started_at: str | None,
    disposition: str | None = "BUSY",
    **overrides: object,
) -> dict:
    base_row = {
        "customer_id": customer and str(customer),
        "start_date": started_at and at(started_at),
    }
    return base_row | {"disposition": disposition, **overrides}


def payment(
    customer: object,
    paid_at: str,
    amount: str | None = "5",
    status: str | None = None,
    **overrides: object,
) -> dict:
    base_row = {
        "customer_id": customer and str(customer),
        "create_date": f"2025-{paid_at}",
    }
    return base_row | {
        "amt_payment": amount,
        "presentation_status": status,
        **overrides,
    }


def comment(
    customer: int | None,
    created_at: str | None,
    outcome: str | None = None,
    **overrides: object,
) -> dict:
    return {
        "customer_id": customer,
        "create_date": created_at and at(created_at),
        "dis_body": LABEL_IDS[outcome],
        **overrides,
    }


def login(customer: int | None, created_at: str | None, **overrides: object) -> dict:
    return {
        "customer_id": customer,
        "create_date": created_at and at(created_at),
        **overrides,
    }


def ticket(customer: int | None, created_at: str | None, **overrides: object) -> dict:
    return {
        "user_id": customer,
        "create_date": created_at and at(created_at),
        **overrides,
    }
