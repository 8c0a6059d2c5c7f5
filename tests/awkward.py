"""Synthetic feeds for testing edge cases.

Values are sampled from short lists, so ties, duplicates, nulls and timestamps on window boundaries are common. One
customer accounts for half of every feed, which is enough rows to be treated as a hot key.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.tables import LABEL_IDS, at

HOT_CUSTOMER = 7

_DAYS = [
    *(
        at(day)
        for day in (
            "07-31",
            "08-01",
            "08-02",
            "08-24",
            "08-25",
            "08-30",
            "08-31",
            "09-30",
            "10-01",
        )
    ),
    *(at(f"09-{day:02}") for day in (1, 2, 3, 4, 5, 8, 9, 10, 11, 15, 16, 17, 18, 19)),
]
_RARE_DAYS = [
    datetime(1969, 12, 31),
    datetime(1970, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 1, 2),
    at("03-09"),
]
_AMOUNTS = [
    "10",
    "250.5",
    " 99.995 ",
    "-20",
    "+7.004",
    "0",
    "1,200.00",
    "waived",
    "",
    "1e3",
    "999999999999999.999",
]
_BAD_DATES = [
    "2025-02-30",
    "0000-00-00",
    "25/09/2025",
    "pending",
    "",
    "2025-09-05 24:00",
    "2025-9-5",
    "2025-09-05\n",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick_or_null(*values: object) -> object:
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_customer_id() -> int | None:
        return (
            HOT_CUSTOMER
            if rng.random() < 0.5
            else pick_or_null(int(rng.expovariate(1 / 40)))
        )

    def random_raw_id() -> str | None:
        cid = random_customer_id()
        variants = [f"{cid}"] * 6 + [
            f"00{cid}",
            f"{cid}.00",
            f"\u00a0{cid}\t",
            f"\u2003 0{cid}.0\n",
        ]
        return (
            pick_or_null("", " ", "PX-1", "px-1", " PX-1", "1.5", "é", "😀")
            if cid is None
            else rng.choice(variants)
        )

    def random_timestamp() -> datetime | None:
        day = rng.choice(_RARE_DAYS if rng.random() < 0.03 else _DAYS)
        minutes = rng.choice(
            [0, 0, 30 * rng.randrange(48), 10 * rng.randrange(144), rng.randrange(1440)]
        )
        return pick_or_null(
            day + timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1]))
        )

    def add_random_offset(start: datetime | None, *seconds: int) -> datetime | None:
        return (
            pick_or_null(start + timedelta(seconds=rng.choice(seconds)))
            if start
            else random_timestamp()
        )

    def random_raw_date() -> str | None:
        day = rng.choice(_DAYS)
        variants = [
            f"{day:%Y-%m-%d}",
            f" {day.month}/{day.day}/{day.year} 7:05 ",
            f"{day:%Y-%m-%d}T23:59:59",
        ]
        return pick_or_null(*variants, *variants, rng.choice(_BAD_DATES))

    def make_load_metadata() -> dict:
        load_times = (
            "08-20",
            "08-31 23:59:59.999999",
            "09-01",
            "09-18 23:59:59.999999",
            "09-19",
            "10-02",
        )
        return {
            "source_file": rng.choice("ab"),
            "loaded_at": at(rng.choice(load_times)),
        }

    def make_payment() -> dict:
        return make_load_metadata() | {
            "customer_id": random_raw_id(),
            "amt_payment": pick_or_null(*_AMOUNTS),
            "create_date": random_raw_date(),
            "received_date": random_raw_date(),
            "transaction_id": pick_or_null(
                "", " ", "T0", *(f"T{rng.randrange(1500)}" for _ in range(5))
            ),
            "mode": pick_or_null("cash", "CASH", "card", "", "unknown"),
            "presentation_status": pick_or_null(
                "SUCCESS", "SUCCESS", "BOUNCED", "bounced", "BOUNCED ", "Pending"
            ),
            "bounce_reason": pick_or_null("funds", "Funds", "", "closed"),
            "payment_channel": pick_or_null("app", "agent"),
        }

    def make_call() -> dict:
        start = random_timestamp()
        return make_load_metadata() | {
            "customer_id": random_raw_id(),
            "mobile_number": pick_or_null(
                "none", f"+{rng.randrange(9000)}", f"{rng.randrange(9000)}", "0 0"
            ),
            "campaign_name": pick_or_null("early", "Early", ""),
            "attempt_num": pick_or_null(-1, 0, 1, 2),
            "start_date": start,
            "answer_date": (
                add_random_offset(start, 0, 20) if rng.random() < 0.5 else None
            ),
            "end_date": add_random_offset(start, -5, 0, 600, 1800, 90_000),
            "credits_used": pick_or_null(0, 3, 2**31 - 1),
            "bill_seconds": pick_or_null(0, 30),
            "disposition": pick_or_null(
                "ANSWERED",
                "answered",
                "ANSWERED ",
                "BUSY",
                "busy",
                "NO ANSWER",
                "FAILED",
                "",
            ),
            "circle": pick_or_null("north", "south"),
            "operator": pick_or_null("one", "two", "One", "three", "four"),
            "digits_pressed": pick_or_null("", "1"),
            "slave_id": pick_or_null("node1", "node2"),
        }

    def make_comment() -> dict:
        created_at = random_timestamp()
        label_ids = [*LABEL_IDS.values(), 99, *[LABEL_IDS["PTP"], None] * 6]
        return {
            "customer_id": random_customer_id(),
            "comment_id": pick_or_null(1, rng.randrange(60)),
            **{
                column: pick_or_null(*label_ids)
                for column in ("dis_head", "dis_body", "dis_sub")
            },
            "callback_date": rng.choice(
                [None, random_timestamp(), add_random_offset(created_at, 0, 60, 86_400)]
            ),
            "ptp_date": rng.choice(
                [
                    None,
                    random_timestamp(),
                    add_random_offset(created_at, -60, 86_400, 10**9),
                ]
            ),
            "create_date": created_at,
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
        return rng.sample(rows, len(rows))

    source_files = ("a.xlsx", "b/é 1.xlsx", "", "007")
    logins = [
        {
            "customer_id": random_customer_id(),
            "create_date": random_timestamp(),
            "source": pick_or_null("app", ""),
        }
        for _ in range(5000)
    ]
    tickets = [
        {
            "user_id": random_customer_id(),
            "source": pick_or_null("app", "Mail", ""),
            "create_date": random_timestamp(),
        }
        for _ in range(600)
    ]
    return {
        "allocation_rows": [
            {"customer_id": random_raw_id(), "source_file": rng.choice(source_files)}
            for _ in range(500)
        ],
        "payment_rows": with_duplicates([make_payment() for _ in range(4000)]),
        "ivr_calls": with_duplicates([make_call() for _ in range(4000)]),
        "device_login_logs": with_duplicates(logins),
        "ts_tickets": with_duplicates(tickets),
        "collection_comment_data": with_duplicates(
            [make_comment() for _ in range(7000)]
        ),
        "st_comment": [
            {"id": comment_id, "status_id": pick_or_null(*LABEL_IDS.values(), 99)}
            for comment_id in range(45)
        ],
        "st_customer_detail": [{"id": customer_id} for customer_id in range(1, 90)],
        "collection_view": [{"customer_id": random_customer_id()} for _ in range(300)],
    }
