"""Synthetic streams with a few users whose events are so dense that state spans every batch boundary.

Timestamps are coarse-grained, so ties and gaps that fall exactly on a threshold are common. Rows include
nulls and exact duplicates, and arrive up to `MAX_DELAY` late.
"""

import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa

from tests.support import at, make_input_table

MAX_DELAY = timedelta(minutes=25)
_DELAYS = [0, 0, 0, 0, 30, 60, 330, 660, 930, 1500]
_AMOUNTS = [
    None,
    "-5",
    "0",
    "3",
    "5",
    "9.99",
    "10",
    "100",
    "150",
    "600",
    "1000",
    "1000.01",
    "5000",
    "6000",
]
_PLACES = [
    {"lat": 52.5, "lon": 13.4},
    {"lat": 40.7, "lon": -74.0},
    {"lat": 48.9, "lon": 2.4},
]


def dense_tables(seed: int = 0, rows: int = 600) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_amount():
        return (text := choice(_AMOUNTS)) and Decimal(text)

    def generate_stream(name, id_column, time_steps, make_fields):
        records, second = [], 0
        for record_id in rng.sample(range(rows), rows):
            second += choice(time_steps)
            row = {
                id_column: record_id,
                "user_id": choice([1, 1, 1, 1, 1, 2, 2, rng.randrange(3, 9), None]),
                "event_time": at(second) if rng.random() > 0.02 else None,
                "arrival_time": at(second + choice(_DELAYS)),
                **make_fields(len(records)),
            }
            records.extend([row] * choice([1, 1, 1, 1, 1, 2]))
        return make_input_table(name, records)

    orders = generate_stream(
        "order_stream",
        "order_id",
        [0, 0, 1, 5, 30, 60, 300],
        lambda _: {
            "product_id": 200007,
            "quantity": choice([None, 1, 2]),
            "amount": random_amount(),
            "shipping_country": choice([None, "DE"]),
        },
    )
    order_ids = orders["order_id"].to_pylist()
    payments = generate_stream(
        "payments",
        "payment_id",
        [0, 0, 30, 30, 60, 60, 60, 300],
        lambda row_index: {
            "order_id": choice(
                [
                    None,
                    order_ids[300],
                    *order_ids[max(0, row_index - 60) : row_index + 60 : 20],
                ]
            ),
            "merchant_id": choice([None, 1, 1, 1, 1, 2]),
            "amount": random_amount(),
            "geo": choice([None, {"lat": 0.0, "lon": 999.0}, *_PLACES * 3]),
        },
    )
    login_types = (
        ["LOGIN_FAIL"] * 8
        + ["LOGIN_SUCCESS"] * 3
        + [
            "LOGIN_RECOVERY",
            "PASSWORD_CHANGE",
            "EMAIL_CHANGE",
            "PHONE_CHANGE",
            "LOGOUT",
            None,
        ]
    )
    logins = generate_stream(
        "login_events",
        "login_id",
        [0, 0, 10, 20, 30],
        lambda _: {
            "event_type": choice(login_types),
            "ip": choice([None, *"abcdefgh"]),
        },
    )
    action_types = (
        ["view"] * 4 + ["add_to_cart"] * 4 + ["idle"] * 5 + ["checkout", None]
    )
    actions = generate_stream(
        "user_actions",
        "event_id",
        [0, 30, 60, 150, 300, 900],
        lambda _: {
            "event_type": choice(action_types),
            "session_id": choice(["a", "a", "a", "b", None]),
            "idle_seconds": choice([None, 60, 61, 90, 120]),
            "amount": random_amount(),
        },
    )
    profiles = [
        {
            "version_id": 1,
            "user_id": 1,
            "home_country": "DE",
            "segment": "vip",
            "is_deleted": False,
            "update_time": at(9000),
        }
    ]
    return {
        "order_stream": orders,
        "payments": payments,
        "login_events": logins,
        "user_actions": actions,
        "profile_versions": make_input_table("profile_versions", profiles),
    }
