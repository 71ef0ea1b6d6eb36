"""Pure-Python reference implementations of the keyed-state jobs."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction


def deduplicate_and_sort(rows: list[dict], *sort_keys: str) -> list[dict]:
    return [
        row
        for _, row in sorted(
            {tuple(row[name] for name in sort_keys): row for row in rows}.items()
        )
    ]


def cart_reports(actions: list[dict]) -> list[tuple]:
    by_user, reports = defaultdict(list), []
    valid_actions = [
        row for row in actions if None not in (row["user_id"], row["event_time"])
    ]
    for row in deduplicate_and_sort(valid_actions, "event_time", "event_id"):
        by_user[row["user_id"]].append(row)

    def emit_report(cart, report_type, report_time):
        products = sorted(Counter(row["product_id"] for row in cart).items())
        event_ids = [row["event_id"] for row in cart]
        reports.append(
            (
                event_ids[0],
                report_type,
                report_time,
                cart[0]["user_id"],
                event_ids,
                *map(list, zip(*products)),
            )
        )

    for rows in by_user.values():
        cart, reminded = [], False
        for row in [*rows, {"event_time": datetime.max, "event_type": None}]:
            if (
                cart
                and not reminded
                and (deadline := cart[-1]["event_time"] + timedelta(minutes=30))
                < row["event_time"]
            ):
                emit_report(cart, "reminder", deadline)
                reminded = True
            if (
                cart
                and (deadline := cart[-1]["event_time"] + timedelta(hours=24))
                < row["event_time"]
            ):
                emit_report(cart, "expired", deadline)
                cart = []
            if row["event_type"] == "add_to_cart" and row["product_id"] is not None:
                cart, reminded = [*cart, row], False
            elif row["event_type"] == "checkout" and cart:
                emit_report(cart, "checkout", row["event_time"])
                cart = []
    return reports


def _attempts(logins: list[dict]) -> list[dict]:
    valid_logins = [row for row in logins if None not in (row["user_id"], row["ip"])]
    attempts = [
        row
        for row in valid_logins
        if row["event_type"] in ("LOGIN_SUCCESS", "LOGIN_FAIL")
    ]
    return deduplicate_and_sort(attempts, "arrival_time", "login_id")


def address_checks(logins: list[dict]) -> list[tuple]:
    checks = []
    for ttl_policy in ("on_write", "on_access"):
        state = defaultdict(dict)
        for row in _attempts(logins):
            user, ip, now = row["user_id"], row["ip"], row["arrival_time"]
            active_ips = state[user] = {
                ip: entry
                for ip, entry in state[user].items()
                if (now - entry[1]).days < 1
            }
            count = active_ips[ip][0] if ip in active_ips else 0
            checks.append(
                (ttl_policy, row["login_id"], user, ip, count, len(active_ips))
            )
            if row["event_type"] == "LOGIN_SUCCESS":
                active_ips[ip] = count + 1, now
            elif ttl_policy == "on_access" and ip in active_ips:
                active_ips[ip] = count, now
    return checks


def login_challenges(logins: list[dict]) -> list[tuple]:
    failures, challenges = Counter(), []
    for row in _attempts(logins):
        user = row["user_id"]
        user_ip = (row["user_id"], row["ip"])
        if failures[user] >= 5 or failures[user_ip] >= 3:
            challenges.append(
                (row["login_id"], *user_ip, failures[user], failures[user_ip])
            )
        for key in (user, user_ip):
            failures[key] = (
                failures[key] + 1 if row["event_type"] == "LOGIN_FAIL" else 0
            )
    return challenges


def extreme_changes(changes: list[tuple]) -> list[tuple]:
    """Return min/max updates, recomputing every group after each (id, sequence, arrival, group, value) change."""
    latest_rows, previous, updates = {}, {}, []
    for row_id, sequence, _, group, value in sorted(
        set(changes), key=lambda change: (change[2], change[1])
    ):
        if row_id in latest_rows and latest_rows[row_id][0] > sequence:
            continue
        latest_rows[row_id] = sequence, group, value
        values_by_group = defaultdict(list)
        for _, key, amount in latest_rows.values():
            if None not in (key, amount):
                values_by_group[key].append(amount)
        current = {
            key: (min(amounts), max(amounts))
            for key, amounts in values_by_group.items()
        }
        changed_keys = [
            key
            for key in previous.keys() | current.keys()
            if previous.get(key) != current.get(key)
        ]
        updates += [
            (sequence, key, *current.get(key, (None, None))) for key in changed_keys
        ]
        previous = current
    return updates


def order_extremes(cdc_events: list[dict]) -> list[tuple]:
    def as_int64(value):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    changes = []
    for row in cdc_events:
        try:
            after_image = {} if row["op"] == "d" else json.loads(row["after_row"] or "")
        except ValueError:
            continue
        is_order = (
            row["source_table"].startswith("public.orders")
            and row["row_id"] is not None
        )
        if is_order and row["op"] in tuple("rcud") and isinstance(after_image, dict):
            amount = (
                as_int64(after_image.get("amount"))
                if after_image.get("status") in ("PENDING", "PROCESSING")
                else None
            )
            changes.append(
                (
                    row["row_id"],
                    row["lsn"],
                    row["arrival_time"],
                    as_int64(after_image.get("customer_id")),
                    amount,
                )
            )
    return extreme_changes(changes)


def view_labels(actions: list[dict]) -> list[tuple]:
    rows = deduplicate_and_sort(
        [row for row in actions if row["event_time"]], "event_id"
    )
    clicks = defaultdict(list)
    labels = []
    for row in rows:
        if row["event_type"] == "click" and None not in (
            row["session_id"],
            row["product_id"],
        ):
            clicks[row["session_id"], row["product_id"]].append(
                (row["event_id"], row["event_time"])
            )
    for view in (row for row in rows if row["event_type"] == "view"):
        join_key, view_time = (view["session_id"], view["product_id"]), view[
            "event_time"
        ]
        matches = [
            click
            for click in clicks[join_key]
            if view_time <= click[1] <= view_time + timedelta(hours=1)
        ]
        for click_id, click_time in matches or [(None, None)]:
            labels.append(
                (
                    view["event_id"],
                    click_id,
                    view["user_id"],
                    *join_key,
                    view_time,
                    click_time,
                    bool(matches),
                )
            )
    return labels


def weighted_prices(ticks: list[dict]) -> list[tuple]:
    by_symbol, prices = defaultdict(list), []
    for tick in ticks:
        if tick["price"] is not None and (tick["volume"] or 0) > 0:
            by_symbol[tick["symbol"]].append((Fraction(tick["price"]), tick["volume"]))
    for symbol, trades in by_symbol.items():
        total_volume = sum(volume for _, volume in trades)
        vwap = sum(price * volume for price, volume in trades) / total_volume
        variance = (
            sum((price - vwap) ** 2 * volume for price, volume in trades) / total_volume
        )
        prices.append(
            (symbol, len(trades), total_volume, float(vwap), float(variance) ** 0.5)
        )
    return prices
