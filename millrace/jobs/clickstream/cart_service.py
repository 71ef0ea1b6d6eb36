"""Track each user's open cart with a stateful keyed process."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millrace.functions.times import DAY, MINUTE, timestamp_literal
from millrace.keyed.on_streams import process_stream
from millrace.keyed.on_tables import process_table, compute_state_at
from millrace.keyed.process import Context, KeyedProcess
from millrace.keyed.state import (
    MapStateDescriptor,
    ListStateDescriptor,
    ValueStateDescriptor,
)
from millrace.sources.inputs import read_input
from millrace.streaming.run import Run, RunOptions

_IS_CHECKOUT = "event_type = 'checkout'"


@dataclass(frozen=True)
class CartService(KeyedProcess):
    """Track carts. Each addition resets the reminder and expiry timers; both emit a report, and expiry clears state."""

    remind_after: timedelta = 30 * MINUTE
    expire_after: timedelta = DAY

    keys, order = ["user_id"], ["event_time", "event_id"]
    state = {
        "cart_id": ValueStateDescriptor("bigint"),
        "additions": ListStateDescriptor("bigint"),
        "quantities": MapStateDescriptor("bigint", "bigint"),
    }
    returns = """cart_id bigint, kind string, report_time timestamp_ntz, user_id bigint,
        event_ids array<bigint>, product_ids array<bigint>, quantities array<bigint>"""

    def on_row(self, row: Any, context: Context) -> Iterator[tuple]:
        is_open = context["cart_id"].get() is not None
        if row.event_type == "checkout":
            if is_open:
                yield from self.on_timer("checkout", context)
            return
        if not is_open:
            context["cart_id"].set(row.event_id)
        context["additions"].append(row.event_id)
        context["quantities"].put(
            row.product_id, context["quantities"].get(row.product_id, 0) + 1
        )
        context.timers.update(
            reminder=context.now + self.remind_after,
            expired=context.now + self.expire_after,
        )

    def on_timer(self, name: str, context: Context) -> Iterator[tuple]:
        products, quantities = map(list, zip(*sorted(context["quantities"].items())))
        additions = list(context["additions"])
        yield context[
            "cart_id"
        ].get(), name, context.now, *context.key, additions, products, quantities
        if name != "reminder":
            for state in (*context.states.values(), context.timers):
                state.clear()


def select_cart_actions(actions: DataFrame) -> DataFrame:
    """Select only cart-related rows and columns, to minimize the data shuffled and sent to Python."""
    predicate = f"user_id IS NOT NULL AND ({_IS_CHECKOUT} OR event_type = 'add_to_cart' AND product_id IS NOT NULL)"
    return actions.where(predicate).select(
        "user_id", "event_time", "event_id", "event_type", "product_id"
    )


def build_cart_reports(
    actions: DataFrame, service: KeyedProcess = CartService()
) -> DataFrame:
    """Build cart reports from a table of actions. Rows for a hot user key are split at checkouts."""
    return process_table(
        select_cart_actions(actions), service, resets=expr(_IS_CHECKOUT)
    )


def cart_reminder_service(
    spark: SparkSession,
    input_dir: str,
    options: RunOptions | None = None,
    *,
    remind_after: timedelta = 30 * MINUTE,
    expire_after: timedelta = DAY,
    start_at: datetime | None = None,
    history_dir: str | None = None,
) -> DataFrame:
    """Track each user's cart and emit a report on reminder, checkout and expiry.

    With `start_at`, the job reports from that time on. The carts open at that time and their timers are
    bootstrapped from the actions in `history_dir`, which defaults to the job's own input.
    """
    run = Run(spark, input_dir, options)
    service = CartService(remind_after, expire_after)
    actions = select_cart_actions(run.stream("user_actions"))
    reports = run.output("reports")
    open_carts = None
    if start_at:
        history = (
            read_input(spark, history_dir, "user_actions")
            if history_dir
            else run.read("user_actions")
        )
        open_carts = compute_state_at(
            select_cart_actions(history), service, start_at, resets=expr(_IS_CHECKOUT)
        )
        actions = actions.where(col("event_time") >= timestamp_literal(start_at))
    process_stream(run, actions, service, reports.append, initial_state=open_carts)
    return reports.read()
