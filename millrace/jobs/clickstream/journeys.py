"""Match the event sequences that lead to a checkout within a session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, min_by

from millrace.functions.columns import not_null
from millrace.functions.times import HOUR
from millrace.operators.regular import RegularPattern, match_regular, row
from millrace.operators.timeline import Timeline
from millrace.sources.inputs import read_input

_CHOICE_EVENT_TYPES = ("click", "add_to_cart")


def action(*event_types: str) -> RegularPattern:
    return row(col("event_type").isin(*event_types))


def build_checkout_pattern() -> RegularPattern:
    round_pattern = (
        action("search")
        .optional()
        .then(action("view").repeated(), action(*_CHOICE_EVENT_TYPES).repeated())
    )
    return round_pattern.repeated().then(action("checkout"))


def checkout_journeys(
    spark: SparkSession,
    input_dir: str,
    *,
    within: timedelta = HOUR,
    pattern: RegularPattern | None = None,
) -> DataFrame:
    """Find journeys in which repeated rounds of browsing and selection are immediately followed by a checkout.

    A round is an optional search, views, and then clicks or add-to-cart events. A custom `pattern`, built
    from `action`, replaces the entire default pattern; its last matched row is then reported as the checkout.
    """
    actions = read_input(spark, input_dir, "user_actions").where(
        not_null("session_id", "event_time")
    )
    actions = actions.select("session_id", "event_time", "event_id", "event_type")
    sessions = Timeline.of(
        actions, ["session_id"], ["event_time", "event_id"], distinct=True
    )
    matches = (
        match_regular(sessions, pattern or build_checkout_pattern(), within)
        .disjoint()
        .previous(after="event_type")
    )
    is_choice_after_view = expr("position > match_start AND after = 'view'") & col(
        "event_type"
    ).isin(*_CHOICE_EVENT_TYPES)
    journeys = matches.rows.groupBy("session_id", "match_start").agg(
        max_by("event_id", "position").alias("checkout_event_id"),
        min_by("event_id", "position").alias("first_event_id"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("checkout_time"),
        count_if(is_choice_after_view).alias("round_count"),
        expr("count_if(event_type = 'add_to_cart') AS cart_count"),
        count("*").alias("row_count"),
    )
    return journeys.select("checkout_event_id", "session_id", *journeys.columns[3:])
