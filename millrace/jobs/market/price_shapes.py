"""Detect price patterns per symbol. Upticks and downticks are relative to the previous tick."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from millrace.functions.columns import not_null
from millrace.functions.money import to_money
from millrace.operators.greedy import select_non_overlapping
from millrace.operators.patterns import (
    Condition,
    Match,
    Pattern,
    match_pattern,
    skip_to_next_row,
    step,
)
from millrace.operators.repeats import Repeat, match_runs
from millrace.operators.runs import collapse_runs, segment_sum
from millrace.operators.timeline import Timeline
from millrace.sources.inputs import read_input

TICK_ORDER = ["event_time", "tick_id"]


def _read_price_moves(
    spark: SparkSession, input_dir: str, *extra_cols: str
) -> Timeline:
    """Read ticks with a non-null price, adding the previous tick (`before`) and the `move`: DOWN, UP or FLAT."""
    ticks = read_input(spark, input_dir, "stock_ticks").where(not_null("price"))
    timeline = Timeline.of(
        ticks.select("symbol", *TICK_ORDER, "price", *extra_cols),
        ["symbol"],
        TICK_ORDER,
        distinct=True,
    )
    move = expr(
        "CASE WHEN price < before.price THEN 'DOWN' WHEN price > before.price THEN 'UP' ELSE 'FLAT' END"
    )
    return timeline.previous(before=struct("tick_id", "price")).assign(move=move)


def price_v_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find non-overlapping V shapes: any tick, consecutive downticks, then the longest possible run of upticks."""
    pattern = [
        Repeat("fall", col("move") == "DOWN"),
        Repeat("rise", col("move") == "UP"),
    ]
    candidates = match_runs(
        _read_price_moves(spark, input_dir), pattern, ["price", "event_time"]
    )
    matches = select_non_overlapping(
        candidates, col("position") - 1, col("rise.last.position")
    ).rows.where("picked")
    return matches.selectExpr(
        "before.tick_id AS opening_tick_id",
        "symbol",
        "fall.first.price AS start_price",
        "fall.last.price AS bottom_price",
        "rise.last.price AS end_price",
        "fall.first.event_time AS start_time",
        "rise.last.event_time AS end_time",
    ).withColumn("recovery_amount", to_money(expr("end_price - bottom_price")))


def price_dips_by_skip_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find dips (any tick, consecutive downticks, one uptick) under three after-match skip rules.

    The next match can start after the uptick (past_last), at the last downtick (to_last_down) or at
    the tick after the opening tick (to_next).
    """
    start_position = col("position") - 1
    end_position_by_rule = {
        "past_last": col("turn.last.position"),
        "to_last_down": col("fall.last.position") - 1,
        "to_next": start_position,
    }
    end_position = coalesce(
        *[
            when(col("skip_rule") == rule, position)
            for rule, position in end_position_by_rule.items()
        ]
    )
    pattern = [
        Repeat("fall", col("move") == "DOWN"),
        Repeat("turn", col("move") == "UP", single=True),
    ]
    candidates = match_runs(_read_price_moves(spark, input_dir), pattern, ["price"])
    dips = select_non_overlapping(
        candidates.for_each("skip_rule", list(end_position_by_rule)),
        start_position,
        end_position,
    ).where("picked")
    return dips.number("match_number").rows.selectExpr(
        "skip_rule",
        "before.tick_id AS opening_tick_id",
        "symbol",
        "match_number",
        "before.price AS start_price",
        "fall.last.price AS bottom_price",
        "turn.last.price AS end_price",
    )


def price_peak_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every tick in each peak (a rise directly followed by a fall) with the peak's running and final volume."""
    peaks = (
        _read_price_moves(spark, input_dir, "volume")
        .last_known(before_fall=expr("nullif(move, 'DOWN')"))
        .next_known(after_rise=expr("nullif(move, 'UP')"))
        .where(
            "move = 'UP' AND after_rise = 'DOWN' OR move = 'DOWN' AND before_fall = 'UP'"
        )
        .previous(last_move="move")
        .following(next_move="move")
    )
    is_peak_start = expr("move = 'UP' AND NOT last_move <=> 'UP'")
    volume_at_end = expr(
        "CASE WHEN move = 'DOWN' AND NOT next_move <=> 'DOWN' THEN running_volume END"
    )
    numbered = peaks.running_sum(match_number=is_peak_start.cast("int"))
    with_volumes = segment_sum(
        numbered, is_peak_start, running_volume=expr("coalesce(volume, 0)")
    ).next_known(later=volume_at_end)
    return with_volumes.rows.select(
        "tick_id",
        "symbol",
        "price",
        col("move").alias("classifier"),
        "match_number",
        "running_volume",
        coalesce(volume_at_end, "later").alias("final_volume"),
    )


def price_double_bottoms(
    spark: SparkSession, input_dir: str, *, tolerance_percent: int = 1
) -> DataFrame:
    """Find double bottoms: a fall, a rise, a second fall to about the same low, and a rise above the middle peak.

    Consecutive moves in the same direction are first collapsed into one row. Matches may overlap.
    """
    runs = collapse_runs(
        _read_price_moves(spark, input_dir).drop("before"), "move", ["tick_id"]
    )

    def build_step(
        name: str, move: str, extra_condition: Condition = lambda row, match: lit(True)
    ) -> Pattern:
        return step(
            name, lambda row, match: (row.move == move) & extra_condition(row, match)
        )

    def is_near_first_low(row: Column, match: Match) -> Column:
        first_low = match.last("fall").price
        return F.abs(row.price - first_low) * 100 <= first_low * tolerance_percent

    def build_measures(match: Match) -> dict[str, Column]:
        return {
            "first_low": match.last("fall").price,
            "middle_peak": match.last("rebound").price,
            "second_low": match.last("retest").price,
            "end_price": match.last().price,
            "end_time": match.last().event_time,
        }

    pattern = (
        build_step("fall", "DOWN")
        .then(build_step("rebound", "UP"))
        .then(build_step("retest", "DOWN", is_near_first_low))
        .then(
            build_step(
                "breakout",
                "UP",
                lambda row, match: row.price > match.last("rebound").price,
            )
        )
    )
    matches = match_pattern(runs, pattern, build_measures, skip=skip_to_next_row).rows
    return matches.selectExpr(
        "first_row.tick_id AS first_tick_id",
        "symbol",
        "first_low",
        "middle_peak",
        "second_low",
        "end_price",
        "end_time",
    )
