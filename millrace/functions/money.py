"""Functions for monetary amounts, always represented as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from millrace.functions.columns import as_column

MONEY = "decimal(18,2)"


def to_money(value: Column | str) -> Column:
    """Cast `value` to `MONEY`, rounding half away from zero to the nearest cent."""
    return as_column(value).cast(MONEY)


def money_or_zero(value: Column | str) -> Column:
    return to_money(coalesce(as_column(value), lit(0)))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return to_money(F.sum(amount))


def sum_money_or_zero(amount: Column | str) -> Column:
    return money_or_zero(F.sum(amount))


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars, returning null if the result overflows `MONEY`."""
    return (as_column(cents).cast("decimal(20,0)") / 100).try_cast(MONEY)
