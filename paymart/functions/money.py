"""Exact decimal arithmetic for amounts and rates.

Amounts are signed integers in minor units and rates are ``decimal(5,3)`` multipliers, so
``amount * rate`` is exact in ``decimal(26,3)`` and sums stay exact until the single final
rounding. Spark rounds decimal casts half up (away from zero), which is the mart's rule.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(5,3)"
AMOUNT_TYPE = "decimal(20,0)"
CENTS_TYPE = "decimal(18,2)"
RATIO_TYPE = "decimal(16,2)"
ONE_RATE = Decimal("1.000")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def default_rate(rate: Column | str) -> Column:
    """A missing or NULL rate counts as 1."""
    return F.coalesce(_c(rate), F.lit(ONE_RATE).cast(RATE_TYPE))


def convert_amount(amount: Column | str, rate: Column | str) -> Column:
    """Amount in minor units times its multiplier, exact (``decimal(26,3)`` for one rate)."""
    return _c(amount).cast(AMOUNT_TYPE) * _c(rate)


def to_cents(value: Column | str) -> Column:
    """Round half up to two decimals, as the mart's ``decimal(18,2)``."""
    return _c(value).cast(CENTS_TYPE)


def to_rate(value: Column | str) -> Column:
    """Round half up to three decimals; NULL when the result does not fit ``decimal(5,3)``."""
    return F.round(_c(value), 3).try_cast(RATE_TYPE)


def _floor_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs, exact while ``a`` is below 2**53."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` for non-negative integers, rounded half up to two
    decimals. Computed as ``floor((200 n + m) / (2 m)) / 100`` in integers, so no
    intermediate rounding can move a tie. NULL when the denominator is not positive."""
    n = _c(numerator).cast("long")
    m = _c(denominator).cast("long")
    hundredths = F.when(m > 0, _floor_div(n * 200 + m, m * 2))
    return (hundredths.cast("decimal(16,0)") * F.lit(Decimal("0.01"))).cast(RATIO_TYPE)
