"""Arithmetic that safely handles empty groups, zero denominators and nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    try_sum,
    when,
)

from meterline.functions.reuse import memoize_columns

# Digits of a ratio or mean beyond this decimal place are floating-point noise.
MONEY_DECIMALS = 12

# Columns containing USD amounts.
MONEY_COLUMNS = ("spend", "spend_haiku", "cache_savings", "cost_usd", "total_cost_usd")
# Nanodollars are carried in units of _CARRY, so the high part fits in a BIGINT up to the point where a DOUBLE can no
# longer represent whole dollars exactly.
_BILLION = 1e9
_CARRY = float(1 << 20)
_EXACT_MONEY_LIMIT = 9e15


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no values. Columns named in `MONEY_COLUMNS` are summed exactly."""
    is_money = isinstance(column, str) and column in MONEY_COLUMNS
    return _sum_money_column(column) if is_money else coalesce(F.sum(column), lit(0))


@memoize_columns
def _sum_money_column(name: str) -> Column:
    return sum_money(col(name))


def sum_money(amount: Column) -> Column:
    """Sum USD amounts to 18 decimal places, returning a DOUBLE that does not depend on row order.

    Each amount is split into three integers: high and low nanodollar parts, and a remainder in units of 1e-18 USD.
    This avoids casting every row to a wide DECIMAL. Falls back to a plain sum beyond `_EXACT_MONEY_LIMIT`.
    """
    nanodollars = rint(amount * _BILLION)
    carry = rint(nanodollars / _CARRY)
    parts = (
        carry,
        nanodollars - carry * _CARRY,
        rint((amount - nanodollars / _BILLION) * _BILLION**2),
    )
    high, low, remainder = (try_sum(part.try_cast("bigint")) for part in parts)
    exact = when(
        F.max(F.abs(amount)) < _EXACT_MONEY_LIMIT,
        (high * _CARRY + low + remainder / _BILLION) / _BILLION,
    )
    return coalesce(exact, F.sum(amount), lit(0.0))


def totals(*names: str) -> list[Column]:
    """Return the `total` of each named column, aliased to the same name."""
    return [total(name).alias(name) for name in names]


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(numerator * 100.0, denominator)


def percent_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator` if `denominator` is positive, otherwise 0."""
    return when(denominator > 0, percent(numerator, denominator)).otherwise(0.0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to `[low, high]`. Preserves nulls, unlike `least` and `greatest`."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def first_nonzero(*values: Column) -> Column:
    """Return the first non-null, non-zero value, or 0 if there is none."""
    return coalesce(*[when(value != 0, value) for value in values], lit(0))


def round_float_noise(amount: Column) -> Column:
    """Round off floating-point error so that equivalent amounts and ratios compare equal."""
    return F.round(amount, MONEY_DECIMALS)


def round_half_even(amount: Column, decimals: int) -> Column:
    """Round a sum or mean to `decimals` places using half-even (banker's) rounding."""
    return bround(round_float_noise(amount), decimals)
