"""Monetary expressions. Amounts are exact decimals, so totals do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

_DECIMAL_PATTERN = r"^ *[+-]?[0-9]{1,12}(?:\.[0-9]+)? *\z"
_RATE_PATTERN = r"^ *(?:\+?0+(?:\.[0-9]+)?|\+?0*1(?:\.0+)?|-0+(?:\.0+)?) *\z"
_INTEGER_DECIMAL = DecimalType(24, 0)


def is_valid_amount(col_name: str) -> Column:
    """Check for a plain decimal string, ignoring surrounding spaces. Null input returns null."""
    return col(col_name).rlike(_DECIMAL_PATTERN)


def parse_amount(col_name: str) -> Column:
    """Parse a plain decimal string, rounding to the cent with ties away from zero.

    Other formats, such as ``12,50`` or ``1e3``, return null.
    """
    return when(is_valid_amount(col_name), col(col_name).try_cast(MONEY))


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0)).cast(MONEY)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a group's amounts, returning zero if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is null or zero."""
    dividend, divisor = (
        col(c) if isinstance(c, str) else c for c in (dividend, divisor)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def apply_rate(amount_col: str, rate_col: str) -> Column:
    """Multiply an amount by a rate string, rounding to the cent; null unless the rate is in [0, 1].

    A rate may exceed the maximum decimal precision, and truncating it could change the result by
    a cent. The product is therefore computed by long multiplication, one digit at a time, in half
    cents, which is just enough precision to round the exact product correctly.
    """
    half_cents = (F.abs(amount_col) * 200).cast(_INTEGER_DECIMAL)
    integer_part = regexp_extract(rate_col, "[0-9]+", 0).try_cast("int")
    fraction_digits = regexp_extract_all(
        regexp_extract(rate_col, r"\.([0-9]+)", 1), lit("."), 0
    )
    fraction_product = aggregate(
        reverse(fraction_digits),
        lit(0).cast(_INTEGER_DECIMAL),
        lambda carry, digit: floor((half_cents * digit.cast("int") + carry) / 10).cast(
            _INTEGER_DECIMAL
        ),
    )
    cents = floor(
        ((half_cents * integer_part).cast(_INTEGER_DECIMAL) + fraction_product + 1) / 2
    ).cast(_INTEGER_DECIMAL)
    signed_amount = cents * signum(amount_col).cast("tinyint") / 100
    return when(
        is_valid_amount(rate_col) & col(rate_col).rlike(_RATE_PATTERN),
        signed_amount.cast(MONEY),
    )
