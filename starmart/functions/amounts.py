"""Decimal arithmetic for monetary amounts.

Amounts are computed exactly and rounded to cents once, half away from zero. An amount that overflows its type
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Spark rounds the freight quotient to scale 11. Below this divisor, that rounding never crosses a half-cent boundary.
_SAFE_DIVISOR = 10**9
# A price of at most this many characters fits decimal(27,13), which Spark multiplies by an int without precision loss.
_MAX_SHORT_PRICE_LENGTH = 14


def gross_amount(quantity: str, price: str) -> Column:
    """Return quantity times price."""
    return F.expr(f"try_cast({quantity} * {price} AS {AMOUNT_TYPE})")


def discount_amount(quantity: str, price: str, discount_rate: str) -> Column:
    """Return the gross amount times the discount rate. A null rate is treated as zero."""
    return F.expr(
        f"try_cast({quantity} * {price} * coalesce({discount_rate}, 0BD) AS {AMOUNT_TYPE})"
    )


def net_amount(quantity: str, price: str, discount_rate: str) -> Column:
    """Return the amount after discount. It is rounded independently, so it can be a cent off gross minus discount."""
    return F.expr(
        f"try_cast({quantity} * {price} * (1 - coalesce({discount_rate}, 0BD)) AS {AMOUNT_TYPE})"
    )


def freight_share(freight: str, quantity: str, order_quantity: str) -> Column:
    """Prorate freight to a line by quantity. Return 0 if freight is null, or the order quantity is null or zero."""
    numerator = f"({freight} * {quantity})"
    truncated_numerator = f"({numerator} - {numerator} % ({order_quantity} * 0.001))"
    return F.expr(
        f"""CASE WHEN {freight} IS NULL OR coalesce({order_quantity}, 0) = 0 THEN cast(0 AS {AMOUNT_TYPE})
                 WHEN abs({order_quantity}) < {_SAFE_DIVISOR}
                 THEN try_cast({numerator} / {order_quantity} AS {AMOUNT_TYPE})
                 ELSE try_cast({truncated_numerator} / {order_quantity} AS {AMOUNT_TYPE}) END"""
    )


def unrounded_price_total(price_text: str, quantity: str, result_type: str) -> Column:
    """Multiply quantity by a valid price string at full precision, without first rounding the price to cents.

    Long prices can exceed Spark's 38-digit precision. The price truncated to three decimals is multiplied directly.
    The remaining digits are multiplied in nine-digit chunks from right to left, keeping only the carry into the
    thousandths, since nothing else can affect the cents.
    """
    price = f"replace(trim({price_text}), ',', '.')"
    abs_quantity = f"abs(cast({quantity} AS decimal(10,0)))"
    truncated_price = f"try_cast('0' || regexp_extract({price}, '([0-9]*[.][0-9]{{0,3}}|[0-9]+)') AS decimal(20,3))"
    digit_chunks = f"regexp_extract_all(regexp_extract({price}, '[.][0-9]{{3}}([0-9]+)'), '[0-9]{{1,9}}', 0)"
    carry_step = f"(carry, digits) -> (bigint(rpad(digits, 9, '0')) * abs(bigint({quantity})) + carry) DIV 1000000000"
    carry = (
        f"cast(aggregate(reverse({digit_chunks}), 0L, {carry_step}) AS decimal(10,0))"
    )
    sign = f"if(startswith({price}, '-') = ({quantity} < 0), 1, -1)"
    return F.expr(
        f"""if(length({price_text}) <= {_MAX_SHORT_PRICE_LENGTH},
               try_cast(try_cast({price} AS decimal(27,13)) * {quantity} AS {result_type}),
               try_cast(({truncated_price} * {abs_quantity} + {carry} * 0.001) * {sign} AS {result_type}))"""
    )


def total(amount: str) -> Column:
    """Return the exact sum of an amount over a group, or null if there are no non-null values."""
    return F.expr(f"cast(sum({amount}) AS {TOTAL_TYPE})")


def sum_or_zero(amount: str) -> Column:
    """Return the exact sum of an amount over a group, or 0 if there are no non-null values."""
    return F.expr(f"cast(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")
