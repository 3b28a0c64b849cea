"""Exact monetary arithmetic with nine decimal places.

Spark silently reduces the scale of a product whose precision would exceed 38, so operands are
downcast until the result fits. Amounts of 10^13 or more become null rather than lose precision.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, translate

AMOUNT_TYPE = "decimal(22,9)"
USD_TYPE = "decimal(38,9)"

DECIMAL_COMMA_PATTERN = r",[0-9]{1,2}\z"


def parse_price(text: Column | str) -> Column:
    """Parse a price, keeping only digits and dots. Commas are dropped, so ``399,00`` becomes 39900."""
    return regexp_replace(text, r"[^0-9.]", "").try_cast(AMOUNT_TYPE)


def parse_decimal_comma_price(text: Column | str) -> Column:
    """Parse a price that matches ``DECIMAL_COMMA_PATTERN``, so ``1.234,56`` becomes 1234.56."""
    digits = regexp_replace(text, rf"(?!{DECIMAL_COMMA_PATTERN})[^0-9]", "")
    return translate(digits, ",", ".").try_cast(AMOUNT_TYPE)


def line_amount(quantity: str, price: str) -> Column:
    """Multiply quantity by price. A quantity over 15 digits overflows to null unless the price is very small."""
    default_amount = f"try_cast({quantity} AS decimal(15,0)) * {price}"
    large_quantity_amount = (
        f"cast({quantity} AS decimal(19,0)) * try_cast({price} AS decimal(18,9))"
    )
    return expr(
        f"try_cast(coalesce({default_amount}, {large_quantity_amount}) AS {AMOUNT_TYPE})"
    )


def convert_to_usd(amount: str, rate: str) -> Column:
    """Multiply an amount by its USD exchange rate, rounding the exact product half away from zero."""
    return expr(f"cast({amount} * {rate} AS {USD_TYPE})")
