"""Sales line expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: str = "prod_price", qty: str = "prod_qty") -> Column:
    """Amount of one sales line; NULL when price or quantity is missing, negative for returns."""
    return F.col(price) * F.col(qty)


def exact_amount(price: str = "prod_price", qty: str = "prod_qty") -> Column:
    """The amount as a decimal with six places, whose sums do not depend on the order of the lines."""
    return line_amount(price, qty).cast("decimal(24,6)")


def total_amount(amounts: Column | None = None) -> Column:
    """The sum of the lines' amounts as a double: added as decimals, so it does not depend on the order of the lines."""
    return F.sum(exact_amount() if amounts is None else amounts).cast("double")
