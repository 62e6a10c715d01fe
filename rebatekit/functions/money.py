"""Exact money arithmetic.

Amounts are decimals throughout. Percentages are stored as DECIMAL(5,2), where
2.50 means 2.5%. Fees are kept unrounded at six decimals; only invoices round,
half-up, to cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SALES_TYPE = "decimal(38,2)"
FEE_TYPE = "decimal(38,6)"
CENTS_TYPE = "decimal(18,2)"
VAT_RATE = Decimal("0.15")


def percent_of(amount: Column, pct: Column) -> Column:
    """``amount x pct / 100`` as an exact decimal (multiplying by 0.01 keeps it exact)."""
    return (amount.cast(SALES_TYPE) * pct * F.lit(Decimal("0.01"))).cast(FEE_TYPE)


def round_cents(amount: Column) -> Column:
    """Half-up rounding to cents."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def money_text(amount: Column) -> Column:
    """Two decimals, no grouping separators; ``N/A`` for NULL."""
    return F.coalesce(amount.cast(CENTS_TYPE).cast("string"), F.lit("N/A"))
