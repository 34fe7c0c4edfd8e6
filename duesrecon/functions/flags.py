"""Discrepancy flags and the fee difference of a tier-matched payment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duesrecon.schemas import MONEY


def differs(a: Column, b: Column) -> Column:
    """True when the values differ or either is null (even both); never null."""
    return F.coalesce(a != b, F.lit(True))


def fee_minus_paid(fee: Column, amount: Column) -> Column:
    """Fee minus amount, exact: positive means the member still owes."""
    return (fee - amount).cast(MONEY)
