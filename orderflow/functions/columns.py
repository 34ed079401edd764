"""Column expressions shared by the operators; all stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow import schemas as S


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_value(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Value of an order, ``quantity * price``, with a missing factor counted as 0."""
    return F.coalesce(col_of(quantity), F.lit(0)).cast("double") * F.coalesce(
        col_of(price), F.lit(0.0)
    )


def interval_micros(interval: str) -> int:
    """Length of a duration literal such as ``'5 minutes'`` in microseconds."""
    amount, unit = interval.split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
    }[unit]
    return int(float(amount) * scale)


def micros(ts: str | Column) -> Column:
    """Event time as microseconds since the epoch (independent of the session zone)."""
    return F.unix_micros(col_of(ts))


def time_bucket(ts: str | Column, width: str) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(micros(ts) / F.lit(interval_micros(width))).cast("long")


def details_result(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """ORDER_DETAILS_CHECK: FAIL when quantity or price is below zero (null as 0, zero passes)."""
    q = F.coalesce(col_of(quantity), F.lit(0))
    p = F.coalesce(col_of(price), F.lit(0.0))
    return F.when((q < 0) | (p < 0), F.lit(S.FAIL)).otherwise(F.lit(S.PASS))


def fraud_result(total: str | Column = "running_total", limit: float = S.FRAUD_LIMIT) -> Column:
    """FRAUD_CHECK: FAIL when the session total so far reaches the limit (NaN never fails)."""
    t = col_of(total)
    return F.when((t >= F.lit(limit)) & ~F.isnan(t), F.lit(S.FAIL)).otherwise(F.lit(S.PASS))


def check_rank(check_type: str | Column = "check_type") -> Column:
    """0, 1, 2 for the details, fraud and inventory checks (their order on equal times)."""
    c = col_of(check_type)
    expr = F.when(c == S.DETAILS_CHECK, 0).when(c == S.FRAUD_CHECK, 1)
    return expr.when(c == S.INVENTORY_CHECK, 2).otherwise(3)
