"""Changelog tables: the current row per key.

The last row to arrive (greatest ``seq``) replaces earlier ones, even when its
event time is older; a winning tombstone removes the key. The grouping keeps
one partial winner per map partition, so a key with many updates costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(changelog: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """The winning row (by greatest ``order``) of every key, tombstones included."""
    others = [c for c in changelog.columns if c != key]
    winner = F.max_by(F.struct(*others), F.col(order)).alias("__row")
    return changelog.groupBy(key).agg(winner).select(key, "__row.*")


def latest_live(changelog: DataFrame, key: str, gone: F.Column, order: str = "seq") -> DataFrame:
    """Winning rows that are not tombstones (``gone`` marks a removed key)."""
    return latest_rows(changelog, key, order).where(~F.coalesce(gone, F.lit(False)))


def stock_latest(stock_log: DataFrame) -> DataFrame:
    """Current stock level per product: product, stock, ts, seq.

    Product names compare exactly. A product whose last row is deleted or has no
    level is absent. Levels replace; they are never added.
    """
    live = latest_live(
        stock_log.where(F.col("product").isNotNull()),
        "product",
        F.col("deleted") | F.col("stock").isNull(),
    )
    return live.select("product", "stock", "ts", "seq")


def customers_latest(customer_log: DataFrame) -> DataFrame:
    """Current record per customer id, values as stored; tombstoned customers are absent."""
    live = latest_live(customer_log.where(F.col("id").isNotNull()), "id", F.col("deleted"))
    return live.select("id", "first_name", "last_name", "email", "address", "level", "ts", "seq")
