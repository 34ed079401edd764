"""Orders paired with payments and customers.

* Payment pairing: every order record (any state) with every payment for it
  made within a minute either side; amount and currency are not compared.
* Enrichment: every order record tagged with its customer's current level.
* Notifications: every paid pair with the customer's current record, one row
  per pair, for an outbox.

The customer lookups join on the customer id and let Spark pick the strategy:
the customer table is not bounded in size, so it is not forced into a
broadcast, and adaptive execution splits the partition of a very busy customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.operators.interval import interval_join


def _orders_for_pairing(orders: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return orders.select(
        F.col("seq").alias("order_seq"),
        F.col("id").alias("order_id"),
        "customer_id",
        "state",
        "quantity",
        "price",
        F.col("ts").alias("order_ts"),
        *(extra or []),
    )


def _payments_for_pairing(payments: DataFrame) -> DataFrame:
    return payments.select(
        F.col("seq").alias("payment_seq"),
        F.col("id").alias("payment_id"),
        F.col("order_id").alias("paid_order_id"),
        "amount",
        "ccy",
        F.col("ts").alias("payment_ts"),
    )


def payment_pairs(
    orders: DataFrame,
    payments: DataFrame,
    within: str = S.PAYMENT_WINDOW,
    extra: list[str] | None = None,
) -> DataFrame:
    """Every (order record, payment record) with equal order id within ``within``.

    Keeps order and payment columns and adds ``ts``, the later of the two times.
    ``extra`` names further order columns to carry along.
    """
    pairs = interval_join(
        _orders_for_pairing(orders, extra),
        _payments_for_pairing(payments),
        "order_id",
        "paid_order_id",
        "order_ts",
        "payment_ts",
        within,
    )
    return pairs.withColumn("ts", F.greatest("order_ts", "payment_ts")).drop("paid_order_id")


def orders_with_payments(orders: DataFrame, payments: DataFrame, within: str = S.PAYMENT_WINDOW) -> DataFrame:
    return payment_pairs(orders, payments, within).select(
        "order_seq",
        "payment_seq",
        "order_id",
        "payment_id",
        "customer_id",
        "state",
        "quantity",
        "price",
        "amount",
        "ccy",
        "ts",
    )


def with_customer(rows: DataFrame, customers: DataFrame, customer_cols: list[str]) -> DataFrame:
    """Inner lookup of the current customer by ``customer_id`` (unknown ids drop out)."""
    cust = customers.select(F.col("id").alias("__cid"), *customer_cols)
    return rows.join(cust, rows["customer_id"] == cust["__cid"], "inner").drop("__cid")


def enrich_orders(orders: DataFrame, customers: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every order record whose customer is current, tagged with the customer's level."""
    rows = orders.select(
        F.col("seq").alias("order_seq"), "id", "customer_id", *(extra or [])
    ).where(F.col("customer_id").isNotNull())
    enriched = with_customer(rows, customers, ["level"])
    return enriched.withColumnRenamed("level", "customer_level")


def notifications(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """The outbox rows: each paid pair with the customer's current record."""
    rows = with_customer(
        pairs.where(F.col("customer_id").isNotNull()),
        customers,
        ["first_name", "last_name", "email", "level"],
    )
    return rows.select(
        "order_seq",
        "payment_seq",
        "order_id",
        "payment_id",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "level",
        "amount",
        "ccy",
        "ts",
    )
