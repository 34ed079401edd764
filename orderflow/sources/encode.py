"""Typed rows to keyed records of the message log.

A record is ``key BINARY, value BINARY, topic, timestamp``: the key is UTF-8
text, the value UTF-8 JSON with the wire's camelCase field names (null columns
written as JSON null), or, for stock levels, a 4-byte big-endian integer. A
null value is a tombstone. No checks and no deduplication happen here: every
input row becomes one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.binary import int32_be_encode, utf8_bytes

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(fields: tuple[tuple[str, str], ...]) -> Column:
    """UTF-8 JSON object of the given (wire name, column) pairs."""
    body = F.struct(*[F.col(column).alias(wire) for wire, column in fields])
    return utf8_bytes(F.to_json(body, _JSON_OPTIONS))


def _records(df: DataFrame, key: Column, value: Column, topic: str, extra: list[Column]) -> DataFrame:
    return df.select(*extra, key.alias("key"), value.alias("value"), F.lit(topic).alias("topic"), F.col("ts").alias("timestamp"))


def encode_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order rows as records keyed by order id; ``source_seq`` is the row's seq. Columns of ``keep`` stay alongside."""
    return _records(
        orders,
        utf8_bytes("id"),
        json_value(S.ORDER_WIRE),
        S.TOPIC_ORDERS,
        [F.col("seq").alias("source_seq"), *map(F.col, keep)],
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """Payment rows as records keyed by payment id (not the order id)."""
    return _records(
        payments,
        utf8_bytes("id"),
        json_value(S.PAYMENT_WIRE),
        S.TOPIC_PAYMENTS,
        [F.col("seq").alias("source_seq")],
    )


def encode_customers(customers: DataFrame) -> DataFrame:
    """Customer upserts keyed by the id in decimal text; deletions become tombstones."""
    value = F.when(F.coalesce(F.col("deleted"), F.lit(False)), F.lit(None).cast("binary")).otherwise(
        json_value(S.CUSTOMER_WIRE)
    )
    return _records(
        customers,
        utf8_bytes(F.col("id").cast("string")),
        value,
        S.TOPIC_CUSTOMERS,
        [F.col("seq").alias("source_seq")],
    )


def encode_stock(stock: DataFrame) -> DataFrame:
    """Absolute stock levels keyed by product name, value a signed 32-bit big-endian int.

    Deleted rows and rows without a level become tombstones. Unknown product
    names are written too; rejecting them is the reader's task.
    """
    gone = F.coalesce(F.col("deleted"), F.lit(False)) | F.col("stock").isNull()
    value = F.when(gone, F.lit(None).cast("binary")).otherwise(int32_be_encode("stock"))
    return _records(
        stock,
        utf8_bytes("product"),
        value,
        S.TOPIC_INVENTORY,
        [F.col("seq").alias("source_seq")],
    )


def encode_validations(verdicts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Verdicts as records keyed by order id, identified by (order_seq, check_type)."""
    return _records(
        verdicts,
        utf8_bytes("order_id"),
        json_value(S.VALIDATION_WIRE),
        S.TOPIC_VALIDATIONS,
        [F.col("order_seq"), F.col("check_type"), *map(F.col, keep)],
    )


def encode_enriched(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Enriched orders as records keyed by order id."""
    return enriched.select(
        "order_seq",
        *keep,
        utf8_bytes("id").alias("key"),
        json_value(S.ENRICHED_WIRE).alias("value"),
        F.lit(S.TOPIC_ORDERS_ENRICHED).alias("topic"),
    )
