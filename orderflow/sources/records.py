"""Keyed records of the message log to typed rows, with a quarantine.

The record log has Spark's Kafka-source shape (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``), so these decoders serve a Kafka
topic and a Parquet copy alike. Each topic has a fixed schema. A record that
does not fit it (malformed JSON, a missing or mistyped field, an unknown enum
value, a wrongly sized binary value) is not decoded but kept aside with its
partition, offset and the reason, so that every record is accounted for once.

Each decoder is a set of column expressions, so decoding and the quarantine
are one pass over the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.binary import int32_be_decode, int64_be_decode, utf8

_CORRUPT = "_corrupt"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

ORDER_JSON = "id string, customerId long, state string, product string, quantity int, price double"
PAYMENT_JSON = "id string, orderId string, ccy string, amount double"
CUSTOMER_JSON = "id long, firstName string, lastName string, email string, address string, level string"
VALIDATION_JSON = "orderId string, checkType string, validationResult string"


def _json(value: Column, ddl: str) -> tuple[Column, Column, list[tuple[Column, str]]]:
    """(parsed struct, object keys, faults) of a UTF-8 JSON value.

    The faults are those that parsing by schema forgives: text after the object, and
    numbers, booleans, arrays or objects in place of text.
    """
    text = utf8(value)
    parsed = F.from_json(text, f"{ddl}, {_CORRUPT} string", _OPTIONS)
    # Text after the object would have to close both brackets to go unnoticed.
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    faults = [(in_array.isNull() | in_object.isNull(), "malformed JSON: text after the object")]
    # Of the numbers, only doubles may come as text: "NaN" and "Infinity" are taken for numbers otherwise.
    kinds = dict(field.split() for field in ddl.split(", ") if field.endswith((" string", " double")))
    typed = F.from_json(text, ", ".join(f"{name} variant" for name in kinds))
    for name, kind in kinds.items():
        found = F.schema_of_variant(typed.getField(name))
        wrong = ~found.isin("STRING", "VOID") if kind == "string" else found == "STRING"
        faults.append((F.coalesce(wrong, F.lit(False)), f"field {name} is not {'text' if kind == 'string' else 'a number'}"))
    return parsed, F.json_object_keys(text), faults


def _first_fault(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null for a good record."""
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _json_faults(value: Column, parsed: Column, keys: Column, faults: list[tuple[Column, str]]) -> list[tuple[Column, str]]:
    return [
        (value.isNull(), "null value"),
        (keys.isNull(), "malformed JSON: not a complete JSON object"),
        (parsed.getField(_CORRUPT).isNotNull(), "malformed JSON: field of the wrong type"),
        *faults,
    ]


def _missing(parsed: Column, keys: Column, fields: list[str], allow_null: bool) -> list[tuple[Column, str]]:
    out = []
    for f in fields:
        out.append((~F.array_contains(keys, f), f"missing field {f}"))
        if not allow_null:
            out.append((parsed.getField(f).isNull(), f"null field {f}"))
    return out


def _enum(c: Column, domain: tuple[str, ...], what: str, allow_null: bool = False) -> tuple[Column, str]:
    bad = ~c.isin(*domain)
    if not allow_null:
        bad = c.isNull() | bad
    return (F.coalesce(bad, F.lit(False)) if allow_null else bad, f"unknown {what}")


def order_fields() -> tuple[dict[str, Column], Column]:
    parsed, keys, faults = _json(F.col("value"), ORDER_JSON)
    fields = ["id", "customerId", "state", "product", "quantity", "price"]
    checks = _json_faults(F.col("value"), parsed, keys, faults) + _missing(parsed, keys, fields, allow_null=False)
    checks.append(_enum(parsed.getField("state"), S.ORDER_STATES, "state"))
    checks.append(_enum(parsed.getField("product"), S.PRODUCTS, "product"))
    cols = {
        "id": parsed.getField("id"),
        "customer_id": parsed.getField("customerId"),
        "state": parsed.getField("state"),
        "product": parsed.getField("product"),
        "quantity": parsed.getField("quantity"),
        "price": parsed.getField("price"),
    }
    return cols, _first_fault(checks)


def payment_fields() -> tuple[dict[str, Column], Column]:
    parsed, keys, faults = _json(F.col("value"), PAYMENT_JSON)
    fields = ["id", "orderId", "ccy", "amount"]
    checks = _json_faults(F.col("value"), parsed, keys, faults) + _missing(parsed, keys, fields, allow_null=False)
    cols = {
        "id": parsed.getField("id"),
        "order_id": parsed.getField("orderId"),
        "ccy": parsed.getField("ccy"),
        "amount": parsed.getField("amount"),
    }
    return cols, _first_fault(checks)


def validation_fields() -> tuple[dict[str, Column], Column]:
    parsed, keys, faults = _json(F.col("value"), VALIDATION_JSON)
    checks = _json_faults(F.col("value"), parsed, keys, faults)
    checks.append(_enum(parsed.getField("checkType"), S.CHECK_TYPES, "check type", allow_null=True))
    checks.append(_enum(parsed.getField("validationResult"), S.CHECK_RESULTS, "check result", allow_null=True))
    cols = {
        "order_id": parsed.getField("orderId"),
        "check_type": parsed.getField("checkType"),
        "validation_result": parsed.getField("validationResult"),
    }
    return cols, _first_fault(checks)


def customer_key() -> Column:
    """Customer id from the key: decimal text, else an 8-byte big-endian long, else null."""
    text = utf8("key")
    as_text = F.when(text.rlike(r"^-?[0-9]+\z"), F.expr("try_cast(decode(key, 'UTF-8') AS BIGINT)"))
    as_long = F.when(F.octet_length("key") == 8, int64_be_decode("key"))
    return F.when(F.col("key").isNull(), F.lit(None).cast("long")).otherwise(
        F.when(text.rlike(r"^-?[0-9]+\z"), as_text).otherwise(as_long)
    )


def customer_fields() -> tuple[dict[str, Column], Column]:
    parsed, keys, faults = _json(F.col("value"), CUSTOMER_JSON)
    key_id = customer_key()
    tomb = F.col("value").isNull()
    fields = ["id", "firstName", "lastName", "email", "address", "level"]
    value_checks = _json_faults(F.col("value"), parsed, keys, faults)[1:] + _missing(parsed, keys, fields, allow_null=True)
    checks = [(key_id.isNull(), "customer key is neither decimal text nor an 8-byte long")]
    checks += [(~tomb & bad, reason) for bad, reason in value_checks]

    def val(field: str) -> Column:
        return F.when(tomb, F.lit(None).cast("string")).otherwise(parsed.getField(field))

    cols = {
        "customer_id": key_id,
        "first_name": val("firstName"),
        "last_name": val("lastName"),
        "email": val("email"),
        "address": val("address"),
        "level": val("level"),
        "deleted": tomb,
    }
    return cols, _first_fault(checks)


def stock_fields() -> tuple[dict[str, Column], Column]:
    product = utf8("key")
    tomb = F.col("value").isNull()
    checks = [
        (F.col("key").isNull() | ~product.isin(*S.PRODUCTS), "unknown product"),
        (~tomb & (F.octet_length("value") != 4), "stock value is not 4 bytes"),
    ]
    cols = {
        "product": product,
        "stock": F.when(F.octet_length("value") == 4, int32_be_decode("value")),
        "deleted": tomb,
    }
    return cols, _first_fault(checks)


DECODERS = {
    S.TOPIC_ORDERS: order_fields,
    S.TOPIC_PAYMENTS: payment_fields,
    S.TOPIC_CUSTOMERS: customer_fields,
    S.TOPIC_VALIDATIONS: validation_fields,
    S.TOPIC_INVENTORY: stock_fields,
}


def decode(record_log: DataFrame, topic: str) -> DataFrame:
    """Good records of ``topic`` as typed rows: partition, offset, fields..., ts."""
    cols, reason = DECODERS[topic]()
    rows = record_log.where(F.col("topic") == F.lit(topic)).select(
        "partition",
        "offset",
        *[c.alias(name) for name, c in cols.items()],
        F.col("timestamp").alias("ts"),
        reason.alias("__reason"),
    )
    return rows.where(F.col("__reason").isNull()).drop("__reason")


def quarantine(record_log: DataFrame, topic: str) -> DataFrame:
    """Rejected records of ``topic``: topic, partition, offset, reason."""
    _, reason = DECODERS[topic]()
    rows = record_log.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", reason.alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def rejects(record_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every record any decoder rejects, in one pass; other topics are rejected too. Columns of ``keep`` stay alongside."""
    reason = None
    for topic, fields in DECODERS.items():
        _, r = fields()
        cond = F.col("topic") == F.lit(topic)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    reason = reason.otherwise(F.lit("no decoder for this topic"))
    rows = record_log.select("topic", "partition", "offset", reason.alias("reason"), *keep)
    return rows.where(F.col("reason").isNotNull())
