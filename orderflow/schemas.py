"""Record schemas, enum domains and default constants of the order flow.

Every typed log carries three record columns: ``seq`` (position of arrival, the
tie-breaker after ``ts``), ``ts`` (event time) and ``partition`` (log partition).
Changelogs (customers, stock) add ``deleted`` for tombstones.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order states, products, check types and check results, as spelled on the wire.
ORDER_STATES = ("CREATED", "VALIDATED", "FAILED", "SHIPPED")
PRODUCTS = ("JUMPERS", "UNDERPANTS", "STOCKINGS")
CHECK_TYPES = ("INVENTORY_CHECK", "FRAUD_CHECK", "ORDER_DETAILS_CHECK")
CHECK_RESULTS = ("PASS", "FAIL", "ERROR")

CREATED = "CREATED"
VALIDATED = "VALIDATED"
FAILED = "FAILED"
PASS = "PASS"
FAIL = "FAIL"
DETAILS_CHECK = "ORDER_DETAILS_CHECK"
FRAUD_CHECK = "FRAUD_CHECK"
INVENTORY_CHECK = "INVENTORY_CHECK"

# Order of the three checks when verdicts of one order share a timestamp.
CHECK_RANK = {DETAILS_CHECK: 0, FRAUD_CHECK: 1, INVENTORY_CHECK: 2}

# Business constants: fraud limit per spending session, the session gaps, the
# PASS quorum and the join windows.
FRAUD_LIMIT = 2000.0
FRAUD_SESSION_GAP = "1 hour"
VALIDATION_SESSION_GAP = "5 minutes"
REQUIRED_PASSES = 3
PAYMENT_WINDOW = "1 minute"
DECISION_WINDOW = "5 minutes"

# Topic names of the message log.
TOPIC_ORDERS = "orders"
TOPIC_ORDERS_ENRICHED = "orders-enriched"
TOPIC_PAYMENTS = "payments"
TOPIC_CUSTOMERS = "customers"
TOPIC_VALIDATIONS = "order-validations"
TOPIC_INVENTORY = "warehouse-inventory"
TOPICS = (
    TOPIC_ORDERS,
    TOPIC_ORDERS_ENRICHED,
    TOPIC_PAYMENTS,
    TOPIC_CUSTOMERS,
    TOPIC_VALIDATIONS,
    TOPIC_INVENTORY,
)

_RECORD = [
    T.StructField("seq", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("partition", T.IntegerType(), False),
]

ORDER_LOG = T.StructType(
    _RECORD
    + [
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

PAYMENT_LOG = T.StructType(
    _RECORD
    + [
        T.StructField("id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("ccy", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

CUSTOMER_LOG = T.StructType(
    _RECORD
    + [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

STOCK_LOG = T.StructType(
    _RECORD
    + [
        T.StructField("product", T.StringType()),
        T.StructField("stock", T.IntegerType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

VALIDATION_LOG = T.StructType(
    _RECORD
    + [
        T.StructField("order_id", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("validation_result", T.StringType()),
    ]
)

RECORD_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

LOG_SCHEMAS = {
    "order_log": ORDER_LOG,
    "payment_log": PAYMENT_LOG,
    "customer_log": CUSTOMER_LOG,
    "stock_log": STOCK_LOG,
    "validation_log": VALIDATION_LOG,
    "record_log": RECORD_LOG,
    "catalog_order_log": ORDER_LOG,
    "catalog_stock_log": STOCK_LOG,
}

# Wire (JSON) field names of each record, in the camelCase of the message log,
# paired with the typed column they carry.
ORDER_WIRE = (
    ("id", "id"),
    ("customerId", "customer_id"),
    ("state", "state"),
    ("product", "product"),
    ("quantity", "quantity"),
    ("price", "price"),
)
PAYMENT_WIRE = (("id", "id"), ("orderId", "order_id"), ("ccy", "ccy"), ("amount", "amount"))
CUSTOMER_WIRE = (
    ("id", "id"),
    ("firstName", "first_name"),
    ("lastName", "last_name"),
    ("email", "email"),
    ("address", "address"),
    ("level", "level"),
)
VALIDATION_WIRE = (
    ("orderId", "order_id"),
    ("checkType", "check_type"),
    ("validationResult", "validation_result"),
)
ENRICHED_WIRE = (("id", "id"), ("customerId", "customer_id"), ("customerLevel", "customer_level"))
