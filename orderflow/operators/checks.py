"""The three order checks and the session and stock state behind them.

* Details check: an order with a negative quantity or price fails.
* Fraud check: per customer, CREATED orders at most an hour apart form a
  spending session; an order fails once its session's total so far reaches the
  limit.
* Inventory check: per product, in event order, an order passes if the stock
  level in force minus what is already reserved covers its quantity, and then
  reserves it; a failing order reserves nothing.

Only CREATED orders are checked: validated copies fed back into the order log
are thereby never checked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow import schemas as S
from orderflow.functions.columns import details_result, fraud_result, order_value, time_bucket
from orderflow.operators.asof import asof_join
from orderflow.operators.sessions import assign_sessions, session_table
from orderflow.session import ship_code

VERDICT_COLUMNS = ["order_seq", "order_id", "check_type", "validation_result", "ts"]


def created(orders: DataFrame) -> DataFrame:
    """Orders whose state is exactly CREATED (null and other spellings are dropped)."""
    return orders.where(F.col("state") == F.lit(S.CREATED))


def details_verdicts(orders: DataFrame) -> DataFrame:
    """One ORDER_DETAILS_CHECK verdict per CREATED order record."""
    return created(orders).select(
        F.col("seq").alias("order_seq"),
        F.col("id").alias("order_id"),
        F.lit(S.DETAILS_CHECK).alias("check_type"),
        details_result().alias("validation_result"),
        "ts",
    )


def running_session_spend(
    orders: DataFrame,
    gap: str = S.FRAUD_SESSION_GAP,
    order: list[str] | None = None,
) -> DataFrame:
    """Each CREATED order with its customer's session start and session total so far.

    Orders without a customer id take no part (-1 is an ordinary id). ``order``
    is the processing order, ``(ts, seq)`` by default.
    """
    order = order or ["ts", "seq"]
    rows = created(orders).where(F.col("customer_id").isNotNull())
    return assign_sessions(
        rows,
        ["customer_id"],
        "ts",
        order,
        gap,
        sums={"running_total": order_value()},
    )


def running_session_report(orders: DataFrame, gap: str = S.FRAUD_SESSION_GAP) -> DataFrame:
    return running_session_spend(orders, gap).select(
        F.col("seq").alias("order_seq"),
        F.col("id").alias("order_id"),
        "customer_id",
        "session_start",
        "running_total",
    )


def customer_session_spend(orders: DataFrame, gap: str = S.FRAUD_SESSION_GAP) -> DataFrame:
    """One row per spending session: bounds, order count, total value and last order id."""
    sessions = running_session_spend(orders, gap)
    return session_table(
        sessions,
        ["customer_id"],
        "ts",
        ["ts", "seq"],
        count_col="orders",
        finals={"total": "running_total"},
        lasts={"last_order_id": "id"},
    ).select("customer_id", "session_start", "session_end", "orders", "total", "last_order_id")


def fraud_verdicts(
    orders: DataFrame,
    gap: str = S.FRAUD_SESSION_GAP,
    limit: float = S.FRAUD_LIMIT,
) -> DataFrame:
    """One FRAUD_CHECK verdict per CREATED order with a customer id."""
    return running_session_spend(orders, gap).select(
        F.col("seq").alias("order_seq"),
        F.col("id").alias("order_id"),
        "customer_id",
        "running_total",
        F.lit(S.FRAUD_CHECK).alias("check_type"),
        fraud_result("running_total", limit).alias("validation_result"),
        "ts",
    )


def orders_with_stock(orders: DataFrame, stock_log: DataFrame) -> DataFrame:
    """Each CREATED order with the stock level in force for its product at its time.

    The level in force is the last stock row of the same product by
    ``(ts, seq)`` at or before the order's time (stock first on equal times).
    Orders with no such row, or whose row is deleted or has no level, are dropped.
    """
    joined = asof_join(
        created(orders),
        stock_log,
        key="product",
        change_cols=["seq", "stock", "deleted"],
        event_tie=["seq"],
        change_tie=["seq"],
    )
    live = joined.where(
        F.col("__asof").isNotNull() & ~F.col("__asof.deleted") & F.col("__asof.stock").isNotNull()
    )
    return live.withColumn("stock", F.col("__asof.stock")).withColumn(
        "stock_seq", F.col("__asof.seq")
    ).drop("__asof")


def orders_with_stock_report(orders: DataFrame, stock_log: DataFrame) -> DataFrame:
    needed = orders.select("seq", "id", "state", "product", "quantity", "ts")
    return orders_with_stock(needed, stock_log).select(
        F.col("seq").alias("order_seq"),
        F.col("id").alias("order_id"),
        "product",
        "quantity",
        "ts",
        "stock",
        "stock_seq",
    )


# A product's orders are reserved in chunks of this length.
RESERVATION_CHUNK = "1 day"

DEMAND = "product string, __chunk long, __part long, demand binary"
RESERVED_BEFORE = "__product string, __day long, __before long"


def _demand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the reservation needs of sorted orders: levels and quantities, packed by product and chunk."""
    part = 0
    for pdf in batches:
        numbers = np.column_stack([pdf["stock"].astype("int64"), pdf["quantity"].fillna(0).astype("int64")])
        packed = []
        for (product, chunk), at in pdf.groupby(["product", "__chunk"], sort=False).indices.items():
            packed.append((product, chunk, part, numbers[at].tobytes()))
        part += 1
        yield pd.DataFrame(packed, columns=["product", "__chunk", "__part", "demand"])


def _reserved_before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The units reserved before each chunk, from the sorted rows of ``_demand``."""
    current, reserved = (None, None), 0
    for pdf in batches:
        before = []
        for product, chunk, demand in zip(pdf["product"], pdf["__chunk"], pdf["demand"]):
            if product != current[0]:
                reserved = 0
            if (product, chunk) != current:
                current = (product, chunk)
                before.append((product, chunk, reserved))
            for stock, quantity in np.frombuffer(demand, np.int64).reshape(-1, 2).tolist():
                if stock - reserved - quantity >= 0:
                    reserved += quantity
        yield pd.DataFrame(before, columns=["__product", "__day", "__before"])


def _reserve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted orders into reservations, each chunk going on from what was reserved before it.

    The running reservation is carried from batch to batch, so no chunk has to fit in
    memory. Adds ``reserved_after`` and ``validation_result`` to every row.
    """
    current, reserved = None, 0
    for pdf in batches:
        if len(pdf) == 0:
            continue
        after, results = [], []
        quantities = pdf["quantity"].fillna(0).astype("int64").tolist()
        columns = (pdf[c].tolist() for c in ("product", "__chunk", "__before", "stock"))
        for product, chunk, before, stock, quantity in zip(*columns, quantities):
            if (product, chunk) != current:
                current, reserved = (product, chunk), before
            passed = stock - reserved - quantity >= 0
            if passed:
                reserved += quantity
            after.append(reserved)
            results.append(S.PASS if passed else S.FAIL)
        yield pdf.drop(columns=["__chunk", "__before"]).assign(reserved_after=after, validation_result=results)


def reserve_stock(with_stock: DataFrame, order: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Run the reservation over orders that carry their stock level.

    The reservation is a greedy, order-dependent fold (a small order may pass
    after a large one fails), so each product is one sequence. Only levels and
    quantities, packed into a few bytes an order, go through it whole, to find
    what is reserved before each day. The orders themselves are then reserved day
    by day in parallel, so no task sorts all orders of a product. ``order`` is the
    processing order within a product, ``(ts, order_seq)`` by default; it begins
    with ``ts``. The frame needs ``product`` (never null), ``quantity`` and
    ``stock``; ``keep`` names the columns passed through (by default
    ``order_seq``, ``order_id``, ``ts``).
    """
    order = order or ["ts", "order_seq"]
    keep = keep or ["order_seq", "order_id", "ts"]
    cols = list(dict.fromkeys([*keep, "product", "quantity", "stock", *order]))
    narrow = with_stock.select(*cols)
    out_schema = T.StructType(
        narrow.schema.fields
        + [
            T.StructField("reserved_after", T.LongType()),
            T.StructField("validation_result", T.StringType()),
        ]
    )
    ship_code()
    # Orders that tie are told apart by what the fold sees of them, so both passes agree.
    within = ["product", "__chunk", *order, "stock", "quantity"]
    rows = narrow.withColumn("__chunk", time_bucket("ts", RESERVATION_CHUNK)).repartition("product", "__chunk")
    demand = rows.sortWithinPartitions(*within).mapInPandas(_demand, DEMAND)
    before = demand.repartition("product").sortWithinPartitions("product", "__chunk", "__part").mapInPandas(
        _reserved_before, RESERVED_BEFORE
    )
    # An outer join adds no filter to the rows, so both passes read the same shuffle.
    same = (F.col("product") == F.col("__product")) & (F.col("__chunk") == F.col("__day"))
    joined = rows.join(before, same, "left").drop("__product", "__day")
    return joined.sortWithinPartitions(*within).mapInPandas(_reserve, out_schema)


def inventory_check(orders: DataFrame, stock_log: DataFrame) -> DataFrame:
    """The reservation over every CREATED order with a stock level in force."""
    needed = orders.select("seq", "id", "state", "product", "quantity", "ts")
    with_stock = orders_with_stock(needed, stock_log).withColumnRenamed("seq", "order_seq").withColumnRenamed(
        "id", "order_id"
    )
    return reserve_stock(with_stock)


def inventory_verdicts(orders: DataFrame, stock_log: DataFrame) -> DataFrame:
    """One INVENTORY_CHECK verdict per CREATED order with a stock level in force."""
    return reservation_verdicts(inventory_check(orders, stock_log))


def reservation_verdicts(reservations: DataFrame) -> DataFrame:
    """The output of ``inventory_check`` as INVENTORY_CHECK verdicts."""
    return reservations.select(
        "order_seq",
        "order_id",
        "product",
        "stock",
        "reserved_after",
        F.lit(S.INVENTORY_CHECK).alias("check_type"),
        "validation_result",
        "ts",
    )


def reserved_stock(verdicts: DataFrame) -> DataFrame:
    """The reservation ledger: per product with a PASS, the units reserved.

    ``verdicts`` is the output of ``inventory_check`` or ``reserve_stock``.
    """
    passes = verdicts.where(F.col("validation_result") == S.PASS)
    return passes.groupBy("product").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("long")).alias("reserved"),
        F.count(F.lit(1)).alias("passes"),
        F.max("ts").alias("last_pass_ts"),
    )


def reserved_stock_history(verdicts: DataFrame) -> DataFrame:
    """The ledger after every PASS: product, order, quantity, level used, reserved total."""
    passes = verdicts.where(F.col("validation_result") == S.PASS)
    return passes.select(
        "product",
        "order_seq",
        "order_id",
        "ts",
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"),
        "stock",
        F.col("reserved_after").alias("reserved"),
    )


def raw_log_verdicts(
    orders: DataFrame,
    stock: DataFrame,
    gap: str = S.FRAUD_SESSION_GAP,
    limit: float = S.FRAUD_LIMIT,
) -> DataFrame:
    """The three checks over orders and stock decoded from the record log.

    Log order is ``(ts, partition, offset)`` in place of ``(ts, seq)``; exact
    duplicate records count once per copy. ``orders`` has ``order_id``.
    One row per verdict: partition, offset, order_id, check_type, validation_result.
    """
    order = ["ts", "partition", "offset"]
    out = ["partition", "offset", "order_id", "check_type", "validation_result"]
    live = created(orders)
    details = live.select(
        "partition", "offset", "order_id", F.lit(S.DETAILS_CHECK).alias("check_type"),
        details_result().alias("validation_result"),
    )
    sessions = assign_sessions(
        live.where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        "ts",
        order,
        gap,
        sums={"running_total": order_value()},
    )
    fraud = sessions.select(
        "partition", "offset", "order_id", F.lit(S.FRAUD_CHECK).alias("check_type"),
        fraud_result("running_total", limit).alias("validation_result"),
    )
    joined = asof_join(
        live,
        stock,
        key="product",
        change_cols=["partition", "offset", "stock", "deleted"],
        event_tie=["partition", "offset"],
        change_tie=["partition", "offset"],
    )
    with_stock = joined.where(
        F.col("__asof").isNotNull() & ~F.col("__asof.deleted") & F.col("__asof.stock").isNotNull()
    ).withColumn("stock", F.col("__asof.stock")).drop("__asof")
    inventory = reserve_stock(with_stock, order=order, keep=["partition", "offset", "order_id", "ts"]).select(
        "partition", "offset", "order_id", F.lit(S.INVENTORY_CHECK).alias("check_type"), "validation_result"
    )
    return details.select(*out).unionByName(fraud.select(*out)).unionByName(inventory.select(*out))
