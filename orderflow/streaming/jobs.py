"""Streaming forms of the order flow: from log streams to output streams.

Each builder takes streaming DataFrames of the typed logs (see
``sources.tables.stream_log``) and returns the streaming DataFrame a job writes
to its sink. Builders that order rows by event time need the job's folders
(``runner.JobDirs``) for the end-of-input marker.

The order checks, the quorum, failures and spending sessions are here for callers with a
streaming sink of their own; the jobs that write tables use ``streaming.rules``, which
handles large batches faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.columns import interval_micros, micros, order_value
from orderflow.operators.checks import created, details_verdicts, reserved_stock_history
from orderflow.session import ship_code
from orderflow.streaming import processors as P
from orderflow.streaming.runner import DEFAULT_ALLOWANCE, JobDirs, use_rocksdb, with_end_of_input


# What a decision repeats of its order; passed through the state as text.
ORDER_DETAILS = ("customer_id", "product", "quantity", "price")


def _stateful(spark: SparkSession) -> None:
    use_rocksdb(spark)
    ship_code()


def details_check(orders: DataFrame) -> DataFrame:
    """ORDER_DETAILS_CHECK verdicts; stateless, so each record is checked on arrival."""
    return details_verdicts(orders)


def fraud_check(
    spark: SparkSession,
    orders: DataFrame,
    dirs: JobDirs,
    gap: str = S.FRAUD_SESSION_GAP,
    limit: float = S.FRAUD_LIMIT,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """FRAUD_CHECK verdicts from per-customer session state, in event order."""
    _stateful(spark)
    rows = created(orders).where(F.col("customer_id").isNotNull()).select(
        P.in_buckets("customer_id"), "customer_id", "seq", "id", "ts", micros("ts").alias("ts_us"), order_value().alias("value")
    )
    marked = with_end_of_input(spark, [rows], dirs, allowance)
    out = marked.groupBy("bucket").transformWithStateInPandas(
        P.FraudSessions(interval_micros(gap), limit), P.FraudSessions.OUTPUT, "Append", "EventTime"
    )
    return out.select(
        "order_seq",
        "order_id",
        "customer_id",
        F.col("running_total").cast("double").alias("running_total"),
        "check_type",
        "validation_result",
        F.timestamp_micros("ts_us").alias("ts"),
    )


def _stock_side(stock: DataFrame) -> DataFrame:
    return stock.where(F.col("product").isNotNull()).select(
        "product",
        F.lit(0).alias("side"),
        "seq",
        F.lit(None).cast("string").alias("id"),
        "ts",
        micros("ts").alias("ts_us"),
        F.coalesce("stock", F.lit(0)).cast("long").alias("amount"),
        F.coalesce(~F.col("deleted") & F.col("stock").isNotNull(), F.lit(False)).alias("known"),
    )


def _order_side(orders: DataFrame) -> DataFrame:
    return created(orders).where(F.col("product").isNotNull()).select(
        "product",
        F.lit(1).alias("side"),
        "seq",
        "id",
        "ts",
        micros("ts").alias("ts_us"),
        F.coalesce("quantity", F.lit(0)).cast("long").alias("amount"),
        F.col("quantity").isNotNull().alias("known"),
    )


def inventory_check(
    spark: SparkSession,
    orders: DataFrame,
    stock: DataFrame,
    dirs: JobDirs,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """INVENTORY_CHECK verdicts: stock in force and reservations per product, in event order."""
    _stateful(spark)
    marked = with_end_of_input(spark, [_order_side(orders), _stock_side(stock)], dirs, allowance)
    out = marked.groupBy("product").transformWithStateInPandas(
        P.Reservation(), P.Reservation.OUTPUT, "Append", "EventTime"
    )
    return out.withColumn("ts", F.timestamp_micros("ts_us")).drop("ts_us")


def reservation_changes(
    spark: SparkSession,
    orders: DataFrame,
    stock: DataFrame,
    dirs: JobDirs,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """The ledger after each order that reserved stock, as the inventory check makes the reservation."""
    return reserved_stock_history(inventory_check(spark, orders, stock, dirs, allowance))


def availability(
    spark: SparkSession,
    orders: DataFrame,
    stock: DataFrame,
    dirs: JobDirs,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """Availability rows per product (stock, reserved, present, version) as they change."""
    _stateful(spark)
    marked = with_end_of_input(spark, [_order_side(orders), _stock_side(stock)], dirs, allowance)
    return marked.groupBy("product").transformWithStateInPandas(
        P.Availability(), P.Availability.OUTPUT, "Append", "EventTime"
    )


def validation_aggregator(
    spark: SparkSession,
    validations: list[DataFrame],
    orders: DataFrame,
    dirs: JobDirs,
    gap: str = S.VALIDATION_SESSION_GAP,
    within: str = S.DECISION_WINDOW,
    required: int = S.REQUIRED_PASSES,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """VALIDATED orders from the PASS quorum over the verdict streams, each of which may lag behind the others."""
    _stateful(spark)
    verdicts = [
        log.where(F.col("order_id").isNotNull()).select(
            P.in_buckets("order_id"),
            "order_id",
            F.lit(0).alias("side"),
            "seq",
            "ts",
            micros("ts").alias("ts_us"),
            F.coalesce(F.col("validation_result") == F.lit(S.PASS), F.lit(False)).alias("passed"),
            *[F.lit(None).cast("string").alias(c) for c in ORDER_DETAILS],
        )
        for log in validations
    ]
    order_rows = created(orders).where(F.col("id").isNotNull()).select(
        P.in_buckets("id"),
        F.col("id").alias("order_id"),
        F.lit(1).alias("side"),
        "seq",
        "ts",
        micros("ts").alias("ts_us"),
        F.lit(False).alias("passed"),
        *[F.col(c).cast("string").alias(c) for c in ORDER_DETAILS],
    )
    marked = with_end_of_input(spark, [*verdicts, order_rows], dirs, allowance)
    out = marked.groupBy("bucket").transformWithStateInPandas(
        P.QuorumJoin(interval_micros(gap), interval_micros(within), required),
        P.QuorumJoin.OUTPUT,
        "Append",
        "EventTime",
    )
    return out.select(
        "validation_seq",
        "order_seq",
        "id",
        F.col("customer_id").cast("long").alias("customer_id"),
        F.lit(S.VALIDATED).alias("state"),
        "product",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("price").cast("double").alias("price"),
        F.timestamp_micros("ts_us").alias("ts"),
        "passes",
    )


def order_failures(
    spark: SparkSession,
    validations: DataFrame,
    orders: DataFrame,
    dirs: JobDirs,
    within: str = S.DECISION_WINDOW,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """One FAILED record per order id: the first FAIL verdict and order record pair."""
    _stateful(spark)
    fails = validations.where(
        (F.col("validation_result") == F.lit(S.FAIL)) & F.col("order_id").isNotNull()
    ).select(
        P.in_buckets("order_id"),
        F.col("order_id").alias("id"),
        F.lit(0).alias("side"),
        "seq",
        "ts",
        micros("ts").alias("ts_us"),
        *[F.lit(None).cast("string").alias(c) for c in ORDER_DETAILS],
    )
    order_rows = orders.where(F.col("id").isNotNull()).select(
        P.in_buckets("id"),
        "id",
        F.lit(1).alias("side"),
        "seq",
        "ts",
        micros("ts").alias("ts_us"),
        *[F.col(c).cast("string").alias(c) for c in ORDER_DETAILS],
    )
    marked = with_end_of_input(spark, [fails, order_rows], dirs, allowance)
    out = marked.groupBy("bucket").transformWithStateInPandas(
        P.FirstFailure(interval_micros(within)), P.FirstFailure.OUTPUT, "Append", "EventTime"
    )
    return out.select(
        "id",
        F.col("customer_id").cast("long").alias("customer_id"),
        "product",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("price").cast("double").alias("price"),
        F.lit(S.FAILED).alias("state"),
        F.timestamp_micros("ts_us").alias("ts"),
        "validation_seq",
        "order_seq",
    )


def late_records(spark: SparkSession, log: DataFrame, window: str, grace: str = "0 seconds") -> DataFrame:
    """Late flags per record, with the running maximum per log partition kept across batches."""
    _stateful(spark)
    rows = log.select("partition", "seq", micros("ts").alias("ts_us"))
    out = rows.groupBy("partition").transformWithStateInPandas(
        P.RunningMax(interval_micros(window) + interval_micros(grace)), P.RunningMax.OUTPUT, "Append", "None"
    )
    return out.select(
        "seq",
        "partition",
        F.timestamp_micros("ts_us").alias("ts"),
        F.timestamp_micros("prior_max_us").alias("prior_max_ts"),
        "is_late",
    )


def _closed_sessions(spark, rows: DataFrame, dirs: JobDirs, gap: str, allowance: str) -> DataFrame:
    _stateful(spark)
    marked = with_end_of_input(spark, [rows], dirs, allowance)
    out = marked.groupBy("bucket").transformWithStateInPandas(
        P.ClosedSessions(interval_micros(gap)), P.ClosedSessions.OUTPUT, "Append", "EventTime"
    )
    return out.withColumn("session_start", F.timestamp_micros("start_us")).withColumn(
        "session_end", F.timestamp_micros("end_us")
    )


def customer_sessions(
    spark: SparkSession,
    orders: DataFrame,
    dirs: JobDirs,
    gap: str = S.FRAUD_SESSION_GAP,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """Final spending sessions, each emitted once when it closes, in event order."""
    rows = created(orders).where(F.col("customer_id").isNotNull()).select(
        P.in_buckets("customer_id"),
        F.col("customer_id").cast("string").alias("key"),
        "seq",
        "ts",
        micros("ts").alias("ts_us"),
        F.col("id").alias("label"),
        order_value().alias("value"),
        F.lit(0).cast("long").alias("hit"),
    )
    out = _closed_sessions(spark, rows, dirs, gap, allowance)
    return out.select(
        F.col("key").cast("long").alias("customer_id"),
        "session_start",
        "session_end",
        F.col("rows").alias("orders"),
        F.col("total").cast("double").alias("total"),
        F.col("last_label").alias("last_order_id"),
    )


def pass_count_sessions(
    spark: SparkSession,
    validations: DataFrame,
    dirs: JobDirs,
    gap: str = S.VALIDATION_SESSION_GAP,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """Final PASS-count sessions per order id, each emitted once when it closes."""
    is_pass = F.when(F.col("validation_result") == F.lit(S.PASS), 1).otherwise(0).cast("long")
    rows = validations.where(F.col("order_id").isNotNull()).select(
        P.in_buckets("order_id"),
        F.col("order_id").alias("key"),
        "seq",
        "ts",
        micros("ts").alias("ts_us"),
        F.lit(None).cast("string").alias("label"),
        F.lit(0.0).alias("value"),
        is_pass.alias("hit"),
    )
    out = _closed_sessions(spark, rows, dirs, gap, allowance)
    return out.select(
        F.col("key").alias("order_id"),
        "session_start",
        "session_end",
        F.col("rows").alias("records"),
        F.col("hits").alias("passes"),
    )


def payment_pairs(
    orders: DataFrame,
    payments: DataFrame,
    within: str = S.PAYMENT_WINDOW,
    allowance: str = DEFAULT_ALLOWANCE,
) -> DataFrame:
    """Stream-stream interval join of order and payment records (each pair once)."""
    o = orders.where(F.col("id").isNotNull()).select(
        F.col("seq").alias("order_seq"),
        F.col("id").alias("order_id"),
        "customer_id",
        "state",
        "quantity",
        "price",
        F.col("ts").alias("order_ts"),
    ).withWatermark("order_ts", allowance)
    p = payments.where(F.col("order_id").isNotNull()).select(
        F.col("seq").alias("payment_seq"),
        F.col("id").alias("payment_id"),
        F.col("order_id").alias("paid_order_id"),
        "amount",
        "ccy",
        F.col("ts").alias("payment_ts"),
    ).withWatermark("payment_ts", allowance)
    cond = (
        (o["order_id"] == p["paid_order_id"])
        & (p["payment_ts"] >= o["order_ts"] - F.expr(f"INTERVAL {within}"))
        & (p["payment_ts"] <= o["order_ts"] + F.expr(f"INTERVAL {within}"))
    )
    pairs = o.join(p, cond, "inner")
    return pairs.withColumn("ts", F.greatest("order_ts", "payment_ts")).drop("paid_order_id")
