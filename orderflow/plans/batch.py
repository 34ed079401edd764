"""Batch jobs over a folder of the shop's tables.

Each job takes a session and the folder holding the Parquet tables
(``order_log``, ``payment_log``, ``customer_log``, ``stock_log``,
``validation_log``, ``record_log``) and returns the result as a DataFrame; the
callers decide whether to show, write or stream it. All of them read whole
tables and let Catalyst push filters and projections into the scans.

Jobs that take a ``log_dir`` append what they publish to logs below it and return the
rows as written; without it they use a new folder below the session's working folder.
All logs of a run are committed together (``sources.publish``), and a run that is given a
name (``run``) is published once, however often it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.columns import check_rank, micros
from orderflow.operators import checks, decisions, enrich
from orderflow.operators.lateness import drop_late, late_records
from orderflow.operators.latest import customers_latest as _customers_latest
from orderflow.operators.latest import latest_live, latest_rows
from orderflow.operators.latest import stock_latest as _stock_latest
from orderflow.session import fresh_dir
from orderflow.sources import encode, records
from orderflow.sources.publish import Publication, publish, published
from orderflow.sources.tables import read_log


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, "order_log")


def _stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, "stock_log")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers_latest(read_log(spark, tables_dir, "customer_log"))


def _logs(spark: SparkSession, log_dir: str | None) -> str:
    return log_dir or fresh_dir(spark, "logs")


def _publish(
    spark: SparkSession, log_dir: str | None, run: str | None, log: str, rows: Callable[[Publication], DataFrame]
) -> DataFrame:
    """The rows that ``rows`` gives, appended to ``log`` and committed with all that it has appended elsewhere."""
    return publish(spark, _logs(spark, log_dir), run, lambda out: out.append(rows(out), log), log)


# -- current tables ---------------------------------------------------------


def stock_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock level per product."""
    return _stock_latest(_stock(spark, tables_dir))


def customers_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record per customer."""
    return _customers(spark, tables_dir)


# -- the three checks ---------------------------------------------------------


def details_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ORDER_DETAILS_CHECK verdicts of all CREATED order records."""
    return checks.details_verdicts(_orders(spark, tables_dir))


def fraud_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FRAUD_CHECK verdicts from each order's session total so far."""
    return checks.fraud_verdicts(_orders(spark, tables_dir))


def inventory_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INVENTORY_CHECK verdicts with the level used and the reservation after each."""
    return checks.inventory_verdicts(_orders(spark, tables_dir), _stock(spark, tables_dir))


def customer_session_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.customer_session_spend(_orders(spark, tables_dir))


def running_session_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.running_session_report(_orders(spark, tables_dir))


def orders_with_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orders_with_stock_report(_orders(spark, tables_dir), _stock(spark, tables_dir))


def reserved_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.reserved_stock(checks.inventory_check(_orders(spark, tables_dir), _stock(spark, tables_dir)))


def reserved_stock_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.reserved_stock_history(
        checks.inventory_check(_orders(spark, tables_dir), _stock(spark, tables_dir))
    )


def available_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product with a current level: stock, reserved, and what is left."""
    orders, stock = _orders(spark, tables_dir), _stock(spark, tables_dir)
    reserved = checks.reserved_stock(checks.inventory_check(orders, stock)).select("product", "reserved")
    current = _stock_latest(stock).select("product", "stock")
    joined = current.join(reserved, "product", "left")
    reserved_col = F.coalesce(F.col("reserved"), F.lit(0)).cast("long")
    return joined.select(
        "product", "stock", reserved_col.alias("reserved"), (F.col("stock") - reserved_col).alias("available")
    )


# -- verdicts and decisions -------------------------------------------------


def _verdicts(orders: DataFrame, stock: DataFrame) -> DataFrame:
    return decisions.order_validations(
        checks.details_verdicts(orders),
        checks.fraud_verdicts(orders),
        checks.inventory_verdicts(orders, stock),
    )


def order_validations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validations log: details, fraud and inventory verdicts together."""
    return _verdicts(_orders(spark, tables_dir), _stock(spark, tables_dir))


def logged_verdicts(spark: SparkSession, tables_dir: str, out: Publication) -> DataFrame:
    """The verdicts of the three checks, read back from the ``validation_log`` they were appended to.

    The reservation runs once: it is written to ``reservation_log``, and the verdicts and
    the ledger of reserved units (``reserved_stock``) both come from there.
    """
    orders = _orders(spark, tables_dir)
    reservations = out.append(checks.inventory_check(orders, _stock(spark, tables_dir)), "reservation_log")
    out.append(checks.reserved_stock(reservations), "reserved_stock")
    verdicts = decisions.order_validations(
        checks.details_verdicts(orders), checks.fraud_verdicts(orders), checks.reservation_verdicts(reservations)
    )
    return out.append(verdicts, "validation_log")


def logged_decisions(spark: SparkSession, tables_dir: str, out: Publication) -> DataFrame:
    """The VALIDATED orders, read back from the ``order_log`` they were appended to."""
    verdicts = logged_verdicts(spark, tables_dir, out)
    return out.append(decisions.decisions(verdicts, _orders(spark, tables_dir)), "order_log")


def order_decision(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """The whole validation flow: checks, their union, the PASS quorum, VALIDATED orders.

    Appends to ``validation_log``, ``reservation_log``, ``reserved_stock`` and, with the
    VALIDATED orders, ``order_log``.
    """
    return publish(spark, _logs(spark, log_dir), run, lambda out: logged_decisions(spark, tables_dir, out), "order_log")


def order_decisions_with_failures(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """The flow with the failure branch: VALIDATED orders plus one FAILED record per failing id."""

    def decided(out: Publication) -> DataFrame:
        orders = _orders(spark, tables_dir)
        verdicts = logged_verdicts(spark, tables_dir, out)
        return decisions.decisions(verdicts, orders).unionByName(decisions.decision_failures(verdicts, orders))

    return _publish(spark, log_dir, run, "order_log", decided)


def validation_pass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.validation_pass_counts(read_log(spark, tables_dir, "validation_log"))


def validation_quorum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.validation_quorum(read_log(spark, tables_dir, "validation_log"))


def validation_aggregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VALIDATED orders from the PASS quorum over the recorded validations log."""
    return decisions.quorum_validated_orders(read_log(spark, tables_dir, "validation_log"), _orders(spark, tables_dir))


def _logged_verdicts_so_far(spark: SparkSession, root: str) -> DataFrame:
    """The verdicts in the validations log below ``root``, in the columns of ``validation_log``."""
    rows = published(spark, root, S.TOPIC_VALIDATIONS, "order_seq long, value binary, timestamp timestamp")
    verdict = F.from_json(F.col("value").cast("string"), records.VALIDATION_JSON)
    return rows.select("order_seq", F.col("timestamp").alias("ts"), verdict.alias("v")).select(
        "order_seq", "ts", F.col("v.orderId").alias("order_id"), F.col("v.checkType").alias("check_type"),
        F.col("v.validationResult").alias("validation_result"),
    )


def verdict_recovery(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """After an outage: the verdicts missing from the validations log, and the orders they make VALIDATED.

    Both are appended to the log of their topic as keyed JSON. What that log already holds
    counts as recorded, so running it again with the same ``log_dir`` publishes nothing more.
    """
    root = _logs(spark, log_dir)
    columns = ["order_id", "check_type", "validation_result", "ts", "seq"]

    def numbered(verdicts: DataFrame) -> DataFrame:
        # Verdicts that never had a place in the recorded log get places below all of it.
        return verdicts.withColumn("seq", -1 - (F.col("order_seq") * 3 + check_rank("check_type"))).select(*columns)

    def recovered(out: Publication) -> DataFrame:
        orders = _orders(spark, tables_dir)
        recorded = read_log(spark, tables_dir, "validation_log").select(*columns).unionByName(
            numbered(_logged_verdicts_so_far(spark, root))
        )
        missing = order_validations(spark, tables_dir).join(recorded, ["order_id", "check_type"], "left_anti")
        verdicts = out.append(encode.encode_validations(missing, keep=["ts", "order_id", "validation_result"]), S.TOPIC_VALIDATIONS)

        before = decisions.quorum_validated_orders(recorded, orders).select("order_seq")
        after = decisions.quorum_validated_orders(recorded.unionByName(numbered(verdicts)), orders)
        validated = latest_rows(
            after.join(before, "order_seq", "left_anti").withColumn("_earliest", -micros("ts")), "order_seq", "_earliest"
        ).withColumnRenamed("order_seq", "seq")
        validated = out.append(encode.encode_orders(validated, keep=["ts", "id", "state"]), S.TOPIC_ORDERS)
        return verdicts.select("topic", "order_seq", "order_id", "check_type", "validation_result", "ts").unionByName(
            validated.select("topic", F.col("source_seq").alias("order_seq"), F.col("id").alias("order_id"), "state", "ts"),
            allowMissingColumns=True,
        ).select("topic", "order_seq", "order_id", "check_type", "validation_result", "state", "ts")

    return _publish(spark, root, run, "recovered", recovered)


def order_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.order_failures(read_log(spark, tables_dir, "validation_log"), _orders(spark, tables_dir))


def orders_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.orders_failed(read_log(spark, tables_dir, "validation_log"), _orders(spark, tables_dir))


# -- payments, customers, notifications --------------------------------------


def orders_with_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.orders_with_payments(_orders(spark, tables_dir), read_log(spark, tables_dir, "payment_log"))


def enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record with its customer's current level."""
    return enrich.enrich_orders(_orders(spark, tables_dir), _customers(spark, tables_dir))


def notification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows: orders paired with payments within a minute, plus the current customer."""
    pairs = enrich.payment_pairs(_orders(spark, tables_dir), read_log(spark, tables_dir, "payment_log"))
    return enrich.notifications(pairs, _customers(spark, tables_dir))


def _order_stream_with_decisions(orders: DataFrame, validated: DataFrame) -> DataFrame:
    """The order log as downstream readers see it: submitted records plus fed-back VALIDATED copies."""
    submitted = orders.select(
        F.lit("submitted").alias("origin"),
        "seq",
        F.lit(None).cast("long").alias("fired_by_seq"),
        F.lit(None).cast("string").alias("fired_by_check"),
        "id",
        "customer_id",
        "state",
        "quantity",
        "price",
        "ts",
    )
    fed_back = validated.select(
        F.lit("validated").alias("origin"),
        F.col("order_seq").alias("seq"),
        "fired_by_seq",
        "fired_by_check",
        "id",
        "customer_id",
        "state",
        "quantity",
        "price",
        "ts",
    )
    return submitted.unionByName(fed_back)


def enrichment_after_decisions(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """Enrichment over the order log including the fed-back VALIDATED copies, appended to ``enriched_order_log``."""

    def enriched(out: Publication) -> DataFrame:
        stream = _order_stream_with_decisions(_orders(spark, tables_dir), logged_decisions(spark, tables_dir, out))
        rows = enrich.enrich_orders(stream, _customers(spark, tables_dir), extra=["origin", "fired_by_seq", "fired_by_check"])
        return rows.select("origin", "order_seq", "fired_by_seq", "fired_by_check", "id", "customer_id", "customer_level")

    return _publish(spark, log_dir, run, "enriched_order_log", enriched)


def notification_after_decisions(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """Notifications over the order log including the fed-back VALIDATED copies, written to ``outbox``.

    Give the run a name, so that nobody is notified twice when it is repeated.
    """

    def notes(out: Publication) -> DataFrame:
        stream = _order_stream_with_decisions(_orders(spark, tables_dir), logged_decisions(spark, tables_dir, out))
        pairs = enrich.payment_pairs(
            stream, read_log(spark, tables_dir, "payment_log"), extra=["origin", "fired_by_seq", "fired_by_check"]
        )
        rows = enrich.with_customer(pairs.where(F.col("customer_id").isNotNull()), _customers(spark, tables_dir), ["email"])
        return rows.select(
            "origin",
            "order_seq",
            "fired_by_seq",
            "fired_by_check",
            "payment_seq",
            "order_id",
            "customer_id",
            "email",
            "amount",
            "ts",
        )

    return _publish(spark, log_dir, run, "outbox", notes)


# -- late records -----------------------------------------------------------


def late_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(_orders(spark, tables_dir), S.FRAUD_SESSION_GAP)


def late_payment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(read_log(spark, tables_dir, "payment_log"), S.PAYMENT_WINDOW)


def late_validation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(read_log(spark, tables_dir, "validation_log"), S.VALIDATION_SESSION_GAP)


def session_spend_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending sessions after dropping order records a grace-less hour window loses."""
    return checks.customer_session_spend(drop_late(_orders(spark, tables_dir), S.FRAUD_SESSION_GAP))


def fraud_check_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    on_time = drop_late(_orders(spark, tables_dir), S.FRAUD_SESSION_GAP)
    return checks.fraud_verdicts(on_time).select(
        "order_seq", "order_id", "customer_id", "running_total", "validation_result"
    )


def validation_quorum_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    on_time = drop_late(read_log(spark, tables_dir, "validation_log"), S.VALIDATION_SESSION_GAP)
    return decisions.validation_quorum(on_time)


def orders_with_payments_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = drop_late(_orders(spark, tables_dir), S.PAYMENT_WINDOW)
    payments = drop_late(read_log(spark, tables_dir, "payment_log"), S.PAYMENT_WINDOW)
    return enrich.payment_pairs(orders, payments).select(
        "order_seq", "payment_seq", "order_id", "payment_id", "amount", "ts"
    )


# -- the record log ---------------------------------------------------------


def submit_orders(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """Order rows encoded as keyed records of the orders topic."""
    return _publish(spark, log_dir, run, S.TOPIC_ORDERS, lambda out: encode.encode_orders(_orders(spark, tables_dir)))


def submit_payments(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _publish(spark, log_dir, run, S.TOPIC_PAYMENTS, lambda out: encode.encode_payments(read_log(spark, tables_dir, "payment_log")))


def submit_customers(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _publish(spark, log_dir, run, S.TOPIC_CUSTOMERS, lambda out: encode.encode_customers(read_log(spark, tables_dir, "customer_log")))


def submit_stock(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _publish(spark, log_dir, run, S.TOPIC_INVENTORY, lambda out: encode.encode_stock(_stock(spark, tables_dir)))


def encode_validation_records(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _publish(spark, log_dir, run, S.TOPIC_VALIDATIONS, lambda out: encode.encode_validations(order_validations(spark, tables_dir)))


def encode_enriched_records(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _publish(spark, log_dir, run, S.TOPIC_ORDERS_ENRICHED, lambda out: encode.encode_enriched(enrichment(spark, tables_dir)))


def _record_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, "record_log")


def _decoded(
    spark: SparkSession, tables_dir: str, topics: list[str], log_dir: str | None, run: str | None
) -> list[DataFrame]:
    """The good records of each topic; the others are appended to ``quarantine`` with their place and fault."""
    log = _record_log(spark, tables_dir)
    rejected = reduce(DataFrame.unionByName, [records.quarantine(log, topic) for topic in topics])
    _publish(spark, log_dir, run, "quarantine", lambda out: rejected)
    return [records.decode(log, topic) for topic in topics]


def decode_orders(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _decoded(spark, tables_dir, [S.TOPIC_ORDERS], log_dir, run)[0]


def decode_payments(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _decoded(spark, tables_dir, [S.TOPIC_PAYMENTS], log_dir, run)[0]


def decode_customers(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _decoded(spark, tables_dir, [S.TOPIC_CUSTOMERS], log_dir, run)[0]


def decode_validations(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _decoded(spark, tables_dir, [S.TOPIC_VALIDATIONS], log_dir, run)[0]


def decode_stock(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    return _decoded(spark, tables_dir, [S.TOPIC_INVENTORY], log_dir, run)[0]


def record_log_rejects(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """Every record that no decoder accepts, appended to ``quarantine``."""
    return _publish(spark, log_dir, run, "quarantine", lambda out: records.rejects(_record_log(spark, tables_dir)))


def record_log_checks(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """The three checks straight on the raw record log, in (ts, partition, offset) order."""
    orders, stock = _decoded(spark, tables_dir, [S.TOPIC_ORDERS, S.TOPIC_INVENTORY], log_dir, run)
    return checks.raw_log_verdicts(orders.withColumnRenamed("id", "order_id"), stock)


# One number for a record's place in its topic, which sorts by partition and then by offset.
OFFSET_BITS = 40


def _replayed(log: DataFrame, topic: str) -> DataFrame:
    """The good records of ``topic`` with their place as ``seq``."""
    place = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    return records.decode(log, topic).withColumn("seq", place)


def record_log_replay(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """The raw topics through the whole service: each verdict, VALIDATED order and enriched order it publishes.

    Redelivered records (same topic, partition and offset) count once. What is published is
    appended to a log for each topic as keyed JSON; refused records go to ``quarantine``.
    """

    def replay(out: Publication) -> DataFrame:
        log = out.append(_record_log(spark, tables_dir).dropDuplicates(["topic", "partition", "offset"]), "replayed_record_log")
        out.append(records.rejects(log), "quarantine")
        orders, stock = _replayed(log, S.TOPIC_ORDERS), _replayed(log, S.TOPIC_INVENTORY)
        changes = _replayed(log, S.TOPIC_CUSTOMERS).select(
            F.col("customer_id").alias("id"), "level", "deleted", F.struct("ts", "seq").alias("place")
        )
        customers = latest_live(changes, "id", F.col("deleted"), "place")

        verdicts = out.append(encode.encode_validations(_verdicts(orders, stock), keep=["ts", "order_id", "validation_result"]), S.TOPIC_VALIDATIONS)
        validated = decisions.decisions(verdicts, orders).withColumn("seq", F.col("order_seq"))
        validated = out.append(encode.encode_orders(validated, keep=["seq", "ts", "id", "customer_id"]), S.TOPIC_ORDERS)
        stream = orders.select("seq", "ts", "id", "customer_id").unionByName(validated.select("seq", "ts", "id", "customer_id"))
        enriched = enrich.enrich_orders(stream, customers, extra=["ts"])
        enriched = out.append(encode.encode_enriched(enriched, keep=["ts", "id", "customer_id", "customer_level"]), S.TOPIC_ORDERS_ENRICHED)

        published = verdicts.unionByName(
            validated.select("topic", "ts", F.col("seq").alias("order_seq"), F.col("id").alias("order_id")), allowMissingColumns=True
        ).unionByName(enriched.withColumnRenamed("id", "order_id"), allowMissingColumns=True)
        return published.select(
            "topic",
            F.shiftright("order_seq", OFFSET_BITS).cast("int").alias("partition"),
            F.col("order_seq").bitwiseAND((1 << OFFSET_BITS) - 1).alias("offset"),
            "order_id",
            "check_type",
            "validation_result",
            "customer_id",
            "customer_level",
            "ts",
        )

    return _publish(spark, log_dir, run, "published", replay)
