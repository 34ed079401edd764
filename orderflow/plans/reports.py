"""Reports for those who run the shop's order flow.

They tell what became of orders and payments, how recorded verdicts compare with
the checks, how late records arrive and where stock ran short. Like the batch
jobs, each takes a session and a folder of tables and reads the tables whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.columns import interval_micros, micros, time_bucket
from orderflow.operators import checks, decisions
from orderflow.operators.asof import asof_join
from orderflow.operators.lateness import flag_late
from orderflow.operators.latest import latest_rows
from orderflow.operators.scan import Running, running
from orderflow.plans import batch
from orderflow.session import fresh_dir
from orderflow.sources.publish import publish
from orderflow.sources.tables import read_log

TIMED_LOGS = ("order_log", "payment_log", "validation_log", "stock_log")


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records arrive in each log: the lateness allowance that a streaming job needs.

    A record's delay is how far it is behind the greatest time that arrived before it in
    its log partition. The percentiles are exact: delays that occur, not estimates.
    """
    delays = [
        flag_late(read_log(spark, tables_dir, name).select("seq", "partition", "ts"), "0 seconds").select(
            F.lit(name).alias("log"),
            F.greatest(F.coalesce(micros("prior_max_ts") - micros("ts"), F.lit(0)), F.lit(0)).alias("delay"),
        )
        for name in TIMED_LOGS
    ]
    counts = reduce(DataFrame.unionByName, delays).groupBy("log", "delay").agg(F.count("*").alias("n"))
    minute = F.floor(F.col("delay") / interval_micros("1 minute"))
    reached = running(counts, ["log"], minute, ["delay"], [Running("reached", "sum", F.col("n"))])
    totals = counts.groupBy("log").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("delay") > 0, F.col("n")).otherwise(0)).alias("delayed"),
        F.max("delay").alias("max_us"),
    )
    least = lambda parts: F.min(F.when(F.col("reached") * parts >= F.col("records") * (parts - 1), F.col("delay")))
    return (
        reached.join(totals, "log")
        .groupBy("log", "records", "delayed", "max_us")
        .agg(least(100).alias("p99_us"), least(1000).alias("p999_us"))
        .select("log", "records", "delayed", "p99_us", "p999_us", "max_us")
    )


def catalog_shortage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product of the wide catalogue: orders passed and refused, the first shortage, and the level that had sufficed."""
    orders = read_log(spark, tables_dir, "catalog_order_log")
    reservations = checks.inventory_check(orders, read_log(spark, tables_dir, "catalog_stock_log"))
    quantity = F.coalesce("quantity", F.lit(0)).cast("long")
    ordered = running(
        checks.created(orders).where("product is not null").select("product", "ts", "seq", quantity.alias("quantity")),
        ["product"], time_bucket("ts", "1 day"), ["ts", "seq"], [Running("level", "sum", F.col("quantity"))],
    )
    demand = ordered.groupBy("product").agg(F.count("*").alias("orders"), F.max("level").alias("level_needed"))
    passed, failed = (F.col("validation_result") == r for r in (S.PASS, S.FAIL))
    outcome = reservations.groupBy("product").agg(
        F.count_if(passed).alias("passes"),
        F.count_if(failed).alias("fails"),
        F.sum(F.when(passed, quantity)).alias("reserved"),
        F.sum(F.when(failed, quantity)).alias("refused_units"),
        F.min(F.when(failed, F.col("ts"))).alias("first_fail_ts"),
    )
    numbers = ["passes", "fails", "reserved", "refused_units"]
    return demand.join(outcome, "product", "left").fillna(0, numbers).select(
        "product", "orders", (F.col("orders") - F.col("passes") - F.col("fails")).alias("unstocked"),
        *numbers, "first_fail_ts", "level_needed",
    )


def order_outcomes(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """Each submitted order id with the result of every check and whether it was validated, failed or is stuck.

    The verdicts are appended to logs below ``log_dir``, as in ``batch.order_decision``.
    """
    orders = read_log(spark, tables_dir, "order_log")
    verdicts = publish(
        spark, log_dir or fresh_dir(spark, "logs"), run, lambda out: batch.logged_verdicts(spark, tables_dir, out), "validation_log"
    )
    submitted = checks.created(orders).groupBy(F.col("id").alias("order_id")).agg(
        F.count("*").alias("created_records"), F.min("ts").alias("first_ts")
    )
    names = {S.DETAILS_CHECK: "details_result", S.FRAUD_CHECK: "fraud_result", S.INVENTORY_CHECK: "inventory_result"}
    # FAIL sorts before PASS, so the least result is FAIL if there is one.
    results = verdicts.groupBy("order_id").agg(
        *[F.min(F.when(F.col("check_type") == check, F.col("validation_result"))).alias(name) for check, name in names.items()]
    )
    validated = decisions.decisions(verdicts, orders).groupBy(F.col("id").alias("order_id")).agg(F.min("ts").alias("validated_ts"))
    outcome = (
        F.when(F.col("validated_ts").isNotNull(), S.VALIDATED)
        .when(F.least(*names.values()) == S.FAIL, S.FAILED)
        .otherwise(S.CREATED)
    )
    return submitted.join(results, "order_id", "left").join(validated, "order_id", "left").select(
        "order_id", "created_records", "first_ts", *names.values(), "validated_ts", outcome.alias("outcome")
    )


def unnotified_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that led to no notification, the distance to the nearest record of their order, and the reason.

    The nearest record is found by running over each order's records and payments
    once forwards and once backwards, so many copies of an order make no pairs.
    Payments without an order id can have no notification, so they are not looked up.
    """
    payments = read_log(spark, tables_dir, "payment_log").select(
        F.col("seq").alias("payment_seq"), F.col("id").alias("payment_id"), "order_id", "amount", "ccy", "ts"
    )
    told = batch.notification(spark, tables_dir).select("payment_seq")
    untold = payments.where("order_id is not null").join(told, "payment_seq", "left_anti").withColumn("at", micros("ts"))
    orders = read_log(spark, tables_dir, "order_log").select(F.col("id").alias("order_id"), micros("ts").alias("at"))
    events = untold.withColumn("order_at", F.lit(None).cast("long")).unionByName(
        orders.withColumn("order_at", F.col("at")), allowMissingColumns=True
    ).where("order_id is not null").withColumn("is_payment", F.col("order_at").isNull())
    day = interval_micros("1 day")
    before = running(
        events, ["order_id"], F.floor(F.col("at") / day), ["at", "is_payment"], [Running("before", "max", F.col("order_at"))]
    )
    both = running(
        before, ["order_id"], F.floor(-F.col("at") / day), [-F.col("at"), "is_payment"], [Running("after", "max", -F.col("order_at"))]
    )
    nearest = F.least(F.col("at") - F.col("before"), -F.col("after") - F.col("at"))
    found = both.where("is_payment").withColumn("nearest_us", nearest)
    rows = found.select(*payments.columns, "nearest_us").unionByName(
        payments.where("order_id is null").select("*", F.lit(None).cast("long").alias("nearest_us"))
    )
    reason = (
        F.when(F.col("nearest_us").isNull(), "no order")
        .when(F.col("nearest_us") > interval_micros(S.PAYMENT_WINDOW), "outside window")
        .otherwise("no customer")
    )
    return rows.withColumn("reason", reason)


def _number(name: str) -> Column:
    """A numeric column as a double, null and NaN being 0."""
    value = F.col(name).cast("double")
    return F.when(value.isNull() | F.isnan(value), 0.0).otherwise(value)


def _label(name: str) -> Column:
    """A code in upper case without outer spaces; null if nothing is left."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def payment_reconciliation(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """What each order owes once it is validated, what was paid for it, and whether the two agree.

    Payments without an order id share one row. The verdicts are appended to logs below
    ``log_dir``, as in ``order_outcomes``.
    """
    outcomes = order_outcomes(spark, tables_dir, log_dir, run).select("order_id", "outcome")
    orders = checks.created(read_log(spark, tables_dir, "order_log")).select(
        F.col("id").alias("order_id"), "seq", (_number("quantity") * _number("price")).alias("value")
    )
    paid = latest_rows(read_log(spark, tables_dir, "payment_log").select("id", "order_id", "ccy", "amount", "seq"), "id")
    payments = paid.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.sum(_number("amount")).alias("paid"),
        F.min(_label("ccy")).alias("ccy"),
        F.max(_label("ccy")).alias("last_ccy"),
    )
    due = F.when(F.col("outcome") == S.VALIDATED, F.col("value")).otherwise(0.0)
    several = F.coalesce(F.col("ccy") != F.col("last_ccy"), F.lit(False))
    finding = (
        F.when(several, "mixed currencies")
        .when(F.abs(F.col("due") - F.col("paid")) < 0.005, "settled")
        .when(F.col("due") > F.col("paid"), "underpaid")
        .otherwise("overpaid")
    )
    owed = outcomes.join(latest_rows(orders, "order_id"), "order_id").withColumn("due", due)
    return owed.join(payments, "order_id", "full_outer").fillna(0, ["payments", "paid", "due"]).select(
        "order_id", "outcome", "payments", F.when(~several, F.col("ccy")).alias("ccy"), "paid", "due", finding.alias("finding")
    )


def sales_by_customer_level(
    spark: SparkSession, tables_dir: str, log_dir: str | None = None, run: str | None = None
) -> DataFrame:
    """Validated orders, buyers, units and revenue per day, product and the customer's level when ordering.

    Later changes of a level don't alter past sales. What the decisions append to logs below
    ``log_dir`` is told at ``batch.order_decision``.
    """
    validated = batch.order_decision(spark, tables_dir, log_dir, run).select("id").distinct()
    orders = checks.created(read_log(spark, tables_dir, "order_log")).select("id", "seq", "ts", "customer_id", "product", "quantity", "price")
    sold = latest_rows(orders, "id").join(validated, "id", "left_semi")
    levels = read_log(spark, tables_dir, "customer_log").select(
        F.col("id").alias("customer_id"), "ts", "seq", F.when(~F.col("deleted"), _label("level")).alias("level")
    )
    known = asof_join(sold, levels, "customer_id", ["level", "seq"], event_tie=["seq"], change_tie=["seq"])
    rows = known.withColumn("level", F.col("__asof.level")).drop("__asof").unionByName(
        sold.where("customer_id is null"), allowMissingColumns=True
    )
    return rows.groupBy(F.to_date("ts").alias("day"), "level", "product").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.coalesce("quantity", F.lit(0)).cast("long")).alias("units"),
        F.sum(_number("quantity") * _number("price")).alias("revenue"),
    )


def verdict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded verdicts of each order and check beside those that the checks give, with a finding."""
    columns = ["order_id", "check_type", "validation_result"]
    sides = {
        "expected": batch.order_validations(spark, tables_dir),
        "recorded": read_log(spark, tables_dir, "validation_log"),
    }
    rows = reduce(DataFrame.unionByName, [v.select(*columns, F.lit(k).alias("side")) for k, v in sides.items()])
    result = F.coalesce("validation_result", F.lit(""))
    count = lambda side, which: F.count_if((F.col("side") == side) & which)
    counted = rows.groupBy("order_id", "check_type").agg(
        count("expected", result == S.PASS).alias("expected_pass"),
        count("expected", result == S.FAIL).alias("expected_fail"),
        count("recorded", result == S.PASS).alias("recorded_pass"),
        count("recorded", result == S.FAIL).alias("recorded_fail"),
        count("recorded", ~result.isin(S.PASS, S.FAIL)).alias("recorded_other"),
    )
    agree = F.expr(
        "recorded_other = 0 and (expected_pass > 0) = (recorded_pass > 0) and (expected_fail > 0) = (recorded_fail > 0)"
    )
    finding = (
        F.when(F.expr("recorded_pass + recorded_fail + recorded_other = 0"), "missing")
        .when(F.expr("expected_pass + expected_fail = 0"), "unexpected")
        .when(agree, "same")
        .otherwise("different")
    )
    return counted.withColumn("finding", finding)
