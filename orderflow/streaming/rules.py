"""The order flow's rules over releases in event order (``streaming.release``).

Each function computes the output of one release with the batch operators and keeps what
later rows can still depend on: open sessions, the stock levels in force, the reservation
ledger, and the records of the last minutes that can still match. What an earlier release
left open enters the operators as a row of its own that stands before the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.columns import interval_micros
from orderflow.operators import checks, decisions
from orderflow.operators.sessions import assign_sessions
from orderflow.streaming.release import Release, at

# Before every log position.
FIRST_SEQ = -(2**63)


def _last(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The last row of each key."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("__last")).select(key, "__last.*")


def _open_spend(sessions: DataFrame, *more: str) -> DataFrame:
    """Open sessions as orders that are worth what was spent so far; without a seq, they come first."""
    return sessions.select(
        F.lit(S.CREATED).alias("state"), "customer_id", "ts", F.lit(1).alias("quantity"), F.col("total").alias("price"), *more
    )


def fraud_check(release: Release, gap: str = S.FRAUD_SESSION_GAP, limit: float = S.FRAUD_LIMIT) -> DataFrame:
    """FRAUD_CHECK verdicts; keeps the customers' spending sessions until their gap has passed."""
    sessions = release.kept("sessions", "customer_id long, ts timestamp, total double")
    orders = release.rows("order_log").unionByName(_open_spend(sessions), allowMissingColumns=True)
    verdicts = checks.fraud_verdicts(orders, gap, limit)
    totals = verdicts.select("customer_id", "ts", "order_seq", F.col("running_total").alias("total"))
    last = _last(totals, "customer_id", ["ts", "order_seq"]).drop("order_seq")
    release.keep("sessions", last.where(F.col("ts") > at(release.until_us - interval_micros(gap))))
    return verdicts.where(F.col("order_seq").isNotNull())


def customer_sessions(release: Release, gap: str = S.FRAUD_SESSION_GAP) -> DataFrame:
    """Spending sessions that no later order can join; keeps the others as one row each."""
    sessions = release.kept(
        "sessions", "customer_id long, began timestamp, ts timestamp, orders long, total double, id string"
    )
    orders = release.rows("order_log").withColumn("began", F.col("ts")).withColumn("orders", F.lit(1).cast("long"))
    spend = checks.running_session_spend(
        orders.unionByName(_open_spend(sessions, "began", "orders", "id"), allowMissingColumns=True), gap
    )
    order = F.struct("ts", "seq")
    found = spend.groupBy("customer_id", "session_start").agg(
        F.min("began").alias("began"),
        F.max("ts").alias("ts"),
        F.sum("orders").alias("orders"),
        F.max_by("running_total", order).alias("total"),
        F.max_by("id", order).alias("id"),
    ).drop("session_start")
    is_open = F.col("ts") > at(release.until_us - interval_micros(gap))
    release.keep("sessions", found.where(is_open))
    return found.where(~is_open).select(
        "customer_id",
        F.col("began").alias("session_start"),
        F.col("ts").alias("session_end"),
        "orders",
        "total",
        F.col("id").alias("last_order_id"),
    )


def inventory_check(release: Release) -> DataFrame:
    """The reservation of every order with a level in force; keeps the levels and the reservation ledger."""
    levels = release.rows("stock_log").unionByName(release.kept("levels", release.schemas["stock_log"]))
    orders = release.rows("order_log").select("seq", "id", "state", "product", "quantity", "ts")
    with_stock = checks.orders_with_stock(orders, levels).select(
        F.col("seq").alias("order_seq"),
        F.col("id").alias("order_id"),
        "product",
        F.col("quantity").cast("long").alias("quantity"),
        F.col("stock").cast("long").alias("stock"),
        "ts",
    )
    # The units reserved so far, as an order that takes exactly the stock there is.
    reserved = release.kept("ledger", "product string, reserved long").select(
        F.lit(FIRST_SEQ).alias("order_seq"),
        F.lit(None).cast("string").alias("order_id"),
        "product",
        F.col("reserved").alias("quantity"),
        F.col("reserved").alias("stock"),
        at(release.since_us).alias("ts"),
    )
    found = checks.reserve_stock(with_stock.unionByName(reserved))
    last = found.groupBy("product").agg(F.max_by("reserved_after", F.struct("ts", "order_seq")).alias("reserved"))
    release.keep("levels", _last(levels.where(F.col("product").isNotNull()), "product", ["ts", "seq"]))
    release.keep("ledger", last)
    return found.where(F.col("order_seq") != FIRST_SEQ).withColumn("quantity", F.col("quantity").cast("int")).withColumn(
        "stock", F.col("stock").cast("int")
    )


def _recent(release: Release, rows: DataFrame, name: str, within: str) -> DataFrame:
    """``rows`` with those of the last release that they can still match; keeps the ones that later rows can match."""
    both = rows.unionByName(release.kept(name, rows.schema))
    release.keep(name, both.where(F.col("ts") > at(release.until_us - interval_micros(within))))
    return both


def validated_orders(
    release: Release,
    gap: str = S.VALIDATION_SESSION_GAP,
    required: int = S.REQUIRED_PASSES,
    within: str = S.DECISION_WINDOW,
) -> DataFrame:
    """VALIDATED orders from the PASS quorum; keeps verdicts with their counts, and orders, while they can matter."""
    counted = "order_id string, ts timestamp, seq long, passes long"
    before = _last(release.kept("verdicts", counted), "order_id", ["ts", "seq"])
    is_pass = F.coalesce(F.col("validation_result") == F.lit(S.PASS), F.lit(False)).cast("long")
    verdicts = release.rows("validation_log").where(F.col("order_id").isNotNull()).select(
        "order_id", "ts", "seq", is_pass.alias("passed")
    )
    # A session goes on from a row that counts all its passes so far.
    going_on = before.select("order_id", "ts", F.lit(None).cast("long").alias("seq"), F.col("passes").alias("passed"))
    sessions = assign_sessions(
        verdicts.unionByName(going_on), ["order_id"], "ts", ["ts", "seq"], gap, sums={"passes": F.col("passed")}
    )
    new = sessions.where(F.col("seq").isNotNull()).select("order_id", "ts", "seq", "passes")
    known = _recent(release, new, "verdicts", max(gap, within, key=interval_micros))
    firings = known.where(F.col("passes") >= required).withColumnRenamed("seq", "validation_seq")
    orders = _recent(release, release.rows("order_log"), "orders", within)
    found = decisions.validated_orders(firings, orders, within)
    return found.where(F.col("ts") > at(release.since_us))


def first_failures(release: Release, told: DataFrame, within: str = S.DECISION_WINDOW) -> DataFrame:
    """One FAILED record per order id that is not in ``told``: its first failure."""
    fails = release.rows("validation_log").where(F.col("validation_result") == F.lit(S.FAIL))
    found = decisions.orders_failed(
        _recent(release, fails, "fails", within), _recent(release, release.rows("order_log"), "orders", within), within
    )
    return found.join(told, "id", "left_anti")
