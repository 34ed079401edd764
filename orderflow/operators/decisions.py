"""From verdicts to order decisions.

Verdicts of one order that are at most five minutes apart form a session; every
verdict at which the session holds three or more PASS verdicts so far fires (so
a session can fire repeatedly, check types are not told apart and a FAIL is no
veto). Each firing is joined to the CREATED records of its order within five
minutes and emits the order as VALIDATED. The failure branch joins each FAIL
verdict to its order's records in the same window and keeps the first per order
id, emitting it as FAILED.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.functions.columns import check_rank
from orderflow.operators.checks import created
from orderflow.operators.interval import interval_join
from orderflow.operators.sessions import assign_sessions, session_table


def _is_pass():
    return F.when(F.col("validation_result") == F.lit(S.PASS), F.lit(1)).otherwise(F.lit(0)).cast("long")


def order_validations(details: DataFrame, fraud: DataFrame, inventory: DataFrame) -> DataFrame:
    """The validations log: all verdicts of the three checks, as a multiset union."""
    cols = ["order_seq", "order_id", "check_type", "validation_result", "ts"]
    return details.select(*cols).unionByName(fraud.select(*cols)).unionByName(inventory.select(*cols))


def pass_sessions(
    verdicts: DataFrame,
    gap: str = S.VALIDATION_SESSION_GAP,
    order: list | None = None,
) -> DataFrame:
    """Each verdict with a non-null order id, its session start and ``passes`` so far."""
    order = order or ["ts", "seq"]
    rows = verdicts.where(F.col("order_id").isNotNull())
    return assign_sessions(rows, ["order_id"], "ts", order, gap, sums={"passes": _is_pass()})


def validation_pass_counts(validation_log: DataFrame, gap: str = S.VALIDATION_SESSION_GAP) -> DataFrame:
    """One row per verdict session: bounds, record count and PASS count."""
    sessions = pass_sessions(validation_log, gap)
    return session_table(
        sessions,
        ["order_id"],
        "ts",
        ["ts", "seq"],
        count_col="records",
        finals={"passes": "passes"},
    ).select("order_id", "session_start", "session_end", "records", "passes")


def validation_quorum(
    validation_log: DataFrame,
    gap: str = S.VALIDATION_SESSION_GAP,
    required: int = S.REQUIRED_PASSES,
) -> DataFrame:
    """Every verdict at which its session holds ``required`` or more PASS verdicts."""
    sessions = pass_sessions(validation_log, gap)
    return sessions.where(F.col("passes") >= required).select(
        F.col("seq").alias("validation_seq"), "order_id", "ts", "passes"
    )


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("seq").alias("order_seq"),
        F.col("id"),
        "customer_id",
        "product",
        "quantity",
        "price",
        F.col("ts").alias("order_ts"),
    )


def validated_orders(
    firings: DataFrame,
    orders: DataFrame,
    within: str = S.DECISION_WINDOW,
) -> DataFrame:
    """Join firings (``order_id``, ``ts`` and identifying columns) to CREATED orders.

    One row per (firing, order record) with equal id and times at most
    ``within`` apart: the order with state VALIDATED and the later time.
    """
    fired = firings.withColumnRenamed("ts", "fired_ts")
    pairs = interval_join(fired, _order_side(created(orders)), "order_id", "id", "fired_ts", "order_ts", within)
    return pairs.withColumn("state", F.lit(S.VALIDATED)).withColumn(
        "ts", F.greatest("fired_ts", "order_ts")
    )


def quorum_validated_orders(
    validation_log: DataFrame,
    orders: DataFrame,
    gap: str = S.VALIDATION_SESSION_GAP,
    required: int = S.REQUIRED_PASSES,
    within: str = S.DECISION_WINDOW,
) -> DataFrame:
    """VALIDATED orders from the PASS quorum over a validations log."""
    firings = validation_quorum(validation_log, gap, required)
    return validated_orders(firings, orders, within).select(
        "validation_seq",
        "order_seq",
        "id",
        "customer_id",
        "state",
        "product",
        "quantity",
        "price",
        "ts",
        "passes",
    )


def decisions(
    verdicts: DataFrame,
    orders: DataFrame,
    gap: str = S.VALIDATION_SESSION_GAP,
    required: int = S.REQUIRED_PASSES,
    within: str = S.DECISION_WINDOW,
) -> DataFrame:
    """VALIDATED orders from the verdicts of the three checks.

    Verdicts of one order are taken in ``(ts, order_seq, check)`` order, the
    checks ranked details, fraud, inventory.
    """
    ranked = verdicts.withColumn("__rank", check_rank("check_type"))
    sessions = pass_sessions(ranked, gap, order=["ts", "order_seq", "__rank"])
    firings = sessions.where(F.col("passes") >= required).select(
        F.col("order_seq").alias("fired_by_seq"),
        F.col("check_type").alias("fired_by_check"),
        "order_id",
        "ts",
    )
    return validated_orders(firings, orders, within).select(
        "fired_by_seq",
        "fired_by_check",
        "order_seq",
        "id",
        "customer_id",
        "state",
        "product",
        "quantity",
        "price",
        "ts",
    )


def order_failures(
    validation_log: DataFrame,
    orders: DataFrame,
    within: str = S.DECISION_WINDOW,
) -> DataFrame:
    """Each FAIL verdict joined to every record of its order (any state) within ``within``."""
    fails = validation_log.where(F.col("validation_result") == F.lit(S.FAIL)).select(
        F.col("seq").alias("validation_seq"), "order_id", F.col("ts").alias("fired_ts"), "check_type"
    )
    pairs = interval_join(fails, _order_side(orders), "order_id", "id", "fired_ts", "order_ts", within)
    return pairs.select(
        "validation_seq",
        "order_seq",
        "id",
        "customer_id",
        F.lit(S.FAILED).alias("state"),
        "product",
        "quantity",
        "price",
        F.greatest("fired_ts", "order_ts").alias("ts"),
        "check_type",
    )


def first_per_id(rows: DataFrame, rank: list[str]) -> DataFrame:
    """The row of each ``id`` that is first by ``rank``; partial per map partition."""
    others = [c for c in rows.columns if c != "id"]
    first = F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in rank])).alias("__first")
    return rows.groupBy("id").agg(first).select("id", "__first.*")


def orders_failed(validation_log: DataFrame, orders: DataFrame, within: str = S.DECISION_WINDOW) -> DataFrame:
    """One FAILED record per order id: its first failure by (ts, validation_seq, order_seq)."""
    failures = order_failures(validation_log, orders, within)
    return first_per_id(failures, ["ts", "validation_seq", "order_seq"]).select(
        "id",
        "customer_id",
        "product",
        "quantity",
        "price",
        "state",
        "ts",
        "validation_seq",
        "order_seq",
    )


def decision_failures(verdicts: DataFrame, orders: DataFrame, within: str = S.DECISION_WINDOW) -> DataFrame:
    """One FAILED record per order id with a failing check among ``verdicts``.

    Built from the first (later time, verdict order_seq, check, order record
    seq) pair of a FAIL verdict and a record of that order within ``within``.
    """
    fails = verdicts.where(F.col("validation_result") == F.lit(S.FAIL)).select(
        F.col("order_seq").alias("fired_by_seq"),
        F.col("check_type").alias("fired_by_check"),
        check_rank("check_type").alias("__rank"),
        "order_id",
        F.col("ts").alias("fired_ts"),
    )
    pairs = interval_join(fails, _order_side(orders), "order_id", "id", "fired_ts", "order_ts", within)
    rows = pairs.select(
        "fired_by_seq",
        "fired_by_check",
        "__rank",
        "order_seq",
        "id",
        "customer_id",
        F.lit(S.FAILED).alias("state"),
        "product",
        "quantity",
        "price",
        F.greatest("fired_ts", "order_ts").alias("ts"),
    )
    first = first_per_id(rows, ["ts", "fired_by_seq", "__rank", "order_seq"])
    return first.select(
        "fired_by_seq",
        "fired_by_check",
        "order_seq",
        "id",
        "customer_id",
        "state",
        "product",
        "quantity",
        "price",
        "ts",
    )
