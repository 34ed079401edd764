"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from orderflow.functions.binary import int32_be_decode, int32_be_encode
from orderflow.operators import checks, decisions
from orderflow.operators.enrich import orders_with_payments
from orderflow.operators.lateness import late_records
from orderflow.operators.sessions import assign_sessions
from orderflow.schemas import ORDER_LOG, PAYMENT_LOG, STOCK_LOG, VALIDATION_LOG

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def orders(spark, rows):
    """rows: (seq, seconds, customer, quantity, price[, state, product, id])."""
    full = []
    for r in rows:
        seq, sec, cust, qty, price = r[:5]
        state = r[5] if len(r) > 5 else "CREATED"
        product = r[6] if len(r) > 6 else "JUMPERS"
        oid = r[7] if len(r) > 7 else f"o-{seq}"
        full.append((seq, at(sec), 0, oid, cust, state, product, qty, price))
    return spark.createDataFrame(full, ORDER_LOG)


def test_details_check_boundaries(spark):
    df = orders(spark, [(1, 0, 7, 1, 1.0), (2, 1, 7, 0, 0.0), (3, 2, 7, -1, 1.0), (4, 3, 7, 1, -0.01),
                        (5, 4, 7, None, None), (6, 5, 7, 1, float("nan")), (7, 6, 7, 1, 1.0, "VALIDATED")])
    got = {r.order_seq: r.validation_result for r in checks.details_verdicts(df).collect()}
    assert got == {1: "PASS", 2: "PASS", 3: "FAIL", 4: "FAIL", 5: "PASS", 6: "PASS"}


def test_fraud_totals_so_far(spark):
    df = orders(spark, [(1, 0, 7, 1, 1500.0), (2, 60, 7, 1, 499.0), (3, 120, 7, 1, 1.0), (4, 180, 7, 1, -100.0)])
    got = sorted((r.order_seq, r.running_total, r.validation_result) for r in checks.fraud_verdicts(df).collect())
    assert got == [(1, 1500.0, "PASS"), (2, 1999.0, "PASS"), (3, 2000.0, "FAIL"), (4, 1900.0, "PASS")]


def test_session_gap_is_inclusive(spark):
    hour = 3600
    df = orders(spark, [(1, 0, 7, 1, 1000.0), (2, hour, 7, 1, 1000.0), (3, 2 * hour + 0.001, 7, 1, 1000.0)])
    got = sorted((r.order_seq, r.running_total, r.validation_result) for r in checks.fraud_verdicts(df).collect())
    assert got == [(1, 1000.0, "PASS"), (2, 2000.0, "FAIL"), (3, 1000.0, "PASS")]
    sessions = checks.customer_session_spend(df).collect()
    assert sorted((s.orders, s.total) for s in sessions) == [(1, 1000.0), (2, 2000.0)]


def test_nan_price_never_fails_but_sticks(spark):
    df = orders(spark, [(1, 0, 7, 1, float("nan")), (2, 10, 7, 1, 5000.0)])
    got = {r.order_seq: r.validation_result for r in checks.fraud_verdicts(df).collect()}
    assert got == {1: "PASS", 2: "PASS"}


def _brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for key, t, seq, v in rows:
        by_key.setdefault(key, []).append((t, seq, v))
    for key, items in by_key.items():
        items.sort()
        start, last, total = None, None, 0.0
        for t, seq, v in items:
            if last is None or t - last > gap:
                start, total = t, v
            else:
                total += v
            last = t
            out[seq] = (start, round(total, 6))
    return out


def test_chunked_sessions_equal_brute_force(spark):
    rnd = random.Random(7)
    rows, seq = [], 0
    for key in [1, 2, 3, None]:
        t = 0
        for _ in range(300 if key == 1 else 40):
            t += rnd.choice([0, 1, 5, 20, 59, 60, 61, 200])
            seq += 1
            rows.append((key, t, seq, float(rnd.randint(-3, 9))))
    df = spark.createDataFrame([(k, at(t), s, v) for k, t, s, v in rows], "k long, ts timestamp, seq long, v double")
    got = assign_sessions(df, ["k"], "ts", ["ts", "seq"], "60 seconds", sums={"total": F.col("v")}, chunk="90 seconds")
    want = _brute_sessions([(k, t, s, v) for k, t, s, v in rows], 60)
    for r in got.collect():
        start, total = want[r.seq]
        assert r.session_start == at(start), r
        assert round(r.total, 6) == total, r


def _stock(spark, rows):
    return spark.createDataFrame(
        [(seq, at(sec), 0, prod, stock, deleted) for seq, sec, prod, stock, deleted in rows], STOCK_LOG
    )


def test_reservation_is_a_conditional_fold(spark):
    stock = _stock(spark, [(1, 0, "JUMPERS", 10, False)])
    df = orders(spark, [(1, 1, 7, 6, 1.0), (2, 2, 7, 5, 1.0), (3, 3, 7, 4, 1.0), (4, 4, 7, 1, 1.0)])
    got = sorted((r.order_seq, r.validation_result, r.reserved_after) for r in checks.inventory_check(df, stock).collect())
    assert got == [(1, "PASS", 6), (2, "FAIL", 6), (3, "PASS", 10), (4, "FAIL", 10)]


def test_restock_replaces_level(spark):
    stock = _stock(spark, [(1, 0, "JUMPERS", 5, False), (2, 10, "JUMPERS", 7, False)])
    df = orders(spark, [(1, 1, 7, 5, 1.0), (2, 11, 7, 3, 1.0), (3, 12, 7, 2, 1.0)])
    got = sorted((r.order_seq, r.validation_result) for r in checks.inventory_check(df, stock).collect())
    assert got == [(1, "PASS"), (2, "FAIL"), (3, "PASS")]
    assert checks.reserved_stock(checks.inventory_check(df, stock)).first().reserved == 7


def test_level_in_force_and_tombstone(spark):
    stock = _stock(spark, [(1, 1, "JUMPERS", 9, False), (2, 2, "JUMPERS", None, True)])
    df = orders(spark, [(1, 0, 7, 1, 1.0), (2, 1, 7, 1, 1.0), (3, 3, 7, 1, 1.0), (4, 1, 7, 1, 1.0, "CREATED", None)])
    got = [(r.seq, r.stock) for r in checks.orders_with_stock(df, stock).collect()]
    assert got == [(2, 9)]


def test_payment_window_edges(spark):
    df = orders(spark, [(1, 100, 7, 1, 1.0, "SHIPPED", "JUMPERS", "o-1")])
    pays = spark.createDataFrame(
        [(i, at(100 + d), 0, f"p-{i}", oid, "USD", 1.0) for i, (d, oid) in
         enumerate([(-61, "o-1"), (-60, "o-1"), (60, "o-1"), (61, "o-1"), (0, "O-1"), (0, None)])],
        PAYMENT_LOG,
    )
    got = sorted(r.payment_id for r in orders_with_payments(df, pays).collect())
    assert got == ["p-1", "p-2"]


def _verdicts(spark, rows):
    return spark.createDataFrame(
        [(seq, at(sec), 0, oid, check, result) for seq, sec, oid, check, result in rows], VALIDATION_LOG
    )


def test_quorum_counts_records_and_fires_again(spark):
    v = _verdicts(spark, [(1, 0, "o-1", "FRAUD_CHECK", "PASS"), (2, 10, "o-1", "FRAUD_CHECK", "PASS"),
                          (3, 20, "o-1", "FRAUD_CHECK", "PASS"), (4, 30, "o-1", "FRAUD_CHECK", "FAIL"),
                          (5, 0, None, "FRAUD_CHECK", "PASS")])
    got = sorted((r.validation_seq, r.passes) for r in decisions.validation_quorum(v).collect())
    assert got == [(3, 3), (4, 3)]
    o = orders(spark, [(10, 0, 7, 1, 1.0, "CREATED", "JUMPERS", "o-1")])
    assert decisions.quorum_validated_orders(v, o).count() == 2


def test_quorum_outside_join_window(spark):
    v = _verdicts(spark, [(1, 0, "o-1", "A", "PASS"), (2, 240, "o-1", "B", "PASS"), (3, 480, "o-1", "C", "PASS")])
    o = orders(spark, [(10, 0, 7, 1, 1.0, "CREATED", "JUMPERS", "o-1")])
    assert decisions.validation_quorum(v).count() == 1
    assert decisions.quorum_validated_orders(v, o).count() == 0


def test_first_failure_per_order(spark):
    v = _verdicts(spark, [(1, 1, "o-1", "FRAUD_CHECK", "FAIL"), (2, 2, "o-1", "FRAUD_CHECK", "FAIL"),
                          (3, 3, "o-1", "FRAUD_CHECK", "ERROR")])
    o = orders(spark, [(10, 0, 7, 1, 1.0, "SHIPPED", "JUMPERS", "o-1")])
    assert decisions.order_failures(v, o).count() == 2
    first = decisions.orders_failed(v, o).collect()
    assert [(r.validation_seq, r.ts) for r in first] == [(1, at(1))]


def test_late_boundary(spark):
    hour = 3600
    log = orders(spark, [(1, 3 * hour, 7, 1, 1.0), (2, 2 * hour, 7, 1, 1.0), (3, 2 * hour - 0.001, 7, 1, 1.0)])
    got = {r.seq: r.is_late for r in late_records(log, "1 hour").collect()}
    assert got == {1: False, 2: False, 3: True}


def test_int32_round_trip(spark):
    df = spark.createDataFrame([(2000,), (-1,), (-5,), (2**31 - 1,), (-(2**31),)], "v int")
    out = df.select("v", int32_be_encode("v").alias("b")).select("v", F.hex("b").alias("h"), int32_be_decode("b").alias("d"))
    rows = {r.v: (r.h, r.d) for r in out.collect()}
    assert rows[2000] == ("000007D0", 2000)
    assert rows[-1] == ("FFFFFFFF", -1)
    assert rows[-5] == ("FFFFFFFB", -5)
    assert all(v == d for v, (_, d) in rows.items())


def test_reservation_of_one_product_is_spread_over_its_days(spark):
    """Days are reserved apart, each going on from the units reserved before it."""
    rng = random.Random(5)
    rows = [(i, at(rng.randrange(40 * 86400)), f"o-{i}", "MUGS", rng.choice([None, -2, 0, 1, 5, 40]), rng.choice([900, 1500])) for i in range(600)]
    frame = spark.createDataFrame(rows, "order_seq long, ts timestamp, order_id string, product string, quantity int, stock int")
    want, reserved = {}, 0
    for seq, _, _, _, quantity, stock in sorted(rows, key=lambda r: (r[1], r[0])):
        passed = stock - reserved >= (quantity or 0)
        reserved += (quantity or 0) if passed else 0
        want[seq] = (reserved, "PASS" if passed else "FAIL")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = checks.reserve_stock(frame).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(key, before)
    assert len(got) == len(rows) and {r.order_seq: (r.reserved_after, r.validation_result) for r in got} == want
    assert {r for _, r in want.values()} == {"PASS", "FAIL"} and len({r.task for r in got}) > 1


def test_sessions_shuffle_their_rows_once(spark, tmp_path):
    """The rows and the summary of their chunks come from one shuffle."""
    spark.createDataFrame([(1, at(0), 0, "o-1", "FRAUD_CHECK", "PASS")], VALIDATION_LOG).write.parquet(f"{tmp_path}/log")
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        plan = decisions.validation_quorum(spark.read.parquet(f"{tmp_path}/log"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "ReusedExchange" in plan
