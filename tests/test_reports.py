"""Reports worked out again in plain Python from the tables and the verdicts of the checks."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from orderflow import schemas as S
from orderflow.plans import batch, reports
from orderflow.sources.tables import read_log


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_catalog_shortages(spark, tables):
    levels = defaultdict(list)
    for r in read_log(spark, tables, "catalog_stock_log").collect():
        levels[r["product"]].append((r["ts"], r["seq"], None if r["deleted"] else r["stock"]))
    orders = defaultdict(list)
    for r in read_log(spark, tables, "catalog_order_log").where("state = 'CREATED' and product is not null").collect():
        orders[r["product"]].append((r["ts"], r["seq"], r["quantity"] or 0))
    want = {}
    for product, own in orders.items():
        passes = fails = reserved = refused = total = 0
        first, needed = None, None
        for ts, _, quantity in sorted(own):
            total += quantity
            needed = total if needed is None else max(needed, total)
            known = [level for level in levels[product] if level[0] <= ts]
            stock = max(known, key=lambda level: level[:2])[2] if known else None
            if stock is None:
                continue
            if stock - reserved >= quantity:
                passes, reserved = passes + 1, reserved + quantity
            else:
                fails, refused, first = fails + 1, refused + quantity, first or ts
        want[product] = (len(own), len(own) - passes - fails, passes, fails, reserved, refused, first, needed)
    got = {r[0]: tuple(r)[1:] for r in reports.catalog_shortage_report(spark, tables).collect()}
    assert got == want


def test_order_outcomes(spark, tables):
    results = defaultdict(set)
    for r in batch.order_validations(spark, tables).collect():
        results[r["order_id"], r["check_type"]].add(r["validation_result"])
    validated = defaultdict(list)
    for r in batch.order_decision(spark, tables).collect():
        validated[r["id"]].append(r["ts"])
    created = defaultdict(list)
    for r in read_log(spark, tables, "order_log").where("state = 'CREATED'").collect():
        created[r["id"]].append(r["ts"])
    want = {}
    for order, times in created.items():
        own = [min(results[order, f"{check}_CHECK"], default=None) for check in ("ORDER_DETAILS", "FRAUD", "INVENTORY")]
        outcome = "VALIDATED" if order in validated else "FAILED" if "FAIL" in own else "CREATED"
        want[order] = (len(times), min(times), *own, min(validated[order]) if order in validated else None, outcome)
    got = {r[0]: tuple(r)[1:] for r in reports.order_outcomes(spark, tables).collect()}
    assert got == want


def _latest_created(spark, tables):
    rows = read_log(spark, tables, "order_log").where("state = 'CREATED'").orderBy("seq").collect()
    return {r["id"]: r for r in rows}


def _value(x):
    return 0 if x is None or x != x else x


def test_payment_reconciliation(spark, tables):
    payments = {r["id"]: r for r in read_log(spark, tables, "payment_log").orderBy("seq").collect()}
    own = defaultdict(list)
    for r in payments.values():
        own[r["order_id"]].append(r)
    outcomes = {r["order_id"]: r["outcome"] for r in reports.order_outcomes(spark, tables).collect()}
    created = _latest_created(spark, tables)
    want = {}
    for order in {*own, *outcomes}:
        codes = {(r["ccy"] or "").strip(" ").upper() for r in own[order]} - {""}
        paid = sum(_value(r["amount"]) for r in own[order])
        due = _value(created[order]["quantity"]) * _value(created[order]["price"]) if outcomes.get(order) == "VALIDATED" else 0
        finding = (
            "mixed currencies" if len(codes) > 1 else "settled" if abs(due - paid) < 0.005 else "underpaid" if due > paid else "overpaid"
        )
        want[order] = (outcomes.get(order), len(own[order]), codes.pop() if len(codes) == 1 else None, pytest.approx(paid), pytest.approx(due), finding)
    got = reports.payment_reconciliation(spark, tables).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want


def test_sales_by_customer_level(spark, tables):
    levels = defaultdict(list)
    for r in read_log(spark, tables, "customer_log").collect():
        levels[r["id"]].append((r["ts"], r["seq"], None if r["deleted"] else (r["level"] or "").strip(" ").upper() or None))
    created = _latest_created(spark, tables)
    sold = defaultdict(list)
    for order in {r["id"] for r in batch.order_decision(spark, tables).collect()}:
        r = created[order]
        known = [x for x in levels[r["customer_id"]] if x[0] <= r["ts"]] if r["customer_id"] is not None else []
        sold[r["ts"].date(), max(known, key=lambda x: x[:2])[2] if known else None, r["product"]].append(r)
    want = {
        key: (
            len(own), len({r["customer_id"] for r in own} - {None}), sum(r["quantity"] or 0 for r in own),
            pytest.approx(sum(_value(r["quantity"]) * _value(r["price"]) for r in own)),
        )
        for key, own in sold.items()
    }
    got = reports.sales_by_customer_level(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_verdict_audit(spark, tables):
    sides = []
    for rows in (batch.order_validations(spark, tables), read_log(spark, tables, "validation_log")):
        sides.append(defaultdict(Counter))
        for r in rows.collect():
            sides[-1][r["order_id"], r["check_type"]][r["validation_result"]] += 1
    expected, recorded = sides
    want = {}
    for key in {*expected, *recorded}:
        a, b = expected.get(key, {}), recorded.get(key, {})
        finding = "missing" if not b else "unexpected" if not a else "same" if set(a) == set(b) else "different"
        other = sum(n for result, n in b.items() if result not in ("PASS", "FAIL"))
        want[key] = (a.get("PASS", 0), a.get("FAIL", 0), b.get("PASS", 0), b.get("FAIL", 0), other, finding)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.verdict_audit(spark, tables).collect()}
    assert got == want


def test_unnotified_payments_group_only_customers(spark, tmp_path):
    """Tables of all notifications or of all orders' days would fill a task's memory."""
    at = lambda seconds: dt.datetime(2026, 3, 2, 23, 59, 0) + dt.timedelta(seconds=seconds)
    # Orders, payments and a customer made up for this test.
    logs = {
        "order_log": [(n, at(s), 0, order, customer, "CREATED", "JUMPERS", 1, 1.0) for n, s, order, customer in
                      [(1, 0, "a", 7), (2, 5, "a", 7), (3, 0, "b", 8), (4, 0, "c", 7), (5, 300, "c", 7)]],
        "payment_log": [(n, at(s), 0, f"p{n}", order, "USD", 1.0) for n, s, order in
                        [(1, 10, "a"), (2, 10, "b"), (3, 200, "c"), (4, 10, "d"), (5, 10, None), (6, 900, "a")]],
        "customer_log": [(1, at(0), 0, 7, "Ann", "Example", None, None, "GOLD", False)],
    }
    for name, rows in logs.items():
        spark.createDataFrame(rows, S.LOG_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = reports.unnotified_payments(spark, str(tmp_path))
    assert {r["payment_seq"]: (r["nearest_us"], r["reason"]) for r in found.collect()} == {
        2: (10_000_000, "no customer"), 3: (100_000_000, "outside window"), 4: (None, "no order"), 5: (None, "no order"),
        6: (895_000_000, "outside window"),
    }
    assert set(re.findall(r"Aggregate \[(\w+)", found._jdf.queryExecution().optimizedPlan().toString())) == {"id"}
