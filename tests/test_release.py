"""Jobs that release their rows in event order: what earlier releases left open goes on, and no state store holds rows."""

from __future__ import annotations

import datetime
import os

import pytest

from orderflow import schemas as S
from orderflow.plans import streams

DAY = datetime.datetime(2026, 3, 2)


def after(minutes, days=0):
    return DAY + datetime.timedelta(days=days, minutes=minutes)


def order(seq, ts, quantity=1, price=1500.0, order_id=None):
    return (seq, ts, 0, order_id or f"o{seq}", 7, "CREATED", "JUMPERS", quantity, price)


def verdict(seq, ts, result, order_id):
    return (seq, ts, 0, order_id, "FRAUD_CHECK", result)


def run(spark, folder, job, parts):
    """Runs the job after each part of its logs has arrived; a part maps logs to made-up rows."""
    sources = {log: f"{folder}/{log}" for part in parts for log in part}
    for n, part in enumerate(parts):
        for log, rows in part.items():
            spark.createDataFrame(rows, S.LOG_SCHEMAS[log]).coalesce(1).write.mode("append").parquet(sources[log])
        found = job(spark, str(folder), root=f"{folder}/run", sources=sources, finish=n == len(parts) - 1)
    checkpoints = [f"{folder}/run/{c}checkpoint" for c in ("", "checks/", "quorum/")]
    assert not any(os.path.exists(f"{c}/state") for c in checkpoints)
    return found


# The order of day 9 releases those of the first day, and leaves the session open at its last minute.
SPLIT = [
    [order(1, after(0)), order(2, after(30)), order(3, after(30, 4))],
    [order(5, after(80, 4)), order(4, after(60, 4)), order(6, after(0, 9))],
]


def test_fraud_session_goes_on_after_a_release(spark, tmp_path):
    parts = [{"order_log": rows} for rows in ([*SPLIT[0][:2], order(3, after(30, 4))], SPLIT[1])]
    found = run(spark, tmp_path, streams.fraud_check_job, parts)
    assert {r["order_seq"]: (r["running_total"], r["validation_result"]) for r in found.collect()} == {
        1: (1500, "PASS"), 2: (3000, "FAIL"), 3: (1500, "PASS"), 4: (3000, "FAIL"), 5: (4500, "FAIL"), 6: (1500, "PASS"),
    }


def test_spending_session_is_written_once_when_it_closes(spark, tmp_path):
    parts = [{"order_log": [order(1, after(0)), order(2, after(30, 4)), order(3, after(50))]}, {"order_log": [order(4, after(80)), order(5, after(0, 9))]}]
    found = run(spark, tmp_path, streams.stream_customer_session_spend, parts).collect()
    assert sorted((r["session_start"], r["session_end"], r["orders"], r["total"], r["last_order_id"]) for r in found) == [
        (after(0), after(80), 3, 4500, "o4"), (after(30, 4), after(30, 4), 1, 1500, "o2"), (after(0, 9), after(0, 9), 1, 1500, "o5"),
    ]


@pytest.mark.parametrize("job", [streams.inventory_check_job, streams.stream_reserved_stock_history])
def test_reservations_go_on_after_a_release(spark, tmp_path, job):
    level = (1, after(0), 0, "JUMPERS", 10, False)
    later = (2, after(0, 9), 0, "JUMPERS", 12, False)
    parts = [
        {"order_log": [order(1, after(1), 7), order(2, after(0, 5))], "stock_log": [level, (3, after(0, 5), 0, "SOCKS", 1, False)]},
        {"order_log": [order(3, after(2, 4), 4), order(4, after(1, 9), 4)], "stock_log": [later]},
    ]
    rows = run(spark, tmp_path, job, parts).collect()
    if job is streams.inventory_check_job:
        found = {r["order_seq"]: (r["stock"], r["reserved_after"], r["validation_result"]) for r in rows}
        assert found == {1: (10, 7, "PASS"), 3: (10, 7, "FAIL"), 2: (10, 8, "PASS"), 4: (12, 12, "PASS")}
    else:
        assert {r["order_seq"]: (r["quantity"], r["reserved"]) for r in rows} == {1: (7, 7), 2: (1, 8), 4: (4, 12)}


def test_quorum_goes_on_after_a_release(spark, tmp_path):
    parts = [
        {
            "validation_log": [verdict(1, after(0), "PASS", "a"), verdict(2, after(1), "PASS", "a"), verdict(3, after(1, 4), "PASS", "b")],
            "order_log": [order(1, after(0), order_id="a"), order(2, after(1, 4), order_id="b")],
        },
        {
            "validation_log": [verdict(4, after(3), "PASS", "a"), verdict(5, after(4), "PASS", "a")],
            "order_log": [order(3, after(9), order_id="a")],
        },
    ]
    found = run(spark, tmp_path, streams.validation_aggregator_job, parts).collect()
    assert sorted((r["validation_seq"], r["order_seq"], r["passes"]) for r in found) == [(4, 1, 3), (5, 1, 4), (5, 3, 4)]


def test_order_fails_once_over_releases(spark, tmp_path):
    parts = [
        {
            "validation_log": [verdict(1, after(0), "FAIL", "a"), verdict(2, after(2), "FAIL", "b"), verdict(3, after(3, 4), "PASS", "c")],
            "order_log": [order(1, after(1), order_id="a"), order(2, after(3, 4), order_id="c")],
        },
        {"validation_log": [verdict(4, after(4), "FAIL", "a")], "order_log": [order(3, after(5), order_id="a"), order(4, after(6), order_id="b")]},
    ]
    found = run(spark, tmp_path, streams.stream_order_failures, parts).collect()
    assert sorted((r["id"], r["validation_seq"], r["order_seq"], r["ts"]) for r in found) == [("a", 1, 1, after(1)), ("b", 2, 4, after(6))]


def test_decisions_keep_no_rows_in_a_state_store(spark, tmp_path):
    level = (1, after(0), 0, "JUMPERS", 10, False)
    parts = [
        {"order_log": [order(1, after(1), price=5.0), order(2, after(1, 5), price=5.0)], "stock_log": [level, (2, after(0, 5), 0, "JUMPERS", 9, False)]},
        {"order_log": [order(3, after(2, 5), 20, 5.0)], "stock_log": [(3, after(0, 6), 0, "JUMPERS", 9, False)]},
    ]
    found = run(spark, tmp_path, streams.stream_order_decisions, parts).collect()
    assert sorted((r["fired_by_seq"], r["fired_by_check"], r["order_seq"]) for r in found) == [
        (1, "INVENTORY_CHECK", 1), (2, "INVENTORY_CHECK", 2),
    ]
