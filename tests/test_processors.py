"""The stateful processors by themselves: what they ask of the state store, and boundary cases."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pytest

from orderflow import schemas as S
from orderflow.plans import streams
from orderflow.streaming import processors as P

MINUTE = 60_000_000
END = 40 * P.DAY_US


class Store:
    """One group's state in memory; counts the calls that would go to the state store."""

    def __init__(self):
        self.calls, self.timers, self.states = 0, set(), {}

    def _state(self, name, *schema):
        return self.states.setdefault(name, State(self))

    getValueState = getListState = getMapState = _state

    def registerTimer(self, at_ms):
        self.calls += 1
        self.timers.add(at_ms)

    def deleteTimer(self, at_ms):
        self.calls += 1
        self.timers.discard(at_ms)


class State:
    def __init__(self, store):
        self.store, self.value, self.map, self.reads = store, None, {}, 0

    def _called(self, result=None):
        self.store.calls += 1
        return result

    def exists(self):
        return self._called(self.value is not None)

    def get(self):
        self.reads += 1
        return self._called(self.value)

    def update(self, value):
        self.value = self._called(value)

    put = update

    def appendList(self, rows):
        self.value = self._called([*(self.value or []), *rows])

    def clear(self):
        self.value = self._called()

    def getValue(self, key):
        self.reads += 1
        return self._called(self.map.get(key))

    def containsKey(self, key):
        return self._called(key in self.map)

    def updateValue(self, key, value):
        self._called()
        self.map[key] = value

    def removeKey(self, key):
        self._called()
        del self.map[key]


class Now:
    def __init__(self, us):
        self.us = us

    def getCurrentWatermarkInMs(self):
        return self.us // P.MS


def run(processor, batches, key=(0,)):
    """Feeds ``(rows, watermark after them)`` to one group; returns all output rows and the store."""
    store = Store()
    processor.init(store)
    out = []
    for rows, watermark in batches:
        if rows:
            out += processor.handleInputRows(key, iter([pd.DataFrame(rows)]), Now(0))
        for at_ms in sorted(t for t in store.timers if t * P.MS <= watermark):
            out += processor.handleExpiredTimer(key, Now(watermark), None)
            store.timers.discard(at_ms)
    return [r for frame in out for r in frame.to_dict("records")], store


def stock(ts_us, seq, level):
    return {"ts_us": ts_us, "side": 0, "seq": seq, "id": None, "amount": level, "known": True}


def order(ts_us, seq, quantity):
    return {"ts_us": ts_us, "side": 1, "seq": seq, "id": f"o{seq}", "amount": quantity, "known": True}


def test_held_orders_are_not_read_again_when_more_arrive():
    """A product's held rows stay where they are until the watermark reaches them."""
    batches = [([stock(0, 1, 10**6)], -1)] + [([order(MINUTE * n, n, 1)], -1) for n in range(2, 50)]
    rows, store = run(P.Availability(), batches, ("HATS",))
    assert [r["stock"] for r in rows] == [10**6]
    assert store.states["held"].reads == 0
    rows, store = run(P.Availability(), [*batches, ([], END)], ("HATS",))
    assert (rows[-1]["reserved"], rows[-1]["version"]) == (48, 2)
    assert not store.states["held"].map and not store.timers


def test_pass_count_sessions_share_calls_to_the_state_store():
    rows = [
        {"ts_us": MINUTE * minute, "seq": 2 * n + minute, "key": f"o{n}", "label": None, "value": 0.0, "hit": 1}
        for n in range(500)
        for minute in (0, 1)
    ]
    sessions, store = run(P.ClosedSessions(5 * MINUTE), [(rows, END)])
    assert {(s["key"], s["rows"], s["hits"]) for s in sessions} == {(f"o{n}", 2, 2) for n in range(500)}
    assert store.calls < 50


DETAILS = {"customer_id": "9007199254740993", "product": None, "quantity": "2", "price": "NaN"}


def record(side, ts_us, seq, order_id, **more):
    """A verdict (side 0) or an order record (side 1) of an order id."""
    details = DETAILS if side else dict.fromkeys(DETAILS)
    return {"ts_us": ts_us, "side": side, "seq": seq, "id": order_id, "order_id": order_id, "passed": False, **details, **more}


def test_first_failures_share_calls_to_the_state_store():
    rows = [record(side, MINUTE * side, n, f"o{n}") for n in range(500) for side in (0, 1)]
    failures, store = run(P.FirstFailure(5 * MINUTE), [(rows, END)])
    assert sorted(f["validation_seq"] for f in failures) == list(range(500))
    assert failures[0].items() >= DETAILS.items()
    # Two for each id that failed, as it must not fail again.
    assert store.calls < 1050


def test_first_failure_is_the_least_pair_of_its_time_and_comes_once():
    day = P.DAY_US
    batches = [
        ([record(1, day - 1, 7, "a"), record(1, day - 1, 3, "a"), record(0, day - 1, 9, "a"), record(0, day - 1, 8, "a")], 0),
        ([record(0, 0, 1, "a"), record(1, 5 * MINUTE + 1, 2, "a")], day),
        ([record(0, 2 * day, 10, "a"), record(1, 2 * day, 11, "a")], END),
    ]
    failures, _ = run(P.FirstFailure(5 * MINUTE), batches)
    assert [(f["ts_us"], f["validation_seq"], f["order_seq"]) for f in failures] == [(day - 1, 8, 3)]


def test_quorums_share_calls_to_the_state_store():
    rows = [record(1, 0, n, f"o{n}") for n in range(500)]
    rows += [record(0, MINUTE * k, 3 * n + k, f"o{n}", passed=True) for n in range(500) for k in range(3)]
    validated, store = run(P.QuorumJoin(5 * MINUTE, 5 * MINUTE), [(rows, END)])
    assert sorted((v["order_seq"], v["validation_seq"], v["passes"]) for v in validated) == [(n, 3 * n + 2, 3) for n in range(500)]
    assert validated[0].items() >= DETAILS.items()
    assert store.calls < 50


def test_quorum_counts_on_over_releases():
    batches = [([record(0, MINUTE * k, k, "a", passed=True)], MINUTE * k) for k in range(3)]
    validated, store = run(P.QuorumJoin(5 * MINUTE, 5 * MINUTE), [*batches, ([record(1, 7 * MINUTE, 4, "a")], END)])
    assert [(v["ts_us"], v["validation_seq"], v["order_seq"]) for v in validated] == [(7 * MINUTE, 2, 4)]
    assert not any(s.value or s.map for s in store.states.values())


def test_reservations_go_on_in_event_order_over_days_and_releases():
    later = [order(2 * P.DAY_US, 5, 4), order(P.DAY_US, 4, 5), order(P.DAY_US, 3, 7), stock(P.DAY_US, 2, 10)]
    verdicts, _ = run(P.Reservation(), [(later, P.DAY_US), ([order(3 * P.DAY_US, 6, 3)], END)], ("HATS",))
    assert [(v["order_seq"], v["reserved_after"], v["validation_result"]) for v in verdicts] == [
        (3, 7, "PASS"), (4, 7, "FAIL"), (5, 7, "FAIL"), (6, 10, "PASS"),
    ]


def test_state_is_split_for_the_cores(spark, tmp_path):
    """Each part of the state costs a Python worker in every micro-batch, so a session's many partitions aren't taken over."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    rows = [(i, datetime.datetime(2026, 3, 2, 0, i), 0, "a", "FRAUD_CHECK", "PASS") for i in range(3)]
    spark.createDataFrame(rows, S.LOG_SCHEMAS["validation_log"]).write.parquet(f"{tmp_path}/validation_log.parquet")
    spark.conf.set(key, "40")
    try:
        found = streams.stream_validation_pass_counts(spark, str(tmp_path), root=f"{tmp_path}/run").collect()
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    assert [(r["records"], r["passes"]) for r in found] == [(3, 3)]
    parts = [p for p in os.listdir(f"{tmp_path}/run/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
