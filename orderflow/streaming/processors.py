"""Keyed stateful processors for the streaming jobs (``transformWithStateInPandas``).

Rows reach a stateful function in arrival order, split over micro-batches. The
checks are defined in event order, so the processors hold rows back and release
them in ``(ts, tie-breakers)`` order once the watermark has passed them: with a
lateness allowance longer than any arrival delay, no earlier row can still
come, and the output equals the batch definition.

Every call to the state store costs about as much as handling a hundred rows.
Customers and order ids are therefore grouped into a fixed number of buckets
(``in_buckets``), each of which handles the rows of its keys together, and held
rows are stored as Arrow tables, one or a few for each day of event time. A
release reads only the days that the watermark has reached, one after the other,
so its memory grows with a day of a group's rows and not with all that it holds.

Times are exchanged as microseconds since the epoch (``ts_us``), so nothing
depends on the session time zone; timers are in milliseconds. Doubles that may
be NaN (prices, totals) are carried as text, because a NaN in a pandas result
would turn into null on its way back to the JVM; so are numbers that may be
null, because pandas would turn them into doubles.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from orderflow import schemas as S

MS = 1000
DAY_US = 86_400_000_000

# Part of the state's key: a run can only be resumed with the number it began with.
BUCKETS = 1024

# Rows stored, or handed to ``release``, at once.
CHUNK_ROWS = 100_000


def in_buckets(key: str) -> Column:
    """The bucket whose state holds the rows of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def _us(series: pd.Series) -> list[int]:
    return [int(v) for v in series.tolist()]


def _text(v: float) -> str:
    """A double as text that Spark casts back exactly, NaN and infinities included."""
    if v != v:
        return "NaN"
    if v in (float("inf"), float("-inf")):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(float(v))


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _forget_before(rows: list, oldest_us: int) -> None:
    """Drop the rows, sorted by the time they begin with, that are older than ``oldest_us``."""
    n = 0
    while n < len(rows) and rows[n][0] < oldest_us:
        n += 1
    del rows[:n]


class OrderedRelease(StatefulProcessor):
    """Base: hold the rows of a group back, release them in order once the watermark passes.

    Subclasses name the columns they hold (``held``: ``ts_us`` first, then the
    tie-breakers of ``order``; numbers and flags are never null) and implement

    * ``release``: the next rows in order, to output;
    * ``settle``: all rows up to a time have been released, so what waited for that can be
      output or forgotten;
    * ``wake_us``: the time at which ``settle`` has something to do if no more rows come.

    ``carry`` is what they keep from one release to the next: a dict of JSON values.
    """

    held: list[tuple[str, pa.DataType]] = []
    order = ("ts_us", "seq")

    def init(self, handle) -> None:
        self.handle = handle
        self.tables = handle.getMapState("held", "day long, part int", "rows binary")
        # The timer, and for each day the earliest time and the numbers of its tables and rows.
        self.index = handle.getValueState("index", "json string")
        self.carried = handle.getValueState("carry", "json string")
        self.setup(handle)

    def setup(self, handle) -> None:
        pass

    # -- hooks ----------------------------------------------------------
    def arrived(self, key, table: pa.Table) -> pd.DataFrame | None:
        """Output due on arrival, before the rows are released."""
        return None

    def release(self, key, rows: pd.DataFrame, carry: dict) -> pd.DataFrame | None:
        raise NotImplementedError

    def settle(self, key, carry: dict, until_us: int) -> pd.DataFrame | None:
        return None

    def wake_us(self, carry: dict) -> int | None:
        return None

    # -- state ------------------------------------------------------------
    def _load(self, state, empty):
        return json.loads(state.get()[0]) if state.exists() else empty

    def load_carry(self) -> dict:
        return dict(self._load(self.carried, []))

    def save_carry(self, carry: dict) -> None:
        if carry:
            self.carried.update((json.dumps(list(carry.items())),))
        else:
            self.carried.clear()

    def _hold(self, days: dict, table: pa.Table) -> None:
        day_of = pa.array(table["ts_us"].to_numpy() // DAY_US)
        for day in pc.unique(day_of).to_pylist():
            rows = table.filter(pc.equal(day_of, day))
            first, parts, count = days.get(str(day), (None, 0, 0))
            for start in range(0, rows.num_rows, CHUNK_ROWS):
                self.tables.updateValue((day, parts), (_to_bytes(rows.slice(start, CHUNK_ROWS)),))
                parts += 1
            earliest = pc.min(rows["ts_us"]).as_py()
            days[str(day)] = (earliest if first is None else min(first, earliest), parts, count + rows.num_rows)

    def _take(self, days: dict, taken: list[str]) -> pa.Table:
        """The rows of the days ``taken``, removed from the state."""
        tables = []
        for day in taken:
            for part in range(days.pop(day)[1]):
                tables.append(pa.ipc.open_stream(self.tables.getValue((int(day), part))[0]).read_all())
                self.tables.removeKey((int(day), part))
        return pa.concat_tables(tables)

    @staticmethod
    def _reached(days: dict, wm_us: int) -> list[list[str]]:
        """The days with rows to release, in order; days of few rows are taken together."""
        groups, count = [], CHUNK_ROWS
        for day in sorted((d for d, (first, *_) in days.items() if first <= wm_us), key=int):
            count += days[day][2]
            if count > CHUNK_ROWS:
                groups.append([])
                count = days[day][2]
            groups[-1].append(day)
        return groups

    def _schedule(self, days: dict, old_ms: int | None, wake_us: int | None) -> None:
        times = [first for first, *_ in days.values()]
        if wake_us is not None:
            times.append(wake_us)
        at_ms = -(-min(times) // MS) if times else None
        if old_ms != at_ms:
            if old_ms is not None:
                self.handle.deleteTimer(old_ms)
            if at_ms is not None:
                self.handle.registerTimer(at_ms)
        if at_ms is None:
            self.index.clear()
        else:
            self.index.update((json.dumps([at_ms, wake_us, days]),))

    # -- processor --------------------------------------------------------
    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        at_ms, wake_us, days = self._load(self.index, (None, None, {}))
        schema = pa.schema(self.held)
        fresh, count = [], 0

        def hold():
            table = pa.concat_tables(fresh)
            self._hold(days, table)
            return self.arrived(key, table)

        for pdf in rows:
            fresh.append(pa.Table.from_pandas(pdf[schema.names], schema, preserve_index=False))
            count += len(pdf)
            if count >= CHUNK_ROWS:
                out = hold()
                if out is not None:
                    yield out
                fresh, count = [], 0
        if fresh:
            out = hold()
            if out is not None:
                yield out
        self._schedule(days, at_ms, wake_us)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm_us = timerValues.getCurrentWatermarkInMs() * MS
        days = self._load(self.index, (None, None, {}))[2]
        carry = self.load_carry()
        for taken in self._reached(days, wm_us):
            table = self._take(days, taken)
            is_due = pc.less_equal(table["ts_us"], wm_us)
            due = table.filter(is_due).sort_by([(c, "ascending") for c in self.order])
            rest = table.filter(pc.invert(is_due))
            del table
            if rest.num_rows:
                self._hold(days, rest)
            for start in range(0, due.num_rows, CHUNK_ROWS):
                out = self.release(key, due.slice(start, CHUNK_ROWS).to_pandas(), carry)
                if out is not None and len(out):
                    yield out
            out = self.settle(key, carry, min(wm_us, (int(taken[-1]) + 1) * DAY_US - 1))
            if out is not None and len(out):
                yield out
        out = self.settle(key, carry, wm_us)
        if out is not None and len(out):
            yield out
        self.save_carry(carry)
        self._schedule(days, None, self.wake_us(carry))

    def close(self) -> None:
        pass


class FraudSessions(OrderedRelease):
    """Per customer: one-hour spending sessions and a FRAUD_CHECK verdict per order.

    Input columns: customer_id, seq, id, ts_us, value (quantity * price, never null).
    Output: order_seq, order_id, customer_id, running_total (text), check_type,
    validation_result, ts_us. Carried: each customer's last order time and session total.
    """

    held = [
        ("ts_us", pa.int64()),
        ("seq", pa.int64()),
        ("customer_id", pa.int64()),
        ("id", pa.string()),
        ("value", pa.float64()),
    ]
    OUTPUT = (
        "order_seq long, order_id string, customer_id long, running_total string, "
        "check_type string, validation_result string, ts_us long"
    )

    def __init__(self, gap_us: int, limit: float = S.FRAUD_LIMIT):
        self.gap_us = gap_us
        self.limit = limit

    def release(self, key, rows, carry):
        totals = []
        for ts_us, customer, value in zip(rows["ts_us"].tolist(), rows["customer_id"].tolist(), rows["value"].tolist()):
            last = carry.get(customer)
            total = last[1] + value if last is not None and ts_us - last[0] <= self.gap_us else value
            carry[customer] = (ts_us, total)
            totals.append(total)
        return pd.DataFrame(
            {
                "order_seq": rows["seq"],
                "order_id": rows["id"],
                "customer_id": rows["customer_id"],
                "running_total": [_text(t) for t in totals],
                "check_type": S.FRAUD_CHECK,
                # A total that is not a number never fails.
                "validation_result": [S.FAIL if t >= self.limit else S.PASS for t in totals],
                "ts_us": rows["ts_us"],
            }
        )

    def settle(self, key, carry, until_us):
        for customer in [c for c, (last, _) in carry.items() if last + self.gap_us <= until_us]:
            del carry[customer]

    def wake_us(self, carry):
        return min((last + self.gap_us for last, _ in carry.values()), default=None)


class ClosedSessions(OrderedRelease):
    """Per key: sessions of rows at most ``gap`` apart, each emitted once when it closes.

    Input columns: key (text), seq, ts_us, label (text kept from the session's last row),
    value (summed, never null) and hit (counted when 1). A session closes when
    a later row starts a new one or the watermark passes its end plus the gap.
    Output: key, start_us, end_us, rows, total (text), hits, last_label. Carried: the open
    session of each key, in that form.
    """

    held = [
        ("ts_us", pa.int64()),
        ("seq", pa.int64()),
        ("key", pa.string()),
        ("label", pa.string()),
        ("value", pa.float64()),
        ("hit", pa.int64()),
    ]
    OUTPUT = "key string, start_us long, end_us long, rows long, total string, hits long, last_label string"

    def __init__(self, gap_us: int):
        self.gap_us = gap_us

    def _closed(self, sessions: list[tuple]) -> pd.DataFrame:
        names = ["key", "start_us", "end_us", "rows", "total", "hits", "last_label"]
        out = pd.DataFrame(sessions, columns=names)
        return out.assign(total=[_text(s[4]) for s in sessions])

    def release(self, key, rows, carry):
        closed = []
        columns = (rows[c].tolist() for c in ("ts_us", "key", "label", "value", "hit"))
        for ts_us, k, label, value, hit in zip(*columns):
            s = carry.get(k)
            if s is not None and ts_us - s[1] <= self.gap_us:
                carry[k] = (s[0], ts_us, s[2] + 1, s[3] + value, s[4] + hit, label)
            else:
                if s is not None:
                    closed.append((k, *s))
                carry[k] = (ts_us, ts_us, 1, value, hit, label)
        return self._closed(closed)

    def settle(self, key, carry, until_us):
        over = [k for k, s in carry.items() if s[1] + self.gap_us <= until_us]
        return self._closed([(k, *carry.pop(k)) for k in over])

    def wake_us(self, carry):
        return min((s[1] + self.gap_us for s in carry.values()), default=None)


class Reservation(OrderedRelease):
    """Per product: the stock level in force and the durable reservation ledger.

    Input: a union of stock rows (side 0: seq, ts_us, amount: the level, known: whether it
    is in force) and CREATED orders (side 1: seq, ts_us, id, amount: the quantity or 0,
    known: whether there is one), stock first on equal times. Output: one INVENTORY_CHECK
    verdict per order with a level in force. Carried: that level and the units reserved.
    """

    held = [
        ("ts_us", pa.int64()),
        ("side", pa.int32()),
        ("seq", pa.int64()),
        ("id", pa.string()),
        ("amount", pa.int64()),
        ("known", pa.bool_()),
    ]
    order = ("ts_us", "side", "seq")
    OUTPUT = (
        "order_seq long, order_id string, product string, quantity int, stock int, reserved_after long, "
        "check_type string, validation_result string, ts_us long"
    )

    def reserve(self, rows: pd.DataFrame, carry: dict) -> tuple[list, list, list, list]:
        """Positions of the orders that met a level, with that level, the units then reserved and the result."""
        level, reserved = carry.get("level"), carry.get("reserved", 0)
        at, levels, after, passed = [], [], [], []
        columns = (rows[c].tolist() for c in ("side", "amount", "known"))
        for i, (side, amount, known) in enumerate(zip(*columns)):
            if side == 0:
                level = amount if known else None
            elif level is not None:
                ok = level - reserved - amount >= 0
                if ok:
                    reserved += amount
                at.append(i)
                levels.append(level)
                after.append(reserved)
                passed.append(ok)
        carry["level"], carry["reserved"] = level, reserved
        return at, levels, after, passed

    def release(self, key, rows, carry):
        at, levels, after, passed = self.reserve(rows, carry)
        orders = rows.iloc[at]
        return pd.DataFrame(
            {
                "order_seq": orders["seq"],
                "order_id": orders["id"],
                "product": key[0],
                "quantity": orders["amount"].astype("Int32").where(orders["known"]),
                "stock": levels,
                "reserved_after": after,
                "check_type": S.INVENTORY_CHECK,
                "validation_result": [S.PASS if ok else S.FAIL for ok in passed],
                "ts_us": orders["ts_us"],
            }
        )


class Availability(Reservation):
    """The reservation ledger plus the current level, as one availability row per change.

    The current level is the stock row that arrived last (greatest seq); it is
    tracked on arrival, the ledger in event order. Output rows carry a version
    per product so that a table keeps the newest.
    """

    OUTPUT = "product string, stock int, reserved long, present boolean, version long"

    def _row(self, key, carry: dict) -> pd.DataFrame:
        carry["version"] = carry.get("version", 0) + 1
        stock = carry.get("current", (None, None))[1]
        return pd.DataFrame(
            {
                "product": [key[0]],
                "stock": pd.array([stock], dtype="Int32"),
                "reserved": [carry.get("reserved", 0)],
                "present": [stock is not None],
                "version": [carry["version"]],
            }
        )

    def arrived(self, key, table):
        stock = table.filter(pc.equal(table["side"], 0))
        if not stock.num_rows:
            return None
        last = stock.sort_by([("seq", "descending")]).slice(0, 1).to_pylist()[0]
        carry = self.load_carry()
        if "current" in carry and carry["current"][0] >= last["seq"]:
            return None
        carry["current"] = (last["seq"], last["amount"] if last["known"] else None)
        out = self._row(key, carry)
        self.save_carry(carry)
        return out

    def release(self, key, rows, carry):
        at, *_ = self.reserve(rows, carry)
        return self._row(key, carry) if at else None


class QuorumJoin(OrderedRelease):
    """Per order id: five-minute PASS sessions, quorum firings, and their CREATED orders.

    Input: a union of verdicts (side 0: order_id, seq, ts_us, passed) and CREATED order
    records (side 1: order_id, seq, ts_us, and as text customer_id, product, quantity and
    price). Output: one VALIDATED order per (firing, order record) within the window, once
    the later of the two is released. Carried per order id: the last verdict's time, the
    session's PASS count, and the firings and orders that later rows can still match.
    """

    held = [
        ("ts_us", pa.int64()),
        ("side", pa.int32()),
        ("seq", pa.int64()),
        ("order_id", pa.string()),
        ("passed", pa.bool_()),
        ("customer_id", pa.string()),
        ("product", pa.string()),
        ("quantity", pa.string()),
        ("price", pa.string()),
    ]
    order = ("ts_us", "side", "seq")
    OUTPUT = (
        "id string, ts_us long, validation_seq long, passes long, order_seq long, "
        "customer_id string, product string, quantity string, price string"
    )

    def __init__(self, gap_us: int, window_us: int, required: int = S.REQUIRED_PASSES):
        self.gap_us = gap_us
        self.window_us = window_us
        self.required = required

    def release(self, key, rows, carry):
        out = []
        for ts_us, side, seq, order_id, passed, *order in zip(*(rows[name].tolist() for name, _ in self.held)):
            last, passes, fired, orders = carry.get(order_id) or (None, 0, [], [])
            _forget_before(fired, ts_us - self.window_us)
            _forget_before(orders, ts_us - self.window_us)
            if side == 0:
                passes = int(passed) + (passes if last is not None and ts_us - last <= self.gap_us else 0)
                last = ts_us
                if passes >= self.required:
                    out.extend((order_id, ts_us, seq, passes, *o[1:]) for o in orders)
                    fired.append((ts_us, seq, passes))
            else:
                out.extend((order_id, ts_us, *f[1:], seq, *order) for f in fired)
                orders.append((ts_us, seq, *order))
            carry[order_id] = (last, passes, fired, orders)
        names = [c.split()[0] for c in self.OUTPUT.split(", ")]
        return pd.DataFrame(out, columns=names)

    def _end_us(self, state) -> int:
        """The time after which no row can depend on ``state``."""
        last, _, fired, orders = state
        ends = [rows[-1][0] + self.window_us for rows in (fired, orders) if rows]
        return max(ends if last is None else [*ends, last + self.gap_us])

    def settle(self, key, carry, until_us):
        for order_id in [k for k, state in carry.items() if self._end_us(state) <= until_us]:
            del carry[order_id]

    def wake_us(self, carry):
        return min(map(self._end_us, carry.values()), default=None)


class FirstFailure(OrderedRelease):
    """Per order id: the first (FAIL verdict, order record) pair within the window.

    Input: a union of FAIL verdicts (side 0: id, seq, ts_us) and order records of any state
    (side 1: id, seq, ts_us, and as text customer_id, product, quantity and price). Pairs are
    ranked by (later time, verdict seq, order seq); the best pair is final once all rows of its
    time are released, since any pair still to come involves a later row. Each id is emitted
    once. Carried per id: the verdicts and orders that later rows can still match, and its
    best pair.
    """

    held = [
        ("ts_us", pa.int64()),
        ("side", pa.int32()),
        ("seq", pa.int64()),
        ("id", pa.string()),
        ("customer_id", pa.string()),
        ("product", pa.string()),
        ("quantity", pa.string()),
        ("price", pa.string()),
    ]
    order = ("ts_us", "side", "seq")
    OUTPUT = (
        "id string, ts_us long, validation_seq long, order_seq long, "
        "customer_id string, product string, quantity string, price string"
    )

    def __init__(self, window_us: int):
        self.window_us = window_us

    def setup(self, handle) -> None:
        self.done = handle.getMapState("done", "id string", "done boolean")

    def release(self, key, rows, carry):
        for ts_us, side, seq, order_id, *order in zip(*(rows[name].tolist() for name, _ in self.held)):
            fails, orders, best = carry.get(order_id) or ([], [], None)
            if best is not None and best[0] < ts_us:
                continue
            row = (ts_us, seq) if side == 0 else (ts_us, seq, *order)
            _forget_before(fails, ts_us - self.window_us)
            _forget_before(orders, ts_us - self.window_us)
            for other in orders if side == 0 else fails:
                fail, matched = (row, other) if side == 0 else (other, row)
                pair = (ts_us, fail[1], *matched[1:])
                if best is None or pair[:3] < tuple(best[:3]):
                    best = pair
            (fails if side == 0 else orders).append(row)
            carry[order_id] = (fails, orders, best)

    def _end_us(self, state) -> int:
        fails, orders, best = state
        return best[0] if best is not None else max(rows[-1][0] for rows in (fails, orders) if rows) + self.window_us

    def settle(self, key, carry, until_us):
        out = []
        for order_id in [k for k, state in carry.items() if self._end_us(state) <= until_us]:
            best = carry.pop(order_id)[2]
            if best is not None and not self.done.containsKey((order_id,)):
                self.done.updateValue((order_id,), (True,))
                out.append((order_id, *best))
        return pd.DataFrame(out, columns=[c.split()[0] for c in self.OUTPUT.split(", ")])

    def wake_us(self, carry):
        return min(map(self._end_us, carry.values()), default=None)


class RunningMax(StatefulProcessor):
    """Per log partition: the greatest event time seen so far, and late flags.

    Rows of a partition arrive in ``seq`` order across batches; within a batch
    they are sorted by ``seq``. Input: seq, ts_us. Output: seq, partition,
    ts_us, prior_max_us, is_late.
    """

    OUTPUT = "seq long, partition int, ts_us long, prior_max_us long, is_late boolean"

    def __init__(self, allowance_us: int):
        self.allowance_us = allowance_us

    def init(self, handle) -> None:
        self.max_ts = handle.getValueState("max_ts", "ts_us long")

    def handleInputRows(self, key, rows, timerValues):
        frames = [pdf[["seq", "ts_us"]] for pdf in rows]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values("seq", kind="stable")
        current = self.max_ts.get()[0] if self.max_ts.exists() else None
        seqs, times, priors, late = [], [], [], []
        for seq, ts_us in zip(pdf["seq"].tolist(), _us(pdf["ts_us"])):
            seqs.append(int(seq))
            times.append(ts_us)
            priors.append(current)
            late.append(current is not None and ts_us < current - self.allowance_us)
            current = ts_us if current is None else max(current, ts_us)
        self.max_ts.update((current,))
        yield pd.DataFrame(
            {
                "seq": seqs,
                "partition": [key[0]] * len(seqs),
                "ts_us": times,
                "prior_max_us": pd.array(priors, dtype="Int64"),
                "is_late": late,
            }
        )

    def close(self) -> None:
        pass
