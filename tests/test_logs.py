"""What the batch jobs append to their logs, and which records the decoders refuse."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.plans import batch
from orderflow.sources.publish import publish, published
from orderflow.sources.records import decode, quarantine
from tests.compare import assert_same_frames

ORDER = {"id": "a", "customerId": 1, "state": "CREATED", "product": "JUMPERS", "quantity": 2, "price": 3.5}


def test_submitted_orders_are_in_the_log(spark, small, tmp_path):
    batch.submit_orders(spark, small, str(tmp_path))
    batch.submit_orders(spark, small, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "orders"))
    assert written.select("batch").distinct().count() == 2
    first = written.where(written.batch == written.first()["batch"]).collect()
    expected = {r["seq"]: r for r in spark.read.parquet(f"{small}/order_log.parquet").collect()}
    assert len(first) == len(expected)
    for row in first:
        value, source = json.loads(row["value"]), expected[row["source_seq"]]
        assert bytes(row["key"]).decode() == source["id"] == value["id"]
        assert (value["customerId"], value["state"], value["product"], value["quantity"]) == (
            source["customer_id"], source["state"], source["product"], source["quantity"]
        )


def test_a_crashed_run_is_not_read_and_can_be_repeated(spark, tmp_path):
    """The run writes to one log and crashes; repeated, it counts once in both logs."""
    root = str(tmp_path)

    def write(out, crash):
        out.append(spark.range(3), "first")
        if crash:
            raise RuntimeError("made up for the test")
        out.append(spark.range(5), "second")

    publish(spark, root, "sunday", lambda out: write(out, False), "second")
    with pytest.raises(RuntimeError):
        publish(spark, root, "monday", lambda out: write(out, True), "second")
    assert published(spark, root, "first").count() == 3
    for _ in range(2):
        assert publish(spark, root, "monday", lambda out: write(out, False), "second").count() == 5
        assert [published(spark, root, log).count() for log in ("first", "second")] == [6, 10]


def test_repeated_notifications_change_no_log(spark, small, tmp_path):
    root = str(tmp_path)
    logs = ["validation_log", "reservation_log", "reserved_stock", "order_log", "outbox"]
    first = batch.notification_after_decisions(spark, small, root, "monday")
    before = [spark.read.parquet(f"{root}/{log}").count() for log in logs]
    again = batch.notification_after_decisions(spark, small, root, "monday")
    assert before == [spark.read.parquet(f"{root}/{log}").count() for log in logs]
    assert first.count() == again.count() == before[-1] > 0


def test_decisions_follow_from_the_logged_verdicts(spark, small, tmp_path):
    """The quorum, worked out in plain Python from the verdicts in the log."""
    decided = batch.order_decision(spark, small, str(tmp_path)).collect()
    rank = {S.DETAILS_CHECK: 0, S.FRAUD_CHECK: 1, S.INVENTORY_CHECK: 2}
    by_order = {}
    for v in spark.read.parquet(str(tmp_path / "validation_log")).collect():
        by_order.setdefault(v["order_id"], []).append((v["ts"], v["order_seq"], rank[v["check_type"]], v))
    created = {}
    for o in spark.read.parquet(f"{small}/order_log.parquet").where("state = 'CREATED'").collect():
        created.setdefault(o["id"], []).append(o)
    expected = set()
    for order_id, verdicts in by_order.items():
        passes, before = 0, None
        for ts, seq, _, v in sorted(verdicts, key=lambda x: x[:3]):
            if before is None or (ts - before).total_seconds() > 300:
                passes = 0
            before = ts
            passes += v["validation_result"] == S.PASS
            if passes >= 3:
                expected |= {
                    (seq, v["check_type"], o["seq"], max(ts, o["ts"]))
                    for o in created[order_id]
                    if abs((o["ts"] - ts).total_seconds()) <= 300
                }
    assert expected
    assert {(r["fired_by_seq"], r["fired_by_check"], r["order_seq"], r["ts"]) for r in decided} == expected
    assert len(decided) == len(expected) == spark.read.parquet(str(tmp_path / "order_log")).count()
    ledger = {r["product"]: r["reserved"] for r in spark.read.parquet(str(tmp_path / "reserved_stock")).collect()}
    reserved = {}
    for r in spark.read.parquet(str(tmp_path / "reservation_log")).where("validation_result = 'PASS'").collect():
        reserved[r["product"]] = reserved.get(r["product"], 0) + (r["quantity"] or 0)
    assert ledger == reserved


def test_order_decoder_is_strict(spark):
    """Made-up records: each bad one is refused with a reason, none is lost."""
    good = [json.dumps(ORDER), json.dumps(ORDER | {"extra": [1]}) + " \n"]
    bad = [json.dumps(ORDER | change) for change in ({"id": 5}, {"id": {"a": 1}}, {"quantity": "2"}, {"product": "HATS"}, {"price": "NaN"})]
    bad += [json.dumps(ORDER | {"price": float("inf")})]
    bad += [json.dumps(ORDER) + tail for tail in (" x", "]", "}", ", {}", ", 0]")] + [json.dumps(ORDER)[:-3], "[]", None]
    rows = [(b"k", v and v.encode(), "orders", 0, i, None) for i, v in enumerate(good + bad)]
    log = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    assert [r["offset"] for r in decode(log, "orders").orderBy("offset").collect()] == [0, 1]
    refused = quarantine(log, "orders").orderBy("offset").collect()
    assert [r["offset"] for r in refused] == list(range(2, len(rows)))
    assert all(r["reason"] for r in refused)


def test_each_raw_record_is_decoded_or_in_quarantine(spark, small, tmp_path):
    jobs = [batch.decode_orders, batch.decode_payments, batch.decode_customers, batch.decode_validations, batch.decode_stock]
    decoded = sum(job(spark, small, str(tmp_path)).count() for job in jobs)
    kept_aside = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert decoded + kept_aside == spark.read.parquet(f"{small}/record_log.parquet").count()
    assert kept_aside == batch.record_log_rejects(spark, small).count() > 0


def test_customer_keys(spark):
    """Decimal text and 8-byte numbers are ids; text that ends in a line feed is neither unless it has 8 bytes."""
    keys = [b"12", b"-3", (7).to_bytes(8, "big"), b"12\n", b"1234567\n", None]
    log = spark.createDataFrame(
        [(key, None, "customers", 0, i, None) for i, key in enumerate(keys)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert {r["offset"]: r["customer_id"] for r in decode(log, "customers").collect()} == {
        0: 12, 1: -3, 2: 7, 4: int.from_bytes(b"1234567\n", "big")
    }


def test_replay_equals_the_typed_jobs(spark, small, tmp_path):
    """The replayed record log gives what the batch jobs give for its decoded records, numbered in log order."""
    tables, logs = str(tmp_path / "tables"), str(tmp_path / "logs")
    got = batch.record_log_replay(spark, small, logs, "first")
    assert got.count() == batch.record_log_replay(spark, small, logs, "first").count()
    log = spark.read.parquet(f"{small}/record_log.parquet").dropDuplicates(["topic", "partition", "offset"])
    by_place = F.struct("partition", "offset")
    for topic, name in (("orders", "order_log"), ("warehouse-inventory", "stock_log"), ("customers", "customer_log")):
        rows = decode(log, topic).withColumn("seq", F.row_number().over(Window.orderBy("ts", by_place)).cast("long"))
        if name == "customer_log":
            rows = rows.withColumnRenamed("customer_id", "id")
        rows.write.parquet(f"{tables}/{name}.parquet")
    places = spark.read.parquet(f"{tables}/order_log.parquet").select("partition", "offset", F.col("seq").alias("order_seq"))

    def rows(topic, *columns):
        return got.where(F.col("topic") == topic).join(places, ["partition", "offset"]).select("order_seq", "order_id", *columns, "ts")

    assert_same_frames(rows("order-validations", "check_type", "validation_result"), batch.order_validations(spark, tables))
    decided = batch.order_decision(spark, tables).select("order_seq", F.col("id").alias("order_id"), "ts")
    assert_same_frames(rows("orders"), decided)
    enriched = batch.enrichment_after_decisions(spark, tables).withColumnRenamed("id", "order_id")
    columns = ["order_seq", "order_id", "customer_id", "customer_level"]
    assert_same_frames(rows("orders-enriched", *columns[2:]).select(columns), enriched.select(columns))
    for topic in ("order-validations", "orders", "orders-enriched"):
        records = spark.read.parquet(f"{logs}/{topic}")
        assert records.count() == got.where(F.col("topic") == topic).count() > 0
        assert records.where("key is null or value is null").isEmpty()


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_recovered_verdicts(spark, request, tables, tmp_path):
    """Nothing that is recorded is published again, and a second run finds nothing left to publish."""
    tables = request.getfixturevalue(tables)
    log = spark.read.parquet(f"{tables}/validation_log.parquet").collect()
    known = {(v["order_id"], v["check_type"]) for v in log}
    missing = [v for v in batch.order_validations(spark, tables).collect() if (v["order_id"], v["check_type"]) not in known]
    orders = [o for o in spark.read.parquet(f"{tables}/order_log.parquet").collect() if o["state"] == "CREATED"]

    def validated(verdicts):
        """The earliest time at which each order record is validated."""
        found, own = {}, {}
        for v in sorted(verdicts, key=lambda v: v["ts"]):
            own.setdefault(v["order_id"], []).append(v)
        for o in orders:
            passes, before = 0, None
            for v in own.get(o["id"], []):
                passes = 0 if before is None or (v["ts"] - before).total_seconds() > 300 else passes
                before, passes = v["ts"], passes + (v["validation_result"] == S.PASS)
                if passes >= 3 and abs((v["ts"] - o["ts"]).total_seconds()) <= 300:
                    found[o["seq"]] = min(found.get(o["seq"], max(v["ts"], o["ts"])), max(v["ts"], o["ts"]))
        return found

    alone, together = validated(log), validated(log + missing)
    want = {("order-validations", v["order_seq"], v["check_type"]): (v["validation_result"], None, v["ts"]) for v in missing}
    want |= {("orders", seq, None): (None, "VALIDATED", ts) for seq, ts in together.items() if seq not in alone}
    got = batch.verdict_recovery(spark, tables, str(tmp_path)).collect()
    assert {(r["topic"], r["order_seq"], r["check_type"]): (r["validation_result"], r["state"], r["ts"]) for r in got} == want
    assert len(got) == len(want) > len(missing) > 0
    assert batch.verdict_recovery(spark, tables, str(tmp_path)).count() == 0
