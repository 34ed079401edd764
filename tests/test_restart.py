"""Streaming jobs stopped mid-input and resumed from their checkpoint lose and repeat nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderflow.plans import batch, streams
from orderflow.session import fresh_dir
from orderflow.sources.tables import read_log
from tests.compare import assert_same_frames

JOBS = {
    "fraud_check_job": (streams.fraud_check_job, batch.fraud_check),
    "inventory_check_job": (streams.inventory_check_job, batch.inventory_check),
    "stream_order_decisions": (streams.stream_order_decisions, batch.order_decision),
    "stream_reserved_stock_history": (streams.stream_reserved_stock_history, batch.reserved_stock_history),
    "stream_late_order_records": (streams.stream_late_order_records, batch.late_order_records),
}


def _write_part(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


@pytest.fixture(autouse=True, scope="module")
def few_state_stores(spark):
    """Each partition of each micro-batch starts a Python worker, so two partitions do for small logs."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_resume_after_stop(spark, small, name):
    stream_job, batch_job = JOBS[name]
    base = fresh_dir(spark, "restart-input")
    orders_dir, stock_dir = os.path.join(base, "orders"), os.path.join(base, "stock")
    orders = read_log(spark, small, "order_log")
    stock = read_log(spark, small, "stock_log")
    # The logs arrive in three parts: the order log in arrival (seq) order, the
    # stock log up to the latest order time of each part, so that neither log
    # runs days ahead of the other.
    cut1, cut2 = 300, 700
    parts = [F.col("seq") <= cut1, (F.col("seq") > cut1) & (F.col("seq") <= cut2), F.col("seq") > cut2]
    bounds = [orders.where(c).agg(F.max("ts")).first()[0] for c in parts[:2]]
    stock_parts = [
        F.col("ts") <= F.lit(bounds[0]),
        (F.col("ts") > F.lit(bounds[0])) & (F.col("ts") <= F.lit(bounds[1])),
        F.col("ts") > F.lit(bounds[1]),
    ]
    sources = {"order_log": orders_dir, "stock_log": stock_dir}
    root = fresh_dir(spark, f"restart-{name}")
    for i, cond in enumerate(parts):
        _write_part(orders.where(cond), orders_dir, i)
        _write_part(stock.where(stock_parts[i]), stock_dir, i)
        last = i == len(parts) - 1
        result = stream_job(spark, small, root=root, sources=sources, finish=last)
    assert_same_frames(result, batch_job(spark, small))


TWO_LOGS = {
    "inventory_check_job": (streams.inventory_check_job, batch.inventory_check, "stock_log"),
    "validation_aggregator_job": (streams.validation_aggregator_job, batch.validation_aggregation, "validation_log"),
    "stream_order_failures": (streams.stream_order_failures, batch.orders_failed, "validation_log"),
    "stream_available_stock": (streams.stream_available_stock, batch.available_stock, "stock_log"),
}


@pytest.mark.parametrize("ahead", ["orders", "other"])
@pytest.mark.parametrize("name", sorted(TWO_LOGS))
def test_one_log_read_ahead(spark, small, name, ahead):
    """One log is read whole while only half of the other has arrived; nothing of the other half is lost."""
    stream_job, batch_job, other = TWO_LOGS[name]
    base = fresh_dir(spark, "ahead-input")
    whole, halved = ("order_log", other) if ahead == "orders" else (other, "order_log")
    sources = {log: os.path.join(base, log) for log in (whole, halved)}
    _write_part(read_log(spark, small, whole), sources[whole], 0)
    rows = read_log(spark, small, halved)
    middle = rows.approxQuantile("seq", [0.5], 0.01)[0]
    root = fresh_dir(spark, f"ahead-{name}")
    _write_part(rows.where(F.col("seq") <= middle), sources[halved], 0)
    stream_job(spark, small, root=root, sources=sources, finish=False)
    _write_part(rows.where(F.col("seq") > middle), sources[halved], 1)
    assert_same_frames(stream_job(spark, small, root=root, sources=sources), batch_job(spark, small))


def test_finished_run_takes_no_more_data(spark, small):
    root = fresh_dir(spark, "finished")
    streams.fraud_check_job(spark, small, root=root)
    with pytest.raises(ValueError, match="finished"):
        streams.fraud_check_job(spark, small, root=root)
