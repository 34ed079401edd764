"""Streaming jobs over a folder of the shop's tables.

Each job reads its logs as streams (``sources``, by default the tables of
``tables_dir``), runs in its own working folder below ``spark.checkpoint.dir``
(``root``, to resume an earlier run), and writes its sink there: logs of keyed
JSON records, an outbox, or a table merged batch by batch. With
``finish=True`` the input is treated as bounded and flushed to its end, so the
sink holds the final result; the job returns that sink read back as a batch
DataFrame in its typed form.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException

from orderflow import schemas as S
from orderflow.functions.columns import check_rank
from orderflow.operators import checks, enrich
from orderflow.operators.latest import customers_latest
from orderflow.session import table_path
from orderflow.sources import encode
from orderflow.sources.tables import stream_log
from orderflow.streaming import jobs, rules
from orderflow.streaming.archive import archive_account, archive_batch
from orderflow.streaming.merge import live_rows, merge_latest
from orderflow.streaming.release import Release, run_releases
from orderflow.streaming.runner import JobDirs, close_run, end_input, job_dirs, processor_tasks, run_available

Sources = dict[str, str] | None


def _stream(spark: SparkSession, tables_dir: str, sources: Sources, name: str) -> DataFrame:
    path = (sources or {}).get(name) or table_path(tables_dir, name)
    return stream_log(spark, path, name)


def _run(
    spark: SparkSession,
    dirs: JobDirs,
    build: Callable[[], DataFrame],
    sink: str,
    finish: bool,
    bounded_state: bool,
) -> None:
    """Run ``build()`` into the Parquet log ``sink``; flush held rows when ``finish``."""

    def writer():
        return build().writeStream.format("parquet").outputMode("append")

    if not bounded_state:
        run_available(writer(), dirs, sink)
        return
    _process(spark, dirs, writer, sink, finish)
    if finish:
        close_run(spark, dirs)


def _process(spark: SparkSession, dirs: JobDirs, writer: Callable[[], DataStreamWriter], sink: str, finish: bool) -> None:
    """Process what is there and, when ``finish``, flush the rows that are held back."""
    with processor_tasks(spark):
        run_available(writer(), dirs, sink)
        if finish:
            end_input(spark, dirs)
            run_available(writer(), dirs, sink)


def _release(
    spark: SparkSession,
    dirs: JobDirs,
    logs: dict[str, DataFrame],
    rule: Callable[[Release], DataFrame],
    sink: str,
    finish: bool,
) -> None:
    """Append what ``rule`` makes of each release to ``sink``, one folder per batch; a repeated batch replaces its own."""
    run_releases(
        spark, logs, dirs, lambda r: rule(r).write.mode("overwrite").parquet(f"{sink}/batch={r.batch_id}"), finish
    )


def _release_logs(
    spark: SparkSession,
    tables_dir: str,
    sources: Sources,
    names: list[str],
    dirs: JobDirs,
    rule: Callable[[Release], DataFrame],
    sink: str,
    finish: bool,
) -> None:
    """``_release`` over the named logs, after which a finished run is closed."""
    _release(spark, dirs, {name: _stream(spark, tables_dir, sources, name) for name in names}, rule, sink, finish)
    if finish:
        close_run(spark, dirs)


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(sink).drop("batch")


# -- the three checks, writing the validations log ---------------------------

VERDICT_SINK = (
    "order_seq long, check_type string, key binary, value binary, topic string, timestamp timestamp"
)


VERDICT_JSON = "orderId string, checkType string, validationResult string"


def _verdict_records(verdicts: DataFrame, extra: list[str]) -> DataFrame:
    """Verdicts as validations-log records, with their identity and typed extras alongside."""
    return verdicts.select(
        "order_seq",
        "check_type",
        *extra,
        encode.utf8_bytes("order_id").alias("key"),
        encode.json_value(S.VALIDATION_WIRE).alias("value"),
        F.lit(S.TOPIC_VALIDATIONS).alias("topic"),
        F.col("ts").alias("timestamp"),
    )


def _decoded_verdicts(spark: SparkSession, sink: str, extra_ddl: str = "") -> DataFrame:
    ddl = VERDICT_SINK + (f", {extra_ddl}" if extra_ddl else "")
    rows = _read_sink(spark, sink, ddl)
    body = F.from_json(F.col("value").cast("string"), VERDICT_JSON)
    return rows.withColumn("__v", body)


def details_check_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """ORDER_DETAILS_CHECK verdicts of the order stream, appended to a validations log."""
    dirs = job_dirs(spark, "details-check", root)
    sink = dirs.sink("validations")
    _run(
        spark,
        dirs,
        lambda: _verdict_records(jobs.details_check(_stream(spark, tables_dir, sources, "order_log")), []),
        sink,
        finish,
        bounded_state=False,
    )
    rows = _decoded_verdicts(spark, sink)
    return rows.select(
        "order_seq",
        F.col("__v.orderId").alias("order_id"),
        F.col("__v.checkType").alias("check_type"),
        F.col("__v.validationResult").alias("validation_result"),
        F.col("timestamp").alias("ts"),
    )


def fraud_check_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """FRAUD_CHECK verdicts from per-customer session state, appended to a validations log."""
    dirs = job_dirs(spark, "fraud-check", root)
    sink = dirs.sink("validations")
    _release_logs(
        spark,
        tables_dir,
        sources,
        ["order_log"],
        dirs,
        lambda r: _verdict_records(rules.fraud_check(r), ["customer_id", "running_total"]),
        sink,
        finish,
    )
    rows = _decoded_verdicts(spark, sink, "customer_id long, running_total double")
    return rows.select(
        "order_seq",
        F.col("__v.orderId").alias("order_id"),
        "customer_id",
        "running_total",
        F.col("__v.checkType").alias("check_type"),
        F.col("__v.validationResult").alias("validation_result"),
        F.col("timestamp").alias("ts"),
    )


def inventory_check_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """INVENTORY_CHECK verdicts with a durable reservation ledger, appended to a validations log."""
    dirs = job_dirs(spark, "inventory-check", root)
    sink = dirs.sink("validations")
    _release_logs(
        spark,
        tables_dir,
        sources,
        ["order_log", "stock_log"],
        dirs,
        lambda r: _verdict_records(
            checks.reservation_verdicts(rules.inventory_check(r)), ["product", "stock", "reserved_after"]
        ),
        sink,
        finish,
    )
    rows = _decoded_verdicts(spark, sink, "product string, stock int, reserved_after long")
    return rows.select(
        "order_seq",
        F.col("__v.orderId").alias("order_id"),
        "product",
        "stock",
        "reserved_after",
        F.col("__v.checkType").alias("check_type"),
        F.col("__v.validationResult").alias("validation_result"),
        F.col("timestamp").alias("ts"),
    )


def stream_reserved_stock_history(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """Every change of the reservation ledger, appended to a history table while the inventory check runs."""
    dirs = job_dirs(spark, "reserved-stock-history", root)
    sink = dirs.sink("history")
    _release_logs(
        spark,
        tables_dir,
        sources,
        ["order_log", "stock_log"],
        dirs,
        lambda r: checks.reserved_stock_history(rules.inventory_check(r)),
        sink,
        finish,
    )
    return _read_sink(
        spark, sink, "product string, order_seq long, order_id string, ts timestamp, quantity int, stock int, reserved long"
    )


# -- decisions and failures, appended to the order log -----------------------

ORDER_SINK = "key binary, value binary, topic string, timestamp timestamp"
ORDER_JSON = "id string, customerId long, state string, product string, quantity int, price double"


def _order_records(rows: DataFrame, extra: list[str]) -> DataFrame:
    return rows.select(
        *extra,
        encode.utf8_bytes("id").alias("key"),
        encode.json_value(S.ORDER_WIRE).alias("value"),
        F.lit(S.TOPIC_ORDERS).alias("topic"),
        F.col("ts").alias("timestamp"),
    )


def _decoded_orders(spark: SparkSession, sink: str, extra_ddl: str) -> DataFrame:
    rows = _read_sink(spark, sink, f"{extra_ddl}, {ORDER_SINK}")
    return rows.withColumn("__o", F.from_json(F.col("value").cast("string"), ORDER_JSON))


def _order_columns() -> list:
    return [
        F.col("__o.id").alias("id"),
        F.col("__o.customerId").alias("customer_id"),
        F.col("__o.state").alias("state"),
        F.col("__o.product").alias("product"),
        F.col("__o.quantity").alias("quantity"),
        F.col("__o.price").alias("price"),
        F.col("timestamp").alias("ts"),
    ]


def validation_aggregator_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """VALIDATED orders from the PASS quorum of the verdict stream, appended to the order log."""
    dirs = job_dirs(spark, "validation-aggregator", root)
    sink = dirs.sink("orders")
    _release_logs(
        spark,
        tables_dir,
        sources,
        ["validation_log", "order_log"],
        dirs,
        lambda r: _order_records(rules.validated_orders(r), ["validation_seq", "order_seq", "passes"]),
        sink,
        finish,
    )
    rows = _decoded_orders(spark, sink, "validation_seq long, order_seq long, passes long")
    cols = _order_columns()
    return rows.select("validation_seq", "order_seq", cols[0], cols[1], cols[2], cols[3], cols[4], cols[5], cols[6], "passes")


def _all_verdicts(release: Release) -> DataFrame:
    """The verdicts of the three checks as records of one validations log; those on stock show the reservation."""
    ledger = ["product", "stock", "reserved_after"]
    found = [
        _verdict_records(checks.details_verdicts(release.rows("order_log")), []),
        _verdict_records(rules.fraud_check(release), []),
        _verdict_records(checks.reservation_verdicts(rules.inventory_check(release)), ledger),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def _verdicts(spark: SparkSession, log: str) -> DataFrame:
    """The validations log read as a stream; ``seq`` orders the verdicts of an order record by check."""
    rows = spark.readStream.schema(VERDICT_SINK).parquet(log)
    body = F.from_json(F.col("value").cast("string"), VERDICT_JSON)
    return rows.select(
        F.col("key").cast("string").alias("order_id"),
        (F.col("order_seq") * len(S.CHECK_RANK) + check_rank("check_type")).alias("seq"),
        F.col("timestamp").alias("ts"),
        body.getField("validationResult").alias("validation_result"),
    )


def stream_order_decisions(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """The whole decision flow on streams: checks, their validations log, the quorum, VALIDATED orders.

    Two queries, joined by the validations log: the first appends the verdicts of all
    checks to it and keeps the reservations in its state, the second reads the log and
    appends VALIDATED orders to the order log.
    """
    dirs = job_dirs(spark, "order-decisions", root)
    checked = job_dirs(spark, "checks", dirs.sink("checks"))
    quorum = job_dirs(spark, "quorum", dirs.sink("quorum"))
    validations, decided = dirs.sink("validation_log"), dirs.sink("order_log")

    def decisions(release: Release) -> DataFrame:
        check = F.element_at(F.array(*map(F.lit, S.CHECK_RANK)), (F.col("validation_seq") % len(S.CHECK_RANK) + 1).cast("int"))
        rows = rules.validated_orders(release).withColumn("fired_by_check", check).withColumn(
            "fired_by_seq", F.floor(F.col("validation_seq") / len(S.CHECK_RANK))
        )
        return _order_records(rows, ["fired_by_seq", "fired_by_check", "order_seq"])

    orders, stock = (_stream(spark, tables_dir, sources, log) for log in ("order_log", "stock_log"))
    _release(spark, checked, {"order_log": orders, "stock_log": stock}, _all_verdicts, validations, finish)
    _release(
        spark, quorum, {"validation_log": _verdicts(spark, validations), "order_log": orders}, decisions, decided, finish
    )
    if finish:
        close_run(spark, dirs)
    rows = _decoded_orders(spark, decided, "fired_by_seq long, fired_by_check string, order_seq long")
    return rows.select("fired_by_seq", "fired_by_check", "order_seq", *_order_columns())


def stream_order_failures(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """One FAILED record per order id from the verdict and order streams, appended to the order log."""
    dirs = job_dirs(spark, "order-failures", root)
    sink = dirs.sink("orders")

    def told(batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], "id string")
        records = spark.read.schema("key binary, batch long").parquet(sink)
        return records.where(F.col("batch") < batch_id).select(F.col("key").cast("string").alias("id"))

    _release_logs(
        spark,
        tables_dir,
        sources,
        ["validation_log", "order_log"],
        dirs,
        lambda r: _order_records(rules.first_failures(r, told(r.batch_id)), ["validation_seq", "order_seq"]),
        sink,
        finish,
    )
    rows = _decoded_orders(spark, sink, "validation_seq long, order_seq long")
    c = _order_columns()
    return rows.select(c[0], c[1], c[3], c[4], c[5], c[2], c[6], "validation_seq", "order_seq")


# -- late records -----------------------------------------------------------

LATE_SINK = "seq long, partition int, ts timestamp, prior_max_ts timestamp, is_late boolean"


def stream_late_order_records(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """Late flags of order records, with the running maximum per partition kept across batches."""
    dirs = job_dirs(spark, "late-orders", root)
    sink = dirs.sink("late")
    with processor_tasks(spark):
        _run(
            spark,
            dirs,
            lambda: jobs.late_records(spark, _stream(spark, tables_dir, sources, "order_log"), S.FRAUD_SESSION_GAP),
            sink,
            finish,
            bounded_state=False,
        )
    return _read_sink(spark, sink, LATE_SINK)


# -- session tables ------------------------------------------------------------


def stream_customer_session_spend(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """Closed spending sessions, each written once in its final form."""
    dirs = job_dirs(spark, "customer-sessions", root)
    sink = dirs.sink("sessions")
    _release_logs(spark, tables_dir, sources, ["order_log"], dirs, rules.customer_sessions, sink, finish)
    return _read_sink(
        spark,
        sink,
        "customer_id long, session_start timestamp, session_end timestamp, orders long, total double, last_order_id string",
    )


def stream_validation_pass_counts(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """Closed PASS-count sessions per order id, each written once."""
    dirs = job_dirs(spark, "pass-counts", root)
    sink = dirs.sink("sessions")
    _run(
        spark,
        dirs,
        lambda: jobs.pass_count_sessions(spark, _stream(spark, tables_dir, sources, "validation_log"), dirs),
        sink,
        finish,
        bounded_state=True,
    )
    return _read_sink(
        spark, sink, "order_id string, session_start timestamp, session_end timestamp, records long, passes long"
    )


# -- payments, notifications, enrichment --------------------------------------

PAIR_COLUMNS = [
    "order_seq",
    "payment_seq",
    "order_id",
    "payment_id",
    "customer_id",
    "state",
    "quantity",
    "price",
    "amount",
    "ccy",
    "ts",
]


def stream_orders_with_payments(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """The order-payment interval join on both streams; each pair appended once."""
    dirs = job_dirs(spark, "order-payments", root)
    sink = dirs.sink("pairs")
    _run(
        spark,
        dirs,
        lambda: jobs.payment_pairs(
            _stream(spark, tables_dir, sources, "order_log"), _stream(spark, tables_dir, sources, "payment_log")
        ).select(*PAIR_COLUMNS),
        sink,
        finish,
        bounded_state=False,
    )
    return spark.read.parquet(sink).select(*PAIR_COLUMNS)


def _foreach_batch_run(spark: SparkSession, dirs: JobDirs, stream: DataFrame, handler) -> None:
    writer = stream.writeStream.foreachBatch(handler)
    run_available(writer, dirs)


def notification_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """Outbox rows: paid pairs within a minute plus the current customer, one folder per batch.

    The customer table is read again for every batch, so each batch sees the
    customers as they are then. Writing a batch replaces its own folder, so a
    replayed batch adds no rows.
    """
    dirs = job_dirs(spark, "notification", root)
    outbox = dirs.sink("outbox")
    customers_path = (sources or {}).get("customer_log") or table_path(tables_dir, "customer_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        customers = customers_latest(
            spark.read.schema(S.CUSTOMER_LOG).parquet(customers_path)
        )
        rows = enrich.notifications(batch, customers)
        rows.write.mode("overwrite").parquet(f"{outbox}/batch={batch_id}")

    pairs = jobs.payment_pairs(
        _stream(spark, tables_dir, sources, "order_log"), _stream(spark, tables_dir, sources, "payment_log")
    )
    _foreach_batch_run(spark, dirs, pairs, handle)
    cols = [
        "order_seq",
        "payment_seq",
        "order_id",
        "payment_id",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "level",
        "amount",
        "ccy",
        "ts",
    ]
    return _outbox(spark, outbox, cols)


OUTBOX = (
    "order_seq long, payment_seq long, order_id string, payment_id string, customer_id long, "
    "first_name string, last_name string, email string, level string, amount double, ccy string, ts timestamp"
)


def _outbox(spark: SparkSession, outbox: str, cols: list[str]) -> DataFrame:
    try:
        return spark.read.parquet(outbox).select(*cols)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], OUTBOX).select(*cols)


ENRICHED_JSON = "id string, customerId long, customerLevel string"


def enrichment_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """Every order record tagged with its customer's current level, appended to the enriched log."""
    dirs = job_dirs(spark, "enrichment", root)
    log = dirs.sink("orders-enriched")
    customers_path = (sources or {}).get("customer_log") or table_path(tables_dir, "customer_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        customers = customers_latest(spark.read.schema(S.CUSTOMER_LOG).parquet(customers_path))
        records = encode.encode_enriched(enrich.enrich_orders(batch, customers))
        records.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    _foreach_batch_run(spark, dirs, _stream(spark, tables_dir, sources, "order_log"), handle)
    rows = spark.read.parquet(log)
    body = F.from_json(F.col("value").cast("string"), ENRICHED_JSON)
    return rows.select(
        "order_seq",
        body.getField("id").alias("id"),
        body.getField("customerId").alias("customer_id"),
        body.getField("customerLevel").alias("customer_level"),
    )


def record_log_archive_job(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """The raw topics landed in typed tables by day; returns the account of every topic and partition.

    A record that comes again is archived once, however much later. Nothing is held back,
    so a run can always be resumed with more data.
    """
    dirs = job_dirs(spark, "record-archive", root)
    archive = dirs.sink("archive")
    _foreach_batch_run(
        spark, dirs, _stream(spark, tables_dir, sources, "record_log"), lambda batch, batch_id: archive_batch(batch, batch_id, archive)
    )
    return archive_account(spark, archive)


# -- merged tables -----------------------------------------------------------


def customer_table_merge(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """The current-customer table, kept up to date by merging changelog batches."""
    dirs = job_dirs(spark, "customer-table", root)
    target = dirs.sink("customers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target, "id", F.col("deleted"))

    _foreach_batch_run(spark, dirs, _stream(spark, tables_dir, sources, "customer_log"), handle)
    return live_rows(spark, target).select(
        "id", "first_name", "last_name", "email", "address", "level", "ts", "seq"
    )


def stock_table_merge(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """The current stock table, kept up to date by merging stock changelog batches."""
    dirs = job_dirs(spark, "stock-table", root)
    target = dirs.sink("stock")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target, "product", F.col("deleted") | F.col("stock").isNull())

    _foreach_batch_run(spark, dirs, _stream(spark, tables_dir, sources, "stock_log"), handle)
    return live_rows(spark, target).select("product", "stock", "ts", "seq")


def stream_available_stock(
    spark: SparkSession, tables_dir: str, root: str | None = None, sources: Sources = None, finish: bool = True
) -> DataFrame:
    """Availability per product, upserted into a table as the order and stock streams move."""
    dirs = job_dirs(spark, "available-stock", root)
    target = dirs.sink("availability")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumnRenamed("version", "seq")
        merge_latest(rows, target, "product", ~F.col("present"), buckets=8)

    def build() -> DataFrame:
        return jobs.availability(
            spark,
            _stream(spark, tables_dir, sources, "order_log"),
            _stream(spark, tables_dir, sources, "stock_log"),
            dirs,
        )

    with processor_tasks(spark):
        _foreach_batch_run(spark, dirs, build(), handle)
        if finish:
            end_input(spark, dirs)
            _foreach_batch_run(spark, dirs, build(), handle)
    if finish:
        close_run(spark, dirs)
    table = live_rows(spark, target)
    return table.select(
        "product", "stock", "reserved", (F.col("stock") - F.col("reserved")).alias("available")
    )
