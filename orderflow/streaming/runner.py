"""Running streaming jobs: working folders, triggers and the end of a bounded input.

Every job run owns one folder below the shared working root
(``spark.checkpoint.dir``): its checkpoint, its sinks and a control folder.
Jobs that order rows by event time hold rows until the watermark passes them,
so that their output does not depend on arrival order. On a live log time moves
on by itself; on a bounded log (a replay, a backfill) the last rows would stay
held forever. ``end_input`` therefore writes an end-of-input marker into the
job's control stream: a record that only carries a time beyond all data. It
moves the watermark past everything, like the final watermark of a bounded
source, and is removed before any business logic sees it.
"""

from __future__ import annotations

import datetime
import os
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from orderflow.session import fresh_dir

# Generous default lateness allowance: a record may arrive this long after
# records with later event times and still be taken into account.
DEFAULT_ALLOWANCE = "4 days"

# Event time of the end-of-input marker: beyond any real record.
END_OF_INPUT_TS = datetime.datetime(2999, 1, 1)
CONTROL_SCHEMA = "ts timestamp, end_of_input boolean"

# Tasks of a stateful processor for each core of the cluster.
TASKS_PER_CORE = 2

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class JobDirs:
    """Folders of one job run."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    @property
    def closed(self) -> str:
        return os.path.join(self.root, "closed")

    def sink(self, name: str = "sink") -> str:
        return os.path.join(self.root, name)


def _is_table(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(CONTROL_SCHEMA).parquet(path).limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def job_dirs(spark: SparkSession, name: str, root: str | None = None) -> JobDirs:
    """Folders for a run: ``root`` names the run (the same root resumes it), else a fresh one.

    A run whose input was declared ended and flushed takes no more data: its
    watermark is past everything, so new records would be lost. Resuming it is an
    error; a run that stopped during the flush can still complete it.
    """
    dirs = JobDirs(root or fresh_dir(spark, name))
    if _is_table(spark, dirs.closed):
        raise ValueError(f"the run in {dirs.root} is finished; start a new one, or run with finish=False to add data later")
    if not _is_table(spark, dirs.control):
        spark.createDataFrame([], CONTROL_SCHEMA).write.mode("overwrite").parquet(dirs.control)
    return dirs


def close_run(spark: SparkSession, dirs: JobDirs) -> None:
    """Record that the end-of-input flush is complete."""
    spark.createDataFrame([], CONTROL_SCHEMA).write.parquet(dirs.closed)


def use_rocksdb(spark: SparkSession) -> None:
    """Keyed state lives in RocksDB (required by the stateful processors)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


@contextmanager
def processor_tasks(spark: SparkSession) -> Iterator[None]:
    """Start queries with stateful processors in here: their state is split for the cores there are.

    Every task of a processor starts a Python worker and opens its part of the state in
    each micro-batch, which takes about a second however few rows it has. A checkpoint
    keeps the number that its query began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def control_stream(spark: SparkSession, dirs: JobDirs) -> DataFrame:
    return spark.readStream.schema(CONTROL_SCHEMA).parquet(dirs.control)


def with_end_of_input(
    spark: SparkSession,
    logs: list[DataFrame],
    dirs: JobDirs,
    allowance: str = DEFAULT_ALLOWANCE,
    ts: str = "ts",
) -> DataFrame:
    """The union of ``logs``, each with a watermark of its own, driven also by the job's end-of-input marker.

    Spark then goes by the slowest log, so a log that is read ahead makes no rows of
    the others late.

    Business filters belong on ``logs`` before this call: the marker must reach
    the watermark, and Catalyst moves filters that do not touch the event time
    below it. The marker is dropped right after the watermark by a filter on the
    event time, which therefore stays above it.
    """
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")

    def marked(log: DataFrame) -> DataFrame:
        control = control_stream(spark, dirs).select(
            F.col("ts").alias(ts), F.col("end_of_input").alias("__end_of_input")
        )
        rows = log.withColumn("__end_of_input", F.lit(False)).unionByName(control, allowMissingColumns=True)
        timed = rows.withWatermark(ts, allowance)
        return timed.where(~(F.col("__end_of_input") & F.col(ts).isNotNull())).drop("__end_of_input")

    return reduce(DataFrame.unionByName, map(marked, logs))


def end_input(spark: SparkSession, dirs: JobDirs) -> None:
    """Mark the end of a bounded input: the next run flushes everything held back."""
    marker = spark.createDataFrame([(END_OF_INPUT_TS, True)], CONTROL_SCHEMA)
    marker.write.mode("append").parquet(dirs.control)


def run_available(writer: DataStreamWriter, dirs: JobDirs, path: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop (the job can resume later). Warns of rows that came too late."""
    writer = writer.option("checkpointLocation", dirs.checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    late = sum(op.numRowsDroppedByWatermark for batch in query.recentProgress for op in batch.stateOperators)
    if late:
        warnings.warn(f"the run in {dirs.root} left out {late} rows that came later than its lateness allowance", stacklevel=2)
    return query
