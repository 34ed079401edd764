"""Micro-batches released in event order, for jobs that handle them with batch operators.

Rows reach a job in arrival order, but its rules are defined in event order. Every
micro-batch therefore lands its rows in a table of pending rows first, one folder for
each log. Then it releases the rows that no earlier row can precede any more: those up
to the latest time of the slowest log, less a lateness allowance. The job computes its
output from the released rows and from the small tables that it kept after the release
before, with the same distributed operators as the batch jobs.

Pending rows and kept tables lie in two folders that take turns. A batch reads the
folder of the batch before and replaces the other one, so a batch that was cut off can
be repeated and gives the same rows.
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.functions.columns import interval_micros, micros
from orderflow.streaming.runner import DEFAULT_ALLOWANCE, JobDirs, control_stream, end_input, run_available

# Before and after all event times (years 1 and 2999).
START_US = -62_135_596_800_000_000
END_US = 32_472_144_000_000_000

END_OF_INPUT = "end_of_input"
PROGRESS = "log string, latest_us long"


@dataclass(frozen=True)
class Release:
    """The rows of one micro-batch's release: later than ``since_us``, up to ``until_us``."""

    spark: SparkSession
    state: str
    batch_id: int
    schemas: dict[str, StructType]
    since_us: int = START_US
    until_us: int = START_US

    def path(self, name: str, batches_ago: int = 0) -> str:
        return os.path.join(self.state, str((self.batch_id - batches_ago) % 2), name)

    def rows(self, log: str) -> DataFrame:
        """The released rows of a log."""
        pending = self.spark.read.schema(self.schemas[log]).parquet(os.path.join(self.path("pending"), f"log={log}"))
        return pending.where((F.col("ts") > at(self.since_us)) & (F.col("ts") <= at(self.until_us)))

    def kept(self, name: str, schema: str | StructType) -> DataFrame:
        """The table that the release before kept under this name; empty at first."""
        if self.batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, 1))

    def keep(self, name: str, rows: DataFrame) -> None:
        """Keep a table for the next release. After the end of the input nothing can follow, so it stays empty."""
        if self.until_us == END_US:
            rows = self.spark.createDataFrame([], rows.schema)
        rows.write.mode("overwrite").parquet(self.path(name))


def at(us: int) -> Column:
    return F.timestamp_micros(F.lit(us))


def _released_until(latest: dict[str, int], logs: list[str], allowance: str) -> int:
    if END_OF_INPUT in latest:
        return END_US
    if any(log not in latest for log in logs):
        return START_US
    return max(START_US, min(latest[log] for log in logs) - interval_micros(allowance))


def _land(release: Release, batch: DataFrame) -> None:
    """Write the rows that arrived, and those still pending, to this batch's folder."""
    batch.write.mode("overwrite").partitionBy("log").parquet(release.path("pending"))
    for log, schema in release.schemas.items():
        folder = f"log={log}"
        target = os.path.join(release.path("pending"), folder)
        if release.batch_id == 0:
            waiting = release.spark.createDataFrame([], schema)
        else:
            before = release.spark.read.schema(schema).parquet(os.path.join(release.path("pending", 1), folder))
            waiting = before.where(F.col("ts") > at(release.since_us))
        waiting.write.mode("append").parquet(target)


def run_releases(
    spark: SparkSession,
    logs: dict[str, DataFrame],
    dirs: JobDirs,
    handle: Callable[[Release], None],
    finish: bool,
    allowance: str = DEFAULT_ALLOWANCE,
) -> None:
    """Process what is available in the streams ``logs``, calling ``handle`` with each release.

    With ``finish`` the input ends there, and nothing stays pending. ``handle`` must replace what it
    wrote for the same ``batch_id`` before. Warns of rows that came later than the allowance.
    """
    schemas = {name: log.schema for name, log in logs.items()}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        release = Release(spark, dirs.sink("state"), batch_id, schemas)
        latest = {r["log"]: r["latest_us"] for r in release.kept("progress", PROGRESS).collect()}
        since_us = _released_until(latest, list(logs), allowance)
        release = Release(spark, release.state, batch_id, schemas, since_us)
        _land(release, batch)
        landed = spark.read.schema("ts timestamp, log string").parquet(release.path("pending"))
        is_late = F.col("ts") <= at(since_us)
        late = 0
        for r in landed.groupBy("log").agg(F.max(micros("ts")).alias("us"), F.count_if(is_late).alias("late")).collect():
            if r["us"] is not None:
                latest[r["log"]] = max(r["us"], latest.get(r["log"], r["us"]))
            late += r["late"] if r["log"] in logs else 0
        if late:
            warnings.warn(f"the run in {dirs.root} left out {late} rows that came later than its lateness allowance", stacklevel=2)
        spark.createDataFrame(list(latest.items()), PROGRESS).write.mode("overwrite").parquet(release.path("progress"))
        handle(Release(spark, release.state, batch_id, schemas, since_us, _released_until(latest, list(logs), allowance)))

    if finish:
        end_input(spark, dirs)
    control = control_stream(spark, dirs).where(END_OF_INPUT).select("ts", F.lit(END_OF_INPUT).alias("log"))
    named = [log.withColumn("log", F.lit(name)) for name, log in logs.items()]
    arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*named, control])
    run_available(arriving.writeStream.foreachBatch(on_batch), dirs)
