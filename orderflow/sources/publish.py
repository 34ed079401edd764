"""Publishing one run's rows to several logs: readers see all of them or none.

A log is a folder of Parquet files below a common root. A run writes its rows to folders of
its own in each log, and then adds one row to the ``commits`` log, which makes them count.
``published`` reads a log by that record, so it never shows a run that is under way or has
crashed. A run that has a name is published once: running it again returns the rows as they
were written and adds none. What a crashed run has left behind stays unread; each attempt
writes to new folders, and nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "run string, attempt string, at timestamp"


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """The attempt that counts for each run: the first to be recorded."""
    rows = read_if_any(spark, f"{root}/commits", COMMITS)
    return rows.groupBy("run").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))


class Publication:
    """One attempt of a run at writing to the logs below ``root``."""

    def __init__(self, spark: SparkSession, root: str, run: str, attempt: str):
        self.spark, self.root, self.run, self.attempt = spark, root, run, attempt

    def _folder(self, log: str) -> str:
        return f"{self.root}/{log}/batch={quote(self.run, safe='')}/attempt={self.attempt}"

    def append(self, rows: DataFrame, log: str) -> DataFrame:
        """Writes ``rows`` to ``log``; returns what this attempt has written there."""
        rows.write.mode("append").parquet(self._folder(log))
        return self.written(log)

    def written(self, log: str) -> DataFrame:
        return self.spark.read.parquet(self._folder(log))

    def commit(self) -> None:
        row = self.spark.range(1).select(F.lit(self.run).alias("run"), F.lit(self.attempt).alias("attempt"), F.now().alias("at"))
        row.write.mode("append").parquet(f"{self.root}/commits")


def publish(spark: SparkSession, root: str, run: str | None, write: Callable[[Publication], object], result: str) -> DataFrame:
    """The rows of the log ``result`` that ``write`` appends, all logs' rows being committed together.

    If the run called ``run`` has been committed before, nothing is written.
    """
    name = run or uuid.uuid4().hex

    def committed() -> list:
        return _commits(spark, root).where(F.col("run") == name).collect() if run else []

    done = committed()
    if not done:
        attempt = Publication(spark, root, name, f"a-{uuid.uuid4().hex}")
        write(attempt)
        attempt.commit()
        done = committed()
        if not done:
            return attempt.written(result)
    return Publication(spark, root, name, done[0]["attempt"]).written(result)


def published(spark: SparkSession, root: str, log: str, schema: str | None = None) -> DataFrame:
    """All committed rows of ``log``, with the ``batch`` and ``attempt`` that wrote them.

    With a ``schema`` only its columns are read, and a log that nobody has written to yet has no rows.
    """
    path = f"{root}/{log}"
    rows = read_if_any(spark, path, f"{schema}, batch string, attempt string") if schema else spark.read.parquet(path)
    return rows.join(_commits(spark, root).select("attempt"), "attempt", "left_semi")
