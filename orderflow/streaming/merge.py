"""Keeping a current-state table up to date from changelog batches.

The target is a Parquet table partitioned by a hash bucket of the key. Each
batch keeps its winning row per key (greatest ``seq``), reads only the buckets
it touches, merges them by the same rule and overwrites just those buckets.
Winning tombstones stay in the table, marked ``deleted``: a later-arriving row
with a smaller ``seq`` must not bring a deleted key back. Replaying a batch
produces the same buckets, so the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderflow.operators.latest import latest_rows
from orderflow.session import work_root

DEFAULT_BUCKETS = 64


def _read_target(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_latest(
    batch: DataFrame,
    target: str,
    key: str,
    gone: F.Column,
    order: str = "seq",
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge one changelog batch into the table at ``target``.

    ``gone`` marks rows that remove their key; they are stored with
    ``deleted = true``.
    """
    spark = batch.sparkSession
    work_root(spark)
    rows = batch.withColumn("deleted", F.coalesce(gone, F.lit(False)))
    winners = latest_rows(rows.where(F.col(key).isNotNull()), key, order).withColumn(
        "bucket", F.pmod(F.hash(F.col(key)), F.lit(buckets))
    )
    # The batch may come from a stateful query: each further use of it would run that batch again.
    winners = winners.checkpoint(eager=True)
    # At most ``buckets`` values: safe to bring to the driver for partition pruning.
    touched = [r["bucket"] for r in winners.select("bucket").distinct().collect()]
    if not touched:
        return
    current = _read_target(spark, target)
    if current is not None:
        current = current.where(F.col("bucket").isin(touched)).select(*winners.columns)
        winners = latest_rows(current.unionByName(winners), key, order)
    merged = winners.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(target)
    )


def live_rows(spark: SparkSession, target: str) -> DataFrame:
    """The table's live rows (tombstones and the bucket column removed)."""
    table = spark.read.parquet(target)
    return table.where(~F.col("deleted")).drop("bucket", "deleted")
