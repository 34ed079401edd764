"""Landing the raw topics in typed tables, with every offset accounted for.

Below one folder lie a table for each topic, the ``quarantine`` and the ``places``: one
row for each record that arrived, with its topic, partition and offset. Each micro-batch
writes partitions of its own, so replaying it overwrites them with the same rows. A
record that comes again is found in ``places``, of which only the ranges of offsets
that the batch touches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import work_root
from orderflow.sources import records
from orderflow.sources.publish import read_if_any

RANGE_BITS = 20  # offsets are looked up in ranges of about a million
PLACE = ["topic", "partition", "offset"]
PLACES = "topic string, partition int, offset long, arrived long, known boolean, range long, batch long"
FAULTS = "topic string, partition int, offset long, reason string, day date, batch long"


def _write(rows: DataFrame, path: str, *parts: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def archive_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Adds the records of one micro-batch that no earlier one has brought to the tables below ``root``."""
    spark = batch.sparkSession
    work_root(spark)
    arrived = (
        batch.groupBy(*PLACE)
        .agg(F.count("*").alias("arrived"), F.min(F.struct("timestamp", "key", "value")).alias("record"))
        .withColumn("range", F.shiftright("offset", RANGE_BITS))
    )
    earlier = read_if_any(spark, f"{root}/places", PLACES).where((F.col("batch") < batch_id) & ~F.col("known"))
    seen = earlier.select("range", *PLACE, F.lit(True).alias("known"))
    rows = (
        arrived.join(seen, ["range", *PLACE], "left")
        .withColumn("known", F.coalesce("known", F.lit(False)))
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .checkpoint()
    )
    new = rows.where("not known").select(*PLACE, "record.*", F.to_date("record.timestamp").alias("day"), "batch")
    for topic in records.DECODERS:
        good = records.decode(new, topic)
        _write(good.withColumn("day", F.to_date("ts")).withColumn("batch", F.lit(batch_id)), f"{root}/{topic}", "day", "batch")
    _write(records.rejects(new, keep=["day", "batch"]), f"{root}/quarantine", "day", "batch")
    # Last, since it is what makes the records count as archived.
    _write(rows.drop("record"), f"{root}/places", "range", "batch")


def archive_account(spark: SparkSession, root: str) -> DataFrame:
    """For each topic and partition: what arrived, what the tables below ``root`` hold of it, and what never came."""
    came = read_if_any(spark, f"{root}/places", PLACES).groupBy("topic", "partition").agg(
        F.count_if(~F.col("known")).alias("records"),
        F.sum("arrived").alias("rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    held = read_if_any(spark, f"{root}/quarantine", FAULTS).select("topic", "partition", F.lit(1).alias("rejected"))
    for topic in records.DECODERS:
        table = read_if_any(spark, f"{root}/{topic}", "partition int, day date, batch long")
        held = held.unionByName(
            table.select(F.lit(topic).alias("topic"), "partition", F.lit(1).alias("archived")), allowMissingColumns=True
        )
    counts = held.groupBy("topic", "partition").agg(F.count("archived").alias("archived"), F.count("rejected").alias("rejected"))
    return came.join(counts, ["topic", "partition"], "left").fillna(0, ["archived", "rejected"]).select(
        "topic",
        "partition",
        "records",
        (F.col("rows") - F.col("records")).alias("copies"),
        "archived",
        "rejected",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
    )
