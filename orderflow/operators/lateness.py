"""Late records: those that arrive after their window has already closed.

Windows without a grace period close once the log has moved ``window`` past
them, so a record is late when its time is more than ``window + grace`` behind
the greatest time seen earlier in its log partition (by arrival, ``seq``).
Records are flagged, not dropped; callers drop them to reproduce what a
grace-less window keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import interval_micros, micros
from orderflow.operators.scan import Running, running

# Arrival positions per chunk of the running maximum.
SEQ_CHUNK = 1_000_000


def flag_late(
    log: DataFrame,
    window: str,
    grace: str = "0 seconds",
    partition: str = "partition",
    seq: str = "seq",
    ts: str = "ts",
    seq_chunk: int = SEQ_CHUNK,
) -> DataFrame:
    """Add ``prior_max_ts`` and ``is_late`` to every record of ``log``.

    ``prior_max_ts`` is the greatest ``ts`` among records of the same partition
    with a smaller ``seq`` (null for the first); ``is_late`` is
    ``ts < prior_max_ts - window - grace``, strictly.
    """
    allowance = interval_micros(window) + interval_micros(grace)
    bucket = F.floor(F.col(seq) / F.lit(seq_chunk)).cast("long")
    scanned = running(log, [partition], bucket, [seq], [Running("__prior_us", "max", micros(ts), inclusive=False)])
    return scanned.withColumn("prior_max_ts", F.timestamp_micros(F.col("__prior_us"))).withColumn(
        "is_late",
        F.coalesce(micros(ts) < F.col("__prior_us") - F.lit(allowance), F.lit(False)),
    ).drop("__prior_us")


def late_records(log: DataFrame, window: str, grace: str = "0 seconds") -> DataFrame:
    """The report: seq, partition, ts, prior_max_ts, is_late for every record."""
    return flag_late(log, window, grace).select("seq", "partition", "ts", "prior_max_ts", "is_late")


def drop_late(log: DataFrame, window: str, grace: str = "0 seconds") -> DataFrame:
    """The records a grace-less window of this length keeps."""
    flagged = flag_late(log, window, grace)
    return flagged.where(~F.col("is_late")).drop("prior_max_ts", "is_late")
