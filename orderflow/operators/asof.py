"""As-of join: each event with the changelog row in force at its time.

Events and changelog rows of one key are merged in time order (changelog rows
first on equal times) and every event takes the last changelog row before it.
The merge runs as a chunked running ``last`` (``operators.scan``), so a key
with most of the events (one product, say) is spread over its time buckets
instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import time_bucket
from orderflow.operators.scan import Running, running

DEFAULT_CHUNK = "1 day"


def asof_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    change_cols: list[str],
    ts: str = "ts",
    event_tie: list[str] | None = None,
    change_tie: list[str] | None = None,
    chunk: str = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``__asof``, the struct of ``change_cols`` of the row in force, to each event.

    The row in force is the last change of the same key (exact match; null keys
    match nothing) ordered by ``(ts, *change_tie)`` with ``ts <=`` the event's.
    Events without one get a null struct. Ties between events are broken by
    ``event_tie`` (used only to give the merge a total order).
    """
    event_tie = event_tie or []
    change_tie = change_tie or []
    ev_cols = events.columns
    ev = events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(ts).alias("__t"),
        F.lit(1).alias("__side"),
        F.struct(*[F.col(c) for c in event_tie]).alias("__tie") if event_tie else F.lit(None).alias("__tie"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("__event"),
        F.lit(None).cast(changes.select(F.struct(*change_cols)).schema[0].dataType).alias("__change"),
    )
    tie_type = ev.schema["__tie"].dataType
    ch = changes.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"),
        F.col(ts).alias("__t"),
        F.lit(0).alias("__side"),
        F.lit(None).cast(tie_type).alias("__tie"),
        F.lit(None).cast(ev.schema["__event"].dataType).alias("__event"),
        F.struct(*[F.col(c) for c in change_cols]).alias("__change"),
    )
    change_order = F.struct(*[F.col(f"__change.{c}") for c in change_tie]) if change_tie else F.lit(0)
    merged = ev.unionByName(ch).withColumn("__ctie", change_order)
    scanned = running(
        merged,
        ["__k"],
        time_bucket("__t", chunk),
        ["__t", "__side", "__ctie", "__tie"],
        [Running("__asof", "last", F.col("__change"), inclusive=True)],
    )
    return scanned.where(F.col("__side") == 1).select("__event.*", "__asof")
