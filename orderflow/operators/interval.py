"""Interval equi-joins: rows with equal keys whose event times are within a window.

The key alone would send every row of a hot key (say one order id with many
copies) to one task. Both sides are therefore also keyed by a time bucket: the
left row by the bucket of its time, the right row by each bucket its window
``[t - within, t + within]`` touches (one or two when the bucket is several
windows wide). A matching pair meets in exactly one bucket, so every pair is
emitted exactly once and a hot key is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import interval_micros, micros


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    within: str,
    bucket_windows: int = 8,
) -> DataFrame:
    """Inner join on ``left_key == right_key`` and ``|right_ts - left_ts| <= within``.

    Columns of both inputs are kept as they are, so their names must not clash.
    Null keys match nothing. ``bucket_windows`` is the bucket width in windows.
    """
    w = interval_micros(within)
    width = w * bucket_windows
    lb = "__ij_bucket"
    left_b = left.where(F.col(left_key).isNotNull()).withColumn(
        lb, F.floor(micros(left_ts) / F.lit(width)).cast("long")
    )
    rb = "__ij_rbucket"
    rt = micros(right_ts)
    right_b = right.where(F.col(right_key).isNotNull()).withColumn(
        rb,
        F.explode(
            F.sequence(
                F.floor((rt - F.lit(w)) / F.lit(width)).cast("long"),
                F.floor((rt + F.lit(w)) / F.lit(width)).cast("long"),
            )
        ),
    )
    cond = (
        (left_b[left_key] == right_b[right_key])
        & (left_b[lb] == right_b[rb])
        & (F.abs(micros(right_b[right_ts]) - micros(left_b[left_ts])) <= F.lit(w))
    )
    joined = left_b.join(right_b, cond, "inner")
    return joined.drop(lb, rb)
