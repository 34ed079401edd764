"""Running aggregates per key without putting a whole key into one task.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so one hot customer, product or log partition would stall a job. Here
the rows of a key are cut into ordered chunks (``bucket``, any column that does
not decrease along the order, usually a time bucket). Each chunk is scanned
locally with a window over ``(key, bucket)``; one summary row per chunk carries
the chunk's aggregate; a window over those summaries (at most one row per
chunk, so small) gives each chunk the aggregate of everything before it; and a
join on ``(key, bucket)`` adds that carry to every row. The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import col_of

KINDS = ("sum", "max", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``expr`` over the preceding rows of the key.

    ``kind`` is ``sum``, ``max`` or ``last`` (the last non-null value).
    ``inclusive`` decides whether the row itself counts.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def _over(kind: str, c: Column, w) -> Column:
    if kind == "sum":
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(F.greatest(carry, local))
    return F.coalesce(local, carry)


def running(
    df: DataFrame,
    keys: list[str],
    bucket: str | Column,
    order: list[str | Column],
    aggregates: list[Running],
) -> DataFrame:
    """Add one column per ``Running`` aggregate, computed per key in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key; rows with the
    same key and bucket form one chunk. Passing the name of an existing column
    lets consecutive scans over the same chunks reuse one shuffle. Keys and buckets must not be null.
    ``order`` should be a total order (ties only between identical rows).
    """
    tag = "__run"
    if isinstance(bucket, str) and bucket in df.columns:
        # An existing column keeps the rows' partitioning from one scan to the next.
        bucket_col = bucket
        base = df
    else:
        bucket_col = f"{tag}_bucket"
        base = df.withColumn(bucket_col, col_of(bucket))
    part = [*keys, bucket_col]
    ordering = [col_of(c) for c in order]
    w_incl = Window.partitionBy(*part).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    w_row = Window.partitionBy(*part).orderBy(*ordering)

    inc = {a.name: f"{tag}_inc_{a.name}" for a in aggregates}
    end = f"{tag}_end"
    local = base.select(
        "*",
        F.lead(F.lit(1)).over(w_row).isNull().alias(end),
        *[_over(a.kind, a.expr, w_incl).alias(inc[a.name]) for a in aggregates],
    )
    loc = {}
    for a in aggregates:
        if a.inclusive:
            loc[a.name] = F.col(inc[a.name])
        else:
            loc[a.name] = F.lag(F.col(inc[a.name]), 1).over(w_row)
    loc_cols = {a.name: f"{tag}_loc_{a.name}" for a in aggregates}
    local = local.select(
        *[c for c in local.columns if c not in inc.values()],
        *[loc[a.name].alias(loc_cols[a.name]) for a in aggregates],
        *[F.col(inc[a.name]) for a in aggregates if not a.inclusive],
    )

    # Chunk totals: the inclusive running value at the chunk's last row. The windows have
    # sorted the rows, so taking that row needs no table of all chunks in a task's memory.
    chunk_tot = [
        F.col(loc_cols[a.name] if a.inclusive else inc[a.name]).alias(f"{tag}_tot_{a.name}") for a in aggregates
    ]
    summary = local.where(end).select(*part, *chunk_tot)
    w_chunks = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {a.name: f"{tag}_carry_{a.name}" for a in aggregates}
    carries = summary.select(
        *part,
        *[_over(a.kind, F.col(f"{tag}_tot_{a.name}"), w_chunks).alias(carry_cols[a.name]) for a in aggregates],
    )

    # Plain equality fits the partitioning that the windows left, so the rows stay where they are.
    renamed = carries.select(*[F.col(c).alias(f"{tag}_r_{c}") for c in part], *carry_cols.values())
    cond = [local[c] == renamed[f"{tag}_r_{c}"] for c in part]
    joined = local.join(renamed, on=cond, how="inner")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[_combine(a.kind, F.col(carry_cols[a.name]), F.col(loc_cols[a.name])).alias(a.name) for a in aggregates],
    )
    return out
