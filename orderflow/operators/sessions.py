"""Session windows per key, with running sums inside each session.

A session is a run of rows of one key, taken in ``order`` (event time first,
then a tie-breaker), in which neighbours are at most ``gap`` apart, inclusive.
Its bounds are its first and last event times. Besides the session start, each
row gets running sums over its session up to and including itself; this is the
per-update view a streaming session aggregate emits, and its last value per
session equals the session's final aggregate.

The rows of a key are cut into time chunks (as in ``operators.scan``), so a key
holding a large share of the rows (one busy customer, one order id with many
copies, one long session) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import interval_micros, micros, time_bucket

# Width of the chunks a key's rows are cut into for the scans.
DEFAULT_CHUNK = "1 day"


def assign_sessions(
    df: DataFrame,
    keys: list[str],
    ts: str,
    order: list[str | Column],
    gap: str,
    sums: dict[str, Column] | None = None,
    start_col: str = "session_start",
    chunk: str = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``start_col`` (first time of the row's session) and running ``sums``.

    Keys and ``ts`` must not be null. ``order`` must begin with ``ts``. ``sums`` maps output names to expressions
    summed over the session's rows up to and including the current one.

    One pass over the rows, shuffled once by ``(key, chunk)``: within a chunk,
    a gap of more than ``gap`` starts a new local segment, whose start and
    running sums are local. Only the chunk's first segment may continue a
    session from earlier chunks; a summary row per chunk (first and last time,
    last local start, the totals of its first and last segments) is scanned per
    key to give that segment its session start and the sums carried into it.
    """
    sums = sums or {}
    gap_us = F.lit(interval_micros(gap))
    keys_b = [*keys, "__chunk"]
    ordering = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys_b).orderBy(*ordering)
    w_run = w.rowsBetween(Window.unboundedPreceding, 0)

    # The join below would add this filter to one of its sides only, and each would shuffle the rows for itself.
    rows = df.withColumn("__chunk", time_bucket(ts, chunk)).where(F.col("__chunk").isNotNull()).withColumn("__t", micros(ts))
    rows = rows.withColumn("__rn", F.row_number().over(w)).withColumn("__lprev", F.lag("__t", 1).over(w))
    brk = F.col("__lprev").isNotNull() & ((F.col("__t") - F.col("__lprev")) > gap_us)
    rows = rows.withColumn("__brk", brk).drop("__lprev")
    rows = rows.withColumn("__seg", F.sum(F.col("__brk").cast("int")).over(w_run)).withColumn(
        "__lstart", F.max(F.when(F.col("__brk"), F.col("__t"))).over(w_run)
    )
    w_seg = Window.partitionBy(*keys_b, "__seg").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    loc = {name: f"__loc_{i}" for i, name in enumerate(sums)}
    for name, expr in sums.items():
        rows = rows.withColumn(loc[name], F.sum(expr).over(w_seg))

    summary = rows.groupBy(*keys_b).agg(
        F.min("__t").alias("__first"),
        F.max("__t").alias("__last"),
        F.max("__seg").alias("__nseg"),
        F.max(F.when(F.col("__brk"), F.col("__t"))).alias("__lastbrk"),
        *[F.max_by(F.col(loc[n]), F.when(F.col("__seg") == 0, F.col("__rn"))).alias(f"__s0_{loc[n]}") for n in sums],
        *[F.max_by(F.col(loc[n]), F.col("__rn")).alias(f"__sl_{loc[n]}") for n in sums],
    )
    v = Window.partitionBy(*keys).orderBy("__chunk")
    v_run = v.rowsBetween(Window.unboundedPreceding, 0)
    prev_last = F.lag("__last", 1).over(v)
    summary = summary.withColumn(
        "__fnew", prev_last.isNull() | ((F.col("__first") - prev_last) > gap_us)
    )
    marker = F.coalesce(F.col("__lastbrk"), F.when(F.col("__fnew"), F.col("__first")))
    summary = summary.withColumn("__end_start", F.last(marker, ignorenulls=True).over(v_run))
    for n in sums:
        summary = summary.withColumn(
            f"__ep_{loc[n]}",
            F.when(F.col("__nseg") > 0, F.col(f"__sl_{loc[n]}")).otherwise(F.col(f"__s0_{loc[n]}")),
        )
    summary = summary.withColumn(
        "__s0_start", F.when(F.col("__fnew"), F.col("__first")).otherwise(F.lag("__end_start", 1).over(v))
    )
    v_sess = Window.partitionBy(*keys, "__end_start").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, 0)
    for n in sums:
        summary = summary.withColumn(f"__ec_{loc[n]}", F.sum(f"__ep_{loc[n]}").over(v_sess))
    for n in sums:
        summary = summary.withColumn(
            f"__carry_{loc[n]}", F.when(~F.col("__fnew"), F.lag(f"__ec_{loc[n]}", 1).over(v))
        )
    carried = summary.select(
        *[F.col(c).alias(f"__r_{c}") for c in keys_b],
        "__s0_start",
        *[f"__carry_{loc[n]}" for n in sums],
    )
    cond = [rows[c] == carried[f"__r_{c}"] for c in keys_b]
    joined = rows.join(carried, cond, "inner")
    in_first = F.col("__seg") == 0
    out = [
        *[rows[c] for c in df.columns],
        F.timestamp_micros(F.when(in_first, F.col("__s0_start")).otherwise(F.col("__lstart"))).alias(start_col),
    ]
    for n in sums:
        carry, local = F.col(f"__carry_{loc[n]}"), F.col(loc[n])
        total = F.when(in_first & carry.isNotNull(), carry + local).otherwise(local)
        out.append(total.alias(n))
    return joined.select(*out)


def session_table(
    sessions: DataFrame,
    keys: list[str],
    ts: str,
    order: list[str | Column],
    start_col: str = "session_start",
    end_col: str = "session_end",
    count_col: str | None = None,
    finals: dict[str, str] | None = None,
    lasts: dict[str, str] | None = None,
) -> DataFrame:
    """One row per session of the output of ``assign_sessions``.

    ``finals`` maps output names to running-sum columns whose value at the
    session's last row is the session total; ``lasts`` maps output names to
    columns taken from the session's last row. The grouping pre-aggregates on
    the map side, so a large session costs one partial row per input partition.
    """
    finals = finals or {}
    lasts = lasts or {}
    last_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    aggs = [F.max(ts).alias(end_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs += [F.max_by(F.col(src), last_key).alias(name) for name, src in finals.items()]
    aggs += [F.max_by(F.col(src), last_key).alias(name) for name, src in lasts.items()]
    return sessions.groupBy(*keys, start_col).agg(*aggs)
