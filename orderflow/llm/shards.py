"""Dealing rows out to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring. A row belongs to the
shard of the next point clockwise from its key's hash. A shard takes no more
than its share of the rows; what would overflow it walks on clockwise to the
next shard with room. With no slack in the share, shard sizes differ by at most
one row, and adding a shard moves little more than the rows it has to take.

The walk needs only the number of rows in each cell of the ring, so it runs on a
table of bounded size; the rows themselves are numbered within their cell and
look up the shard there.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.session import table_path

CELLS = 1024
SALTS = 16
VIRTUAL_NODES = 48


def ring_owners(shards: int, cells: int = CELLS, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each point of the ring, -1 where no virtual node lies."""
    points = [-1] * cells
    nodes = min(virtual_nodes, cells // shards)
    for node in range(nodes):
        for shard in range(shards):
            at = zlib.crc32(f"shard {shard} node {node}".encode()) % cells
            while points[at] >= 0:
                at = (at + 1) % cells
            points[at] = shard
    return points


def walk_ring(
    counts: dict[tuple[int, int], int], shards: int, cells: int = CELLS
) -> list[tuple[int, int, int, int, int, int]]:
    """Where the rows of each (cell, salt) go: (cell, salt, first, last, shard, first slot).

    First every shard takes the rows of its own arcs up to its share, then the
    overflow walks clockwise. ``last`` is exclusive.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken = [0] * shards
    points = ring_owners(shards, cells)
    owned = [i for i in range(cells) if points[i] >= 0]
    following = {}
    at = 0
    for cell in range(cells):
        while at < len(owned) and owned[at] < cell:
            at += 1
        following[cell] = at % len(owned)
    plan, over = [], []

    def take(cell, salt, first, count, shard):
        most = min(count, room[shard] - taken[shard])
        if most > 0:
            plan.append((cell, salt, first, first + most, shard, taken[shard]))
            taken[shard] += most
        return most

    for (cell, salt), count in sorted(counts.items()):
        got = take(cell, salt, 0, count, points[owned[following[cell]]])
        if got < count:
            over.append((cell, salt, got, count))
    for cell, salt, first, count in over:
        step = following[cell]
        while first < count:
            step = (step + 1) % len(owned)
            first += take(cell, salt, first, count - first, points[owned[step]])
    return plan


def deal_to_shards(rows: DataFrame, key: str, salt: str, shards: int = 8, cells: int = CELLS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    ``key`` places a row on the ring; ``salt``, an integer column, splits the rows
    of a key that many rows share. Null keys share one place on the ring, an empty
    table gives no rows, and repeated rows take a slot each. Input columns named
    ``shard`` or ``slot`` are replaced. ``rows`` is read twice: once for the counts
    of at most ``cells`` * 16 cells, once to deal the rows out.
    """
    placed = rows.drop("shard", "slot").select(
        "*",
        F.pmod(F.xxhash64(F.col(key)), F.lit(cells)).cast("int").alias("_cell"),
        F.coalesce(F.pmod(F.col(salt), F.lit(SALTS)), F.lit(0)).cast("int").alias("_salt"),
    )
    counts = {(r["_cell"], r["_salt"]): r["count"] for r in placed.groupBy("_cell", "_salt").count().collect()}
    plan = rows.sparkSession.createDataFrame(
        walk_ring(counts, shards, cells),
        "_cell int, _salt int, _first long, _last long, shard int, _slot long",
    )
    order = Window.partitionBy("_cell", "_salt").orderBy(F.xxhash64(F.col(key)), F.col(key), F.col(salt))
    numbered = placed.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    return (
        numbered.join(F.broadcast(plan), ["_cell", "_salt"])
        .where(inside)
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .drop("_cell", "_salt", "_rank", "_first", "_last", "_slot")
    )


def document_shards_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, eight shards with row counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return deal_to_shards(sizes, "doc_id", "text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
