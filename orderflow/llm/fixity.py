"""Auditing copies of WARC files with Merkle trees.

A file's records are hashed, the hashes of each range of offsets are hashed
again, and so on up to one root for each file. Two replicas of a file are equal if
their roots are; where they differ, only the differing branches are followed down
to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import work_root

LEAF_BITS = 16  # a lowest range covers 64 KiB of a file
FANOUT_BITS = 4
LEVELS = 5  # ranges of 64 KiB, 1 MiB, 16 MiB, 256 MiB and 4 GiB
FILE_BYTES = 4 << 20


def warc_records(pages: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as WARC resource records: ``file``, ``offset``, ``page_id``, ``record``.

    Pages are dealt by hash to files of about ``file_bytes`` and lie in them by
    ``page_id``. A null ``html`` gives an empty block, a null ``url`` an empty target.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(F.col("url"), F.lit("")),
        F.lit("\r\nWARC-Block-Digest: sha256:"),
        F.sha2(html, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), html, F.lit("\r\n\r\n").cast("binary"))
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = 1 + size // file_bytes
    before = Window.partitionBy("file").orderBy("page_id", "url", F.md5("record")).rowsBetween(Window.unboundedPreceding, -1)
    return pages.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("file"), "page_id", "url", record.alias("record")
    ).select(
        "file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "page_id", "record"
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of the trees: ``file``, ``node`` (a record's offset) and ``hash``.

    Several records at one offset of a file get one hash over all of theirs, in
    sorted order. A null record hashes like an empty one; rows without a file or an
    offset lie in no file and are left out.
    """
    own = F.sha2(F.coalesce(F.col("record"), F.lit("").cast("binary")), 256)
    hashed = records.where("file is not null and offset is not null").select(
        "file", F.col("offset").cast("long").alias("node"), own.alias("hash")
    )
    counted = hashed.groupBy("file", "node", "hash").count()
    every = F.array_sort(F.collect_list(F.struct("hash", "count")))
    several = F.sha2(F.array_join(F.transform(every, lambda x: F.concat_ws("*", x["hash"], x["count"])), ","), 256)
    alone = (F.count("*") == 1) & (F.max("count") == 1)
    return counted.groupBy("file", "node").agg(F.when(alone, F.max("hash")).otherwise(several).alias("hash"))


def fixity_tree(leaves: DataFrame) -> list[DataFrame]:
    """The levels of each file's tree, from its records up to its root: ``file``, ``node``, ``hash``.

    Level 1 holds ranges of 64 KiB by number, each further level ranges 16 times as
    long. A range's hash covers the places and hashes below it, in order.
    """
    levels = [leaves]
    for level in range(1, LEVELS + 1):
        bits = LEAF_BITS if level == 1 else FANOUT_BITS
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["hash"])), ",")
        levels.append(
            levels[-1].groupBy("file", F.shiftright("node", bits).alias("node")).agg(F.sha2(text, 256).alias("hash"))
        )
    return levels


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records at which two replicas differ: ``file``, ``offset``, ``first_hash``, ``second_hash``.

    Both have the columns ``file``, ``offset`` and ``record``; further ones are not
    read. A hash is null where that replica has no record at the offset; an empty
    replica differs in every record of the other.
    """
    work_root(first.sparkSession)
    # Hashing the records is the only pass over their bytes.
    trees = [fixity_tree(record_hashes(r).checkpoint()) for r in (first, second)]
    wrong = None
    for level in range(LEVELS, -1, -1):
        sides = [tree[level] for tree in trees]
        if wrong is not None:
            parent = F.shiftright("node", LEAF_BITS if level == 0 else FANOUT_BITS)
            sides = [
                side.withColumn("parent", parent).join(wrong, ["file", "parent"], "left_semi").drop("parent")
                for side in sides
            ]
        differing = (
            sides[0].withColumnRenamed("hash", "first_hash")
            .join(sides[1].withColumnRenamed("hash", "second_hash"), ["file", "node"], "full_outer")
            .where(~F.col("first_hash").eqNullSafe(F.col("second_hash")))
        )
        if level:
            wrong = differing.select("file", F.col("node").alias("parent")).checkpoint()
    return differing.withColumnRenamed("node", "offset")
