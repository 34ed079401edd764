"""Hard negatives: rows of another label that come close to an anchor, yet less close than its positives.

Scores are inner products of vectors whose components are rounded down to 1/256, so they
are whole numbers and the same on every machine. An anchor's positives are its best rows
of the same label. A positive opens a window of scores below its own, and the best rows of
other labels in that window are its negatives.

Every anchor meets every row once for the positives and once for the windows: both sides
are dealt into blocks of bounded size, and each task scores one block of anchors against
one block of rows. A task passes on the few best rows of each anchor only. These are packed
into keys of anchor, falling score and id, which one shuffle partitions by anchor and sorts;
an iterator then reads each anchor from its best score down, opens a window at each positive
and gives out negatives as they come, without holding an anchor's rows.

Defined results: an empty table gives an empty table. Rows with a null label, id or vector,
or with a component that is null or not finite, take no part. Of rows that share an id, the
smallest by label and vector takes part. A shorter vector is filled up with zeros. Scores
above 2 ** 53 are rounded. Further columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import ship_code, work_root

POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these hundredths of its positive's.
LOWEST, HIGHEST = 50, 95

ROWS_PER_BLOCK = 1 << 16
ANCHORS_PER_BLOCK = 1 << 13
ANCHORS_AT_ONCE = 128
STEPS = 256.0

PAIRS = "anchor_id long, other_id long, score long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, one for each id."""
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    chosen = rows.where(sound & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    one = F.min(F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector"))).alias("one")
    return chosen.groupBy(F.col(id_col).cast("long").alias("id")).agg(one).select("id", "one.*")


def _vectors(table: pa.Table) -> np.ndarray:
    """The rounded vectors as the rows of a matrix."""
    column = table.column("vector").combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False))
    return out


def _best(scores: np.ndarray, ids: np.ndarray, chosen: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores among ``chosen`` places, equal ones by smaller id."""
    if len(chosen) > most:
        limit = np.partition(scores[chosen], len(chosen) - most)[len(chosen) - most]
        chosen = chosen[scores[chosen] >= limit]
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:most]]


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """(place of the anchor, its scores with all rows)."""
    a, r = _vectors(anchors), _vectors(rows)
    width = min(a.shape[1], r.shape[1])
    for first in range(0, len(a), ANCHORS_AT_ONCE):
        block = a[first : first + ANCHORS_AT_ONCE, :width] @ r[:, :width].T
        yield from enumerate(block, first)


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """A table of (anchor, other rows' ids, their scores)."""
    ids = np.concatenate([np.full(len(others), anchor) for anchor, others, _ in found] or [[]]).astype(np.int64)
    others = np.concatenate([others for _, others, _ in found] or [[]]).astype(np.int64)
    scores = np.concatenate([scores for _, _, scores in found] or [[]]).astype(np.int64)
    return pa.table({"anchor_id": ids, "other_id": others, "score": scores})


def _best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    ids, labels = _numbers(rows, "id"), _numbers(rows, "label")
    anchor_ids, anchor_labels = _numbers(anchors, "id"), _numbers(anchors, "label")
    found = []
    for i, scores in _scored(anchors, rows):
        same = np.flatnonzero((labels == anchor_labels[i]) & (ids != anchor_ids[i]))
        best = _best(scores, ids, same, POSITIVES)
        found.append((anchor_ids[i], ids[best], scores[best]))
    return _pairs(found)


def window(positive_score: int) -> tuple[int, int]:
    """The lowest and the highest score of negatives for a positive's score."""
    return -(-LOWEST * positive_score // 100), HIGHEST * positive_score // 100


def _best_in_windows(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    ids, labels = _numbers(rows, "id"), _numbers(rows, "label")
    anchor_ids, anchor_labels = _numbers(anchors, "id"), _numbers(anchors, "label")
    positives = anchors.column("scores").to_pylist()
    found = []
    for i, scores in _scored(anchors, rows):
        others = np.flatnonzero(labels != anchor_labels[i])
        best = [np.empty(0, dtype=np.int64)]
        for low, high in map(window, positives[i]):
            inside = others[(scores[others] >= low) & (scores[others] <= high)]
            best.append(_best(scores, ids, inside, NEGATIVES))
        kept = np.unique(np.concatenate(best))
        found.append((anchor_ids[i], ids[kept], scores[kept]))
    return _pairs(found)


def _score_blocks(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], score) -> DataFrame:
    """``score`` of each block of anchors with each block of rows."""
    anchor_blocks, row_blocks = blocks

    def every(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def own(count: int, name: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)

    left = anchors.select("*", own(anchor_blocks, "a"), every(row_blocks, "r"))
    right = vectors.select("*", every(anchor_blocks, "a"), own(row_blocks, "r"))
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(score, PAIRS)


def _open_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Negatives with their positives, for keys (anchor, falling score, 0 for a positive or 1, id) in order."""
    current, positives = None, []
    for (anchor, falling, is_negative, other), _ in rows:
        if anchor != current:
            current, positives = anchor, []
        if not is_negative:
            positives.append([other, -falling, *window(-falling), 0])
            continue
        for positive in positives:
            positive_id, positive_score, low, high, given = positive
            if low <= -falling <= high and given < NEGATIVES:
                positive[-1] = given + 1
                yield anchor, positive_id, given + 1, other, positive_score, -falling


def hard_negatives(
    rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """For each row where ``anchors`` holds and each of its positives, the best negatives in the positive's window.

    One row per anchor, positive and negative; ``rank`` counts a positive's negatives from 1.
    """
    spark = rows.sparkSession
    ship_code()
    work_root(spark)
    vectors = usable_vectors(rows, id_col, vector_col, label_col)
    chosen = usable_vectors(rows.where(anchors), id_col, vector_col, label_col)
    cores = spark.sparkContext.defaultParallelism
    blocks = rows.where(anchors).count() // ANCHORS_PER_BLOCK + 1, max(rows.count() // ROWS_PER_BLOCK + 1, cores)

    from_best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "other_id")
    positives = (
        _score_blocks(chosen, vectors, blocks, _best_positives)
        .withColumn("place", F.row_number().over(from_best))
        .where(F.col("place") <= POSITIVES)
        .checkpoint()
    )
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("scores"))
    negatives = _score_blocks(chosen.join(scores, "id"), vectors, blocks, _best_in_windows)

    keys = positives.select("anchor_id", -F.col("score"), F.lit(0), "other_id")
    keys = keys.union(negatives.select("anchor_id", -F.col("score"), F.lit(1), "other_id"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = keys.rdd.map(lambda row: (tuple(row), None)).repartitionAndSortWithinPartitions(
        parts, lambda key: hash(key[:1])
    )
    return spark.createDataFrame(in_order.mapPartitions(_open_windows), FOUND)
