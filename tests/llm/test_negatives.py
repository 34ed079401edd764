"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from orderflow.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, other_id int"


def mined(rows: list[tuple]) -> set[tuple]:
    """The negatives of every fifth id, worked out pair by pair."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    found = set()
    for anchor, vector, label in rows:
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            close = [s for s in scores if s[2] != label and 50 * positive >= 100 * s[0] >= 95 * positive]
            found |= {(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(close[:3], 1)}
    return found


def test_equals_search_over_all_pairs(spark, monkeypatch):
    """Several blocks, ties, one vector that a third of the rows share, short vectors, and rows that take no part."""
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 20)
    rng = random.Random(5)
    common = [0.5, 0.25, 0.0, -0.5]
    rows = []
    for i in range(300):
        vector = common if i % 3 == 0 else [rng.choice([-0.5, 0.0, 0.25, 0.5, 0.75]) for _ in range(4 - (i % 50 == 1))]
        rows.append((i, vector, rng.randrange(3)))
    rows += [(400, [0.0] * 4, 0), (405, [-0.5, -0.25, 0.0, 0.5], 1)]
    no_part = [(500, None, 1), (505, common, None), (510, [float("nan")] * 4, 1), (515, [None, 0.5], 1), (520, [float("inf")], 1)]
    no_part += [(None, common, 1)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows + no_part + rows[:7]], SCHEMA)
    found = [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == mined(rows)


def test_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
