"""Bloom filters of a fixed size that hold hashes with a small level each.

A hash stored with level q answers the probes 1 to q, so a count can be kept as
its logarithm: repeated probes find it again. The filter is built in slices by
the first bits of the hashes, so no task and no message holds more than a slice,
and the whole has ``8 << word_bits`` bytes however many hashes go in. It never
misses a stored hash; a fuller filter only gives more false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.text import mix
from orderflow.session import fresh_dir, ship_code

WORD_BITS = 22
SLICE_BITS = 6
MOST_LEVELS = 40
SLICES_AT_ONCE = 8


def _place(hashes: np.ndarray, level: int, inner: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word of the filter and the four bits in it that stand for a hash at a level."""
    upper = (hashes >> np.uint64(64 - SLICE_BITS)) << np.uint64(inner)
    spread = mix(hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
    word = upper | (spread >> np.uint64(64 - inner))
    bits = np.zeros(len(hashes), dtype=np.uint64)
    for at in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((spread >> np.uint64(at)) & np.uint64(63))
    return word.astype(np.int64), bits


class LevelFilter:
    """Looks up levels in the words of a built filter, given whole or in equal parts."""

    def __init__(self, words: np.ndarray | list[np.ndarray]):
        self.parts = words if isinstance(words, list) else [words]
        self.inner = (len(self.parts) * len(self.parts[0])).bit_length() - 1 - SLICE_BITS

    def levels(self, hashes: np.ndarray, most: int = MOST_LEVELS) -> np.ndarray:
        """How many probes in a row each hash answers, 0 if it isn't stored."""
        found = np.zeros(len(hashes), dtype=np.int64)
        size = len(self.parts[0])
        part = (hashes >> np.uint64(64 - SLICE_BITS)).astype(np.int64) * len(self.parts) >> SLICE_BITS
        for number, words in enumerate(self.parts):
            left = np.flatnonzero(part == number)
            for level in range(most):
                word, bits = _place(hashes[left], level, self.inner)
                left = left[(words[word - number * size] & bits) == bits]
                if not len(left):
                    break
                found[left] += 1
        return found


def build_filter(rows: DataFrame, word_bits: int = WORD_BITS) -> np.ndarray:
    """The words of a filter over ``rows`` (``hash`` long, ``level`` int, 1 at least)."""
    return np.concatenate(list(filter_parts(rows, word_bits)))


def filter_parts(rows: DataFrame, word_bits: int = WORD_BITS) -> Iterator[np.ndarray]:
    """The words of a filter in equal parts, so that a large one can be sent on without being held whole."""
    ship_code()
    inner = word_bits - SLICE_BITS

    def fill(batches):
        slices = {}
        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            levels = batch.column(1).to_numpy(zero_copy_only=False)
            for level in range(min(int(levels.max(initial=0)), MOST_LEVELS)):
                word, bits = _place(hashes[levels > level], level, inner)
                part = word >> inner
                for s in np.unique(part).tolist():
                    own = slices.setdefault(s, np.zeros(1 << inner, dtype=np.uint64))
                    chosen = part == s
                    np.bitwise_or.at(own, word[chosen] & ((1 << inner) - 1), bits[chosen])
        for s, own in slices.items():
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["s", "words"])

    parts = (
        rows.select("hash", "level", F.shiftrightunsigned("hash", 64 - SLICE_BITS).alias("s"))
        .repartition(1 << SLICE_BITS, "s")
        .select("hash", F.col("level").cast("int").alias("level"))
        .mapInArrow(fill, "s int, words binary")
    )
    path = fresh_dir(rows.sparkSession, "filter")
    parts.write.parquet(path)
    built = rows.sparkSession.read.schema("s int, words binary").parquet(path)
    for first in range(0, 1 << SLICE_BITS, SLICES_AT_ONCE):
        words = np.zeros(SLICES_AT_ONCE << inner, dtype=np.uint64)
        for r in built.where(F.col("s").between(first, first + SLICES_AT_ONCE - 1)).toLocalIterator():
            at = r["s"] - first
            words[at << inner : (at + 1) << inner] |= np.frombuffer(r["words"], dtype=np.uint64)
        yield words
