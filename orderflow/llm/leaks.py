"""Finding benchmark items in documents by spaced-seed hashing.

A seed hashes the words at fixed places of a window and ignores the rest, so it
still matches where single words were replaced at the ignored places. Windows of
documents are joined to windows of benchmark items by these hashes, and around
every match the two texts are compared word by word along their common diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.text import byte_slices, mix, word_hashes
from orderflow.session import ship_code, table_path

# Places that count (1) and places that are ignored (0) in a window of words.
MASKS = ("110110101", "11100111", "1101001011")
OVERLAP = 13
SAME = 11
LEAST_WORDS = 5  # shorter items are phrases that anyone may write
BLOCK_BYTES = 32 << 20
FILTER_BITS = 24


def seed_hashes(words: np.ndarray, mask: str, number: int) -> np.ndarray:
    """The hash of every window of ``words`` under one mask; fewer words than the mask give none."""
    windows = len(words) - len(mask) + 1
    if windows <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(windows, number + 1, dtype=np.uint64)
    for at, kept in enumerate(mask):
        if kept == "1":
            total += words[at : at + windows] * np.uint64(pow(0x9E3779B97F4A7C15, at + 1, 2**64))
    return mix(total)


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks under which an item of ``n_words`` is found with any words replaced that ``overlap`` allows.

    Items shorter than the longest mask are hashed whole, or with each word in turn left
    out if one may differ.
    """
    if n_words >= max(map(len, MASKS)):
        return MASKS
    if n_words < LEAST_WORDS:
        return ()
    whole = "1" * n_words
    if (n_words - 1) * OVERLAP < SAME * n_words:
        return (whole,)
    return tuple(whole[:at] + "0" + whole[at + 1 :] for at in range(n_words))


class Items:
    """The seeds of a block of benchmark items, sorted by hash."""

    def __init__(self, ids: list, texts: list):
        self.ids, self.words = ids, []
        found = []
        for first, last, data, offsets in byte_slices(pa.array(texts, pa.string())):
            words, starts = word_hashes(data, offsets)
            self.words += [words[a:b] for a, b in zip(starts, starts[1:])]
        self.masks = sorted({mask for words in self.words for mask in masks_for(len(words))})
        for item, words in enumerate(self.words):
            for mask in masks_for(len(words)):
                number = self.masks.index(mask)
                hashes = seed_hashes(words, mask, number)
                found.append(np.stack([hashes, np.full(len(hashes), item, np.uint64), np.arange(len(hashes), dtype=np.uint64)]))
        seeds = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.uint64)
        seeds = seeds[:, np.argsort(seeds[0])]
        self.hashes, self.item, self.at = seeds[0], seeds[1].astype(np.int64), seeds[2].astype(np.int64)
        self.possible = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.possible[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (item, diagonal) that share a seed with ``words``, and the word where it lies."""
        pairs = [np.empty((3, 0), np.int64)]
        for number, mask in enumerate(self.masks):
            hashes = seed_hashes(words, mask, number)
            at = np.flatnonzero(self.possible[hashes >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(self.hashes, hashes[at])
            count = np.searchsorted(self.hashes, hashes[at], side="right") - first
            at, seed = np.repeat(at, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs.append(np.stack([at, self.item[seed], at - self.at[seed]]))
        at, item, diagonal = np.concatenate(pairs, axis=1)
        return np.stack([item, diagonal], axis=1), at


def overlap(text: np.ndarray, item: np.ndarray, diagonal: int) -> tuple[int, int, int] | None:
    """The part of ``text`` that repeats ``item`` along a diagonal: (first word, words, equal words).

    It spans all windows of 13 words (or of the whole item, if shorter) of which at
    most 2 in 13 differ; None if there is no such window.
    """
    low, high = max(0, diagonal), min(len(text), diagonal + len(item))
    size = min(OVERLAP, len(item))
    if high - low < size:
        return None
    same = text[low:high] == item[low - diagonal : high - diagonal]
    sums = np.concatenate([[0], np.cumsum(same)])
    good = np.flatnonzero((sums[size:] - sums[:-size]) * OVERLAP >= SAME * size)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + size
    return low + first, last - first, int(sums[last] - sums[first])


def _leaks_in(texts: pa.Array, known: Items) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first word, words, equal words) of every place in ``texts`` that repeats an item."""
    found = []
    for first, _, data, offsets in byte_slices(texts):
        words, starts = word_hashes(data, offsets)
        pairs, at = known.matches(words)
        text = np.searchsorted(starts, at, side="right") - 1
        pairs[:, 1] -= starts[text]
        reached = {}
        for n, item, diagonal in np.unique(np.column_stack([text, pairs]), axis=0).tolist():
            place = overlap(words[starts[n] : starts[n + 1]], known.words[item], diagonal)
            # Neighbouring diagonals may show the same place again.
            if place and place[0] >= reached.get((n, item), 0):
                reached[n, item] = place[0] + place[1]
                found.append((first + n, item, *place))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's ids and texts, sent to the tasks in blocks of about 32 MB of text."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast(([r["item_id"] for r in part], [r["text"] for r in part]))


LEAKS = "doc_id long, item_id long, first_word long, n_words long, n_same long"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where rows of ``docs`` (``doc_id``, ``text``) repeat items of ``benchmark`` (``item_id``, ``text``).

    One row for each document, item and place: its first word in the document, its
    words, and how many of them equal the item's. At least 13 words in a row (or the
    whole item) must agree in 11 of 13. Items of fewer than five words are not
    searched for. Null and empty texts match nothing, an empty table on
    either side gives no rows, repeated rows are reported each; further columns are
    not read. A benchmark of over 32 MB of text takes one pass over the documents
    for each block of it.
    """
    ship_code()

    def search_for(sent):
        def search(batches):
            known = Items(*sent.value)
            for batch in batches:
                rows = [(batch.column(0)[row].as_py(), known.ids[item], *place) for row, item, *place in _leaks_in(batch.column(1), known)]
                if rows:
                    names = [f.split()[0] for f in LEAKS.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        return search

    found = [docs.select("doc_id", "text").mapInArrow(search_for(sent), LEAKS) for sent in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    read = lambda name: spark.read.parquet(table_path(tables_dir, name))
    return find_leaks(read("documents"), read("benchmark"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text repeats no benchmark item (see ``find_leaks``), with all their columns."""
    ship_code()
    at = docs.columns.index("text")

    def without(sent):
        def clean(batches):
            known = Items(*sent.value)
            for batch in batches:
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[[row for row, *_ in _leaks_in(batch.column(at), known)]] = False
                yield batch.filter(pa.array(kept))

        return clean

    for sent in _blocks(benchmark):
        docs = docs.mapInArrow(without(sent), docs.schema)
    return docs
