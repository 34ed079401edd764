"""Removing byte strings that a corpus holds more than once, with suffix arrays.

Two equal strings of 200 bytes hold the same anchor: the 64-byte window with the
smallest hash among all windows inside them. The strings around an anchor form a run, so
the runs with equal anchors, brought together by Spark, hold all repeated strings:

* A run that stands in several places is repeated as a whole. Its hash tells, no bytes move.
* Where the runs of an anchor differ, their bytes are gathered and each task sorts the
  suffixes of the runs that it got. Neighbours in a suffix array with a common prefix of
  200 bytes or more are repeats.
* An anchor with very many different runs, such as one near the end of a passage that much
  of the corpus shares, would fill a task. The strings of its runs are spread by their hashes
  and counted instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.copies import text_nodes
from orderflow.llm.filters import LevelFilter, build_filter
from orderflow.llm.suffixes import suffix_array
from orderflow.llm.text import byte_slices, mix, substring_hashes
from orderflow.session import fresh_dir, ship_code, table_path

LENGTH = 200
ANCHOR = 64
FILTER_WORD_BITS = 21
SHARD_BYTES = 1 << 20
# An anchor with more different runs than this isn't left to one task.
MOST_RUNS = 4096
_NONE = np.uint64(2**64 - 1)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    filled = np.concatenate([values, np.full(-len(values) % width, _NONE)]).reshape(-1, width)
    ahead = np.minimum.accumulate(filled, axis=1).ravel()
    behind = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, hashed) -> tuple[np.ndarray, ...]:
    """First bytes, last bytes (exclusive) and hashes of the runs of strings that share an anchor.

    The 200-byte strings within one text are taken in order; consecutive ones with
    the same anchor form a run, which spans them all. The hashes of all 64-byte
    windows come last.
    """
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    windows = hashed(at, at + ANCHOR)
    least = _window_least(windows, LENGTH - ANCHOR + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    inside = np.append(np.arange(len(least)) + LENGTH <= ends, False)
    change = np.append(least[1:] != least[:-1], True)
    first = np.flatnonzero(inside[:-1] & np.concatenate([[True], change[:-1] | ~inside[:-2]]))
    last = np.flatnonzero(inside[:-1] & (change | ~inside[1:]))
    return first, last + LENGTH, least[first], windows


def _times(first: np.ndarray, last: np.ndarray, hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How often each run holds its anchor: more than once where a text repeats itself at short distance."""
    sizes = last - first - ANCHOR + 1
    begins = np.cumsum(sizes) - sizes
    same = windows[np.arange(sizes.sum()) + np.repeat(first - begins, sizes)] == np.repeat(hashes, sizes)
    return np.add.reduceat(same, begins, dtype=np.int64)


def _count(batches):
    for batch in batches:
        for _, _, data, offsets in byte_slices(batch.column(0)):
            first, last, hashes, windows = anchored_runs(data, offsets, substring_hashes(data))
            if len(first):
                columns = [hashes.view(np.int64), _times(first, last, hashes, windows)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["hash", "n"])


RUNS = "hash long, around long, node long, start long, size long, times long"
BYTES = "hash long, around long, node long, start long, bytes binary"


def _runs(sent, with_bytes: bool):
    """The runs of each text that the sent filter may hold: by anchor, or by place and with their bytes."""

    def find(batches):
        stored = LevelFilter(sent.value)
        for batch in batches:
            for _, _, data, offsets in byte_slices(batch.column(0)):
                hashed = substring_hashes(data)
                first, last, hashes, windows = anchored_runs(data, offsets, hashed)
                if not len(first):
                    continue
                text = np.searchsorted(offsets, first, side="right") - 1
                nodes, start = text_nodes(data, offsets)[text].view(np.int64), first - offsets[text]
                wanted = stored.levels((nodes ^ (start << 32) ^ (start << 58)).view(np.uint64) if with_bytes else hashes, 1) > 0
                if not wanted.any():
                    continue
                first, last, hashes, nodes, start = (x[wanted] for x in (first, last, hashes, nodes, start))
                around = mix(hashed(first, last) + (last - first).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
                columns = [hashes.view(np.int64), around.view(np.int64), nodes, start]
                if with_bytes:
                    whole = data.tobytes()
                    columns.append([whole[a:b] for a, b in zip(first.tolist(), last.tolist())])
                else:
                    columns += [last - first, _times(first, last, hashes, windows)]
                names = [f.split()[0] for f in (BYTES if with_bytes else RUNS).split(", ")]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    return find


def common_prefixes(order: np.ndarray, hashed, most: int) -> np.ndarray:
    """For each suffix of ``order``, the common prefix with the one before it, up to ``most`` bytes.

    Every suffix has ``most`` bytes at least. The lengths are found by halving, and equal
    bytes are told by their hashes.
    """
    same = np.zeros(len(order), dtype=np.int64)
    before, own = order[:-1], order[1:]
    step = 1 << (most.bit_length() - 1)
    while step:
        longer = np.minimum(same[1:] + step, most)
        same[1:] = np.where(hashed(before, before + longer) == hashed(own, own + longer), longer, same[1:])
        step >>= 1
    return same


def repeated_parts(texts: list[bytes], places: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, first, last) of the parts of ``texts`` covered by repeated strings of 200 bytes.

    ``places`` tells where in the corpus each text starts, so that a string isn't
    taken for a repeat of itself.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < LENGTH:
        return []
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    hashed = substring_hashes(data)
    order = suffix_array(data, hashed, LENGTH)
    text = np.repeat(np.arange(len(texts)), sizes)
    order = order[order + LENGTH <= ends[text[order]]]
    if not len(order):
        return []
    new = common_prefixes(order, hashed, LENGTH) < LENGTH
    begins = np.flatnonzero(new)
    place = places[text[order]] + (order - (ends - sizes)[text[order]]).astype(np.uint64)
    repeated = np.minimum.reduceat(place, begins) != np.maximum.reduceat(place, begins)
    at = np.sort(order[repeated[np.cumsum(new) - 1]])
    if not len(at):
        return []
    split = np.concatenate([[True], (np.diff(at) > LENGTH) | (np.diff(text[at]) != 0)])
    low, high = at[split], at[np.append(np.flatnonzero(split)[1:] - 1, len(at) - 1)] + LENGTH
    own = text[low]
    base = (ends - sizes)[own]
    return list(zip(own.tolist(), (low - base).tolist(), (high - base).tolist()))


PARTS = "around long, low long, high long"


def _place(nodes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each place of the corpus."""
    return mix(nodes.view(np.uint64)) + starts.astype(np.uint64)


def _sort_suffixes(batches):
    """Repeated parts of runs that come sorted by anchor; equal anchors share a suffix array."""
    held, size = [], 0

    def solve(rows):
        _, around, nodes, starts, texts = zip(*rows)
        parts = repeated_parts(list(texts), _place(np.array(nodes), np.array(starts)))
        if parts:
            columns = [[around[i] for i, _, _ in parts], [a for _, a, _ in parts], [b for _, _, b in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["around", "low", "high"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and row[0] != held[-1][0]:
                yield from solve(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield from solve(held)


def _strings(batches):
    """Every string of 200 bytes of the runs: its hash, its place in the corpus and where in the run it starts."""
    for batch in batches:
        around, nodes, starts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("around", "node", "start"))
        runs = batch.column("bytes").to_pylist()
        if not runs:
            continue
        sizes = np.array([len(run) for run in runs])
        many = sizes - LENGTH + 1
        own = np.repeat(np.arange(len(runs)), many)
        low = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
        at = (np.cumsum(sizes) - sizes)[own] + low
        strings = substring_hashes(np.frombuffer(b"".join(runs), dtype=np.uint8))(at, at + LENGTH)
        columns = [strings.view(np.int64), _place(nodes[own], starts[own] + low).view(np.int64), around[own], low]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["string", "place", "around", "low"])


def _counted_parts(runs: DataFrame) -> DataFrame:
    """The repeated strings of ``runs``, found by counting the places of each string."""
    strings = runs.mapInArrow(_strings, "string long, place long, around long, low long")
    repeated = strings.groupBy("string").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a <> b")
    return strings.join(repeated, "string").select("around", "low", (F.col("low") + LENGTH).alias("high"))


def _cut(batches):
    for batch in batches:
        numbers, lows, highs = batch.column(0), batch.column(2).to_pylist(), batch.column(3).to_pylist()
        out = []
        for i, text in enumerate(batch.column(1)):
            own = (text.as_py() or "").encode()
            kept, at, spans = hashlib.sha256(), 0, 0
            removed, end = 0, -1
            for low, high in sorted(zip(lows[i] or [], highs[i] or [])):
                if low > end:
                    kept.update(own[at:low])
                    spans += 1
                    end = low
                removed += max(0, high - end)
                at = end = max(end, high)
            kept.update(own[at:])
            out.append((numbers[i].as_py(), len(own), removed, spans, kept.hexdigest()))
        names = [f.split()[0] for f in CUT.split(", ")]
        types = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)


CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where texts hold strings of 200 bytes that ``docs`` has elsewhere too: ``node``, ``lows``, ``highs``.

    ``node`` is 64 bits of the text's MD5; the arrays hold the spans' first bytes and
    the bytes after their last, which may overlap. Texts without repeats, null and
    empty texts have no row.
    """
    ship_code()
    spark = docs.sparkSession
    path = fresh_dir(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def sent(hashes: DataFrame):
        return spark.sparkContext.broadcast(build_filter(hashes.withColumn("level", F.lit(1)), FILTER_WORD_BITS))

    texts = docs.select("text").where("text is not null")
    twice = texts.mapInArrow(_count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    found = stored(texts.mapInArrow(_runs(sent(twice.select("hash")), False), RUNS), "runs")
    runs = stored(
        found.groupBy("hash", "around").agg(
            F.count("*").alias("n"), F.max("size").alias("size"), F.max("times").alias("times"),
            F.min(F.struct("node", "start")).alias("place"),
        ),
        "different",
    )
    whole = runs.where("n > 1").select("around", F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))

    # A run that stands alone may still share strings with the anchor's other runs, or with itself.
    anchors = runs.groupBy("hash").agg(F.count("*").alias("runs"), F.min("n").alias("n"), F.max("times").alias("times"))
    anchors = anchors.where("n = 1 and (runs > 1 or times > 1)").select("hash", (F.col("runs") > MOST_RUNS).alias("spread"))
    start = F.col("place.start")
    place = F.col("place.node").bitwiseXOR(F.shiftleft(start, 32)).bitwiseXOR(F.shiftleft(start, 58))
    unclear = runs.join(anchors, "hash").select(place.alias("hash"))
    # Every copy of a text gives the same runs; one of each is enough.
    cut = stored(texts.mapInArrow(_runs(sent(unclear), True), BYTES).dropDuplicates(["hash", "around"]), "bytes")
    spread = stored(anchors.where("spread").select("hash"), "spread")
    sorted_parts = (
        cut.join(spread, "hash", "left_anti").repartition("hash").sortWithinPartitions("hash").mapInArrow(_sort_suffixes, PARTS)
    )
    some = sorted_parts.union(_counted_parts(cut.join(spread, "hash", "left_semi")))
    parts = whole.union(some.join(whole.select("around"), "around", "left_anti"))

    spans = found.select("around", "node", "start").join(parts, "around")
    return (
        spans.select("node", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
        .groupBy("node")
        .agg(F.collect_set(F.struct("low", "high")).alias("spans"))
        .select("node", F.col("spans.low").alias("lows"), F.col("spans.high").alias("highs"))
    )


def without_repeats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when all repeated strings of 200 bytes are removed."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    spans = repeated_spans(docs)
    node = F.conv(F.substring(F.md5(F.coalesce("text", F.lit("")).cast("binary")), 1, 16), 16, -10).cast("long")
    joined = docs.select("doc_id", "text", node.alias("node")).join(spans, "node", "left")
    return joined.select("doc_id", "text", "lows", "highs").mapInArrow(_cut, CUT)
