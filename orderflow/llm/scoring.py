"""Scoring texts with a language model kept in a log-frequency Bloom filter.

The counts of all words and word pairs of the training texts are taken. Pairs go
into a Bloom filter with the logarithm of their count; repeated probes read it
back. The filter grows with the pairs up to a size that can be sent to every task;
the rarest pairs of larger training texts are joined on instead. A word's
probability after another mixes the pair's share with the word's own smoothed
frequency. The counts of frequent words travel with the filter, those of rare
words are joined on, so every word counts exactly, whatever fits into the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.filters import SLICE_BITS, LevelFilter, filter_parts
from orderflow.llm.text import byte_slices, mix, word_hashes
from orderflow.session import fresh_dir, ship_code, table_path

END = 0x5DEECE66D2B7A1F3  # stands for the end of a text
FREQUENT = 1 << 19
FLUSH_TOKENS = 1 << 20
# Texts handed to a counting task at once; they are held by Spark and by Python.
BATCH_TEXTS = 1000
# Stored probes for each 64-bit word of the filter; each sets four bits.
LOAD = 4
# The largest filter that is sent has 128 MB.
MOST_PROBES = LOAD << 24
# How far a pair's share counts, by the number of times its first word was seen.
TRUST = 0.3


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and where each text's tokens start."""
    words, starts = word_hashes(data, offsets)
    return np.insert(words, starts[1:], np.uint64(END)), starts + np.arange(len(starts))


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; a text's first word follows an end."""
    before = np.concatenate([np.array([END], dtype=np.uint64), words[:-1]])
    return mix(before * np.uint64(0xD1342543DE82EF95) + words)


@contextmanager
def text_batches(spark: SparkSession, most: int) -> Iterator[None]:
    """Hand at most ``most`` rows at once to the Python steps that run in here."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), most) if int(before) > 0 else most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token (``size`` 1) and pair of tokens (``size`` 2) stands in ``docs``: ``size``, ``hash``, ``n``."""
    ship_code()

    def count(batches):
        held, many = [], 0

        def flush():
            for size, make in ((1, lambda x: x), (2, pair_hashes)):
                hashes = np.concatenate([make(h) for h in held])
                hashes.sort()
                edges = np.append(np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])), len(hashes))
                for at in range(0, len(edges) - 1, 100_000):
                    own = edges[at : at + 100_001]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own) - 1, size, np.int8)), pa.array(hashes[own[:-1]].view(np.int64)), pa.array(np.diff(own))],
                        ["size", "hash", "n"],
                    )

        for batch in batches:
            for _, _, data, offsets in byte_slices(batch.column(0)):
                held.append(tokens(data, offsets)[0])
                many += len(held[-1])
                if many >= FLUSH_TOKENS:
                    yield from flush()
                    held, many = [], 0
        if held:
            yield from flush()

    rows = docs.select("text").mapInArrow(count, "size byte, hash long, n long")
    return rows.groupBy("size", "hash").agg(F.sum("n").alias("n"))


class FrequentCounts:
    """Exact counts of the most frequent tokens, found by the first bits of their hash."""

    BITS = 19

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = np.append(hashes[order], np.uint64(0)), np.append(counts[order], -1)
        edges = np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS)
        self.first = np.append(np.searchsorted(hashes[order], edges), len(hashes))

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        """The count of each hash, -1 where it isn't among the frequent ones."""
        found = np.full(len(wanted), -1, dtype=np.int64)
        bucket = (wanted >> np.uint64(64 - self.BITS)).astype(np.int64)
        at, end = self.first[bucket], self.first[bucket + 1]
        left = np.flatnonzero(at < end)
        while len(left):
            here = at[left]
            same = self.hashes[here] == wanted[left]
            found[left[same]] = self.counts[here[same]]
            at[left] += 1
            left = left[~same & (here + 1 < end[left])]
        return found


SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double,"
    " hash long, prior long, pair long, level int, before double, single double, times long"
)


def score_texts(docs: DataFrame, counts: DataFrame, most_frequent: int = FREQUENT, most_probes: int = MOST_PROBES) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model of ``counts`` (see ``count_tokens``).

    ``docs`` has ``doc_id``, ``held_out`` (carried along) and ``text``; counts of up to
    ``most_frequent`` tokens are sent to the tasks, and pairs that take up to ``most_probes``
    probes of the filter.

    Gives one row for each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` tokens that were counted, ``train_tokens``, ``base_score`` (single
    tokens with add-one smoothing) and ``score`` (the model). Null and empty texts
    have one token, their end. Repeated rows are scored each, an empty table gives
    none, and without any counts all tokens are unknown. ``counts`` is read several
    times and should be a written table.
    """
    ship_code()
    spark = docs.sparkSession
    level = F.floor(F.log2("n")).cast("int")
    shape = counts.groupBy("size", level.alias("level")).agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect()
    train = sum(r["n"] for r in shape if r["size"] == 1)
    kinds = sum(r["kinds"] for r in shape if r["size"] == 1)

    def least(size: int, most: int, cost) -> int:
        """The lowest level from which all hashes of a size fit."""
        total = 0
        for r in sorted((r for r in shape if r["size"] == size), key=lambda r: -r["level"]):
            total += r["kinds"] * cost(r["level"])
            if total > most:
                return r["level"] + 1
        return 0

    frequent = least(1, most_frequent, lambda level: 1)
    pairs = least(2, most_probes, lambda level: level + 1)
    probes = sum(r["kinds"] * (r["level"] + 1) for r in shape if r["size"] == 2 and r["level"] >= pairs)
    word_bits = max(2 * SLICE_BITS, math.ceil(math.log2(max(1, probes) / LOAD)))
    top = counts.where((F.col("size") == 1) & (level >= frequent)).select("hash", "n").toPandas()
    send = spark.sparkContext.broadcast
    words = send((top["hash"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)))
    kept = counts.where((F.col("size") == 2) & (level >= pairs)).select("hash", (level + 1).alias("level"))
    filters = [send(part) for part in filter_parts(kept, word_bits)]
    total = train + kinds + 1

    def score(batches):
        exact, stored = FrequentCounts(*words.value), LevelFilter([part.value for part in filters])
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last, data, offsets in byte_slices(batch.column(2)):
                own, starts = tokens(data, offsets)
                text = np.repeat(np.arange(last - first), np.diff(starts))
                count = exact(own)
                rare = count < 0
                single = np.log10((np.where(rare, 0, count) + 1) / total)
                prior = np.concatenate([np.array([END], np.uint64), own[:-1]])
                before = np.concatenate([exact(prior[:1]), count[:-1]])
                # A word that was never counted is taken as seen once when it comes before another.
                after_rare = (before < 0) & (frequent > 0)
                before = np.abs(before)
                pair = pair_hashes(own)
                stands = stored.levels(pair)
                # Tokens whose own count, pair or word before isn't known here are scored after the joins.
                late = rare | after_rare
                if pairs:
                    late |= stands == 0
                trust = np.where(before > 0, TRUST / (1 + np.log2(np.maximum(before, 1))), 0.0)
                share = np.where(stands > 0, np.minimum(1.0, 2.0 ** (stands - 1.0) / np.maximum(before, 1)), 0.0)
                mixed = np.where(stands > 0, np.log10(trust * share + (1 - trust) * 10.0**single), np.log10(1 - trust) + single)
                size = last - first
                add = lambda values: np.bincount(text, values, minlength=size)
                rows = row + np.arange(size)
                spread = mix(rows.astype(np.uint64))
                keys, at, times = np.unique(mix(pair + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[late], return_index=True, return_counts=True)
                at = np.flatnonzero(late)[at]
                many = len(at)
                # Rows without a key get one that no token has, so that they don't meet in one task.
                heads = {
                    "row": rows, "n_tokens": np.diff(starts), "n_known": add(count > 0).astype(np.int64),
                    "base": add(np.where(rare, 0.0, single)), "score": add(np.where(late, 0.0, mixed)),
                    "hash": spread.view(np.int64), "prior": spread.view(np.int64), "pair": spread.view(np.int64), "level": np.zeros(size, np.int32),
                    "before": np.zeros(size), "single": np.zeros(size), "times": np.zeros(size, np.int64),
                }
                tails = {
                    "row": rows[text[at]], "n_tokens": np.zeros(many, np.int64), "n_known": np.zeros(many, np.int64),
                    "base": np.zeros(many), "score": np.zeros(many),
                    "hash": np.where(rare[at], own[at], spread[text[at]]).view(np.int64),
                    "prior": np.where(after_rare[at], prior[at], spread[text[at]]).view(np.int64),
                    "pair": np.where(stands[at] == 0, pair[at], spread[text[at]]).view(np.int64),
                    "level": stands[at].astype(np.int32), "before": before[at], "single": single[at], "times": times,
                }
                made = {k: np.concatenate([heads[k], tails[k]]) for k in heads}
                for name, unknown in (("single", rare), ("before", after_rare)):
                    made[name] = pa.array(made[name].astype(float), mask=np.concatenate([np.zeros(size, bool), unknown[at]]))
                pick = pa.array(np.concatenate([np.arange(size), text[at]]) + first)
                made["doc_id"], made["held_out"] = batch.column(0).take(pick), batch.column(1).take(pick)
                row += size
                names = [f.split()[0] for f in SCORED.split(",")]
                yield pa.RecordBatch.from_arrays([pa.array(made[k]) for k in names], names)

    scored = docs.select("doc_id", "held_out", "text").mapInArrow(score, SCORED)
    rare = counts.where((F.col("size") == 1) & (level < frequent)).select("hash", F.col("n").alias("seen"))
    scored = scored.join(rare, "hash", "left")
    scored = scored.join(rare.select(F.col("hash").alias("prior"), F.col("seen").alias("prior_seen")), "prior", "left")
    scored = scored.withColumn("before", F.coalesce("before", "prior_seen", F.lit(1.0)))
    if pairs:
        others = counts.where((F.col("size") == 2) & (level < pairs)).select(F.col("hash").alias("pair"), (level + 1).alias("joined"))
        scored = scored.join(others, "pair", "left").withColumn("level", F.greatest("level", F.coalesce("joined", F.lit(0))))
    single = F.coalesce("single", F.log10((F.coalesce("seen", F.lit(0)) + 1) / F.lit(float(total))))
    known = F.greatest("before", F.lit(1.0))
    trust = F.when(F.col("before") > 0, TRUST / (1 + F.log2(known))).otherwise(0.0)
    share = F.least(F.lit(1.0), F.pow(F.lit(2.0), F.col("level") - 1) / known)
    mixed = F.when(F.col("level") > 0, F.log10(trust * share + (1 - trust) * F.pow(F.lit(10.0), single))).otherwise(F.log10(1 - trust) + single)
    own = F.when(F.col("single").isNull(), F.col("times")).otherwise(0)
    return (
        scored.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("seen") > 0, own).otherwise(0)).alias("n_known"),
            F.lit(train).cast("long").alias("train_tokens"),
            F.sum(F.col("base") + own * single).alias("base_score"),
            F.sum(F.col("score") + F.col("times") * mixed).alias("score"),
        )
        .drop("row")
    )


def scored_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model of six sevenths of them, chosen by a hash of ``doc_id``.

    The other documents are marked ``held_out``. A null ``doc_id`` is not held out.
    """
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "text"
    )
    path = fresh_dir(spark, "token-counts")
    with text_batches(spark, BATCH_TEXTS):
        count_tokens(docs.where("not held_out")).write.parquet(path)
    return score_texts(docs, spark.read.parquet(path))
