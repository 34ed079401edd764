"""Near copies of documents by order MinHash.

A text's five-word shingles are labelled with their occurrence number. Each of
many hash functions picks the few smallest of them, and these, in the order in
which they stand in the text, make one sketch. Texts that share a sketch are
candidates: they have most shingles in common and in the same order. Candidates
are then aligned shingle by shingle.

Within a group of texts that share a sketch not all pairs are compared. Each group
has a pivot, its most connected text. A text is first compared with one pivot only,
the most connected one of all its groups, which mostly tells its class. Then it is
compared with those pivots of its other groups that are not of its class, and the pivots
leave. Groups that
are still not connected mostly hold texts that share a long passage but differ in
the rest, and their pairs grow with the square of their number. These texts are
compared by their rare shingles instead: near copies have nearly all shingles in
common, so they must share one of their rarest fifth. No near copies among them
are missed, and a passage that many texts share brings no pairs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import connect
from orderflow.llm.filters import LevelFilter, build_filter
from orderflow.llm.text import byte_slices, mix, word_hashes
from orderflow.session import fresh_dir, ship_code, table_path

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 40
PICKED = 6
# So many shingles of a text are looked at, on average, for the smallest ones.
SHORTLIST = 24
FILTER_WORD_BITS = 19
FLUSH_SHINGLES = 1 << 21

_PAD = np.uint64(0x1B873593CC9E2D51)
_NOISE = np.random.default_rng(97).integers(0, 2**63, (2, SKETCHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence number, and where each text's shingles start.

    A text of fewer than five words is filled up to one shingle.
    """
    short = np.maximum(0, SHINGLE - np.diff(starts))
    if short.any():
        words = np.insert(words, np.repeat(starts[1:], short), _PAD)
        starts = starts + np.concatenate([[0], np.cumsum(short)])
    total = np.zeros(len(words) - SHINGLE + 1, dtype=np.uint64)
    for at in range(SHINGLE):
        total += words[at : at + len(total)] * np.uint64(pow(0x9E3779B97F4A7C15, at + 1, 2**64))
    sizes = np.diff(starts) - SHINGLE + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    kept = mix(total)[np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], sizes)]
    text = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    own = mix(kept + text * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    at = np.arange(len(order))
    number = at - np.maximum.accumulate(np.where(new, at, 0))
    kept = kept.copy()
    kept[order] += number.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    return kept, first


def order_sketches(kept: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``SKETCHES`` order sketches for each text."""
    sizes = np.diff(first)
    texts = len(sizes)
    text = np.repeat(np.arange(texts), sizes)
    share = np.minimum(1.0, SHORTLIST / sizes)
    limit = np.where(share < 1, share * 2.0**64, 2.0**64 - 2048).astype(np.uint64)[text]
    enough = np.minimum(PICKED, sizes)
    out = np.empty((texts, SKETCHES), dtype=np.uint64)
    for j in range(SKETCHES):
        hashes = (kept ^ _NOISE[0, j]) * _NOISE[1, j]
        low = hashes <= limit
        few = np.bincount(text[low], minlength=texts) < enough
        if few.any():
            low |= few[text]
        at = np.flatnonzero(low)
        order = np.lexsort((hashes[at], text[at]))
        at = at[order]
        begin = np.searchsorted(text[at], np.arange(texts))
        rank = np.arange(len(at)) - begin[text[at]]
        at, rank = at[rank < PICKED], rank[rank < PICKED]
        places = np.full((texts, PICKED), len(kept), dtype=np.int64)
        places[text[at], rank] = at
        places.sort(axis=1)
        picked = np.append(kept, _PAD)[places]
        total = np.full(texts, j + 1, dtype=np.uint64)
        for column in range(PICKED):
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + picked[:, column])
        out[:, j] = total
    return out


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether two texts, given by their shingles, are near copies.

    The shared share of their distinct shingles must reach ``least``, and as many of
    the shared ones must align in order, within the band of diagonals that texts
    of such a similarity can need.
    """
    a, place_a = np.unique(a, return_index=True)
    b, place_b = np.unique(b, return_index=True)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return False
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[at] == a
    shared = int(both.sum())
    if shared < least * (len(a) + len(b) - shared):
        return False
    x, y = place_a[both], place_b[at[both]]
    y = y[np.argsort(x)]
    x = np.sort(x)
    band = (1 - least) * (max(x[-1], y.max()) + 1) + SHINGLE
    y = y[np.abs(y - x) <= band]
    if (np.diff(y) > 0).all():
        return len(y) >= least * shared
    ends: list[int] = []  # of the shortest-ending aligned chains of each length
    for place in y.tolist():
        k = bisect_left(ends, place)
        ends[k : k + 1] = [place]
    return len(ends) >= least * shared


def text_nodes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64 bits of each text's MD5: equal for exact copies."""
    whole = data.tobytes()
    digests = b"".join(hashlib.md5(whole[a:b]).digest()[:8] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    return np.frombuffer(digests, dtype=">u8").astype(np.uint64)


def _sketch(batches):
    for batch in batches:
        for first, last, data, offsets in byte_slices(batch.column(1)):
            sketches = order_sketches(*shingles(*word_hashes(data, offsets))).view(np.int64)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1, dtype=np.int32) * SKETCHES), pa.array(sketches.ravel()))
            node = pa.array(text_nodes(data, offsets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), node, listed], ["doc_id", "node", "sketches"]
            )


def _shingles_of(wanted: np.ndarray, docs: DataFrame) -> DataFrame:
    """The shingles of the texts that a filter may hold: ``node``, ``shingles``; a text may come more than once."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def read(batches):
        stored, seen = LevelFilter(sent.value), set()
        for batch in batches:
            for _, _, data, offsets in byte_slices(batch.column(0)):
                nodes = text_nodes(data, offsets)
                chosen = [i for i in np.flatnonzero(stored.levels(nodes, 1)).tolist() if nodes[i] not in seen]
                if not chosen:
                    continue
                seen.update(nodes[chosen].tolist())
                if len(seen) > 1_000_000:
                    seen.clear()
                kept, first = shingles(*word_hashes(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes[chosen].view(np.int64)),
                        pa.array([kept[first[i] : first[i + 1]].astype(np.uint32).tobytes() for i in chosen], pa.binary()),
                    ],
                    ["node", "shingles"],
                )

    return docs.select("text").mapInArrow(read, "node long, shingles binary").dropDuplicates(["node"])


def _verify(batches):
    for batch in batches:
        a, b, x, y = (batch.column(i) for i in range(4))
        own = lambda value: np.frombuffer(value.as_buffer(), dtype=np.uint32)
        linked = pa.array([similar(own(p), own(q)) for p, q in zip(x, y)], pa.bool_())
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(linked)


def _rarity_keys(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each of ``texts`` (``node``, ``label``, ``shingles``), as far as another text has them too.

    Gives ``key``, ``node``, ``label``, ``size`` (distinct shingles of the text) and ``at``, how many of them
    are rarer. All texts order their shingles alike, by the logarithm of the number of texts and then by hash.
    """
    own = lambda value: mix(np.unique(np.frombuffer(value.as_buffer(), dtype=np.uint32)).astype(np.uint64))

    def count(batches):
        held, many = [], 0

        def flush():
            hashes, n = np.unique(np.concatenate(held), return_counts=True)
            for at in range(0, len(hashes), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[part].view(np.int64)), pa.array(n[part])], ["hash", "n"])

        for batch in batches:
            for value in batch.column(0):
                held.append(own(value))
                many += len(held[-1])
                if many >= FLUSH_SHINGLES:
                    yield from flush()
                    held, many = [], 0
        if held:
            yield from flush()

    counts = texts.select("shingles").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    shared = counts.where("n > 1").select("hash", F.floor(F.log2("n")).cast("int").alias("level"))
    sent = texts.sparkSession.sparkContext.broadcast(build_filter(shared, FILTER_WORD_BITS))

    def keys(batches):
        stored = LevelFilter(sent.value)
        for batch in batches:
            for node, label, value in zip(*(batch.column(i) for i in range(3))):
                hashes = own(value)
                levels = stored.levels(hashes)
                # The first shingle that two near copies share has at most this many before it.
                first = np.lexsort((hashes, levels))[: int((1 - SIMILARITY) * len(hashes) + 1e-6) + 1]
                at = np.flatnonzero(levels[first])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[first[at]].view(np.int64)),
                        pa.array(np.full(len(at), node.as_py())), pa.array(np.full(len(at), label.as_py())),
                        pa.array(np.full(len(at), len(hashes), np.int32)), pa.array(at.astype(np.int32)),
                    ],
                    ["key", "node", "label", "size", "at"],
                )

    return texts.select("node", "label", "shingles").mapInArrow(keys, "key long, node long, label long, size int, at int")


def _rare_pairs(texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of ``texts`` with different labels that can be near copies, by their rare shingles."""
    path = fresh_dir(texts.sparkSession, "rare-shingles")
    _rarity_keys(texts).write.parquet(path)
    keys = texts.sparkSession.read.parquet(path)
    # Texts of the label that most texts with a key have are not paired with each other.
    labels = keys.groupBy("key", "label").count().groupBy("key")
    main = labels.agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("labels"))
    keys = keys.join(main.where("labels > 1"), "key").drop("labels")
    x, y = keys.where("label <> main").alias("x"), keys.alias("y")
    # What two texts share stands at or after their first common shingle.
    rest = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    needed = (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    met = (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label")) & (rest >= needed)
    return x.join(y, met).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _linked(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are near copies."""
    return (
        pairs.join(shingled.withColumnRenamed("shingles", "x"), F.col("a") == F.col("node")).drop("node")
        .join(shingled.withColumnRenamed("shingles", "y"), F.col("b") == F.col("node"))
        .select("a", "b", "x", "y")
        .mapInArrow(_verify, "a long, b long")
        .checkpoint()
    )


def copy_classes(docs: DataFrame) -> DataFrame:
    """The class of near copies of every row of ``docs`` (``doc_id``, ``text``).

    Gives ``doc_id``, ``node`` (64 bits of the text's MD5), ``class_id`` (the smallest
    ``doc_id`` of the class), ``class_node`` (the text it has) and ``class_size`` rows.
    Two rows share a class if a chain of texts leads from one to the other in which each has
    0.8 or more of its five-word shingles in common with the next, in the same
    order. Case is ignored. Null and empty texts are copies of each other; repeated
    rows share a class; a class of rows without any ``doc_id`` has a null ``class_id``. An empty table gives no rows; further
    columns are not read.
    """
    ship_code()
    spark = docs.sparkSession
    path = fresh_dir(spark, "near-copies")
    docs.select("doc_id", "text").mapInArrow(_sketch, "doc_id long, node long, sketches array<long>").write.parquet(f"{path}/sketches")
    rows = spark.read.parquet(f"{path}/sketches")
    texts = rows.dropDuplicates(["node"]).select("node", F.explode("sketches").alias("sketch"))
    sizes = texts.groupBy("sketch").count().where("count > 1")
    texts.join(sizes, "sketch").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    central = members.groupBy("node").agg(F.sum("count").alias("central"))
    members = members.join(central, "node").select("sketch", "node", "central").checkpoint()
    wanted = build_filter(central.select(F.col("node").alias("hash"), F.lit(1).alias("level")), FILTER_WORD_BITS)
    _shingles_of(wanted, docs).write.parquet(f"{path}/shingles")
    shingled = spark.read.parquet(f"{path}/shingles")

    links = labels = None
    for every in (False, True):
        named = members.withColumn("label", F.col("node"))
        if labels is not None:
            named = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        pivot = named.groupBy("sketch").agg(F.min(F.struct(-F.col("central"), "node", "label")).alias("pivot"))
        # There is nothing more to learn from a pivot of a text's own class.
        near = named.join(pivot, "sketch").where("label <> pivot.label").groupBy("node")
        # A text meets the same pivot in many groups: its pivots are gathered before pairs are made.
        near = near.agg((F.collect_set("pivot.node") if every else F.array(F.min("pivot")["node"])).alias("pivots"))
        pairs = near.select("node", F.explode("pivots").alias("p")).select(F.least("node", "p").alias("a"), F.greatest("node", "p").alias("b"))
        found = _linked(pairs.distinct(), shingled)
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connect(links)
        # A text that all others of its group were compared with leaves the group, and so do groups of one class.
        left = members
        if every:
            left = members.join(pivot.select("sketch", "pivot.node"), ["sketch", "node"], "left_anti")
        known = left.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        open_groups = known.groupBy("sketch").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
        members = left.join(open_groups.select("sketch"), "sketch", "left_semi").checkpoint()
        if members.isEmpty():
            break
    else:
        texts = members.select("node").distinct().join(labels, "node", "left").join(shingled, "node")
        found = _linked(_rare_pairs(texts.withColumn("label", F.coalesce("label", "node")).checkpoint()), shingled)
        if not found.isEmpty():
            labels = connect(links.union(found))

    named = rows.select("doc_id", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = named.select("doc_id", "node", "label")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node"))
    classes = named.groupBy("label").agg(best.alias("best"), F.count("*").alias("class_size"))
    return named.join(classes, "label").select(
        "doc_id", "node", F.col("best.doc_id").alias("class_id"), F.col("best.node").alias("class_node"), "class_size"
    )


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies, the one with the smallest ``doc_id``, with all its columns."""
    none = F.lit(-(2**63))
    kept = copy_classes(docs).select(F.coalesce("class_id", none).alias("_id"), F.col("class_node").alias("_node")).distinct()
    node = F.conv(F.substring(F.md5(F.coalesce("text", F.lit("")).cast("binary")), 1, 16), 16, -10).cast("long")
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce("doc_id", none).alias("_id"), node.alias("_node"))
    return rows.join(kept, ["_id", "_node"]).dropDuplicates(["_id", "_node"]).select("_row.*")


def near_copies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return copy_classes(spark.read.parquet(table_path(tables_dir, "documents"))).drop("node", "class_node")
