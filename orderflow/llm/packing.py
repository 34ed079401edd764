"""Packing tokenised documents into training sequences of a fixed length.

Documents stay in order. Where one sequence ends and the next begins is chosen
by dynamic programming: a cut costs nothing at the end of a document, a little
at the end of a sentence, more inside a sentence, and every padded token costs
one. The cheapest earlier cut within reach is the head of a monotone queue, so
the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.text import byte_slices
from orderflow.session import ship_code, table_path

LENGTH = 2048
SENTENCE_CUT = 8
INNER_CUT = 128
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 1_000_000
END_ID = 1

# How byte-level vocabularies split text before merging bytes.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for single bytes in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokens:
    """Token ids of whole texts for a byte-level tokenizer file, remembering words.

    Such a tokenizer never joins a space to what stands before it, so a text can
    be cut before its single spaces and each piece looked up. Texts with runs of
    spaces or special tokens are left to the tokenizer itself.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        letters = _printable_bytes()
        vocabulary = {t: i for t, i in self.whole.get_vocab(with_added_tokens=False).items() if t not in self.special}
        spelled = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}
        self.merge = tiktoken.Encoding("words", pat_str=PRETOKENS, mergeable_ranks=spelled, special_tokens={}).encode_ordinary
        self.ends_sentence = np.zeros(self.whole.get_vocab_size() + 1, dtype=bool)
        for token, number in spelled.items():
            self.ends_sentence[number] = token[-1:] in (b".", b"!", b"?", b"\n")
        self.forget()

    def forget(self) -> None:
        tokens = self

        class Known(dict):
            def __missing__(self, word: str) -> int:
                self[word] = number = tokens.learn(word)
                return number

        self.known = Known()
        self.first, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used, self.words = np.zeros(1 << 18, np.uint32), 0, 0

    def learn(self, word: str) -> int:
        """The number of a new word; -1 if it can't stand for itself."""
        if not word or word.isspace() or any(s in word for s in self.special):
            return -1
        ids = self.merge(" " + word)
        if self.words == len(self.first):
            self.first, self.count = np.resize(self.first, 2 * self.words), np.resize(self.count, 2 * self.words)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.first[self.words], self.count[self.words] = self.used, len(ids)
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.words += 1
        return self.words - 1

    def encode(self, text: str) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.forget()
        head, *rest = text.split(" ")
        numbers = np.fromiter(map(self.known.__getitem__, rest), np.int64, len(rest))
        if (len(numbers) and numbers.min() < 0) or any(s in head for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        counts = self.count[numbers]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[numbers] - ends + counts, counts)
        return np.concatenate([np.array(self.merge(head), dtype=np.uint32), self.ids[at]])


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> list[int]:
    """The cheapest ends of sequences among ``cuts``, the last of which always ends one.

    ``cuts`` are increasing token positions above 0, at most ``length`` apart.
    """
    places, costs = [0, *cuts.tolist()], [0, *penalties.tolist()]
    total, before = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for i in range(1, len(places)):
        while places[i] - places[queue[0]] > length:
            queue.popleft()
        before[i] = queue[0]
        # Padding is length minus the distance between cuts; the distances add up to a constant.
        total[i] = cost = total[queue[0]] + length + costs[i]
        while queue and total[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
    chosen, i = [], len(places) - 1
    while i:
        chosen.append(places[i])
        i = before[i]
    return chosen[::-1]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``ids`` may be cut, and what each costs; ``ends`` are the ends of documents."""
    penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
    penalty[1:][ends_sentence[ids]] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[0] = -1
    cuts = np.flatnonzero(penalty >= 0)
    step = max(1, length // 16)
    gaps = np.diff(cuts, prepend=0)
    extra = [np.arange(cuts[i] - gaps[i] + step, cuts[i], step) for i in np.flatnonzero(gaps > step)]
    if extra:
        extra = np.concatenate(extra)
        penalty[extra] = INNER_CUT
        cuts = np.sort(np.concatenate([cuts, extra]))
    return cuts, penalty[cuts]


def pack_stream(docs: Iterator[tuple], ends_sentence: np.ndarray, length: int = LENGTH) -> Iterator[list[tuple]]:
    """Packs (document, ids) in order; yields lists of pieces of finished sequences.

    A piece is (document, start in it, length, crc32 of its ids, tokens of the
    document, sequence from 0, offset in the sequence). The last sequence of a
    block of tokens is packed again with the next block, so only the very last
    one is filled no further.
    """
    waiting, size, sequence = [], 0, 0

    def pack(last: bool) -> list[tuple]:
        nonlocal waiting, size, sequence
        ids = np.concatenate([w[3] for w in waiting])
        ends = np.cumsum([len(w[3]) for w in waiting])
        chosen = choose_cuts(*possible_cuts(ids, ends, ends_sentence, length), length)
        pieces, rest, begin, w = [], [], 0, 0
        for number, end in enumerate(chosen):
            at = begin
            while at < end:
                doc, start, total, own = waiting[w]
                inner = at - (ends[w] - len(own))
                stop = min(end, int(ends[w]))
                part = own[inner : inner + stop - at]
                if number == len(chosen) - 1 and not last:
                    rest.append((doc, start + inner, total, part))
                else:
                    crc = zlib.crc32(np.ascontiguousarray(part, dtype="<u4"))
                    pieces.append((doc, int(start + inner), len(part), crc, total, sequence, at - begin))
                w += stop == ends[w]
                at = stop
            begin = end
            sequence += 1
        sequence -= not last
        waiting, size = rest, sum(len(r[3]) for r in rest)
        return pieces

    for doc, ids in docs:
        waiting.append((doc, 0, len(ids), ids))
        size += len(ids)
        if size >= BLOCK_TOKENS:
            yield pack(False)
    if waiting:
        yield pack(True)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``) packed into sequences of at most ``length`` tokens.

    ``tokenizer`` is the text of a byte-level tokenizer's JSON file; each
    document's ids are followed by ``end_id``. Every partition packs its own
    sequences in the order of its rows. Null and empty texts give one piece with
    the end id alone, repeated rows are packed each, a null ``doc_id`` stays
    null, an empty table gives no pieces; further columns are not read.
    """
    ship_code()

    def pack(batches):
        words = WordTokens(tokenizer)
        end = np.array([end_id], dtype=np.uint32)

        def encoded():
            for batch in batches:
                numbers = batch.column(0).to_pylist()
                for first, last, _, _ in byte_slices(batch.column(1)):
                    texts = batch.column(1).slice(first, last - first).to_pylist()
                    for number, text in zip(numbers[first:last], texts):
                        yield number, np.concatenate([words.encode(text), end]) if text else end

        base = TaskContext.get().partitionId() << 33
        names = [f.split()[0] for f in PIECES.split(", ")]
        for pieces in pack_stream(encoded(), words.ends_sentence, length):
            columns = [pa.array(c, pa.int64()) for c in zip(*pieces)]
            if columns:
                columns[5] = pa.array(np.asarray(columns[5]) + base)
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_definition())
