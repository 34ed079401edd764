"""Secrets in texts: passwords, access keys and tokens, found by rules and by a trained tagger.

Three rules find the plain cases: a value assigned to a name such as ``password`` or
``api_key``, access keys that start with AKIA, and long hexadecimal runs. A linear-chain
conditional random field finds further ones. It tags the tokens of each run of value
characters as the begin of a secret, inside one, or outside, from their shape, the words
and signs around the run, and how much the text looks like a settings file. Viterbi's
method finds the best tags. Only runs of twelve or more characters with a letter and a
digit can hold a secret; the others are outside by definition, so each run is decoded alone.

The field is trained on the session's driver from a bounded sample of the texts' own runs,
with the rules as teachers, and on made-up settings lines that show other kinds of secrets
and of harmless values.

Defined results: a null or empty text has no secrets; an empty table gives an empty table;
very long texts are read whole; all columns are kept, but one named ``secrets`` is replaced.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import ship_code, table_path

RULES = ("assign", "access", "hex")
TAGGED = "tagged"
KINDS = (*RULES, TAGGED)
SPANS = "array<struct<start: int, end: int, kind: string>>"

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_LENGTH = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

VALUE_RUN = re.compile(r"(?=[0-9+/_.=-]*[A-Za-z])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{12,}")
TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]+")
WORDS_BEFORE = re.compile(r"[A-Za-z]+|[^\sA-Za-z]")
NEAR = 32

# How many runs of the texts' own are learned from, and from how many texts about.
SAMPLE_RUNS = 4000
SAMPLE_TEXTS = 4000
MOST_TOKENS = 16

BEGIN, INSIDE, OUTSIDE = range(3)
BUCKETS = 1 << 14
# A secret can't go on where none has begun.
FORBIDDEN = -1e4


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the rules find, in code points."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    spans += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in HEX_RUN.finditer(text)]


def _level(value: float, *limits: float) -> int:
    return sum(value > limit for limit in limits)


def _shape(token: str) -> list[str]:
    """What a token looks like, whatever it says."""
    kinds = "".join("0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c for c in token)
    size = len(token)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / size
    digits = kinds.count("0") / size
    vowels = sum(c in "aeiouAEIOU" for c in token) / size
    length = _level(size, 3, 7, 11, 15, 19, 31)
    mixed = "".join(sorted(set(kinds)))[:4]
    return [
        f"kinds {mixed}",
        f"length {length} {mixed}",
        f"changes {_level(changes, 0, 0.1, 0.25, 0.4)} {length}",
        f"digits {_level(digits, 0, 0.1, 0.3, 0.6, 0.99)} {_level(vowels, 0.05, 0.15, 0.3)}",
    ]


def _settings_level(text: str) -> int:
    """How much a text looks like a settings file, from 0 to 3."""
    signs = text.count("=") + text.count(";") + text.count("{") + text.count("_")
    return _level(signs / (len(text) + 1), 0.001, 0.01, 0.03)


def run_features(text: str, start: int, end: int, file_level: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """The tokens of a run of value characters and the numbers of each one's features."""
    tokens = [(start + m.start(), start + m.end()) for m in TOKEN.finditer(text[start:end])]
    before = WORDS_BEFORE.findall(text[max(0, start - NEAR) : start].lower())
    words = [w for w in before if w.isalpha()]
    around = [
        f"word before {words[-1] if words else ''}",
        f"second word before {words[-2] if len(words) > 1 else ''}",
        f"sign before {before[-1] if before and not before[-1].isalpha() else ''}",
        f"character after {text[end : end + 1]}",
        f"file {file_level}",
        f"tokens {_level(len(tokens), 1, 3, 5, 9)}",
    ]
    shapes = [_shape(text[a:b]) for a, b in tokens]
    features = []
    for i, shape in enumerate(shapes):
        near = [f"left {shapes[i - 1][0] if i else ''}", f"right {shapes[i + 1][0] if i + 1 < len(shapes) else ''}"]
        features.append([zlib.crc32(f.encode()) % BUCKETS for f in (*shape, *near, *around)])
    return tokens, features


class SecretTagger:
    """A linear-chain conditional random field over begin, inside and outside."""

    def __init__(self):
        self.weights = np.zeros((BUCKETS, 3))
        self.moves = np.zeros((3, 3))
        self.allowed = np.zeros((3, 3))
        self.allowed[OUTSIDE, INSIDE] = FORBIDDEN
        self.first = np.array([0.0, FORBIDDEN, 0.0])

    def fit(self, runs: list[tuple[list[list[int]], list[int]]], steps: int = 80, rate: float = 0.2, decay: float = 1e-4) -> SecretTagger:
        """Raises the likelihood of the tags of ``runs`` (features and tag of each token), step by step."""
        runs = sorted(runs, key=lambda run: -len(run[1]))
        size = len(runs[0][1])
        given = np.zeros((len(runs), size, 3))
        for i, (_, tags) in enumerate(runs):
            given[i, np.arange(len(tags)), tags] = 1
        real = given.any(axis=2)
        numbers = np.array([token for features, _ in runs for token in features])
        pairs = np.einsum("nti,ntj->ij", given[:, :-1], given[:, 1:])
        means = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        squares = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for step in range(1, steps + 1):
            tag_odds, pair_odds = self._expected(numbers, real)
            missing = np.repeat((given - tag_odds)[real], numbers.shape[1], axis=0)
            gradient = np.stack([np.bincount(numbers.ravel(), missing[:, k], BUCKETS) for k in range(3)], axis=1)
            for k, (value, slope) in enumerate(((self.weights, gradient), (self.moves, pairs - pair_odds))):
                slope = slope / len(runs) - decay * value
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                value += rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def _expected(self, numbers: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The odds of each token's tags and the sum of those of neighbouring tags, by forward and backward sums.

        ``real`` says which places of the runs hold tokens; the longest run comes first.
        """
        scores = np.zeros((*real.shape, 3))
        scores[real] = self.weights[numbers].sum(axis=1)
        moves = self.moves + self.allowed
        size = scores.shape[1]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0] + self.first
        going = real.sum(axis=0)
        for t in range(1, size):
            n = going[t]
            forward[:n, t] = np.logaddexp.reduce(forward[:n, t - 1, :, None] + moves, axis=1) + scores[:n, t]
            forward[n:, t] = forward[n:, t - 1]
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        pair_odds = np.zeros((3, 3))
        for t in range(size - 2, -1, -1):
            n = going[t + 1]
            ahead = moves + (scores[:n, t + 1] + backward[:n, t + 1])[:, None, :]
            backward[:n, t] = np.logaddexp.reduce(ahead, axis=2)
            pair_odds += np.exp(forward[:n, t, :, None] + ahead - whole[:n, :, None]).sum(axis=0)
        return np.exp(forward + backward - whole[:, None]), pair_odds

    def tags(self, features: list[list[int]]) -> list[int]:
        """The most likely tags of a run, by Viterbi's method."""
        scores = self.weights[np.array(features)].sum(axis=1)
        moves = self.moves + self.allowed
        best, origins = self.first + scores[0], []
        for own in scores[1:]:
            ways = best[:, None] + moves
            origins.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        tags = [int(best.argmax())]
        for origin in reversed(origins):
            tags.append(int(origin[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret that the tags mark."""
        found, file_level = [], None
        for run in VALUE_RUN.finditer(text):
            file_level = _settings_level(text) if file_level is None else file_level
            tokens, features = run_features(text, run.start(), run.end(), file_level)
            for (start, end), tag in zip(tokens, self.tags(features)):
                if tag == BEGIN:
                    found.append((start, end))
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], end)
        return found


def labelled_runs(text: str, secrets: list[tuple[int, int]]) -> Iterator[tuple[list[list[int]], list[int]]]:
    """Features and tags of each run, where ``secrets`` are known; a secret holds whole tokens."""
    file_level = _settings_level(text)
    for run in VALUE_RUN.finditer(text):
        tokens, features = run_features(text, run.start(), run.end(), file_level)
        if len(tokens) > MOST_TOKENS:
            continue
        tags, inside = [], None
        for start, end in tokens:
            secret = next((s for s in secrets if s[0] < end and start < s[1]), None)
            tags.append(OUTSIDE if secret is None else INSIDE if secret == inside else BEGIN)
            inside = secret
        yield features, tags


def settings_lines(seed: int, count: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Made-up lines, each with one value: half of them secrets of many forms, half harmless values."""
    rng = random.Random(seed)
    alnum, lower = string.ascii_letters + string.digits, string.ascii_lowercase
    draw = lambda letters, least, most: "".join(rng.choices(letters, k=rng.randint(least, most)))
    word = lambda: draw(lower, 3, 9)
    secrets = [
        lambda: draw(alnum, 20, 64),
        lambda: draw(alnum + "+/", 24, 64) + "=" * rng.randrange(3),
        lambda: f"{draw(lower, 2, 4)}_{draw(alnum, 24, 40)}",
        lambda: f"{draw(lower, 2, 3)}-{draw(alnum, 10, 14)}-{draw(alnum, 20, 32)}",
        lambda: ".".join(f"ey{draw(alnum, 20, 60)}" for _ in range(2)) + "." + draw(alnum + "_-", 24, 43),
    ]
    harmless = [
        lambda: f"{word()}.{word()}{rng.randrange(99)}.{rng.choice(['com', 'org', 'net'])}",
        lambda: f"{word()}-{rng.randrange(20)}.{rng.randrange(20)}.{rng.randrange(20)}.tar.gz",
        lambda: f"/{word()}/{word()}/{word()}{rng.randrange(10)}.{rng.choice(['py', 'txt', 'html'])}",
        lambda: f"20{rng.randrange(10, 30)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}T10",
        lambda: f"{word()}_{word()}_{word()}{rng.randrange(100)}",
        lambda: f"{word()}{word()}{rng.randrange(1000)}",
        lambda: f"{word().upper()}-{rng.randrange(10**5, 10**7)}",
    ]
    before = ["auth", "bearer", "credential", "private key", "signing key", "access", "login", "client", "pwd", "webhook"]
    plain = ["see", "file", "host", "version", "path", "name", "from", "the", "id", "order", "at", "url", "client", "access"]
    for _ in range(count):
        is_secret = rng.random() < 0.5
        value = rng.choice(secrets if is_secret else harmless)()
        name = rng.choice(before if is_secret and rng.random() < 0.8 else plain)
        line = f"{' '.join(word() for _ in range(rng.randrange(4)))} {name}{rng.choice([' ', '=', ': ', ' = ', '=' + chr(34)])}"
        yield line + value + rng.choice(["", " ", "\n", '"', ";"]), [(len(line), len(line) + len(value))] if is_secret else []


def train_tagger(docs: DataFrame, text_col: str = "text", lines: int = 4000) -> SecretTagger:
    """A tagger trained on about ``SAMPLE_TEXTS`` texts, ``SAMPLE_RUNS`` of their runs at most, and made-up lines."""

    def learn(batches):
        for batch in batches:
            runs = []
            for text in batch.column(0).to_pylist():
                taught = [m.span(2) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
                taught += [span[:2] for span in rule_spans(text) if span[2] != "assign"]
                runs.extend(labelled_runs(text, taught))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in runs], pa.list_(pa.list_(pa.int32()))), pa.array([t for _, t in runs], pa.list_(pa.int32()))],
                ["features", "tags"],
            )

    count = docs.count()
    drawn = F.pmod(F.xxhash64(text_col), F.lit(max(1, count // SAMPLE_TEXTS))) == 0
    sample = docs.where(F.col(text_col).isNotNull() & drawn).select(text_col)
    runs = sample.mapInArrow(learn, "features array<array<int>>, tags array<int>")
    own = runs.orderBy(F.xxhash64("features"), "tags").limit(SAMPLE_RUNS).collect()
    made = [run for line, secrets in settings_lines(1, lines) for run in labelled_runs(line, secrets)]
    return SecretTagger().fit(made + [(r["features"], r["tags"]) for r in own])


def find_secrets(docs: DataFrame, tagger: SecretTagger | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: start, end (exclusive) and kind of each, in code points and in order.

    What the tagger finds is added where no rule has found anything.
    """
    ship_code()
    tagger = tagger or train_tagger(docs, text_col)

    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            text = text.as_py() or ""
            spans = rule_spans(text)
            added = [s for s in tagger.spans(text) if not any(s[0] < end and start < s[1] for start, end, _ in spans)]
            spans += [(start, end, TAGGED) for start, end in added]
            spans.sort(key=lambda span: (span[0], KINDS.index(span[2])))
            found.append([{"start": start, "end": end, "kind": kind} for start, end, kind in spans])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return docs.withColumn("secrets", F.arrow_udf(scan, SPANS)(text_col))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of the rules, their spans as a hash, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    by_rule = F.filter("secrets", lambda s: s["kind"] != TAGGED)
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in RULES],
        F.sha2(_listed(by_rule).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
