"""Quality of documents by weak supervision.

Simple rules look at each text and vote "good", "bad" or abstain. How far each
rule can be trusted is not set by hand: expectation-maximisation estimates, from
the votes of all documents, how often each rule votes each way on good and on
bad texts, on mere noise and on toxic ones, and every document gets the posterior
probability that it is good. What makes a text toxic is learned from labelled documents.
The votes are counted by pattern first, so the estimation works on a table of at
most 3 ** (number of rules) rows, however many documents there are.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.expressions import bind
from orderflow.session import fresh_dir, table_path, work_root

# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "it",
    "le", "la", "les", "des", "et", "en", "un", "une", "que", "pour",
    "der", "die", "das", "und", "ist", "von", "mit", "nicht", "den", "ein",
    "el", "los", "las", "del", "por", "con", "para", "una", "se", "su",
)
# Toxic texts are told by how their words begin, so that one sign covers a word's endings.
BEGINNING = 4
# At most so many labelled documents are looked at to learn the beginnings, and so many of these are used.
MOST_LABELS = 20_000
MOST_BEGINNINGS = 256
# A beginning is learned if it stands in so many toxic texts and is so many times as frequent in them as in others.
LEAST_TOXIC = 3
TIMES_AS_FREQUENT = 50
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A rule votes good up to the first share and bad from the second; between them it abstains.
RULES = {
    "symbols": (0.02, 0.1),
    "repetition": (0.2, 0.4),
    "lines": (0.1, 0.3),
    "capitals": (0.1, 0.3),
    "no_function_words": (0.92, 0.97),
    "marks": (0.05, 0.2),
    # A number of beginnings, not a share. Their absence says nothing of the quality.
    "toxic": (-1, 1),
}
CLASSES = ("good", "noise", "toxic")
# For each class the logarithms of its share and, rule by rule, of how often it casts each vote.
Model = dict[str, tuple[float, list[dict[int, float]]]]


def _beginnings(words: Column) -> Column:
    return F.transform(words, lambda w: F.lower(F.substring(w, 1, BEGINNING)))


class ToxicWords(NamedTuple):
    """How the words of toxic texts begin, and the shares of toxic and of other texts that have such a word."""

    beginnings: list[str] = []
    on_toxic: float = 0.5
    on_others: float = 0.5


def toxic_words(docs: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> ToxicWords:
    """How words begin that toxic documents have and others hardly ever, by ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Learned from at most ``most_labels`` labelled documents, picked by a hash of their
    ids. Labels that are null or belong to no document teach nothing; without toxic
    documents nothing is learned.
    """
    work_root(docs.sparkSession)
    picked = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    words = F.split(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+")
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    # The empty beginning stands in every text and so counts them.
    own = F.array_distinct(F.array_append(_beginnings(words), F.lit("")))
    texts = texts.select("toxic", own.alias("own")).checkpoint()
    counts = texts.select("toxic", F.explode("own").alias("b")).groupBy("b").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")
    ).checkpoint()
    every = counts.where("b = ''").first()
    if every is None or not every["toxic"]:
        return ToxicWords()
    times = (F.col("toxic") / every["toxic"]) / ((F.col("other") + 0.5) / (every["other"] + 0.5))
    learned = counts.where((F.length("b") == BEGINNING) & (F.col("toxic") >= LEAST_TOXIC) & (times >= TIMES_AS_FREQUENT))
    found = [r["b"] for r in learned.orderBy(F.desc("toxic"), "b").limit(MOST_BEGINNINGS).collect()]
    has = F.arrays_overlap("own", F.lit(found).cast("array<string>")).cast("int")
    met = {r["toxic"]: r["met"] for r in texts.groupBy("toxic").agg(F.sum(has).alias("met")).collect()}
    return ToxicWords(found, (met[1] + 0.5) / (every["toxic"] + 1), (met.get(0, 0) + 0.5) / (every["other"] + 1))


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` stand in a three-word window that comes twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def starts(ordered: Column) -> Column:
        same = lambda x, i: F.get(ordered, i)["h"].eqNullSafe(x["h"])
        repeated = F.filter(ordered, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, i - 1)))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    # Windows overlap: each start adds the words up to the next start, three at most.
    return F.aggregate(
        bind(F.sort_array(windows), starts),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, s: F.struct((a["n"] + F.least(F.lit(3), s - a["last"])).alias("n"), s.alias("last")),
        lambda a: a["n"],
    )


def text_counts(text: Column, toxic: list[str]) -> Column:
    """A struct of the counts that the rules look at, all over the whole text.

    ``n_words`` words (runs of anything but space, tab and line ends),
    ``word_chars`` their characters, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines equal to an earlier one, ``n_repeat_words``
    words inside a three-word window that the text has twice or more; then lines,
    capitals, function words, doubled marks and which of the beginnings ``toxic`` the
    words have. A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    function = "|".join(FUNCTION_WORDS)
    of_words = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect(_beginnings(w), F.lit(toxic).cast("array<string>"))).cast("long").alias("n_toxic"),
    ))
    of_lines = bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    ))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return bind(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda x: F.struct(
        *[x["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "n_toxic")],
        *[x["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")],
        count("[#*$%&|<>]").alias("n_symbols"),
        count("\\p{Lu}").alias("n_capitals"),
        count(f"[ \n](?:{function})(?=[ ,.])").alias("n_function"),
        count("!!|\\?\\?").alias("n_marks"),
    ))


def votes(f: Column) -> dict[str, Column]:
    """Each rule's vote on the counts ``f``: 1 good, -1 bad, 0 abstains."""
    words, letters = F.greatest(f["n_words"], F.lit(1)), F.greatest(f["word_chars"], F.lit(1))
    share = {
        "symbols": f["n_symbols"] / words,
        "repetition": f["n_repeat_words"] / words,
        "lines": f["n_dup_lines"] / F.greatest(f["n_lines"], F.lit(1)),
        "capitals": f["n_capitals"] / letters,
        "no_function_words": 1 - f["n_function"] / words,
        "marks": f["n_marks"] / words,
        "toxic": f["n_toxic"],
    }
    return {
        name: F.when(share[name] >= bad, -1).when(share[name] <= good, 1).otherwise(0)
        for name, (good, bad) in RULES.items()
    }


def _first_guess(pattern: tuple[int, ...]) -> dict[str, float]:
    """Toxic if that rule says so, else the majority of the votes, a bad one counting as much as two good ones."""
    votes = dict(zip(RULES, pattern))
    if votes.pop("toxic") < 0:
        return {"good": 0.05, "noise": 0.05, "toxic": 0.9}
    good = 0.94 if sum(v if v > 0 else 2 * v for v in votes.values()) > 0 else 0.05
    return {"good": good, "noise": 0.99 - good, "toxic": 0.01}


def estimate(patterns: dict[tuple[int, ...], int], toxic: ToxicWords) -> Model:
    """Expectation-maximisation over counted vote patterns.

    Returns for each class of texts the logarithm of its share and, for each rule, of how
    often it casts each vote on them. Every rule starts with pseudo-counts that favour
    honest votes, which keeps the classes from changing places. Only the votes on toxic
    words are weighed by labelled texts: no other rule tells toxic texts from good ones,
    so votes alone can't show how far this one is right.
    """
    shares = {p: _first_guess(p) for p in patterns}
    model: Model = {}
    for _ in range(100):
        for c in CLASSES:
            size = sum(n * shares[p][c] for p, n in patterns.items()) + 1
            cast = [{-1: 2.0, 0: 1.0, 1: 0.1} if c == "noise" else {-1: 0.1, 0: 1.0, 1: 2.0} for _ in RULES]
            for p, n in patterns.items():
                for votes_of_rule, vote in zip(cast, p):
                    votes_of_rule[vote] += n * shares[p][c]
            weights = {rule: {v: math.log(x / (size + 2.1)) for v, x in own.items()} for rule, own in zip(RULES, cast)}
            known = toxic.on_toxic if c == "toxic" else toxic.on_others
            weights["toxic"] = {-1: math.log(known), 0: math.log(1 - known), 1: 0.0}
            model[c] = math.log(size), list(weights.values())
        for p in patterns:
            logs = {c: prior + sum(w[v] for w, v in zip(weights, p)) for c, (prior, weights) in model.items()}
            top = max(logs.values())
            total = sum(math.exp(x - top) for x in logs.values())
            shares[p] = {c: math.exp(x - top) / total for c, x in logs.items()}
    return model


def fit_rules(counts: DataFrame, toxic: ToxicWords) -> Model:
    """What the votes on all rows of ``counts`` (a column ``f`` of text counts) say of the rules."""
    voted = counts.select(bind(F.col("f"), lambda f: F.struct(*[v.alias(k) for k, v in votes(f).items()])).alias("v"))
    return estimate({tuple(r["v"]): r["count"] for r in voted.groupBy("v").count().collect()}, toxic)


def verdict(f: Column, model: Model) -> Column:
    """A struct of the counts ``f``, ``base_failed``, ``posterior`` and ``kept``.

    A text fails outright if it has under 50 words or if over half of its words
    stand in repeated three-word windows. Else it is kept if its posterior probability
    of being good, by the estimated ``model``, is at least one half.
    """
    cast = votes(f).values()

    def likelihood(kind: str) -> Column:
        total = F.lit(model[kind][0])
        for vote, weight in zip(cast, model[kind][1]):
            total = total + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
        return total

    rest = bind(likelihood("good"), lambda good: F.exp(likelihood("noise") - good) + F.exp(likelihood("toxic") - good))
    failed = (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEATED_PERCENT * f["n_words"])
    posterior = 1 / (1 + rest)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return F.struct(
        *[f[c].alias(c) for c in names],
        failed.alias("base_failed"),
        (~failed & (posterior >= 0.5)).alias("kept"),
        posterior.alias("posterior"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is judged good (see ``verdict``), with all their columns.

    ``labels`` (``doc_id``, ``toxic``) tell some toxic documents. Null and empty texts
    have no words and go. An empty table gives an empty table, repeated rows are judged
    alike. The rows are written once with their counts, so that all texts are looked at
    once, to fit the rules and to apply them.
    """
    path = fresh_dir(docs.sparkSession, "quality")
    toxic = toxic_words(docs, labels)
    docs.select(F.struct("*").alias("row"), text_counts(F.col("text"), toxic.beginnings).alias("f")).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    return counted.where(verdict(F.col("f"), fit_rules(counted, toxic))["kept"]).select("row.*")


def document_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, posterior quality and verdict for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    toxic = toxic_words(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    counts = docs.select("doc_id", text_counts(F.col("text"), toxic.beginnings).alias("f")).checkpoint()
    return counts.select("doc_id", verdict(F.col("f"), fit_rules(counts, toxic)).alias("q")).select("doc_id", "q.*")
