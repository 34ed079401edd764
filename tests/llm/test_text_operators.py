"""Each text operator against a plain Python version, on small tables built here.

All texts are made up for the tests, personal data included.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import fixity, repeats, scoring
from orderflow.llm.copies import copy_classes, keep_one_copy
from orderflow.llm.leaks import Items, drop_leaking_documents, find_leaks, overlap
from orderflow.llm.licences import find_licences
from orderflow.llm.packing import pack_documents, tokenizer_definition
from orderflow.llm.private import pseudonymise
from orderflow.llm.quality import ToxicWords, keep_good_documents, text_counts, toxic_words
from orderflow.llm.shards import deal_to_shards
from orderflow.llm.suffixes import suffix_array
from orderflow.llm.text import substring_hashes

SCHEMA = "doc_id long, text string, _f string, quality int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(9999)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, copied, empty, null, repeated and very long rows, with further columns of awkward names."""
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    texts = [base, " ".join(near), base, prose(2, 80), "", None, prose(3, 30_000), "a", "x" * 5000, prose(4, 90)]
    rows = [(i, t, "f", 1) for i, t in enumerate(texts)] + [(9, texts[9], "f", 1), (None, prose(5, 70), None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_classes_of_near_copies(docs, empty):
    classes = {r["doc_id"]: r["class_id"] for r in copy_classes(docs).collect()}
    assert [classes[i] for i in range(10)] == [0, 0, 0, 3, 4, 4, 6, 7, 8, 9]
    kept = keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 3, 4, 6, 7, 8, 9]
    assert kept.where("doc_id is null").count() == 1
    assert keep_one_copy(empty).count() == 0


def test_near_copies_among_texts_with_a_long_common_passage(spark):
    """All sketches that the two near copies share come from the passage, which many other texts have too."""
    made = lambda rng, n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rng = random.Random(1)
    passage = made(rng, 170)
    texts = [" ".join(passage + made(rng, 30)) for _ in range(60)]
    rng = random.Random(215)
    own = made(rng, 11)
    texts += [" ".join(passage + own + made(rng, 19)) for _ in range(2)]
    classes = {r["doc_id"]: r["class_id"] for r in copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert classes == {i: min(i, 60) for i in range(62)}


def test_shards_differ_by_one_row_at_most(spark):
    rows = spark.range(1000).selectExpr("if(id < 400, 7, id) as key", "id as salt", "'x' as shard")
    dealt = deal_to_shards(rows, "key", "salt", 8).collect()
    slots = {s: sorted(r["slot"] for r in dealt if r["shard"] == s) for s in range(8)}
    assert all(own == list(range(125)) for own in slots.values())
    assert deal_to_shards(rows.limit(0), "key", "salt").count() == 0


LABELS = "doc_id long, toxic int"


def test_toxic_prose_is_learned_from_labels(spark):
    """The insults, in no real language, are made up for the test. Only every other toxic text has a label."""
    texts = [prose(seed, 100) for seed in range(80)]
    for i in range(0, 80, 4):
        texts[i] += [" you grobnik!", " Grobniks all"][i // 4 % 2] + f" zworp{i}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = [(i, int(i % 4 == 0)) for i in range(80) if i % 8 < 4] + [(5, None), (None, 1), (999, 1)]
    labels = spark.createDataFrame(labels, LABELS)
    learned = toxic_words(docs, labels)
    assert learned.beginnings == ["grob", "zwor"] and learned.on_others < 0.1 < 0.9 < learned.on_toxic
    kept = keep_good_documents(docs, labels)
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(80) if i % 4}
    assert toxic_words(docs, labels.where("toxic = 0")) == toxic_words(docs, labels.limit(0)) == ToxicWords()


def test_quality_counts(docs):
    for r in docs.select("text", text_counts(docs["text"], ["chan", "xxxx", "no"]).alias("f")).collect():
        text, f = r["text"] or "", r["f"]
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (f["n_words"], f["word_chars"], f["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert f["n_toxic"] == len({w[:4] for w in words} & {"chan", "xxxx"})
        lines = [line for line in text.split("\n") if line.strip()]
        assert (f["n_dup_lines"], f["n_symbols"]) == (len(lines) - len(set(lines)), sum(text.count(c) for c in "#*$%&|<>"))


def test_quality_keeps_prose_and_drops_noise(spark, empty):
    good = [(i, prose(i, 200), "f", 1) for i in range(40)]
    noise = [(100 + i, " ".join(w.upper() + "###!!" for w in prose(i, 200).split()), "f", 1) for i in range(10)]
    labels = spark.createDataFrame([], LABELS)
    kept = keep_good_documents(spark.createDataFrame(good + noise, SCHEMA), labels)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))
    assert keep_good_documents(empty, labels).count() == 0


def test_licences(spark):
    rows = [
        (1, "The MIT License, and the mit-license; GNU General Public License."),
        (2, "GNU general licence"),
        (3, None),
        (4, "Redistribution and use in source or binary forms, with or without modification, are permitted"),
        (5, "the terms of the terms of the terms of the"),
        (6, " ".join(["subject to the terms of the", *["x"] * 30, "source code form is subject", *["x"] * 30] * 3)),
        (7, "This source code form is now fully subject to all the terms of the Mozilla public license"),
    ]
    found = {r["doc_id"]: r for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (3, 1, 7)
    assert found[1]["base_labels"] == "gpl,mit"
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["labels"], found[3]["n_words"]) == (0, None, "", 0)
    assert (found[4]["base_labels"], found[4]["labels"]) == ("", "bsd")
    assert [found[i]["labels"] for i in (5, 6, 7)] == ["", "", "mpl"]
    assert find_licences(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def test_leaks_survive_replaced_words(spark, docs, empty):
    item = prose(50, 40)
    changed = item.split()
    changed[10], changed[24] = "other", "words"
    rows = [(1, f"{prose(51, 60)} {' '.join(changed)} {prose(52, 60)}"), (2, prose(53, 200)), (3, None), (4, item[:40])]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = find_leaks(texts, items).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["n_words"], r["n_same"]) for r in found] == [(1, 7, 60, 40, 38)]
    assert sorted(r["doc_id"] for r in drop_leaking_documents(texts, items).collect()) == [2, 3, 4]
    assert drop_leaking_documents(docs, items).columns == docs.columns
    assert find_leaks(texts, items.limit(0)).count() == find_leaks(empty, items).count() == 0


@pytest.mark.parametrize("size", range(3, 12))
def test_short_items_are_found(size):
    """Every item is found whole, and with any one word replaced where 11 of 13 words allow that."""
    known = Items([1], [prose(size, size)])
    words = known.words[0]
    around = np.arange(1, 30, dtype=np.uint64)
    for at in range(-1, size):
        changed = words.copy()
        changed[at] = changed[at] if at < 0 else 0
        pairs, places = known.matches(np.concatenate([around, changed, around]))
        want = size >= 5 and (at < 0 or (size - 1) * 13 >= 11 * size)
        assert ([0, 29] in pairs.tolist()) == want or (not want and overlap(changed, words, 0) is None)


def test_pseudonyms_of_further_formats(spark):
    texts = {
        "Born 29.02.1980.": r"Born \d\d\.\d\d\.\d{4}\.",
        "Born 02/29/1980.": r"Born (0[1-9]|1[0-2])/\d\d/\d{4}\.",
        "Born 29/02/1980.": r"Born (1[3-9]|2\d|3[01])/(0[1-9]|1[0-2])/\d{4}\.",
        "Call +44 20 7946 0958 now": r"Call \+44 \d\d \d{4} \d{4} now",
        "Call +442079460958 now": r"Call \+\d{12} now",
        '{"password": "hunter2hunter2"}': r'\{"password": "[a-z]{6}\d[a-z]{6}\d"\}|\{"password": "\w{14}"\}',
        "access_token=abcdEFGH1234": r"access_token=\w{12}",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pseudonymise(table, "k").collect():
        old = list(texts)[r["doc_id"]]
        assert re.fullmatch(texts[old], r["text"]) and r["text"] != old
    kept = "On 32.01.1980, 31/31/1980 and 30.02.1999"
    assert pseudonymise(spark.createDataFrame([(1, kept)], "doc_id long, text string"), "k").first()["text"] == kept


def test_days_get_different_pseudonyms(spark):
    """Every day after the 12th of three years, written with the day first."""
    days = spark.sql("select explode(sequence(date'1999-01-01', date'2001-12-31')) as day").where("day(day) > 12")
    made = pseudonymise(days.selectExpr("date_format(day, 'dd/MM/yyyy') as text"), "k")
    assert made.distinct().count() == days.count()


def test_pseudonyms_keep_formats(spark):
    text = "Card 4539 1488 0343 6467, call +1 (212) 555-0147 or jo.doe@mail.example.com, 10.20.30.40, born 1980-02-29."
    rows = [(1, text), (2, "Again jo.doe@mail.example.com and 4539148803436467"), (3, "No 4539148803436468, 300.1.1.1"), (4, None)]
    out = {r["doc_id"]: r["text"] for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    shape = r"Card (\d{4} \d{4} \d{4} \d{4}), call \+1 \(\d{3}\) \d{3}-\d{4} or (\w\w\.\w{3}@mail\.example\.com), [\d.]+, born \d{4}-\d\d-\d\d\."
    card, mail = re.fullmatch(shape, out[1]).groups()
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert out[2] == f"Again {mail} and {card.replace(' ', '')}" and "jo.doe" not in mail
    assert (out[3], out[4]) == (rows[2][1], None)


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    pieces = pack_documents(docs, definition).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for doc, text in texts.items():
        own = sorted((r["start"], r["length"]) for r in pieces if r["doc_id"] == doc)
        copies = 2 if doc == 9 else 1
        assert sum(n for _, n in own) == copies * (len(whole.encode(text or "").ids) + 1)
    sequences = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 2048
    assert pack_documents(empty, definition).count() == 0


@pytest.mark.parametrize("probes", [scoring.MOST_PROBES, 300, 0])
@pytest.mark.parametrize("frequent", [1 << 19, 20])
def test_scores_know_every_pair(spark, docs, probes, frequent):
    """Pairs seen once count too, and neither they nor words depend on what there is room for."""
    tokens = lambda text: [None, *(text or "").lower().split(), None]
    texts = {r["doc_id"]: tokens(r["text"]) for r in docs.where("doc_id in (0, 1, 3, 7)").collect()}
    train = docs.where("doc_id in (0, 3)")
    words = Counter(t for i in (0, 3) for t in texts[i][1:])
    pairs = Counter(p for i in (0, 3) for p in zip(texts[i], texts[i][1:]))
    total = sum(words.values()) + len(words) + 1

    def log_share(before, word):
        # A token that wasn't counted is taken as seen once when it comes before another.
        single, seen = (words[word] + 1) / total, max(1, words[before])
        trust = scoring.TRUST / (1 + np.log2(seen))
        n = pairs[before, word]
        return np.log10((trust * min(1, 2 ** int(np.log2(n)) / seen) if n else 0) + (1 - trust) * single)

    scored = scoring.score_texts(
        docs.where("doc_id in (0, 1, 3, 7)").selectExpr("doc_id", "false as held_out", "text"),
        scoring.count_tokens(train).checkpoint(), frequent, probes,
    )
    for r in scored.collect():
        own = texts[r["doc_id"]]
        assert r["score"] == pytest.approx(sum(log_share(a, b) for a, b in zip(own, own[1:])), rel=1e-4)


@pytest.mark.parametrize("frequent", [1 << 19, 20])
def test_scores(spark, docs, frequent):
    train = docs.where("doc_id <> 3")
    tokens = lambda text: (text or "").lower().split() + [None]
    counts = Counter(t for r in train.collect() for t in tokens(r["text"]))
    total, kinds = sum(counts.values()), len(counts)
    table = scoring.count_tokens(train).checkpoint()
    for r in scoring.score_texts(docs.selectExpr("doc_id", "false as held_out", "text"), table, frequent).collect():
        if r["doc_id"] is not None and r["doc_id"] != 9:
            own = tokens(next(x["text"] for x in docs.where(f"doc_id = {r['doc_id']}").collect()))
            want = sum(np.log10((counts[t] + 1) / (total + kinds + 1)) for t in own)
            assert r["base_score"] == pytest.approx(want) and r["n_known"] == sum(counts[t] > 0 for t in own)
            assert r["score"] <= 0


def test_counting_takes_few_texts_at_once(spark, tmp_path, monkeypatch):
    """A counting task holds no more texts than it is given, so its memory doesn't grow with Spark's batches."""
    spark.createDataFrame([(i, f"word{i} again") for i in range(30)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    key, real, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", scoring.count_tokens, []

    def count(docs):
        sizes = docs.coalesce(1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
        seen.extend(r["n"] for r in sizes.collect())
        return real(docs)

    monkeypatch.setattr(scoring, "count_tokens", count)
    monkeypatch.setattr(scoring, "BATCH_TEXTS", 4)
    before = spark.conf.get(key)
    assert scoring.scored_documents_table(spark, str(tmp_path)).count() == 30
    assert max(seen) == 4 and spark.conf.get(key) == before


def test_suffix_array():
    for text in (b"mississippi", b"aaaaaaaa", b"abab" * 30, b"z", bytes(range(256)) * 2):
        data = np.frombuffer(text, dtype=np.uint8)
        got = suffix_array(data, substring_hashes(data), 10**6).tolist()
        assert got == sorted(range(len(text)), key=lambda i: text[i:])


def test_common_prefixes():
    text = b"abcabcabdabcabcabc" * 3
    order = np.array(sorted(range(len(text) - 8), key=lambda i: text[i:]))
    same = lambda a, b: next(k for k in range(9) if k == 8 or text[a + k] != text[b + k])
    found = repeats.common_prefixes(order, substring_hashes(np.frombuffer(text, dtype=np.uint8)), 8)
    assert found.tolist() == [0] + [same(a, b) for a, b in zip(order.tolist(), order[1:].tolist())]


@pytest.mark.parametrize("most_runs", [repeats.MOST_RUNS, 1])
def test_repeated_text_is_found(spark, monkeypatch, most_runs):
    """The second limit counts strings by their hashes instead of sorting suffixes."""
    monkeypatch.setattr(repeats, "MOST_RUNS", most_runs)
    passage = prose(60, 60)
    rows = [(1, f"{prose(61, 50)} {passage} é {prose(62, 50)}"), (2, f"{passage} {prose(63, 9)}"), (3, "ab" * 300), (4, None), (5, prose(64, 90))]
    rows += [(6, rows[4][1])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {i: (t or "").encode() for i, t in rows}
    counts = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    nodes = {int.from_bytes(hashlib.md5(t).digest()[:8], "big", signed=True): t for t in texts.values()}
    found = {nodes[r["node"]]: zip(r["lows"], r["highs"]) for r in repeats.repeated_spans(table).collect()}
    for text in set(texts.values()):
        want = {k + j for k in range(len(text) - 199) if counts[text[k : k + 200]] > 1 for j in range(200)}
        assert {i for low, high in found.get(text, ()) for i in range(low, high)} == want


def test_fixity_finds_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "<p>" * i) for i in range(300)] + [(None, None, None)], "page_id long, url string, html string")
    first = fixity.warc_records(pages, 20_000).checkpoint()
    second = first.where("page_id is null or page_id <> 17").selectExpr(
        "file", "offset", "page_id", "if(page_id = 99, cast('x' as binary), record) as record"
    )
    found = fixity.audit_replicas(first, second).join(first, ["file", "offset"]).collect()
    assert sorted((r["page_id"], r["second_hash"] is None) for r in found) == [(17, True), (99, False)]
    assert fixity.audit_replicas(first, first).count() == 0
