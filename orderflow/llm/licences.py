"""Finding licence phrases and notices in texts by diagonal voting.

The rolling two-word hashes of every text are joined to those of known phrases
and notices. A hit at text position i and template position j votes for the
diagonal i - j. A phrase stands where one diagonal has all of its votes. A
notice may have words added, dropped or changed, which moves it to a neighbouring
diagonal, so the votes of neighbouring diagonals are merged. Such a span is verified
by its coverage: every position of the notice counts once, however often its words
come again, and only within a stretch about as long as the notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.session import table_path

# Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Openings of well-known licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
COVERAGE = 0.6
SHIFT = 6  # words that a notice may gain or lose on the way
BREAKS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def templates(spark: SparkSession) -> DataFrame:
    """One row for each two-word hash of each template: a fixed table of under 200 rows."""
    rows = []
    for number, (text, label) in enumerate({**PHRASES, **NOTICES}.items()):
        words = text.split()
        rows += [
            (number, label, text in PHRASES, len(words) - 1, at, pair[0], pair[1])
            for at, pair in enumerate(zip(words, words[1:]))
        ]
    made = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, pairs int, at int, first string, second string"
    )
    return made.select("template", "label", "phrase", "pairs", "at", F.xxhash64("first", "second").alias("hash"))


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, with its ``doc_id`` and what was found.

    ``n_words`` words of the text, ``n_base`` places of the phrases, ``first_word``
    and ``last_word`` their smallest and largest start (null without any),
    ``base_labels`` the labels of the phrases, ``labels`` those of the notices too,
    ``score`` the best coverage of any template. Null and empty texts have no words
    and no labels, an empty table gives no rows. Only ``doc_id`` and ``text`` of
    ``docs`` are read; repeated rows are kept apart.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), BREAKS), "")
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1)))
    rolled = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
        # The first element stands for the text itself, so that texts without a hit stay.
        .select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode(F.concat(F.array(F.lit(0)), hashes)))
    )
    known = templates(docs.sparkSession)
    itself = known.sparkSession.createDataFrame(
        [(-1, None, False, 1, 0, 0)], "template int, label string, phrase boolean, pairs int, at int, hash long"
    )
    hits = rolled.join(F.broadcast(known.unionByName(itself)), rolled["col"] == F.col("hash")).select(
        "doc_id", "row", "n_words", "template", "label", "phrase", "pairs", "at", (F.col("pos") - 1 - F.col("at")).alias("diagonal")
    )
    keys = ["row", "doc_id", "n_words", "template", "label", "phrase", "pairs"]
    # Along one diagonal each position of a template votes once at most.
    diagonals = hits.repartition("row").groupBy(*keys, "diagonal").agg(F.collect_list("at").alias("at"))
    nearby = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, SHIFT)
    merged = F.size(F.array_distinct(F.flatten(F.collect_list("at").over(nearby))))
    spans = diagonals.withColumn("votes", F.when(F.col("phrase"), F.size("at")).otherwise(merged)).withColumn(
        "coverage", F.when(F.col("template") < 0, 0.0).otherwise(F.col("votes") / F.col("pairs"))
    )
    place = F.col("phrase") & (F.col("votes") == F.col("pairs"))
    found = place | (~F.col("phrase") & (F.col("template") >= 0) & (F.col("coverage") >= COVERAGE))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count(F.when(place, 1)).alias("n_base"),
            F.min(F.when(place, F.col("diagonal"))).cast("long").alias("first_word"),
            F.max(F.when(place, F.col("diagonal"))).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(place, F.col("label")))).alias("base_labels"),
            joined(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
            F.max(F.when(found, F.col("coverage")).otherwise(0.0)).alias("score"),
        )
        .withColumn("n_words", F.col("n_words").cast("long"))
        .drop("row")
    )


def document_licences_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return find_licences(spark.read.parquet(table_path(tables_dir, "documents")))
