"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a Parquet table. All but the
last return documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.copies import keep_one_copy
from orderflow.llm.leaks import drop_leaking_documents
from orderflow.llm.packing import pack_documents, tokenizer_definition
from orderflow.llm.private import pseudonym_key, pseudonymise
from orderflow.llm.quality import keep_good_documents
from orderflow.session import fresh_dir, table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out what the quality rules reject."""
    return keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_copy(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that repeat an item of the ``benchmark`` table."""
    return drop_leaking_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return pseudonymise(docs, pseudonym_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("pseudonyms", private_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; the tables between them lie in the shared working folder."""
    root = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
