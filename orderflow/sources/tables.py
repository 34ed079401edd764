"""Typed logs stored as Parquet tables, read as batches or as streams.

Reading with the fixed schema (rather than inferring it) keeps the batch and the
streaming forms identical and lets Catalyst push filters and projections into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas as S
from orderflow.session import table_path


def _typed(df: DataFrame, name: str) -> DataFrame:
    schema = S.LOG_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One typed log (``order_log``, ``payment_log``, ...) of a tables folder, as a batch."""
    return _typed(spark.read.parquet(table_path(tables_dir, name)), name)


def stream_log(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same log read as a stream of new Parquet files below ``path``.

    ``path`` is a folder (or a single file) that the log's writer appends files
    to; each micro-batch takes the files that arrived since the last one.
    """
    reader = spark.readStream.schema(S.LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A file stream watches a folder; a single-file table is its folder, filtered.
        folder, file_name = os.path.split(path)
        return _typed(reader.option("pathGlobFilter", file_name).parquet(folder), name)
    return _typed(reader.parquet(path), name)


def log_path(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)
