"""The archive of the raw topics against plain counts and the batch decoders."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from orderflow.plans import batch, streams
from orderflow.session import fresh_dir
from orderflow.sources import records
from orderflow.sources.tables import read_log
from orderflow.streaming.archive import archive_account, archive_batch
from tests.compare import assert_same_frames


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_archive_after_a_stop_and_a_replayed_batch(spark, request, tables):
    """The log comes in two parts, the second repeating some records of the first, and its batch is run twice."""
    tables = request.getfixturevalue(tables)
    log = read_log(spark, tables, "record_log")
    root, folder = fresh_dir(spark, "archive-test"), fresh_dir(spark, "archive-input")
    parts = [log.where("offset % 3 < 2"), log.where("offset % 3 > 0")]
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part={number}"))
        streams.record_log_archive_job(spark, tables, root=root, sources={"record_log": folder})
    archive = os.path.join(root, "archive")
    archive_batch(parts[1], 1, archive)
    account = archive_account(spark, archive)

    came = [(r["topic"], r["partition"], r["offset"]) for part in parts for r in part.collect()]
    rejected = Counter(place[:2] for place in {tuple(r)[:3] for r in batch.record_log_rejects(spark, tables).collect()})
    want = {}
    for place in {p[:2] for p in came}:
        own = [offset for *p, offset in came if tuple(p) == place]
        n, low, high = len(set(own)), min(own), max(own)
        want[place] = (n, len(own) - n, n - rejected[place], rejected[place], low, high, high - low + 1 - n)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in account.collect()} == want

    once = log.dropDuplicates(["topic", "partition", "offset"])
    for topic in records.DECODERS:
        expected = records.decode(once, topic)
        assert_same_frames(spark.read.parquet(os.path.join(archive, topic)).select(*expected.columns), expected)
