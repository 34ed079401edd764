"""Streaming jobs, run to the end of their input, equal their batch definitions."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_frames
from tests.pairs import STREAM_EQUALS_BATCH


@pytest.fixture(autouse=True, scope="module")
def few_state_stores(spark):
    """Each partition of each micro-batch starts a Python worker, so two partitions do for small logs."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", sorted(STREAM_EQUALS_BATCH))
def test_stream_equals_batch(spark, small, name):
    stream_job, batch_job = STREAM_EQUALS_BATCH[name]
    assert_same_frames(stream_job(spark, small), batch_job(spark, small))
