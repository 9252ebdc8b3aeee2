"""Tests for streaming jobs with out-of-order messages, duplicates across batches and crashes."""

import os
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.rows import message, make_messages_df, tree
from treeline.sources.datasets import load
from treeline.sources.message_log import ParquetLog
from treeline.streaming import sql
from treeline.streaming.monitoring import HourlyIntake, ProducerBursts
from treeline.streaming.reports import DistrictReport, HeightReport, SpeciesRanking
from treeline.streaming.trees import ChangeFeed, CurrentTrees, DistinctRecords


def add_to_log(path, messages):
    """Append messages to a Parquet log and return the log as a streaming DataFrame."""
    messages.write.mode("append").parquet(path)
    return ParquetLog(messages.sparkSession, path).stream()


def crash_before_checkpoint(job, stream):
    """Simulate a crash after a batch is written but before its checkpoint is committed."""
    original_store = job.store

    def store_and_fail(batch_df, batch):
        original_store(batch_df, batch)
        raise OSError("crash")

    with patch.object(job, "store", store_and_fail):
        with pytest.raises(StreamingQueryException, match="crash"):
            job.run(stream)


@pytest.fixture
def deliver(tmp_path):
    return partial(add_to_log, f"{tmp_path}/log")


def test_late_message_merges_two_bursts(spark, tmp_path, deliver):
    job = ProducerBursts(spark, f"{tmp_path}/job")
    minutes = [0, 10, 15.001]
    job.run(
        deliver(
            make_messages_df(
                spark, (message(n, None, minute) for n, minute in enumerate(minutes))
            )
        )
    )
    assert job.result().count() == 3
    job.run(deliver(make_messages_df(spark, [message(3, None, minute=5)])))
    bursts_df = job.result().select("messages", "first_offset", "last_offset")
    assert_rows_equal(bursts_df, [(3, 0, 3), (1, 2, 2)])


def test_late_message_supersedes_reported_change(spark, tmp_path, deliver):
    job = ChangeFeed(spark, f"{tmp_path}/job")
    taller_tree = tree(hauteurenm=13.0)
    job.run(
        deliver(
            make_messages_df(spark, [message(0, tree(), 0), message(1, taller_tree, 9)])
        )
    )
    assert_rows_equal(
        job.result().select("msg_offset", "changed_fields"), [(1, "hauteurenm")]
    )
    job.run(deliver(make_messages_df(spark, [message(2, taller_tree, minute=5)])))
    assert_rows_equal(
        job.result().select("msg_offset", "changed_fields"), [(2, "hauteurenm")]
    )
