"""Tests for idempotent, crash-safe table writes and scratch directories."""

from contextlib import contextmanager
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import make_df
from treeline.session import default_settings, run_concurrently
from treeline.sources.filesystem import Location
from treeline.sources.scratch import (
    CHECKPOINT_CONFIG_KEY,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from treeline.sources.tables import BatchTable, VersionedTable, commit_in_order

SCHEMA = "key string, value bigint"


@pytest.fixture
def failing_rows(spark):
    """A DataFrame for which one task fails while the others succeed."""
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("lost")))
    return (
        spark.range(0, 4, 1, 4)
        .select(F.col("id").cast("string"), value)
        .toDF("key", "value")
    )


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, [("a", 1)] * 2, SCHEMA)
    assert table.read().collect() == []
    assert [table.append(df, batch) for batch in ("x", "x", "y")] == [2, 0, 2]
    assert (table.read().count(), table.read(["y"]).count()) == (4, 2)


def test_empty_batch_is_skipped_when_keep_empty_is_false(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    table.append(empty_df, "free", keep_empty=False)
    table.append(empty_df, "taken")
    assert table.batches() == ["taken"]


def test_failed_append_commits_no_batch(spark, tmp_path, failing_rows):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_rows, "x")
    assert table.batches() == []


def test_commit_publishes_staged_batches_and_skips_existing(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, [("old", 1)], SCHEMA), "y")
    df = make_df(spark, [("x", 0), ("y", 1)], SCHEMA)
    with table.stage(df, ["x", "y", "z"], F.col("key")) as commit:
        assert table.batches() == ["y"]
        assert commit() == 1
    assert table.batches() == ["x", "y", "z"]
    assert_rows_equal(table.read(), [("x", 0), ("old", 1)])


def test_writes_are_staged_concurrently_and_committed_in_order(spark):
    staging_barrier = Barrier(3, timeout=30)
    committed = []

    @contextmanager
    def stage_write(name):
        staging_barrier.wait()
        yield lambda: committed.append(name) or len(name)

    assert commit_in_order(spark, map(stage_write, ["ccc", "a", "bb"])) == [3, 1, 2]
    assert committed == ["ccc", "a", "bb"]


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["key"], max_deltas=2)
    changes = [
        {"a": 1, None: 1},
        {"a": None, "b": 2},
        {None: 3},
        {"b": None, "c": 4},
        {"a": 5},
    ]
    expected = {}
    for index, change in enumerate(changes):
        updates_df = make_df(spark, change.items(), SCHEMA).withColumn(
            "deleted", F.isnull("value")
        )
        table.upsert(updates_df, f"change_{index}")
        assert_rows_equal(table.read(before=f"change_{index}"), expected.items())
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
    table.upsert(make_df(spark, [("a", 9)], SCHEMA), "change_0")
    assert_rows_equal(table.read(), expected.items())


def test_writer_cleans_up_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        make_df(spark, [("a", 0)], SCHEMA), "earlier"
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for value, change_id in enumerate("xyzx"):
        table.replace(make_df(spark, [("a", value)], SCHEMA), change_id)
    retained_versions = {
        path.parent.name.rpartition("_")[2] for path in tmp_path.glob("*/*.parquet")
    }
    assert retained_versions == {"earlier", "y", "z"}
    assert_rows_equal(table.read(), [("a", 2)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, failing_rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keys=["key"])
    table.replace(make_df(spark, [("0", 7)], SCHEMA), "start")
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_rows, "next")
    assert_rows_equal(table.read(), [("0", 7)])


def test_materialized_df_reads_from_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    def paths_exist(*paths):
        return [Location(spark, path).exists() for path in paths]

    unscoped_dir = create_scratch_dir(spark, "lasting")
    with scratch_scope():
        with scratch_scope():
            (inner_dir,) = run_concurrently(
                spark, lambda: create_scratch_dir(spark, "inner")
            )
        outer_dir = create_scratch_dir(spark, "outer")
        assert paths_exist(unscoped_dir, outer_dir, inner_dir) == [True, True, False]
    assert paths_exist(unscoped_dir, outer_dir, inner_dir) == [True, False, False]


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(conf={CHECKPOINT_CONFIG_KEY: "hdfs:///shared"})
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONFIG_KEY):
        get_checkpoint_dir(cluster_session)


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.treeline.example": "on"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "on"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]
